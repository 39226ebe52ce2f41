"""DuckDB SQL equivalents of `queries.customers`."""

from fanfare.queries.shared_sql import (
    ATTRIBUTE_COLUMNS,
    CLEANED_CUSTOMERS,
    CUSTOMER_STATES,
    FEED_RECORDS,
    build_cleaned_customers_sql,
    build_customer_states_sql,
    build_phone_parsing_sql,
)

_PARSED_PAGES = """(
    SELECT *, try_cast(payload AS JSON) AS body,
           coalesce(json_type(body, '$.users'), 'NULL') AS type,
           CASE WHEN json_type(body) = 'OBJECT' AND type IN ('NULL', 'ARRAY')
                THEN json_extract(body, '$.users[*]') END AS users,
           len(users)::INT AS user_count
    FROM customer_pages
)"""

LANDED_PAGES = f"""(
    WITH firsts AS (
        SELECT *, CASE WHEN http_status >= 400 THEN 'error' WHEN users IS NULL THEN 'malformed'
                       WHEN user_count = 0 THEN 'end' ELSE 'data' END AS kind
        FROM {_PARSED_PAGES} QUALIFY page_id = min(page_id) OVER (PARTITION BY run_id, page_offset)
    ), stops AS (
        SELECT run_id, min(page_offset) AS stop, arg_min(kind, page_offset) AS cause
        FROM firsts WHERE kind IN ('error', 'end') GROUP BY run_id
    )
    SELECT *, CASE cause WHEN 'end' THEN 'complete' WHEN 'error' THEN 'failed' ELSE 'open' END
                  AS run_status
    FROM firsts LEFT JOIN stops USING (run_id)
    WHERE kind <> 'error' AND (stop IS NULL OR page_offset <= stop)
)"""

_JSON_PATHS = {
    "id": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "email": "email",
    "phone": "phone",
    "birth_date": "birthDate",
    "country": "address.country",
    "state": "address.state",
    "city": "address.city",
    "postal_code": "address.postalCode",
}


def _explode_users_sql(pages: str) -> str:
    fields = ", ".join(
        f"if(json_type(u, '$.{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), u ->> '$.{path}', NULL)"
        f" AS {name}"
        for name, path in _JSON_PATHS.items()
    )
    return f"""(
        SELECT page_id, position, {fields}, ingested_at,
               [epoch_us(ingested_at), page_id, position] AS turn
        FROM (SELECT page_id, ingested_at, unnest(users) AS u,
                     unnest(range(user_count))::INT AS position FROM {pages})
    )"""


def _merge_customers_sql(states: str) -> str:
    return f"""
        WITH merged AS (
            SELECT customer_id, unnest(arg_max(now, turn)), arg_min(created_at, turn) AS created_at,
                   arg_max(updated_at, turn) FILTER (now IS DISTINCT FROM before) AS updated_at,
                   max(turn) FILTER (now.email IS DISTINCT FROM before.email) AS since
            FROM {states} GROUP BY customer_id
        )
        SELECT * EXCLUDE (since) REPLACE (
            if(row_number() OVER (PARTITION BY email ORDER BY since, customer_id) = 1, email, NULL)
                AS email)
        FROM merged
    """


FETCH_CUSTOMER_PAGES = f"""
    SELECT page_id, run_id, page_offset, ingested_at, kind, user_count, run_status
    FROM {LANDED_PAGES}
"""

EXPLODE_CUSTOMER_PAGES = (
    f"SELECT * EXCLUDE (ingested_at, turn) FROM {_explode_users_sql(_PARSED_PAGES)}"
)

CLEAN_CUSTOMERS = (
    f"SELECT raw.record_id, customer_id, {ATTRIBUTE_COLUMNS} FROM {CLEANED_CUSTOMERS}"
)

CLEAN_PHONES = f"""
    SELECT record_id, phone_e164, calling_code, status FROM {build_phone_parsing_sql(FEED_RECORDS)}
"""

UPSERT_CUSTOMERS = _merge_customers_sql(CUSTOMER_STATES)

LOAD_CUSTOMERS = _merge_customers_sql(
    build_customer_states_sql(_explode_users_sql(LANDED_PAGES))
)

CUSTOMER_REJECT_LOG = f"""
    WITH users AS {_explode_users_sql(LANDED_PAGES)}, clean AS {build_cleaned_customers_sql("users")}, problems AS (
        SELECT turn, 'missing_customer_id' AS reason FROM users WHERE id IS NULL
        UNION ALL
        SELECT turn, 'invalid_dob' FROM clean WHERE dob IS NULL AND raw.birth_date IS NOT NULL
        UNION ALL
        SELECT max(turn), 'duplicate_email' FROM clean
        WHERE customer_id IN (SELECT customer_id FROM ({LOAD_CUSTOMERS}) WHERE email IS NULL)
        GROUP BY customer_id HAVING arg_max_null(email, turn) IS NOT NULL
    )
    SELECT page_id, position, reason, 'customers_json' AS context, 'user-' || id AS natural_key,
           to_json(struct_pack({", ".join(_JSON_PATHS)}))::VARCHAR AS payload, ingested_at AS rejected_at
    FROM problems JOIN users USING (turn)
    UNION ALL
    SELECT page_id, NULL, 'malformed_document', 'customers_json', NULL, payload, ingested_at
    FROM {LANDED_PAGES} WHERE kind = 'malformed'
"""

_CHANGED_ATTRIBUTES = ", ".join(
    f"if(now.{name} IS DISTINCT FROM before.{name}, '{name}', NULL)"
    for name in sorted(ATTRIBUTE_COLUMNS.split(", "))
)

CUSTOMER_HISTORY = f"""
    SELECT customer_id, (row_number() OVER in_turn)::INT AS version, {ATTRIBUTE_COLUMNS},
           updated_at AS valid_from, lead(updated_at) OVER in_turn AS valid_to,
           if(version = 1, NULL, concat_ws(',', {_CHANGED_ATTRIBUTES})) AS changed_fields
    FROM {CUSTOMER_STATES} WHERE now IS DISTINCT FROM before
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY turn)
"""

EMAIL_CONFLICTS = f"""
    SELECT email, customer_id, count(*) OVER (PARTITION BY email) AS claimants,
           bool_or(turn = []) AS is_stored_holder, count(*) FILTER (turn <> []) AS records,
           min(updated_at) FILTER (turn <> []) AS first_claimed_at
    FROM {CUSTOMER_STATES} WHERE email IS NOT NULL GROUP BY email, customer_id QUALIFY claimants > 1
"""

CUSTOMER_FIELD_QUALITY = f"""
    SELECT load_day, field, count(*) AS records, count(*) FILTER (old IS NULL) AS missing,
           count(*) FILTER (old IS NOT NULL AND new IS NULL) AS discarded,
           count(*) FILTER (old <> new) AS altered, count(*) FILTER (old = new) AS kept,
           count(DISTINCT new) AS distinct_values
    FROM (
        SELECT make_timestamp(epoch_us(ingested_at))::DATE AS load_day,
               unnest(string_split('{ATTRIBUTE_COLUMNS}', ', ')) AS field,
               unnest([raw.first_name, raw.last_name, raw.email, raw.phone, raw.country, raw.state,
                       raw.city, raw.postal_code, raw.birth_date]) AS old,
               unnest([{ATTRIBUTE_COLUMNS}::VARCHAR]) AS new
        FROM {CLEANED_CUSTOMERS}
    ) GROUP BY ALL
"""
