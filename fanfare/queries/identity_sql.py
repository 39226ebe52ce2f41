"""DuckDB SQL equivalents of the queries in `queries.identity` that have exact results."""

from fanfare.queries.shared_sql import (
    AS_OF_MICROS,
    CUSTOMER_STATES,
    SCORE_COLUMNS,
    USD_ACTIVITY,
    SCORES,
    build_scores_sql,
)

NEAR_DUPLICATE_CUSTOMERS = """
    WITH named AS (
        SELECT *, lower(first_name || ' ' || last_name) AS name FROM core_customer
        WHERE first_name <> '' AND last_name <> '' AND country <> ''
    ), pairs AS (
        -- levenshtein counts bytes, so each wide character of a pair gets a one-byte stand-in.
        SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS x, b.name AS y,
               coalesce(a.phone_e164 = b.phone_e164, false) AS same_phone,
               list_distinct(regexp_extract_all(x || y, '[^[:ascii:]]')) AS characters,
               coalesce(array_to_string(characters, ''), '') AS wide,
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || array_to_string(
                   list_transform(range(1, 32), lambda code: chr(code::INT)), '') AS narrow
        FROM named a JOIN named b USING (dob, country) WHERE a.customer_id < b.customer_id
    )
    SELECT customer_a, customer_b,
           levenshtein(translate(x, wide, narrow), translate(y, wide, narrow))::INT AS distance,
           same_phone
    FROM pairs WHERE distance <= 2
"""

CUSTOMER_IDENTITY_GROUPS = f"""
    WITH RECURSIVE contacts AS (
        SELECT DISTINCT customer_id, unnest(['email ' || email, 'phone ' || phone_e164]) AS contact
        FROM {CUSTOMER_STATES}
    ), labels(customer_id, group_id) USING KEY (customer_id) AS (
        SELECT DISTINCT customer_id, customer_id FROM contacts
        UNION ALL
        SELECT b.customer_id, min(changed.group_id)
        FROM labels changed JOIN contacts a ON a.customer_id = changed.customer_id
        JOIN contacts b ON b.contact = a.contact
        JOIN recurring.labels known ON known.customer_id = b.customer_id
        WHERE changed.group_id < known.group_id GROUP BY b.customer_id
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

IDENTITY_FAN_SCORES = f"""
    WITH members AS ({CUSTOMER_IDENTITY_GROUPS}),
    pooled AS (SELECT * FROM {USD_ACTIVITY} JOIN members USING (customer_id)),
    people AS (
        SELECT group_id, {AS_OF_MICROS} AS as_of, count(*) AS accounts,
               max(fan_score) FILTER (active) AS best_account_score
        FROM {SCORES} JOIN members USING (customer_id) GROUP BY group_id
    )
    SELECT group_id, accounts, {SCORE_COLUMNS}, best_account_score,
           coalesce(fan_score >= 60 AND best_account_score < 60, false) AS hidden_fan
    FROM {build_scores_sql("people", "a.group_id = s.group_id", "pooled")}
"""
