"""DuckDB SQL equivalents of `queries.orders`, except queries that need an XML parser."""

from fanfare.queries.customers_sql import CUSTOMER_HISTORY
from fanfare.queries.shared_sql import PARSED_ORDERS, VALID_ORDERS, VALIDATED_ORDERS

CUSTOMER_ARRIVALS = """(
    SELECT 'user-' || id AS customer_id, min(ingested_at) AS customer_arrived_at
    FROM customer_records WHERE id IS NOT NULL GROUP BY id
)"""


def _classify_orders_sql(
    orders: str, known_customer_ids: str, stored_order_ids: str
) -> str:
    """Build SQL that classifies each valid order as inserted, duplicate or unknown-customer."""
    return f"""(
        SELECT *, CASE WHEN order_id IN ({stored_order_ids}) OR bool_or(fits) OVER earlier THEN 'duplicate'
                       WHEN fits THEN 'inserted' ELSE 'still_unknown' END AS outcome
        FROM (SELECT *, customer_id IS NULL OR customer_id IN ({known_customer_ids}) AS fits FROM {orders})
        WINDOW earlier AS (PARTITION BY order_id ORDER BY created_at, record_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )"""


_STORED_CUSTOMERS = "SELECT customer_id FROM core_customer"
_STORED_ORDERS = "SELECT order_id FROM order_activity"
FIRST_LOAD = _classify_orders_sql(VALID_ORDERS, _STORED_CUSTOMERS, _STORED_ORDERS)

LAND_ORDER_FILES = """
    SELECT file_id, file_name, ingested_at, strlen(payload) AS byte_count,
           sha256(sha256(file_name) || sha256(payload)) AS source_id,
           first(file_id) OVER (PARTITION BY file_name, payload ORDER BY ingested_at, file_id)
               AS first_file_id,
           if(file_id = first_file_id, 'new', 'repeat') AS status
    FROM order_files
"""

PARSE_ORDER_TIMES = f"""
    SELECT record_id, instant AS order_ts, instant > ingested_at AS in_future FROM {PARSED_ORDERS}
"""

COERCE_ORDER_NUMBERS = f"""
    SELECT record_id, try_cast(n AS INT) AS items, if(isfinite(x), x, NULL) AS amount_read,
           amount AS total_amount
    FROM {PARSED_ORDERS}
"""

VALIDATE_ORDERS = f"SELECT record_id, order_id, reason FROM {VALIDATED_ORDERS}"

INSERT_NEW_ORDERS = (
    f"SELECT * EXCLUDE (fits, outcome) FROM {FIRST_LOAD} WHERE outcome = 'inserted'"
)

REPLAY_UNKNOWN_CUSTOMER_REJECTS = f"""
    WITH first_load AS {FIRST_LOAD}
    SELECT record_id, order_id, customer_id, outcome FROM {_classify_orders_sql(
        "(SELECT * EXCLUDE (fits, outcome) FROM first_load WHERE outcome = 'still_unknown')",
        f"{_STORED_CUSTOMERS} UNION SELECT customer_id FROM {CUSTOMER_ARRIVALS}",
        f"{_STORED_ORDERS} UNION SELECT order_id FROM first_load WHERE outcome = 'inserted'",
    )}
"""

UNKNOWN_CUSTOMER_ORDERS = f"""
    SELECT * FROM (
        SELECT customer_external_id AS customer_id, count(DISTINCT record_id) AS records,
               count(DISTINCT nullif(order_id, '')) AS order_ids, min(ingested_at) AS first_seen,
               max(ingested_at) AS last_seen
        FROM order_records WHERE customer_external_id IS NOT NULL GROUP BY customer_external_id
    ) LEFT JOIN {CUSTOMER_ARRIVALS} USING (customer_id)
    WHERE customer_id NOT IN ({_STORED_CUSTOMERS})
"""

ORDER_ID_CONFLICTS = f"""
    SELECT order_id, bool_or(record_id IS NULL) AS is_stored, count(record_id) AS records,
           count(DISTINCT (customer_id, order_ts, activity_type, channel, items, total_amount,
                           currency)) AS variants
    FROM (FROM {VALID_ORDERS} UNION ALL BY NAME FROM order_activity)
    GROUP BY order_id HAVING count(*) > 1
"""

ORDERS_WITH_CUSTOMER_VERSION = f"""
    SELECT record_id, order_id, customer_id, order_ts,
           max(version) FILTER (valid_from <= order_ts) AS version,
           arg_max_null(country, version) FILTER (valid_from <= order_ts) AS country,
           arg_max_null(city, version) FILTER (valid_from <= order_ts) AS city,
           arg_max_null(country, version) AS latest_country
    FROM {VALID_ORDERS} LEFT JOIN ({CUSTOMER_HISTORY}) USING (customer_id) GROUP BY ALL
"""
