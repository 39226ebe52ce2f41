"""DuckDB reference queries for `queries.steps`."""

from fanfare.queries.customers_sql import LANDED_PAGES, UPSERT_CUSTOMERS
from fanfare.queries.orders_sql import COERCE_ORDER_NUMBERS, FIRST_LOAD
from fanfare.queries.scores_sql import FANBASE_BY_COUNTRY, SCORES_AT_SEED_RATES
from fanfare.queries.shared_sql import (
    AS_OF_MICROS,
    REJECT_CONDITIONS,
    CLEANED_CUSTOMERS,
    CUSTOMER_STATES,
    MICROS_PER_DAY,
    FEED_RECORDS,
    USD_ACTIVITY,
    PARSED_ORDERS,
    SCORES,
    ACTIVITY_OUTPUT_COLUMNS,
    CUSTOMER_OUTPUT_COLUMNS,
    VALIDATED_ORDERS,
    fan_summary,
)

_RAW_JSON = """
    to_json(struct_pack(order_id, customer_external_id, order_ts, activity_type, channel, items,
                        total_amount, currency))::VARCHAR
"""
_LAST_ACTIVITY = "make_timestamptz(last_t) AS last_activity"


def _build_raw_and_cleaned_sql(**raw_fields: str) -> str:
    raw_columns = ", ".join(f"raw.{name} AS raw_{name}" for name in raw_fields.values())
    return f"SELECT raw.record_id, {raw_columns}, {', '.join(raw_fields)} FROM {CLEANED_CUSTOMERS}"


def _build_rule_violations_sql(reason: str, fields: str) -> str:
    return f"SELECT record_id, {fields} FROM {PARSED_ORDERS} WHERE {REJECT_CONDITIONS[reason]}"


LAND_JSON_PAGES = f"SELECT page_id, ingested_at, payload FROM {LANDED_PAGES}"

REJECT_LOG = f"""
    SELECT record_id, 'order_records' AS context, order_id AS natural_key,
           coalesce(reason, 'unknown_customer') AS reason, {_RAW_JSON} AS payload,
           ingested_at AS rejected_at
    FROM {VALIDATED_ORDERS} v
    WHERE v.reason IS NOT NULL
       OR record_id IN (SELECT record_id FROM {FIRST_LOAD} WHERE outcome = 'still_unknown')
"""

LAYERED_TABLES = f"""
    SELECT country, {fan_summary()} FROM {SCORES_AT_SEED_RATES}
    WHERE country IS NOT NULL GROUP BY country
"""

DETECT_CUSTOMER_CHANGES = f"""
    SELECT customer_id, old.updated_at AS previously_updated_at, new.updated_at
    FROM core_customer old JOIN ({UPSERT_CUSTOMERS}) new USING (customer_id)
    WHERE old.updated_at <> new.updated_at
"""

CHECK_CUSTOMER_EXISTS = """
    SELECT DISTINCT record_id, order_id, customer_external_id
    FROM order_records ANTI JOIN core_customer ON customer_external_id = customer_id
    WHERE customer_external_id IS NOT NULL
"""

CHECK_UNIQUE_KEYS = f"""
    SELECT key, value, count(*) AS occurrences FROM (
        SELECT unnest(['customer_id', 'email']) AS key, unnest([customer_id, email]) AS value
        FROM {CUSTOMER_STATES}
        UNION ALL SELECT 'order_id', order_id FROM order_activity
        UNION ALL SELECT 'order_id', order_id FROM (SELECT DISTINCT * FROM order_records)
    ) WHERE value IS NOT NULL GROUP BY ALL HAVING occurrences > 1
"""

FLATTEN_CUSTOMERS = f"SELECT * EXCLUDE (ingested_at, turn) FROM {FEED_RECORDS}"
CUSTOMER_KEYS = _build_raw_and_cleaned_sql(customer_id="id")
CLEAN_NAMES = _build_raw_and_cleaned_sql(first_name="first_name", last_name="last_name")
CLEAN_EMAILS = _build_raw_and_cleaned_sql(email="email")
CLEAN_COUNTRIES = _build_raw_and_cleaned_sql(country="country")
PARSE_BIRTH_DATES = _build_raw_and_cleaned_sql(dob="birth_date")

RULE_ORDER_ID = _build_rule_violations_sql("missing_order_id", "order_id")
RULE_ACTIVITY_TYPE = _build_rule_violations_sql(
    "invalid_activity_type", "activity_type"
)
RULE_TIMESTAMP = _build_rule_violations_sql("invalid_order_ts", "order_ts")
RULE_NOT_FUTURE = _build_rule_violations_sql("order_ts_in_future", "order_ts")
RULE_PURCHASE = _build_rule_violations_sql(
    "purchase_invalid_amount_items", "items, total_amount"
)
RULE_NON_PURCHASE = _build_rule_violations_sql(
    "non_purchase_has_amount_items", "items, total_amount"
)
COERCE_NUMBERS = f"SELECT record_id, items, amount_read FROM ({COERCE_ORDER_NUMBERS})"
ROUND_AMOUNTS = (
    f"SELECT record_id, amount_read, total_amount FROM ({COERCE_ORDER_NUMBERS})"
)
RECORDS_TO_JSON = (
    f"SELECT DISTINCT record_id, {_RAW_JSON} AS payload FROM order_records"
)

JOIN_CURRENCY_RATES = f"SELECT order_id, currency, rate_to_usd FROM {USD_ACTIVITY}"
CONVERT_TO_USD = f"""
    SELECT order_id, total_amount, currency, usd::DECIMAL(35, 8) AS usd FROM {USD_ACTIVITY} WHERE bought
"""
LAST_ACTIVITY = f"SELECT customer_id, {_LAST_ACTIVITY} FROM {SCORES} WHERE active"
FREQUENCY_90D = f"SELECT customer_id, freq_90d FROM {SCORES} WHERE active"
ENGAGEMENT_90D = f"SELECT customer_id, engage_90d FROM {SCORES} WHERE active"
SPEND_180D = f"SELECT customer_id, monetary_usd_180 FROM {SCORES} WHERE active"
JOIN_CUSTOMER_ACTIVITY = f"""
    SELECT customer_id, {_LAST_ACTIVITY}, freq_90d, monetary_usd_180, engage_90d FROM {SCORES}
"""
RECENCY_DAYS = f"SELECT customer_id, recency_days FROM {SCORES}"
RECENCY_SCORE = f"SELECT customer_id, recency_score FROM {SCORES}"
COMPONENT_SCORES = (
    f"SELECT customer_id, freq_score, monetary_score, engage_score FROM {SCORES}"
)
WEIGHTED_SCORE = f"SELECT customer_id, fan_score FROM {SCORES}"
SELECT_FANS = f"""
    SELECT customer_id, country, fan_score, fan_score >= 60 AS is_fan
    FROM {SCORES} WHERE country IS NOT NULL
"""
FAN_COUNT = f"SELECT country, fans_count FROM ({FANBASE_BY_COUNTRY})"
FAN_AVERAGE = f"SELECT country, avg_fan_score FROM ({FANBASE_BY_COUNTRY})"
FAN_MEDIAN = f"SELECT country, median_fan_score FROM ({FANBASE_BY_COUNTRY})"

FILTER_BY_COUNTRY = "SELECT * FROM core_customer WHERE country ILIKE '%united%'"
SEARCH_CUSTOMERS = """
    SELECT * FROM core_customer
    WHERE first_name ILIKE '%an%' OR last_name ILIKE '%an%' OR email ILIKE '%an%'
"""
PAGINATE_CUSTOMERS = f"""
    SELECT (row_number() OVER (ORDER BY customer_id) + 19) // 20 AS page, {CUSTOMER_OUTPUT_COLUMNS}
    FROM core_customer
"""
LOOKUP_BY_KEY = (
    "SELECT * FROM core_customer SEMI JOIN customer_lookups USING (customer_id)"
)
FILTER_ORDERS = f"""
    SELECT * FROM order_activity
    WHERE activity_type = 'purchase' AND epoch_us(order_ts) BETWEEN {AS_OF_MICROS} - 90 * {MICROS_PER_DAY} AND {AS_OF_MICROS}
"""
LATEST_ORDERS = f"""
    SELECT {ACTIVITY_OUTPUT_COLUMNS} FROM (FROM order_activity ORDER BY order_ts DESC, order_id LIMIT 1000)
"""
FORMAT_ISO_OUTPUT = f"SELECT {ACTIVITY_OUTPUT_COLUMNS} FROM order_activity"
