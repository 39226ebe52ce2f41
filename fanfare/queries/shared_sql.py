"""DuckDB SQL fragments shared by the `_sql` modules.

Each rule is implemented as directly as possible, without the scalability optimisations of the
Spark plans, so that the SQL serves as an independent reference for their results.
"""

from __future__ import annotations

MICROS_PER_DAY = 86_400_000_000
AS_OF_MICROS = "epoch_us(TIMESTAMP '2025-07-01')"
ATTRIBUTE_COLUMNS = (
    "first_name, last_name, email, phone_e164, country, state, city, postcode, dob"
)
SCORE_COLUMNS = "recency_days, freq_90d, monetary_usd_180, engage_90d, fan_score"

_WHITESPACE_CHARS = r"\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}"


def build_usd_activity_sql(rates: str = "currency_rates") -> str:
    """Build SQL for activity with epoch microseconds `t`, UTC `day` and `month`, and `usd`."""
    return f"""(
        SELECT a.*, rate_to_usd, epoch_us(order_ts) AS t, make_timestamp(t)::DATE AS day,
               date_trunc('month', day)::DATE AS month, activity_type = 'purchase' AS bought,
               total_amount::DECIMAL(20, 2) * coalesce(rate_to_usd, 1) AS usd
        FROM order_activity a LEFT JOIN {rates} r ON currency = currency_code
    )"""


def build_scores_sql(
    source: str,
    join_condition: str = "a.customer_id = s.customer_id",
    activity: str = "",
) -> str:
    """Build SQL that scores each `source` row `s` at its `as_of` from the joined activity `a`."""
    # 35 f/10 + 25 e/10 + 25 m/(500 USD) + 15 r/(90 days), over a common denominator of 30 days.
    numerator = f"(35 * f + 25 * e) * 3 * {MICROS_PER_DAY} + 1296 * m + 5 * r"
    return f"""(
        WITH measured AS (
            SELECT s.*, max(a.t) AS last_t, count(*) FILTER (a.t >= as_of - 90 * {MICROS_PER_DAY}) AS n,
                   count(*) FILTER (a.t >= as_of - 90 * {MICROS_PER_DAY} AND NOT a.bought) AS engaged,
                   coalesce(sum(a.usd) FILTER (a.t >= as_of - 180 * {MICROS_PER_DAY} AND a.bought), 0) AS spent
            FROM {source} s LEFT JOIN {activity or build_usd_activity_sql()} a ON {join_condition} AND a.t <= as_of
            GROUP BY ALL
        ), capped AS (
            SELECT *, last_t IS NOT NULL AS active,
                   if(active, least(n, 10), 10)::HUGEINT AS f,
                   if(active, least(engaged, 10), 10)::HUGEINT AS e,
                   (if(active, least(spent, 500), 500) * 100000000)::HUGEINT AS m,
                   if(active, greatest(90 * {MICROS_PER_DAY} - (as_of - last_t), 0), 0)::HUGEINT AS r
            FROM measured
        )
        SELECT *,
            if(active, (as_of - last_t + {MICROS_PER_DAY // 2}) // {MICROS_PER_DAY}, 9999)::INT AS recency_days,
            {_build_rounded_ratio_sql("r", 90 * MICROS_PER_DAY, 6)} AS recency_score,
            if(active, n, NULL) AS freq_90d, {_build_rounded_ratio_sql("f", 10, 6)} AS freq_score,
            if(active, spent, NULL)::DECIMAL(35, 8) AS monetary_usd_180,
            {_build_rounded_ratio_sql("m", 500 * 10**8, 6)} AS monetary_score,
            if(active, engaged, NULL) AS engage_90d, {_build_rounded_ratio_sql("e", 10, 6)} AS engage_score,
            {_build_rounded_ratio_sql(numerator, 30 * MICROS_PER_DAY, 2)} AS fan_score
        FROM capped
    )"""


def fan_summary(fan_condition: str = "fan_score >= 60") -> str:
    """Build SQL aggregates for a group's fan count and its mean and median fan score."""
    scaled_score = "(fan_score::DECIMAL(9, 2) * 100)::BIGINT"
    fan_filter = f"FILTER ({fan_condition})"
    mean = _build_rounded_ratio_sql(
        f"sum({scaled_score}) {fan_filter}",
        f"100 * nullif(count(*) {fan_filter}, 0)",
        2,
    )
    return f"""
        count(*) {fan_filter} AS fans_count,
        {mean} AS avg_fan_score,
        (ceil(median({scaled_score}) {fan_filter})::BIGINT * 0.01)::DECIMAL(5, 2) AS median_fan_score
    """


def build_trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def _build_rounded_ratio_sql(numerator: str, denominator: int | str, scale: int) -> str:
    unscaled_value = (
        f"(2 * {10**scale} * ({numerator}) + {denominator}) // (2 * {denominator})"
    )
    precision = {2: 5, 6: 12}[scale]
    return f"(({unscaled_value})::BIGINT * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def _build_title_case_sql(column: str) -> str:
    tokens = rf"regexp_extract_all({build_trim_sql(f"nullif({column}, '')")}, '[\p{{Lu}}\p{{Ll}}]+|(?s).')"
    return f"array_to_string(list_transform({tokens}, lambda r: upper(r[1]) || lower(r[2:])), '')"


USD_ACTIVITY = build_usd_activity_sql()
SCORES = build_scores_sql(f"(SELECT *, {AS_OF_MICROS} AS as_of FROM core_customer)")

CUSTOMER_OUTPUT_COLUMNS = f"customer_id, {ATTRIBUTE_COLUMNS}::VARCHAR AS dob"
ACTIVITY_OUTPUT_COLUMNS = """
    order_id, customer_id,
    replace(strftime(make_timestamp(epoch_us(order_ts)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || '+00:00' AS order_ts,
    activity_type, channel, items, total_amount::DOUBLE AS total_amount, currency
"""

# Deduplicated, flattened raw records; `turn` is the sort key for arrival order.
FEED_RECORDS = """(
    SELECT DISTINCT * EXCLUDE (address), address.*, [epoch_us(ingested_at), record_id] AS turn
    FROM customer_records
)"""


def build_phone_parsing_sql(records: str) -> str:
    """Build SQL that adds the phone `status`, `calling_code` and `phone_e164` to raw records."""
    return rf"""(
        SELECT r.*, calling_code,
            CASE WHEN coalesce(number, '') = '' THEN 'missing'
                 WHEN NOT well_formed THEN 'bad_format'
                 WHEN calling_code IS NULL THEN 'unknown_code'
                 WHEN length(number) > 16
                   OR NOT regexp_full_match(number[length(calling_code) + 2:], national_pattern)
                 THEN 'invalid_number'
                 ELSE 'valid' END AS status,
            if(status = 'valid', number, NULL) AS phone_e164
        FROM (SELECT *, regexp_replace(phone, '[-./(){_WHITESPACE_CHARS}]', '', 'g') AS number,
                     regexp_full_match(number, '\+[0-9]+') AS well_formed FROM {records}) r
        LEFT JOIN phone_plans ON well_formed AND starts_with(number, '+' || calling_code)
    )"""


def build_cleaned_customers_sql(records: str) -> str:
    """Build SQL that cleans records with a non-null id, keeping the original record in `raw`."""
    email, country, birth_date = (
        build_trim_sql(f"raw.{name}") for name in ("email", "country", "birth_date")
    )
    email_part = f"[^@{_WHITESPACE_CHARS}]+"
    return rf"""(
        SELECT raw, turn, ingested_at, 'user-' || id AS customer_id,
            {_build_title_case_sql("first_name")} AS first_name, {_build_title_case_sql("last_name")} AS last_name,
            if(regexp_full_match({email}, '{email_part}@{email_part}\.{email_part}'), lower({email}), NULL) AS email,
            phone_e164,
            CASE WHEN upper({country}) IN ('USA', 'U.S.A', 'U.S.') THEN 'United States'
                 WHEN raw.country <> '' THEN {country} END AS country,
            state, city, postal_code AS postcode,
            if(regexp_full_match({birth_date}, '\d{{4}}-\d\d?-\d\d?') AND {birth_date} NOT LIKE '0000%',
               try_cast({birth_date} AS DATE), NULL) AS dob
        FROM {build_phone_parsing_sql(records)} raw WHERE id IS NOT NULL
    )"""


def build_customer_states_sql(records: str) -> str:
    """Build SQL that unions stored and cleaned rows, with state `now` and prior state `before`."""
    return f"""(
        SELECT *, struct_pack({ATTRIBUTE_COLUMNS}) AS now,
               lag(now) OVER (PARTITION BY customer_id ORDER BY turn) AS before
        FROM (
            SELECT customer_id, {ATTRIBUTE_COLUMNS}, []::BIGINT[] AS turn, created_at, updated_at
            FROM core_customer
            UNION ALL
            SELECT customer_id, {ATTRIBUTE_COLUMNS}, turn, ingested_at, ingested_at FROM {build_cleaned_customers_sql(records)}
        )
    )"""


CLEANED_CUSTOMERS = build_cleaned_customers_sql(FEED_RECORDS)
CUSTOMER_STATES = build_customer_states_sql(FEED_RECORDS)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d{8}|\d{4}-W\d\d-\d|\d{4}W\d{3}|\d{4}-?\d{3}"
_TIME_PATTERN = r"\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?|\d{4}(?:\d\d(?:[.,]\d+)?)?"
_OFFSET_PATTERN = r"[Zz]|[+-]\d\d(?::?\d\d)?"
_INTEGER_PATTERN = r"\d+(_\d+)*"

# Deduplicated raw orders with the parsed timestamp (`instant`), item count (`n`) and total (`x`).
# `amount` is the total rounded to two decimal places.
PARSED_ORDERS = rf"""(
    WITH pieces AS (
        SELECT DISTINCT *,
            regexp_extract(order_ts, '^({_DATE_PATTERN})\D({_TIME_PATTERN})({_OFFSET_PATTERN})$', ['d', 't', 'z']) AS p,
            replace(p['d'], '-', '') AS d,
            rpad(regexp_replace(p['t'], '\D', '', 'g'), 12, '0') AS t,
            rpad(regexp_replace(p['z'], '\D', '', 'g'), 4, '0') AS z,
            {build_trim_sql("items")} AS n_text, lower({build_trim_sql("total_amount")}) AS x_text
        FROM order_records
    ), numbers AS (
        SELECT *,
            CASE WHEN contains(d, 'W') THEN try_strptime(d, '%GW%V%u')
                 WHEN length(d) = 8 THEN try_strptime(d, '%Y%m%d')
                 ELSE try(make_date(d[:4]::INT, 1, 1) + (d[5:]::INT - 1)) END AS day,
            ((t[:2]::BIGINT * 60 + t[3:4]::BIGINT) * 60000000 + t[5:]::BIGINT) AS clock,
            (z[:2]::BIGINT * 60 + z[3:]::BIGINT)
                * if(p['z'] LIKE '-%', -60000000, 60000000) AS ahead,
            if(regexp_full_match(n_text, '[+-]?{_INTEGER_PATTERN}'),
               replace(n_text, '_', ''), '0')::DOUBLE AS n,
            if(regexp_full_match(x_text,
                '[+-]?(({_INTEGER_PATTERN}\.?|({_INTEGER_PATTERN})?\.{_INTEGER_PATTERN})(e[+-]?{_INTEGER_PATTERN})?|inf|infinity|nan)'),
               replace(x_text, '_', ''), '0')::DOUBLE AS x
        FROM pieces
    )
    SELECT *,
        CASE WHEN d IN (strftime(day, '%Y%m%d'), strftime(day, '%GW%V%u'), strftime(day, '%Y%j'))
              AND d >= '0001' AND t[3] < '6' AND t[5] < '6' AND clock <= {MICROS_PER_DAY}
              AND z < '24' AND z[3] < '6'
             THEN make_timestamptz(epoch_us(day) + clock - ahead) END AS instant,
        try_cast(printf('%.2f', x) AS DECIMAL(12, 2)) AS amount
    FROM numbers
)"""

# The failure condition of each validation rule, in evaluation order.
REJECT_CONDITIONS = {
    "missing_order_id": "coalesce(order_id, '') = ''",
    "invalid_activity_type": (
        "coalesce(activity_type, '') NOT IN ('purchase', 'wishlist', 'review', 'like')"
    ),
    "invalid_order_ts": "instant IS NULL",
    "order_ts_in_future": "instant > ingested_at",
    "purchase_invalid_amount_items": "activity_type = 'purchase' AND (n < 1 OR x < 0)",
    "non_purchase_has_amount_items": "activity_type <> 'purchase' AND (n <> 0 OR x <> 0)",
    "value_out_of_range": "n > 2147483647 OR amount IS NULL",
}
VALIDATED_ORDERS = f"""(
    SELECT *, CASE {" ".join(f"WHEN {condition} THEN '{reason}'" for reason, condition in REJECT_CONDITIONS.items())}
              END AS reason
    FROM {PARSED_ORDERS}
)"""
VALID_ORDERS = f"""(
    SELECT order_id, customer_external_id AS customer_id, instant AS order_ts, activity_type,
           channel, n::INT AS items, amount AS total_amount, currency,
           ingested_at AS created_at, record_id
    FROM {VALIDATED_ORDERS} WHERE reason IS NULL
)"""
