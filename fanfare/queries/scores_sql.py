"""DuckDB reference queries for `queries.scores`."""

from fanfare.queries.shared_sql import (
    AS_OF_MICROS,
    MICROS_PER_DAY,
    SCORE_COLUMNS,
    USD_ACTIVITY,
    SCORES,
    fan_summary,
    build_usd_activity_sql,
    build_scores_sql,
)

_SCORES_WITH_COUNTRY = f"(SELECT * FROM {SCORES} WHERE country IS NOT NULL)"
_RANK = "row_number() OVER (ORDER BY avg_fan_score DESC NULLS FIRST, fans_count DESC, country)::INT"

FAN_SCORES = f"""
    SELECT customer_id, first_name, last_name, email, country, recency_days, recency_score,
           freq_90d, freq_score, monetary_usd_180, monetary_score, engage_90d, engage_score,
           fan_score
    FROM {SCORES}
"""

FANBASE_BY_COUNTRY = (
    f"SELECT country, {fan_summary()} FROM {_SCORES_WITH_COUNTRY} GROUP BY country"
)

RANKED_COUNTRIES = f"SELECT {_RANK} AS rank, * FROM ({FANBASE_BY_COUNTRY})"

TOP_COUNTRIES = f"SELECT * FROM ({RANKED_COUNTRIES}) WHERE rank <= 10"

ACTIVE_FANBASE = f"""
    SELECT {_RANK} AS rank, * FROM (
        SELECT country, {fan_summary("active AND fan_score >= 60")},
               count(*) FILTER (NOT active) AS never_active
        FROM {_SCORES_WITH_COUNTRY} GROUP BY country
    ) WHERE fans_count > 0
"""

TOP_FANS_PER_COUNTRY = f"""
    SELECT country,
           row_number() OVER (
               PARTITION BY country ORDER BY fan_score DESC, monetary_usd_180 DESC, customer_id
           )::INT AS rank,
           customer_id, email, phone_e164, fan_score, monetary_usd_180
    FROM {_SCORES_WITH_COUNTRY} WHERE active AND fan_score >= 60 QUALIFY rank <= 10
"""

FAN_LEADERBOARD = f"""
    SELECT customer_id, country, fan_score, row_number() OVER board AS position,
           rank() OVER (ORDER BY fan_score DESC) AS world_rank,
           if(country IS NULL, NULL, rank() OVER (PARTITION BY country ORDER BY fan_score DESC))
               AS country_rank,
           (sum(spent) OVER board)::DECIMAL(35, 8) AS cumulative_usd
    FROM {SCORES} WINDOW board AS (ORDER BY fan_score DESC, spent DESC, customer_id)
"""

FANBASE_GEO_ROLLUP = f"""
    SELECT CASE grouping(country, state, city)
               WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
           country, state, city, count(*) AS customers, {fan_summary()}
    FROM {_SCORES_WITH_COUNTRY} GROUP BY ROLLUP (country, state, city)
"""

FAN_THRESHOLD_SWEEP = f"""
    SELECT threshold::INT AS threshold, country, {fan_summary("fan_score >= threshold")},
           coalesce(sum(spent) FILTER (fan_score >= threshold), 0)::DECIMAL(35, 8) AS fans_usd
    FROM (SELECT *, unnest(range(101)) AS threshold FROM {_SCORES_WITH_COUNTRY}) GROUP BY threshold, country
"""

FANBASE_BY_AGE_AND_CHANNEL = f"""
    WITH channels AS (
        SELECT customer_id, channel AS main_channel FROM {USD_ACTIVITY}
        WHERE t <= {AS_OF_MICROS} AND channel IS NOT NULL GROUP BY customer_id, channel
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
    )
    SELECT if(dob <= DATE '2025-07-01',
              date_sub('year', dob, DATE '2025-07-01') // 10 * 10, NULL)::INT AS age_band,
           main_channel, count(*) AS customers, {fan_summary()}
    FROM {SCORES} LEFT JOIN channels USING (customer_id) GROUP BY age_band, main_channel
"""


def _customer_snapshots_sql(days: str) -> str:
    return f"""(
        SELECT customer_id, country, midnight::DATE AS score_date, epoch_us(midnight) AS as_of
        FROM (SELECT *, unnest(generate_series({days})) AS midnight FROM core_customer)
        WHERE epoch_us(created_at) <= as_of
    )"""


_SNAPSHOTS = build_scores_sql(
    _customer_snapshots_sql("DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH")
)
_DAILY_RUNS = build_scores_sql(
    _customer_snapshots_sql("DATE '2025-06-25', DATE '2025-07-01', INTERVAL 1 DAY"),
    "a.customer_id = s.customer_id AND epoch_us(a.created_at) <= as_of",
)

FAN_SCORE_BACKFILL = (
    f"SELECT score_date, customer_id, {SCORE_COLUMNS} FROM {_SNAPSHOTS}"
)

INCREMENTAL_SCORE_REFRESH = (
    f"SELECT score_date, customer_id, {SCORE_COLUMNS} FROM {_DAILY_RUNS}"
)

FAN_MOVEMENT = f"""
    WITH fans AS (SELECT score_date, customer_id, country, fan_score >= 60 AS fan FROM {_SNAPSHOTS})
    SELECT now.score_date, now.country, count(*) FILTER (old.fan) AS fans_before,
           count(*) FILTER (now.fan AND old.fan IS NULL) AS joined,
           count(*) FILTER (now.fan AND NOT old.fan) AS gained,
           count(*) FILTER (old.fan AND NOT now.fan) AS lost,
           count(*) FILTER (now.fan) AS fans_after
    FROM fans now LEFT JOIN fans old
        ON old.customer_id = now.customer_id AND old.score_date = now.score_date - INTERVAL 1 MONTH
    WHERE now.country IS NOT NULL AND now.score_date > DATE '2024-07-01' GROUP BY ALL
"""

_INACTIVE_DAYS = f"""(
    SELECT *, {AS_OF_MICROS} + days * {MICROS_PER_DAY} AS as_of FROM (
        SELECT customer_id, fan_score AS score_now, unnest(range(200)) AS days
        FROM {SCORES} WHERE active AND fan_score >= 60
    )
)"""

FAN_EXPIRY = f"""
    SELECT customer_id, score_now AS fan_score, min(days)::INT AS days_left,
           DATE '2025-07-01' + days_left AS expires_on
    FROM {build_scores_sql(_INACTIVE_DAYS, f"a.customer_id = s.customer_id AND a.t <= {AS_OF_MICROS}")} later
    WHERE later.fan_score < 60 GROUP BY customer_id, score_now
"""

_PURCHASES = f"""(
    SELECT order_id, customer_id, order_ts, t AS as_of FROM {USD_ACTIVITY}
    WHERE bought AND customer_id IS NOT NULL
)"""

SCORE_AT_PURCHASE = f"""
    SELECT order_id, customer_id, order_ts, {SCORE_COLUMNS}
    FROM {build_scores_sql(_PURCHASES, "a.customer_id = s.customer_id AND a.t < as_of")}
"""

_SEED_RATES = """(
    FROM (VALUES ('USD', 1.000000), ('GBP', 1.25), ('EUR', 1.1), ('INR', 0.012), ('AUD', 0.65),
                 ('CAD', 0.75)) seed(currency_code, rate_to_usd)
)"""
SCORES_AT_SEED_RATES = build_scores_sql(
    f"(SELECT *, {AS_OF_MICROS} AS as_of FROM core_customer)",
    activity=build_usd_activity_sql(_SEED_RATES),
)

REFRESH_CURRENCY_RATES = f"""
    SELECT customer_id, old.monetary_usd_180 AS old_usd, new.monetary_usd_180 AS new_usd,
           old.fan_score AS old_score, new.fan_score AS new_score,
           CASE WHEN (old_score >= 60) = (new_score >= 60) THEN 'none'
                WHEN new_score >= 60 THEN 'gained' ELSE 'lost' END AS fan_change
    FROM {SCORES} old JOIN {SCORES_AT_SEED_RATES} new USING (customer_id) WHERE old_usd <> new_usd
"""

UNRATED_CURRENCY_EXPOSURE = f"""
    WITH exposures AS (
        SELECT customer_id, currency, {AS_OF_MICROS} AS as_of, count(*) AS purchases,
               sum(total_amount) AS amount
        FROM {USD_ACTIVITY}
        WHERE bought AND rate_to_usd IS NULL AND customer_id IS NOT NULL
          AND t BETWEEN {AS_OF_MICROS} - 180 * {MICROS_PER_DAY} AND {AS_OF_MICROS}
        GROUP BY customer_id, currency
    ), zeroed AS (
        SELECT customer_id, x.currency, t, bought,
               if(a.currency IS NOT DISTINCT FROM x.currency, 0, usd) AS usd
        FROM exposures x JOIN {USD_ACTIVITY} a USING (customer_id)
    )
    SELECT currency, sum(purchases)::BIGINT AS purchases, count(*) AS customers,
           sum(amount)::DECIMAL(28, 2) AS amount, count(*) FILTER (real.fan_score >= 60) AS fans,
           count(*) FILTER (real.fan_score >= 60 AND less.fan_score < 60) AS dependent_fans
    FROM {build_scores_sql(
        "exposures",
        "a.customer_id = s.customer_id AND a.currency IS NOT DISTINCT FROM s.currency",
        "zeroed",
    )} less JOIN {SCORES} real USING (customer_id)
    GROUP BY currency
"""
