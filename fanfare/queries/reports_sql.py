"""DuckDB SQL equivalents of the queries in `queries.reports` that have exact results."""

from fanfare.queries.shared_sql import AS_OF_MICROS, MICROS_PER_DAY, USD_ACTIVITY

REVENUE_CUBE = f"""
    SELECT grouping(month, country, channel)::INT AS rolled_up, month, country, channel,
           count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
           sum(items)::BIGINT AS items, sum(usd)::DECIMAL(35, 8) AS usd
    FROM {USD_ACTIVITY} LEFT JOIN core_customer USING (customer_id)
    WHERE bought GROUP BY CUBE (month, country, channel) HAVING count(*) > 0
"""


def _grade_sql(metric: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {metric}) - 1) // count(*) OVER ())::INT"


RFM_SEGMENTS = f"""
    SELECT *, {_grade_sql("last_purchase")} AS recency_grade, {_grade_sql("purchases")} AS frequency_grade,
           {_grade_sql("usd")} AS monetary_grade
    FROM (
        SELECT customer_id, max(order_ts) AS last_purchase, count(*) AS purchases,
               sum(usd)::DECIMAL(35, 8) AS usd
        FROM {USD_ACTIVITY} WHERE bought AND customer_id IS NOT NULL AND t <= {AS_OF_MICROS} GROUP BY customer_id
    )
"""

PURCHASE_OUTLIERS = f"""
    WITH bought AS (SELECT * FROM {USD_ACTIVITY} WHERE bought AND customer_id IS NOT NULL AND usd > 0),
    sorted AS (SELECT customer_id, list(usd ORDER BY usd) AS values FROM bought GROUP BY ALL),
    medians AS (
        SELECT customer_id, len(values) AS purchases,
               values[(purchases + 1) // 2] + values[purchases // 2 + 1] AS twice
        FROM sorted
    )
    SELECT order_id, customer_id, usd::DECIMAL(35, 8) AS usd, purchases,
           twice::DOUBLE / 2 AS median_usd, usd::DOUBLE / median_usd AS ratio
    FROM bought JOIN medians USING (customer_id) WHERE purchases >= 5 AND usd > twice * 5
"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT customer_id,
               date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS cohort_month,
               unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
                   AS month
        FROM core_customer
    )
    SELECT cohort_month, month AS activity_month,
           date_diff('month', cohort_month, month)::INT AS months_since,
           count(DISTINCT customer_id) AS cohort_size,
           count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS active_customers,
           count(DISTINCT customer_id) FILTER (bought) AS buyers,
           coalesce(sum(usd) FILTER (bought), 0)::DECIMAL(35, 8) AS usd,
           active_customers / cohort_size AS retention
    FROM members LEFT JOIN {USD_ACTIVITY} USING (customer_id, month)
    WHERE month >= cohort_month GROUP BY cohort_month, month
"""

ENGAGEMENT_CONVERSION = f"""
    SELECT e.month, e.activity_type, e.channel, count(*) AS engagements,
           count(*) FILTER (p.t - e.t <= 30 * {MICROS_PER_DAY}) AS converted,
           avg((p.t - e.t) / 1e6) FILTER (p.t - e.t <= 30 * {MICROS_PER_DAY}) AS mean_wait_seconds
    FROM (FROM {USD_ACTIVITY} WHERE NOT bought AND customer_id IS NOT NULL) e
    ASOF LEFT JOIN (FROM {USD_ACTIVITY} WHERE bought) p ON e.customer_id = p.customer_id AND e.t < p.t
    GROUP BY ALL
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
    WITH days AS (
        SELECT customer_id, country,
               unnest(generate_series(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 DAY))
                   AS midnight
        FROM core_customer WHERE country IS NOT NULL
    ), seen AS (
        SELECT d.*, bought, t >= epoch_us(midnight) - 90 * {MICROS_PER_DAY} AS recent
        FROM days d LEFT JOIN {USD_ACTIVITY} a ON a.customer_id = d.customer_id
         AND t BETWEEN epoch_us(midnight) - 180 * {MICROS_PER_DAY} AND epoch_us(midnight)
    )
    SELECT midnight::DATE AS as_of_day, country,
           count(DISTINCT customer_id) FILTER (recent) AS active_90d,
           count(DISTINCT customer_id) FILTER (recent AND NOT bought) AS engaged_90d,
           count(DISTINCT customer_id) FILTER (bought) AS buyers_180d
    FROM seen GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = f"""
    SELECT month, channel, count(*) AS activities, count(*) FILTER (delay > 86400) AS late,
           median(delay) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay,
           max(delay) AS max_delay
    FROM (SELECT *, (epoch_us(created_at) - t) / 1e6 AS delay FROM {USD_ACTIVITY}) GROUP BY ALL
"""
