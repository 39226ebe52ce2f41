"""DuckDB reference queries for the results of `queries.streams` once all input is consumed."""

from fanfare.queries.orders_sql import CUSTOMER_ARRIVALS
from fanfare.queries.shared_sql import (
    MICROS_PER_DAY,
    SCORE_COLUMNS,
    USD_ACTIVITY,
    SCORES,
    VALID_ORDERS,
    VALIDATED_ORDERS,
)

_MICROS_PER_HOUR = MICROS_PER_DAY // 24

STREAM_FAN_SCORES = (
    f"SELECT customer_id, country, {SCORE_COLUMNS} FROM {SCORES} WHERE active"
)

STREAM_COUNTRY_REVENUE = f"""
    SELECT day AS activity_day, country, count(*) FILTER (bought) AS purchases,
           count(*) FILTER (NOT bought) AS engagements,
           coalesce(sum(usd) FILTER (bought), 0)::DECIMAL(35, 8) AS usd
    FROM {USD_ACTIVITY} LEFT JOIN core_customer USING (customer_id) GROUP BY ALL
"""

STREAM_REJECT_MONITOR = f"""
    SELECT period_start, outcome, count(*) AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY period_start) AS share
    FROM (
        SELECT make_timestamptz((epoch_us(ingested_at) // {_MICROS_PER_HOUR} - unnest(range(6))) * {_MICROS_PER_HOUR})
                   AS period_start,
               coalesce(reason, 'valid') AS outcome
        FROM {VALIDATED_ORDERS}
    ) GROUP BY period_start, outcome
"""

STREAM_ORDERS_AWAIT_CUSTOMERS = f"""
    SELECT record_id, order_id, customer_id,
           CASE WHEN customer_arrived_at <= created_at THEN 'immediate'
                WHEN customer_arrived_at <= created_at + INTERVAL 72 HOUR THEN 'released'
                ELSE 'expired' END AS outcome,
           CASE outcome WHEN 'immediate' THEN created_at WHEN 'released' THEN customer_arrived_at
                ELSE created_at + INTERVAL 72 HOUR END AS decided_at
    FROM {VALID_ORDERS} LEFT JOIN {CUSTOMER_ARRIVALS} USING (customer_id)
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM core_customer)
"""

STREAM_ACTIVITY_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) AS gap
        FROM {USD_ACTIVITY} WHERE customer_id IS NOT NULL
    ), visits AS (
        SELECT *, count(*) FILTER (gap > {_MICROS_PER_HOUR // 2}) OVER (PARTITION BY customer_id ORDER BY t)
                      AS visit
        FROM gaps
    )
    SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end,
           count(*) AS activities, count(*) FILTER (bought) AS purchases,
           coalesce(sum(usd) FILTER (bought), 0)::DECIMAL(35, 8) AS usd
    FROM visits GROUP BY customer_id, visit
"""

STREAM_LAPSE_ALERTS = f"""
    SELECT customer_id, order_ts AS last_activity,
           make_timestamptz(epoch_us(order_ts) + 90 * {MICROS_PER_DAY}) AS lapsed_at,
           lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS returned_at
    FROM (SELECT DISTINCT customer_id, order_ts FROM order_activity WHERE customer_id IS NOT NULL)
    QUALIFY lapsed_at < coalesce(returned_at, (SELECT max(order_ts) FROM order_activity))
"""
