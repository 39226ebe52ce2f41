"""DuckDB SQL equivalents of `queries.reads`."""

from fanfare.queries.scores_sql import FAN_SCORES
from fanfare.queries.shared_sql import ACTIVITY_OUTPUT_COLUMNS, CUSTOMER_OUTPUT_COLUMNS

LIST_CUSTOMERS = rf"""
    SELECT request_id, position, {CUSTOMER_OUTPUT_COLUMNS} FROM (
        SELECT request_id, coalesce(page, 1)::BIGINT AS number, coalesce(page_size, 20) AS size,
               c.*, row_number() OVER (PARTITION BY request_id ORDER BY customer_id) AS position
        FROM customer_searches s JOIN core_customer c
          ON (coalesce(s.country, '') = '' OR c.country ILIKE '%' || s.country || '%' ESCAPE '\')
         AND (coalesce(q, '') = '' OR first_name ILIKE '%' || q || '%' ESCAPE '\'
              OR last_name ILIKE '%' || q || '%' ESCAPE '\'
              OR email ILIKE '%' || q || '%' ESCAPE '\')
    ) WHERE number >= 1 AND size >= 1 AND position BETWEEN (number - 1) * size + 1 AND number * size
"""

LAST_ACTIVITIES = f"""
    SELECT position, {ACTIVITY_OUTPUT_COLUMNS} FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts DESC, order_id)::INT
                      AS position
        FROM order_activity WHERE customer_id IS NOT NULL
    ) WHERE position <= 5
"""

CUSTOMER_PROFILE = f"""
    WITH recent AS (
        SELECT customer_id,
               list(struct_pack(order_id, customer_id, order_ts, activity_type, channel, items,
                                total_amount, currency) ORDER BY position) AS activities
        FROM ({LAST_ACTIVITIES}) GROUP BY customer_id
    )
    SELECT request_id, profile, coalesce(activities, []) AS last_5_activities
    FROM customer_lookups
    JOIN (SELECT {CUSTOMER_OUTPUT_COLUMNS} FROM core_customer) profile USING (customer_id)
    LEFT JOIN recent USING (customer_id)
"""

CUSTOMER_SCORE = f"""
    SELECT request_id, s.*
    FROM customer_lookups l JOIN ({FAN_SCORES}) s ON l.customer_id = s.customer_id
"""

LIST_ORDERS = f"""
    SELECT request_id, position, {ACTIVITY_OUTPUT_COLUMNS} FROM (
        SELECT request_id, a.*,
               row_number() OVER (PARTITION BY request_id ORDER BY order_ts DESC, order_id)::INT
                   AS position
        FROM order_searches s JOIN order_activity a
          ON (coalesce(s.customer_id, '') = '' OR a.customer_id = s.customer_id)
         AND (coalesce(s.activity_type, '') = '' OR a.activity_type = s.activity_type)
         AND (from_ts IS NULL OR order_ts >= from_ts) AND (to_ts IS NULL OR order_ts <= to_ts)
    ) WHERE position <= 1000
"""

EXPORT_CUSTOMER_PROFILES = f"""
    SELECT customer_id, first_name, last_name, email, dob::VARCHAR AS dob,
           coalesce(position, 0) AS position, order_id, order_ts, activity_type, total_amount
    FROM core_customer LEFT JOIN ({LAST_ACTIVITIES}) USING (customer_id)
"""
