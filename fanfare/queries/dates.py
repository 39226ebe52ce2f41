"""Reporting dates for the built-in queries. The library itself takes all dates as arguments."""

from __future__ import annotations

from datetime import date, timedelta

from fanfare.functions.times import midnight, month_starts

REPORT_DAY = date(2025, 7, 1)
AS_OF = midnight(REPORT_DAY)

# The feeds arrive in the two weeks after the report day; restart simulations stop at the midpoint.
FEEDS_MIDPOINT = midnight(date(2025, 7, 8))
FEEDS_END = midnight(date(2025, 7, 15))

YEAR_BEFORE = date(2024, 7, 1)
SNAPSHOT_DAYS = month_starts(YEAR_BEFORE, REPORT_DAY)
REFRESH_DAYS = [
    REPORT_DAY - timedelta(days=days_ago) for days_ago in reversed(range(7))
]

# The first and the last complete month of activity.
FIRST_MONTH = date(2024, 1, 1)
LAST_MONTH = date(2025, 6, 1)

# Models are trained on data up to these cutoffs and evaluated on later data.
MODEL_CUTOFF = midnight(date(2025, 4, 2))
FORECAST_START = date(2025, 6, 3)
