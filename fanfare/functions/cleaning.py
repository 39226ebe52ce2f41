"""Cleaning functions for the fields of a raw customer record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fanfare.functions.text import WHITE_SPACE, null_if_empty, strip, title_case

KEY_PREFIX = "user-"

# Uppercase aliases that are normalized to the full country name.
UNITED_STATES_SPELLINGS = ("USA", "U.S.A", "U.S.")
UNITED_STATES = "United States"


def customer_key(source_id: Column) -> Column:
    return F.concat(F.lit(KEY_PREFIX), source_id)


def clean_name(raw: Column) -> Column:
    """Trim and title-case a name. Empty input becomes null; whitespace-only becomes empty."""
    return title_case(strip(null_if_empty(raw)))


def clean_country(raw: Column) -> Column:
    """Strip and spell out the United States. Empty text gives null, blank text empty text."""
    country = strip(null_if_empty(raw))
    return F.when(
        F.upper(country).isin(*UNITED_STATES_SPELLINGS), UNITED_STATES
    ).otherwise(country)


def clean_email(raw: Column) -> Column:
    """Trim and lowercase an email; null unless it matches name@domain.tld with no whitespace."""
    part_pattern = f"[^@{WHITE_SPACE}]+"
    return F.lower(
        _extract_full_match(raw, rf"{part_pattern}@{part_pattern}\.{part_pattern}")
    )


def parse_birth_date(raw: Column) -> Column:
    """Parse a valid year-month-day date, padded or not. A plain cast would also accept `1990`."""
    return _extract_full_match(raw, r"(?!0000)\d{4}-\d\d?-\d\d?").try_cast("date")


def _extract_full_match(raw: Column, pattern: str) -> Column:
    """Return the trimmed string if it fully matches `pattern`, otherwise null."""
    padding = f"[{WHITE_SPACE}]*+"
    return F.nullif(
        F.regexp_extract(raw, rf"\A{padding}({pattern}){padding}\z", 1), F.lit("")
    )
