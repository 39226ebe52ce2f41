"""Parse item counts and amounts from raw strings. Non-numeric input is parsed as 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fanfare.functions.text import WHITE_SPACE

# ASCII digits, optionally separated by single underscores. The format is validated before casting
# because Spark's cast also accepts Java literals such as 1d and 0x1p3.
_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"

_INT_RANGE = (-(2**31), 2**31 - 1)


def parse_count(text: Column) -> Column:
    """Parse an integer of any size as a double, so range checks can detect oversized values."""
    return F.when(_matches_number(text, _DIGITS), _to_double(text)).otherwise(0.0)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string to the nearest double, preserving infinities and NaN."""
    infinity = F.when(text.contains("-"), float("-inf")).otherwise(float("inf"))
    return (
        F.when(_matches_number(text, _DECIMAL), _to_double(text))
        .when(_matches_number(text, "inf|infinity"), infinity)
        .when(_matches_number(text, "nan"), float("nan"))
        .otherwise(0.0)
    )


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return F.when(F.abs(number) < float("inf"), number)


def to_int(count: Column) -> Column:
    """Cast the count to int, returning null on overflow."""
    return F.when(count.between(*_INT_RANGE), count.cast("int"))


def round_to_cents(amount: Column) -> Column:
    """Round the double's exact binary value to decimal(12,2), returning null on overflow.

    `round`, `bround` and casts use the shortest decimal representation instead, and would round
    2.675 to 2.68 even though its binary value is slightly below 2.675.
    """
    return F.call_function(
        "format_number", finite_or_null(amount), F.lit("0.00")
    ).try_cast("decimal(12,2)")


def _matches_number(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?i)\A[{WHITE_SPACE}]*+[+-]?(?:{pattern})[{WHITE_SPACE}]*+\z")


def _to_double(text: Column) -> Column:
    return F.regexp_replace(text, f"[_{WHITE_SPACE}]", "").try_cast("double")
