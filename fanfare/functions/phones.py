"""Normalize phone numbers to E.164 and validate them against a table of numbering plans."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.text import WHITE_SPACE

MAX_DIGITS = 15
# Calling codes have at most three digits and none is a prefix of another.
MAX_PLANS = 1000


@dataclass(frozen=True)
class PhonePlans:
    """Mapping from calling code to a regex for the national number.

    The plans are combined into one constant regex, which Spark compiles once per task.
    Joining to the plans table would recompile a pattern for almost every row.
    """

    national_patterns: Mapping[str, str]

    @classmethod
    def from_table(cls, plans: DataFrame) -> PhonePlans:
        """Load plans from a DataFrame with `calling_code` and `national_pattern` columns."""
        rows = plans.select("calling_code", "national_pattern").head(MAX_PLANS + 1)
        if len(rows) > MAX_PLANS:
            raise ValueError(f"there can be at most {MAX_PLANS} calling codes")
        return cls(dict(sorted(rows)))

    def with_e164(self, records: DataFrame) -> DataFrame:
        """Add `phone_e164` to raw customer records."""
        return records.withColumn("phone_e164", self.e164(F.col("phone")))

    def e164(self, raw: Column) -> Column:
        """Return the number in E.164 format, or null if it is invalid."""
        plan_pattern = _build_alternation(
            f"{re.escape(code)}(?:{pattern})"
            for code, pattern in self.national_patterns.items()
        )
        return _extract_or_null(
            _strip_separators(raw), rf"\A(\+(?=\d{{1,{MAX_DIGITS}}}\z){plan_pattern})\z"
        )

    def calling_code(self, raw: Column) -> Column:
        """Extract the calling code; null if the code is unknown or the number is malformed."""
        code_pattern = _build_alternation(map(re.escape, self.national_patterns))
        return _extract_or_null(_strip_separators(raw), rf"\A\+({code_pattern})\d*+\z")

    def status(self, raw: Column) -> Column:
        """Return `valid`, or the reason for the first validation failure."""
        number = _strip_separators(raw)
        return (
            F.when(F.coalesce(number, F.lit("")) == "", "missing")
            .when(~number.rlike(r"\A\+\d++\z"), "bad_format")
            .when(self.calling_code(raw).isNull(), "unknown_code")
            .when(self.e164(raw).isNull(), "invalid_number")
            .otherwise("valid")
        )


def _strip_separators(raw: Column) -> Column:
    return F.regexp_replace(raw, f"[-./(){WHITE_SPACE}]", "")


def _build_alternation(patterns: Iterable[str]) -> str:
    never_match = "(?!)"
    return f"(?:{'|'.join(patterns) or never_match})"


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
