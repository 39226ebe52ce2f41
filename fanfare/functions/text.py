"""Unicode-aware string functions for cases that Spark's built-ins do not handle correctly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes, without brackets. Whitespace includes the four ASCII separator controls.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
CASED_LETTER = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_WHITE_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE_CHARACTERS))


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, so o'BRIEN becomes O'Brien (`initcap` returns O'brien)."""
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{CASED_LETTER}]+|[^{CASED_LETTER}]+"), 0
    )
    capitalized = F.concat(
        F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2)))
    )
    return F.when(text.rlike(r"\A[A-Za-z]*+\z"), capitalized).otherwise(
        F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
    )


def fold_case(text: Column) -> Column:
    """Case-fold per character; `lower` alone expands İ and special-cases a final Σ."""
    return F.lower(F.translate(text, "İΣς", "iσσ"))


def contains_pattern(fragment: Column) -> Column:
    """Build a LIKE pattern that matches case-folded text containing `fragment`.

    In the fragment, % matches any string, _ matches one character, and a backslash escapes the
    next character. Spark rejects a backslash before a non-special character, so it is removed.
    """
    pattern = F.concat(F.lit("%"), fragment, F.lit("%"))
    return fold_case(F.regexp_replace(pattern, r"(\\[%_\\])|\\", "$1"))
