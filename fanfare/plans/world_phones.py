"""Normalise free-form phone numbers to E.164 using international numbering plans."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.phones import PhonePlans
from fanfare.functions.text import WHITE_SPACE, null_if_empty, strip
from fanfare.functions.world_plans import (
    ANY_NATIONAL_NUMBER,
    ASSIGNED_CODES,
    LENGTH_PLANS,
    NATIONAL_PLANS,
)
from fanfare.operators.projection import with_columns_once


class _FreeFormPlans(PhonePlans):
    def with_e164(self, records: DataFrame) -> DataFrame:
        """Add `phone_e164` using the same parsing rules as `normalise_phones`."""
        parsed = _with_parsed_number(records, "phone", "country")
        return parsed.select(
            *records.columns, self.e164(F.col("_number")).alias("phone_e164")
        )


_KNOWN_PATTERNS = LENGTH_PLANS | {
    plan.calling_code: plan.pattern for plan in NATIONAL_PLANS
}
_PERMISSIVE_PLANS = PhonePlans(
    dict.fromkeys(ASSIGNED_CODES, ANY_NATIONAL_NUMBER) | _KNOWN_PATTERNS
)

# Default numbering plans for customer loads when no plan table is provided.
WORLD_PLANS = _FreeFormPlans(_KNOWN_PATTERNS)

# Full-width, Arabic-Indic, Persian and Devanagari digits.
_NON_ASCII_ZERO_CODE_POINTS = (0xFF10, 0x0660, 0x06F0, 0x0966)
_NON_ASCII_DIGITS = "".join(
    chr(zero + digit) for zero in _NON_ASCII_ZERO_CODE_POINTS for digit in range(10)
)
# The keypad digit of each letter from a to z.
_KEYPAD_DIGITS = "22233344455566677778889999"

_EXTENSION_PATTERN = r"(?<=\d)[\s,;]*(?:extension|ext|x|#)[\s.:=]*(\d{1,7})#?\s*\z"
_FORMATTING_PATTERN = rf"\Atel:|[\p{{Pd}}./()\[\]（）{WHITE_SPACE}]"


def normalise_phones(
    records: DataFrame, phone_column: str = "phone", country_column: str = "country"
) -> DataFrame:
    """Add `phone_e164`, `calling_code`, `extension` and `status` columns.

    A number without a plus sign is parsed using the exit and trunk prefixes of the record's
    country. A trunk prefix after the calling code, as in +44 (0)20, is dropped, and vanity letters
    are converted to digits. `status` follows `PhonePlans`, but is `possible` for a calling code
    with no known plan, and `no_country` for a national number with a missing or unknown country.
    `phone_e164` is set only for `valid` numbers.
    """
    number = F.col("_number")
    permissive_status = _PERMISSIVE_PLANS.status(number)
    status = (
        F.when(number.rlike(r"\A\d+\z"), "no_country")
        .when(F.col("phone_e164").isNotNull(), "valid")
        .when(permissive_status == "valid", "possible")
        .otherwise(permissive_status)
    )
    parsed = _with_parsed_number(records, phone_column, country_column)
    return with_columns_once(
        parsed.withColumn("phone_e164", WORLD_PLANS.e164(number)),
        phone_e164=F.col("phone_e164"),
        calling_code=_PERMISSIVE_PLANS.calling_code(number),
        extension=null_if_empty(F.regexp_extract("_text", _EXTENSION_PATTERN, 1)),
        status=status,
    ).drop("_text", "_number")


def _with_parsed_number(
    records: DataFrame, phone_column: str, country_column: str
) -> DataFrame:
    """Add the normalised phone string as `_text` and the parsed number as `_number`."""
    text, number = F.col("_text"), F.col("_number")
    ascii_digits = F.translate(
        phone_column,
        f"＋{_NON_ASCII_DIGITS}",
        "+" + string.digits * len(_NON_ASCII_ZERO_CODE_POINTS),
    )
    unformatted = F.regexp_replace(
        F.regexp_replace(text, _EXTENSION_PATTERN, ""), _FORMATTING_PATTERN, ""
    )
    parsed = (
        records.withColumn("_text", F.lower(strip(ascii_digits)))
        .withColumns(
            {
                "_number": _convert_vanity_number(unformatted),
                "_home": _country_dialling_plan(F.col(country_column)),
            }
        )
        .withColumn("_number", _to_international_format(number, F.col("_home")))
        .drop("_home")
    )
    direct_match = WORLD_PLANS.e164(number)
    return with_columns_once(
        parsed, _number=F.coalesce(direct_match, _strip_trunk_prefix(number))
    )


def _country_dialling_plan(country: Column) -> Column:
    """Return a country's `[calling_code, exit_prefix]` array, or null for an unknown country."""
    plans_by_country = {
        name: [plan.calling_code, plan.exit_prefix]
        for plan in NATIONAL_PLANS
        for name in plan.names
    }
    plans = F.from_json(
        F.lit(json.dumps(plans_by_country)), "map<string, array<string>>"
    )
    return F.try_element_at(plans, F.translate(F.lower(strip(country)), "’.", "'"))


def _convert_vanity_number(number: Column) -> Column:
    is_vanity = number.rlike(r"\A\+?\d{3,}+[a-z]{3}[a-z\d]*+\z")
    converted = F.translate(number, string.ascii_lowercase, _KEYPAD_DIGITS)
    return F.when(is_vanity, converted).otherwise(number)


def _to_international_format(number: Column, country_plan: Column) -> Column:
    """Rewrite the number to start with a plus sign and calling code, if one can be determined."""
    # Most countries use 00 as the exit prefix, and no national number starts with it.
    exit_prefix = F.when(number.startswith(country_plan[1]), country_plan[1]).when(
        number.startswith("00"), "00"
    )
    from_international = F.concat(
        F.lit("+"), F.substr(number, F.length(exit_prefix) + 1)
    )
    from_national = F.concat(F.lit("+"), country_plan[0], number)
    return F.coalesce(
        F.when(number.rlike(r"\A\d+\z"), F.coalesce(from_international, from_national)),
        number,
    )


def _strip_trunk_prefix(number: Column) -> Column:
    trunk_prefixes = dict.fromkeys(LENGTH_PLANS, "0")
    trunk_prefixes |= {
        plan.calling_code: plan.trunk_prefix
        for plan in NATIONAL_PLANS
        if plan.trunk_prefix
    }
    code_pattern = "|".join(
        f"{code}(?={trunk})" for code, trunk in trunk_prefixes.items()
    )
    prefix_pattern = "|".join(
        rf"(?<=\+{code}){trunk}" for code, trunk in trunk_prefixes.items()
    )
    return F.regexp_replace(
        number, rf"\A(\+(?:{code_pattern}))(?:{prefix_pattern})", "$1"
    )
