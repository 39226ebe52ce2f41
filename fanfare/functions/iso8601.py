"""Parse ISO 8601 strings into timestamps.

Spark's cast accepts non-ISO 8601 strings (unpadded fields, zone names, no offset) and rejects
valid ones (week and ordinal dates, basic format, hour 24), so it is used only for the common
format. All other strings are split into numeric fields, from which the timestamp is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.functions.times import MICROS_PER_DAY

_COMMON_ISO_PATTERN = r"""(?x) \A
    [1-9]\d{3}-\d\d-\d\d T \d\d:\d\d:\d\d (?:\.\d{1,6})? (?: Z | [+-]\d\d:\d\d ) \z
"""
_FULL_ISO_PATTERN = r"""(?xs) \A
    (?!0000) (?<year>\d{4})
    (?: (?<dash>-?) (?<month>0[1-9]|1[0-2]) \k<dash> (?<day>\d\d)
      | (?<weekDash>-?) W (?<week>\d\d) \k<weekDash> (?<weekday>[1-7])
      | -? (?<yearDay>\d{3}) )
    \D
    (?<hour>\d\d)
    (?: (?<colon>:?) (?<minute>[0-5]\d)
        (?: \k<colon> (?<second>[0-5]\d) (?: [.,] (?<fraction>\d{1,6}) \d*+ )? )? )?
    (?: [Zz] | (?<sign>[+-]) (?<offsetHour>[01]\d|2[0-3]) (?: :? (?<offsetMinute>[0-5]\d) )? )
    \z
    | \A .*
"""
# Regex replacement template for each field. The leading 0 makes a missing field default to zero,
# and the leading 1 preserves the fraction's leading zeros.
_FIELD_TEMPLATES = {
    "year": "0${year}",
    "month": "0${month}",
    "day": "0${day}",
    "week": "0${week}",
    "weekday": "0${weekday}",
    "year_day": "0${yearDay}",
    "hour": "0${hour}",
    "minute": "0${minute}",
    "second": "0${second}",
    "fraction": "1${fraction}",
    "offset_hour": "${sign}0${offsetHour}",
    "offset_minute": "${sign}0${offsetMinute}",
}

# Compute each date as an offset from a known valid date, since `make_date` fails on invalid ones.
# ISO week 1 is the week containing 4 January.
_DATE_SQL = """CASE
    WHEN {month} > 0 THEN date_add(make_date({year}, {month}, 1), {day} - 1)
    WHEN {week} > 0
    THEN date_add(trunc(make_date({year}, 1, 4), 'week'), {week} * 7 + {weekday} - 8)
    ELSE date_add(make_date({year}, 1, 1), {year_day} - 1) END"""
_IS_VALID_DATE_SQL = (
    "day(_date) = {day} OR weekofyear(_date) = {week} OR dayofyear(_date) = {year_day}"
)
_TIME_MICROS_SQL = """({hour} * 3600 + {minute} * 60 + {second}) * 1000000L
    + int(rpad({fraction}, 7, '0')) % 1000000"""
_OFFSET_MICROS_SQL = "({offset_hour} * 60 + {offset_minute}) * 60000000L"


def with_parsed_timestamp(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add a timestamp column parsed from `text`; null without a valid date, time and offset."""
    fast_path = F.when(text.rlike(_COMMON_ISO_PATTERN), text.try_cast("timestamp"))
    fields = F.split(
        F.regexp_replace(text, _FULL_ISO_PATTERN, ",".join(_FIELD_TEMPLATES.values())),
        ",",
    )
    fallback_sql = f"""CASE WHEN ({_IS_VALID_DATE_SQL}) AND _clock <= {MICROS_PER_DAY}
        THEN timestamp_micros(unix_date(_date) * {MICROS_PER_DAY} + _clock - {_OFFSET_MICROS_SQL}) END"""
    return (
        df.withColumn(output_col, fast_path)
        .withColumn(
            "_numbers", F.when(F.isnull(output_col), fields.try_cast("array<int>"))
        )
        .withColumns(
            {
                "_date": _expr_from_fields(_DATE_SQL),
                "_clock": _expr_from_fields(_TIME_MICROS_SQL),
            }
        )
        .withColumn(output_col, F.coalesce(output_col, _expr_from_fields(fallback_sql)))
        .drop("_numbers", "_date", "_clock")
    )


def _expr_from_fields(template: str) -> Column:
    field_exprs = {
        name: f"get(_numbers, {index})" for index, name in enumerate(_FIELD_TEMPLATES)
    }
    return F.expr(template.format(**field_exprs))
