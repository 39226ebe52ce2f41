"""Fan scoring rules as SQL expressions.

SQL strings let the DataFrame plans and the catalog views share one definition. All rounding uses
integer arithmetic, because Spark's decimal division loses scale and would cause double rounding.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import lcm
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fanfare.functions.times import MICROS_PER_DAY

# Activity types. Everything except a purchase counts as engagement.
PURCHASE = "purchase"
ENGAGEMENT_TYPES = ("wishlist", "review", "like")
ACTIVITY_TYPES = (PURCHASE, *ENGAGEMENT_TYPES)

NEVER_ACTIVE_DAYS = 9999
USD_TYPE = "DECIMAL(35,8)"
_UNITS_PER_USD = 10**8


class _Ratio(NamedTuple):
    """An exact ratio in [0, 1], stored as an integer SQL expression over a constant denominator."""

    part: str
    whole: int


@dataclass(frozen=True)
class ScoreModel:
    """Lookback periods, caps and weights for the fan score. Weights are points that sum to 100.

    A customer with no activity gets the maximum frequency, spend and engagement scores, or 85.00
    with the default weights. Set `inactive_scores_zero` to score them 0 instead. Output column
    names, such as `freq_90d`, are fixed regardless of the configured periods.
    """

    activity_days: int = 90
    spend_days: int = 180
    recency_days: int = 90
    frequency_cap: int = 10
    spend_cap: int = 500
    engagement_cap: int = 10
    frequency_weight: int = 35
    spend_weight: int = 25
    engagement_weight: int = 25
    recency_weight: int = 15
    fan_threshold: int = 60
    inactive_scores_zero: bool = False

    def __post_init__(self) -> None:
        if min(self.weights.values()) < 0 or sum(self.weights.values()) != 100:
            raise ValueError("the four weights must be at least 0 and add up to 100")
        periods = (self.activity_days, self.spend_days, self.recency_days)
        if min(*periods, self.frequency_cap, self.spend_cap, self.engagement_cap) < 1:
            raise ValueError("periods and caps must be at least 1")

    @property
    def weights(self) -> dict[str, int]:
        return {
            "freq_score": self.frequency_weight,
            "monetary_score": self.spend_weight,
            "engage_score": self.engagement_weight,
            "recency_score": self.recency_weight,
        }

    def measures(self, as_of: int | str) -> dict[str, str]:
        """Return aggregates over activity with a `usd` column. `as_of` is in epoch microseconds."""
        is_recent = (
            f"unix_micros(order_ts) >= {as_of} - {self.activity_days * MICROS_PER_DAY}"
        )
        in_spend_period = (
            f"unix_micros(order_ts) >= {as_of} - {self.spend_days * MICROS_PER_DAY}"
        )
        spend = f"sum(usd) FILTER (WHERE activity_type = '{PURCHASE}' AND {in_spend_period})"
        return {
            "last_activity": "max(order_ts)",
            "freq_90d": f"count_if({is_recent})",
            "monetary_usd_180": f"CAST(coalesce({spend}, 0) AS {USD_TYPE})",
            "engage_90d": f"count_if({is_recent} AND activity_type IN {ENGAGEMENT_TYPES})",
        }

    def scores(self, as_of: int | str) -> dict[str, str]:
        """Derive the nine score columns from the four measures, which are null without activity."""
        age_micros = f"({as_of} - unix_micros(last_activity))"
        lookback = self.recency_days * MICROS_PER_DAY
        spend = self._capped("monetary_usd_180", self.spend_cap)
        ratios = {
            "freq_score": self._capped("freq_90d", self.frequency_cap),
            "monetary_score": _Ratio(
                f"CAST(CAST({spend.part} AS DECIMAL(18,8)) * {_UNITS_PER_USD} AS BIGINT)",
                spend.whole * _UNITS_PER_USD,
            ),
            "engage_score": self._capped("engage_90d", self.engagement_cap),
            "recency_score": _Ratio(
                f"greatest(coalesce({lookback} - {age_micros}, 0), 0)", lookback
            ),
        }
        components = {
            name: _rounded_weighted_sum([(1, ratio)], 12, 6)
            for name, ratio in ratios.items()
        }
        weighted_terms = [
            (weight, ratios[name]) for name, weight in self.weights.items()
        ]
        age_days = _divide_half_up(age_micros, str(MICROS_PER_DAY))
        return {
            "recency_days": f"CAST(coalesce({age_days}, {NEVER_ACTIVE_DAYS}) AS INT)",
            "recency_score": components["recency_score"],
            "freq_90d": "freq_90d",
            "freq_score": components["freq_score"],
            "monetary_usd_180": f"CAST(monetary_usd_180 AS {USD_TYPE})",
            "monetary_score": components["monetary_score"],
            "engage_90d": "engage_90d",
            "engage_score": components["engage_score"],
            "fan_score": _rounded_weighted_sum(weighted_terms, 5, 2),
        }

    def fan_summary(self) -> dict[str, str]:
        """Return aggregates over a histogram with `fan_score` and `customers` columns.

        The exact median is cheap here, since there are only 10,001 possible scores.
        """
        fan_count = f"if(fan_score >= {self.fan_threshold}, customers, 0)"
        hundredths = "CAST(fan_score * 100 AS BIGINT)"
        return {
            "fans_count": f"sum({fan_count})",
            "avg_fan_score": mean_score(
                f"sum({hundredths} * {fan_count})", f"sum({fan_count})"
            ),
            "median_fan_score": _units_to_decimal(
                f"ceil(percentile({hundredths}, 0.5, {fan_count}))", 5, 2
            ),
        }

    def is_fan(self, score_col: str = "fan_score") -> Column:
        return F.col(score_col) >= self.fan_threshold

    def _capped(self, measure: str, cap: int) -> _Ratio:
        inactive_default = 0 if self.inactive_scores_zero else cap
        return _Ratio(f"least(coalesce({measure}, {inactive_default}), {cap})", cap)


DEFAULT_SCORE_MODEL = ScoreModel()


def as_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in expressions.items()]


def is_purchase() -> Column:
    return F.col("activity_type") == PURCHASE


def is_engagement() -> Column:
    return F.col("activity_type").isin(*ENGAGEMENT_TYPES)


def mean_score(total_hundredths: str, count: str) -> str:
    """Return SQL for the mean score, rounded half up; null if the count is 0."""
    return _units_to_decimal(
        _divide_half_up(total_hundredths, f"nullif({count}, 0)"), 5, 2
    )


def _rounded_weighted_sum(
    terms: list[tuple[int, _Ratio]], precision: int, scale: int
) -> str:
    """Return SQL for a weighted sum of ratios, using a common denominator to round only once."""
    scaled_terms = [
        (Fraction(weight * 10**scale, ratio.whole), ratio.part)
        for weight, ratio in terms
    ]
    denominator = lcm(*(coeff.denominator for coeff, _ in scaled_terms))
    upper_bound = (2 * sum(weight for weight, _ in terms) * 10**scale + 1) * denominator
    suffix = "L" if upper_bound < 2**63 else "BD"
    numerator = " + ".join(
        f"{coeff * denominator}{suffix} * {expr}" for coeff, expr in scaled_terms
    )
    return _units_to_decimal(
        _divide_half_up(numerator, f"{denominator}{suffix}"), precision, scale
    )


def _divide_half_up(numerator: str, denominator: str) -> str:
    return f"((2 * ({numerator}) + {denominator}) DIV (2 * {denominator}))"


def _units_to_decimal(units: str, precision: int, scale: int) -> str:
    unscaled = f"CAST({units} AS DECIMAL({precision},0))"
    return f"CAST({unscaled} * 1E-{scale}BD AS DECIMAL({precision},{scale}))"
