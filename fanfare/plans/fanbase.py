"""Fan summaries and rankings built on the output of `score_customers`.

Most start from a score histogram, which reduces even the largest country to at most 10,001 rows.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanfare.functions.score import (
    DEFAULT_SCORE_MODEL,
    USD_TYPE,
    ScoreModel,
    as_columns,
    mean_score,
)
from fanfare.operators.ordered import (
    position,
    running_sum,
    with_window_measures,
    top_per_group,
)
from fanfare.operators.skew import lookup_join
from fanfare.plans.scores import customer_activity_as_of
from fanfare.sources.storage import materialize

FAN_SUMMARY_COLUMNS = ("fans_count", "avg_fan_score", "median_fan_score")


def summarise_fans(
    scored: DataFrame, *group_cols: str, model: ScoreModel = DEFAULT_SCORE_MODEL
) -> DataFrame:
    """Return the customer count, fan count, and fans' mean and exact median score per group."""
    return (
        _score_histogram(scored, *group_cols)
        .groupBy(*group_cols)
        .agg(*_summary_aggregates(model))
    )


def fanbase_by_country(
    scored: DataFrame, model: ScoreModel = DEFAULT_SCORE_MODEL
) -> DataFrame:
    """Summarise fans for each non-null country, including countries with no fans."""
    return summarise_fans(_filter_known_country(scored), "country", model=model)


def rank_countries(fanbase: DataFrame) -> DataFrame:
    """Prepend a `rank` by mean score, then fan count. Countries with no fans rank first."""
    ranked = with_window_measures(
        materialize(fanbase), [], _country_order(), rank=position()
    )
    return ranked.select(F.col("rank").cast("int"), *fanbase.columns)


def top_countries(
    fanbase: DataFrame, top_n: int = 10, skip_empty: bool = False
) -> DataFrame:
    """Return the first `top_n` rows of `rank_countries`. `skip_empty` excludes those with no fans."""
    if top_n < 1:
        raise ValueError(f"top must be at least 1, not {top_n}")
    if skip_empty:
        fanbase = fanbase.filter(F.col("fans_count") > 0)
    sort_keys = _country_order()
    entry = F.struct(F.struct(*sort_keys).alias("order"), *fanbase.columns)
    top_entries = (
        fanbase.orderBy(*sort_keys)
        .limit(top_n)
        .agg(F.sort_array(F.collect_list(entry)).alias("all"))
    )
    return top_entries.select(F.posexplode("all")).select(
        (F.col("pos") + 1).alias("rank"), *(f"col.{name}" for name in fanbase.columns)
    )


def active_fanbase(
    scored: DataFrame, model: ScoreModel = DEFAULT_SCORE_MODEL
) -> DataFrame:
    """Rank countries using only fans with activity, and count never-active customers."""
    active_score = F.when(F.col("last_activity").isNotNull(), F.col("fan_score"))
    never_active = F.sum(F.when(F.isnull("fan_score"), F.col("customers")).otherwise(0))
    fanbase = (
        _score_histogram(
            _filter_known_country(scored).withColumn("fan_score", active_score),
            "country",
        )
        .groupBy("country")
        .agg(*as_columns(model.fan_summary()), never_active.alias("never_active"))
    )
    return rank_countries(fanbase.filter(F.col("fans_count") > 0))


def geo_rollup(scored: DataFrame, model: ScoreModel = DEFAULT_SCORE_MODEL) -> DataFrame:
    """Roll up the fan summary by city, state, country and overall; `level` identifies the grain."""
    geo_cols = ("country", "state", "city")
    levels = F.array(*map(F.lit, ("city", "state", "country", "all")))
    level = levels[F.bit_count(F.grouping_id())]
    return (
        _score_histogram(_filter_known_country(scored), *geo_cols)
        .rollup(*geo_cols)
        .agg(level.alias("level"), *_summary_aggregates(model))
        .select("level", *geo_cols, "customers", *FAN_SUMMARY_COLUMNS)
    )


def by_age_and_channel(
    scored: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    model: ScoreModel = DEFAULT_SCORE_MODEL,
) -> DataFrame:
    """Summarise fans by ten-year age band and each customer's most-used channel."""
    main_channels = (
        customer_activity_as_of(activity, as_of)
        .filter(F.col("channel").isNotNull())
        .groupBy("customer_id", "channel")
        .count()
        .groupBy("customer_id")
        .agg(
            F.min(F.struct(-F.col("count"), "channel"))["channel"].alias("main_channel")
        )
    )
    as_of_date = as_of.astimezone(UTC).date()
    is_before_birthday = (
        F.month("dob") * 100 + F.dayofmonth("dob")
        > as_of_date.month * 100 + as_of_date.day
    )
    age = as_of_date.year - F.year("dob") - is_before_birthday.cast("int")
    segmented = scored.join(main_channels, "customer_id", "left").withColumn(
        "age_band", F.when(age >= 0, age - age % 10)
    )
    return summarise_fans(segmented, "age_band", "main_channel", model=model)


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Return each country's fan summary and fan spend for every integer threshold from 0 to 100.

    Running totals over the histogram, in descending score order, cover all thresholds at once.
    Each median is found by looking up the two middle positions in that same order.
    """
    # Emit a marker for each bin's first position and a probe for each threshold's two median positions.
    positions = (
        _cumulative_totals_by_score(_filter_known_country(scored))
        .selectExpr(
            "*",
            """stack(3, if(customers > 0, fans_count - customers + 1, NULL), false,
                    if(points % 100 = 0, (fans_count + 1) DIV 2, NULL), true,
                    if(points % 100 = 0, (fans_count + 2) DIV 2, NULL), true) AS (place, asks)""",
        )
        .filter(F.col("place").isNotNull())
    )
    position_window = Window.partitionBy("country").orderBy("place", "asks")
    points_at_position = F.min(F.when(~F.col("asks"), F.col("points"))).over(
        position_window
    )
    return (
        positions.withColumn(
            "middle", F.when(F.col("fans_count") > 0, points_at_position)
        )
        .filter("asks")
        .groupBy("country", "points", "fans_count", "fans_points", "fans_usd")
        .agg(F.expr(mean_score("sum(middle)", "2")).alias("median_fan_score"))
        .withColumn("avg_fan_score", F.expr(mean_score("fans_points", "fans_count")))
        .select(
            F.expr("int(points DIV 100) AS threshold"),
            "country",
            *FAN_SUMMARY_COLUMNS,
            "fans_usd",
        )
    )


def top_fans_per_country(
    scored: DataFrame, top_n: int = 10, model: ScoreModel = DEFAULT_SCORE_MODEL
) -> DataFrame:
    """Return each country's `top_n` highest-scoring fans with activity, and their contact details."""
    fan_cols = ("customer_id", "email", "phone_e164", "fan_score", "monetary_usd_180")
    fans = _filter_known_country(scored).filter(
        F.col("last_activity").isNotNull() & model.is_fan()
    )
    sort_keys = [F.desc("fan_score"), F.desc("monetary_usd_180"), "customer_id"]
    top_fans = top_per_group(
        fans.select("country", *fan_cols), ["country"], sort_keys, top_n, "rank"
    )
    return top_fans.select("country", "rank", *fan_cols)


def leaderboard(scored: DataFrame) -> DataFrame:
    """Return each customer's position, world and country ranks, and the running total of spend."""
    scores = materialize(
        scored.select(
            "customer_id", "country", "fan_score", _spend_or_zero().alias("usd")
        )
    )
    with_positions = with_window_measures(
        scores,
        [],
        [-F.col("fan_score"), -F.col("usd"), "customer_id"],
        position=position(),
        cumulative_usd=running_sum(F.col("usd"), USD_TYPE),
    )
    rank_window = Window.partitionBy("worldwide", "country").orderBy(
        F.desc("fan_score")
    )
    ranks = materialize(
        scores.groupingSets(
            [["country", "fan_score"], ["fan_score"]], "country", "fan_score"
        )
        .agg(
            (F.grouping("country") == 1).alias("worldwide"),
            F.count("*").alias("customers"),
        )
        .withColumn(
            "rank", F.sum("customers").over(rank_window) - F.col("customers") + 1
        )
    )
    # Small enough to broadcast: at most one row per possible score.
    world_ranks = F.broadcast(
        ranks.filter("worldwide").selectExpr("fan_score", "rank AS world_rank")
    )
    join_keys = ["country", "fan_score"]
    country_ranks = ranks.filter("NOT worldwide").selectExpr(
        *join_keys, "rank AS country_rank"
    )
    return (
        lookup_join(
            with_positions,
            country_ranks,
            join_keys,
            "left",
            spread_by="customer_id",
            keys_like=scores,
        )
        .join(world_ranks, "fan_score")
        .select(
            "customer_id",
            *join_keys,
            "position",
            "world_rank",
            "country_rank",
            "cumulative_usd",
        )
    )


def _filter_known_country(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("country").isNotNull())


def _score_histogram(scored: DataFrame, *group_cols: str) -> DataFrame:
    return scored.groupBy(*group_cols, "fan_score").agg(F.count("*").alias("customers"))


def _cumulative_totals_by_score(scored: DataFrame) -> DataFrame:
    """Return the customer count per country and score, with running totals at or above that score.

    `points` is the score in hundredths. Every integer score gets a row, even with no customers.
    """
    points = F.expr("int(fan_score * 100) AS points")
    scores = scored.select(
        "country", points, F.lit(1).alias("customers"), _spend_or_zero().alias("usd")
    )
    countries = scored.select("country").distinct()
    empty_bins = countries.selectExpr(
        "country", "explode(sequence(0, 10000, 100))", "0", "0"
    )
    score_window = Window.partitionBy("country").orderBy(F.desc("points"))
    running_totals = {
        "fans_count": F.sum("customers").over(score_window),
        "fans_points": F.sum(F.col("customers") * F.col("points")).over(score_window),
        "fans_usd": F.sum("usd").over(score_window).cast(USD_TYPE),
    }
    return (
        scores.union(empty_bins)
        .groupBy("country", "points")
        .agg(F.sum("customers").alias("customers"), F.sum("usd").alias("usd"))
        .withColumns(running_totals)
    )


def _summary_aggregates(model: ScoreModel) -> list[Column]:
    return [F.sum("customers").alias("customers"), *as_columns(model.fan_summary())]


def _spend_or_zero() -> Column:
    return F.coalesce("monetary_usd_180", F.lit(0))


def _country_order() -> list[Column]:
    return [-F.col("avg_fan_score"), -F.col("fans_count"), F.col("country")]
