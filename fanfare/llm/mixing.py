"""Mixes sources to target weights by hash-based sampling, without sorting or shuffling documents.

Each document gets a sampling hash, `lot`. A source contributes zero or more full passes over its
documents, plus the documents whose hash is below a threshold. The threshold comes from a histogram
of token counts by hash, in which only the boundary bucket is refined. Samples are nested: the
sample for a larger target contains the sample for a smaller one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanfare.llm.corpus import row_struct
from fanfare.operators.ordered import position, with_window_measures
from fanfare.operators.skew import lookup_join, repartition_small_input
from fanfare.sources.storage import materialize

# A transform that adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using `default_weight` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_window_measures(
            sources, [], [F.isnull("source"), "source"], place=position()
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("place")

    return assign_weights


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


class Mixture:
    """Computes how many copies of each document to sample so sources share a budget by weight.

    The budget is `budget_share` times the total document `size`, which defaults to word count. Each
    source is capped at `max_passes` times its size, and any shortfall is redistributed to the other
    sources by weight. Documents are never split, so a source misses its target by at most half a
    document. Sampling is deterministic for a given `seed`, regardless of input partitioning.

    A null source is treated as its own source, null text has size 0, and a null id is hashed like
    any other. A source with zero size or no positive weight contributes nothing. Duplicate rows all
    count towards the size and are sampled together, as if they were one document.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_passes: float = 4.0,
        size: Column | None = None,
        seed: int = 0,
    ) -> None:
        if not (0 <= budget_share < math.inf and 0 < max_passes < math.inf):
            raise ValueError(
                "the budget cannot be negative, and the passes must be positive"
            )
        sample_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
        )
        # Wrap the source in a struct to make the join key null-safe.
        sample_cols = F.struct("source").alias("key"), sample_hash.alias("lot")
        size = F.greatest(
            (word_count() if size is None else size).cast("bigint"), F.lit(0)
        )
        self._rows = docs.select(*sample_cols, row_struct())
        self._sized = materialize(
            repartition_small_input(docs).select(
                *sample_cols, "doc_id", size.alias("size")
            )
        )

        source_sizes = self._sized.groupBy("key.source").agg(
            F.sum("size").alias("source_size")
        )
        weighted_sources = weights(materialize(source_sizes)).selectExpr(
            "struct(source) AS key",
            "source_size",
            "greatest(double(weight), 0) AS weight",
        )
        targets = _with_token_targets(
            materialize(weighted_sources), budget_share, max_passes
        )
        self._plan = materialize(
            targets.join(
                _compute_sampling_thresholds(self._sized, targets), "key", "left"
            )
        )

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `size`, `copies`, `source`, `source_size` and source `target` by row."""
        return self._with_copies(self._sized).select(
            "doc_id", "size", "copies", "key.source", "source_size", "target"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with all input columns and one row per sampled copy."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._with_copies(self._rows).select("row", copies).select("row.*")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        joined = lookup_join(
            rows, self._plan, "key", spread_by="lot", keys_like=self._sized
        )
        return joined.withColumn("copies", F.expr("passes + if(lot < threshold, 1, 0)"))


def _with_token_targets(
    sources: DataFrame, budget_share: float, max_passes: float
) -> DataFrame:
    """Add each source's token `target`, split into full `passes` and `remaining` tokens."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_passes)
    # Water-filling: `level` is the tokens per unit of weight. Redistributing the excess from capped
    # sources raises it, which may cap more sources.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        n_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        level = max(
            level,
            (budget_share * total_size - max_passes * capped_size) / uncapped_weight,
        )
        prev_n_capped = n_capped
    return sources.withColumn("target", F.least(cap, weight * level)).selectExpr(
        "key",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS remaining",
    )


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the exclusive sampling hash `threshold` for each source with a partial pass."""
    boundary = targets.filter("remaining > 0").selectExpr(
        "key", "remaining", "0L AS low", f"{2**_SAMPLE_HASH_BITS}L AS high"
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("key").orderBy("low")
    ) - F.col("tokens")
    for shift in reversed(range(0, _SAMPLE_HASH_BITS, _BUCKET_BITS)):
        histogram = (
            lookup_join(doc_sizes, boundary, "key", spread_by="lot")
            .filter("lot BETWEEN low AND high")
            .groupBy("key", "remaining", F.shiftright("lot", shift).alias("bucket"))
            .agg(
                *map(
                    F.expr,
                    ("sum(size) AS tokens", "min(lot) AS low", "max(lot) AS high"),
                )
            )
        )
        buckets = histogram.withColumn("remaining", F.col("remaining") - prior_tokens)
        boundary = materialize(
            buckets.filter("remaining >= 0 AND remaining < tokens").drop("bucket")
        )
        if boundary.filter("low < high").isEmpty():
            break
    # The boundary bucket now holds one document. Include it if that gets closer to the target.
    return boundary.selectExpr(
        "key", "low + if(2 * remaining > tokens, 1, 0) AS threshold"
    )
