"""Skew-aware joins for data in which a few keys account for most of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Hot keys are split into slices one eighth the size of an average shuffle partition. The sample
# used to detect them is bounded by the partition count, so it does not grow with the data.
SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
MIN_SLICE_ROWS = 64
SAMPLES_PER_SLICE = 16

# Maximum number of 64-bit words in the `prefilter` Bloom filter, regardless of the key count.
# The filter stops being selective at tens of millions of keys.
_BLOOM_WORDS = 2**21
_BLOOM_MAX_KEY_BYTES = 256 * 1024 * 1024

# Spark partitions larger inputs well enough by itself.
_REPARTITION_BYTES_PER_CORE = 32 * 1024 * 1024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Column,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to `lookup`, whose keys are not.

    A lookup within the session's broadcast threshold is broadcast. Otherwise hot keys, including
    null, are detected by sampling. Their rows are salted across tasks by `spread_by`, which should
    have high cardinality, and only their lookup rows are replicated. The salt is a hash, so
    partitioning is deterministic across task retries. `how` is inner, left, left_semi or left_anti.

    Sampling evaluates `rows` before the join. If that is expensive, pass a cheaper DataFrame with
    the same key distribution as `keys_like`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)
    _require_equal_types(rows, lookup, join_keys)
    num_buckets = _salt_bucket_count(
        rows if keys_like is None else keys_like, F.xxhash64(*join_keys)
    )
    if num_buckets is None:
        return rows.join(lookup, join_keys, how)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows with no match in `keys` on a best-effort basis, without shuffling `rows`.

    This is only an optimization for a later join, such as checking a batch against all stored rows.
    A small key set is broadcast. A larger one uses a Bloom filter, which allows false positives.
    If the key set is too large for either, all rows are kept.
    """
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    if _estimated_bytes(keys) > _BLOOM_MAX_KEY_BYTES:
        return rows
    _require_equal_types(rows, keys, keys.columns)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod({key_hash}, {_BLOOM_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (32, 38, 44, 50)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0"),
        "left_semi",
    )


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Check that Spark's size estimate is within `max_bytes` (default: the broadcast threshold)."""
    if max_bytes is None:
        sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
        max_bytes = sql_conf.autoBroadcastJoinThreshold()
    return _estimated_bytes(rows) <= max_bytes


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores, ahead of expensive parsing."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    has_few_files = 0 < len(rows._jdf.inputFiles()) < num_cores
    if (
        has_few_files
        and _estimated_bytes(rows) <= num_cores * _REPARTITION_BYTES_PER_CORE
    ):
        return rows.repartition(num_cores)
    return rows


def sorted_sample(rows: DataFrame, *columns: Column, order: Column) -> list[Row]:
    """Collect a bounded, sorted sample in which `SAMPLES_PER_SLICE` rows represent one slice."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = rows.count()
    max_useful_slices = max(row_count // MIN_SLICE_ROWS, SLICES_PER_PARTITION)
    sample_size = (
        min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES, max_useful_slices)
        * SAMPLES_PER_SLICE
    )
    fraction = sample_size / max(row_count, sample_size)
    return (
        rows.sample(fraction, seed=0)
        .orderBy(order)
        .limit(2 * sample_size)
        .select(*columns)
        .collect()
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _require_equal_types(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> None:
    """Raise if join key types differ: equal values would hash differently and silently not match."""
    for key in join_keys:
        if dict(left.dtypes)[key] != dict(right.dtypes)[key]:
            raise TypeError(f"the key {key} must have the same type on both sides")


def _salt_bucket_count(rows: DataFrame, key: Column) -> Column | None:
    """Return the number of salt buckets for each key, or None if there are no hot keys.

    Counts are rounded up to powers of two, so each row needs only a few set lookups.
    """
    sample_counts = Counter(row[0] for row in sorted_sample(rows, key, order=key))
    keys_by_bucket_count = defaultdict(list)
    for value, count in sample_counts.items():
        if count >= SAMPLES_PER_SLICE:
            keys_by_bucket_count[1 << (count // SAMPLES_PER_SLICE).bit_length()].append(
                value
            )
    if not keys_by_bucket_count:
        return None
    bucket_count_exprs = (
        F.when(key.isin(values), num_buckets)
        for num_buckets, values in keys_by_bucket_count.items()
    )
    return F.coalesce(*bucket_count_exprs, F.lit(1))
