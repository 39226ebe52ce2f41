"""An exact self-join on edit distance that compares each text with a bounded number of others.

Records in a small block are shuffled once and compared pairwise. Oversized blocks are first
subdivided by signature. When a text is split into segments, two edits affect at most two of them,
so any text within two edits contains the other segments unchanged, at known offsets. Each text is
therefore indexed under one signature per pair of dropped segments, and probes the signatures that
a match of equal or shorter length could have. Based on Pass-Join (Li, Deng, Wang and Feng, 2011).
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain, combinations, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.operators.skew import lookup_join, repartition_small_input
from fanfare.sources.storage import materialize

MAX_EDITS = 2
MAX_BUCKET_SIZE = 1000

# Three segments produce 15 signatures per text, which is selective enough for most blocks. Six
# produce 90, but need fewer passes to isolate where very similar texts differ.
_INITIAL_SEGMENTS = 3
_REFINEMENT_SEGMENTS = 6

# Each entry is (length delta of the first dropped segment, combined delta of both). No text is
# retained between adjacent segments, so only their combined delta matters.
_ADJACENT_LENGTH_DELTAS = [(0, 0), (0, 1), (0, 2)]
_NON_ADJACENT_LENGTH_DELTAS = [(0, 0), (1, 0), (-1, 0), (0, 1), (1, 1), (1, 2)]


def similar_pairs(
    records: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find all `id` pairs in the same `block` whose `text` values are at most two edits apart.

    Returns the `distance` and the structs `a` and `b`, which hold each record's `id` and any extra
    columns. `a` has the smaller id. A pair appears once per shared block. Blocks larger than
    `max_bucket_size` are subdivided by signature, which affects performance but not the result.
    """
    member_struct = F.struct("id", *records.drop("id", "block", "text").columns)
    records = records.filter("block IS NOT NULL AND text IS NOT NULL")
    records = records.select("block", "text", member_struct.alias("member"))
    block_sizes = records.groupBy("block").count()
    oversized_blocks = materialize(
        block_sizes.filter(F.col("count") > max_bucket_size).select("block")
    )
    if oversized_blocks.isEmpty():
        pairs = _find_pairs_by_self_join(records)
    else:
        join_oversized = partial(
            lookup_join, records, oversized_blocks, "block", spread_by="member.id"
        )
        signature_pairs = _find_pairs_by_signature(
            materialize(join_oversized("left_semi")), max_bucket_size
        )
        pairs = _find_pairs_by_self_join(join_oversized("left_anti")).unionByName(
            signature_pairs
        )
    return pairs.filter("distance > 0 OR member.id < partner.id").select(
        F.least("member", "partner").alias("a"),
        F.greatest("member", "partner").alias("b"),
        "distance",
    )


def _find_pairs_by_self_join(records: DataFrame) -> DataFrame:
    """Pair each `member` with every same-block `partner` whose text is similar and sorts no later."""
    records = _with_length_and_bitmask(records).repartition("block")
    partners = records.selectExpr(
        "block",
        "text AS other",
        "member AS partner",
        "size AS other_size",
        "bits AS other_bits",
    )
    return _filter_by_edit_distance(records.join(partners, "block")).select(
        "member", "partner", "distance"
    )


def _find_pairs_by_signature(records: DataFrame, max_bucket_size: int) -> DataFrame:
    """Find pairs like `_find_pairs_by_self_join`, but for blocks of any size."""
    text_counts = materialize(records.groupBy("block", "text").count())
    exact_matches = text_counts.filter("count > 1").selectExpr(
        "block", "text", "text AS other", "0 AS distance"
    )
    matches = materialize(
        exact_matches.unionByName(
            _find_similar_texts(
                repartition_small_input(text_counts).drop("count"), max_bucket_size
            )
        )
    )

    matched_records = materialize(
        lookup_join(records, matches, ["block", "text"], spread_by="member.id")
    )
    partners = records.selectExpr("block", "text AS other", "member AS partner")
    pairs = lookup_join(
        repartition_small_input(matched_records),
        partners,
        ["block", "other"],
        spread_by="member.id",
    )
    return pairs.select("member", "partner", "distance")


def _find_similar_texts(texts: DataFrame, max_bucket_size: int) -> DataFrame:
    """The pairs of different texts of a block, as `text` and `other`, with their `distance`.

    A signature under which too many texts are filed, as when they share a long beginning, is not
    joined on. The search is repeated inside it, on the segments that were dropped.
    """
    initial_cols = {"signature": F.xxhash64("block"), "rest": F.col("text")}
    index = probes = _with_length_and_bitmask(texts).withColumns(initial_cols)
    candidates = []
    for num_segments in chain([_INITIAL_SEGMENTS], repeat(_REFINEMENT_SEGMENTS)):
        index = _refine_signatures(index, num_segments, _index_splits(num_segments))
        probes = _refine_signatures(probes, num_segments, _probe_splits(num_segments))
        splittable_buckets = (
            index.filter(F.length("rest") > MAX_EDITS).groupBy("signature").count()
        )
        oversized_buckets = materialize(
            splittable_buckets.filter(F.col("count") > max_bucket_size).select(
                "signature"
            )
        )
        if oversized_buckets.isEmpty():
            candidates.append(_join_on_signature(probes, index))
            break
        join_oversized = partial(
            lookup_join, lookup=oversized_buckets, on="signature", spread_by="text"
        )
        candidates.append(
            _join_on_signature(
                join_oversized(probes, how="left_anti"),
                join_oversized(index, how="left_anti"),
            )
        )
        index = materialize(join_oversized(index, how="left_semi").distinct())
        probes = materialize(join_oversized(probes, how="left_semi").distinct())
    unequal_pairs = reduce(DataFrame.unionByName, candidates).filter("text != other")
    return (
        _filter_by_edit_distance(unequal_pairs)
        .select("block", "text", "other", "distance")
        .distinct()
    )


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    partners = index.selectExpr(
        "signature",
        "block",
        "text AS other",
        "size AS other_size",
        "bits AS other_bits",
    )
    return probes.join(partners, ["signature", "block"])


def _with_length_and_bitmask(texts: DataFrame) -> DataFrame:
    """Add the length of `text` as `size`, and a 64-bit mask of its characters as `bits`."""
    bitmask_sql = "aggregate(split(text, ''), 0L, (seen, letter) -> seen | shiftleft(1L, ascii(letter)))"
    # Make `bits` non-nullable, or joins would compute it a second time for a null filter.
    return texts.withColumns(
        {"size": F.length("text"), "bits": F.expr(f"coalesce({bitmask_sql}, 0L)")}
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    """Keep pairs within `MAX_EDITS` where `other` sorts no later than `text`, and add `distance`.

    Texts sort by length, then by value. An edit adds at most one character and removes at most one,
    so the lengths and bitmasks prune most pairs before their texts are compared.
    """
    is_candidate = (
        (F.col("size") - F.col("other_size")).between(0, MAX_EDITS)
        & (F.expr("bit_count(bits & ~other_bits)") <= MAX_EDITS)
        & (F.expr("bit_count(other_bits & ~bits)") <= MAX_EDITS)
        & F.expr("size > other_size OR text >= other")
    )
    # `levenshtein` is slowest on long, equal texts, and the self-join pairs each text with itself.
    distance = F.expr(f"if(text = other, 0, levenshtein(text, other, {MAX_EDITS}))")
    return pairs.filter(is_candidate & (distance >= 0)).withColumn("distance", distance)


def _index_splits(num_segments: int) -> list[tuple[int, ...]]:
    """Return splits as (first dropped segment, second, first length delta, combined delta)."""
    return [(i, j, 0, 0) for i, j in combinations(range(num_segments), 2)]


def _probe_splits(num_segments: int) -> list[tuple[int, ...]]:
    return [
        (i, j, *length_deltas)
        for i, j in combinations(range(num_segments), 2)
        for length_deltas in (
            _ADJACENT_LENGTH_DELTAS if j == i + 1 else _NON_ADJACENT_LENGTH_DELTAS
        )
    ]


def _refine_signatures(
    texts: DataFrame, num_segments: int, splits: list[tuple[int, ...]]
) -> DataFrame:
    """For each split of `rest`, hash retained segments into `signature`; dropped ones form `rest`."""
    remainder = F.col("rest")
    base_length = F.length("rest") - F.col("growth")

    def get_boundary(segment: Column, offset: Column | int = 0) -> Column:
        return (base_length * segment / num_segments).cast("int") + offset

    i = F.col("i")
    j = F.col("j")
    shift = F.col("shift")
    boundaries = [
        F.lit(0),
        get_boundary(i),
        get_boundary(i + 1, shift),
        get_boundary(j, shift),
        get_boundary(j + 1, F.col("growth")),
        F.length(remainder),
    ]
    substrings = [
        remainder.substr(start + 1, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return (
        texts.selectExpr(
            "*",
            f"inline(array({', '.join(map(str, splits))})) AS (i, j, shift, growth)",
        )
        .filter(base_length >= 0)
        .select(
            "block",
            "text",
            "size",
            "bits",
            F.xxhash64("signature", base_length, i, j, *substrings[::2]).alias(
                "signature"
            ),
            F.concat(*substrings[1::2]).alias("rest"),
        )
    )
