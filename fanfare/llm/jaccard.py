"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets form a class, and only one representative is compared.
2. Prefix filtering: similar sets must share one of their rarest shingles. Sets that share such a
   shingle form a block, so unrelated documents are never compared.
3. Blocks are split into bands by set size, and oversized bands into tiles of bounded size.
4. Within a tile, popcounts of hashed bitmaps give an upper bound on each overlap. The remaining
   candidate pairs are verified by intersecting their sorted arrays.

No step introduces false negatives. A text is shuffled only if it passes the bitmap filter or its
band is oversized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from operator import methodcaller

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.llm.corpus import (
    KEY_TYPE,
    slice_batches,
    document_key,
    min_document_key,
    limit_arrow_batch_size,
    row_struct,
)
from fanfare.llm.shingles import (
    bitmap,
    find_candidate_groups,
    compute_shingle_sets,
    find_similar_pairs,
)
from fanfare.llm.tiles import (
    BAND,
    TILE,
    map_tiles,
    assign_overlapping_tiles,
    paired_tiles,
    find_unresolved_members,
)
from fanfare.operators.components import connected_components
from fanfare.operators.skew import lookup_join, prefilter, repartition_small_input
from fanfare.sources.storage import materialize, materialize_and_clean_up

# Caps the broadcast list of common shingles. The list affects performance only, not the results.
_MAX_COMMON_SHINGLES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Document match criteria, and the target number of sets and shingles per tile chunk."""

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_sets: int = 128
    chunk_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.chunk_sets, self.chunk_shingles) < 1:
            raise ValueError("shingles and chunks must have a positive size")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so float rounding cannot exclude pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class JaccardJoin:
    """Matches documents whose word shingle sets meet a Jaccard similarity threshold.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle
    size forms one shingle. A null, empty or blank text has no shingles and matches nothing. Texts
    are never truncated. Shingles are compared by 63-bit hashes. Duplicate rows count as separate
    documents that match each other. A group's id is null only if all of its ids are null.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._similarity = similarity
        texts = repartition_small_input(docs.select(document_key(), "text"))
        with limit_arrow_batch_size(docs.sparkSession):
            self._rows = materialize(_compute_signatures(texts, similarity))
        self._classes = materialize(
            self._rows.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("row_id").alias("class"),
                min_document_key("doc").alias("first"),
                F.count("*").alias("copies"),
            )
        )
        banded = materialize(self._band_members())
        self._members = materialize(
            _prefilter_by_bitmap(banded, self._rows, similarity.ratio)
        )
        candidates = materialize(
            self._classes.join(self._members, "class", "left_semi").select(
                "class", F.col("first").alias("doc")
            )
        )
        candidate_texts = prefilter(texts, candidates.select("doc")).dropDuplicates(
            ["doc"]
        )
        self._texts = materialize(
            candidate_texts.join(candidates, "doc").select("class", "text")
        )

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `class_id` (smallest id in its class)."""
        return self._per_row(self._classes.select("digest", "first")).select(
            "doc.doc_id", "n_shingles", F.col("first.doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of classes once, as `left_id`, `right_id` and `similarity`."""
        pair_ids = F.col("a_first.doc_id"), F.col("b_first.doc_id")
        sorted_ids = F.sort_array(F.array(*pair_ids))
        return self._class_pairs().select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id`, `class_id` and `n_links` (number of other matching rows)."""
        endpoints = F.expr("stack(2, a, b_copies, b, a_copies) AS (class, partners)")
        match_counts = (
            self._class_pairs().select(endpoints).groupBy("class").sum("partners")
        )
        n_links = F.col("copies") - 1 + F.coalesce("sum(partners)", F.lit(0))
        classes = self._classes.join(match_counts, "class", "left")
        return self._per_row(
            classes.select("digest", "first", n_links.alias("n_links"))
        ).select(
            "doc.doc_id",
            F.col("first.doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (smallest connected id).

        Pairs that are already connected are skipped, so the cost of a large group of near
        duplicates is linear in its size, whereas `pairs` has to enumerate every pair.
        """
        return self._grouped_rows().select(
            "doc.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
        )

    def redundant_documents(self) -> DataFrame:
        """Return the `doc` keys of all documents except each component's representative."""
        return self._grouped_rows().filter("doc != first").select("doc").distinct()

    def _grouped_rows(self) -> DataFrame:
        edges = materialize(
            self._compare(assign_overlapping_tiles(self._members), merge_groups=True)
        )
        labels = connected_components(edges).toDF("class", "group")
        if (unresolved := find_unresolved_members(self._members, labels)) is not None:
            extra_edges = self._compare(paired_tiles(unresolved), merge_groups=True)
            labels = connected_components(edges.union(extra_edges)).toDF(
                "class", "group"
            )
        labelled = self._classes.join(labels, "class")
        representatives = labelled.groupBy("group").agg(
            min_document_key("first").alias("first")
        )
        matched = lookup_join(
            labelled.drop("first"),
            representatives,
            "group",
            spread_by="class",
            keys_like=labels,
        )
        unmatched = self._classes.join(labels, "class", "left_anti")
        return self._per_row(
            matched.select("digest", "first").union(unmatched.select("digest", "first"))
        )

    def _class_pairs(self) -> DataFrame:
        members = self._members.withColumns(
            {"group": F.col("class"), "is_open": F.lit(True), "open": F.col("members")}
        )
        edges = self._compare(paired_tiles(members), merge_groups=False)
        pairs = edges = materialize(edges.distinct())
        for side, other_side in ("ab", "ba"):
            side_classes = self._classes.selectExpr(
                f"class AS {side}", f"first AS {side}_first", f"copies AS {side}_copies"
            )
            pairs = lookup_join(
                pairs, side_classes, side, spread_by=other_side, keys_like=edges
            )
        return pairs

    def _per_row(self, classes: DataFrame) -> DataFrame:
        """Join class columns onto each row. Rows without shingles use their own key as `first`."""
        rows = self._rows.drop("prefix", "bitmap")
        joined = lookup_join(rows, classes, "digest", "left", spread_by="row_id")
        return joined.withColumn("first", F.coalesce("first", "doc"))

    def _band_members(self) -> DataFrame:
        """Return the classes per block and band, with its `members` count and chunk `capacity`.

        A class is assigned to the bands for its own size and for its smallest possible match.
        """
        similarity = self._similarity
        numerator, denominator = similarity.ratio.as_integer_ratio()
        band_width = max(-2 * math.log(similarity.threshold), 0.1)
        min_match_size = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        min_band, own_band = (
            F.floor(F.log(size) / band_width) for size in (min_match_size, "n_shingles")
        )
        blocks = _assign_blocks(self._rows).join(
            self._classes.select("class", "n_shingles"), "class"
        )
        members = materialize(
            blocks.withColumn("band", F.explode(F.sequence(min_band, own_band)))
        )
        sets_per_chunk = F.ceil(similarity.chunk_shingles / F.max("n_shingles"))
        bands = members.groupBy(BAND).agg(
            F.count("*").alias("members"),
            F.least(sets_per_chunk, F.lit(similarity.chunk_sets)).alias("capacity"),
            F.bool_or(own_band == F.col("band")).alias("has_own"),
        )
        candidate_bands = bands.filter("members > 1 AND has_own").drop("has_own")
        return lookup_join(members, candidate_bands, BAND, spread_by="class")

    def _compare(self, tiles: DataFrame, merge_groups: bool) -> DataFrame:
        """Return the matching class pairs in each tile, as `a`, `b` and `similarity`."""
        shingle_words = self._similarity.shingle_words
        threshold = self._similarity.ratio

        def find_edges(
            _: tuple, classes: tuple, sides: tuple, groups: tuple, sets: tuple
        ) -> Iterator:
            pairs = find_similar_pairs(
                sets, np.array(sides), np.array(groups), threshold, merge_groups
            )
            return ((classes[a], classes[b], similarity) for a, b, similarity in pairs)

        return map_tiles(
            tiles.join(self._texts, "class"),
            TILE,
            ["class", "side", "group", "text"],
            lambda texts: compute_shingle_sets(texts, shingle_words),
            find_edges,
            pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Documents without words are all kept. Rows with the same id and text are deduplicated.
    """
    duplicate_keys = materialize_and_clean_up(
        docs.sparkSession, lambda: JaccardJoin(docs, similarity).redundant_documents()
    )
    rows = docs.select(document_key(), row_struct()).dropDuplicates(["doc"])
    return rows.join(duplicate_keys, "doc", "left_anti").select("row.*")


def _find_common_shingles(
    texts: DataFrame, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most common shingles and their log-scale frequency levels.

    Each slice of the corpus emits only the shingles repeated within it, so the many shingles that
    are unique to one document are never shuffled.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes = np.sort(
                np.concatenate(
                    compute_shingle_sets(batch["text"].unique(), shingle_words)
                )
            )
            repeated, counts = np.unique(
                hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True
            )
            yield pa.record_batch({"code": repeated, "times": counts})

    levels = materialize(
        texts.select("text")
        .mapInArrow(count_repeated_shingles, "code BIGINT, times BIGINT")
        .groupBy("code")
        .agg(F.floor(F.log2(F.sum("times") + 1)).cast("tinyint").alias("level"))
    )
    selected_levels, total = [], 0
    for level, count in sorted(levels.groupBy("level").count().collect(), reverse=True):
        total += count
        if total <= _MAX_COMMON_SHINGLES:
            selected_levels.append(level)
    common = (
        levels.filter(F.col("level").isin(selected_levels)).toArrow().sort_by("code")
    )
    # Hashes are non-negative, so the -1 sentinel only ensures that the arrays are not empty.
    return np.append(-1, common["code"].to_numpy()), np.append(
        np.int8(0), common["level"]
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, `digest`, `bitmap` and `prefix` (rarest shingles) of each row's set.

    The prefix has more shingles than a similar set can be missing, so their prefixes must overlap.
    """
    shingle_words = similarity.shingle_words
    threshold = similarity.ratio
    common = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, shingle_words)
    )

    def select_prefix(hashes: np.ndarray) -> np.ndarray:
        common_hashes, levels = common.value
        indices = np.searchsorted(common_hashes, hashes, "right") - 1
        rarest_first = np.argsort(
            levels[indices] * (common_hashes[indices] == hashes), kind="stable"
        )
        return hashes[
            rarest_first[: len(hashes) - math.ceil(threshold * len(hashes)) + 1]
        ]

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "bitmap": [bitmap(hashes) for hashes in shingle_sets],
                    "prefix": pa.array(
                        map(select_prefix, shingle_sets), pa.list_(pa.int64())
                    ),
                }
            )

    schema = f"doc {KEY_TYPE}, n_shingles LONG, digest BINARY, bitmap BINARY, prefix ARRAY<LONG>"
    return texts.mapInArrow(build_signatures, schema).withColumn(
        "row_id", F.monotonically_increasing_id()
    )


def _assign_blocks(signatures: DataFrame) -> DataFrame:
    """Assign rows that share a prefix shingle to a `block` keyed by their smallest row id.

    Near duplicates share many shingles, but these map to few distinct block keys, so each row
    belongs to only a few blocks.
    """
    keys = signatures.select(
        F.col("row_id").alias("class"), F.explode("prefix").alias("code")
    )
    blocks = keys.groupBy("code").agg(
        F.min("class").alias("block"), F.count("*").alias("rows")
    )
    shared = materialize(blocks.filter("rows > 1").drop("rows"))
    return (
        lookup_join(keys, shared, "code", spread_by="class")
        .select("block", "class")
        .distinct()
    )


def _prefilter_by_bitmap(
    members: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replace each band within capacity with its candidate groups that pass the bitmap filter.

    Most blocks come from a single shared phrase, and a bitmap is 1/20 the size of its text. Each
    group becomes a band keyed by a hash of its members, so duplicate groups are compared only once.
    """

    def split_band(
        _: tuple, classes: tuple, sizes: tuple, bitmaps: tuple
    ) -> Iterator[tuple]:
        for group in find_candidate_groups(sizes, bitmaps, threshold):
            block_id = xxhash.xxh3_64_intdigest(np.take(classes, group)) >> 1
            yield from (
                (block_id, -1, len(group), len(group), classes[i], sizes[i])
                for i in group
            )

    class_cols = ["class", "n_shingles"]
    schema = pa.schema(
        dict.fromkeys([*BAND, "members", "capacity", *class_cols], pa.int64())
    )
    bitmaps = signatures.selectExpr("row_id AS class", "bitmap")
    small_bands = members.filter("members <= capacity").join(bitmaps, "class")
    groups = map_tiles(
        small_bands,
        BAND,
        [*class_cols, "bitmap"],
        methodcaller("to_pylist"),
        split_band,
        schema,
    )
    return groups.distinct().unionByName(members.filter("members > capacity"))
