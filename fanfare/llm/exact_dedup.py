"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions.

Each input partition becomes one run: its sorted distinct digests, each with its smallest id and
row count. Adjacent runs are merged at every level, as in a binomial tree. A run is stored as
segments, one per digest range, and only segments of the same range are merged. This keeps even the
final level distributed across the cluster, and a text with a billion duplicates never takes more
than one entry per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.llm.corpus import document_key, row_struct
from fanfare.operators.projection import with_columns_once
from fanfare.operators.skew import lookup_join, repartition_small_input
from fanfare.sources.storage import materialize

_SEGMENT_ENTRIES = 512


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are duplicates if they match after collapsing consecutive ASCII whitespace to one space.
    Texts are never truncated, and null text is treated as empty. Exactly one row per group is kept,
    even among identical rows: the one with the smallest id, ordering null ids last.

    `fan_in` is the number of runs merged at a time. At every level, entries are merged only if
    their SHA-256, secondary hash and length all match. With `compare_texts`, a final check compares
    the texts in each group and raises an error if they differ. This reads and shuffles the corpus.
    """
    return _mark_duplicates(docs, fan_in, compare_texts).select(
        "doc.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("fingerprint.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    kept_keys = (
        _mark_duplicates(docs, fan_in, compare_texts).filter("kept").select("doc")
    )
    rows = docs.select(document_key(), row_struct()).dropDuplicates(["doc"])
    return rows.join(kept_keys, "doc", "left_semi").select("row.*")


def _mark_duplicates(docs: DataFrame, fan_in: int, compare_texts: bool) -> DataFrame:
    if fan_in < 2:
        raise ValueError("at least two runs must merge at a time")
    texts = repartition_small_input(docs.select(document_key(), "text"))
    fingerprints = materialize(
        _normalise_whitespace(texts).select(
            "doc",
            _fingerprint(F.col("text")).alias("fingerprint"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    n_rows, max_run_id = fingerprints.agg(F.count("*"), F.max("run")).first()
    runs = _build_sorted_runs(fingerprints, segments=n_rows // _SEGMENT_ENTRIES + 1)
    while max_run_id:
        runs = _merge_runs(runs, fan_in)
        max_run_id //= fan_in

    groups = runs.select(F.inline("entries"))
    marked_rows = materialize(
        lookup_join(fingerprints, groups, "fingerprint", spread_by="row_id").withColumn(
            "kept", F.expr("row_id = keeper.row_id")
        )
    )
    if compare_texts:
        _check_fingerprint_collisions(texts)
    return marked_rows


def _normalise_whitespace(texts: DataFrame) -> DataFrame:
    # The pattern skips single spaces, which saves one replacement per word.
    normalised = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return with_columns_once(texts, text=F.coalesce(normalised, F.lit("")))


def _fingerprint(text: Column) -> Column:
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text).alias("second_hash"),
        F.octet_length(text).alias("bytes"),
    )


def _build_sorted_runs(fingerprints: DataFrame, segments: int) -> DataFrame:
    """Return one row per `run` and `segment`, with its `entries` sorted by fingerprint."""
    canonical = F.expr(
        "min(struct(isnull(doc.doc_id) AS has_no_id, doc.doc_id, row_id)) AS keeper"
    )
    leading_bits = "bigint(conv(hex(substring(fingerprint.digest, 1, 5)), 16, 10))"
    segment = F.expr(f"{leading_bits} div {2**40 // segments + 1} AS segment")
    entry = F.struct("fingerprint", "keeper", "group_size")
    return (
        fingerprints.groupBy("run", "fingerprint")
        .agg(canonical, F.count("*").alias("group_size"))
        .groupBy("run", segment)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def _merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge every `fan_in` runs. Sorting groups equal fingerprints, smallest `keeper` first."""
    merged = runs.groupBy(F.expr(f"run div {fan_in} AS run"), "segment").agg(
        F.sort_array(F.flatten(F.collect_list("entries"))).alias("merged")
    )
    boundaries_sql = """
        filter(sequence(0, size(merged)), i ->
            NOT get(merged, i).fingerprint <=> get(merged, i - 1).fingerprint)"""
    entries_sql = """
        transform(slice(edges, 1, size(edges) - 1), (head, n) -> struct(
            merged[head].fingerprint AS fingerprint,
            merged[head].keeper AS keeper,
            aggregate(sequence(head, edges[n + 1] - 1), 0L, (rows, i) ->
                rows + merged[i].group_size) AS group_size))"""
    delimited = with_columns_once(merged, edges=F.expr(boundaries_sql))
    return with_columns_once(delimited, entries=F.expr(entries_sql)).select(
        "run", "segment", "entries"
    )


def _check_fingerprint_collisions(texts: DataFrame) -> None:
    # On a large corpus, joining to select only the duplicates would shuffle every text anyway.
    unique_texts = _normalise_whitespace(texts).select("text").distinct()
    if (
        not unique_texts.groupBy(_fingerprint(F.col("text")))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise RuntimeError("different texts have the same fingerprint")
