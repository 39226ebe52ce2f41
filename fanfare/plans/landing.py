"""Deduplicate and filter incoming pages and files for the landing layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.operators.skew import lookup_join, repartition_small_input
from fanfare.sources.paged_service import classify_pages
from fanfare.sources.storage import materialize


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return the page metadata of the first response for each run and offset."""
    metadata = F.struct("page_id", "http_status", "kind", "user_count")
    return materialize(
        classify_pages(repartition_small_input(responses))
        .groupBy("run_id", "page_offset")
        .agg(F.min(metadata).alias("first"))
        .select("run_id", "page_offset", "first.*")
    )


def run_outcomes(pages: DataFrame) -> DataFrame:
    """Return the stop offset and status (complete, failed or open) per run in `deduplicate_responses` output."""
    terminal_page = F.when(
        F.col("kind").isin("end", "error"),
        F.struct("page_offset", "kind", "http_status"),
    )
    kind = F.col("stop.kind")
    status = (
        F.when(kind == "end", "complete")
        .when(kind == "error", "failed")
        .otherwise("open")
    )
    return (
        pages.groupBy("run_id")
        .agg(F.min(terminal_page).alias("stop"))
        .select(
            "run_id",
            status.alias("run_status"),
            F.col("stop.page_offset").alias("stop_offset"),
            F.col("stop.http_status").alias("stop_http_status"),
        )
    )


def pages_to_land(pages: DataFrame) -> DataFrame:
    """Filter `deduplicate_responses` output to non-error pages up to and including each run's stop offset."""
    offset = F.col("page_offset")
    stop_offset = F.col("stop_offset")
    return (
        lookup_join(pages, run_outcomes(pages), "run_id", spread_by="page_id")
        .filter(
            (stop_offset.isNull() | (offset <= stop_offset))
            & (F.col("kind") != "error")
        )
        .select("page_id", "run_id", "page_offset", "kind", "user_count", "run_status")
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace each file's payload with its size and a `source_id`, a hash of its name and payload."""
    digest = F.sha2(F.concat(F.sha2("file_name", 256), F.sha2("payload", 256)), 256)
    return files.select(
        "file_id",
        "file_name",
        "ingested_at",
        F.octet_length("payload").cast("long").alias("byte_count"),
        digest.alias("source_id"),
    )


def first_deliveries(fingerprints: DataFrame) -> DataFrame:
    """Return the earliest ingested `file_id` for each `source_id`."""
    first_file_id = F.min(F.struct("ingested_at", "file_id"))["file_id"]
    return fingerprints.groupBy("source_id").agg(first_file_id.alias("file_id"))


def flag_duplicate_files(fingerprints: DataFrame, unique_files: DataFrame) -> DataFrame:
    """Add `first_file_id` and a `status`: new for a source's first delivery, otherwise repeat."""
    lookup = unique_files.select("source_id", F.col("file_id").alias("first_file_id"))
    status = F.when(F.col("file_id") == F.col("first_file_id"), "new").otherwise(
        "repeat"
    )
    joined = lookup_join(fingerprints, lookup, "source_id", spread_by="file_id")
    return joined.select(*fingerprints.columns, "first_file_id", status.alias("status"))
