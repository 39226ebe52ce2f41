"""Web archives stored as seekable Zstandard bundles, so reading a record decompresses one frame.

An archive folder contains `bundles/NAME.warc.zst` and the Parquet table `index`. A bundle groups
whole records into independent frames and ends with a seek table. The index maps each record id to
its bundle, frame, and offset within that frame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fanfare.llm import shared_files
from fanfare.llm.corpus import slice_batches
from fanfare.llm.seekable_zstd import FrameReader, FrameWriter
from fanfare.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from fanfare.operators.skew import lookup_join
from fanfare.sources.storage import materialize, qualify_path

_INDEX_SCHEMA = """
    record_id STRING, page_id BIGINT, bundle STRING, frame BIGINT, offset BIGINT, length BIGINT
"""

# Number of consecutive frames sent to the same task, to amortise reading the seek table.
_FRAMES_PER_READ = 32


@dataclass(frozen=True)
class BundleLayout:
    """Rollover thresholds: uncompressed `frame_bytes` per frame, on-disk `bundle_bytes` per bundle."""

    frame_bytes: int = 256 * 1024
    bundle_bytes: int = 1024**3
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: BundleLayout = BundleLayout(),
) -> None:
    """Write one record for each row of `page_id`, `url` and `html`; other columns are ignored.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest (id, URL)
    is written as a response, and the others as revisits of it. A null `html` is treated as empty,
    null ids sort first, and a null or empty URL is read back as null. Spaces and control characters
    in URLs are percent-encoded. Duplicate rows produce duplicate records. Records are never split
    across frames, regardless of size. The index is committed last and never overwritten.
    """
    folder = qualify_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index_df = _with_originals(pages, min_revisit_bytes).mapInArrow(
        lambda batches: _write_bundles(batches, folder, date, layout), _INDEX_SCHEMA
    )
    index_df.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(
    spark: SparkSession, folder: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those matching `keys_df`, a single `record_id` or `page_id` column.

    Only frames containing a match are read. Revisits have the size and digest of the full payload
    but a null `payload`, and reference the response through `refers_to` and `refers_to_record`.
    """
    folder = qualify_path(spark, folder)
    index_df = read_index(spark, folder)
    if keys_df is not None:
        index_df = index_df.join(keys_df, keys_df.columns, "left_semi")
    # The index is much smaller than the frames, so by default Spark would launch too few tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.groupBy("bundle", "frame")
        .agg(F.sort_array(F.collect_list(F.array("offset", "length"))).alias("spans"))
        .repartition(num_partitions, "bundle", F.expr(f"frame div {_FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(
            lambda batches: _read_frames(batches, folder),
            from_arrow_schema(RECORD_SCHEMA),
        )
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the page a row revisits. Match on SHA-256, as SHA-1 collisions can be forged."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content_hash"),
    )
    page_key = F.struct("page_id", "url")
    hashes_df = materialize(
        payloads_df.withColumn("bytes", F.length("payload")).drop("payload")
    )
    originals_df = materialize(
        hashes_df.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("content_hash")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    joined_df = lookup_join(
        payloads_df,
        originals_df,
        "content_hash",
        "left",
        spread_by=page_key,
        keys_like=hashes_df,
    )
    return joined_df.withColumn(
        "original", F.when(F.col("original") != page_key, F.col("original"))
    )


def _iter_frames(
    batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[list]:
    """Yield one list of (page id, record id, record bytes) tuples per frame."""
    records, size = [], 0
    for batch in slice_batches(batches, "payload"):
        for page in batch.to_pylist():
            record_id, record = format_record(page, date)
            records.append((page["page_id"], record_id, record))
            size += len(record)
            if size >= frame_bytes:
                yield records
                records, size = [], 0
    if records:
        yield records


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, layout: BundleLayout
) -> Iterator[pa.RecordBatch]:
    frames = _iter_frames(batches, date, layout.frame_bytes)
    for first_frame in frames:
        bundle = f"{shared_files.make_attempt_file_name()}.warc.zst"
        with shared_files.create_file(f"{folder}/bundles/{bundle}") as file:
            writer = FrameWriter(file, layout.level)
            for frame in chain([first_frame], frames):
                page_ids, record_ids, records = zip(*frame)
                frame_index = writer.write(b"".join(records))
                lengths = np.array([len(record) for record in records])
                yield pa.record_batch(
                    {
                        "record_id": pa.array(record_ids),
                        "page_id": pa.array(page_ids, pa.int64()),
                        "bundle": pa.repeat(bundle, len(frame)),
                        "frame": pa.repeat(frame_index, len(frame)),
                        "offset": np.cumsum(lengths) - lengths,
                        "length": lengths,
                    }
                )
                if file.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    frames = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_frames in groupby(frames, itemgetter("bundle")):
        with shared_files.open_mapped(f"{folder}/bundles/{bundle}") as file:
            reader = FrameReader(file)
            for frame in bundle_frames:
                data = reader.read(frame["frame"])
                records = [
                    parse_record(data[pos : pos + length])
                    for pos, length in frame["spans"]
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
