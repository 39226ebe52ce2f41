"""Shared helpers for keying documents and passing them to Python workers as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.session import temporary_settings

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
SLICE_BYTES = 3 * 1024 * 1024

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 1024


def document_key() -> Column:
    """Build the `doc` key, which identifies a document even if its id is null or duplicated."""
    # Cast to the exact type of a stored key so that joins can reuse a shuffle on this key.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("doc")


def min_document_key(key_col: str) -> Column:
    """Aggregate document keys to the one with the smallest id, ordering null ids last."""
    return F.min_by(key_col, F.struct(F.col(key_col)["doc_id"].isNull(), key_col))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample the `text` and `label` of up to `max_rows` labelled documents by id hash (`lot`).

    Labels with a null id or value are ignored. Duplicate ids are reduced to one row with the
    maximum label and the minimum text. Null text is treated as empty.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "label")
        .agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches sent to Python at a few slices instead of 10,000 full texts."""
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}
    return temporary_settings(spark, settings)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries, with up to about `SLICE_BYTES` of `column` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        end_offsets = np.cumsum(sizes + _ROW_BYTES)
        n_slices = end_offsets[-1] // SLICE_BYTES + 1
        boundaries = (
            np.flatnonzero(np.diff(end_offsets * n_slices // (end_offsets[-1] + 1))) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks. Without this, Arrow would retain its peak allocation,
        # leaving that memory unavailable to NumPy and the tokenizer.
        pa.default_memory_pool().release_unused()


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array; nulls are empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary array with one entry per pair of consecutive offsets."""
    return view_bytes(values, offsets).cast(pa.binary())


def view_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `pack_bytes`, for use within a task: keeps the 64-bit offsets `unpack_bytes` reads."""
    byte_offsets = np.multiply(offsets, values.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
