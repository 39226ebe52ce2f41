"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed into a vector and randomly projected to a few dimensions.
Documents are range-sorted by the Hilbert curve index of that point, concatenated in that order,
and split into fixed-length sequences. Only the last sequence can be shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanfare.llm.corpus import (
    KEY_TYPE,
    slice_batches,
    document_key,
    pack_bytes,
    limit_arrow_batch_size,
    unpack_bytes,
)
from fanfare.llm.hilbert import KEY_BITS, hilbert_keys
from fanfare.llm.tokens import ID_TYPE, Encoder
from fanfare.operators.ordered import position, running_sum, with_window_measures
from fanfare.operators.skew import repartition_small_input
from fanfare.sources.storage import materialize

_BUCKET_BITS = 10
_BUCKET_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_AXIS_BITS = 20
_ID_BYTES = np.dtype(ID_TYPE).itemsize


def pack_along_curve(
    docs: DataFrame,
    encoder: Encoder,
    sequence_tokens: int = 1024,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece.

    Every token belongs to exactly one piece. A piece has a `doc_id`, its `start` within the
    document's `doc_tokens` tokens, its `length`, its `ids` as `ID_TYPE`, a zero-based
    `sequence_id`, its `offset` in that sequence, and the `curve_key`.

    A null or empty text yields only the end token, a long text spans multiple sequences, and a
    null `doc_id` is packed like any other. Ties on the curve key are broken by `doc_id`. Duplicate
    rows are numbered by `copy`, and each copy goes into a separate pass along the curve to keep
    duplicates apart. The result does not depend on the input partitioning.
    """
    if sequence_tokens < 1 or not 1 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"a sequence needs a token, and the curve 1 to {KEY_BITS} dimensions"
        )
    with limit_arrow_batch_size(docs.sparkSession):
        encoded = materialize(_encode(docs, encoder, dimensions, seed))
    with_offsets = encoded.join(
        _compute_token_offsets(encoded).hint("shuffle_hash"), "row_id"
    ).withColumn("ids", _widen_ids("ids", encoder.stored_type))
    size = sequence_tokens
    sequence_ids = (
        f"explode(sequence(base div {size}, (base + doc_tokens - 1) div {size}))"
    )
    start = f"greatest(sequence_id * {size} - base, 0)"
    length = f"least((sequence_id + 1) * {size} - base, doc_tokens) - {start}"
    return with_offsets.withColumn("sequence_id", F.expr(sequence_ids)).selectExpr(
        "doc.doc_id",
        "copy",
        f"{start} AS start",
        f"{length} AS length",
        "doc_tokens",
        "sequence_id",
        f"(base + {start}) % {size} AS offset",
        "curve_key",
        f"substring(ids, int({start} * {_ID_BYTES} + 1), int(({length}) * {_ID_BYTES})) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Merge pieces into one row per `sequence_id`, with `ids`, `length`, `doc_ids` and `offsets`.

    A sequence is padded to `sequence_tokens`, unless its `length` is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        sequence_tokens
    )
    pad_bytes = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * _ID_BYTES).cast("int"), pad_bytes).alias("ids"),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _encode(docs: DataFrame, encoder: Encoder, dimensions: int, seed: int) -> DataFrame:
    """Compute each row's curve key and token ids, in the narrowest type the vocabulary allows."""
    projection = np.random.default_rng(seed).standard_normal(
        (1 << _BUCKET_BITS, dimensions)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "doc_tokens": np.diff(offsets),
                    "curve_key": _compute_curve_keys(ids, offsets, projection),
                    "ids": pack_bytes(ids, offsets),
                }
            )

    texts = repartition_small_input(docs.select(document_key(), "text"))
    schema = f"doc {KEY_TYPE}, doc_tokens BIGINT, curve_key BIGINT, ids BINARY"
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "row_id", F.monotonically_increasing_id()
    )


def _compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    buckets = ids * _BUCKET_MULTIPLIER >> (32 - _BUCKET_BITS)
    buckets_by_doc = np.split(buckets, offsets[1:-1])
    counts = np.stack(
        [np.bincount(doc, minlength=len(projection)) for doc in buckets_by_doc]
    )
    # The square roots of the relative frequencies form a unit vector, so the projected coordinates
    # are roughly standard normal, and tanh spreads them almost uniformly over the grid.
    points = np.sqrt(counts / np.diff(offsets)[:, None]) @ projection
    bits = min(KEY_BITS // projection.shape[1], _MAX_AXIS_BITS)
    return hilbert_keys(np.rint((np.tanh(0.8 * points) + 1) / 2 * (2**bits - 1)), bits)


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each row's `copy` number and `base` token offset, keeping `ids` out of the sort."""
    numbered = with_window_measures(
        encoded.drop("ids"), ["doc"], ["row_id"], copy=position()
    )
    sort_keys = ["copy", "curve_key", "doc"]
    cumulative = with_window_measures(
        materialize(numbered), [], sort_keys, end=running_sum(F.col("doc_tokens"))
    )
    return cumulative.selectExpr(
        "row_id", "copy - 1 AS copy", "`end` - doc_tokens AS base"
    )


def _widen_ids(ids_col: str, stored_type: str) -> Column:
    @F.arrow_udf("binary")
    def widen(values: pa.Array) -> pa.Array:
        data, offsets = unpack_bytes(values)
        stored_ids = data.view(stored_type)
        return pack_bytes(stored_ids.astype(ID_TYPE), offsets // stored_ids.itemsize)

    return F.col(ids_col) if stored_type == ID_TYPE else widen(ids_col)
