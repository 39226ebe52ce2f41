"""Store a tokenised corpus as flat binary files that a trainer can memory-map.

A folder holds the Parquet table `manifest` and, in `shards`, three little-endian files per shard:

- `NAME.bin`: the concatenated token ids of its documents, as uint16 if they fit, otherwise uint32;
- `NAME.idx`: uint64 offsets into those token ids, one per document plus a final end offset;
- `NAME.docs`: the int64 id of each document.

The manifest records each shard's `base`, the total number of tokens in all preceding shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanfare.llm import shared_files
from fanfare.llm.corpus import (
    SLICE_BYTES,
    slice_batches,
    pack_bytes,
    limit_arrow_batch_size,
)
from fanfare.llm.tokens import ID_TYPE, Encoder
from fanfare.sources.storage import materialize, qualify_path

_SHARD_SCHEMA = (
    "shard STRING, id_type STRING, documents BIGINT, null_ids BIGINT, tokens BIGINT"
)
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, base BIGINT"


def write_token_files(docs: DataFrame, folder: str, encoder: Encoder) -> None:
    """Encode each text without truncation and write the token ids in ascending `doc_id` order.

    A null or empty text yields only the end token. Null document ids sort first, ties are broken by
    a hash of the text, and duplicate rows are preserved. The manifest is written last and never
    overwritten, so a folder is readable only once it is complete.
    """
    folder = qualify_path(docs.sparkSession, folder)
    sort_keys = ["doc_id", F.xxhash64("text")]
    shard_stats = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(batches, folder, encoder), _SHARD_SCHEMA
        )
    )
    with limit_arrow_batch_size(docs.sparkSession):
        shards = materialize(shard_stats)
    # There is only one row per partition, so the unpartitioned window is cheap.
    base = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards.withColumn("base", base).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens`, and `ids` as `ID_TYPE`."""
    folder = qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard)

    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_shards, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    name = shared_files.make_attempt_file_name()
    num_docs = num_null_ids = num_tokens = 0
    with (
        shared_files.create_file(f"{folder}/shards/{name}.bin") as id_file,
        shared_files.create_file(f"{folder}/shards/{name}.idx") as offset_file,
        shared_files.create_file(f"{folder}/shards/{name}.docs") as document_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], slices):
            ids, offsets = encoder.encode(batch["text"])
            id_file.write(ids)
            offset_file.write((num_tokens + offsets[1:]).astype("<u8"))
            document_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            num_docs += len(batch)
            num_null_ids += batch["doc_id"].null_count
            num_tokens += len(ids)
    counts = {"documents": num_docs, "null_ids": num_null_ids, "tokens": num_tokens}
    yield pa.RecordBatch.from_pylist(
        [{"shard": name, "id_type": encoder.stored_type, **counts}]
    )


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    def read_array(
        file: pa.NativeFile, dtype: str, start: int, stop: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        data = shared_files.read_range(
            file, start * itemsize, (stop - start) * itemsize
        )
        return np.frombuffer(data, dtype)

    stem = f"{folder}/shards/{shard['shard']}"
    num_docs = shard["documents"]
    with (
        shared_files.open_mapped(f"{stem}.bin") as id_file,
        shared_files.open_mapped(f"{stem}.idx") as offset_file,
        shared_files.open_mapped(f"{stem}.docs") as document_file,
    ):
        offsets = read_array(offset_file, "<u8", 0, num_docs + 1).astype(np.int64)
        split_points = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
        for first, stop in pairwise([0, *split_points, num_docs]):
            bounds = offsets[first : stop + 1]
            ids = read_array(id_file, shard["id_type"], bounds[0], bounds[-1])
            is_null = np.arange(first, stop) < shard["null_ids"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        read_array(document_file, "<i8", first, stop), mask=is_null
                    ),
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_bytes(ids.astype(ID_TYPE), bounds - bounds[0]),
                }
            )
