"""Partition the Jaccard join's size bands into bounded tiles and apply a function to each tile.

Each member row has a `block`, `band`, `class` and `n_shingles`, plus the band's row count
(`members`) and chunk size (`capacity`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fanfare.llm.corpus import slice_batches
from fanfare.operators.skew import lookup_join
from fanfare.sources.storage import materialize

BAND = ["block", "band"]
TILE = [*BAND, "row", "column"]

# Paired tiles replicate every member once per chunk, so their chunks are larger by this factor.
_PAIRED_CHUNK_FACTOR = 8


def assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to two random tiles if its band is oversized, otherwise to a single tile.

    The overlap connects a large group of near-duplicates without an all-pairs comparison.
    """
    num_tiles = F.expr("if(members <= capacity, 1, ceil(2 * members / capacity))")
    tile_ids = F.array_distinct(
        F.array(*(_chunk_id(num_tiles, seed) for seed in range(2)))
    )
    return members.withColumn("row", F.explode(tile_ids)).withColumns(
        {"column": F.col("row"), "side": F.col("class"), "group": F.col("class")}
    )


def find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame | None:
    """Return members of oversized bands that still have multiple groups, or None if there are none.

    `is_open` flags members outside their band's largest group, and `open` counts them per band.
    """
    oversized = members.where("members > capacity")
    if oversized.isEmpty():
        return None
    group = F.coalesce("group", "class")
    labelled = oversized.join(labels, "class", "left").withColumn("group", group)
    bands = materialize(
        labelled.groupBy(*BAND, "group")
        .count()
        .groupBy(BAND)
        .agg(
            F.expr("max_by(group, count) AS largest"),
            F.expr("sum(count) - max(count) AS open"),
        )
        .where("open > 0")
    )
    if bands.isEmpty():
        return None
    unresolved = lookup_join(
        labelled, bands, BAND, spread_by="class", keys_like=oversized
    )
    return unresolved.withColumn("is_open", F.expr("group != largest"))


def paired_tiles(members: DataFrame) -> DataFrame:
    """Build two-chunk tiles that pair each `is_open` member with every other member of its band."""
    capacity = F.col("capacity") * _PAIRED_CHUNK_FACTOR
    open_chunks = F.ceil(F.col("open") / capacity)
    resolved_chunks = F.ceil(F.expr("members - open") / capacity)
    is_open = F.col("is_open")
    own_chunk = F.col("own")
    other_chunk = F.col("other")
    chunk_id = F.when(is_open, _chunk_id(open_chunks)).otherwise(
        open_chunks + _chunk_id(resolved_chunks)
    )
    paired_ids = F.sequence(
        F.lit(0), open_chunks + F.when(is_open, resolved_chunks).otherwise(0) - 1
    )
    return members.select(
        "*", chunk_id.alias("own"), F.explode(paired_ids).alias("other")
    ).withColumns(
        {
            "row": F.least(own_chunk, other_chunk),
            "column": F.greatest(own_chunk, other_chunk),
            "side": F.when(own_chunk == other_chunk, F.col("class")).otherwise(
                own_chunk
            ),
        }
    )


def map_tiles(
    members: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    decode: Callable[[pa.Array], Iterable],
    process_tile: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `process_tile` to each tile's key and `value_cols`, sorted by ascending shingle count.

    The last column is the payload. It is decoded for many tiles at once, since most are tiny.
    """
    *numeric_cols, payload_col = value_cols

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, payload_col):
            values = (
                batch[name].to_numpy().tolist() for name in (*key_cols, *numeric_cols)
            )
            yield from zip(*values, decode(batch[payload_col]))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(iter_rows(batches), lambda row: row[: len(key_cols)])
        results = (
            process_tile(key, *list(zip(*rows))[len(key_cols) :]) for key, rows in tiles
        )
        for output_rows in batched(chain.from_iterable(results), 10_000):
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)

    return (
        members.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "n_shingles", "class")
        .select(*key_cols, *value_cols)
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def _chunk_id(num_chunks: Column, seed: int = 0) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(seed), "block", "class"), F.greatest(num_chunks, F.lit(1))
    )
