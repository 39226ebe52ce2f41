"""Replays historical tables through a streaming job, to backfill its tables or test restarts."""

from __future__ import annotations

from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanfare.sources.storage import create_scratch_folder
from fanfare.streaming.job import StreamJob


def replay(job: StreamJob, *tables: DataFrame, order: str, deliveries: int = 3) -> None:
    """Replay the tables unchanged, in chunks ordered by the timestamp column `order`.

    Each table is written to its own input directory, which the job reads as a file stream. After
    each delivery the job resumes from its checkpoint, processes the available data, and stops.
    """
    if deliveries < 1:
        raise ValueError(f"deliveries must be at least 1, not {deliveries}")
    spark = job.spark
    input_dirs = [create_scratch_folder(spark) for _ in tables]
    streams = [
        spark.readStream.schema(df.schema).parquet(input_dir)
        for df, input_dir in zip(tables, input_dirs)
    ]
    for chunks in zip_longest(
        *(_split_by_time(df, order, deliveries) for df in tables)
    ):
        for chunk, input_dir in zip(chunks, input_dirs):
            if chunk is not None:
                chunk.write.mode("append").parquet(input_dir)
        job.catch_up(*streams)


def _split_by_time(df: DataFrame, order: str, num_chunks: int) -> list[DataFrame]:
    """Split into consecutive time ranges with similar row counts, keeping ties in one chunk."""
    time_micros = F.unix_micros(order)
    fractions = [i / num_chunks for i in range(1, num_chunks + 1)]
    quantiles = df.agg(F.percentile_approx(time_micros, fractions, 100)).first()[0] or [
        0
    ]
    bounds = [-(2**63), *sorted(set(quantiles[:-1])), 2**63 - 1]
    return [
        df.filter((time_micros > start) & (time_micros <= end))
        for start, end in pairwise(bounds)
    ]
