"""Read an API with offset/limit pagination using concurrent requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import count
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.times import instant
from fanfare.sources.json_pages import parse_pages
from fanfare.sources.storage import create_scratch_folder

# Takes an offset and a limit, and returns the HTTP status and the response body.
Fetch = Callable[[int, int], tuple[int, str | None]]

FIRST_ERROR_STATUS = 400
_MAX_PAGES_PER_RUN = 2**31


def classify_pages(responses_df: DataFrame) -> DataFrame:
    """Add `kind` (error, malformed, end or data) and `user_count` columns to the API responses."""
    user_count = F.array_size("users")
    kind = (
        F.when(F.col("http_status") >= FIRST_ERROR_STATUS, "error")
        .when(user_count.isNull(), "malformed")
        .when(user_count == 0, "end")
        .otherwise("data")
    )
    return (
        parse_pages(responses_df)
        .withColumns({"kind": kind, "user_count": user_count})
        .drop("users")
    )


@dataclass(frozen=True)
class PagedService:
    """A single extraction run against a live API with an unknown page count.

    Executors fetch pages in batches that double in size, up to `max_wave_pages`, until a batch
    contains an end page or an error. At most `connections` requests run concurrently. Each batch is
    written to shared storage immediately, so downstream steps never refetch a page. To resume a
    run, reuse its `run_id`. Malformed pages never end a run; to guard against endless pagination,
    set `max_pages`, beyond which the run raises an error.
    """

    fetch: Fetch
    run_id: int
    started_at: datetime
    page_size: int = 10
    connections: int = 8
    max_wave_pages: int = 65_536
    max_pages: int | None = None

    def __post_init__(self) -> None:
        if min(self.page_size, self.connections, self.max_wave_pages) < 1:
            raise ValueError(
                "page_size, connections and max_wave_pages must be at least 1"
            )

    def responses(self, spark: SparkSession) -> DataFrame:
        """Fetch all responses for the run, including any the last batch read past the end."""
        folder = create_scratch_folder(spark)
        start_page = 0
        for batch_index in count():
            num_pages = min(self.connections << batch_index, self.max_wave_pages)
            if (
                self.max_pages is not None
                and (num_pages := min(num_pages, self.max_pages - start_page)) < 1
            ):
                raise ValueError(
                    f"the service has not ended after {self.max_pages} pages"
                )
            batch_df = self._wave(spark, start_page, num_pages)
            batch_df.write.parquet(f"{folder}/{batch_index}")
            reader = spark.read.schema(batch_df.schema).option(
                "recursiveFileLookup", True
            )
            classified_df = classify_pages(reader.parquet(f"{folder}/{batch_index}"))
            if not classified_df.filter(F.col("kind").isin("end", "error")).isEmpty():
                return reader.parquet(folder)
            start_page += num_pages

    def _wave(self, spark: SparkSession, start_page: int, num_pages: int) -> DataFrame:
        fetch, page_size = self.fetch, self.page_size

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses = [
                    fetch(page * page_size, page_size)
                    for page in batch["id"].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "page": batch["id"],
                        "http_status": pa.array(
                            [status for status, _ in responses], pa.int32()
                        ),
                        "payload": pa.array(
                            [body for _, body in responses], pa.string()
                        ),
                    }
                )

        return (
            spark.range(
                start_page, start_page + num_pages, numPartitions=self.connections
            )
            .mapInArrow(fetch_pages, "page BIGINT, http_status INT, payload STRING")
            .select(
                (F.col("page") + self.run_id * _MAX_PAGES_PER_RUN).alias("page_id"),
                F.lit(self.run_id).cast("long").alias("run_id"),
                (F.col("page") * page_size).alias("page_offset"),
                instant(self.started_at).alias("ingested_at"),
                "http_status",
                "payload",
            )
        )


def url_fetch(url_template: str, timeout_seconds: float = 30) -> Fetch:
    """Build a fetch function from a URL template with `{offset}` and `{limit}` placeholders.

    An HTTP error is returned as a response and ends the run. A connection error fails the task,
    which Spark then retries.
    """

    def fetch(offset: int, limit: int) -> tuple[int, str | None]:
        url = url_template.format(offset=offset, limit=limit)
        try:
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.status or 200, response.read().decode(
                    "utf-8", "replace"
                )
        except HTTPError as error:
            return error.code, None

    return fetch
