"""Read XML activity files as one row per file, then parse them into one row per order.

Orders are extracted from Arrow batches using the standard library's C parser. Spark's built-in XML
reader cannot produce the same fields: it keeps the last occurrence of a duplicate tag, retains
nested markup, and does not distinguish empty tags from whitespace-only ones.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterable, Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanfare.functions.times import from_micros
from fanfare.operators.skew import prefilter, repartition_small_input
from fanfare.sources import schemas, storage
from fanfare.sources.schemas import RAW_ORDER_FIELDS

# Pickle this module's helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

LISTING_SCHEMA = "file_name STRING, ingested_at TIMESTAMP, length BIGINT"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_ROWS_PER_BATCH = 20_000


def list_xml_folder(
    spark: SparkSession, folder: str, known_df: DataFrame | None = None
) -> DataFrame:
    """List a folder's files not in `known_df` as `LISTING_SCHEMA` rows, without opening them.

    A file's modification time is used as its ingestion time. Empty files, which Spark scans skip,
    are included so that the load can reject them. Spark cannot read files whose names start with
    an underscore or a dot, so a warning is logged for each such XML file.
    """
    for name in storage.list_hidden_names(spark, folder, ".xml"):
        logger.warning("%s in %s is not loaded until it is renamed", name, folder)
    files_df = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    listing_df = files_df.select(*_get_file_metadata_columns(), "length")
    if known_df is None:
        known_df = listing_df.limit(0)
    seen_df = listing_df.union(known_df.filter("length = 0"))
    skipped_df = storage.list_input_file_names(files_df).join(
        seen_df, "file_name", "left_anti"
    )
    skipped_names = (row.file_name for row in skipped_df.collect())
    empty_files = [
        (name, storage.get_modification_time(spark, f"{folder}/{name}"), 0)
        for name in skipped_names
    ]
    new_df = listing_df.join(known_df, listing_df.columns, "left_anti")
    return (
        new_df.union(spark.createDataFrame(empty_files, LISTING_SCHEMA))
        if empty_files
        else new_df
    )


def read_xml_folder(
    spark: SparkSession, folder: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """Return the `file_id`, `file_name`, `ingested_at` and `payload` of each file in a folder.

    If `listing_df` is given, only the listed files are returned, and files older than its
    earliest entry are not opened.
    """
    if listing_df is None:
        listing_df = list_xml_folder(spark, folder)
    (earliest_micros,) = (
        listing_df.filter("length > 0").agg(F.min(F.unix_micros("ingested_at"))).first()
    )
    files_df = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    recent_df = _decode_payloads(
        files_df.filter(F.col("modificationTime") >= from_micros(earliest_micros))
    )
    matched_df = prefilter(recent_df, listing_df.select("file_name"))
    return _with_file_id(matched_df).union(get_empty_files(listing_df))


def get_empty_files(listing_df: DataFrame) -> DataFrame:
    """Return the empty files in a listing, with the same schema as `read_xml_folder`."""
    empty_files_df = listing_df.filter("length = 0").selectExpr(
        "file_name", "ingested_at", "'' AS payload"
    )
    return _with_file_id(empty_files_df)


def stream_xml_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream files as in `read_xml_folder`. An empty file triggers a batch but produces no row."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _with_file_id(
        _decode_payloads(
            reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
        )
    )


def shred_orders(files_df: DataFrame) -> DataFrame:
    """Return one row per `order` element under each file's root.

    Rows contain `file_id`, `ingested_at`, `position` and the raw order fields. A file with any
    malformed XML produces a single row with a null `position` instead.
    """
    arrow_schema = pa.schema(
        [("position", pa.int32()), *((f, pa.string()) for f in RAW_ORDER_FIELDS)]
    )
    return _flat_map_files(
        files_df,
        _extract_order_rows,
        arrow_schema,
        f"position INT, {schemas.RAW_ORDER}",
    )


def count_order_fields(files_df: DataFrame) -> DataFrame:
    """Count the orders (`records`) that contain each child element (`field`), per file."""
    arrow_schema = pa.schema([("field", pa.string()), ("records", pa.int64())])
    return _flat_map_files(
        files_df, _count_payload_fields, arrow_schema, "field STRING, records BIGINT"
    )


def _parse_order_elements(payload: str) -> list[ElementTree.Element] | None:
    """Return the root's `order` children, or None if parsing fails.

    Tag names are matched literally, so a namespace declaration does not cause orders to be missed.
    """
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = _reject_entity
    try:
        parser.Parse(payload, True)
    except expat.ExpatError:
        return None
    return [child for child in builder.close() if child.tag == "order"]


def _reject_entity(*_: object) -> None:
    raise expat.ExpatError("the entity is not defined in the file itself")


def _extract_order_rows(payload: str) -> Iterator[tuple]:
    orders = _parse_order_elements(payload)
    if orders is None:
        yield (None,) * (1 + len(RAW_ORDER_FIELDS))
    for position, order in enumerate(orders or ()):
        # Iterate in reverse to keep the first occurrence of a duplicate tag.
        text_by_tag = {child.tag: child.text for child in reversed(order)}
        yield position, *[
            text and text.strip() for text in map(text_by_tag.get, RAW_ORDER_FIELDS)
        ]


def _count_payload_fields(payload: str) -> Iterable[tuple]:
    counts: dict[str, int] = {}
    for order in _parse_order_elements(payload) or ():
        for tag in {child.tag for child in order}:
            counts[tag] = counts.get(tag, 0) + 1
    return counts.items()


def _flat_map_files(
    files_df: DataFrame,
    extract_rows: Callable[[str], Iterable[tuple]],
    arrow_schema: pa.Schema,
    ddl_schema: str,
) -> DataFrame:
    """Flat-map each payload to rows, prepending the source file's `file_id` and `ingested_at`."""

    def build_batch(
        source_batch: pa.RecordBatch, file_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        batch = source_batch.drop_columns("payload").take(file_indices)
        for field, values in zip(arrow_schema, zip(*rows)):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    def flat_map(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, rows = [], []
            for index, payload in enumerate(batch["payload"]):
                rows += extract_rows(payload.as_py() or "")
                file_indices += [index] * (len(rows) - len(file_indices))
                if len(rows) >= _ROWS_PER_BATCH:
                    yield build_batch(batch, file_indices, rows)
                    file_indices, rows = [], []
            if rows:
                yield build_batch(batch, file_indices, rows)

    source_df = repartition_small_input(
        files_df.select("file_id", "ingested_at", "payload")
    )
    return source_df.mapInArrow(
        flat_map, f"file_id BIGINT, ingested_at TIMESTAMP, {ddl_schema}"
    )


def _get_file_metadata_columns() -> list[Column]:
    file_name = F.substring_index("path", "/", -1)
    return [
        file_name.alias("file_name"),
        F.col("modificationTime").alias("ingested_at"),
    ]


def _decode_payloads(files_df: DataFrame) -> DataFrame:
    """Decode files as UTF-8. Invalid files are preserved as Base64, which never parses as XML."""
    base64_payload = F.concat(F.lit("base64:"), F.base64("content"))
    payload = F.coalesce(
        F.try_validate_utf8(F.col("content").cast("string")), base64_payload
    )
    return files_df.select(*_get_file_metadata_columns(), payload.alias("payload"))


def _with_file_id(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.xxhash64("file_name", "ingested_at", "payload").alias("file_id"), "*"
    )
