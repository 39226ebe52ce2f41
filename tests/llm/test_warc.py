"""Test WARC round trips, file formats and random access. All pages are synthetic."""

import base64
import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from fanfare.llm.warc import BundleLayout, read_archives, read_index, write_archives
from fanfare.llm.warc_records import format_record, parse_record
from tests.llm.corpora import add_conflicting_columns, generate_text
from tests.support import assert_same_rows, records, collect_tuples

SMALL_LAYOUT = BundleLayout(frame_bytes=4000, bundle_bytes=8000)
SAMPLE_PAGES = [
    (n, f"https://site.example/{n}", generate_text(n, 80) if n % 3 else "hot")
    for n in range(200)
]


def round_trip_archives(spark, rows, output_dir, **options):
    pages_df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)
    write_archives(add_conflicting_columns(pages_df), str(output_dir), **options)
    return read_archives(spark, str(output_dir))


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, like_a_cluster, tmp_path
):
    rows_by_id = {
        row["page_id"]: row
        for row in records(
            round_trip_archives(spark, SAMPLE_PAGES, tmp_path, layout=SMALL_LAYOUT)
        )
    }
    assert len(rows_by_id) == len(SAMPLE_PAGES)
    for page_id, url, html in SAMPLE_PAGES:
        row, payload = rows_by_id[page_id], html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (
            url,
            len(html),
            digest,
        )
        actual = (
            row["record_type"],
            row["payload"],
            row["refers_to"],
            row["refers_to_record"],
        )
        if html == "hot" and page_id != 198:
            assert actual == ("revisit", None, 198, rows_by_id[198]["record_id"])
        else:
            assert actual == ("response", payload, None, None)


def test_payloads_below_min_revisit_bytes_are_always_responses(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    result_df = round_trip_archives(spark, rows, tmp_path, min_revisit_bytes=3)
    assert dict(collect_tuples(result_df, "page_id", "refers_to")) == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested_warc = "漢\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_text = generate_text(0, 300_000)
    rows = [(None, None, None), (0, "", ""), (1, "a b\r\nWARC-Type: x", nested_warc)]
    rows += [(2, "u", long_text)] * 2
    result_df = round_trip_archives(
        spark, rows, tmp_path, captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    assert_same_rows(
        collect_tuples(
            result_df, "page_id", "url", "record_type", "refers_to", "payload"
        ),
        [
            (None, None, "revisit", 0, None),
            (0, None, "response", None, b""),
            (1, "a%20b%0D%0AWARC-Type:%20x", "response", None, nested_warc.encode()),
            *[(2, "u", "response", None, long_text.encode())] * 2,
        ],
    )
    assert set(collect_tuples(result_df, "date")) == {("2025-01-02T00:00:00Z",)}


def test_bundle_is_valid_zstandard_with_seek_table(spark, tmp_path):
    round_trip_archives(spark, SAMPLE_PAGES, tmp_path, layout=SMALL_LAYOUT)
    bundles = list((tmp_path / "bundles").iterdir())
    num_records = 0
    for bundle in bundles:
        data = bundle.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        compressed_sizes, decompressed_sizes = zip(
            *struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9])
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .readall()
        )
        assert (magic, sum(compressed_sizes) + 8 * num_frames + 17) == (
            0x8F92EAB1,
            len(data),
        )
        assert decompressed.startswith(b"WARC/1.1\r\n") and len(decompressed) == sum(
            decompressed_sizes
        )
        num_records += decompressed.count(b"WARC/1.1\r\n")
    assert len(bundles) > 2 and num_records == len(SAMPLE_PAGES)


def test_record_lookup_skips_other_frames(spark, tmp_path):
    all_records_df = round_trip_archives(
        spark, SAMPLE_PAGES, tmp_path, layout=SMALL_LAYOUT
    )
    entry = read_index(spark, str(tmp_path)).filter("frame = 1 AND offset > 0").first()
    with (tmp_path / "bundles" / entry.bundle).open("r+b") as bundle:
        bundle.seek(100)
        bundle.write(b"deliberate damage to the first frame")

    record_ids_df = spark.createDataFrame(
        [(entry.record_id,), ("<unknown>",)], "record_id STRING"
    )
    assert collect_tuples(
        read_archives(spark, str(tmp_path), record_ids_df), "page_id"
    ) == [(entry.page_id,)]
    with pytest.raises(PythonException, match="ZstdError"):
        all_records_df.collect()


def test_rejects_corrupted_or_truncated_record():
    page = {
        "page_id": 1,
        "url": "u",
        "payload": b"text",
        "content_hash": "0",
        "original": None,
    }
    _, record = format_record(page, "2025-01-02T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"\ntext", b"\ntent"))
    with pytest.raises(ValueError, match="whole"):
        parse_record(record[:-1])


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip_archives(spark, [], tmp_path).count() == 0
