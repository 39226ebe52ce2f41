"""Tests for Parquet tables and scratch storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from fanfare.sources import storage
from fanfare.sources.tables import AppendTable, BatchTable, KeyedTable, SnapshotTable
from tests.builders import table
from tests.support import collect_tuples

SCHEMA = "key STRING, value INT"


@pytest.fixture
def rows(spark):
    return lambda **values: table(spark, SCHEMA, values.items())


def test_append_adds_rows(spark, rows, tmp_path):
    target = AppendTable(spark, str(tmp_path / "new"), SCHEMA)
    assert collect_tuples(target.read()) == []
    target.append(rows(a=1))
    target.append(rows(b=3))
    assert sorted(collect_tuples(target.read())) == [("a", 1), ("b", 3)]


def test_failed_replace_leaves_table_unchanged(spark, rows, tmp_path):
    target = SnapshotTable(spark, str(tmp_path), SCHEMA)
    target.replace(rows(a=1))
    original_snapshot = target.read()
    with pytest.raises(Exception, match="disk full"):
        target.replace(
            spark.range(1).selectExpr("'b' AS key", "raise_error('disk full') AS value")
        )
    assert collect_tuples(target.read()) == [("a", 1)]
    target.replace(rows(c=3))
    assert collect_tuples(target.read()) == [("c", 3)]
    assert collect_tuples(original_snapshot) == [("a", 1)]


def test_all_but_latest_two_versions_are_superseded(spark, rows, tmp_path):
    target = SnapshotTable(spark, str(tmp_path), SCHEMA)
    version_paths = []
    for value in range(4):
        target.replace(rows(a=value))
        version_paths.append(target.location)
        assert target.superseded() == version_paths[:-2]


def test_batch_writes_are_idempotent(spark, rows, tmp_path):
    target = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1, 0):
        target.add(batch_id, rows(a=batch_id))
    assert sorted(collect_tuples(target.read())) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upserts_and_deletes_by_key(spark, rows, tmp_path, compact_after):
    target = KeyedTable(
        spark, str(tmp_path), SCHEMA, key=("key",), compact_after=compact_after
    )
    target.update(0, rows(a=1, b=1, c=1))
    target.update(1, rows(a=2, d=None), replacing=rows(a=1, b=1))
    target.update(1, rows(z=9))
    target.update(2, rows(c=3))
    target.update(3, rows(b=4))
    assert dict(collect_tuples(target.read())) == {"a": 2, "b": 4, "c": 3, "d": None}
    assert dict(collect_tuples(target.read(before=2))) == {"a": 2, "c": 1, "d": None}
    assert collect_tuples(target.read(before=3, near=rows(a=0, b=0).select("key"))) == [
        ("a", 2)
    ]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = storage.materialize(rows(a=1))
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_tuples(materialized_df) == [("a", 1)]
    assert Path(urlparse(materialized_df.inputFiles()[0]).path).is_relative_to(
        urlparse(checkpoint_dir).path
    )


def test_scratch_scope_cleans_up_only_its_own_files(rows):
    outer_df = storage.materialize(rows(a=1))
    with storage.scratch_scope():
        inner_path = Path(urlparse(storage.materialize(outer_df).inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.exists()
    assert collect_tuples(outer_df) == [("a", 1)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_scratch_folder(session)
