"""Tests that stored tables stay consistent after failed writes and replayed batches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from hearthroll.sinks import catalog, tables
from hearthroll.sinks.tables import KeyedTable, StoredTable
from hearthroll.sinks.versions import VersionHistory
from tests.compare import sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('stop'), id) AS id")
        )
    assert sorted_tuples(table.read()) == [(0,), (1,)]

    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert sorted_tuples(table.read()) == [(5,), (6,)]


def test_batch_replay_is_idempotent(spark, table):
    for batch_id in (1, 11, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted_tuples(table.read()) == [(1,), (11,)]
    assert sorted_tuples(table.read_last()) == [(11,)]


def test_compaction_bounds_live_folder_count(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    for batch_id in range(1, 31):
        writer = table if batch_id < 20 else StoredTable(spark, table.location)
        for _ in range(2):
            writer.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        assert len(writer.live_folders()) <= 7
    assert sorted_tuples(StoredTable(spark, table.location).read()) == [
        (batch_id,) for batch_id in range(1, 31)
    ]


@pytest.mark.parametrize(
    ("scale", "fold_share", "folders"),
    [(None, 0.1, 6), ("as_if_large", 0.1, 1), ("as_if_large", 9, 6)],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, tmp_path, request, scale, fold_share, folders
):
    if scale:
        request.getfixturevalue(scale)
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"], ["stamp"], fold_share)
    for values_sql in (
        "(1, 5, 'first'), (2, 5, 'kept')",
        "(1, 9, 'last')",
        "(1, 7, 'late'), (3, 1, 'new')",
    ) * 2:
        keyed_table.upsert(spark.sql(f"VALUES {values_sql} AS t(k, stamp, value)"))
    assert len(keyed_table.store.live_folders()) == folders
    assert sorted_tuples(keyed_table.read()) == [
        (1, 9, "last"),
        (2, 5, "kept"),
        (3, 1, "new"),
    ]


def test_expire_keeps_parts_referenced_by_retained_versions(spark, tmp_path):
    history = VersionHistory(spark, str(tmp_path))
    base_version = None
    for parts in (["rows/a", "rows/b", "report"], ["rows/b"], ["rows/b"]):
        base_version = history.draft(parts, {}, base_version)
        for part in parts:
            Path(base_version.path(part)).mkdir(parents=True)
        history.commit(base_version)
    Path(history.draft(["rows/b"], {}, base_version).path("rows/b")).mkdir(parents=True)

    assert history.expire(keep=2) == [f"{tmp_path}/0000000001/rows/b"]
    assert history.expire() == [
        f"{tmp_path}/0000000001/rows/b",
        f"{tmp_path}/0000000002",
    ]
    assert list(history.versions()) == [base_version]


def test_qualified_name_rejects_sql_injection():
    with pytest.raises(ValueError, match="not a name"):
        catalog.qualified_name("censo", "x` SET LOCATION '/'")
