"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthroll import streaming
from hearthroll.sinks.tables import StoredTable
from hearthroll.sources.census import (
    DWELLING_REVISIONS,
    HOUSEHOLD_LINES,
    PERSON_REVISIONS,
)
from hearthroll.streaming.runner import Pace
from tests.compare import assert_matches_reference_sql, sorted_tuples
from tests.inputs import START, make_edge_case_tables, make_table, write_input_tables

FEEDS = (PERSON_REVISIONS, DWELLING_REVISIONS, HOUSEHOLD_LINES)
NUM_DELIVERIES = 3


def prepare(input_dir: Path, tables: dict) -> None:
    """Write the static census tables and create an empty directory for each feed."""
    for table_name in tables.keys() - FEEDS:
        pq.write_table(
            make_table(table_name, tables[table_name]),
            input_dir / f"{table_name}.parquet",
        )
    for feed in FEEDS:
        (input_dir / f"{feed}.parquet").mkdir()


def write_feed_files(
    input_dir: Path, tables: dict, file_index: int, of: int = NUM_DELIVERIES
) -> None:
    """Add one file to each feed. Rows are in random order, so every file has late and duplicate rows."""
    for name in FEEDS:
        pq.write_table(
            make_table(name, tables[name][file_index::of]),
            input_dir / f"{name}.parquet/{file_index}.parquet",
        )


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, monkeypatch, name):
    job = getattr(streaming, name)
    tables = make_edge_case_tables(seed=2)
    prepare(tmp_path, tables)
    job_args = (spark, str(tmp_path), str(tmp_path / "output"), Pace(files_per_batch=1))
    assert job(*job_args).isEmpty() == (job is not streaming.stream_commune_population)

    def inject_failure(write):
        def write_then_fail(self, rows, batch=None):
            write(self, rows, batch)
            if batch == 2:
                raise InterruptedError("stopped after a write")

        return write_then_fail

    write_feed_files(tmp_path, tables, 0)
    write_feed_files(tmp_path, tables, 1)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped after a write"
    ):
        patched.setattr(StoredTable, "append", inject_failure(StoredTable.append))
        patched.setattr(StoredTable, "replace", inject_failure(StoredTable.replace))
        job(*job_args)

    write_feed_files(tmp_path, tables, 2)
    assert_matches_reference_sql(job, job(*job_args), tmp_path)
    assert_matches_reference_sql(job, job(*job_args), tmp_path)


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_with_late_rows_compacts_output_and_uses_no_state_store(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("hearthroll.sinks.tables.FAN_IN", 2)
    job = getattr(streaming, name)
    tables = make_edge_case_tables(seed=3)
    output_dir = tmp_path / "output"
    prepare(tmp_path, tables)
    for file_index in range(6):
        write_feed_files(tmp_path, tables, file_index, of=6)
    assert_matches_reference_sql(
        job,
        job(spark, str(tmp_path), str(output_dir), Pace(files_per_batch=1)),
        tmp_path,
    )

    table_locations = {
        str(batch_dir.parent) for batch_dir in output_dir.rglob("*-batch-6")
    }
    assert table_locations and all(
        len(StoredTable(spark, location).live_folders()) <= 4
        for location in table_locations
    )
    assert not list(output_dir.rglob("state"))


def test_streams_quarantine_invalid_records(spark, tmp_path):
    revision = dict(
        id_revision=1,
        emitida=START,
        recibida=START,
        accion="guardar",
        id_vivienda=5,
        nota="sin hogar",
    )
    input_dir = write_input_tables(
        tmp_path / "input",
        personas_revisiones=[revision, revision],
        hogares_lineas=[(1, "a.csv", START, "1;5")],
    )
    assert streaming.stream_person_decode(spark, input_dir, str(tmp_path)).isEmpty()
    assert streaming.stream_household_upsert(spark, input_dir, str(tmp_path)).isEmpty()

    rejected_revisions_df = StoredTable(
        spark, f"{tmp_path}/cuarentena/{PERSON_REVISIONS}"
    ).read()
    rejected_lines_df = StoredTable(
        spark, f"{tmp_path}/cuarentena/hogares_vigentes"
    ).read()
    assert sorted_tuples(rejected_revisions_df.select("nota", "faltan")) == [
        ("sin hogar", ["id_hogar", "id_persona"])
    ]
    assert sorted_tuples(rejected_lines_df.select("archivo", "texto", "estado")) == [
        ("a.csv", "1;5", "field_count")
    ]


def test_redelivered_invalid_revision_is_quarantined_once(spark, tmp_path):
    revision = dict(id_revision=1, emitida=START, recibida=START, accion="guardar")
    for name in ("hogares", "codigos_otros", "codigos_territoriales"):
        pq.write_table(make_table(name, []), tmp_path / f"{name}.parquet")
    feed_dir = tmp_path / f"{PERSON_REVISIONS}.parquet"
    feed_dir.mkdir()
    for file_index in range(2):
        pq.write_table(
            make_table(PERSON_REVISIONS, [revision]), feed_dir / f"{file_index}.parquet"
        )
        streaming.stream_person_decode(spark, str(tmp_path), str(tmp_path / "output"))
    assert (
        StoredTable(spark, f"{tmp_path}/output/cuarentena/{PERSON_REVISIONS}")
        .read()
        .count()
        == 1
    )
