"""Helpers for reading job output and comparing it with the reference SQL result as multisets of rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthroll.plans.load.person_rows import CLUSTER_COLUMNS, HOUSED, UNHOUSED
from hearthroll.plans.load.person_table import PersonTable, row_folders
from hearthroll.registry import get_reference_sql


def sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in folder.glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]


def query(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_reference_sql(
    job: Callable, result: DataFrame, folder: str | Path
) -> None:
    assert_same_rows(result.toArrow(), query(folder, get_reference_sql(job)))


def assert_clustered(table: PersonTable) -> None:
    """Assert that each partition has multiple files and is sorted by the cluster columns across them."""
    for partition in row_folders([HOUSED, UNHOUSED]):
        files = sorted(Path(table.history.version().path(partition)).glob("*.parquet"))
        rows = [
            row
            for file in files
            for row in pq.ParquetFile(file).read(list(CLUSTER_COLUMNS)).to_pylist()
        ]
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert len(files) > 1
        assert all(previous <= current for previous, current in pairwise(sort_keys))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats are compared with a tolerance."""
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        _rows(table, float_columns) for table in (actual, expected)
    )

    extra = Counter(row_key for row_key, _ in actual_rows)
    missing = Counter(row_key for row_key, _ in expected_rows)
    extra, missing = extra - missing, missing - extra
    assert (
        not extra and not missing
    ), f"unexpected rows: {list(extra)[:3]}; missing rows: {list(missing)[:3]}"
    for (row_key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert all(
            map(_close, actual_floats, expected_floats)
        ), f"{float_columns} are {actual_floats}, not {expected_floats}, for {row_key}"


def _rows(table: pa.Table, float_columns: list[str]) -> list[tuple[str, tuple]]:
    columns = {
        name: _timestamps_to_int(table[name]).to_pylist() for name in table.column_names
    }
    exact_values = zip(
        *(values for name, values in columns.items() if name not in float_columns)
    )
    float_values = (
        zip(*(columns[name] for name in float_columns))
        if float_columns
        else [()] * table.num_rows
    )
    return sorted(zip(map(repr, exact_values), float_values), key=lambda row: row[0])


def _timestamps_to_int(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column


def _close(ours: float | None, theirs: float | None) -> bool:
    if ours is None or theirs is None:
        return ours is theirs
    return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_struct(data_type):
        return f"struct<{', '.join(f'{field.name}: {_type_name(field.type)}' for field in data_type)}>"
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
