"""Tests for packing codes into bigints and shuffling the packed columns during a load."""

from __future__ import annotations

import re
from itertools import product

from hearthroll.functions.records import alias_fields
from hearthroll.operators.packing import Packing
from hearthroll.plans.load.person_rows import default_schema, build_person_rows
from hearthroll.sources.census import Census
from tests.compare import sorted_tuples
from tests.inputs import write_input_tables


def test_packing_round_trips_and_preserves_sort_order(spark):
    boundary_values = [None, -(2**31), 0, 2**31 - 1]
    rows = list(
        product(
            [None, -99, 0, 7],
            boundary_values,
            boundary_values,
            [None, "", "G"],
            [None],
            [-(2**31), 1],
        )
    )
    df = spark.createDataFrame(rows, "a int, b int, c int, d string, e int, f int")
    packing = Packing.measured(df, "row")
    packed_df = df.select(*alias_fields(packing.packed(df.columns))).orderBy(
        *packing.words
    )
    assert [
        tuple(row)
        for row in packed_df.select(
            *alias_fields(packing.unpacked(df.columns))
        ).collect()
    ] == sorted_tuples(df)


def test_load_shuffles_bounded_number_of_columns(
    spark, tmp_path, never_broadcast, capsys
):
    input_dir = write_input_tables(
        tmp_path,
        viviendas=[(1, 5)],
        hogares=[(1, 1, 5)],
        personas=[(1, 1, 1, 5), (1, 1, 2, -99)],
    )
    build_person_rows(
        Census(spark, input_dir), default_schema("person_table_revised")
    ).explain("formatted")
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
    )
    assert 0 < max(map(int, shuffle_column_counts)) <= 16
