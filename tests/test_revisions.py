"""Tests for applying corrections to stored tables incrementally and idempotently."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from hearthroll.layout import DWELLINGS, HOUSEHOLDS, PERSONS
from hearthroll.operators import bounds
from hearthroll.plans import revisions
from hearthroll.plans.load.job import get_or_load_table
from hearthroll.plans.load.person_rows import build_person_rows
from hearthroll.plans.load.person_table import PersonTable
from hearthroll.plans.revisions import nested, version_diff
from hearthroll.plans.revisions.persons import (
    merge_revisions,
    get_or_create_persons_table,
)
from hearthroll.plans.revisions.version_diff import compare_versions
from hearthroll.sources.census import PERSON_REVISIONS, Census
from tests.compare import assert_matches_reference_sql, assert_clustered, sorted_tuples
from tests.inputs import START, write_input_tables

# Dwelling 3 is missing, as are the households of dwellings 4 and 5.
CENSUS = {
    "viviendas": [(1, 1), (2, 1), (4, 1), (6, 1)],
    "hogares": [(1, 1), (1, 2), (1, 3), (1, 6)],
    "personas": [(dwelling_id, 1, 1) for dwelling_id in (1, 1, 2, 3, 4, 5, 6)],
    "codigos_territoriales": [("1", "Región", "Norte"), ("2", "Región", "Sur")],
}


def test_feed_batches_can_be_merged_in_any_order(spark, awkward, tmp_path):
    census = Census(spark, awkward)
    for remainder in (2, 0, 1, 2):
        batch_df = census.table(PERSON_REVISIONS).filter(
            f"pmod(id_revision, 3) = {remainder}"
        )
        merged_df = merge_revisions(
            get_or_create_persons_table(census, str(tmp_path)), batch_df
        )
    assert_matches_reference_sql(revisions.person_revisions_merge, merged_df, awkward)


def test_refresh_matches_full_load_of_corrected_dwellings(spark, tmp_path):
    changes = [("guardar", 1, 2), ("baja", 2), ("guardar", 3, 2), ("guardar", 4, 2)]
    feed = [
        (revision_id, START, START, *change)
        for revision_id, change in enumerate(changes)
    ]
    input_dir = write_input_tables(
        tmp_path / "input", **CENSUS, viviendas_revisiones=feed
    )
    corrected_dir = write_input_tables(
        tmp_path / "corrected",
        **{**CENSUS, "viviendas": [(1, 2), (3, 2), (4, 2), (6, 1)]},
    )

    expected = sorted_tuples(build_person_rows(Census(spark, corrected_dir)))
    for _ in range(2):
        revisions.dwelling_revisions_refresh(
            spark, input_dir, str(tmp_path), dataset="corregido", table="gente"
        )
        assert sorted_tuples(spark.table("corregido.gente")) == expected


def test_backfill_matches_full_load_with_late_household(spark, tmp_path):
    lines = [
        (dwelling_id, "tarde.csv", START, f"1;{dwelling_id};2" + ";NA" * 11)
        for dwelling_id in (1, 4)
    ]
    input_dir = write_input_tables(tmp_path / "input", **CENSUS, hogares_lineas=lines)
    complete_dir = write_input_tables(
        tmp_path / "completed", **{**CENSUS, "hogares": [*CENSUS["hogares"], (1, 4, 2)]}
    )

    expected = sorted_tuples(build_person_rows(Census(spark, complete_dir)))
    table = PersonTable(spark, str(tmp_path), "hearthroll", "personas")
    for _ in range(2):
        backfilled_df = revisions.late_household_backfill(
            spark, input_dir, str(tmp_path)
        )
        assert sorted_tuples(
            backfilled_df.select("id_vivienda", "id_linea", "tiene_vivienda")
        ) == [(4, 4, True)]
        assert sorted_tuples(table.read()) == expected
        parts = table.history.version().parts
        assert (
            parts["personas/parte=con_hogar"],
            parts["personas/parte=sin_hogar"],
        ) == (1, 2)


def test_corrections_are_order_independent_and_preserve_clustering(
    spark, small, tmp_path, many_files
):
    jobs = [revisions.dwelling_revisions_refresh, revisions.late_household_backfill]
    results = []
    for dataset, ordered_jobs in (("uno", jobs), ("otro", jobs[::-1])):
        table = PersonTable(spark, str(tmp_path), dataset, "personas")
        for job in ordered_jobs:
            assert_matches_reference_sql(
                job, job(spark, small, str(tmp_path), dataset=dataset), small
            )
            assert_clustered(table)
        results.append(sorted_tuples(table.read()))
    assert results[0] == results[1]


def test_version_diff_compares_rows_as_multisets_and_fields_as_sets(spark):
    def make_version_df(*rows):
        schema = "id_vivienda long, id_hogar long, id_persona long, a string, b string, hogar struct<c string>"
        return spark.createDataFrame([(1, 1, *row) for row in rows], schema)

    unchanged_row = (1, "x", None, None)
    duplicate_row = (2, "x", "y", None)
    old_df = make_version_df(
        unchanged_row,
        duplicate_row,
        (3, "x", None, None),
        (4, "x", "y", ("z",)),
        (5, "", "", None),
    )
    new_df = make_version_df(
        unchanged_row,
        duplicate_row,
        duplicate_row,
        (3, None, "x", None),
        (4, "x", "y", None),
        (6, "", "", None),
    )
    assert [row[2:] for row in sorted_tuples(compare_versions(old_df, new_df))] == [
        (2, "changed", 1, 2, []),
        (3, "changed", 1, 1, ["a", "b"]),
        (4, "changed", 1, 1, ["hogar.c"]),
        (5, "removed", 1, 0, []),
        (6, "added", 0, 1, []),
    ]
    assert sorted_tuples(
        compare_versions(old_df, old_df.drop("hogar")).select("id_persona", "campos")
    ) == [(4, ["hogar.c"])]


def test_version_diff_compares_value_sets_only_for_duplicate_keys(spark, monkeypatch):
    compared_dfs = []
    original_unequal_sets = version_diff._unequal_sets
    monkeypatch.setattr(bounds, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(
        version_diff,
        "_unequal_sets",
        lambda *args: compared_dfs.append(args[0]) or original_unequal_sets(*args),
    )
    old_df = spark.range(2_000).selectExpr(
        "id AS id_vivienda", "1L AS id_hogar", "1L AS id_persona", "'x' AS a", "1 AS b"
    )
    new_df = old_df.selectExpr(
        *PERSONS.key, "IF(id_vivienda % 2 = 0, NULL, a) AS a", "b"
    )
    new_df = new_df.union(
        old_df.filter("id_vivienda = 1").selectExpr(*PERSONS.key, "a", "2 AS b")
    )
    changed_fields = {
        row.id_vivienda: row.campos
        for row in compare_versions(old_df, new_df).collect()
    }
    assert changed_fields == {1: ["b"]} | {
        dwelling_id: ["a"] for dwelling_id in range(0, 2_000, 2)
    }
    assert compared_dfs[0].count() < 20


def test_raw_codes_are_stored_in_few_parquet_columns(spark, tmp_path):
    table = get_or_load_table(
        spark,
        write_input_tables(tmp_path / "input", **CENSUS),
        str(tmp_path),
        "estrecho",
        "personas",
    )
    version = table.history.version()
    parquet_schema = pq.ParquetFile(
        next(Path(version.path("personas/parte=con_hogar")).glob("*.parquet"))
    ).schema
    assert sum(column.path.startswith("codigos.") for column in parquet_schema) == 9
    codes_df = table.stored(version, ["con_hogar"]).select(
        "id_vivienda", "codigos.vivienda.region"
    )
    assert sorted_tuples(codes_df) == [(1, 1), (1, 1), (2, 1), (3, None), (6, 1)]


def test_correction_unpacks_only_updated_levels(spark, tmp_path, monkeypatch, capsys):
    packed_dfs = []
    original_packed_codes = nested.packed_codes
    monkeypatch.setattr(
        nested,
        "packed_codes",
        lambda *args, **kwargs: packed_dfs.append(
            original_packed_codes(*args, **kwargs)
        )
        or packed_dfs[-1],
    )
    input_dir = write_input_tables(
        tmp_path / "input",
        **CENSUS,
        viviendas_revisiones=[(1, START, START, "guardar", 1, 2)],
    )
    updated_df = revisions.dwelling_revisions_refresh(
        spark, input_dir, str(tmp_path), dataset="intacto"
    )
    assert_matches_reference_sql(
        revisions.dwelling_revisions_refresh, updated_df, input_dir
    )
    for level, is_repacked in (
        (PERSONS, False),
        (HOUSEHOLDS, False),
        (DWELLINGS, True),
    ):
        packed_dfs[0].select(f"_{level.record}0").explain()
        assert ("array_position" in capsys.readouterr().out) == is_repacked
