"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from hearthroll.layout import PERSONS
from hearthroll.operators import clustering
from hearthroll.plans import hierarchy, ingest, load, reports
from hearthroll.plans.load.person_rows import build_person_rows
from hearthroll.sinks.tables import KeyedTable
from hearthroll.sources.census import Census
from hearthroll.streaming.lookup import UnitLookup
from tests.compare import assert_matches_reference_sql
from tests.inputs import write_input_tables


@pytest.fixture
def plan_of(capsys, never_broadcast):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_load_scans_each_level_once_and_decodes_after_shuffling(spark, small, plan_of):
    plan = plan_of(build_person_rows(Census(spark, small)))
    assert extract_operators(plan).count("Scan") == 3
    assert extract_operators(plan).count("Exchange") <= 6
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert plan.index("ubicacion") > plan.rindex(") Exchange")
    assert "cod_caenes" not in plan
    assert "rangepartitioning" not in plan


def test_member_lists_are_built_once(spark, small, plan_of):
    assert (
        plan_of(hierarchy.roster_members_decoded(spark, small)).count(
            "partial_collect_list"
        )
        == 1
    )


def test_keyed_table_with_many_changes_is_read_with_one_join(spark, tmp_path, plan_of):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], ["stamp"])
    for version, num_rows in enumerate((100, 5)):
        keyed_table.upsert(spark.range(num_rows).withColumn("stamp", lit(version)))
    operators = extract_operators(plan_of(keyed_table.read()))
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("SortMergeJoin"),
    ) == (2, 2, 1)


def test_batch_lookup_does_not_shuffle_census_in_later_session(
    spark, small, tmp_path, plan_of
):
    census = Census(spark, small)
    UnitLookup(census, PERSONS, ["comuna"], str(tmp_path))
    for table in spark.catalog.listTables("hearthroll", "personas_*"):
        spark.sql(f"DROP TABLE hearthroll.{table.name}")
    batch_df = census.identified(PERSONS).filter("id_persona = 2")
    matched_df = UnitLookup(
        Census(spark, "nowhere"), PERSONS, ["comuna"], str(tmp_path)
    ).records(batch_df)
    assert extract_operators(plan_of(matched_df)).count("Exchange") == 1
    assert matched_df.count() == batch_df.select(*PERSONS.key).distinct().count()


@pytest.mark.parametrize(
    "job", [hierarchy.dwellings_decoded, hierarchy.persons_decoded_wide]
)
def test_decoding_needs_no_join_and_no_shuffle(spark, small, plan_of, job):
    assert set(extract_operators(plan_of(job(spark, small)))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, small, plan_of
):
    plan = plan_of(hierarchy.persons_deduplicated(spark, small))
    assert extract_operators(plan).count("Exchange") == 1
    assert plan.index("partial_min") < plan.index(") Exchange")


def test_deduplicated_census_saves_shuffle_and_preserves_results(
    spark, awkward, tmp_path, plan_of
):
    ingest.census_deduplication(spark, awkward, str(tmp_path))
    households_df = reports.household_composition(spark, str(tmp_path))
    assert extract_operators(plan_of(households_df)).count("Exchange") == 1
    assert_matches_reference_sql(reports.household_composition, households_df, awkward)
    assert_matches_reference_sql(
        reports.overcrowding_by_tenure,
        reports.overcrowding_by_tenure(spark, str(tmp_path)),
        awkward,
    )


def test_deduplicated_census_loads_after_file_is_added(spark, awkward, tmp_path):
    ingest.census_deduplication(spark, awkward, str(tmp_path))
    households_dir = tmp_path / "hogares.parquet"
    shutil.copy(
        next(households_dir.glob("*.parquet")), households_dir / "again.parquet"
    )
    assert (
        load.census_table_load(spark, str(tmp_path)).count()
        == Census(spark, awkward).units(PERSONS).count()
    )


def test_deduplication_writes_sorted_bounded_ranges_despite_hot_key(
    spark, tmp_path, as_if_skewed, monkeypatch
):
    monkeypatch.setattr(clustering, "MAX_RANGE_ROWS", 200, raising=False)
    persons = [(dwelling_id, 1, 1, 5) for dwelling_id in range(2_000)] + [
        (7, 1, 1, 2 + i % 9) for i in range(1_000)
    ]
    ingest.census_deduplication(
        spark,
        write_input_tables(tmp_path / "input", personas=persons),
        str(tmp_path / "output"),
    )
    arrow_tables = [
        pq.read_table(path)
        for path in sorted((tmp_path / "output" / "personas.parquet").glob("*.parquet"))
    ]
    deduplicated_rows = [
        (row["id_vivienda"], row["region"])
        for table in arrow_tables
        for row in table.to_pylist()
    ]
    assert deduplicated_rows == [
        (dwelling_id, 2 if dwelling_id == 7 else 5) for dwelling_id in range(2_000)
    ]
    assert max(map(len, arrow_tables)) <= 200


@pytest.mark.parametrize(
    "job", [hierarchy.household_rosters, hierarchy.dwelling_household_cogroup]
)
def test_list_aggregation_uses_one_shuffle(spark, small, plan_of, job):
    assert extract_operators(plan_of(job(spark, small))).count("Exchange") == 1


def test_report_prunes_unused_columns(spark, small, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(reports.age_sex_pyramid(spark, small))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        *PERSONS.key,
        "region",
        "sexo",
        "edad",
    ]


def test_operation_filter_is_pushed_down(spark, small, plan_of):
    df = Census(spark, small, keep=col("tipo_operativo") == 1, verify=True).rows(
        PERSONS
    )
    assert "EqualTo(tipo_operativo,1)" in plan_of(df)


def test_lookup_pushes_down_cluster_column_filters_and_prunes_nested_fields(
    spark, small, plan_of
):
    plan = plan_of(load.clustered_table_lookup(spark, small))
    for pushed_filter in (
        "EqualTo(sexo,Femenino)",
        "GreaterThanOrEqual(edad,65)",
        "EqualTo(p23_est_civil,En viudez)",
    ):
        assert pushed_filter in plan
    assert (
        "hogar:struct<tipologia_hogar:string,vivienda:struct<p6_fuente_agua:string>>"
        in plan
    )
