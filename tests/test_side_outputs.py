"""Tests for job side outputs and how reruns affect them."""

from __future__ import annotations

import pytest

from hearthroll.plans import hierarchy, ingest, load
from hearthroll.registry import JOBS
from hearthroll.sources.census import CODES, TERRITORIES, Census
from tests.compare import read_json_lines, sorted_tuples
from tests.inputs import START, number_lines, write_input_tables


def test_export_writes_three_outputs_and_overwrites_them_on_rerun(
    spark, empty, tmp_path
):
    input_dir = write_input_tables(
        tmp_path / "input",
        viviendas=[(1, 1, 11, 1101, 1), (2, 1, 11, 1101, 1), (3, 1, 11, 1101, 2)],
        hogares=[
            (0, 1, 1, 11, 1101, 1),
            (1, 2, 1, 11, 1101, 2),
            (0, 4, 1, 11, 1101, 1),
        ],
        personas=[(1, 0, 1, 1, 11, 1101, 1), (4, 0, 1, 1, 11, 1101, 2)],
        codigos_otros=[("tipo_operativo", "1", "Vía pública")],
    )
    output_dirs = [
        tmp_path / name
        for name in (
            "personas",
            "errores/viviendas_sin_hogar",
            "errores/hogares_sin_personas",
        )
    ]

    load.street_operation_export(spark, input_dir, str(tmp_path))
    assert [
        [line["id_vivienda"] for line in read_json_lines(path)] for path in output_dirs
    ] == [[1], [2], [4]]
    assert (
        read_json_lines(output_dirs[0])[0]["hogar"]["vivienda"]["tipo_operativo"]
        == "Vía pública"
    )

    load.street_operation_export(spark, empty, str(tmp_path))
    assert [read_json_lines(path) for path in output_dirs] == [[], [], []]


def test_reports_customers_without_orders_and_orders_without_line_items(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path / "input",
        customer=[(1,), (2,)],
        orders=[(10, 1), (11, None)],
        lineitem=[(10, 1)],
    )
    load.order_hierarchy_load(spark, input_dir, str(tmp_path))
    assert [
        line["c_custkey"]
        for line in read_json_lines(tmp_path / "errores/clientes_sin_pedidos")
    ] == [2]
    assert [
        line["o_orderkey"]
        for line in read_json_lines(tmp_path / "errores/pedidos_sin_lineas")
    ] == [11]


def test_rerun_clears_stale_route_partition(spark, tmp_path):
    person = {"id_vivienda": 1, "id_hogar": 1, "id_persona": 1, "cod_caenes": "A"}
    for run_index, households in enumerate([[], [(1, 1)]]):
        input_dir = write_input_tables(
            tmp_path / f"input{run_index}", personas=[person], hogares=households
        )
        hierarchy.person_link_routing(spark, input_dir, str(tmp_path))

    def read_industry_codes(route: str) -> list[tuple]:
        return sorted_tuples(
            spark.read.parquet(f"{tmp_path}/rutas/ruta={route}").select("cod_caenes")
        )

    assert read_industry_codes("no_dwelling") == [("A",)]
    assert read_industry_codes("no_household") == read_industry_codes("linked") == []


def test_dictionary_loads_write_tables_readable_by_census(spark, tmp_path):
    # The malformed lines are synthetic test data.
    input_dir = write_input_tables(
        tmp_path / "input",
        codigos_lineas=number_lines(
            "campo;codigo;descripcion",
            "sexo;1;Varón",
            "sexo;2;Mujer; adulta",
            "sexo;1;Hombre\r",
        ),
        territorios_lineas=number_lines(
            "codigo,division,territorio", '1,Región,"Norte, grande"', "2,Zona,Centro\r"
        ),
    )
    ingest.code_dictionary_load(spark, input_dir, str(tmp_path))
    ingest.territory_dictionary_load(spark, input_dir, str(tmp_path))

    output_census = Census(spark, str(tmp_path))
    assert sorted_tuples(output_census.table(CODES)) == [("sexo", "1", "Hombre")]
    assert sorted_tuples(output_census.table(TERRITORIES)) == [
        ("1", "Región", "Norte, grande")
    ]
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cuarentena/codigos_lineas")
    ) == [(3, "sexo;2;Mujer; adulta")]
    assert sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cuarentena/territorios_lineas")
    ) == [(3, "2,Zona,Centro\r")]


def test_household_ingest_is_idempotent(spark, tmp_path):
    lines = [(1, "a.csv", START, "1;5" + ";NA" * 12), (2, "b.csv", START, "1;5")]
    input_dir = write_input_tables(tmp_path / "input", hogares_lineas=lines)
    for _ in range(2):
        ingest.household_file_ingest(spark, input_dir, str(tmp_path))

    loaded_df = spark.read.parquet(f"{tmp_path}/hogares_lineas/destino=hogares")
    rejected_df = spark.read.parquet(f"{tmp_path}/hogares_lineas/destino=cuarentena")
    assert sorted_tuples(loaded_df.select("id_linea", "id_vivienda")) == [(1, 5)]
    assert sorted_tuples(rejected_df.select("archivo", "texto", "estado")) == [
        ("b.csv", "1;5", "field_count")
    ]


@pytest.mark.parametrize(
    "name",
    [
        "code_dictionary_load",
        "dwelling_sample",
        "synthetic_microdata_release",
        "territory_dictionary_load",
    ],
)
def test_job_refuses_to_overwrite_input_tables(spark, tmp_path, name):
    input_dir = write_input_tables(tmp_path)
    with pytest.raises(ValueError, match="would replace the input"):
        JOBS[name](spark, input_dir, f"file:{input_dir}/")
