"""Tests for the main load job, using hand-computed expected results."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthroll.operators import clustering
from hearthroll.plans import load, revisions
from hearthroll.plans.load import job
from hearthroll.plans.load.job import LoadConfig, get_or_load_table, run_load
from hearthroll.plans.load.person_rows import default_schema, build_person_rows
from hearthroll.plans.load.person_table import PersonTable
from hearthroll.sources.census import Census
from tests.compare import assert_clustered, read_json_lines, sorted_tuples
from tests.inputs import START, make_table, write_input_tables

CITY, VILLAGE = (13, 131, 13127), (11, 112, 11202)
MICRODATA = {
    "viviendas": [
        (1, *CITY, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1),
        (3, *VILLAGE, 2, 1, 1, 1, 1, 1, 1, 3, 4, 1),
        (3, *VILLAGE, 2, 1, 1, 1, 1, 1, 1, None, 0, 1),
        (902, *CITY, 2, 1, 2, 9, None, None, None, 0, 0, None),
        (None, *CITY),
    ],
    "hogares": [
        (1, 1, *CITY, 2, 9, 1, 1, 1, 2, 1, 1, 1),
        (2, 1, *CITY, 2),
        (1, 3, *VILLAGE, 2, 3),
        (2, 3, *VILLAGE, 2, None),
        (1, 900, *CITY, 2, 77),
    ],
    "personas": [
        (1, 1, 1, *CITY, 2, 1, 2, 58, 6, 1, 1, 1, 1, 2),
        (3, 1, 1, *VILLAGE, 2, 1, 2, -66, 2, 1, -66, 2, 1, 1),
        (3, 2, 1, 11, 11, 99, 2),
        (900, 1, 1, *CITY, 2),
        (901, 1, 1, *CITY, 1),
        (901, 1, 1, *CITY, 1),
        (1, 2, None, *CITY, 2),
    ],
}
CODES = """Campo;Codigo;Descripcion
tipo_operativo;2;Vivienda particular
p2_tipo_vivienda;1;Casa
p12_tenencia_viv;3;Arrendada con contrato
p12_tenencia_viv;9;Propiedad en sucesión o litigio
p12_tenencia_viv;NA;No aplica
tipologia_hogar;1;Unipersonal
sexo;2;Mujer
edad;0:85;Válidos
edad;-66;Valor suprimido
p27_nacionalidad;1;Chilena (exclusivamente)
p27_nacionalidad;-66;Valor suprimido
p37_alfabet;1;Sí
p37_alfabet;NA;
cant_per;NA;No aplica
"""
TERRITORIES = """Código,División,Territorio
13,Región,Metropolitana de Santiago
131,Provincia,Santiago
13127,Comuna,Recoleta
11,Región,Aysén
11,Provincia,Iquique
112,Provincia,Aysén
11202,Comuna,Cisnes
"""


@pytest.fixture(scope="module")
def config(tmp_path_factory) -> LoadConfig:
    input_dir = tmp_path_factory.mktemp("delivery")
    for name, rows in MICRODATA.items():
        pq.write_table(make_table(name, rows), input_dir / f"{name}_2024.parquet")
    revision = (1, START, START, "guardar", 1, *CITY, 2, 1, 1, 1, 1, 1, 1, 1, 0, 1)
    pq.write_table(
        make_table("viviendas_revisiones", [revision]),
        input_dir / "viviendas_revisiones.parquet",
    )
    line = (1, "tarde.csv", START, "1;901" + ";NA" * 12)
    pq.write_table(
        make_table("hogares_lineas", [line]), input_dir / "hogares_lineas.parquet"
    )
    (input_dir / "codigos_otros.csv").write_text(CODES, "utf-8")
    (input_dir / "codigos_territoriales.csv").write_text(
        TERRITORIES, "utf-8", newline="\r\n"
    )
    return LoadConfig(
        "censo",
        "personas",
        str(input_dir),
        str(tmp_path_factory.mktemp("loaded")),
        suffix="_2024",
    )


@pytest.fixture(scope="module")
def report(spark, config):
    return run_load(spark, config)


@pytest.fixture(scope="module")
def persons(spark, report) -> dict[tuple[int, int], dict]:
    return {
        (row.id_vivienda, row.id_hogar): row.asDict(True)
        for row in spark.table("censo.personas").collect()
    }


def test_decodes_person_with_nested_household_and_dwelling(persons):
    common_fields = {
        "tipo_operativo": "Vivienda particular",
        "ubicacion": {
            "region": "Metropolitana de Santiago",
            "provincia": "Santiago",
            "comuna": "Recoleta",
        },
    }
    dwelling = dict(
        common_fields,
        p2_tipo_vivienda="Casa",
        p3a_estado_ocupacion="1",
        p3b_estado_ocupacion="1",
        p6_fuente_agua="1",
        p8_serv_hig="1",
        p10_basura="1",
        cant_per=1,
        cant_hog=1,
        indice_hacinamiento="1",
    )
    household = dict(
        common_fields,
        p12_tenencia_viv="Propiedad en sucesión o litigio",
        p13_comb_cocina="1",
        p14_comb_calefaccion="1",
        p15a_serv_tel_movil="1",
        p15b_serv_compu="2",
        p15d_serv_internet_fija="1",
        p15e_serv_internet_movil="1",
        tipologia_hogar="Unipersonal",
        vivienda=dwelling,
    )
    assert persons[1, 1] == dict(
        common_fields,
        id_vivienda=1,
        id_hogar=1,
        id_persona=1,
        parentesco="1",
        sexo="Mujer",
        edad=58,
        p23_est_civil="6",
        p25_lug_nacimiento_rec="1",
        p27_nacionalidad="Chilena (exclusivamente)",
        p31_religion="1",
        p37_alfabet="Sí",
        depend_econ_deficit_hab="2",
        hogar=household,
    )


def test_decodes_suppressed_null_and_unknown_codes(persons):
    suppressed, blank = persons[3, 1], persons[3, 2]
    assert (suppressed["edad"], suppressed["p27_nacionalidad"]) == (
        -1,
        "Valor suprimido",
    )
    assert (blank["edad"], blank["sexo"], blank["p37_alfabet"]) == (None, None, None)
    assert blank["hogar"]["p12_tenencia_viv"] == "No aplica"
    assert persons[900, 1]["hogar"]["p12_tenencia_viv"] == "77"


def test_territory_lookup_is_scoped_by_division(persons):
    assert persons[3, 2]["ubicacion"] == {
        "region": "Aysén",
        "provincia": "Iquique",
        "comuna": "S/I",
    }


def test_households_share_minimum_row_of_duplicated_dwelling(persons):
    first, second = (
        persons[3, household_id]["hogar"]["vivienda"] for household_id in (1, 2)
    )
    assert first == second
    assert (first["cant_per"], first["cant_hog"]) == (None, -1)


def test_missing_parent_is_null(persons):
    assert persons[900, 1]["hogar"]["vivienda"] is None
    assert persons[901, 1]["hogar"] is None


def test_table_matches_target_schema(spark, report):
    assert spark.table("censo.personas").schema == default_schema().columns


def test_report_includes_row_counts_and_hot_keys(report):
    assert report.counters == dict(
        dwellings_read=5,
        households_read=5,
        persons_read=7,
        rows_rejected=2,
        dwelling_keys=4,
        household_keys=6,
        dwelling_errors=1,
        household_errors=1,
        persons_written=6,
    )
    assert [
        (key["clave"], key["filas"]) for key in report.hot_keys if key["puesto"] == 1
    ] == [("1|1", 2), ("3", 4)]


def test_writes_unmatched_parents_and_rejected_rows(spark, report):
    output_dir = Path(report.version.folder)
    (unmatched_dwelling,) = read_json_lines(output_dir / "errores/viviendas_sin_hogar")
    assert unmatched_dwelling.keys() == {"id_vivienda", "viviendas", "hogares"}
    assert (
        unmatched_dwelling["id_vivienda"],
        unmatched_dwelling["viviendas"][0]["cant_hog"],
        unmatched_dwelling["hogares"],
    ) == (902, 0, [])

    (unmatched_household,) = read_json_lines(
        output_dir / "errores/hogares_sin_personas"
    )
    assert (
        unmatched_household["id_vivienda"],
        unmatched_household["id_hogar"],
        unmatched_household["personas"],
    ) == (1, 2, [])
    assert (
        unmatched_household["hogar_vivienda"][0]["vivienda"]["p2_tipo_vivienda"]
        == "Casa"
    )

    rejected_df = spark.read.parquet(str(output_dir / "cuarentena/personas"))
    assert sorted_tuples(rejected_df.select("id_hogar", "comuna", "faltan")) == [
        (2, 13127, ["id_persona"])
    ]


def stop(*arguments):
    raise InterruptedError


def write_one_row(table, draft, rows, write=PersonTable.write):
    return write(table, draft, rows.limit(1))


@pytest.mark.parametrize(
    "fault", [(job, "write_rejects", stop), (PersonTable, "write", write_one_row)]
)
def test_load_is_not_published_after_interruption_or_row_count_mismatch(
    spark, config, tmp_path, monkeypatch, fault
):
    full_config = replace(config, dataset="recarga", output_location=str(tmp_path))
    street_config = replace(full_config, operation_type=1)
    table = run_load(spark, full_config).table
    with monkeypatch.context() as patched, pytest.raises(
        (InterruptedError, RuntimeError)
    ):
        patched.setattr(*fault)
        run_load(spark, street_config)
    assert spark.table("recarga.personas").count() == 6

    job_args = (spark, config.input_location, str(tmp_path))
    result_df = load.clustered_table_lookup(
        *job_args, dataset="recarga", sex="Mujer", marital_status="6", min_age=0
    )
    assert result_df.count() == 1
    assert (
        revisions.dwelling_revisions_refresh(*job_args, dataset="recarga").count() == 1
    )
    assert revisions.late_household_backfill(*job_args, dataset="recarga").count() == 2
    assert spark.table("recarga.personas").count() == 6
    counters = read_json_lines(
        Path(table.history.version().path("informe"), "contadores")
    )
    assert {"contador": "persons_written", "valor": 6} in counters

    run_load(spark, street_config)
    assert sorted_tuples(spark.table("recarga.personas").select("id_vivienda")) == [
        (901,),
        (901,),
    ]


def test_correction_uses_options_and_required_fields_of_original_load(
    spark, config, tmp_path
):
    *fields, household_field = json.loads(default_schema().text)
    (tmp_path / "schema.json").write_text(
        json.dumps([*fields, {**household_field, "mode": "REQUIRED"}])
    )
    options = dict(
        output_location=str(tmp_path),
        schema_path=f"{tmp_path}/schema.json",
        zero_is_missing=False,
    )
    table = run_load(
        spark, replace(config, dataset="estricto", **options), side_outputs=False
    ).table
    assert table.read().count() == 4

    job_args = (spark, config.input_location, str(tmp_path))
    revisions.person_table_catch_up(
        *job_args, dataset="estricto", feeds="hogares,viviendas"
    )
    assert table.read().count() == 6
    assert table.read().filter("id_vivienda = 1").first().hogar.vivienda.cant_hog == 0


def test_schema_change_replaces_table_and_old_versions_expire(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "input", **MICRODATA)
    output_dir = str(tmp_path / "output")
    table = get_or_load_table(spark, input_dir, output_dir, "cambio", "personas")
    (tmp_path / "output/cambio/personas/0000000002/unfinished").mkdir(parents=True)
    fields = [
        {"name": "id_vivienda", "type": "STRING"},
        {"name": "edad", "type": "INTEGER", "mode": "REQUIRED"},
    ]
    Path(input_dir, "new_schema.json").write_text(json.dumps(fields))

    load.person_table_schema_change(spark, input_dir, output_dir, dataset="cambio")
    assert sorted_tuples(spark.table("cambio.personas")) == [("1", 58), ("3", -1)]
    rejected_df = table.stored(table.history.version(), ["cuarentena"]).select(
        "id_vivienda", "faltan"
    )
    assert sorted_tuples(rejected_df) == [
        (dwelling_id, ["edad"]) for dwelling_id in ("3", "900", "901", "901")
    ]
    assert [Path(expired_path).name for expired_path in table.expire()] == [
        "0000000001",
        "0000000002",
    ]
    with pytest.raises(FileNotFoundError, match="no published version 1"):
        table.read(1)


def test_zero_household_count_can_be_preserved(spark, config):
    persons_df = build_person_rows(
        Census(spark, config.input_location, suffix="_2024"), zero_is_missing=False
    )
    assert persons_df.filter("id_vivienda = 3").first().hogar.vivienda.cant_hog == 0


@pytest.mark.parametrize(
    ("field", "message"),
    [
        ({"name": "estatura", "type": "INTEGER"}, "rows lack: estatura"),
        ({"name": "sexo", "type": "INTEGER"}, "do not fit"),
    ],
)
def test_incompatible_schema_fails_before_any_write(
    spark, config, tmp_path, field, message
):
    schema_path = tmp_path / "schema.json"
    output_dir = tmp_path / "output"
    schema_path.write_text(json.dumps([field]))
    with pytest.raises(ValueError, match=message):
        run_load(
            spark,
            replace(
                config, schema_path=str(schema_path), output_location=str(output_dir)
            ),
        )
    assert not output_dir.exists()


def test_codes_stored_as_doubles_are_decoded(spark, config):
    for name, rows in MICRODATA.items():
        table = make_table(name, rows).drop_columns(["area"])
        doubles = table.cast(
            pa.schema([(column, pa.float64()) for column in table.column_names])
        )
        pq.write_table(doubles, f"{config.input_location}/{name}_doubles.parquet")
    integers, doubles = (
        Census(spark, config.input_location, suffix=suffix, verify=True)
        for suffix in ("_2024", "_doubles")
    )
    assert sorted_tuples(build_person_rows(doubles)) == sorted_tuples(
        build_person_rows(integers)
    )


def test_census_accepts_dataframes_instead_of_files(spark, config, persons):
    input_dfs = {
        name: spark.createDataFrame(make_table(name, rows))
        for name, rows in MICRODATA.items()
    }
    persons_df = build_person_rows(
        Census(spark, config.input_location, frames=input_dfs)
    )
    assert persons_df.filter("id_vivienda = 1").first().asDict(True) == persons[1, 1]


@pytest.mark.parametrize("counted_values", [clustering.MAX_COUNTED_VALUES, 0])
def test_files_have_disjoint_cluster_column_ranges(
    spark, small, tmp_path, many_files, monkeypatch, counted_values
):
    monkeypatch.setattr(clustering, "MAX_COUNTED_VALUES", counted_values)
    assert_clustered(
        get_or_load_table(spark, small, str(tmp_path), "ordenado", "personas")
    )
