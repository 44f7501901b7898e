"""Test the command-line interface."""

from __future__ import annotations

import json
import shutil

import pytest

from hearthroll.cli import main
from hearthroll.registry import JOBS
from tests.compare import read_json_lines, sorted_tuples


def test_list_prints_all_jobs_and_options(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(JOBS)
    assert "dwelling_sample [one_in=20] [seed=0]" in lines


def test_load_publishes_table_with_given_schema(spark, small, tmp_path, capsys):
    schema_path = tmp_path / "schema.json"
    schema_path.write_text(
        '[{"name": "sexo", "type": "STRING"}, {"name": "id_persona", "type": "INTEGER"}]'
    )
    table_args = ["--dataset", "consola", "--table", "personas"]
    main(
        [
            "load",
            *table_args,
            "--input",
            small,
            "--output",
            str(tmp_path),
            "--schema",
            str(schema_path),
        ]
    )

    table_df = spark.table("consola.personas")
    assert table_df.columns == ["sexo", "id_persona"]
    assert (
        table_df.count()
        == json.loads(capsys.readouterr().out)["counters"]["persons_written"]
    )


def test_export_filters_by_operation_type(spark, small, tmp_path):
    main(
        ["export", "--input", small, "--output", str(tmp_path), "--operation-type", "3"]
    )
    collective_df = spark.read.parquet(f"{small}/personas.parquet").filter(
        "tipo_operativo = 3"
    )
    assert len(read_json_lines(tmp_path / "personas")) == collective_df.count()


def test_dictionary_converts_csv_to_parquet(spark, small, tmp_path):
    (tmp_path / "edition.csv").write_text(
        "campo;codigo;descripcion\nsexo;1;Varón\nsexo;2\n", "utf-8"
    )
    main(
        [
            "dictionary",
            "codes",
            f"{tmp_path}/edition.csv",
            "--input",
            small,
            "--output",
            str(tmp_path),
        ]
    )
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/codigos_otros.parquet")) == [
        ("sexo", "1", "Varón")
    ]


def test_run_reads_suffixed_inputs_and_expire_removes_old_version(
    spark, small, tmp_path, capsys
):
    for name in (
        "viviendas",
        "hogares",
        "personas",
        "codigos_otros",
        "codigos_territoriales",
    ):
        shutil.copy(
            f"{small}/{name}.parquet",
            tmp_path / f"{name}{'' if '_' in name else '_2024'}.parquet",
        )
    io_args = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--suffix",
        "_2024",
    ]
    main(["run", "age_sex_pyramid", *io_args])
    for _ in range(2):
        main(
            [
                "run",
                "census_table_load",
                *io_args,
                "--set",
                "dataset=entrega",
                "--set",
                "table=gente",
            ]
        )
    result_df = spark.read.parquet(f"{tmp_path}/out/resultados/census_table_load")
    assert spark.table("entrega.gente").count() == result_df.count()

    capsys.readouterr()
    main(
        [
            "expire",
            "--output",
            f"{tmp_path}/out",
            "--dataset",
            "entrega",
            "--table",
            "gente",
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        f"{tmp_path}/out/entrega/gente/0000000001"
    ]


def test_run_passes_options_and_writes_the_result(spark, small, tmp_path):
    main(
        [
            "run",
            "hot_join_keys",
            "--input",
            small,
            "--output",
            str(tmp_path),
            "--set",
            "top=2",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/resultados/hot_join_keys").count() == 4


@pytest.mark.parametrize(
    ("extra", "message"),
    [
        (["--set", "bottom=2"], "it has: top"),
        (["--set", "top=many"], "Option top"),
        (["--every", "1 hour"], "stream"),
    ],
)
def test_run_rejects_invalid_option_with_message(small, extra, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", "hot_join_keys", "--input", small, *extra])
