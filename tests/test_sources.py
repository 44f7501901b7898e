"""Tests for target schemas and input file validation."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from hearthroll.layout import DWELLINGS
from hearthroll.sources.census import Census
from hearthroll.sources.editions import read_numbered_lines
from hearthroll.sources.target_schema import TargetSchema
from tests.compare import sorted_tuples
from tests.inputs import make_table

FIELDS = [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
    {
        "name": "home",
        "type": "RECORD",
        "fields": [{"name": "code", "type": "STRING", "mode": "NULLABLE"}],
    },
]


@pytest.mark.parametrize("document", [FIELDS, {"fields": FIELDS}])
def test_conform_reorders_prunes_and_casts_columns(spark, document):
    schema = TargetSchema.parse(json.dumps(document))
    conformed_df = schema.conform(
        spark.sql("SELECT struct(1 AS spare, 7 AS code) AS home, 2 AS spare, 3 AS id")
    )
    assert schema.required == ("id",)
    assert (
        conformed_df.schema.simpleString()
        == "struct<id:bigint,home:struct<code:string>>"
    )
    assert sorted_tuples(conformed_df) == [(3, ("7",))]


def test_rejects_missing_nested_field(spark):
    with pytest.raises(ValueError, match="home.code"):
        TargetSchema.parse(json.dumps(FIELDS)).conform(
            spark.sql("SELECT 3 AS id, struct(1 AS spare) AS home")
        )


@pytest.mark.parametrize(
    "field", [{"type": "GEOGRAPHY"}, {"type": "STRING", "mode": "REPEATED"}]
)
def test_rejects_unsupported_types_and_modes(field):
    with pytest.raises(ValueError, match="Field odd"):
        TargetSchema.parse(json.dumps([{"name": "odd", **field}]))


def test_rejects_input_missing_required_column(spark, tmp_path):
    pq.write_table(
        make_table("viviendas", [(1,)]).drop_columns(["cant_hog"]),
        tmp_path / "viviendas.parquet",
    )
    with pytest.raises(ValueError, match="lacks the columns cant_hog"):
        Census(spark, str(tmp_path), verify=True).rows(DWELLINGS)


def test_line_numbering_includes_blank_lines(spark, tmp_path):
    (tmp_path / "edition.csv").write_bytes("título\r\n\nlast\n".encode())
    assert sorted_tuples(read_numbered_lines(spark, f"{tmp_path}/edition.csv")) == [
        (1, "título\r"),
        (2, ""),
        (3, "last"),
    ]
