"""Tests for deduplicating documents by id, regardless of their other columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from hearthroll.llm.frames import identified
from tests.compare import sorted_tuples
from tests.llm.corpus import documents, write_inputs

ROWS = [
    (1, "b", "x"),
    (1, "a", "z"),
    (1, "a", "y"),
    (2, "c", "x"),
    (2, None, "y"),
    (3, "d", None),
    (None, "e", "x"),
]
EXPECTED_ROWS = [(1, "a", "y"), (2, None, "y"), (3, "d", None)]


def make_identified_documents(spark):
    return identified(
        spark.createDataFrame(ROWS, "doc_id int, text string, source string"),
        "text",
        "source",
    )


def test_deduplication_does_not_shuffle_unique_documents(spark, capsys):
    df = make_identified_documents(spark)
    df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted_tuples(df) == EXPECTED_ROWS


def test_deduplicates_when_duplicate_ids_exceed_broadcast_limit(spark, never_broadcast):
    assert sorted_tuples(make_identified_documents(spark)) == EXPECTED_ROWS


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_maps_and_special_column_names_with_duplicate_ids(
    spark, tmp_path, name, stage
):
    extra_columns = {
        "meta": create_map(lit("k"), "source"),
        "a.b c": lit(1),
        "count": lit(2),
        "least": lit(3),
    }
    docs = documents(spark, ["one two three", "four five six"]).withColumns(
        extra_columns
    )
    folder = write_inputs(
        spark, tmp_path, docs.union(docs.filter("doc_id = 0")), [(0, 1), (1, 1)]
    )
    result = stage(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    ).drop("copy")
    assert {repr(row) for row in result.collect()} == {
        repr(row) for row in docs.collect()
    }, name
