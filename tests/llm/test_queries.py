"""Tests for the queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import avg, col

import corpus_pipeline
from hearthroll.llm import queries
from hearthroll.llm.__main__ import main
from hearthroll.registry import get_reference_sql
from tests.compare import assert_same_rows, query, sorted_tuples
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    random_words,
    write_inputs,
)


@pytest.mark.parametrize("job", [queries.near_duplicates, queries.benchmark_leaks])
def test_query_matches_reference_sql(spark, medium, job):
    assert_same_rows(
        job(spark, medium).toArrow(), query(medium, get_reference_sql(job))
    )


def test_language_detection_accuracy_on_held_out_documents(spark, medium):
    held_out_df = (
        queries.languages(spark, medium)
        .filter("held_out")
        .join(queries.table(spark, medium, "documents"), "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.99
    )


def test_quality_model_accuracy_on_held_out_documents(spark, medium):
    labels_df = queries.table(spark, medium, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("quality") == col("predicted")).cast("int"))).first()[
            0
        ]
        >= 0.97
    )


@pytest.mark.parametrize(
    "name", sorted(set(queries.__all__) - {"benchmark_leaks", "near_duplicates"})
)
def test_cli_writes_one_row_per_input_row(spark, small, tmp_path, name):
    main([name, "--input", small, "--output", f"{tmp_path}/result"])
    source_df = queries.table(
        spark, small, "pages" if name == "page_texts" else "documents"
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert sorted_tuples(result_df.select(result_df[0])) == sorted_tuples(
        source_df.select(source_df[0])
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [random_words(seed, 200) for seed in range(60)]
    benchmark_item = random_words(99, 20)
    # Deliberately corrupted to give the classifier negative training examples.
    corrupted_texts = [
        [f"{word}###" for word in random_words(100 + i, 200)] for i in range(20)
    ]
    overlapping_texts = [
        apply_random_edits(clean_texts[0], 1, 2),
        random_words(200, 120) + clean_texts[1][:80],
        random_words(201, 180) + benchmark_item,
    ]
    docs_df = documents(spark, clean_texts + corrupted_texts + overlapping_texts)
    input_dir = write_inputs(
        spark,
        tmp_path,
        docs_df,
        [(doc_id, int(doc_id < 60)) for doc_id in range(75)],
        [(0, " ".join(benchmark_item))],
    )
    mixed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").iterdir())[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    assert [collect_by_id(stage_df).keys() ^ range(60) for stage_df in stage_dfs] == [
        {80, 81, 82},
        {81, 82},
        {81, 82},
        {81},
    ]
    trimmed_row = collect_by_id(stage_dfs[2])[81]
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        " ".join(random_words(200, 120)),
        len(trimmed_row.text),
    )
    assert sum(len(row.text.split()) for row in mixed_df.collect()) == pytest.approx(
        1.5 * (60 * 200 + 120), abs=300
    )
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))


def test_pipeline_handles_edge_case_rows(spark, odd, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, odd, [(doc_id, 1) for doc_id in range(23)])
    )
    assert sorted(mixed_df.columns) == sorted(odd.columns)
    assert sorted_tuples(
        mixed_df.filter("doc_id > 20").select("text", "copy", "score")
    ) == [(text, copy, "mine") for text in ("first", "the same row") for copy in (1, 2)]


def test_pipeline_handles_empty_tables(spark, nothing, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, nothing)).collect()
        == []
    )
