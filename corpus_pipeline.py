"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py /data/in /data/out

The input directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage
consumes the full output of the previous one. Columns that a stage does not read pass through regardless
of their names, empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hearthroll.llm.decontamination import decontaminate
from hearthroll.llm.mixing import mix_sources
from hearthroll.llm.passages import drop_repeated_passages
from hearthroll.llm.prefix_join import drop_near_duplicates
from hearthroll.llm.quality import filter_by_quality_score
from hearthroll.llm.queries import MIX_OPTIONS, fit_quality_classifier, table
from hearthroll.session import get_session, output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Only the text is scored; null is treated as empty."""
    return filter_by_quality_score(
        docs, fit_quality_classifier(docs, table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts with no words are always kept. Null ids are dropped, and duplicate ids resolve to the minimum row.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents that become empty are dropped; texts that were already null or empty are unchanged.
    Null ids are dropped, and duplicate ids resolve to the minimum row.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Keep all others, including nulls and duplicates."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet the per-source targets, numbering the samples in ``copy``.

    Null is treated as a separate source. Null ids are dropped, and duplicate ids resolve to the minimum row.
    """
    return mix_sources(docs, **MIX_OPTIONS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training mix.

    Each stage is written to a new directory under ``output`` (default: the shared scratch space) and read
    back as the next stage's input. An existing directory raises an error and is not overwritten.
    """
    docs = table(spark, sf_dir, "documents")
    output_dir = output_folder(spark, output)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_number}-{name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_number}-{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder of the input tables")
    parser.add_argument("output", help="folder under which each stage is written")
    arguments = parser.parse_args()
    run(get_session(), arguments.input, arguments.output)
