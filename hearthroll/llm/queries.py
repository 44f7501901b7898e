"""Queries that run each operator on its full table from an input folder, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hearthroll.llm.decontamination import find_contamination
from hearthroll.llm.language import identify_languages, train_language_model
from hearthroll.llm.lattice import Vocabulary
from hearthroll.llm.licenses import scan_licenses
from hearthroll.llm.mixing import plan_mix
from hearthroll.llm.passages import cut_repeated_passages
from hearthroll.llm.prefix_join import cluster_with_link_counts
from hearthroll.llm.quality import MIN_SCORE, score_quality, train_quality_model
from hearthroll.llm.repetition import apply_repetition_rules
from hearthroll.llm.rule_fit import RuleEnsemble
from hearthroll.llm.token_counts import count_tokens, resolve_tokenizer_path
from hearthroll.llm.wrappers import extract_main_text

__all__ = [
    "benchmark_leaks",
    "languages",
    "license_scan",
    "near_duplicates",
    "page_texts",
    "quality_scores",
    "repeated_passages",
    "repetition_rules",
    "source_mix",
    "token_counts",
]

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
LANGUAGE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents that are held out from training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_with_link_counts(table(spark, folder, "documents"))


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        table(spark, folder, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizers),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their positions."""
    return scan_licenses(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning the remaining text and the removed passages."""
    return cut_repeated_passages(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, along with its source's target."""
    return plan_mix(table(spark, folder, "documents"), **MIX_OPTIONS)


def languages(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = table(spark, folder, "documents")
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(LANGUAGE_VOCAB_FILE, tokenizers)
    )
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out()), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the rules."""
    return apply_repetition_rules(table(spark, folder, "documents"))


def fit_quality_classifier(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train the quality classifier on the labels that are not held out."""
    return train_quality_model(documents, labels.filter(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality and its predicted label."""
    documents = table(spark, folder, "documents")
    predicted = (col("score") >= MIN_SCORE).cast("int")
    scores = score_quality(
        documents, fit_quality_classifier(documents, table(spark, folder, "labels"))
    )
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
