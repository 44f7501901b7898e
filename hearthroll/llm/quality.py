"""Interpretable quality classifier built from a few weighted rules over text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from hearthroll.llm.arrays import find_run_offsets, safe_ratio, segment_sums
from hearthroll.llm.frames import measured, record, repartition_if_small
from hearthroll.llm.repetition import count_bytes, compute_repetition_metrics
from hearthroll.llm.rule_fit import RuleEnsemble, fit_rules
from hearthroll.llm.words import Words, mix64

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.7
STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_word_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "dup_line_share",
    "top_2gram_coverage",
    "dup_5gram_coverage",
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 48,
    depth: int = 3,
    sparsity: float = 0.25,
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from document ``text``, joined on ``doc_id``.

    Training samples at most ``max_rows`` labels by lowest id hash, which bounds the data broadcast and
    collected. Labels with a null id or value, or with no matching document, are ignored. Duplicate ids
    keep their minimum label and, if their texts differ, their minimum statistics. With no labels every
    score is 0.5, and with a single class all scores are equal.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    sample = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    training_data = (
        repartition_if_small(
            documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
        )
        .select("doc_id", "label", text_statistics().alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([training_data[name].to_numpy() for name in STATISTICS])
    return fit_rules(
        features,
        training_data["label"].to_numpy(),
        STATISTICS,
        trees=trees,
        depth=depth,
        sparsity=sparsity,
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of good quality) and the ``statistics`` of each full ``text``.

    Produces one row per input row, including duplicates and null ids. Null or empty texts are scored
    normally, with all statistics equal to 0.
    """
    rows = repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id", text_statistics().alias("statistics")
    )
    return rows.select(
        "doc_id", model.probability(col("statistics")).alias("score"), "statistics"
    )


def filter_by_quality_score(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, preserving all columns without a join."""
    rows = repartition_if_small(documents).select(
        struct("*").alias("document"), text_statistics().alias("statistics")
    )
    return rows.filter(model.probability(col("statistics")) >= min_score).select(
        "document.*"
    )


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the ``text`` column. None of them depends on a word list."""
    return measured(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    metrics = compute_repetition_metrics(words)
    n_words = words.counts
    word_chars = metrics["word_chars"]

    hashes = words.hashes ^ mix64(words.text)
    order = np.argsort(hashes)
    offsets = find_run_offsets(hashes[order])
    text_indices = words.text[order[offsets[:-1]]]
    top_word_counts = np.zeros_like(n_words)
    np.maximum.at(top_word_counts, text_indices, np.diff(offsets))

    metrics |= {
        "mean_word_length": safe_ratio(word_chars, n_words),
        "words_per_line": safe_ratio(n_words, metrics["n_lines"]),
        "short_word_share": safe_ratio(
            segment_sums(words.lengths <= 3, words.bounds), n_words
        ),
        "distinct_word_share": safe_ratio(
            np.bincount(text_indices, minlength=len(texts)), n_words
        ),
        "top_word_share": safe_ratio(top_word_counts, n_words),
        "repeated_word_share": safe_ratio(metrics["n_repeat_words"], n_words),
        "upper_share": safe_ratio(
            count_bytes(words, string.ascii_uppercase.encode()), word_chars
        ),
        "digit_share": safe_ratio(
            count_bytes(words, string.digits.encode()), word_chars
        ),
        "symbol_share": safe_ratio(metrics["n_symbols"], word_chars),
        "punctuation_share": safe_ratio(
            count_bytes(words, string.punctuation.encode()), word_chars
        ),
    }
    return record(**{name: metrics[name].astype(float) for name in STATISTICS})
