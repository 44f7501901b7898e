"""Tests for the rule ensemble quality model, evaluated by accuracy on held-out rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import struct

from hearthroll.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from hearthroll.llm.rule_fit import fit_rules
from tests.llm.corpus import collect_by_id, documents, random_words

LABELS = "doc_id long, quality int"
# Synthetic corruptions used to generate low-quality texts.
CORRUPTIONS = (
    lambda words: [f"{word}###" for word in words],
    lambda words: [word.upper() for word in words],
    lambda words: words[:6] * 20,
)


def is_good(doc_id: int) -> bool:
    return doc_id % 4 != 0


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [random_words(doc_id, 40 + doc_id % 90, 2_000) for doc_id in range(600)]
    return documents(
        spark,
        [
            text if is_good(doc_id) else CORRUPTIONS[doc_id % 3](text)
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    rng = random.Random(0)
    return spark.createDataFrame(
        [
            (doc_id, int(is_good(doc_id) != (rng.random() < 0.03)))
            for doc_id in range(400)
        ],
        LABELS,
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return train_quality_model(corpus, labels)


def test_classifies_unlabelled_documents_despite_label_noise(corpus, model):
    accepted_by_id = collect_by_id(filter_by_quality_score(corpus, model))
    assert (
        np.mean(
            [
                (doc_id in accepted_by_id) == is_good(doc_id)
                for doc_id in range(400, 600)
            ]
        )
        >= 0.98
    )
    assert 0 < len(model.weights) <= 20


def test_training_sample_is_independent_of_partitioning(corpus, labels):
    models = [
        train_quality_model(corpus.repartition(n), labels.repartition(n), max_rows=150)
        for n in (1, 5)
    ]
    assert models[0] == models[1]


def test_compiled_rules_capture_conjunction_and_match_numpy(spark):
    features = np.random.default_rng(0).random((2_000, 3))
    y_true = (features[:, 0] > 0.5) & (features[:, 1] <= 0.3)
    model = fit_rules(
        features[:1_500],
        y_true[:1_500].astype(int),
        "abc",
        trees=20,
        depth=3,
        sparsity=0.25,
    )
    columns = dict(zip("abc", features[1_500:].T))
    rule_masks = {
        rule: np.all([condition.holds(columns) for condition in rule], axis=0)
        for rule in model.weights
    }
    log_odds = model.intercept + sum(
        weight * rule_masks[rule] for rule, weight in model.weights.items()
    )

    test_df = spark.createDataFrame(
        features[1_500:].tolist(), "a double, b double, c double"
    )
    scores = np.ravel(test_df.select(model.probability(struct("*"))).collect())
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((scores > 0.5) == y_true[1_500:]) >= 0.99
    assert {condition.statistic for condition in next(iter(model.weights))} == {
        "a",
        "b",
    }


def test_scores_all_edge_case_rows_and_preserves_columns(odd, model):
    scores = score_quality(odd, model).collect()
    assert len(scores) == odd.count() and all(0 < row.score < 1 for row in scores)
    assert filter_by_quality_score(odd, model, min_score=0).exceptAll(odd).count() == 0
    assert filter_by_quality_score(odd, model, min_score=0).dtypes == odd.dtypes


def test_handles_edge_case_labels_and_empty_input(spark, odd, nothing, labels, model):
    invalid_labels_df = spark.createDataFrame([(None, 1), (3, None), (999, 1)], LABELS)
    assert {
        row.score
        for row in score_quality(
            odd, train_quality_model(odd, invalid_labels_df)
        ).collect()
    } == {0.5}
    single_class_df = spark.createDataFrame([(21, 1), (21, 0), (22, 0), (0, 0)], LABELS)
    assert train_quality_model(odd, single_class_df).intercept == pytest.approx(
        np.log(0.5 / 3.5)
    )
    assert train_quality_model(nothing, labels).weights == {}
    assert score_quality(nothing, model).collect() == []
