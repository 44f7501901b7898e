"""Tests for lattice sums against brute-force enumeration, and for language identification on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hearthroll.llm.language import identify_languages, train_language_model
from hearthroll.llm.lattice import Lattice, Vocabulary
from hearthroll.llm.token_counts import resolve_tokenizer_path
from tests.llm.corpus import collect_by_id, documents

# Syllables for synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": "ka to mi ne su",
    "bb": "ak ot im en us",
    "cc": "sch ung ein ber ö",
    "dd": "при во ст ни ка",
    "ee": "日 本 の に 語",
}


def segmentations(word: bytes, pieces: list[bytes]):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


def test_likelihoods_and_expected_counts_match_enumeration():
    vocabulary = Vocabulary(
        [b" a", b"ab", b"ba", b"abab", b" aba", "é".encode(), b"bbbbb"]
    )
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)), 2).T
    words = ["a", "ababab", "babéab", "bbbb", "z"]
    weights = np.array([1, 2, 3, 4, 5])
    lattice = Lattice(vocabulary, pa.array(words))
    likelihoods = []
    counts = np.zeros(len(vocabulary))
    for word, weight in zip(words, weights):
        paths = list(segmentations(f" {word}".encode(), vocabulary.pieces))
        path_probabilities = np.array(
            [probabilities[path].prod(axis=0) for path in paths]
        )
        likelihoods.append(np.log(path_probabilities.sum(axis=0)))
        for path, posterior in zip(
            paths, path_probabilities[:, 0] / path_probabilities[:, 0].sum()
        ):
            np.add.at(counts, path, weight * posterior)
    assert lattice.log_likelihoods(probabilities) == pytest.approx(
        np.array(likelihoods)
    )
    assert lattice.expected_counts(probabilities[:, 0], weights) == pytest.approx(
        counts
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 60
    texts = [
        " ".join(
            "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(6)
        )
        for language in languages
    ]
    return spark.createDataFrame(
        list(zip(range(300), texts, languages)), "doc_id long, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(corpus, vocabulary):
    return train_language_model(corpus.filter("doc_id < 200"), vocabulary)


def test_identifies_uppercase_held_out_texts(corpus, model):
    held_out_df = corpus.filter("doc_id >= 200")
    predictions = collect_by_id(
        identify_languages(
            held_out_df.selectExpr("doc_id", "upper(text) || '!!' AS text"), model
        )
    )
    assert all(
        predictions[row.doc_id].lang_pred == row.lang
        and predictions[row.doc_id].score > 0.9
        for row in held_out_df.collect()
    )
    assert model.probabilities.sum(axis=0, dtype=float) == pytest.approx(1, abs=1e-3)


def test_mixed_text_gets_dominant_language_with_lower_score(spark, corpus, model):
    texts = [
        row.text for row in corpus.filter("doc_id IN (202, 207, 212, 200)").collect()
    ]
    prediction = identify_languages(documents(spark, [texts]), model).first()
    assert prediction[1:] == ("cc", pytest.approx(0.75, abs=0.02))


def test_handles_edge_case_rows(odd, model):
    result = identify_languages(odd, model)
    rows = collect_by_id(result)
    assert result.count() == odd.count() and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert [doc_id for doc_id in range(9) if rows[doc_id][1:] == ("und", 0)] == [
        0,
        1,
        2,
        6,
    ]
    assert rows[8].lang_pred in SYLLABLES and rows[20].lang_pred in SYLLABLES


def test_breaks_ties_alphabetically(spark, vocabulary):
    rows = [
        (1, "same", "zz"),
        (2, "same", "aa"),
        (3, "other", None),
        (4, None, "mute"),
        (5, "...", "mute"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert collect_by_id(
        identify_languages(docs, train_language_model(docs, vocabulary))
    )[1][1:] == ("aa", 0.5)


def test_handles_empty_input(corpus, nothing, vocabulary, model):
    assert identify_languages(nothing, model).collect() == []
    assert (
        identify_languages(corpus, train_language_model(nothing, vocabulary))
        .first()
        .lang_pred
        == "und"
    )
