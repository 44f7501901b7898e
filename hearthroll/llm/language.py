"""Language identification using unigram models over the tokens of a public vocabulary.

The vocabulary is fixed, and each language has its own probability for every token. A text's likelihood is
marginalized over all segmentations instead of choosing one, and training maximizes it by expectation-maximization.
Tokens never cross word boundaries, so training and inference both work on distinct words weighted by count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.llm.arrays import safe_ratio, segment_sums
from hearthroll.llm.frames import (
    rebatch_by_bytes,
    measured,
    record,
    repartition_if_small,
    sanitize_text,
)
from hearthroll.llm.lattice import Lattice, Vocabulary
from hearthroll.llm.words import WITHOUT_PUNCTUATION, Words
from hearthroll.operators.bounds import collect_if_small
from hearthroll.session import materialize

UNDETERMINED = "und"
# Together with the vocabulary size, this bounds the model that is collected to the driver and sent to executors.
MAX_LANGUAGES = 256
# Fraction of each language's probability mass that is spread uniformly, so that no token has zero probability.
SMOOTHING = 0.01
_LANGUAGE_BATCH_SIZE = 4
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has one row per token and one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray


def train_language_model(
    documents: DataFrame, vocabulary: Vocabulary, *, iterations: int = 3
) -> LanguageModel:
    """Fit token probabilities on the full ``text`` and ``lang`` label of each document.

    Word counts per language are computed in one pass, and each iteration reads only those counts. Rows with
    a null language or no words are ignored. Duplicate rows are counted each time they occur.
    """
    labeled_df = repartition_if_small(
        documents.filter("lang IS NOT NULL").select(
            "lang", sanitize_text().alias("text")
        )
    )
    word_counts_df = labeled_df.mapInArrow(
        _count_words, "lang string, text string, count long"
    )
    word_counts_df = materialize(
        word_counts_df.groupBy("lang", "text")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    language_rows = collect_if_small(
        word_counts_df.select("lang").distinct(), MAX_LANGUAGES
    )
    if language_rows is None:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")

    languages = sorted(row.lang for row in language_rows)
    uniform = np.full(
        (len(vocabulary), len(languages)), 1 / len(vocabulary), np.float32
    )
    model = LanguageModel(vocabulary, languages, uniform)
    for _ in range(iterations if languages else 0):
        expected_counts_df = word_counts_df.mapInArrow(
            partial(_compute_expected_counts, model),
            "piece long, language long, count double",
        )
        totals = (
            expected_counts_df.groupBy("piece", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros_like(uniform)
        counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()
        model = replace(
            model,
            probabilities=(1 - SMOOTHING) * counts / counts.sum(axis=0)
            + SMOOTHING * uniform,
        )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full ``text``, returning ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1].

    The score is the predicted language's mean per-word posterior, so mixed-language texts score low.
    The prior over languages is uniform, and ties resolve to the first language in the model. Case and
    ASCII punctuation are ignored. Texts that are null, empty or contain no letters get ``und`` with score 0,
    as do all texts if the model has no languages. Each input row produces one output row, including
    duplicates and rows with a null id.
    """
    prediction_col = measured(
        partial(_predict_languages, model),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return (
        repartition_if_small(documents.select("doc_id", "text"))
        .select("doc_id", prediction_col.alias("found"))
        .select("doc_id", "found.*")
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning the lowercased dictionary, each word's index and per-text offsets."""
    words = Words(texts, WITHOUT_PUNCTUATION)
    encoded = words.strings().dictionary_encode()
    return (
        pc.utf8_lower(encoded.dictionary).cast(pa.string()),
        encoded.indices.to_numpy(),
        words.bounds,
    )


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        yield from (
            (language, batch.filter(pc.equal(batch["lang"], language)))
            for language in batch["lang"].unique().tolist()
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(
        rebatch_by_bytes(batches, 4 * _SLICE_BYTES)
    ):
        dictionary, word_ids, _ = _distinct_words(batch["text"])
        counts = np.bincount(word_ids, minlength=len(dictionary))
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(dictionary)),
                "text": dictionary,
                "count": counts,
            }
        )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for language, batch in _split_by_language(rebatch_by_bytes(batches, _SLICE_BYTES)):
        language_idx = model.languages.index(language)
        lattice = Lattice(model.vocabulary, batch["text"])
        totals[language_idx] += lattice.expected_counts(
            model.probabilities[:, language_idx], batch["count"].to_numpy()
        )
    for language_idx, counts in totals.items():
        token_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "piece": token_ids,
                "language": np.full(len(token_ids), language_idx),
                "count": counts[token_ids],
            }
        )


def _apply_in_column_batches(
    matrix: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to a few columns at a time, so its working memory does not grow with the number of languages."""
    blocks = np.hsplit(
        matrix, range(_LANGUAGE_BATCH_SIZE, matrix.shape[1], _LANGUAGE_BATCH_SIZE)
    )
    return np.hstack([func(np.ascontiguousarray(block, float)) for block in blocks])


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if not model.languages:
        return record(lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts)))
    dictionary, word_ids, offsets = _distinct_words(texts)
    lattice = Lattice(model.vocabulary, dictionary)

    def sum_per_text(word_scores: np.ndarray) -> np.ndarray:
        return _apply_in_column_batches(
            word_scores, lambda block: segment_sums(block.take(word_ids, 0), offsets)
        )

    word_scores = _apply_in_column_batches(
        model.probabilities,
        lambda block: lattice.log_likelihoods(block).astype(np.float32),
    )
    predicted_idx = sum_per_text(word_scores).argmax(axis=1)
    np.exp(word_scores - word_scores.max(axis=1, keepdims=True), out=word_scores)
    word_scores /= word_scores.sum(axis=1, keepdims=True)
    score = safe_ratio(
        sum_per_text(word_scores)[np.arange(len(texts)), predicted_idx],
        np.diff(offsets),
    )
    has_letters = pc.match_substring_regex(texts, r"\pL")
    predictions = pa.array(model.languages).take(predicted_idx)
    return record(
        lang_pred=pc.if_else(has_letters, predictions, UNDETERMINED),
        score=pc.if_else(has_letters, score, 0.0),
    )
