"""Repetition-based quality rules that measure how much of a text is covered by repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, when

from hearthroll.llm.arrays import sizes_to_offsets, find_run_offsets, safe_ratio
from hearthroll.llm.frames import measured, record, repartition_if_small
from hearthroll.llm.words import Words, hash_spans, mix64

SYMBOLS = b"#*$%&|<>"
TOP_NGRAM_SIZES = range(2, 5)
DUPLICATE_NGRAM_SIZES = range(5, 11)

# Maximum allowed fraction for each metric, as published for the MassiveWeb corpus (Rae et al., 2021).
LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_coverage": 0.20,
    "top_2gram_coverage": 0.20,
    "top_3gram_coverage": 0.18,
    "top_4gram_coverage": 0.16,
    "dup_5gram_coverage": 0.15,
    "dup_6gram_coverage": 0.14,
    "dup_7gram_coverage": 0.13,
    "dup_8gram_coverage": 0.12,
    "dup_9gram_coverage": 0.11,
    "dup_10gram_coverage": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_repetition_rules(
    documents: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    limits: Mapping[str, float] = LIMITS,
) -> DataFrame:
    """Compute repetition metrics for each ``text`` and apply the rules. Words are split on ASCII whitespace.

    Produces one row per input row, including duplicates and rows with a null ``doc_id``:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a 3-gram that occurs more than once, including its first occurrence.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated 3-grams.
    - ``kept``: not ``base_failed`` and no metric exceeds its limit. ``broken_rules`` lists the metrics that do.
    - The metrics. ``dup_*_coverage`` is the fraction of ``word_chars`` in lines or n-grams seen earlier in
      the text, and ``top_*_coverage`` is the largest fraction covered by one repeated n-gram. Characters in
      overlapping n-grams are counted once. A metric exactly at its limit passes.

    Null or empty texts have all-zero metrics and are not kept. Texts are never truncated.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in LIMITS),
        ]
    )
    rows = repartition_if_small(documents.select("doc_id", "text"))
    rows = rows.select(
        "doc_id", measured(_compute_metrics_struct, schema).alias("found")
    ).select("doc_id", "found.*")
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    limit_checks = [when(col(name) > limit, name) for name, limit in limits.items()]
    violations = array_compact(array(*limit_checks)).cast("array<string>")
    passed = ~base_failed & (F.size(violations) == 0)
    return rows.select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        violations.alias("broken_rules"),
        *LIMITS,
    )


def _compute_metrics_struct(texts: pa.Array) -> pa.Array:
    metrics = compute_repetition_metrics(Words(texts))
    return record(**{name: metrics[name] for name in (*COUNT_COLUMNS, *LIMITS)})


def compute_repetition_metrics(words: Words) -> dict[str, np.ndarray]:
    """Return per-text counts and repetition metrics, keyed by name."""
    char_offsets = sizes_to_offsets(words.lengths)
    word_chars = np.diff(char_offsets[words.bounds])

    def sum_by_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.text[word_indices], weights, len(words.counts)).astype(
            np.int64
        )

    starts, ends, is_duplicate = _flag_duplicate_lines(words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": count_bytes(words, SYMBOLS),
        "n_lines": sum_by_text(starts),
        "n_dup_lines": sum_by_text(starts[is_duplicate]),
        "dup_line_share": safe_ratio(
            sum_by_text(starts[is_duplicate]), sum_by_text(starts)
        ),
        "dup_line_coverage": safe_ratio(
            sum_by_text(
                starts, is_duplicate * (char_offsets[ends] - char_offsets[starts])
            ),
            word_chars,
        ),
    }
    for size, starts, offsets in _find_repeated_ngrams(
        words, DUPLICATE_NGRAM_SIZES[-1]
    ):
        if size == 3:
            sorted_starts = np.sort(starts)
            metrics["n_repeat_words"] = sum_by_text(
                sorted_starts,
                _non_overlapping_ends(sorted_starts, size) - sorted_starts,
            )
        if size in TOP_NGRAM_SIZES:
            ends = _non_overlapping_ends(starts, size)
            ends[offsets[1:] - 1] = starts[offsets[1:] - 1] + size
            max_covered_chars = np.zeros_like(word_chars)
            covered_chars = np.diff(
                sizes_to_offsets(char_offsets[ends] - char_offsets[starts])[offsets]
            )
            np.maximum.at(
                max_covered_chars, words.text[starts[offsets[:-1]]], covered_chars
            )
            metrics[f"top_{size}gram_coverage"] = safe_ratio(
                max_covered_chars, word_chars
            )
        else:
            dup_starts = np.sort(np.delete(starts, offsets[:-1]))
            covered_chars = (
                char_offsets[_non_overlapping_ends(dup_starts, size)]
                - char_offsets[dup_starts]
            )
            metrics[f"dup_{size}gram_coverage"] = safe_ratio(
                sum_by_text(dup_starts, covered_chars), word_chars
            )
    return metrics


def count_bytes(words: Words, target_bytes: bytes) -> np.ndarray:
    """Count the bytes of each text that appear in ``target_bytes``."""
    flags = words.raw.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(flags, bool)), words.offsets)
    )


def _non_overlapping_ends(starts: np.ndarray, size: int) -> np.ndarray:
    """Return the end positions of n-grams in text order, clipping each at the start of the next."""
    ends = starts + size
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _find_repeated_ngrams(
    words: Words, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size from 2, the starts of n-grams repeated within a text (grouped by n-gram) and the group offsets.

    An n-gram can only repeat where its (n-1)-gram prefix does, so each size checks fewer positions.
    """
    starts = np.arange(len(words.text))
    for size in range(2, max_size + 1):
        starts = starts[words.room[starts] >= size]
        hashes = words.grams(starts, size) ^ mix64(words.text[starts])
        order = np.argsort(hashes)
        counts = np.diff(find_run_offsets(hashes[order]))
        order = order[np.repeat(counts > 1, counts)]
        starts = starts[order][np.lexsort((starts[order], hashes[order]))]
        yield size, starts, sizes_to_offsets(counts[counts > 1])


def _flag_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's word span and whether it duplicates an earlier line in the same text."""
    line_offsets = np.union1d(np.flatnonzero(words.raw == ord("\n")) + 1, words.offsets)
    bounds = np.searchsorted(words.starts, line_offsets)
    line_idx = np.flatnonzero(np.diff(bounds))
    ends = line_offsets[line_idx + 1] - (
        words.raw[line_offsets[line_idx + 1] - 1] == ord("\n")
    )
    hashes = hash_spans(words.raw, line_offsets[line_idx], ends) ^ mix64(
        words.text[bounds[line_idx]]
    )
    is_duplicate = np.ones(len(line_idx), bool)
    is_duplicate[np.unique(hashes, return_index=True)[1]] = False
    return bounds[line_idx], bounds[line_idx + 1], is_duplicate
