"""Tests for the repetition metrics against a brute-force reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from hearthroll.llm.repetition import LIMITS, apply_repetition_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    split,
)


def brute_force(text: str | None) -> dict:
    words = split(text)
    total_chars = max(sum(map(len, words)), 1)
    lines = [line for line in (text or "").split("\n") if split(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_coverage": sum(
            len(word) for line in duplicate_lines for word in split(line)
        )
        / total_chars,
    }
    for n in range(2, 11):
        spans_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            spans_by_ngram[tuple(words[start : start + n])].append(
                range(start, start + n)
            )
        repeated_spans = [spans for spans in spans_by_ngram.values() if len(spans) > 1]

        def compute_coverage(spans) -> float:
            return sum(len(words[pos]) for pos in set().union(*spans)) / total_chars

        if n == 3:
            metrics["n_repeat_words"] = len(
                {pos for spans in repeated_spans for span in spans for pos in span}
            )
        if n <= 4:
            metrics[f"top_{n}gram_coverage"] = max(
                map(compute_coverage, repeated_spans), default=0
            )
        else:
            metrics[f"dup_{n}gram_coverage"] = compute_coverage(
                span for spans in repeated_spans for span in spans[1:]
            )
    return metrics


def test_all_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "bé ", "A ", "#c|", "\n", "\n", "a bé\n", "\r\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)),
    ]
    rows = collect_by_id(apply_repetition_rules(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = brute_force(text)
        assert {name: rows[doc_id][name] for name in expected} == pytest.approx(
            expected
        ), text


def test_rejects_short_or_repetitive_documents(spark):
    clean_words = random_words(1, 200)
    texts = [
        clean_words,
        clean_words[:50],
        clean_words[:49],
        clean_words[:100] * 2,
        clean_words + clean_words[:30],
        clean_words[:75] + clean_words[:25],
    ]
    rows = collect_by_id(apply_repetition_rules(documents(spark, texts)))
    assert [rows[doc_id].base_failed for doc_id in range(6)] == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert [rows[doc_id].kept for doc_id in range(6)] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert (
        "dup_10gram_coverage" in rows[4].broken_rules
        and "dup_5gram_coverage" not in rows[4].broken_rules
    )


def test_metric_equal_to_limit_passes(spark):
    docs_df = documents(spark, ["aa\nbb\ncc\naa"])
    assert (
        apply_repetition_rules(docs_df, min_words=1, limits={"dup_line_share": 0.25})
        .first()
        .kept
    )
    assert (
        not apply_repetition_rules(
            docs_df, min_words=1, limits={"dup_line_share": 0.24}
        )
        .first()
        .kept
    )


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    result_df = apply_repetition_rules(odd)
    rows = collect_by_id(result_df)
    assert result_df.count() == odd.count()
    assert not rows[0].kept and not any(
        rows[0][name] for name in ("n_words", "word_chars", *LIMITS)
    )
    assert (rows[20].n_words, rows[20].kept) == (200_000, True)
    assert apply_repetition_rules(nothing).collect() == []
