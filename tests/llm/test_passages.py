"""Tests for match chaining, alignment and repeated passage removal."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from hearthroll.llm import passages, queries
from hearthroll.llm.chaining import GAP_COST, Match, align, find_chains
from hearthroll.llm.passages import cut_repeated_passages, drop_repeated_passages
from tests.compare import sorted_tuples
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    random_words,
    split,
    write_inputs,
)


def gap(before: Match, after: Match) -> int | None:
    skipped = (
        after.start - before.start - before.length,
        after.source_start - before.source_start - before.length,
    )
    return sum(skipped) if min(skipped) >= 0 else None


def test_best_chain_score_matches_brute_force():
    for seed in range(100):
        rng = random.Random(seed)
        matches = sorted(
            Match(rng.randrange(150), rng.randrange(150), rng.randint(1, 12))
            for _ in range(40)
        )
        scores: list[float] = []
        for match in matches:
            gaps = (
                (score, gap(predecessor, match))
                for predecessor, score in zip(matches, scores)
            )
            scores.append(
                match.length
                + max(
                    [
                        0,
                        *(
                            score - GAP_COST * gap_size
                            for score, gap_size in gaps
                            if gap_size is not None
                        ),
                    ]
                )
            )
        best_chain, *other_chains = find_chains(matches)
        score = sum(match.length for match in best_chain) - GAP_COST * sum(
            map(gap, best_chain, best_chain[1:])
        )
        assert score == pytest.approx(max(scores))
        assert sorted(sum(other_chains, best_chain)) == matches


def test_align_counts_edits_and_rejects_false_matches():
    source = list(range(100))
    words = [
        -1,
        -2,
        *source[10:30],
        -3,
        *source[31:50],
        *source[52:70],
        -4,
        *source[70:90],
        -5,
    ]
    assert align(words, source, [Match(25, 33, 1)], 0.8) == [(2, 81, 10, 90, 77, 4)]
    assert align(words, source, [Match(25, 80, 1)], 0.8) == []


def test_removes_exactly_the_words_in_repeated_50_word_windows(spark, small_chunks):
    rng = random.Random(0)
    pool = random_words(1, 1_500)
    texts = []
    for i in range(120):
        starts = [rng.randrange(1_400) for _ in range(rng.randrange(3))]
        excerpts = [
            pool[start : start + rng.choice([20, 49, 50, 51, 90])] for start in starts
        ]
        texts.append(
            sum(
                (
                    excerpt + random_words(1_000 * j + i + 2, 30)
                    for j, excerpt in enumerate(excerpts)
                ),
                [f"d{i}"],
            )
        )
    texts.insert(0, pool)
    rows = collect_by_id(cut_repeated_passages(documents(spark, texts)))
    seen = set()
    for i, words in enumerate(texts):
        windows = {
            start: tuple(words[start : start + 50]) for start in range(len(words) - 49)
        }
        removed_positions = {
            pos
            for start, window in windows.items()
            if window in seen
            for pos in range(start, start + 50)
        }
        seen.update(windows.values())
        assert split(rows[i].text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (rows[i].n_words, rows[i].n_removed_words) == (
            len(words),
            len(removed_positions),
        )


def test_detects_edited_copies_of_frequent_passage(spark, small_chunks, as_if_large):
    passage = random_words(1, 200)
    copies = [
        random_words(100 + i, 40)
        + apply_random_edits(passage, i, 8)
        + random_words(300 + i, 40)
        for i in range(100)
    ]
    rows = collect_by_id(cut_repeated_passages(documents(spark, [passage, *copies])))
    assert rows.pop(0).passages == []
    for doc_id, row in rows.items():
        remaining_words = split(row.text)
        assert remaining_words[:40] + remaining_words[-40:] == random_words(
            99 + doc_id, 40
        ) + random_words(299 + doc_id, 40)
        assert len(remaining_words) < 100
        assert all(
            match.source_id == 0 and 0.9 < match.identity < 1 for match in row.passages
        )


def test_detects_most_short_passages_with_one_edit_per_seven_words(spark):
    originals = [random_words(seed, 80) for seed in range(200)]
    copies = [
        apply_random_edits(original, seed, 12)
        for seed, original in enumerate(originals)
    ]
    assert (
        cut_repeated_passages(documents(spark, originals + copies))
        .filter("n_removed_words > 0")
        .count()
        >= 170
    )


def test_chain_spans_short_insertion_but_not_swapped_halves(spark):
    first = random_words(1, 40)
    second = random_words(2, 40)
    texts = [
        first + second,
        first + random_words(3, 15) + second,
        second + first,
        first + random_words(4, 60) + second,
    ]
    rows = collect_by_id(cut_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].n_removed_words for doc_id in range(4)] == [0, 95, 0, 0]


def test_detects_passage_when_all_its_ngrams_occur_in_earlier_documents(spark):
    passage = random_words(1, 60)
    texts = [
        *(passage[start : start + 30] for start in range(0, 31, 10)),
        passage,
        [*passage, "end"],
    ]
    rows = collect_by_id(cut_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].n_removed_words for doc_id in range(6)] == [0, 0, 0, 0, 0, 60]


def test_detects_passage_when_earliest_match_is_too_short(spark):
    passage = random_words(1, 52)
    texts = [
        passage[:49],
        passage[3:],
        passage,
        passage,
        ["spam"] * 45,
        ["spam"] * 60,
        ["spam"] * 400,
    ]
    rows = collect_by_id(cut_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].n_removed_words for doc_id in range(7)] == [
        0,
        0,
        0,
        52,
        0,
        0,
        400,
    ]


def test_exhaustive_search_detects_passage_despite_earlier_fragments(spark):
    texts = []
    for i in range(40):
        passage = random_words(i, 50 + i % 20)
        for fragment in (passage[:45], passage[-45:], passage, passage):
            texts.append(
                random_words(1_000 + len(texts), 20)
                + fragment
                + random_words(2_000 + len(texts), 20)
            )
    result_df = cut_repeated_passages(documents(spark, texts), exhaustive=True).filter(
        "n_removed_words > 0"
    )
    expected = [(4 * i + 3, 50 + i % 20) for i in range(40)]
    assert sorted_tuples(result_df.select("doc_id", "n_removed_words")) == expected


def test_query_and_pipeline_remove_passage_despite_earlier_fragments(spark, tmp_path):
    texts, expected = [], []
    for i in range(40):
        passage = random_words(i, 50 + i % 20)
        for j, fragment in enumerate((passage[:45], passage[-45:], passage, passage)):
            prefix = random_words(1_000 + len(texts), 20)
            suffix = random_words(2_000 + len(texts), 20)
            expected.append(
                (len(texts), " ".join(prefix + fragment * (j < 3) + suffix))
            )
            texts.append(prefix + fragment + suffix)
    docs_df = documents(spark, texts)
    input_dir = write_inputs(spark, tmp_path, docs_df)
    assert (
        sorted_tuples(
            queries.repeated_passages(spark, input_dir).select("doc_id", "text")
        )
        == expected
    )
    assert (
        sorted_tuples(
            corpus_pipeline.remove_repeated_passages(spark, docs_df, input_dir).select(
                "doc_id", "text"
            )
        )
        == expected
    )


def test_detects_exact_passage_starting_inside_shorter_match_from_same_source(spark):
    phrase = random_words(1, 20)
    passage = random_words(2, 50)
    texts = [phrase + passage[:4] + random_words(3, 30) + passage, phrase + passage]
    assert collect_by_id(cut_repeated_passages(documents(spark, texts)))[
        1
    ].text == " ".join(phrase)


def test_handles_span_offsets_whitespace_and_intra_document_repeats(spark):
    passage = " ".join(random_words(1, 50))
    texts = [
        f"{passage} x {passage}",
        f"Él 🙂 {passage.upper()}\n\nfin ",
        f"a\n{passage} b",
        f" {passage}\n",
    ]
    rows = collect_by_id(cut_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].text for doc_id in range(4)] == [
        texts[0],
        "Él 🙂\n\nfin ",
        "a\nb",
        "",
    ]
    assert [tuple(match) for match in rows[1].passages] == [
        (0, 5, 5 + len(passage), 50, 1.0)
    ]
    assert sorted(collect_by_id(drop_repeated_passages(documents(spark, texts)))) == [
        0,
        1,
        2,
    ]


def test_removes_duplicates_of_long_and_periodic_texts(spark):
    texts = [random_words(1, 100_000), ["spam"] * 3_000, random_words(2, 30) * 100]
    rows = collect_by_id(cut_repeated_passages(documents(spark, texts * 2)))
    assert [rows[doc_id].n_removed_words for doc_id in range(6)] == [
        0,
        0,
        0,
        100_000,
        3_000,
        3_000,
    ]


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    expected_df = odd.filter(
        "doc_id IS NOT NULL AND text IS DISTINCT FROM 'second of two'"
    ).distinct()
    assert sorted_tuples(drop_repeated_passages(odd)) == sorted_tuples(expected_df)
    assert cut_repeated_passages(nothing).collect() == []


def test_requests_one_excerpt_per_document_and_source_regardless_of_chain_count(
    spark, monkeypatch
):
    materialized_dfs = []
    materialize = passages.materialize
    monkeypatch.setattr(
        passages,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    # Synthetic data: texts that repeat one bigram, and two passages far apart in their source document.
    repeated_bigram = ["tick", "tock"] * 200
    first = random_words(1, 60)
    second = random_words(2, 60)
    texts = [
        repeated_bigram + first + random_words(3, 500) + second,
        *([repeated_bigram] * 5),
        [*second, "gap", *first],
    ]
    rows = collect_by_id(cut_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].n_removed_words for doc_id in range(7)] == [
        0,
        400,
        400,
        400,
        400,
        400,
        120,
    ]
    assert sorted_tuples(
        materialized_dfs[0].selectExpr("explode(requests.doc_id)", "source_id")
    ) == [(doc_id, 0) for doc_id in range(1, 7)]


def test_pipeline_requests_source_once_per_repetitive_document(spark, monkeypatch):
    materialized_dfs = []
    materialize = passages.materialize
    monkeypatch.setattr(
        passages,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    # Synthetic data: distinct texts that all end in the same repeated word.
    texts = [random_words(seed, 20) + ["tick"] * 300 for seed in range(5)]
    rows = collect_by_id(
        corpus_pipeline.remove_repeated_passages(spark, documents(spark, texts), "")
    )
    assert [split(rows[doc_id].text) for doc_id in range(5)] == [
        texts[0],
        *(text[:20] for text in texts[1:]),
    ]
    assert materialized_dfs[0].selectExpr("explode(requests)").count() == 4
