"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from hearthroll.llm import prefix_join, queries
from hearthroll.llm.components import find_component_roots
from hearthroll.llm.prefix_join import (
    count_links,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.compare import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    split,
    write_inputs,
)


def shingle_sets(texts: list[str | None]) -> list[set]:
    tokenized_texts = [split((text or "").encode().lower().decode()) for text in texts]
    return [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]


def brute_force(
    texts: list[str | None], threshold: Fraction
) -> list[tuple[int, int, int]]:
    sets = shingle_sets(texts)
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in range(len(texts))]


def make_near_duplicate_texts() -> list[str | None]:
    """Build star and chain clusters near the threshold, exact duplicates, and distinct texts that share most words."""
    rng = random.Random(0)
    shared_prefix = random_words(1, 70)
    chain_words = random_words(2, 400)
    texts = [
        apply_random_edits(random_words(3, 90), i, rng.randrange(5)) for i in range(90)
    ]
    texts += [chain_words[8 * step : 8 * step + 70] for step in range(35)]
    texts += [shared_prefix + random_words(100 + i % 12, 4 + i) for i in range(40)]
    texts += [
        apply_random_edits(random_words(200 + i // 3, 15 + 6 * (i // 3)), i, i % 3)
        for i in range(60)
    ]
    texts += [
        random_words(300 + i, rng.randrange(1, 30), vocabulary=2) for i in range(60)
    ]
    joined_texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  B\nc D",
        "ÑANDÚ Ärger 日本語 🙂\x00z",
    ]
    rng.shuffle(joined_texts)
    return joined_texts


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(9, 10)])
def test_clusters_match_brute_force(spark, small_chunks, threshold):
    clusters_df = cluster_near_duplicates(
        documents(spark, make_near_duplicate_texts()), min_similarity=float(threshold)
    )
    assert sorted_tuples(clusters_df) == brute_force(
        make_near_duplicate_texts(), threshold
    )


def test_clusters_match_brute_force_with_small_blocks(
    spark, small_chunks, as_if_large, monkeypatch
):
    monkeypatch.setattr(prefix_join, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(prefix_join, "_COPIES_PER_ROW", 3)
    assert sorted_tuples(
        cluster_near_duplicates(documents(spark, make_near_duplicate_texts()))
    ) == brute_force(make_near_duplicate_texts(), Fraction(3, 4))


def test_representative_pairs_cover_all_links_between_distinct_shingle_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_join, "BLOCK_MEMBERS", 16)
    sets = shingle_sets(make_near_duplicate_texts())
    representative_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    candidate_pairs = combinations(
        sorted({doc_id for doc_id in representative_ids if sets[doc_id]}), 2
    )
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in candidate_pairs
    ]
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, make_near_duplicate_texts())
    )
    assert sorted_tuples(pairs_df) == [pair for pair in scored_pairs if pair[2] >= 0.75]
    assert sorted_tuples(membership_df.drop("n_shingles")) == list(
        enumerate(representative_ids)
    )
    link_counts = [
        (
            sum(
                4 * len(shingles & other) >= 3 * len(shingles | other) for other in sets
            )
            - 1
            if shingles
            else 0
        )
        for shingles in sets
    ]
    assert sorted_tuples(
        count_links(pairs_df, membership_df).select("doc_id", "n_links")
    ) == list(enumerate(link_counts))


def test_query_counts_each_link_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(prefix_join, "BLOCK_MEMBERS", 4)
    sets = shingle_sets(make_near_duplicate_texts())
    link_counts = [
        (
            sum(
                4 * len(shingles & other) >= 3 * len(shingles | other) for other in sets
            )
            - 1
            if shingles
            else 0
        )
        for shingles in sets
    ]
    result_df = queries.near_duplicates(
        spark,
        write_inputs(spark, tmp_path, documents(spark, make_near_duplicate_texts())),
    )
    assert sorted_tuples(result_df) == [
        (*row, count)
        for row, count in zip(
            brute_force(make_near_duplicate_texts(), Fraction(3, 4)), link_counts
        )
    ]


def test_similarity_threshold_is_inclusive(spark):
    first = random_words(1, 44)
    second = random_words(2, 44)
    clusters_df = cluster_near_duplicates(
        documents(spark, [first, first[:34], second, second[:33]])
    )
    assert sorted_tuples(clusters_df) == [
        (0, 40, 0),
        (1, 30, 0),
        (2, 40, 2),
        (3, 29, 3),
    ]


def test_preserves_columns_of_edge_case_rows(odd):
    expected_df = odd.filter(
        "doc_id IS NOT NULL AND text IS DISTINCT FROM 'second of two'"
    ).distinct()
    assert sorted_tuples(drop_near_duplicates(odd)) == sorted_tuples(expected_df)


def test_handles_empty_input(nothing):
    assert cluster_near_duplicates(nothing).collect() == []


def test_finds_connected_components_of_long_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(-30, 30), 60)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (100, 101), (102, 102)], "a long, b long"
    )
    assert sorted_tuples(find_component_roots(edges_df)) == [
        *((node, -30) for node in range(-29, 30)),
        (101, 100),
    ]
