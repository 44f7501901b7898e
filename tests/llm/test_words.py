"""Tests that the vectorised word operations match plain Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthroll.llm.arrays import HashIndex, split_balanced_ranges
from hearthroll.llm.words import WITHOUT_PUNCTUATION, Words
from tests.llm.corpus import random_words, split

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é🙂 ", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_lengths_and_hashes_are_consistent_with_python_split(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.lengths.tolist() == [len(word) for word in expected]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts):
    text_indices, hashes = Words(pa.array(texts, pa.string())).shingle_sets(3)
    expected_sets = [
        {
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        }
        for words in map(split, texts)
    ]
    hashed_sets = [set(hashes[text_indices == i]) for i in range(len(texts))]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]


def test_case_and_punctuation_can_be_ignored():
    assert Words(
        pa.array(["It's BY-NC, Ä."]), WITHOUT_PUNCTUATION
    ).strings().tolist() == ["it", "s", "by", "nc", "Ä"]


def test_winnowing_yields_common_fingerprint_at_guarantee_threshold():
    for seed in range(50):
        shared_words = random_words(seed, 8 + 7 - 1)
        words = Words(
            pa.array(
                [
                    " ".join(random_words(100 + seed, 30) + shared_words),
                    " ".join(shared_words + random_words(200 + seed, 9)),
                ]
            )
        )
        starts, hashes = words.winnowed(8, 7)
        assert set(hashes[words.text[starts] == 0]) & set(
            hashes[words.text[starts] == 1]
        )


@given(st.lists(st.integers(0, 50), max_size=40), st.integers(1, 60))
@settings(deadline=None, database=None)
def test_balanced_ranges_cover_all_items_within_limit(sizes, limit):
    ranges = split_balanced_ranges(np.array(sizes, int), limit)
    assert [i for start, end in ranges for i in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(
        sum(sizes[start:end]) <= limit + max(sizes[start:end]) for start, end in ranges
    )


def test_hash_index_finds_all_matching_pairs():
    probes, entries = HashIndex(np.array([7, 2**63, 7], np.uint64)).find(
        np.array([1, 7, 2**63, 7 + 2**40], np.uint64)
    )
    assert list(zip(probes, entries)) == [(1, 0), (1, 2), (2, 1)]
