"""Tests comparing the MinHash search with exact containment for every document and benchmark item."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from hearthroll.llm import decontamination
from hearthroll.llm.decontamination import _ItemIndex, decontaminate, find_contamination
from hearthroll.session import materialize
from tests.compare import sorted_tuples
from tests.llm.corpus import documents, apply_random_edits, random_words


def make_items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def shingles(words: list[str]) -> set:
    return set(zip(*(words[offset:] for offset in range(5))))


def brute_force(
    texts: list[list[str]], items: list[list[str]]
) -> list[tuple[int, int, int, int]]:
    shingles_by_item = list(map(shingles, items))
    return [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(shingles_by_item)
        if 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 12_000])
def test_search_matches_brute_force(spark, block_bytes):
    items = [
        random_words(i, size)
        for i, size in enumerate([5, 6, 9, 14, 20, 21, 37, 68, 69, 300] * 3)
    ]
    texts = [random_words(1_000 + i, 300) for i in range(10)]
    for i, item in enumerate(items):
        filler, midpoint = random_words(2_000 + i, 4_000), len(item) // 2
        texts += [
            item,
            filler[: 37 * i] + item + filler[37 * i :],
            item[:midpoint] + filler + item[midpoint:],
        ]
        texts += [
            filler[:50] + apply_random_edits(item, i, num_edits)
            for num_edits in (1, 3, 12)
        ]
    expected = brute_force(texts, items)
    benchmark = make_items(spark, list(enumerate(map(" ".join, items))))
    matches = find_contamination(
        documents(spark, texts), benchmark, block_bytes=block_bytes
    )
    assert sorted_tuples(matches.drop("containment")) == expected
    assert any(size > overlap for *_, size, overlap in expected)


def test_each_block_is_searched_before_next_is_indexed(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: calls.append("stored") or materialize(df),
    )
    original_measured = decontamination.measured
    monkeypatch.setattr(
        decontamination,
        "measured",
        lambda *args: calls.append("indexed") or original_measured(*args),
    )
    texts = [" ".join(random_words(i, 20)) for i in range(6)]
    matches = find_contamination(
        documents(spark, texts),
        make_items(spark, list(enumerate(texts))),
        block_bytes=1_000,
    )
    assert calls == ["indexed", "stored"] * 3
    assert sorted_tuples(matches) == [(i, i, 16, 16, 1.0) for i in range(6)]


def test_shared_prefix_and_repetitive_items_match_brute_force(spark):
    instruction = random_words(1, 60)
    items = [
        instruction[:prefix_length] + random_words(100 * prefix_length + i, 16)
        for prefix_length in (8, 14, 60)
        for i in range(40)
    ]
    items += [
        ["0"] * 3_000,
        [*random_words(2, 6), *["0", "1"] * 500, *random_words(3, 6)],
        random_words(4, 3_000),
    ]
    texts = [instruction, ["0"] * 4, ["0", "1"] * 50]
    for i, item in enumerate(items):
        texts += [
            random_words(10_000 + i, 90)
            + apply_random_edits(item, i, num_edits)
            + random_words(5, 90)
            for num_edits in (0, 1, 4)
        ]
    matches = find_contamination(
        documents(spark, texts),
        make_items(spark, list(enumerate(map(" ".join, items)))),
    )
    assert sorted_tuples(matches.drop("containment")) == brute_force(texts, items)


def test_short_text_search_memory_is_bounded_with_long_item_and_shared_prefix():
    instruction = " ".join(random_words(1, 12))
    prompts = [
        f"{instruction} {' '.join(random_words(i + 2, 20))}" for i in range(4_000)
    ]
    items = [" ".join(random_words(0, 50_000)), *prompts[:2_000]]
    index = _ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), 5, 0.75, 1e-4
    )
    tracemalloc.start()
    matches = index.search(pa.array(prompts[1_999:]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches.flatten().field("item_id").tolist() == [2_000]
    assert peak_bytes < 20 << 20


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    texts = [
        'Q: "What is the\ncapital, of old Ruritania now?"',
        "what is the capital of old ruritania",
        "what is the",
    ]
    items = make_items(spark, [(7, "what is the capital of old Ruritania now")])
    matches = find_contamination(documents(spark, texts), items)
    assert sorted_tuples(matches.select("doc_id", "containment")) == [
        (0, 1.0),
        (1, 0.75),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd, nothing):
    suffix = " ".join(random_words(20, 200_000)[-20:])
    items = make_items(
        spark,
        [(1, suffix), (1, suffix), (2, None), (3, ""), (4, "a b c d"), (None, suffix)],
    )
    assert sorted_tuples(find_contamination(odd, items)) == [(20, 1, 16, 16, 1.0)]
    assert sorted_tuples(decontaminate(odd, items)) == sorted_tuples(
        odd.filter("doc_id IS DISTINCT FROM 20")
    )
    assert decontaminate(odd, make_items(spark, [])).count() == odd.count()
    assert decontaminate(nothing, items).collect() == []
