"""Collinear chaining of exact matches between two word sequences, and fuzzy passage alignment."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

# Gap penalty per word that a chain skips in either sequence. Each matched word scores 1.
GAP_COST = 0.1
# X-drop threshold: an extension stops this many edits past its best score. Longer gaps, up to
# MAX_GAP_WORDS, can only be bridged by chaining.
DROP_EDITS = 5
MAX_GAP_WORDS = 20


class Match(NamedTuple):
    """An exact word match beginning at ``start`` in a document and at ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Two aligned word spans, with counts of matched words and edits (substitutions, insertions and deletions)."""

    start: int
    end: int
    source_start: int
    source_end: int
    matched: int
    edits: int


class _FenwickMax:
    """A Fenwick tree over (value, item) pairs, with O(log n) updates and prefix-maximum queries."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], entry)
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        max_entry = self._nodes[0]
        while prefix_length:
            max_entry = max(max_entry, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def find_chains(matches: Sequence[Match], bonus: int = 0) -> Iterator[list[Match]]:
    """Partition matches into collinear chains, yielding the highest-scoring chain first.

    Each match scores its length plus ``bonus``, and each word skipped between matches costs ``GAP_COST``.
    The gap penalty separates into one term per adjacent match, so a sweep over the document can find each
    match's best predecessor with a prefix-maximum query, by source position, over matches that have ended.
    """
    matches = sorted(matches)
    ends = sorted(
        (start + length, source + length, index)
        for index, (start, source, length) in enumerate(matches)
    )
    source_ends = sorted({source_end for _, source_end, _ in ends})
    tree = _FenwickMax(len(source_ends))
    num_ended = 0
    scores = []
    predecessors = []
    for start, source_start, length in matches:
        while ends[num_ended][0] <= start:
            end, source_end, index = ends[num_ended]
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[index] + GAP_COST * (end + source_end), index),
            )
            num_ended += 1
        prefix_max, index = tree.best(bisect_right(source_ends, source_start))
        gain = prefix_max - GAP_COST * (start + source_start)
        scores.append(length + bonus + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: (-scores[index], index)):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    min_identity: float,
) -> list[Passage]:
    """Return the passages along a chain whose fraction of matching positions is at least ``min_identity``.

    Each match is extended in both directions by comparing the actual words, so false positives yield nothing.
    The gap between two extensions counts as edits, and they are merged if the result stays within the
    identity and gap limits.
    """
    cost = min_identity / (1 - min_identity)
    passages: list[Passage] = []
    for start, source_start, _ in chain:
        prev_end = passages[-1].end if passages else 0
        if start < prev_end:
            continue
        left = _extend_alignment(
            words,
            source,
            range(start - 1, prev_end - 1, -1),
            range(source_start - 1, -1, -1),
            cost,
        )
        right = _extend_alignment(
            words,
            source,
            range(start, len(words)),
            range(source_start, len(source)),
            cost,
        )
        spans = (
            start - left.end,
            start + right.end,
            source_start - left.source_end,
            source_start + right.source_end,
        )
        passage = Passage(
            *spans, left.matched + right.matched, left.edits + right.edits
        )
        while passages and (merged := _joined(passages[-1], passage, min_identity)):
            passage = merged
            passages.pop()
        if passage.matched:
            passages.append(passage)
    return passages


def exact_runs(
    words: Sequence[int], source: Sequence[int], chain: Sequence[Match]
) -> Iterator[Passage]:
    """Extend the matches in a chain to maximal exact matches. Results on different diagonals may overlap."""
    end_by_diagonal: dict[int, int] = {}
    for start, source_start, _ in chain:
        end, diagonal = start, source_start - start
        if start < end_by_diagonal.get(diagonal, 0):
            continue
        min_start = max(0, -diagonal)
        max_end = min(len(words), len(source) - diagonal)
        while end < max_end and words[end] == source[end + diagonal]:
            end += 1
        if end > start:
            while (
                start > min_start and words[start - 1] == source[start - 1 + diagonal]
            ):
                start -= 1
            end_by_diagonal[diagonal] = end
            yield Passage(start, end, start + diagonal, end + diagonal, end - start, 0)


def _joined(first: Passage, second: Passage, min_identity: float) -> Passage | None:
    doc_gap = second.start - first.end
    source_gap = second.source_start - first.source_end
    gap = max(doc_gap, source_gap, doc_gap - source_gap)
    matched = first.matched + second.matched
    edits = first.edits + second.edits + gap
    if (
        not second.matched
        or gap > MAX_GAP_WORDS
        or matched < min_identity * (matched + edits)
    ):
        return None
    return Passage(
        first.start, second.end, first.source_start, second.source_end, matched, edits
    )


def _extend_alignment(
    words: Sequence[int],
    source: Sequence[int],
    span: range,
    source_span: range,
    cost: float,
) -> Passage:
    """Return the best prefix alignment of two index ranges, scoring 1 per match and ``-cost`` per edit.

    The wavefront tracks the furthest position on each diagonal for a given edit count (Zhang et al., 2000).
    """
    best, best_score = Passage(0, 0, 0, 0, 0, 0), 0.0
    wavefront = {0: (0, 0)}
    for edits in count():
        next_front: dict[int, tuple[int, int]] = {}
        for diagonal, (pos, matched) in wavefront.items():
            for doc_index, source_index in zip(
                span[pos:], source_span[pos - diagonal :]
            ):
                if words[doc_index] != source[source_index]:
                    break
                pos, matched = pos + 1, matched + 1
            score = matched - cost * edits
            if score > best_score:
                best = Passage(0, pos, 0, pos - diagonal, matched, edits)
                best_score = score
            if (
                score > best_score - cost * DROP_EDITS
                and pos < len(span)
                and pos - diagonal < len(source_span)
            ):
                for shift, step in ((-1, 0), (0, 1), (1, 1)):
                    next_front[diagonal + shift] = max(
                        next_front.get(diagonal + shift, ()), (pos + step, matched)
                    )
        if not next_front:
            return best
        wavefront = next_front
