"""Simple tree matching (Yang, 1991): the maximum alignment of two ordered trees that preserves parents and order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from xxhash import xxh64_intdigest

from hearthroll.llm.dom import Shape

# Longer sibling lists are aligned one window at a time, which keeps the cost linear in page size.
_SIBLING_WINDOW_SIZE = 64

# The indices of two matched siblings, and the matching of their subtrees.
_Pair = tuple[int, int, tuple[int, dict]]


def hash_to_int64(*parts: object) -> int:
    """Return a hash of ``parts`` that fits a signed 64-bit column."""
    return xxh64_intdigest("\0".join(map(str, parts)).encode()) >> 1


def match_trees(reference: Shape, shape: Shape) -> tuple[int, dict]:
    """Return the number of matched nodes and the matching, which maps the index of each matched child of
    ``shape`` to the index of its match in ``reference`` and the matching of its own children.
    """
    if reference[0] != shape[0]:
        return 0, {}
    total, matches = 1, {}
    for ref_idx, node_idx, (size, child_matches) in _align_siblings_windowed(
        reference[1], shape[1]
    ):
        total += size
        matches[node_idx] = (ref_idx, child_matches)
    return total, matches


def _align_siblings_windowed(
    ref_nodes: Sequence[Shape], nodes: Sequence[Shape]
) -> Iterator[_Pair]:
    """Align siblings in windows that start after the last match. With no match, advance the list with more nodes left."""
    row, column = 0, 0
    while row < len(ref_nodes) and column < len(nodes):
        pairs = list(
            _align_siblings(
                ref_nodes[row : row + _SIBLING_WINDOW_SIZE],
                nodes[column : column + _SIBLING_WINDOW_SIZE],
            )
        )
        yield from (
            (row + ref_idx, column + node_idx, subtree_match)
            for ref_idx, node_idx, subtree_match in pairs
        )
        ref_remaining = len(ref_nodes) - row
        remaining = len(nodes) - column
        if max(ref_remaining, remaining) <= _SIBLING_WINDOW_SIZE:
            return
        if pairs:
            row, column = row + pairs[0][0] + 1, column + pairs[0][1] + 1
        else:
            step = (
                min(abs(ref_remaining - remaining), _SIBLING_WINDOW_SIZE)
                or _SIBLING_WINDOW_SIZE
            )
            row, column = row + step * (ref_remaining >= remaining), column + step * (
                remaining >= ref_remaining
            )


def _align_siblings(
    ref_nodes: Sequence[Shape], nodes: Sequence[Shape]
) -> Iterator[_Pair]:
    """Yield the maximum-weight common subsequence of two sibling lists in reverse. Ties prefer earlier matches."""
    subtree_matches = [
        [match_trees(ref_node, node) for node in nodes] for ref_node in ref_nodes
    ]
    scores = [[0] * (len(nodes) + 1) for _ in range(len(ref_nodes) + 1)]
    for row, row_matches in enumerate(subtree_matches):
        for column, (size, _) in enumerate(row_matches):
            scores[row + 1][column + 1] = max(
                scores[row][column + 1],
                scores[row + 1][column],
                scores[row][column] + size,
            )
    row, column = len(ref_nodes), len(nodes)
    while scores[row][column]:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            yield row, column, subtree_matches[row][column]


def assign_slots(reference: Shape, shape: Shape) -> list[int]:
    """Return a slot id per node of ``shape``, in document order. Corresponding nodes across pages share an id.

    The id hashes the parent's slot with the node's matched index in the reference, or with its label if unmatched.
    """

    def walk(node: Shape, slot: int, matches: dict) -> Iterator[int]:
        yield slot
        for child_idx, child in enumerate(node[1]):
            slot_key, child_matches = matches.get(child_idx, (child[0], {}))
            yield from walk(child, hash_to_int64(slot, slot_key), child_matches)

    return list(walk(shape, 0, match_trees(reference, shape)[1]))
