"""Utilities for ragged data stored in flat NumPy arrays."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. ``offsets`` must cover all of ``values``."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into contiguous ranges of similar total size. A range may exceed ``limit`` by less than one item."""
    offsets = sizes_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], math.ceil(offsets[-1] / limit), endpoint=False
    )
    return list(
        pairwise(
            np.unique(
                [0, *np.searchsorted(offsets, target_offsets), len(sizes)]
            ).tolist()
        )
    )


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating 0 / 0 as 0."""
    return numerator / np.maximum(denominator, 1)


class HashIndex:
    """An inverted index of 64-bit hashes. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._order]
        self._present = np.zeros(64 << len(hashes).bit_length(), bool)
        self._present[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``probes`` and in the indexed array of every pair of equal hashes."""
        candidates = np.flatnonzero(self._present[self._slots(probes)])
        starts = np.searchsorted(self._hashes, probes[candidates])
        counts = np.searchsorted(self._hashes, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
