"""Vectorized word tokenization into byte spans and 64-bit hashes, working directly on Arrow buffers.

Operators treat words, n-grams and lines with equal hashes as equal.
"""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hearthroll.llm.arrays import sizes_to_offsets, segment_sums, segment_indices

SHINGLE_WORDS = 5

# Byte translation tables for normalization. Bytes that map to a space are word delimiters.
VERBATIM = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
LOWER_CASE = VERBATIM.lower()
WITHOUT_PUNCTUATION = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit integers, so that every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    block_counts = (ends - starts + 7) >> 3
    span_indices, block_indices = segment_indices(block_counts)
    offsets = starts[span_indices] + 8 * block_indices
    remaining = ends[span_indices] - offsets
    return segment_sums(
        mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ mix64(remaining)
        ),
        sizes_to_offsets(block_counts),
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is the bytes ``starts[i]:ends[i]`` of ``raw`` and belongs to text ``text[i]``. Text ``t``
    spans the bytes ``offsets[t]:offsets[t + 1]`` and has ``counts[t]`` words, starting at index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = VERBATIM):
        self.raw, self.offsets = to_utf8_buffer(texts)
        self._read = np.frombuffer(
            self.raw.tobytes().translate(translation_table), np.uint8
        )
        in_word = np.concatenate([[False], self._read != ord(" "), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word[1:] & ~continues_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self._read, self.starts, self.ends)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        continuation_word_indices = np.searchsorted(
            self.ends, np.flatnonzero(self.raw & 0xC0 == 0x80), "right"
        )
        return (
            self.ends
            - self.starts
            - np.bincount(continuation_word_indices, minlength=len(self.starts))
        )

    def strings(self) -> pa.Array:
        data = self._read[self._read != ord(" ")]
        offsets = sizes_to_offsets(self.ends - self.starts)
        return pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def of(self, text_idx: int) -> slice:
        """Return the slice of word indices for one text."""
        return slice(self.bounds[text_idx], self.bounds[text_idx + 1])

    def characters(
        self, text_idx: int, spans: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Convert one text's word spans to code point spans."""
        start_words, end_words = np.transpose(spans) + self.bounds[text_idx]
        byte_spans = (
            np.column_stack([self.starts[start_words], self.ends[end_words - 1]])
            - self.offsets[text_idx]
        )
        continuation_offsets = np.flatnonzero(
            self.raw[self.offsets[text_idx] : self.offsets[text_idx + 1]] & 0xC0 == 0x80
        )
        return (byte_spans - np.searchsorted(continuation_offsets, byte_spans)).tolist()

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of a polynomial in the word hashes, and the inverse powers that normalize for start position."""
        bases = (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 1 << 64))
        powers, inverses = (
            np.cumprod(np.full(len(self.starts), base, np.uint64)) for base in bases
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverses,
        )

    def grams(self, start_words: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Return the rolling hash of the ``size`` words at each start index. The cost is independent of ``size``."""
        prefix_sums, inverses = self._rolling
        return mix64(
            (prefix_sums[start_words + size] - prefix_sums[start_words])
            * inverses[start_words]
        )

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text."""
        return self.bounds[1:][self.text] - np.arange(len(self.text))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``size``-word shingle, in order. A shorter text is a single shingle."""
        is_start = self.room >= size
        is_start[self.bounds[:-1][self.counts > 0]] = True
        start_words = np.flatnonzero(is_start)
        return self.text[start_words], self.grams(
            start_words, np.minimum(self.room[start_words], size)
        )

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingles``, but deduplicated and sorted by hash within each text."""
        text_indices, hashes = self.shingles(size)
        offsets = np.searchsorted(text_indices, np.arange(len(self.bounds))).tolist()
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first = np.ones(len(text_indices), bool)
        is_first[1:] = (text_indices[1:] != text_indices[:-1]) | (
            hashes[1:] != hashes[:-1]
        )
        return text_indices[is_first], hashes[is_first]

    def winnowed(self, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each n-gram with the minimum hash among ``window`` consecutive ones.

        Texts that share ``size + window - 1`` consecutive words share such a fingerprint (Schleimer, Wilkerson
        and Aiken, 2003). A shorter text has no fingerprints.
        """
        window_starts = np.flatnonzero(self.room >= size + window - 1)
        hashes = self.grams(np.arange(len(self.text) - size + 1), size)
        is_fingerprint = np.zeros(len(hashes), bool)
        if len(window_starts):
            is_fingerprint[
                window_starts
                + sliding_window_view(hashes, window).argmin(axis=1)[window_starts]
            ] = True
        return np.flatnonzero(is_fingerprint), hashes[is_fingerprint]
