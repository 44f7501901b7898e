"""Segmentation lattices for summing probabilities over all tokenizations of a word under a fixed vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthroll.llm.arrays import sizes_to_offsets, segment_sums, segment_indices
from hearthroll.llm.words import to_utf8_buffer

# Longer words are split into parts of this length so that products of probabilities do not underflow a double.
PART_BYTES = 32


class Vocabulary:
    """Byte-level tokens in a trie with one table per depth. Every byte is a token, so any text can be segmented."""

    def __init__(self, tokens: Sequence[bytes]):
        byte_tokens = (bytes([byte]) for byte in range(256))
        self.pieces = list(
            dict.fromkeys(
                [
                    *byte_tokens,
                    *(token for token in tokens if 1 < len(token) <= PART_BYTES),
                ]
            )
        )
        token_to_id = {token: token_id for token_id, token in enumerate(self.pieces)}
        # Per depth: each node's key (parent and last byte) and the id of the token that ends there, or -1 if none.
        self.levels: list[tuple[pa.Array, np.ndarray]] = []
        prefix_to_node, remaining = {b"": 0}, self.pieces
        while remaining := [
            token for token in remaining if len(token) > len(self.levels)
        ]:
            prefixes = list(
                dict.fromkeys(token[: len(self.levels) + 1] for token in remaining)
            )
            keys = pa.array(
                [prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes],
                pa.int32(),
            )
            self.levels.append(
                (
                    keys,
                    np.array(
                        [token_to_id.get(prefix, -1) for prefix in prefixes], np.int32
                    ),
                )
            )
            prefix_to_node = {
                prefix: node_id for node_id, prefix in enumerate(prefixes)
            }

    def __len__(self) -> int:
        return len(self.pieces)

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken rank file, in which each line starts with a base64-encoded token."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are tokens.

    Each word is prefixed with a space to match its form in the vocabulary.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = to_utf8_buffer(pc.binary_replace_slice(words, 0, 0, " "))
        part_counts = -(-np.diff(offsets) // PART_BYTES)
        self._word, part_in_word = segment_indices(part_counts)
        self._word_offsets = sizes_to_offsets(part_counts)
        part_lengths = np.minimum(
            np.diff(offsets)[self._word] - PART_BYTES * part_in_word, PART_BYTES
        )
        self._nodes = sizes_to_offsets(part_lengths + 1)

        part_idx, positions = segment_indices(part_lengths)
        active_starts = np.argsort(positions.astype(np.uint8), kind="stable")
        remaining_bytes, state, edges = (
            part_lengths[part_idx] - positions,
            np.zeros(len(active_starts), np.int32),
            [],
        )
        for length, (keys, level_token_ids) in enumerate(vocabulary.levels, 1):
            in_bounds = remaining_bytes[active_starts] >= length
            active_starts = active_starts[in_bounds]
            state = state[in_bounds]
            if not len(active_starts):
                break
            state = (
                pc.index_in(
                    pa.array(state << 8 | data[active_starts + length - 1]), keys
                )
                .fill_null(-1)
                .to_numpy()
            )
            active_starts = active_starts[state >= 0]
            state = state[state >= 0]
            token_ids = level_token_ids[state]
            starts = active_starts[token_ids >= 0]
            token_ids = token_ids[token_ids >= 0]
            split_points = np.searchsorted(positions[starts], np.arange(1, PART_BYTES))
            by_position = enumerate(
                zip(
                    np.split(starts + part_idx[starts], split_points),
                    np.split(token_ids, split_points),
                )
            )
            edges += [
                (position, length, sources, ids)
                for position, (sources, ids) in by_position
                if len(ids)
            ]
        # Edges with the same length and start position within their parts are processed together, in position order.
        self._edges = [edge[1:] for edge in sorted(edges, key=lambda edge: edge[0])]

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Compute each node's forward probability, summed over all paths from the start of its part."""
        alpha = np.zeros((self._nodes[-1], *probabilities.shape[1:]))
        alpha[self._nodes[:-1]] = 1
        for length, sources, token_ids in self._edges:
            targets = sources + length
            alpha[targets] = alpha.take(targets, 0) + alpha.take(
                sources, 0
            ) * probabilities.take(token_ids, 0)
        return alpha

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each column of token probabilities."""
        return segment_sums(
            np.log(self._forward(probabilities)[self._nodes[1:] - 1]),
            self._word_offsets,
        )

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected token counts over the weighted words using the forward-backward algorithm."""
        alpha = self._forward(probabilities)
        end_nodes = self._nodes[1:] - 1
        beta = np.zeros_like(alpha)
        counts = np.zeros(len(probabilities))
        beta[end_nodes] = weights[self._word] / alpha[end_nodes]
        for length, sources, token_ids in reversed(self._edges):
            edge_beta = probabilities[token_ids] * beta[sources + length]
            beta[sources] += edge_beta
            np.add.at(counts, token_ids, alpha[sources] * edge_beta)
        return counts
