"""Detect short benchmark items in long documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is near zero between an item and a long document that contains it.
Following LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition converts
the containment threshold to its own Jaccard threshold. Each partition scans documents in overlapping windows
twice the size of its items, which keeps that threshold high regardless of document length. Candidates are
verified by computing exact containment against the whole document.

Shingles common to many items, such as a shared instruction, are excluded from the signatures. Otherwise a
document containing them would be a candidate for all of those items. The few items that are mostly common
shingles or highly repetitive have low similarity to every window, so they use an exact lookup on their
rarest shingles instead.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, struct, xxhash64

from hearthroll.llm.arrays import (
    HashIndex,
    split_balanced_ranges,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    segment_indices,
)
from hearthroll.llm.frames import (
    measured,
    record,
    with_join_hint,
    repartition_if_small,
    sanitize_text,
)
from hearthroll.llm.words import SHINGLE_WORDS, WITHOUT_PUNCTUATION, Words, mix64
from hearthroll.session import materialize

MIN_CONTAINMENT = 0.75
# Bytes of item text per index. Each item adds a fixed overhead to account for its signature.
BLOCK_BYTES = 8 << 20
_ITEM_BYTES = 256
_SHINGLE_BATCH_SIZE = 1 << 20
# A shingle is considered common if it occurs in more than this many items of a block.
COMMON_SHINGLE_THRESHOLD = 32
# A lower Jaccard threshold would require hundreds of MinHashes.
MIN_JACCARD = 0.05


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    *,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = 1e-4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find documents (``doc_id``, ``text``) that contain at least ``min_containment`` of an item's shingles.

    ``items`` has columns ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``n_shingles``
    (the item's shingle count), ``n_shared`` (how many occur in the document) and their ratio, ``containment``.
    Matching ignores ASCII case and punctuation. There are no false positives. A passage exactly at the
    threshold is missed with a probability of about ``miss_rate``, which drops sharply as containment rises.

    Items are indexed in blocks of about ``block_bytes``. Each block is sent to the executors and costs one
    scan of the documents, which are never shuffled. Its matches are materialized before the next block is
    collected, so only one index is in use at a time.

    Null and empty texts never match. Items with a null id are ignored, as are items shorter than one shingle,
    which are not evidence of contamination. Items are deduplicated, while duplicate documents and documents
    with a null id each produce their own rows. Documents and items are never truncated.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_containment and miss_rate must lie between 0 and 1")
    items = items.filter("item_id IS NOT NULL").select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    docs_df = repartition_if_small(documents.select("doc_id", "text"))

    def find_block_matches(block_id: int) -> DataFrame:
        block_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        index = _ItemIndex(block_items, shingle_words, min_containment, miss_rate)
        matches_col = measured(
            index.search, "array<struct<item_id long, n_shingles long, n_shared long>>"
        )
        pairs_df = docs_df.select("doc_id", matches_col.alias("found")).select(
            "doc_id", inline("found")
        )
        # The query plan keeps a reference to the index until the result is materialized.
        return materialize(pairs_df) if num_blocks > 1 else pairs_df

    matches_df = reduce(DataFrame.union, map(find_block_matches, range(num_blocks)))
    return matches_df.withColumn("containment", col("n_shared") / col("n_shingles"))


def decontaminate(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``text`` contains an item, preserving all columns. See ``find_contamination``.

    The join key is a hash of the text, so null and duplicate ids do not affect the result.
    """
    keyed_df = documents.select(
        xxhash64("text").alias("doc_id"), "text", struct("*").alias("document")
    )
    contaminated_df = materialize(
        find_contamination(keyed_df, items, **options).select("doc_id").distinct()
    )
    return keyed_df.join(with_join_hint(contaminated_df), "doc_id", "left_anti").select(
        "document.*"
    )


def _minhash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a different pseudorandom permutation of the shingle hashes."""
    return mix64(np.arange(count)) | np.uint64(1)


class _SizePartition:
    """LSH index of the items that are up to ``reach`` shingles long, with one MinHash per band."""

    def __init__(
        self,
        index: _ItemIndex,
        members: np.ndarray,
        max_shingles: int,
        miss_rate: float,
    ):
        self.members, self.reach = members, max_shingles
        self.least_needed = index.needed[members].min()
        self.multipliers = _minhash_multipliers(
            math.ceil(math.log(miss_rate) / math.log1p(-index.jaccard[members].min()))
        )
        positions = concat_ranges(index.offsets[members], index.sizes[members])
        shingles = index.shingles[
            positions[index.holders[positions] <= COMMON_SHINGLE_THRESHOLD]
        ]
        starts = sizes_to_offsets((index.sizes - index.stock)[members])[:-1]
        self.bands = [
            HashIndex(np.minimum.reduceat(shingles * multiplier, starts))
            for multiplier in self.multipliers
        ]

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pairs where a text window shares a MinHash with an item, packed as ``text_idx << 32 | item_idx``."""
        # Skip texts too short to contain any item, so that padding stays proportional to the input size.
        stride_counts = np.where(
            np.diff(offsets) < self.least_needed, 0, -(-np.diff(offsets) // self.reach)
        )
        text_idx, stride_idx = segment_indices(stride_counts)
        positions = (
            offsets[text_idx] + self.reach * stride_idx + np.arange(self.reach)[:, None]
        )
        stride_shingles = shingles[np.minimum(positions, offsets[text_idx + 1] - 1)]
        next_stride = np.arange(len(text_idx)) + (
            stride_idx + 1 < stride_counts[text_idx]
        )
        pairs = np.zeros(0, np.int64)
        for multiplier, band in zip(self.multipliers, self.bands):
            minhashes = (stride_shingles * multiplier).min(axis=0)
            window_idx, member_idx = band.find(
                np.minimum(minhashes, minhashes[next_stride])
            )
            pairs = np.union1d(
                pairs, text_idx[window_idx] << 32 | self.members[member_idx]
            )
        return pairs


class _RareShingleIndex:
    """Prefix filter over each item's rarest shingles.

    Indexes one more shingle than a match is allowed to miss, so every matching text has at least one of them.
    """

    def __init__(self, index: _ItemIndex, members: np.ndarray):
        sizes = index.sizes[members]
        prefix_lengths = (index.sizes - index.needed + 1)[members]
        positions = concat_ranges(index.offsets[members], sizes)
        positions = positions[
            np.lexsort((index.holders[positions], np.repeat(members, sizes)))
        ]
        self.index = HashIndex(
            index.shingles[
                positions[concat_ranges(sizes_to_offsets(sizes)[:-1], prefix_lengths)]
            ]
        )
        self.items = np.repeat(members, prefix_lengths)

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pairs where a text has an indexed shingle of an item, packed as ``text_idx << 32 | item_idx``."""
        positions, entry_idx = self.index.find(shingles)
        return (np.searchsorted(offsets, positions, "right") - 1) << 32 | self.items[
            entry_idx
        ]


class _ItemIndex:
    """Shingle sets and MinHash signatures for one block of items, partitioned by size in powers of two.

    Attributes:
        holders: Number of items that contain each shingle.
        stock: Number of common shingles in each item.
        needed: Number of shingles a text must share with each item to match it.
        jaccard: Lower bound on the Jaccard similarity between a matching window and the shingles
            used for each item's signature.
    """

    def __init__(
        self,
        items: pa.Table,
        shingle_words: int,
        min_containment: float,
        miss_rate: float,
    ):
        self.ids = items["item_id"].to_numpy()
        self.shingle_words = shingle_words
        words = Words(items["text"].combine_chunks(), WITHOUT_PUNCTUATION)
        item_idx, self.shingles = words.shingle_sets(shingle_words)
        self.sizes = np.bincount(item_idx, minlength=items.num_rows)
        self.offsets = sizes_to_offsets(self.sizes)
        _, inverse, frequencies = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        self.holders = frequencies[inverse].astype(np.int32)
        self.stock = segment_sums(self.holders > COMMON_SHINGLE_THRESHOLD, self.offsets)
        threshold = Fraction(min_containment).limit_denominator(1_000_000)
        self.needed = np.maximum(
            1, -(-self.sizes * threshold.numerator // threshold.denominator)
        )

        size_buckets = 2 ** np.ceil(
            np.log2(np.maximum(1, words.counts - shingle_words + 1))
        ).astype(int)
        self.jaccard = (self.needed - self.stock) / (
            2 * size_buckets + self.sizes - self.needed
        )
        is_indexable = words.counts >= shingle_words
        use_minhash = is_indexable & (self.jaccard >= MIN_JACCARD)
        self.partitions = [
            _SizePartition(
                self,
                np.flatnonzero(use_minhash & (size_buckets == max_shingles)),
                max_shingles,
                miss_rate,
            )
            for max_shingles in np.unique(size_buckets[use_minhash]).tolist()
        ]
        if len(fallback_idx := np.flatnonzero(is_indexable & ~use_minhash)):
            self.partitions.append(_RareShingleIndex(self, fallback_idx))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of items contained in each text."""
        text_idx, shingles = Words(texts, WITHOUT_PUNCTUATION).shingles(
            self.shingle_words
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        candidates = (
            partition.candidates(shingles, offsets) for partition in self.partitions
        )
        text_idx, item_idx = np.divmod(
            reduce(np.union1d, candidates, np.zeros(0, np.int64)), 1 << 32
        )

        shared_counts = np.zeros(len(item_idx), np.int64)
        run_offsets = find_run_offsets(text_idx)
        for start, end in zip(run_offsets, run_offsets[1:]):
            doc_shingles = shingles[
                offsets[text_idx[start]] : offsets[text_idx[start] + 1]
            ]
            shared_counts[start:end] = self._shared(
                np.sort(doc_shingles), item_idx[start:end]
            )
        is_match = shared_counts >= self.needed[item_idx]
        matches = record(
            item_id=self.ids[item_idx[is_match]],
            n_shingles=self.sizes[item_idx[is_match]],
            n_shared=shared_counts[is_match],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx[is_match], np.arange(len(texts) + 1)), matches
        )

    def _shared(self, doc_shingles: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        """Count how many of each item's shingles occur in ``doc_shingles``, which must be sorted."""
        counts = []
        for start, end in split_balanced_ranges(
            self.sizes[item_idx], _SHINGLE_BATCH_SIZE
        ):
            sizes = self.sizes[item_idx[start:end]]
            item_shingles = self.shingles[
                concat_ranges(self.offsets[item_idx[start:end]], sizes)
            ]
            counts.append(
                segment_sums(
                    doc_shingles.take(
                        np.searchsorted(doc_shingles, item_shingles), mode="clip"
                    )
                    == item_shingles,
                    sizes_to_offsets(sizes),
                )
            )
        return np.concatenate(counts)
