"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

1. Sort shingles by ascending corpus frequency. Two similar documents must share a prefix shingle in that
   order. Most documents have only unique shingles in their prefix and are pruned.
2. Group documents by prefix and size, and deduplicate identical shingle sets into a single group member.
3. Assign groups that share a prefix shingle to a common bucket (cell). Candidate pairs are never materialized.
4. Within each cell, apply prefix, size and positional filters to pairs of groups. Expand only the remaining
   pairs into members, and verify members that are not yet connected against their full shingle sets.

A cell too large for one task is split into blocks, and its most typical member (the hub) is replicated to
each block. This resolves almost all of a large duplicate cluster in linear time. Members not connected to
the hub are then compared against every block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from hearthroll.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    safe_ratio,
    segment_sums,
    segment_indices,
)
from hearthroll.llm.components import find_component_roots
from hearthroll.llm.frames import identified, sanitize_text
from hearthroll.llm.shared_keys import SharedKeys, find_shared_keys
from hearthroll.llm.words import LOWER_CASE, SHINGLE_WORDS, Words
from hearthroll.operators.joins import prefilter_by_keys
from hearthroll.session import materialize

MIN_SIMILARITY = 0.75
# Target number of members per block. Blocks hold fewer if their total shingle count would exceed BLOCK_SHINGLES.
BLOCK_MEMBERS = 256
BLOCK_SHINGLES = 1 << 18
_COPIES_PER_ROW = 1_024

# A shingle set is identified by two independent hashes: one of its prefix and one of all its shingles.
_SET_KEY = ("group", "checksum")
_LINKS_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
)


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.

    Each document is represented by its distinct shingles of ``shingle_words`` words from ``text``, with A-Z
    lowercased. A shorter text forms a single shingle. Two documents are linked if their Jaccard similarity is
    at least ``min_similarity``. The comparison uses integers, so pairs exactly at the threshold are linked.

    Null or blank texts have no shingles and no links. Texts are never truncated. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the minimum text.
    """
    join = _PrefixJoin(documents, min_similarity, shingle_words)
    return join.per_document(join.classes(join.spanning_links()), "component_id")


def cluster_with_link_counts(
    documents: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster like ``cluster_near_duplicates`` and add ``n_links``, the number of other documents linked to each.

    Links are counted in the task that finds them and never materialized, and exact duplicates are not paired.
    Every link between distinct texts is still verified, so the cost is quadratic in a near-duplicate cluster.
    """
    join = _PrefixJoin(documents, min_similarity, shingle_words)
    partial_counts = materialize(join.tallies())
    counts = materialize(
        partial_counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    )
    members = join.classes(partial_counts.selectExpr("doc_id AS a", "root AS b")).join(
        counts, "doc_id", "left"
    )
    members = members.withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
    return join.per_document(materialize(members), "component_id", "n_links").fillna(
        {"n_links": 0}
    )


def find_similar_pairs(
    documents: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs, as defined by ``cluster_near_duplicates``, and each document's representative.

    Documents with identical shingle sets are represented by their minimum id. The first DataFrame has every
    linked pair of representatives ``a`` < ``b`` with its ``similarity``. The second has ``doc_id``,
    ``n_shingles`` and ``representative``. The number of pairs is quadratic in the number of distinct, mutually
    similar texts, so prefer ``cluster_near_duplicates`` when only the clusters are needed.
    """
    join = _PrefixJoin(documents, min_similarity, shingle_words)
    membership = join.per_document(
        join.members.withColumn("representative", col("doc_id")), "representative"
    )
    return join.all_links(), membership


def count_links(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other linked documents, to the ``membership`` from ``find_similar_pairs``.

    Exact duplicates are counted without pairing them: each endpoint of a link adds its document count to the other.
    """
    sizes = materialize(
        membership.groupBy("representative").agg(F.count("*").alias("documents"))
    )
    edges = pairs.selectExpr("stack(2, a, b, b, a) AS (other, representative)").join(
        sizes, "representative"
    )
    neighbors = sizes.selectExpr("representative", "documents - 1 AS documents").union(
        edges.select("other", "documents")
    )
    link_counts = materialize(
        neighbors.groupBy("representative").agg(F.sum("documents").alias("n_links"))
    )
    return membership.join(link_counts, "representative").select(
        *membership.columns, "n_links"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each ``cluster_near_duplicates`` cluster, with all its columns."""
    rows = identified(
        documents.select("doc_id", "text", struct("*").alias("document")),
        "text",
        "document",
    )
    representatives = cluster_near_duplicates(rows, **options).filter(
        "doc_id = component_id"
    )
    return rows.join(representatives, "doc_id", "left_semi").select("document.*")


def _compute_shingles(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_indices, hashes = Words(texts, LOWER_CASE).shingle_sets(shingle_words)
    return text_indices, np.zeros(len(text_indices), np.uint32), hashes


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles that a set must share with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _is_similar(overlap, total, threshold: Fraction):
    """Check the Jaccard threshold given two sets' overlap and summed sizes. Accepts arrays or columns."""
    return overlap * threshold.denominator >= (total - overlap) * threshold.numerator


def _profiles(threshold: Fraction, shared: SharedKeys) -> pa.Table:
    """Compute each document's prefix, omitting the leading unique shingles because they cannot match."""
    ids = shared.documents["doc"]
    sizes = shared.documents["count"].astype(np.int64)
    row_idx = np.searchsorted(ids, shared.repeated["doc"])
    keys = shared.repeated["key"]
    counts = shared.repeated["count"]
    n_shared = np.bincount(row_idx, minlength=len(ids))
    lengths = np.clip(n_shared - _min_overlap(sizes, threshold) + 1, 0, n_shared)
    prefix_idx = np.lexsort((keys, counts, row_idx))[
        concat_ranges(sizes_to_offsets(n_shared)[:-1], lengths)
    ]
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "checksum": shared.documents["key"].astype(np.int64),
            "typicality": safe_ratio(np.bincount(row_idx, counts, len(ids)), sizes),
            "prefix": pa.ListArray.from_arrays(
                sizes_to_offsets(lengths), keys[prefix_idx].astype(np.int64)
            ),
        }
    )


def _assign_cells(members: DataFrame) -> DataFrame:
    """Return ``group`` and ``cell`` such that any two members that share a prefix shingle also share a cell.

    A shingle's cell is the minimum group that contains it. Each cell is then remapped to the minimum cell of
    any of its groups, so most groups end up in a single cell and their texts are shuffled only once.
    """
    groups = members.groupBy("group", "prefix").count()
    postings = groups.select("group", "count", explode("prefix").alias("key"))
    key_cells = postings.groupBy("key").agg(
        F.min("group").alias("cell"), F.sum("count").alias("members")
    )
    key_cells = materialize(key_cells.filter("members > 1").drop("members"))
    cells = (
        postings.join(key_cells, "key")
        .groupBy("group")
        .agg(collect_set("cell").alias("cells"))
    )
    cells = materialize(
        cells.select(
            "group", array_min("cells").alias("least"), explode("cells").alias("cell")
        )
    )
    cell_mapping = materialize(
        cells.groupBy("cell").agg(F.min("least").alias("target"))
    )
    return (
        cells.join(cell_mapping, "cell")
        .select("group", col("target").alias("cell"))
        .distinct()
    )


def _blocks_needed() -> Column:
    return ceil(
        F.sum(greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_MEMBERS)))
        / BLOCK_SHINGLES
    )


def _build_cell_memberships(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per member and cell, with the cell's number of ``blocks`` and most typical member (``hub``)."""
    n_shared = (
        size("prefix")
        - 1
        + ceil(col("n_shingles") * threshold.numerator / threshold.denominator)
    )
    member_stats = members.select(
        "doc_id", "group", "n_shingles", "typicality", n_shared.alias("repeated")
    )
    memberships = materialize(member_stats.join(_assign_cells(members), "group"))
    cells = memberships.groupBy("cell").agg(
        _blocks_needed().alias("blocks"),
        max_by("doc_id", struct("typicality", "doc_id")).alias("hub"),
        F.min("n_shingles").alias("smallest"),
    )
    # Prune members with too many unique shingles to match even the smallest set in the cell.
    can_match = _is_similar(
        col("repeated"), col("n_shingles") + col("smallest"), threshold
    )
    memberships = memberships.join(materialize(cells), "cell").filter(
        can_match | (col("doc_id") == col("hub"))
    )
    return materialize(
        memberships.select("doc_id", "n_shingles", "cell", "blocks", "hub")
    )


def _assign_block(count: str) -> Column:
    """Hash a member to one of its cell's blocks."""
    return pmod(xxhash64("doc_id", "cell"), col(count))


def _explode_blocks(count: str, step: int = 1) -> Column:
    return explode(sequence(lit(0), col(count) - 1, lit(step)))


def _replicate_to_blocks(cell_members: DataFrame) -> DataFrame:
    """Replicate members to every ``block`` of their cell, repartitioning so that even a few rows use many tasks."""
    partitions = int(cell_members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = cell_members.withColumn(
        "first", _explode_blocks("blocks", _COPIES_PER_ROW)
    ).repartition(partitions, "doc_id", "first")
    last = least(col("first") + _COPIES_PER_ROW, "blocks") - 1
    return chunks.withColumn("block", explode(sequence("first", last))).drop("first")


def _replicate_to_block_pairs(cell_members: DataFrame) -> DataFrame:
    """Replicate members to tiles (``low``, ``high``), one per unordered block pair in a cell, including self-pairs."""
    rows = cell_members.withColumn("other", _explode_blocks("blocks"))
    own = _assign_block("blocks")
    other = col("other")
    return rows.withColumns(
        {"low": least(own, other), "high": greatest(own, other), "asks": own <= other}
    )


class _PrefixJoin:
    """Materialized join stages: document profiles, distinct candidate sets and their cell assignments."""

    def __init__(self, documents: DataFrame, min_similarity: float, shingle_words: int):
        if not 0 < min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        threshold = Fraction(min_similarity).limit_denominator(10_000)
        self._block = partial(
            _ComparisonBlock, threshold=threshold, shingle_words=shingle_words
        )
        documents = identified(documents, "text")
        schema = "doc_id long, n_shingles long, checksum long, typicality double, prefix array<long>"
        profiles = find_shared_keys(
            documents,
            partial(_compute_shingles, shingle_words),
            partial(_profiles, threshold),
            schema,
        )
        self._profiles = materialize(
            profiles.withColumn("group", xxhash64("n_shingles", "prefix"))
        )

        sets = self._profiles.filter(size("prefix") > 0).groupBy(
            *_SET_KEY, "n_shingles", "typicality", "prefix"
        )
        self.members = materialize(
            sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        memberships = _build_cell_memberships(self.members, threshold)
        texts = prefilter_by_keys(documents, memberships, ["doc_id"]).select(
            "doc_id", sanitize_text().alias("text")
        )
        memberships = memberships.join(
            self.members.select("doc_id", "group", "prefix", "copies"), "doc_id"
        )
        self._seated = materialize(memberships.join(texts, "doc_id"))

    def classes(self, links: DataFrame) -> DataFrame:
        """Label each member with ``component_id``, the minimum id reachable through ``links``."""
        components = self.members.join(
            find_component_roots(links), col("doc_id") == col("node"), "left"
        )
        return components.withColumn("component_id", coalesce("root", "doc_id"))

    def per_document(
        self, members: DataFrame, id_col: str, *extra_cols: str
    ) -> DataFrame:
        """Join ``id_col`` and ``extra_cols`` back to all documents by set key, defaulting ``id_col`` to ``doc_id``."""
        joined = self._profiles.join(
            members.select(*_SET_KEY, id_col, *extra_cols), list(_SET_KEY), "left"
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            coalesce(id_col, "doc_id").alias(id_col),
            *extra_cols,
        )

    def _in_tiles(
        self,
        rows: DataFrame,
        tile_cols: list,
        func: Callable[[_ComparisonBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        make_block = self._block
        return rows.groupBy("cell", *tile_cols).applyInArrow(
            lambda members: func(make_block(members)), schema
        )

    def all_links(self) -> DataFrame:
        rows = _replicate_to_block_pairs(self._seated)
        return self._in_tiles(
            rows,
            ["low", "high"],
            _ComparisonBlock.links,
            "a long, b long, similarity double",
        ).distinct()

    def tallies(self) -> DataFrame:
        """Return each member's partial counts of links to other sets (``n_links``), each with a connected ``root``."""
        cells = (
            self._seated.groupBy("doc_id")
            .agg(collect_list("cell").alias("cells"))
            .filter(size("cells") > 1)
        )
        rows = self._seated.join(materialize(cells), "doc_id", "left")
        rows = rows.withColumn(
            "earlier", F.filter("cells", lambda cell: cell < col("cell"))
        ).drop("cells")
        schema = "doc_id long, root long, n_links long"
        return self._in_tiles(
            _replicate_to_block_pairs(rows),
            ["low", "high"],
            _ComparisonBlock.tally,
            schema,
        )

    def spanning_links(self) -> DataFrame:
        """Return links (``a``, ``b``) that produce the same connected components as the full set of links."""
        schema = "cell long, doc_id long, root long, settled boolean"
        probe_cols = {"root": col("doc_id"), "asks": lit(True)}
        rows = self._seated.withColumns(probe_cols)
        is_shared_hub = expr("doc_id = hub AND blocks > 1")
        rows = (
            rows.filter(~is_shared_hub)
            .withColumn("block", _assign_block("blocks"))
            .union(_replicate_to_blocks(rows.filter(is_shared_hub)))
        )
        local_roots = materialize(
            self._in_tiles(rows, ["block"], _ComparisonBlock.connect, schema)
        )
        links = local_roots.selectExpr("doc_id AS a", "root AS b")
        unresolved = local_roots.filter("NOT settled").select(
            "cell", "doc_id", "settled"
        )
        if unresolved.count() == 0:
            return links

        split_rows = (
            self._seated.filter("blocks > 1")
            .join(unresolved, ["cell", "doc_id"], "left")
            .fillna({"settled": True})
        )
        wave_counts = materialize(
            split_rows.filter("NOT settled")
            .groupBy("cell")
            .agg(_blocks_needed().alias("waves"))
        )
        split_rows = split_rows.join(wave_counts, "cell").withColumns(
            {
                "root": when(col("settled"), col("hub")).otherwise(col("doc_id")),
                "asks": lit(False),
            }
        )
        probes = _replicate_to_blocks(
            split_rows.filter("NOT settled").withColumns(
                {**probe_cols, "wave": _assign_block("waves")}
            )
        )
        candidates = split_rows.withColumn("block", _assign_block("blocks")).withColumn(
            "wave", _explode_blocks("waves")
        )
        cross_block_roots = self._in_tiles(
            probes.unionByName(candidates),
            ["wave", "block"],
            _ComparisonBlock.connect,
            schema,
        )
        return links.union(cross_block_roots.select("doc_id", "root"))


class _ComparisonBlock:
    """Members compared within one task. Probe members, flagged by ``asks``, are compared against all the others."""

    def __init__(self, rows: pa.Table, threshold: Fraction, shingle_words: int):
        self.rows, self.threshold = rows, threshold
        self.ids, self.sizes, self.asks = (
            rows[name].to_numpy() for name in ("doc_id", "n_shingles", "asks")
        )
        self.offsets = sizes_to_offsets(self.sizes)
        _, shingles = Words(rows["text"].combine_chunks(), LOWER_CASE).shingle_sets(
            shingle_words
        )
        self.shingles = np.unique(shingles, return_inverse=True)[1]

        _, first_indices, self.group = np.unique(
            rows["group"].to_numpy(), return_index=True, return_inverse=True
        )
        prefixes = rows["prefix"].combine_chunks().take(first_indices)
        self.group_sizes = self.sizes[first_indices]
        self.prefix_offsets = prefixes.offsets.to_numpy()
        self.keys = np.unique(prefixes.values.to_numpy(), return_inverse=True)[1]
        lengths = np.diff(self.prefix_offsets)
        group, position = segment_indices(lengths)
        # Number of shingles remaining in the set from each prefix position onward.
        self.remaining = (_min_overlap(self.group_sizes, threshold) - 1 + lengths)[
            group
        ] - position
        self.partners: dict[int, np.ndarray] = {}

    def _partner_groups(self, group: int) -> np.ndarray:
        """Apply the positional filter: flag groups with enough shingles left from the first shared prefix shingle."""
        prefix_slice = slice(*self.prefix_offsets[group : group + 2])
        remaining_by_key = np.zeros(len(self.keys), np.int64)
        np.maximum.at(
            remaining_by_key, self.keys[prefix_slice], self.remaining[prefix_slice]
        )
        max_overlap = np.maximum.reduceat(
            np.minimum(remaining_by_key[self.keys], self.remaining),
            self.prefix_offsets[:-1],
        )
        return _is_similar(
            max_overlap, self.group_sizes[group] + self.group_sizes, self.threshold
        )

    def _linked(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that pass the group filters and are similar to ``member``, with their overlaps."""
        group = self.group[member]
        if group not in self.partners:
            self.partners[group] = self._partner_groups(group)
        candidates = candidates[self.partners[group][self.group[candidates]]]
        shingle_mask = np.zeros(len(self.shingles), bool)
        sizes = self.sizes[candidates]
        shingle_mask[self.shingles[self.offsets[member] : self.offsets[member + 1]]] = (
            True
        )
        overlap = segment_sums(
            shingle_mask[self.shingles[concat_ranges(self.offsets[candidates], sizes)]],
            sizes_to_offsets(sizes),
        )
        similar = _is_similar(overlap, self.sizes[member] + sizes, self.threshold)
        return candidates[similar], overlap[similar]

    def _pairs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe member with its matches and overlaps in the other block, or in its own for a self-pair."""
        is_self_pair = self.rows["low"][0] == self.rows["high"][0]
        for member in np.flatnonzero(self.asks):
            yield member, *self._linked(
                member,
                np.arange(member) if is_self_pair else np.flatnonzero(~self.asks),
            )

    def tally(self) -> pa.Table:
        """Return each linked member's ``root`` and linked document count. Pairs count only in their lowest shared cell."""
        copies = self.rows["copies"].to_numpy()
        earlier_cells = self.rows["earlier"].combine_chunks()
        row_idx = earlier_cells.value_parent_indices().to_numpy()
        cell_ids = earlier_cells.flatten().to_numpy()
        root = self.ids.copy()
        counts = np.zeros(len(self.ids), np.int64)
        for member, linked, _ in self._pairs():
            if len(member_cells := cell_ids[row_idx == member]):
                linked = np.setdiff1d(linked, row_idx[np.isin(cell_ids, member_cells)])
            counts[member] += copies[linked].sum()
            counts[linked] += copies[member]
            if (root[linked] != root[member]).any():
                merge_mask = np.isin(root, root[np.append(linked, member)])
                root[merge_mask] = root[merge_mask].min()
        return pa.table({"doc_id": self.ids, "root": root, "n_links": counts}).filter(
            counts > 0
        )

    def links(self) -> pa.Table:
        """Return the links between a tile's two blocks, or within the block for a self-pair."""
        batches = []
        for member, linked, overlap in self._pairs():
            endpoints = self.ids[member], self.ids[linked]
            similarity = overlap / (self.sizes[member] + self.sizes[linked] - overlap)
            batches.append(
                pa.record_batch(
                    [np.minimum(*endpoints), np.maximum(*endpoints), similarity],
                    _LINKS_SCHEMA,
                )
            )
        return pa.Table.from_batches(batches, _LINKS_SCHEMA)

    def connect(self) -> pa.Table:
        """Return each member's ``root``, marked ``settled`` if it connects to the hub or its cell has only one block."""
        root = self.rows["root"].to_numpy().copy()
        is_hub = self.ids == self.rows["hub"].to_numpy()
        unvisited = np.ones(len(root), bool)
        # Process the hub first, since that leaves the fewest members to compare.
        for member in (
            *np.flatnonzero(self.asks & is_hub),
            *np.flatnonzero(self.asks & ~is_hub),
        ):
            unvisited[member] = False
            if len(candidates := np.flatnonzero(unvisited & (root != root[member]))):
                merge_mask = np.isin(
                    root, root[[member, *self._linked(member, candidates)[0]]]
                )
                root[merge_mask] = root[merge_mask].min()
        settled = np.isin(root, root[is_hub]) | (self.rows["blocks"].to_numpy() == 1)
        return pa.table(
            {
                "cell": self.rows["cell"],
                "doc_id": self.ids,
                "root": root,
                "settled": settled,
            }
        )
