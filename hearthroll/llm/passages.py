"""Substring deduplication: remove passages that are exact or near duplicates of text in an earlier document.

1. Seeds are winnowed word n-grams plus every n-gram of the minimum passage length. Each is joined to its first
   occurrence in the corpus, so matches grow linearly, not quadratically, with the number of duplicates.
2. Matches between a document and a source document are chained in order, with gap penalties.
3. The source words around the chains are joined to the document, each word once even if several chains need it.
   The chains are then aligned into passages, which are removed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hearthroll.llm.arrays import sizes_to_offsets, find_run_offsets
from hearthroll.llm.chaining import Match, Passage, align, find_chains, exact_runs
from hearthroll.llm.frames import rebatch_by_bytes, identified, sanitize_text
from hearthroll.llm.shared_keys import SharedKeys, find_shared_keys
from hearthroll.llm.words import LOWER_CASE, Words
from hearthroll.operators.joins import prefilter_by_keys
from hearthroll.session import materialize

MIN_WORDS = 50
# The window is smaller than the seed length, so short seeds overlap and any run of 10 shared words contains one.
SEED_WORDS = 6
SEED_WINDOW = 5

_INT_LISTS_TYPE = pa.list_(pa.list_(pa.int32()))
# A chain is aligned against words ``low:high`` of an excerpt. Its source positions are relative to ``low``.
_CHAINS_TYPE = pa.list_(
    pa.struct({"low": pa.int32(), "high": pa.int32(), "matches": _INT_LISTS_TYPE})
)
_REQUEST_TYPE = pa.struct(
    {"doc_id": pa.int64(), "spans": _INT_LISTS_TYPE, "chains": _CHAINS_TYPE}
)
_REQUESTS_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "wanted_bytes": pa.int64(),
        "requests": pa.list_(_REQUEST_TYPE),
    }
)
_EXCERPTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "chains": _CHAINS_TYPE,
        "words": pa.binary(),
    }
)
_PASSAGE_TYPE = pa.struct(
    {
        "source_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_words": pa.int64(),
        "identity": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


def cut_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    min_identity: float = 0.8,
    exhaustive: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove passages from each ``text`` that also appear in a document with a smaller ``doc_id``.

    A passage needs at least ``min_words`` matching words, making up at least ``min_identity`` of its
    alignment. Whitespace and ASCII case are ignored. The first occurrence is kept, as are repeats
    within a single document.

    With ``exhaustive``, every n-gram of ``min_words`` words is a seed, so exact duplicates are removed even
    if fragments of them appeared earlier. Disabling it produces about a third as many seeds, but can miss a
    passage just over ``min_words`` long if earlier documents contain fragments that are each slightly too short.

    Returns ``doc_id``, the deduplicated ``text``, the ``carry`` columns, ``n_words`` (before removal),
    ``n_removed_words`` and ``passages``. Each passage has a ``source_id``, code point offsets ``start:end``
    into the original text, ``n_words`` and ``identity``. Passages from different sources may overlap.

    Text with no duplicate passages, including null or empty text, is unchanged. A full duplicate becomes
    empty. Texts are searched in full regardless of length. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the smallest text.
    """
    if min_words < 3 * SEED_WORDS or not 0.5 < min_identity < 1:
        raise ValueError(
            f"min_words must be at least {3 * SEED_WORDS}, and min_identity between 0.5 and 1"
        )
    documents = identified(documents, "text", *carry)
    seed_fn = partial(_compute_seeds, min_words, exhaustive)
    requests = materialize(
        find_shared_keys(
            documents,
            seed_fn,
            partial(_build_excerpt_requests, min_words),
            from_arrow_schema(_REQUESTS_SCHEMA),
        )
    )
    sources = documents.select(
        col("doc_id").alias("source_id"), sanitize_text().alias("text")
    )
    excerpts = requests.join(
        prefilter_by_keys(sources, requests, ["source_id"]), "source_id"
    )
    excerpts = excerpts.mapInArrow(
        _extract_excerpts, from_arrow_schema(_EXCERPTS_SCHEMA)
    )
    # A document has no more chains than seeds, so the collected list is at most linear in its text length.
    excerpts = excerpts.groupBy("doc_id").agg(
        expr("collect_list(struct(source_id, chains, words)) AS excerpts")
    )

    df = documents.withColumn("text", make_valid_utf8("text"))
    schema = StructType([*df.schema, *from_arrow_schema(_RESULT_SCHEMA)])
    return df.join(excerpts, "doc_id", "left").mapInArrow(
        partial(_remove_passages, min_words, min_identity), schema
    )


def drop_repeated_passages(documents: DataFrame, **options) -> DataFrame:
    """Apply ``cut_repeated_passages``, preserving the input columns and dropping documents that lose every word."""
    other_cols = struct("*").dropFields("text").alias("others")
    deduped_df = cut_repeated_passages(
        documents.select("doc_id", "text", other_cols), carry=["others"], **options
    )
    columns = (
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in documents.columns
    )
    return deduped_df.where("n_removed_words = 0 OR n_removed_words < n_words").select(
        *columns
    )


def _compute_seeds(
    min_words: int, exhaustive: bool, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word position and hash of each seed.

    Short seeds tolerate edits. Long seeds detect passages whose phrases each first appeared in other documents.
    Every exact passage contains a long seed of two thirds of ``min_words``. Each long seed also starts a
    full-length seed, whose first occurrence is guaranteed to be a source.
    """
    words = Words(texts, LOWER_CASE)
    long_len = 2 * min_words // 3
    seeds = []
    long_pos, long_hashes = words.winnowed(long_len, min_words - long_len + 1)
    full_pos = (
        np.flatnonzero(words.room >= min_words)
        if exhaustive
        else long_pos[words.room[long_pos] >= min_words]
    )
    seed_sets = (
        words.winnowed(SEED_WORDS, SEED_WINDOW),
        (long_pos, long_hashes),
        (full_pos, words.grams(full_pos, min_words)),
    )
    for starts, hashes in seed_sets:
        text_idx = words.text[starts]
        pos = starts - words.bounds[text_idx]
        # Repetitive text yields runs of identical seeds. Two per passage length, plus the last, cover such a run.
        keep = np.zeros(len(starts), bool)
        keep[find_run_offsets(text_idx, hashes, pos // (min_words // 2))[:-1]] = keep[
            find_run_offsets(text_idx, hashes)[1:] - 1
        ] = True
        seeds.append((text_idx[keep], pos[keep], hashes[keep]))
    text_idx, pos, hashes = map(np.concatenate, zip(*seeds))
    order = np.argsort(words.bounds[text_idx] + pos, kind="stable")
    return text_idx[order], pos[order], hashes[order]


def _matches(min_words: int, shared: SharedKeys) -> np.ndarray:
    """Merge overlapping seeds on each diagonal into runs of (document, source, start, source start, length).

    A run ends at the first word of its last seed, so that runs on either side of an edit never overlap.
    """
    seeds = np.array(
        [
            shared.repeated[name]
            for name in ("doc", "first_doc", "place", "first_place")
        ],
        np.int64,
    )
    seeds = seeds[:, seeds[0] != seeds[1]]
    seeds = seeds[:, np.lexsort((seeds[2], seeds[0]))]

    def find_runs(
        positions: np.ndarray, max_gap: int, *group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = find_run_offsets(
            *group_keys,
            sizes_to_offsets(np.diff(positions) > max_gap)[: len(positions)],
        )
        return offsets, positions[offsets[1:] - 1] - positions[offsets[:-1]] + 1

    # Seeds, across all sources, must span half a passage. This avoids aligning most common phrases.
    offsets, lengths = find_runs(seeds[2], min_words, seeds[0])
    seeds = seeds[
        :, np.repeat(2 * (lengths + SEED_WORDS - 1) >= min_words, np.diff(offsets))
    ]
    seeds = seeds[:, np.lexsort((seeds[2] - seeds[3], seeds[1], seeds[0]))]
    offsets, lengths = find_runs(
        seeds[2], SEED_WORDS, seeds[0], seeds[1], seeds[2] - seeds[3]
    )
    return np.vstack([seeds[:, offsets[:-1]], lengths]).T


def _build_excerpt_requests(min_words: int, shared: SharedKeys) -> pa.Table:
    """Chain the matches in one chunk and return the word spans to fetch, grouped by source."""
    matches = _matches(min_words, shared)
    pair_offsets = find_run_offsets(matches[:, 0], matches[:, 1]).tolist()
    by_source = {}
    for start, end in zip(pair_offsets, pair_offsets[1:]):
        pair_matches = matches[start:end].tolist()
        (doc_id, source_id), chains = pair_matches[0][:2], []
        for chain in find_chains(
            [Match(*match[2:]) for match in pair_matches], bonus=SEED_WORDS - 1
        ):
            low = max(0, chain[0].source_start - min_words)
            high = chain[-1].source_start + chain[-1].length + min_words
            chains.append(
                (
                    low,
                    high,
                    [
                        (pos, source_pos - low, length)
                        for pos, source_pos, length in chain
                    ],
                )
            )
        by_source.setdefault(source_id, []).append(
            (doc_id, *_merge_source_spans(chains))
        )
    sizes = [
        sum(4 * (high - low) for _, spans, _ in requests for low, high in spans)
        for requests in by_source.values()
    ]
    return pa.table(
        [list(by_source), sizes, list(by_source.values())], _REQUESTS_SCHEMA
    )


def _merge_source_spans(
    chains: list[tuple[int, int, list]],
) -> tuple[list[list[int]], list[tuple[int, int, list]]]:
    """Merge the chains' source ranges into disjoint spans and rebase each chain onto the concatenated spans."""
    spans: list[list[int]] = []
    for low, high in sorted(chain[:2] for chain in chains):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
    source_starts = [low for low, _ in spans]
    rebased_chains = []
    excerpt_starts = list(accumulate((high - low for low, high in spans), initial=0))
    for low, high, matches in chains:
        span_idx = bisect_right(source_starts, low) - 1
        shift = source_starts[span_idx] - excerpt_starts[span_idx]
        rebased_chains.append((low - shift, high - shift, matches))
    return spans, rebased_chains


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, more="wanted_bytes"):
        words, rows = Words(batch["text"], LOWER_CASE), []
        hashes = words.hashes.astype(np.uint32)
        for text_idx, (source_id, requests) in enumerate(
            zip(batch["source_id"].tolist(), batch["requests"].tolist())
        ):
            source_hashes = hashes[words.of(text_idx)]
            for request in requests:
                excerpt = b"".join(
                    source_hashes[low:high].tobytes() for low, high in request["spans"]
                )
                rows.append((request["doc_id"], source_id, request["chains"], excerpt))
        yield pa.record_batch(list(zip(*rows)), _EXCERPTS_SCHEMA)


def _remove_passages(
    min_words: int, min_identity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = Words(batch["text"], LOWER_CASE)
        num_removed = np.zeros(len(batch), np.int64)
        passage_records = [[]] * len(batch)
        texts = []
        for text_idx, excerpts in enumerate(batch["excerpts"].tolist()):
            if not excerpts:
                continue
            doc_hashes = words.hashes[words.of(text_idx)].astype(np.uint32).tolist()
            remove_mask, passages = _find_passages(
                doc_hashes, excerpts, min_words, min_identity
            )
            if passages:
                spans = words.characters(
                    text_idx, [passage[:2] for passage, _ in passages]
                )
                passage_records[text_idx] = [
                    (
                        source_id,
                        *span,
                        passage.end - passage.start,
                        passage.matched / (passage.matched + passage.edits),
                    )
                    for (passage, source_id), span in zip(passages, spans)
                ]
                num_removed[text_idx] = remove_mask.sum()
                texts.append(_remove_words(words, text_idx, remove_mask))
        deduped = pc.replace_with_mask(
            batch["text"],
            pa.array(num_removed > 0),
            pa.array(texts, batch["text"].type),
        )
        columns = {name: batch[name] for name in batch.column_names[:-1]} | {
            "text": deduped
        }
        results = pa.record_batch(
            [words.counts, num_removed, passage_records], _RESULT_SCHEMA
        )
        yield pa.record_batch(
            columns | dict(zip(results.column_names, results.columns))
        )


def _find_passages(
    words: list[int], excerpts: list[dict], min_words: int, min_identity: float
) -> tuple[np.ndarray, list[tuple[Passage, int]]]:
    """Return a mask of words to remove and the (passage, source id) pairs that contributed to it.

    The longest chains are tried first. An alignment skips matches that start inside it, so a second pass
    picks up their exact runs.
    """
    remove_mask = np.zeros(len(words), bool)
    passages = []
    candidates = [
        (
            excerpt["source_id"],
            chain["matches"],
            memoryview(excerpt["words"]).cast("I")[chain["low"] : chain["high"]],
        )
        for excerpt in excerpts
        for chain in excerpt["chains"]
    ]
    candidates.sort(
        key=lambda candidate: (
            candidate[1][0][0] - _chain_end(candidate[1]),
            *candidate[:2],
        )
    )
    for search, (source_id, chain, source) in product(
        (partial(align, min_identity=min_identity), exact_runs), candidates
    ):
        if remove_mask[
            max(0, chain[0][0] - min_words) : _chain_end(chain) + min_words
        ].all():
            continue
        for passage in search(words, source.tolist(), chain):
            if (
                passage.matched >= min_words
                and not remove_mask[passage.start : passage.end].all()
            ):
                remove_mask[passage.start : passage.end] = True
                passages.append((passage, source_id))
    return remove_mask, sorted(passages)


def _chain_end(chain: list[Match]) -> int:
    start, _, length = chain[-1]
    return start + length


def _remove_words(words: Words, text: int, remove_mask: np.ndarray) -> str:
    """Remove runs of masked words, keeping one separator per interior run and preferring one with a line break."""
    raw = words.raw[words.offsets[text] : words.offsets[text + 1]].tobytes()
    base = words.offsets[text]
    starts = np.append(words.starts[words.of(text)] - base, len(raw))
    ends = np.insert(words.ends[words.of(text)] - base, 0, 0)
    parts, pos = [], 0
    for start, end in np.flatnonzero(
        np.diff(remove_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        before = raw[ends[start] : starts[start]]
        after = raw[ends[end] : starts[end]]
        separator = (
            b""
            if start == 0 or end == len(remove_mask)
            else after if b"\n" in after else before
        )
        parts += [raw[pos : ends[start]], separator]
        pos = starts[end]
    return b"".join([*parts, raw[pos:]]).decode()
