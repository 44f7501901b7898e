"""Self-join the hashed n-grams of all documents without materializing pairs of occurrences.

For each document, finds the keys that occur more than once in the corpus, with their count and first
occurrence. The corpus is read in chunks of a few megabytes. A chunk sends one request per distinct key to
the bucket that owns the key, then joins the response back to all its occurrences. A hot key shared by a third
of all documents thus costs its bucket one record per chunk, and no task ever holds all those documents.

The records exchanged between a chunk and a bucket are packed into one binary value, laid out so that shuffle
compression removes their common bytes. A very large corpus has too many buckets for this, and too many chunks
for the bucket of a hot key. Requests then go through relays, each of which aggregates the requests from a
subset of chunks to a subset of buckets and forwards one request per key. The results are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthroll.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from hearthroll.llm.frames import (
    rebatch_by_bytes,
    repartition_if_small,
    estimate_source_bytes,
    sanitize_text,
)
from hearthroll.llm.words import mix64

CHUNK_BYTES = 4 << 20
# Bytes of stored input per bucket.
BUCKET_BYTES = 1 << 20
MAX_DIRECT_BUCKETS = 1 << 17
# Keys are hashes truncated to this width. Collisions are possible, so a shared key is only a candidate match.
KEY_BITS = 48

_PACKET_SCHEMA = "bucket long, asker long, kind long, records binary"
_KEY_FIELDS = [("key", "u8"), ("doc", "i8"), ("place", "u4"), ("count", "u4")]
_RELAYED_FIELDS = [*_KEY_FIELDS, ("chunk", "i8")]
_FIRST_OCCURRENCE_FIELDS = [("first_doc", "i8"), ("first_place", "u4")]


class _PacketKinds(NamedTuple):
    """Packet kinds for one requester type. ``repeats`` pass through undecoded until merged with the responses."""

    questions: int
    repeats: int
    answers: int


_OF_CHUNKS = _PacketKinds(0, 1, 2)
_OF_RELAYS = _PacketKinds(3, 4, 5)
_DOCUMENTS = 6
_RECORD_DTYPES = [
    np.dtype(fields)
    for fields in (
        _KEY_FIELDS,
        _KEY_FIELDS,
        _KEY_FIELDS + _FIRST_OCCURRENCE_FIELDS,
        _RELAYED_FIELDS,
        _RELAYED_FIELDS,
        _RELAYED_FIELDS + _FIRST_OCCURRENCE_FIELDS,
        _KEY_FIELDS,
    )
]

# Returns the text index, position and 64-bit hash of every key in a batch of texts, ordered by text and position.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


class SharedKeys(NamedTuple):
    """The results for one chunk, as two structured arrays.

    ``documents`` has each ``doc`` in order, with the ``count`` of its keys and the sum of their full hashes
    as ``key``. ``repeated`` is unordered and has the ``key``, ``doc`` and ``place`` of every occurrence of a
    repeated key, with its corpus-wide ``count``, ``first_doc`` and ``first_place``.
    """

    documents: np.ndarray
    repeated: np.ndarray


def find_shared_keys(
    documents: DataFrame,
    keys_of: KeyExtractor,
    process_chunk: Callable[[SharedKeys], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``process_chunk`` to each chunk's shared keys. ``documents`` needs ``text`` and a unique ``doc_id``."""
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(
        4 * num_partitions, math.ceil(estimate_source_bytes(documents) / BUCKET_BYTES)
    )
    relay_group_size = math.isqrt(buckets) if buckets > MAX_DIRECT_BUCKETS else 1
    # Sort so that a retried task splits its partition into the same chunks.
    sorted_df = repartition_if_small(
        documents.select("doc_id", sanitize_text().alias("text"))
    ).sortWithinPartitions("doc_id")
    packets = sorted_df.mapInArrow(
        partial(_emit_chunk_requests, keys_of, CHUNK_BYTES, buckets, relay_group_size),
        _PACKET_SCHEMA,
    )
    if relay_group_size > 1:
        packets = packets.groupBy("bucket").applyInArrow(
            lambda group: _relay_requests(group, buckets), _PACKET_SCHEMA
        )
        packets = packets.groupBy("bucket").applyInArrow(
            lambda group: _resolve_requests(group, _OF_RELAYS), _PACKET_SCHEMA
        )
        packets = packets.groupBy("asker").applyInArrow(
            _relay_responses, _PACKET_SCHEMA
        )
    else:
        packets = packets.groupBy("bucket").applyInArrow(
            lambda group: _resolve_requests(group, _OF_CHUNKS), _PACKET_SCHEMA
        )

    def finalize_chunk(group: pa.Table) -> pa.Table:
        return process_chunk(
            SharedKeys(
                _decode_packets(group, _DOCUMENTS)[0],
                _merge_responses(group, _OF_CHUNKS),
            )
        )

    return packets.groupBy("asker").applyInArrow(finalize_chunk, schema)


def _emit_chunk_requests(
    keys_of: KeyExtractor,
    chunk_bytes: int,
    buckets: int,
    relayed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's document and request packets. A chunk is identified by its first ``doc_id``."""
    for chunk in rebatch_by_bytes(batches, chunk_bytes):
        documents = []
        occurrences = []
        requester_id = chunk["doc_id"][0].as_py()
        for batch in rebatch_by_bytes([chunk]):
            doc_ids = batch["doc_id"].to_numpy()
            text_indices, positions, hashes = keys_of(batch["text"])
            offsets = np.searchsorted(text_indices, np.arange(len(doc_ids) + 1))
            documents.append(
                _records(
                    _DOCUMENTS,
                    segment_sums(hashes, offsets),
                    doc_ids,
                    0,
                    np.diff(offsets),
                )
            )
            occurrences.append(
                _records(
                    _OF_CHUNKS.questions,
                    hashes >> (64 - KEY_BITS),
                    doc_ids[text_indices],
                    positions,
                    1,
                )
            )
        occurrences = np.concatenate(occurrences)
        yield _encode_packets(
            _DOCUMENTS,
            np.concatenate(documents),
            _hash_requester(requester_id) % buckets,
            requester_id,
        )
        order = np.argsort(occurrences["key"], kind="stable")
        yield from _build_request_packets(
            _OF_CHUNKS, occurrences, order, requester_id, buckets, relayed
        )


def _hash_requester(asker: int) -> int:
    return int(mix64(np.array([asker]))[0])


def _build_request_packets(
    kinds: _PacketKinds,
    records: np.ndarray,
    order: np.ndarray,
    asker: int,
    buckets: int,
    relayed: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Build a request from each key's first record in ``order``. Each group of ``relayed`` buckets has that many relays."""
    offsets = find_run_offsets(records["key"][order])
    yield _encode_packets(
        kinds.repeats,
        records.take(np.delete(order, offsets[:-1])),
        _hash_requester(asker) % buckets,
        asker,
    )
    requests = records.take(order[offsets[:-1]])
    requests["count"] = _sum_counts(records, order, offsets)
    bucket = (requests["key"] >> (KEY_BITS - 32)) * buckets >> 32
    yield _encode_packets(
        kinds.questions,
        requests,
        bucket // relayed * relayed + _hash_requester(asker) % relayed,
        asker,
    )


def _sum_counts(
    records: np.ndarray, order: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return segment_sums(records["count"][order].astype(np.int64), offsets).clip(
        max=np.iinfo(np.uint32).max
    )


def _relay_requests(packets: pa.Table, buckets: int) -> pa.Table:
    requests, chunk_ids = _decode_packets(packets, _OF_CHUNKS.questions)
    requests = _records(
        _OF_RELAYS.questions,
        *(requests[name] for name in requests.dtype.names),
        chunk_ids,
    )
    order = np.lexsort((requests["doc"], requests["key"]))
    relay_packets = _build_request_packets(
        _OF_RELAYS, requests, order, packets["bucket"][0].as_py(), buckets
    )
    return _replace_packets(packets, [_OF_CHUNKS.questions], *relay_packets)


def _resolve_requests(packets: pa.Table, kinds: _PacketKinds) -> pa.Table:
    requests, requester_ids = _decode_packets(packets, kinds.questions)
    order = np.argsort(requests["key"])
    offsets = find_run_offsets(requests["key"][order])
    counts = _sum_counts(requests, order, offsets)
    order = order[np.repeat(counts > 1, np.diff(offsets))]
    requests_per_key = np.diff(offsets)[counts > 1]
    counts = counts[counts > 1]
    order = order[np.lexsort((requests["doc"][order], requests["key"][order]))]

    inverse_order = np.argsort(order)
    request_indices = order[inverse_order]
    key_indices = np.repeat(np.arange(len(requests_per_key)), requests_per_key)[
        inverse_order
    ]
    first_indices = order[sizes_to_offsets(requests_per_key)[key_indices]]
    request_fields = (requests[name][request_indices] for name in requests.dtype.names)
    responses = _records(
        kinds.answers,
        *request_fields,
        requests["doc"][first_indices],
        requests["place"][first_indices],
    )
    responses["count"] = counts[key_indices]
    return _replace_packets(
        packets,
        [kinds.questions],
        _encode_packets(kinds.answers, responses, 0, requester_ids[request_indices]),
    )


def _merge_responses(packets: pa.Table, kinds: _PacketKinds) -> np.ndarray:
    """Return a requester's responses, plus its duplicate occurrences joined to those responses by key."""
    duplicates, responses = (
        _decode_packets(packets, kind)[0] for kind in (kinds.repeats, kinds.answers)
    )
    order = np.argsort(responses["key"])
    joined = responses.take(
        order[np.searchsorted(responses["key"][order], duplicates["key"])]
    )
    for name in set(duplicates.dtype.names) - {"count"}:
        joined[name] = duplicates[name]
    return np.concatenate([responses, joined])


def _relay_responses(packets: pa.Table) -> pa.Table:
    responses = _merge_responses(packets, _OF_RELAYS)
    responses = responses.take(np.argsort(responses["chunk"], kind="stable"))
    chunk_responses = _records(
        _OF_CHUNKS.answers,
        *(responses[name] for name in _RECORD_DTYPES[_OF_CHUNKS.answers].names),
    )
    return _replace_packets(
        packets,
        _OF_RELAYS,
        _encode_packets(_OF_CHUNKS.answers, chunk_responses, 0, responses["chunk"]),
    )


def _replace_packets(
    packets: pa.Table, kinds: Sequence[int], *replacements: pa.RecordBatch
) -> pa.Table:
    other_packets = packets.filter(~np.isin(packets["kind"].to_numpy(), kinds))
    return pa.concat_tables(
        [other_packets, pa.Table.from_batches(replacements).cast(packets.schema)]
    )


def _records(kind: int, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), _RECORD_DTYPES[kind])
    for name, values in zip(records.dtype.names, fields, strict=True):
        records[name] = values
    return records


def _byte_plane_indices(sizes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield each byte plane's buffer indices. A packet stores its records' first bytes, then their second, and so on."""
    indices = concat_ranges(sizes_to_offsets(sizes)[:-1] * width, sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(width):
        yield indices
        indices += strides


def _encode_packets(
    kind: int, records: np.ndarray, bucket: np.ndarray | int, asker: np.ndarray | int
) -> pa.RecordBatch:
    """Encode each run of records with the same bucket and requester as one packet row."""
    bucket, asker = (
        np.broadcast_to(routing_key, len(records)) for routing_key in (bucket, asker)
    )
    offsets = find_run_offsets(bucket, asker)
    width = records.itemsize
    data = np.empty(records.nbytes, np.uint8)
    for plane, indices in enumerate(_byte_plane_indices(np.diff(offsets), width)):
        data[indices] = records.view(np.uint8)[plane::width]
    buffers = [None, pa.py_buffer(offsets * width), pa.py_buffer(data)]
    return pa.record_batch(
        {
            "bucket": bucket[offsets[:-1]].astype(np.int64),
            "asker": asker[offsets[:-1]],
            "kind": np.full(len(offsets) - 1, kind),
            "records": pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            ).cast(pa.binary()),
        }
    )


def _decode_packets(packets: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the packets of one kind, returning their records and each record's requester id."""
    packets = packets.filter(pc.equal(packets["kind"], kind))
    width = _RECORD_DTYPES[kind].itemsize
    sizes = pc.binary_length(packets["records"]).to_numpy().astype(np.int64) // width
    data = np.frombuffer(
        packets["records"].combine_chunks().buffers()[2] or b"", np.uint8
    )
    records = np.empty(sizes.sum(), _RECORD_DTYPES[kind])
    for plane, indices in enumerate(_byte_plane_indices(sizes, width)):
        records.view(np.uint8)[plane::width] = data[indices]
    return records, np.repeat(packets["asker"].to_numpy(), sizes)
