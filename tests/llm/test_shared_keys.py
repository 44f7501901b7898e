"""Tests for the shared-key shuffle against plain Python counts, and for per-task batch size limits."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hearthroll.llm import frames, shared_keys
from hearthroll.llm.shared_keys import find_shared_keys
from hearthroll.llm.words import Words
from tests.compare import sorted_tuples
from tests.llm.corpus import documents, random_words


@pytest.mark.parametrize(
    ("partitions", "by_relays"), [(1, False), (5, False), (3, True)]
)
def test_reports_count_and_first_occurrence_of_each_repeated_word(
    spark, small_chunks, monkeypatch, partitions, by_relays
):
    if by_relays:
        monkeypatch.setattr(shared_keys, "MAX_DIRECT_BUCKETS", 0)
    texts = [["hot", *random_words(i, i % 40, vocabulary=2_000)] for i in range(300)]
    fields = ("doc", "place", "count", "first_doc", "first_place")

    def extract_word_keys(batch: pa.Array):
        words = Words(batch)
        return (
            words.text,
            np.arange(len(words.text)) - words.bounds[words.text],
            words.hashes,
        )

    def to_arrow_table(shared) -> pa.Table:
        return pa.table(
            {name: shared.repeated[name].astype(np.int64) for name in fields}
        )

    # Document IDs are in descending order and span nearly the whole bigint range.
    occurrences_by_word = defaultdict(list)
    step = 2**55
    for i, words in enumerate(texts):
        for pos, word in enumerate(words):
            occurrences_by_word[word].append(((150 - i) * step, pos))
    expected = sorted(
        (*location, len(locations), *min(locations))
        for locations in occurrences_by_word.values()
        if len(locations) > 1
        for location in locations
    )
    docs_df = (
        documents(spark, texts)
        .selectExpr(f"(150 - doc_id) * {step} AS doc_id", "text")
        .repartition(partitions)
    )
    assert (
        sorted_tuples(
            find_shared_keys(
                docs_df,
                extract_word_keys,
                to_arrow_table,
                ", ".join(f"{name} long" for name in fields),
            )
        )
        == expected
    )


def test_rebatch_by_bytes_splits_batches_and_preserves_rows():
    batch = pa.record_batch({"text": [None, "x" * 5_000, *["y" * 100] * 50, ""]})
    slices = list(frames.rebatch_by_bytes([batch, batch[:0]], limit=1_000))
    assert pa.concat_batches(slices) == batch
    assert max(len(batch_slice) for batch_slice in slices) <= 7


def test_lowers_arrow_batch_size_unless_set_by_user(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(frames.BATCH_SETTING, "9m")
    for session in (default_session, custom_session):
        frames.configure_arrow_batch_size(session)
    assert [
        session.conf.get(frames.BATCH_SETTING)
        for session in (default_session, custom_session)
    ] == [str(frames.BATCH_BYTES), "9m"]
