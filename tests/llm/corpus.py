"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "found",
    "statistics",
    "score",
    "size",
    "group",
    "prefix",
    "root",
    "passages",
    "document",
    "others",
    "copy",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c d",
    "\n\nx\n\n",
    "12 34 !!",
    "ñandú Ärger 日本語 🙂\x00z",
    "x" * 70_000,
]


def random_words(seed: int, num_words: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, edited = random.Random(seed), list(words)
    for i in range(num_edits):
        position = rng.randrange(len(edited))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + num_deleted] = [f"e{seed}x{i}"] * num_inserted
    return edited


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with ids starting at 0."""
    joined = [
        text if text is None or isinstance(text, str) else " ".join(text)
        for text in texts
    ]
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 3}", text and len(text) or None)
        for doc_id, text in enumerate(joined)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of edge-case documents.

    It contains ``EDGE_CASE_TEXTS`` (ids from 0), a long text (id 20), an exact duplicate row (id 21),
    two different texts with the same id (22), and two rows with a null id.
    """
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, " ".join(random_words(20, 200_000)), "xx", "s0", 1),
        *[(21, "the same row", "xx", "s1", 12)] * 2,
    ]
    rows += [(22, "second of two", "xx", "s1", 13), (22, "first", None, "s1", 5)]
    rows += [(None, "no id here", "xx", "s0", 10), (None,) * 5]
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def write_inputs(spark, folder: Path, docs, labels=(), items=()) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)
