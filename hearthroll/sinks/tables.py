"""Parquet tables with atomic, incremental batch writes.

Each write creates a new numbered folder (a segment), which is committed once Spark writes its ``_SUCCESS``
marker. Segments are never modified or deleted, so a job can read a table while it writes the next version.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, greatest, struct

from hearthroll import storage
from hearthroll.operators import bounds
from hearthroll.operators.picks import latest_row_per_key

# Number of same-tier segments that are compacted into one segment of the next tier.
FAN_IN = 8
_FOLDER_NAME_PATTERN = re.compile(
    r"(\d{10})-(full|added|tier(\d+)-from(\d+))(?:-batch-(\d+))?", re.ASCII
)


class _Segment(NamedTuple):
    """A folder covering writes ``first`` through ``number``. A full snapshot supersedes all earlier writes."""

    name: str
    number: int
    first: int
    tier: int
    batch: int | None

    @classmethod
    def parse(cls, name: str) -> _Segment:
        number, kind, tier, first, batch_id = _FOLDER_NAME_PATTERN.fullmatch(
            name
        ).groups()
        first = -1 if kind == "full" else int(first or number)
        return cls(name, int(number), first, int(tier or 0), batch_id and int(batch_id))


class StoredTable:
    """A table made up of its latest full snapshot plus the rows appended since.

    Appended segments use tiered compaction, so both the number of live segments and the number of times a
    row is rewritten grow logarithmically with the batch count. ``merge`` sorts or reduces the rows of the
    segments being compacted.

    A write may include a streaming ``batch_id``. Batch IDs increase monotonically, so a write is skipped if
    its ID or a later one is already committed. This gives exactly-once semantics when a batch is replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._merge = merge or (lambda df: df.hint("rebalance"))
        self._schema = None
        # Cache of live segments. After its first write this instance is the sole writer, so it can skip listing.
        self._written: list[_Segment] = []

    def exists(self) -> bool:
        return bool(self._live())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self.has_batch(batch_id):
            self._write(df, "full", batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if self.has_batch(batch_id):
            return
        while full_tier := self._full_tier():
            compacted_df = self._merge(self.read_folders(self._paths(full_tier)))
            self._write(
                compacted_df,
                f"tier{full_tier[0].tier + 1}-from{full_tier[0].first}",
                None,
            )
        self._write(df, "added", batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        folders = self.live_folders()
        if not folders:
            raise FileNotFoundError(f"{self.location} holds no finished write")
        return self.read_folders(folders)

    def read_last(self) -> DataFrame:
        """Return the rows of the latest batch. Its segment cannot be compacted until the next append."""
        return self.read_folders(self.live_folders()[-1:])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*folders)

    def has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and any(
            segment.batch is not None and segment.batch >= batch_id
            for segment in self._live()
        )

    def live_folders(self) -> list[str]:
        """Return the folders that make up the table, oldest first. All others may be cleaned up."""
        return self._paths(self._live())

    def _paths(self, segments: Sequence[_Segment]) -> list[str]:
        return [f"{self.location}/{segment.name}" for segment in segments]

    def _full_tier(self) -> list[_Segment]:
        candidates = [segment for segment in self._live() if segment.first >= 0][
            -FAN_IN:
        ]
        return (
            candidates
            if len(candidates) == FAN_IN and candidates[0].tier == candidates[-1].tier
            else []
        )

    def _write(self, df: DataFrame, kind: str, batch_id: int | None) -> None:
        live_segments = self._live()
        number = (
            max(
                (segment.number for segment in self._written or self._listed()),
                default=-1,
            )
            + 1
        )
        batch_id = (
            live_segments[-1].batch if batch_id is None and live_segments else batch_id
        )
        new_segment = _Segment.parse(
            f"{number:010d}-{kind}" + ("" if batch_id is None else f"-batch-{batch_id}")
        )
        # Invalidate the cache: a failed write leaves an orphaned folder that only a fresh listing will find.
        self._written = []
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(*self._paths([new_segment]))
        self._written = [
            *(
                segment
                for segment in live_segments
                if segment.number < new_segment.first
            ),
            new_segment,
        ]
        self._schema = df.schema

    def _listed(self) -> list[_Segment]:
        return [
            _Segment.parse(name)
            for name in storage.list_subfolders(self.spark, self.location)
            if _FOLDER_NAME_PATTERN.fullmatch(name)
        ]

    def _live(self) -> list[_Segment]:
        if self._written:
            return self._written
        live_segments: list[_Segment] = []
        for segment in reversed(self._listed()):
            is_superseded = live_segments and (
                live_segments[0].first < 0 or segment.number >= live_segments[0].first
            )
            if not is_superseded and storage.exists(
                self.spark, f"{self.location}/{segment.name}/_SUCCESS"
            ):
                live_segments.insert(0, segment)
        return live_segments


class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest ``stamp`` for each key.

    An upsert writes only the changes, which are merged with the base snapshot at read time. Write cost scales
    with the feed rather than the table, and changes may be duplicated or out of order. Once they exceed both
    the broadcast limit and ``fold_share`` of the base row count, they are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        stamp: Sequence[str],
        fold_share: float = 0.1,
    ):
        self.key = list(key)
        self.stamp = list(stamp)
        self.fold_share = fold_share
        self.store = StoredTable(spark, location, self._latest)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows by key. ``changes_df`` must have the table's columns and one row per key."""
        if not self.store.exists():
            self.store.replace(changes_df, batch_id)
            return
        self.store.append(changes_df, batch_id)
        if base_and_pending := self._stored_and_pending():
            base_df, pending_df = base_and_pending
            if (
                not bounds.fits_broadcast(pending_df)
                and pending_df.count() > self.fold_share * base_df.count()
            ):
                self.store.replace(self.read())

    def read(self) -> DataFrame:
        """Return the latest row per key. Base rows are shuffled once, or not at all if the changes can be broadcast."""
        base_and_pending = self._stored_and_pending()
        if not base_and_pending:
            return self.store.read()
        base_df, pending_df = base_and_pending
        record = struct(*self.stamp, *base_df.drop(*self.key, *self.stamp).columns)
        old_df = base_df.select(*self.key, record.alias("_old"))
        new_df = self._latest(pending_df).select(*self.key, record.alias("_new"))
        if bounds.fits_broadcast(pending_df):
            matched_keys_df = base_df.select(*self.key).join(
                broadcast(pending_df.select(*self.key)), self.key, "left_semi"
            )
            inserts_df = new_df.join(broadcast(matched_keys_df), self.key, "left_anti")
            joined_df = old_df.join(broadcast(new_df), self.key, "left").unionByName(
                inserts_df, allowMissingColumns=True
            )
        else:
            joined_df = old_df.join(new_df, self.key, "full")
        latest_df = joined_df.withColumn("_latest", greatest("_old", "_new"))
        return latest_df.select(
            *(
                name if name in self.key else f"_latest.{name}"
                for name in base_df.columns
            )
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_row_per_key(df, self.key, self.stamp)

    def _stored_and_pending(self) -> tuple[DataFrame, DataFrame] | None:
        folders = self.store.live_folders()
        if len(folders) <= 1:
            return None
        return self.store.read_folders(folders[:1]), self.store.read_folders(
            folders[1:]
        )
