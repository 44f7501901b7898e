"""Helpers for reading feeds as streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthroll.sinks.tables import StoredTable
from hearthroll.sources.census import DWELLING_REVISIONS, PERSON_REVISIONS, SCHEMAS

MICROS_PER_SECOND = 1_000_000
# The two revision feeds, keyed by the source label used in the output.
FEEDS = {"personas": PERSON_REVISIONS, "viviendas": DWELLING_REVISIONS}
# Revision ids are only unique within a feed.
REVISION_KEY = ("fuente", "id_revision")


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled jobs. If ``every``
    is set to an interval such as "1 minute", it polls for files until stopped. Each micro-batch is limited
    to ``files_per_batch`` files if set, and otherwise to ``bytes_per_batch`` bytes.
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 4 << 30


def read_feed(
    spark: SparkSession, folder: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream with the feed's declared schema."""
    if trigger_config.files_per_batch:
        rate_limit = {"maxFilesPerTrigger": trigger_config.files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": trigger_config.bytes_per_batch}
    # By default Spark ignores files over a week older than the newest one, which could drop late deliveries.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", **rate_limit
    )
    # A glob pattern lets the path be either a single file or a directory.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def read_both_feeds(
    spark: SparkSession, folder: str, trigger_config: Pace, *columns: str
) -> DataFrame:
    """Union both feeds, selecting ``REVISION_KEY`` followed by ``columns``. The result may contain duplicates."""
    persons, dwellings = (
        read_feed(spark, folder, name, trigger_config).select(
            lit(source).alias("fuente"), "id_revision", *columns
        )
        for source, name in FEEDS.items()
    )
    return persons.unionByName(dwellings)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    trigger_config: Pace,
) -> None:
    """Run the stream, passing each micro-batch and its 1-based id to ``write_batch``, which writes ``table``.

    The checkpoint is stored in the table's directory. On restart the last batch is replayed with the same
    rows and id, so ``write_batch`` must write to tables that are idempotent by batch id. If no file has
    ever arrived, it is called with an empty batch 0 to create the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Materialize the cached batch so that the optimiser has size statistics.
            batch_df.count()
            write_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.location}/avance"
    )
    query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        write_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0), 0
        )
