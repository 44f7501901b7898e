"""Census lookup tables for streaming joins, bucketed once so that micro-batches never shuffle them."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthroll import storage
from hearthroll.layout import Level, schema_of
from hearthroll.operators.joins import to_keyed_struct
from hearthroll.sinks import catalog
from hearthroll.sources.census import Census

_READY_MARKER = "_BUCKETS"


class UnitLookup:
    """A lookup table of selected columns from a level, deduplicated and bucketed by key.

    A stream's first run writes the table under ``location`` and later runs reuse it, so they see a
    snapshot of the census from when the stream first started.
    """

    def __init__(
        self, census: Census, level: Level, columns: Sequence[str], location: str
    ):
        self._level = level
        self._columns = columns
        spark = census.spark
        attempts = storage.list_subfolders(spark, location)
        ready_markers = attempts and storage.list_file_sizes(
            spark, f"{location}/{attempts[-1]}", f"{_READY_MARKER}-*"
        )
        folder = (
            f"{location}/{attempts[-1]}"
            if ready_markers
            else f"{location}/{len(attempts):04d}"
        )
        num_buckets = int(
            min(ready_markers).partition("-")[2]
            if ready_markers
            else spark.conf.get("spark.sql.shuffle.partitions")
        )

        # Spark stores bucketing metadata only in the catalog, which may not persist across sessions.
        digest = hashlib.sha256(
            storage.qualify_path(spark, folder).encode()
        ).hexdigest()[:24]
        table_name = catalog.qualified_name(
            catalog.OWN_DATASET, f"{level.table}_{digest}_{num_buckets}"
        )
        key_sql = ", ".join(level.key)
        catalog.create_dataset(spark, catalog.OWN_DATASET, location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_of([*level.key, *columns])}) USING parquet "
            f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS LOCATION {catalog.location(spark, folder)}"
        )
        if not ready_markers:
            census.units(level, *columns).repartition(
                num_buckets, *level.key
            ).write.insertInto(table_name)
            storage.touch(spark, f"{folder}/{_READY_MARKER}-{num_buckets}")
        self.units = spark.table(table_name)

    def records(self, batch_df: DataFrame) -> DataFrame:
        """Return the units a batch references, with their columns in a struct. Only batch keys are shuffled or broadcast."""
        join_key = list(self._level.key)
        matched_df = self.units.join(
            batch_df.select(*join_key).distinct(), join_key, "left_semi"
        )
        return to_keyed_struct(matched_df, join_key, self._level.record, self._columns)
