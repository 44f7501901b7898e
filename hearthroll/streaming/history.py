"""Compare a micro-batch with the rows stored by earlier batches.

A stream that already persists every revision can deduplicate without a state store. It reads back only the
batch's range of a column that increases over time, so Parquet min/max statistics prune most of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthroll.operators.clustering import cluster_by_range
from hearthroll.sinks.tables import StoredTable


def ordered_table(spark: SparkSession, location: str, column: str) -> StoredTable:
    """Return a table whose compacted segments are range-clustered by ``column``."""
    return StoredTable(spark, location, lambda df: cluster_by_range(df, [column]))


def read_overlapping_range(
    table: StoredTable, batch_df: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Return the stored rows whose integer ``column`` is within ``margin`` of the batch's range."""
    lower_bound, upper_bound = batch_df.agg(
        F.min(column) - margin, F.max(column) + margin
    ).first()
    return table.read().filter(col(column).between(lower_bound, upper_bound))


def deduplicate_against_table(
    batch_df: DataFrame, table: StoredTable, key: Sequence[str], column: str
) -> DataFrame:
    """Return one row for each batch key not already in the table. Rows sharing a key must be exact duplicates."""
    deduped_df = batch_df.dropDuplicates(list(key))
    return (
        deduped_df.join(
            read_overlapping_range(table, batch_df, column), list(key), "left_anti"
        )
        if table.exists()
        else deduped_df
    )
