"""File sinks that overwrite their output on each run. DataFrame writers read the output back and return it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthroll import storage
from hearthroll.layout import Level
from hearthroll.sources.census import Census
from hearthroll.sources.unique_keys import mark_unique


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_units(units: DataFrame, level: Level, folder: str) -> DataFrame:
    """Write a level's already deduplicated rows as a table in an input folder and mark its keys as unique."""
    path = f"{folder}/{level.table}.parquet"
    written_df = write_parquet(units, path)
    mark_unique(units.sparkSession, path)
    return written_df


def write_dictionaries(census: Census, folder: str) -> None:
    """Copy the available census dictionaries to ``folder`` so that tables written there can be decoded."""
    for name in census.dictionaries():
        write_parquet(census.table(name), f"{folder}/{name}.parquet")


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 JSON Lines with explicit nulls, so that every line has every field."""
    rows.write.mode("overwrite").json(path, encoding="UTF-8", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def write_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    partition_values: Sequence[str],
    **options: str,
) -> DataFrame:
    """Write rows to ``<path>/<column>=<value>`` partitions in one pass, passing ``options`` to the Parquet writer.

    Any of ``partition_values`` without rows gets an empty partition, so readers find neither stale rows nor a missing folder.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    ).partitionBy(column).parquet(path)
    written_partitions = storage.list_subfolders(spark, path)
    for value in partition_values:
        if f"{column}={value}" not in written_partitions:
            spark.createDataFrame([], rows.drop(column).schema).limit(0).write.parquet(
                f"{path}/{column}={value}"
            )
    return spark.read.schema(rows.schema).parquet(path)
