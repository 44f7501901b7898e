"""Deduplicate the census tables once for all downstream jobs.

Any job that counts distinct units or joins to a parent first deduplicates a level by key. That requires
a full-table shuffle, which jobs skip when they read the tables written here.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from hearthroll.functions.keys import is_key_complete
from hearthroll.layout import LEVELS, Level
from hearthroll.operators.clustering import num_range_partitions
from hearthroll.operators.groups import union_all
from hearthroll.operators.picks import min_row_per_key
from hearthroll.operators.skew import find_hot_keys
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.files import write_dictionaries, write_units
from hearthroll.sources.census import Census
from hearthroll.storage import require_distinct_paths


def census_deduplication(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all three levels with only the minimum row per key and return the counts of removed rows per table.

    Rows are stored in key order, so a single task reads a household's members and can aggregate them before
    any shuffle. The dictionaries are also copied, so the output can be used as an input folder.
    """
    census, output = Census(spark, folder, verify=True), output_folder(spark, output)
    require_distinct_paths(spark, folder, output)
    write_dictionaries(census, output)
    return union_all(
        run_concurrently(
            spark, *(partial(_deduplicate, census, level, output) for level in LEVELS)
        )
    )


def _deduplicate_and_sort(census: Census, level: Level) -> DataFrame:
    """Return the minimum row per key, range-partitioned and sorted by key.

    Rows are split into range partitions of bounded size before any sort, then deduplicated within each partition.
    Only hot keys, which would overflow their partition, are deduplicated before that single shuffle.
    """
    df = census.identified(level)
    num_partitions = num_range_partitions(census.spark, census.rows(level).count())
    if hot_keys := find_hot_keys(df, level.key):
        df = df.filter(~hot_keys.is_hot()).unionByName(
            min_row_per_key(df.filter(hot_keys.is_hot()), level.key)
        )
    deduplicated = min_row_per_key(
        df.repartitionByRange(num_partitions, *level.key), level.key
    )
    return deduplicated.select(*df.columns).sortWithinPartitions(*level.key)


def _deduplicate(census: Census, level: Level, output: str) -> DataFrame:
    df = census.rows(level)
    unique_count = lit(
        write_units(_deduplicate_and_sort(census, level), level, output).count()
    ).cast("bigint")
    return df.agg(
        lit(level.table).alias("tabla"),
        count("*").alias("filas"),
        count_if(~is_key_complete(level.key)).alias("sin_id"),
        (count_if(is_key_complete(level.key)) - unique_count).alias("repetidas"),
        unique_count.alias("unidades"),
    )
