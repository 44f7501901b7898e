"""Cluster rows by range partitioning, so that filters on the clustering columns can skip most files."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from hearthroll.operators import bounds

# Minimum rows per range partition, unless there are fewer in total.
MIN_RANGE_ROWS = 20_000
# Approximate maximum, regardless of the number of shuffle partitions, so that a task can sort in memory.
MAX_RANGE_ROWS = 1_000_000
MAX_COUNTED_VALUES = 100_000
RANK = "_rank"


def num_range_partitions(spark: SparkSession, rows: int) -> int:
    """Return the number of range partitions for the given row count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(rows // MIN_RANGE_ROWS, shuffle_partitions),
        math.ceil(rows / MAX_RANGE_ROWS),
    )


def cluster_by_range(
    rows: DataFrame, columns: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort by ``columns``. Spark samples the bounds, which computes ``rows`` a second time.

    The tie-breakers, followed by the input partition id, let a hot key span many tasks.
    """
    return rows.repartitionByRange(
        *columns, *tie_breakers, spark_partition_id()
    ).sortWithinPartitions(*columns)


def range_partition_by_counts(
    rows: DataFrame,
    key_counts: DataFrame,
    with_rank: Callable[[DataFrame], DataFrame],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Range-partition evenly on a new ``RANK`` column without sorting, for rows too expensive to compute twice.

    ``key_counts`` has a subset of their columns and the ``count`` of each distinct key, from a cheaper
    source. ``with_rank`` adds the value that a key sorts by. The counts give each key a range of row
    positions, and each row is hashed to a position in its key's range. If there are too many keys to
    broadcast, this falls back to sampling the bounds.
    """
    spark = rows.sparkSession
    key_columns = key_counts.drop("count").columns
    key_ranges = bounds.to_arrow_if_small(
        with_rank(key_counts).orderBy(RANK).select(*key_counts.columns),
        MAX_COUNTED_VALUES,
    )
    if key_ranges is None:
        return with_rank(rows).repartitionByRange(
            RANK, *tie_breakers, spark_partition_id()
        )

    sizes = key_ranges["count"].to_numpy()
    total_rows = max(int(sizes.sum()), 1)
    num_partitions = num_range_partitions(spark, total_rows)
    key_ranges = spark.createDataFrame(
        key_ranges.append_column("start", pa.array(np.cumsum(sizes) - sizes))
    )

    join_conditions = [
        col(name).eqNullSafe(col("_stretch")[name]) for name in key_columns
    ]
    joined_df = rows.join(
        broadcast(key_ranges.select(struct("*").alias("_stretch"))),
        join_conditions,
        "left",
    )
    start = col("_stretch.start")
    position = start + pmod(
        xxhash64(spark_partition_id(), *tie_breakers), "_stretch.count"
    )
    joined_df = joined_df.withColumns(
        {
            RANK: start,
            "_range": floor(position / math.ceil(total_rows / num_partitions)).cast(
                "int"
            ),
        }
    )
    return (
        joined_df.drop("_stretch")
        .repartitionById(num_partitions, "_range")
        .drop("_range")
    )
