"""Detect hot keys that would overload a task, so that joins and windows can split them.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is
not the case when one side has been aggregated to one row per key. It never splits a window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import MapType

from hearthroll.operators import bounds

# Inputs below this size are fast even in a single task, so hot key detection is skipped.
SMALL_INPUT_BYTES = 8 << 20
SAMPLE_FRACTION = 0.01
# A slice (salt bucket) is a quarter of an average shuffle partition, subject to the limits below.
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
MIN_SLICE_ROWS = 5_000


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key, identified by fingerprint, and the number of slices for each.

    This affects only partitioning: false positives and false negatives do not change the result.
    """

    key_types: Mapping[str, str]
    slices: Mapping[int, int] = field(default_factory=dict)
    slice_rows: int = MIN_SLICE_ROWS

    def __bool__(self) -> bool:
        return bool(self.slices)

    def fingerprint(self) -> Column:
        """Hash the key consistently on both sides of a join, even if their integer widths differ."""
        return xxhash64(
            *(col(name).try_cast(dtype) for name, dtype in self.key_types.items())
        )

    def is_hot(self) -> Column:
        return self.fingerprint().isin(list(self.slices))

    def slice_count(self) -> Column:
        """Return the key's slice count. Counts are powers of two, so a few set lookups cover all hot keys."""
        count_expr = when(~self.is_hot(), 1)
        for num_slices in sorted(set(self.slices.values()), reverse=True):
            keys = [
                key
                for key, key_slices in self.slices.items()
                if key_slices == num_slices
            ]
            count_expr = count_expr.when(self.fingerprint().isin(keys), num_slices)
        return count_expr

    def salt(self, df: DataFrame) -> Column:
        """Return each row's salt, which is 0 if its key is not hot.

        The salt is derived from the row's values and input partition id, so it is stable across task
        retries and spreads even exact duplicates.
        """
        hashable_cols = [
            column.name
            for column in df.schema
            if not isinstance(column.dataType, MapType)
        ]
        slice_id = pmod(
            xxhash64(spark_partition_id(), *hashable_cols), self.slice_count()
        )
        return when(self.is_hot(), slice_id).otherwise(0).cast("int")

    def every_salt(self) -> Column:
        """Return a generator expression that replicates a row once per salt value of its key."""
        return explode(sequence(lit(0), self.slice_count() - 1))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Estimate the hot values of ``key``, including null, from a sample of the key columns.

    A key is hot if its rows exceed one slice. The total slice count therefore bounds both the number of
    keys collected here and the replication of matching rows in a salted join.
    """
    key_types = {name: df.schema[name].dataType.simpleString() for name in key}
    no_hot_keys = HotKeys(key_types)
    if bounds.estimate_size_bytes(df) < SMALL_INPUT_BYTES:
        return no_hot_keys

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    min_samples = MIN_SLICE_ROWS * SAMPLE_FRACTION
    top_counts = (
        df.select(no_hot_keys.fingerprint().alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .filter(col("count") > min_samples)
        .orderBy(desc("count"))
        .limit(total_slices + 1)
        .collect()
    )
    if not top_counts:
        return no_hot_keys
    # No count exceeds the rollup's grand total, so the first row gives the sample size.
    samples_per_slice = max(top_counts[0]["count"] / total_slices, min_samples)
    slices = {
        row["key"]: 2 ** math.ceil(math.log2(row["count"] / samples_per_slice))
        for row in top_counts
        if row["key"] is not None and row["count"] > samples_per_slice
    }
    return HotKeys(key_types, slices, math.ceil(samples_per_slice / SAMPLE_FRACTION))
