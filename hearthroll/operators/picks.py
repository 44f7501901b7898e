"""Deterministic deduplication to one row per key.

These use aggregations, so each task partially aggregates before the shuffle. A reducer receives at most
one row per task for each key, however skewed the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def min_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the minimum row for each key, comparing columns in schema order with nulls first.

    The result has the key, ``columns`` (default: all non-key columns) and the aggregates in ``also``. Columns
    after the last requested one cannot affect the result, so they are neither read nor shuffled.
    """
    value_cols = [name for name in df.columns if name not in key]
    output_cols = value_cols if columns is None else list(columns)
    sort_cols = value_cols[: max(value_cols.index(name) for name in output_cols) + 1]
    min_rows = df.groupBy(*key).agg(F.min(struct(*sort_cols)).alias("_least"), *also)
    return min_rows.select(
        *key,
        *(f"_least.{name}" for name in output_cols),
        *min_rows.columns[len(key) + 1 :],
    )


def latest_row_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``. Nulls are treated as oldest."""
    value_cols = [name for name in df.columns if name not in (*key, *version_cols)]
    latest = df.groupBy(*key).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_latest")
    )
    return latest.select(
        *(name if name in key else f"_latest.{name}" for name in df.columns)
    )
