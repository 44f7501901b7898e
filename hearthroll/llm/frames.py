"""Spark helpers shared by the operators: size-bounded text batching, id deduplication and join hints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
)
from pyspark.sql.types import StructField

from hearthroll.llm.arrays import split_balanced_ranges
from hearthroll.operators import bounds
from hearthroll.session import materialize

# Bytes of text that a task processes at once. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20
# Size of the Arrow batches sent to Python. The JVM and Python both hold off-heap copies, so the default is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_500_000
_ROW_BYTES = 64
_MIN_BYTES_PER_CORE = 4 << 20
_UNKNOWN_SIZE = 2**63 - 1


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless the user has already configured one."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def _slice_by_bytes(
    texts: pa.Array, limit: int, more: np.ndarray | int = 0
) -> list[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES + more
    return [slice(*row_range) for row_range in split_balanced_ranges(sizes, limit)]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, more: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches, which are sized by row count, into batches of about ``limit`` bytes of ``text``.

    ``more`` optionally names a column of extra bytes to count towards each row's size.
    """
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _slice_by_bytes(
                batch["text"], limit, batch[more].to_numpy() if more else 0
            )
        )


def measured(
    measure: Callable[[pa.Array], pa.Array], returns: str, limit: int = SLICE_BYTES
) -> Column:
    """Apply ``measure`` to ``text`` as an Arrow UDF of type ``returns``, in slices of about ``limit`` bytes."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [measure(texts[row_slice]) for row_slice in _slice_by_bytes(texts, limit)]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(apply_in_slices, returns).asNondeterministic()(sanitize_text())


def record(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the sources of ``df`` from plan statistics, without running a job. Skips unknown sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Configure Arrow batching, and repartition ``df`` if it is too small for the scan to use all cores."""
    configure_arrow_batch_size(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    source_bytes = estimate_source_bytes(df)
    return (
        df.repartition(num_cores)
        if SLICE_BYTES < source_bytes < num_cores * _MIN_BYTES_PER_CORE
        else df
    )


def identified(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id`` and ``columns``, deduplicated by id, for operators that reference documents by id.

    Rows with a null id are dropped. For duplicate ids the minimum row is kept, comparing columns in order
    with nulls first. Columns containing a map are compared as JSON. Only the ids and the rows with duplicate
    ids are shuffled, unless there are too many duplicate ids to broadcast.
    """
    df = documents.select(col("doc_id").cast("long"), *columns).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids_df = df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids_df.count() == 0:
        return df
    duplicate_ids_df = with_join_hint(materialize(duplicate_ids_df))
    min_row = min_by(
        struct(*columns),
        struct(*(_to_comparable_column(df.schema[name]) for name in columns)),
    )
    deduplicated_df = (
        df.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_row.alias("least"))
    )
    return df.join(duplicate_ids_df, "doc_id", "left_anti").union(
        materialize(deduplicated_df.select("doc_id", "least.*"))
    )


def _to_comparable_column(field: StructField) -> Column:
    return (
        to_json(field.name)
        if "map<" in field.dataType.simpleString()
        else col(field.name)
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows it. ``df`` should be materialized and have fixed-width rows."""
    return broadcast(df) if bounds.fits_broadcast(df) else df
