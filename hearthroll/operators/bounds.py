"""Size checks that guard every collect and broadcast hint."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row

# Broadcast threshold, in bytes and in fixed-width rows (ids and codes, about 100 bytes per row).
BROADCAST_BYTES = 50_000_000
BROADCAST_ROWS = BROADCAST_BYTES // 100


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``, else return None. Fetches at most ``limit + 1`` rows."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None


def to_arrow_if_small(rows: DataFrame, limit: int) -> pa.Table | None:
    """Like ``collect_if_small``, but return an Arrow table."""
    table = rows.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame of fixed-width rows is small enough to broadcast, using an exact count."""
    return rows.count() <= BROADCAST_ROWS


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
