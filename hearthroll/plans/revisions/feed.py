"""Deduplication of revision feeds to the latest revision per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthroll.functions.keys import is_key_complete
from hearthroll.layout import DELETION, REVISION_STAMP, Level
from hearthroll.operators.picks import latest_row_per_key


def is_deletion() -> Column:
    return col("accion").eqNullSafe(DELETION)


def get_latest_revisions(
    feed: DataFrame, level: Level, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest revision per key, with its version columns, ``borrada`` flag and the level's values.

    Revisions are ordered by issue time, so arrival order and duplicates do not matter. Revisions with a
    null key column cannot identify a unit and are dropped.
    """
    revisions = feed.filter(is_key_complete(level.key)).select(
        *level.key,
        *REVISION_STAMP,
        is_deletion().alias("borrada"),
        *(level.values if columns is None else columns),
    )
    return latest_row_per_key(revisions, level.key, REVISION_STAMP)
