"""Marker file indicating that a table has no duplicate keys.

The marker stores a manifest of the table's files, so adding or replacing a file invalidates it.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from hearthroll import storage

MARKER_FILE = "_UNIQUE_KEYS"


def mark_unique(spark: SparkSession, table_path: str) -> None:
    storage.write_text(
        spark, f"{table_path}/{MARKER_FILE}", _file_manifest(spark, table_path)
    )


def is_marked_unique(spark: SparkSession, table_path: str) -> bool:
    marker_path = f"{table_path}/{MARKER_FILE}"
    return storage.exists(spark, marker_path) and storage.read_text(
        spark, marker_path
    ) == _file_manifest(spark, table_path)


def _file_manifest(spark: SparkSession, table_path: str) -> str:
    return json.dumps(
        storage.list_file_sizes(spark, table_path, "[^._]*"), sort_keys=True
    )
