"""Literal column expressions for arrays, structs and maps."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_entries


def constant(value: list | dict, data_type: str) -> Column:
    """Build a literal from a list or dict. Spark parses it once, whereas ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    pairs = [{"key": key, "value": value} for key, value in entries.items()]
    return map_from_entries(
        constant(pairs, f"array<struct<key:{key_type},value:{value_type}>>")
    )
