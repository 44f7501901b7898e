"""Column expressions for validating and formatting keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    when,
)


def is_key_complete(key_cols: Sequence[str]) -> Column:
    """Return true where all key columns are non-null."""
    return reduce(and_, (isnotnull(name) for name in key_cols))


def null_key_names(key_cols: Sequence[str]) -> Column:
    """Return an array with the names of the key columns that are null."""
    return names_where({name: isnull(name) for name in key_cols})


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def key_to_string(key_cols: Sequence[str]) -> Column:
    """Concatenate the key columns into a non-null string, such as ``17|None``."""
    return concat_ws(
        "|", *(coalesce(col(name).cast("string"), lit("None")) for name in key_cols)
    )


def pad_key_columns(
    key_cols: Sequence[str], all_key_cols: Sequence[str]
) -> list[Column]:
    """Select ``all_key_cols``, using null for those not in ``key_cols``, so that levels can be unioned."""
    return [
        col(name) if name in key_cols else lit(None).cast("bigint").alias(name)
        for name in all_key_cols
    ]
