"""Value counts and distinct counts of census units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.types import IntegralType

from hearthroll.layout import LEVELS, NOT_ASKED, Level
from hearthroll.operators.groups import union_all


def count_distinct_per_parent(
    rows: DataFrame, level: Level, parent: Level, count_col: str
) -> DataFrame:
    """Count the distinct units of ``level`` for each ``parent`` key.

    The first shuffle is on the full key and the second moves only partial counts, so large parents cause no skew.
    """
    return (
        rows.select(*level.key)
        .distinct()
        .groupBy(*parent.key)
        .agg(count("*").alias(count_col))
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``filas``) per ``by`` group, integer column (``campo``) and value (``valor``).

    Nulls are counted as a value. Only each task's partial counts are shuffled.
    """
    # Grouping by the column's index is cheaper than grouping by its name.
    stack_args = ", ".join(
        f"{index}, CAST(`{name}` AS bigint)" for index, name in enumerate(columns)
    )
    counts = (
        rows.select(
            *by, expr(f"stack({len(columns)}, {stack_args})").alias("_column", "valor")
        )
        .groupBy(*by, "_column", "valor")
        .agg(count("*").alias("filas"))
    )
    return counts.select(
        *by, lit(list(columns))[col("_column")].alias("campo"), "valor", "filas"
    )


def code_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``filas``) per column (``campo``) and value, formatted as a dictionary code (``codigo``)."""
    integer_cols = [
        name for name in columns if isinstance(rows.schema[name].dataType, IntegralType)
    ]
    count_dfs = [
        rows.groupBy(coalesce(col(name).cast("string"), lit(NOT_ASKED)).alias("codigo"))
        .agg(count("*").alias("filas"))
        .select(lit(name).alias("campo"), "codigo", "filas")
        for name in columns
        if name not in integer_cols
    ]
    if integer_cols:
        code = coalesce(col("valor").cast("string"), lit(NOT_ASKED))
        count_dfs.append(
            value_counts(rows, integer_cols).select(
                "campo", code.alias("codigo"), "filas"
            )
        )
    return union_all(count_dfs)


def get_coded_columns_by_level(entries: DataFrame) -> dict[Level, list[str]]:
    """Return each level's columns that appear as a ``campo`` in the dictionary entries, in table order."""
    census_cols = sorted({name for level in LEVELS for name in level.all_columns})
    # Collects at most one row per census column.
    coded_cols = {
        row["campo"]
        for row in entries.select("campo")
        .filter(col("campo").isin(census_cols))
        .distinct()
        .collect()
    }
    return {
        level: [name for name in level.all_columns if name in coded_cols]
        for level in LEVELS
    }
