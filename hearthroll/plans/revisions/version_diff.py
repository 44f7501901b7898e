"""Diff two versions of the nested person table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from hearthroll.layout import DWELLINGS, PERSONS
from hearthroll.operators.joins import split_by_keys
from hearthroll.plans.load.job import get_or_load_table
from hearthroll.plans.load.person_table import PersonTable
from hearthroll.plans.revisions.nested import Correction
from hearthroll.session import materialize, output_folder
from hearthroll.sinks.catalog import OWN_DATASET


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return persons whose rows differ as multisets, the change type, and the fields whose value sets differ (``campos``).

    Fields of a null struct and fields missing from one version's schema are treated as null. All persons are
    compared by row count and a sum of row hashes; only those that differ are then compared by per-field hashes.
    """
    key = list(PERSONS.key)
    leaf_paths = sorted(
        {*_leaf_field_paths(old.schema), *_leaf_field_paths(new.schema)} - set(key)
    )
    hash_columns = [f"leaf_{index}" for index in range(len(leaf_paths))]

    def hash_rows(rows: DataFrame, is_new: bool) -> DataFrame:
        schema_paths = set(_leaf_field_paths(rows.schema))
        # xxhash64 skips nulls, so include a null indicator for each field.
        hash_inputs = [
            f"{path} IS NULL, string({path})" if path in schema_paths else "true"
            for path in leaf_paths
        ]
        field_hashes = (
            f"xxhash64({hash_input}) AS {name}"
            for hash_input, name in zip(hash_inputs, hash_columns)
        )
        return rows.selectExpr(
            *key,
            f"{is_new} AS new",
            *field_hashes,
            f"xxhash64({', '.join(hash_inputs)}) AS hash",
        )

    rows = hash_rows(old, False).unionByName(hash_rows(new, True))
    persons = rows.groupBy(*key).agg(
        expr("count_if(NOT new) AS n_antes"),
        expr("count_if(new) AS n_ahora"),
        expr(
            "sum(IF(new, 1, -1) * (hash >> 32)) != 0 OR sum(IF(new, 1, -1) * (hash & 4294967295)) != 0 AS differs"
        ),
    )
    change_type = expr(
        "CASE WHEN n_antes = 0 THEN 'added' WHEN n_ahora = 0 THEN 'removed' ELSE 'changed' END AS cambio"
    )
    persons = materialize(
        persons.filter("differs OR n_antes != n_ahora").select(
            *key, change_type, "n_antes", "n_ahora"
        )
    )

    # One dwelling key covers all its persons, so the dwelling filter stays selective when the person filter saturates.
    changed = persons.filter("cambio = 'changed'")
    for level in (DWELLINGS, PERSONS):
        rows, _ = split_by_keys(rows, changed, level.key)
    rows = materialize(rows.drop("hash")).select(
        *key, "new", array(*hash_columns).alias("values")
    )

    is_unique = expr("n_antes = 1 AND n_ahora = 1")
    duplicates, _ = split_by_keys(rows, changed.filter(~is_unique), key)
    diffs = persons.join(_changed_field_indices(rows, key), key, "left").join(
        _unequal_sets(duplicates, key), key, "left"
    )
    indices = when(is_unique, col("unequal_values")).when(
        col("cambio") == "changed", col("unequal_sets")
    )
    changed_fields = transform(indices, lambda index: lit(leaf_paths)[index])
    return diffs.select(
        *persons.columns, coalesce(changed_fields, array()).alias("campos")
    )


def _changed_field_indices(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the indices of the changed fields. Only valid for persons with exactly one row in each version."""
    pairs = rows.groupBy(*key).agg(
        expr("min(values) FILTER (WHERE NOT new) AS before"),
        expr("min(values) FILTER (WHERE new) AS after"),
    )
    indices_expr = "filter(sequence(0, size(before) - 1), leaf -> before[leaf] != after[leaf]) AS unequal_values"
    return pairs.filter("before IS NOT NULL AND after IS NOT NULL").selectExpr(
        *key, indices_expr
    )


def _unequal_sets(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the indices of the fields whose value sets differ, for persons with any number of rows."""
    values = (
        rows.distinct()
        .repartition(*key)
        .select(*key, "new", posexplode("values").alias("leaf", "value"))
    )
    unmatched = (
        values.groupBy(*key, "leaf", "value")
        .agg(expr("min(new) = max(new) AS one_sided"))
        .filter("one_sided")
    )
    return unmatched.groupBy(*key).agg(
        sort_array(collect_set("leaf")).alias("unequal_sets")
    )


def _leaf_field_paths(record: StructType, prefix: str = "") -> Iterator[str]:
    for field in record:
        if isinstance(field.dataType, StructType):
            yield from _leaf_field_paths(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name


def person_table_version_diff(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    dataset: str = OWN_DATASET,
    table: str = PERSONS.table,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Return the persons and fields that differ between two published person table versions, without modifying either.

    ``after`` defaults to the current version and ``before`` to the version preceding ``after``. If the table does not
    exist, two versions are published first: the initial load, and the load with person and dwelling revisions applied.
    """
    output = output_folder(spark, output)
    person_table = PersonTable(spark, output, dataset, table)
    if not person_table.exists():
        get_or_load_table(spark, folder, output, dataset, table)
        Correction(person_table, folder).apply_feeds(PERSONS, DWELLINGS)
    after = person_table.history.version(after or None).number
    before = before or next(
        (
            version.number
            for version in person_table.history.versions()
            if version.number < after
        ),
        after,
    )
    return compare_versions(person_table.read(before), person_table.read(after))
