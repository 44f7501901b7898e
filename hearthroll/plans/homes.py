"""Join dwellings to households, and both to persons, without decoding.

Parents are deduplicated to the minimum row per key, so the joins never fan out. Only the requested columns
are read and shuffled. If a ``Packing`` is passed instead of column names, its packed words replace the struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthroll.layout import DWELLINGS, HOUSEHOLDS, PERSONS, Level
from hearthroll.operators.joins import to_keyed_struct, salted_join
from hearthroll.operators.packing import Packing
from hearthroll.sources.census import Census

Columns = Sequence[str] | Packing


def build_unit_records(
    census: Census, level: Level, columns: Columns, wanted: DataFrame | None = None
) -> DataFrame:
    """Return a level's deduplicated rows with ``columns`` in a ``vivienda``, ``hogar`` or ``persona`` struct."""
    if isinstance(columns, Packing):
        return census.packed_units(level, columns, wanted)
    units = census.units(
        level, *(name for name in columns if name not in level.key), wanted=wanted
    )
    return to_keyed_struct(units, level.key, level.record, columns)


def with_dwelling(
    census: Census,
    households: DataFrame,
    columns: Columns,
    how: str = "left",
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Join the ``vivienda`` struct to rows derived from the households table. It is null when unmatched."""
    dwellings = build_unit_records(census, DWELLINGS, columns, wanted)
    return salted_join(
        households,
        dwellings,
        DWELLINGS.key,
        how,
        hot=census.hot_keys(HOUSEHOLDS, DWELLINGS),
    )


def with_household(
    census: Census,
    persons: DataFrame,
    household_columns: Columns,
    dwelling_columns: Columns = (),
    how: str = "left",
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Join the ``hogar`` struct, and optionally ``vivienda``, to rows derived from the persons table.

    The dwelling is joined through the household, so a person with no matching household gets neither.
    """
    households = build_unit_records(census, HOUSEHOLDS, household_columns, wanted)
    if dwelling_columns:
        households = with_dwelling(census, households, dwelling_columns, how, wanted)
    return salted_join(
        persons,
        households,
        HOUSEHOLDS.key,
        how,
        hot=census.hot_keys(PERSONS, HOUSEHOLDS),
    )
