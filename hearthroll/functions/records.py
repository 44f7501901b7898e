"""Column expressions for building and splitting nested structs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, col, expr, isnotnull, struct, when

from hearthroll.layout import LOCATION, TERRITORY, Level

Fields = Mapping[str, Column]
Sections = Mapping[str, Sequence[str] | str]


def alias_fields(fields: Fields) -> list[Column]:
    return [value.alias(name) for name, value in fields.items()]


def omit_fields(fields: Fields, *names: str) -> Fields:
    return {name: value for name, value in fields.items() if name not in names}


def nullable_struct(fields: Fields, null_with: str) -> Column:
    """Build a struct that is null, rather than a struct of nulls, when the ``null_with`` column is null."""
    return when(isnotnull(null_with), struct(*alias_fields(fields)))


def select_struct_fields(struct_col: str, field_names: Iterable[str]) -> Column:
    """Project a struct to the given fields, returning null if the struct is null."""
    return when(
        isnotnull(struct_col), struct(*(f"{struct_col}.{name}" for name in field_names))
    )


def without_wholestage_codegen(value: Column) -> Column:
    """Wrap an expression to exclude its projection from whole-stage codegen, without changing its value.

    Whole-stage codegen emits a single Java method, and the JVM does not JIT-compile methods over 8,000
    bytes. About twenty lookups exceed that limit and run several times slower. A projection containing
    a lambda is generated separately and split into many small methods.
    """
    return when(expr("exists(array(true), always -> always)"), value)


def get_sections(
    level: Level, *, ids: Sequence[str] | None = None, located: bool = False
) -> Sections:
    """Return a level's fields grouped into sections by topic.

    If ``ids`` is given, prepend a ``claves`` section with those ids and the territory codes. If ``located``
    is true, append a section for the struct of place names.
    """
    key_section = {} if ids is None else {"claves": (*ids, *TERRITORY)}
    location_section = {LOCATION: LOCATION} if located else {}
    return {**key_section, **level.sections, **location_section}


def split_record(struct_col: str, prefix: str, sections: Sections) -> list[Column]:
    """Split a struct into one column per section. Each column is null if the struct is null."""

    def select_section(fields: Sequence[str] | str) -> Column:
        return (
            col(f"{struct_col}.{fields}")
            if isinstance(fields, str)
            else select_struct_fields(struct_col, fields)
        )

    return [
        select_section(fields).alias(f"{prefix}_{name}")
        for name, fields in sections.items()
    ]


def split_list(array_col: str, prefix: str, sections: Sections) -> list[Column]:
    """Split an array of structs into one array per section, preserving length and order."""

    def select_section(fields: Sequence[str] | str) -> Column:
        if isinstance(fields, str):
            return col(f"{array_col}.{fields}")
        return arrays_zip(*(col(f"{array_col}.{name}").alias(name) for name in fields))

    return [
        select_section(fields).alias(f"{prefix}_{name}")
        for name, fields in sections.items()
    ]
