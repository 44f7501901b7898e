"""Build the denormalized person table: one row per person, with nested household and dwelling structs.

Rows are joined and clustered in encoded form, packed into roughly one bigint word per level. Descriptions
are many times larger, so codes are decoded after the final shuffle and sort, just before the write.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnull, size, struct
from pyspark.sql.types import StructType

from hearthroll.functions.keys import names_where
from hearthroll.functions.numbers import missing_to_unknown, sentinel_to_unknown
from hearthroll.functions.records import (
    Fields,
    Sections,
    without_wholestage_codegen,
    alias_fields,
    nullable_struct,
    split_record,
    omit_fields,
)
from hearthroll.layout import (
    DWELLINGS,
    HOUSEHOLDS,
    LEVELS,
    LOCATION,
    PERSONS,
    TERRITORY,
    Level,
)
from hearthroll.operators.clustering import RANK, range_partition_by_counts
from hearthroll.operators.codebook import Codebook, description_lookup
from hearthroll.operators.groups import first_matching_route, union_all
from hearthroll.operators.packing import Packing
from hearthroll.plans.homes import with_household
from hearthroll.plans.load.rejects import QUARANTINE
from hearthroll.session import run_concurrently
from hearthroll.sources.census import Census
from hearthroll.sources.target_schema import TargetSchema

CLUSTER_COLUMNS = ("sexo", "edad", "p23_est_civil")
# Rows are stored in three partitions: persons with a matching census household, those without, and quarantine.
PART = "parte"
HOUSED = "con_hogar"
UNHOUSED = "sin_hogar"
PARTS = (HOUSED, UNHOUSED, QUARANTINE)
# Internal columns stored alongside the published ones: the row's raw codes and its missing required fields.
CODES, MISSING = "codigos", "faltan"
# Codes are stored packed. This column metadata key, present in every file, holds the packing settings.
_PACKINGS = "packings"

Packings = Mapping[Level, Packing]

_FIELD_PREFIXES = {PERSONS: "", HOUSEHOLDS: "hogar.", DWELLINGS: "hogar.vivienda."}
_PARENT_LEVELS = (HOUSEHOLDS, DWELLINGS)
_LINEAGE_COLUMNS = ("censado", "id_linea", "id_revision")


def default_schema(name: str = "person_table") -> TargetSchema:
    """Load a target schema bundled with the library."""
    return TargetSchema.parse(
        resources.files(__package__).joinpath(f"{name}.json").read_text("utf-8")
    )


def decode_person(rows: DataFrame, codebook: Codebook) -> tuple[DataFrame, Fields]:
    """Decode the person-level fields, dropping territory codes and mapping a suppressed ``edad`` to -1."""
    rows, person = codebook.described_fields(rows, PERSONS)
    return rows, {
        **omit_fields(person, *TERRITORY),
        "edad": sentinel_to_unknown(person["edad"]),
    }


def decode_dwelling(
    rows: DataFrame, codebook: Codebook, zero_is_missing: bool = True
) -> tuple[DataFrame, Column]:
    """Decode the raw ``vivienda`` struct, dropping territory codes and mapping an unknown ``cant_hog`` to -1."""
    rows, dwelling = codebook.described_fields(rows, DWELLINGS, within=DWELLINGS.record)
    counts = {
        "cant_per": dwelling["cant_per"].cast("bigint"),
        "cant_hog": missing_to_unknown(dwelling["cant_hog"], zero_is_missing),
    }
    return rows, nullable_struct(
        {**omit_fields(dwelling, *DWELLINGS.key, *TERRITORY), **counts},
        null_with=DWELLINGS.record,
    )


def decode_household(
    rows: DataFrame, codebook: Codebook, zero_is_missing: bool = True
) -> tuple[DataFrame, Column]:
    """Decode the raw ``hogar`` struct, dropping territory codes and nesting its dwelling."""
    rows, household = codebook.described_fields(
        rows, HOUSEHOLDS, within=HOUSEHOLDS.record
    )
    rows, dwelling = decode_dwelling(rows, codebook, zero_is_missing)
    numeric_fields = {
        name: household[name].cast("bigint")
        for name in HOUSEHOLDS.numeric
        if name in household
    }
    fields = {
        **omit_fields(household, *HOUSEHOLDS.key, *TERRITORY),
        **numeric_fields,
        DWELLINGS.record: dwelling,
    }
    return rows, nullable_struct(fields, null_with=HOUSEHOLDS.record)


def decode_nested_persons(
    rows: DataFrame, codebook: Codebook, zero_is_missing: bool = True, **also: Column
) -> DataFrame:
    """Decode raw person, household and dwelling fields into the published format in a single projection."""
    rows, person = decode_person(rows, codebook)
    rows, household = decode_household(rows, codebook, zero_is_missing)
    return rows.select(*alias_fields({**person, HOUSEHOLDS.record: household, **also}))


def required_value_columns(schema: TargetSchema, level: Level) -> tuple[str, ...]:
    """Return a level's core value columns plus any optional ones that the target schema declares."""
    return (
        *level.values,
        *(
            name
            for name in level.further
            if schema.declares(_FIELD_PREFIXES[level] + name)
        ),
    )


def build_packings(
    schema: TargetSchema,
    level_dfs: Mapping[Level, DataFrame],
    previous_packings: Sequence[Packings] = (),
) -> Packings:
    """Build a packing per level. Together, ``level_dfs`` and ``previous_packings`` must cover all possible values."""

    def build_level_packing(level: Level) -> Packing:
        required_cols, available_cols = (
            required_value_columns(schema, level),
            level_dfs[level].columns,
        )
        if missing_cols := [
            name for name in required_cols if name not in available_cols
        ]:
            raise ValueError(
                f"The target schema declares fields that {level.table} lacks: {', '.join(missing_cols)}"
            )
        if level is not PERSONS:
            # Include the intervening columns, as they affect which duplicate parent row sorts first.
            value_cols = [
                name
                for name in (*level.values, *level.further)
                if name in available_cols
            ]
            required_cols = value_cols[: value_cols.index(required_cols[-1]) + 1]
        return Packing.measured(
            level_dfs[level].select(*required_cols),
            level.record,
            [previous[level] for previous in previous_packings],
        )

    return dict(
        zip(
            LEVELS,
            run_concurrently(
                level_dfs[PERSONS].sparkSession,
                *(partial(build_level_packing, level) for level in LEVELS),
            ),
        )
    )


def build_nested_codes(
    census: Census, packings: Packings, persons: DataFrame | None = None
) -> DataFrame:
    """Join persons to their household and dwelling, with all codes packed.

    Uses ``persons``, a small, already packed subset, if given; otherwise all census persons with a complete key.
    ``censado`` flags whether the household exists in the census. ``id_linea`` and ``id_revision`` are null until
    a correction replaces the household or the dwelling.
    """
    df = persons
    if df is None:
        df = census.identified(PERSONS)
        df = df.select(
            *PERSONS.key, *alias_fields(packings[PERSONS].packed(df.columns))
        )
    df = with_household(
        census, df, packings[HOUSEHOLDS], packings[DWELLINGS], wanted=persons
    )
    null_lineage_exprs = ("bigint(NULL) AS id_linea", "bigint(NULL) AS id_revision")
    return df.selectExpr(
        "*",
        f"{packings[HOUSEHOLDS].words[0]} IS NOT NULL AS censado",
        *null_lineage_exprs,
    )


def packed_codes(
    codes: DataFrame, packings: Packings, schema: TargetSchema
) -> DataFrame:
    """Convert ``read_stored_codes`` output to the ``build_nested_codes`` format, repacking only missing words."""
    packed_cols, available_cols = {}, codes.columns
    for level in (PERSONS, *_PARENT_LEVELS):
        repacked_cols = packings[level].packed(
            required_value_columns(schema, level),
            within=level.record if level in _PARENT_LEVELS else None,
        )
        packed_cols |= {
            name: (
                col(name)
                if name in available_cols
                else without_wholestage_codegen(expr)
            )
            for name, expr in repacked_cols.items()
        }
    return codes.select(*PERSONS.key, *alias_fields(packed_cols), *_LINEAGE_COLUMNS)


def _unpack_codes(packings: Packings, schema: TargetSchema, prefix: str = "") -> Fields:
    """Return the unpacked person fields, the ``hogar`` and ``vivienda`` structs, and the lineage columns."""
    fields = {
        level: packings[level].unpacked(required_value_columns(schema, level), prefix)
        for level in LEVELS
    }
    codes = {name: col(prefix + name) for name in PERSONS.key} | fields[PERSONS]
    for level in _PARENT_LEVELS:
        codes[level.record] = without_wholestage_codegen(
            nullable_struct(fields[level], null_with=prefix + packings[level].words[0])
        )
    return codes | {name: col(prefix + name) for name in _LINEAGE_COLUMNS}


def stored_packings(rows: DataFrame) -> Packings | None:
    """Read the packing metadata of rows from a single write. Return None if their codes were stored unpacked."""
    packings_json = rows.schema[CODES].metadata.get(_PACKINGS)
    return packings_json and {
        level: Packing(**settings)
        for level, settings in zip(LEVELS, json.loads(packings_json))
    }


def with_unpacked_codes(rows: DataFrame, schema: TargetSchema) -> DataFrame:
    """Unpack the codes column if it is packed. All rows must come from the same write."""
    if packings := stored_packings(rows):
        return rows.withColumn(
            CODES, struct(*alias_fields(_unpack_codes(packings, schema, f"{CODES}.")))
        )
    return rows


def read_stored_codes(
    partition_dfs: Sequence[DataFrame],
    schema: TargetSchema,
    packed_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the unpacked codes of stored partitions as top-level columns, plus the requested ``packed_cols``.

    Codes are projected to columns before the union, so column pruning lets Spark unpack only those that are used.
    """

    def select_codes(rows: DataFrame) -> DataFrame:
        if packings := stored_packings(rows):
            unpacked_cols = alias_fields(_unpack_codes(packings, schema, f"{CODES}."))
            return rows.select(
                *unpacked_cols, *(f"{CODES}.{name}" for name in packed_cols)
            )
        return rows.select(f"{CODES}.*")

    return union_all([select_codes(df) for df in partition_dfs])


def reusable_packed_columns(
    partition_dfs: Sequence[DataFrame], packings: Packings
) -> list[str]:
    """Return the packed column names of levels whose stored packing matches ``packings`` in every partition."""
    previous_packings = [stored_packings(df) for df in partition_dfs]
    unchanged_levels = [
        level
        for level in LEVELS
        if all(
            previous and previous[level].settings == packings[level].settings
            for previous in previous_packings
        )
    ]
    return [name for level in unchanged_levels for name in packings[level].words]


def with_cluster_columns(rows: DataFrame, packings: Packings) -> DataFrame:
    """Add the unpacked ``CLUSTER_COLUMNS`` to packed person rows."""
    return rows.withColumns(packings[PERSONS].unpacked(CLUSTER_COLUMNS))


def build_stored_rows(
    codes: DataFrame,
    packings: Packings,
    persons: DataFrame,
    codebook: Codebook,
    schema: TargetSchema,
    zero_is_missing: bool,
) -> DataFrame:
    """Prepare nested codes for storage: cluster within each partition, decode and conform to the target schema.

    ``persons`` holds the same persons before any join, with the ``CLUSTER_COLUMNS``. Range boundaries are
    computed from its row counts, so the joins upstream of ``codes`` run only once.
    """
    counts = persons.groupBy(*CLUSTER_COLUMNS).count()
    unpacked_cols = _unpack_codes(packings, schema)
    add_sort_keys = partial(_with_sort_keys, codebook=codebook)
    df = range_partition_by_counts(
        with_cluster_columns(codes, packings), counts, add_sort_keys, PERSONS.key
    )

    missing_fields = array().cast("array<string>")
    if required_fields := [name for name in schema.required if name not in PERSONS.key]:
        df, person = decode_person(df.withColumns(unpacked_cols), codebook)
        missing_fields = names_where(
            {
                name: isnull(person.get(name, HOUSEHOLDS.record))
                for name in required_fields
            }
        )
    partition_expr = first_matching_route(
        {QUARANTINE: size(MISSING) > 0, HOUSED: col("censado")}, otherwise=UNHOUSED
    )
    df = df.select(*codes.columns, RANK, missing_fields.alias(MISSING)).withColumn(
        PART, partition_expr
    )

    # The first packed word starts with the territory, so sorting by it helps the many location columns compress.
    df = df.sortWithinPartitions(PART, RANK, packings[PERSONS].words[0])
    df = df.select(
        *alias_fields(unpacked_cols), struct(*codes.columns).alias(CODES), MISSING, PART
    )
    internal_cols = {name: col(name) for name in (CODES, MISSING, PART)}
    df = schema.conform(
        decode_nested_persons(df, codebook, zero_is_missing, **internal_cols),
        list(internal_cols),
    )
    return df.withMetadata(
        CODES, {_PACKINGS: json.dumps([packings[level].settings for level in LEVELS])}
    )


def build_load_rows(
    census: Census, schema: TargetSchema, zero_is_missing: bool
) -> DataFrame:
    """Build the rows that a census load writes."""
    packings = build_packings(
        schema, {level: census.identified(level) for level in LEVELS}
    )
    codes = build_nested_codes(census, packings)
    persons = census.identified(PERSONS)
    return build_stored_rows(
        codes, packings, persons, census.codebook, schema, zero_is_missing
    )


def _with_sort_keys(rows: DataFrame, codebook: Codebook) -> DataFrame:
    """Add the sort key. Files are sorted by published values, so the three clustering columns are decoded early."""
    lookups = {
        "_sexo": description_lookup("sexo"),
        "_p23_est_civil": description_lookup("p23_est_civil"),
    }
    sort_key = struct("_sexo", sentinel_to_unknown(col("edad")), "_p23_est_civil")
    return codebook.codes.look_up(rows, lookups).select(
        *rows.columns, sort_key.alias(RANK)
    )


def build_person_rows(
    census: Census, schema: TargetSchema | None = None, zero_is_missing: bool = True
) -> DataFrame:
    """Build the rows a load would publish, without writing them. Persons missing a required field are excluded."""
    schema = schema or default_schema()
    return (
        build_load_rows(census, schema, zero_is_missing)
        .filter(size(MISSING) == 0)
        .select(*schema.columns.names)
    )


def split_household_sections(
    df: DataFrame, household_sections: Sections | None = None
) -> DataFrame:
    """Split the ``hogar`` struct of published rows into one column per section, using whichever fields it has."""
    columns = df.drop(HOUSEHOLDS.record).columns
    struct_type = df.schema
    for level, sections in ((HOUSEHOLDS, household_sections), (DWELLINGS, None)):
        if level.record in struct_type.names:
            struct_type = struct_type[level.record].dataType
            columns = [
                *columns,
                *split_record(
                    _FIELD_PREFIXES[level][:-1],
                    level.record,
                    sections or _group_fields_by_section(level, struct_type),
                ),
            ]
    return df.select(*columns)


def _group_fields_by_section(level: Level, struct_type: StructType) -> Sections:
    all_sections = {
        **level.sections,
        "general": (*level.sections["general"], *level.further),
    }
    sections = {
        section: [name for name in names if name in struct_type.names]
        for section, names in all_sections.items()
    }
    location_section = {LOCATION: LOCATION} if LOCATION in struct_type.names else {}
    return {
        section: names for section, names in sections.items() if names
    } | location_section
