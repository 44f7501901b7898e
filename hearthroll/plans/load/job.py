"""Main load job: read an input folder and publish the person table with its audit outputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthroll.layout import LEVELS, PERSONS
from hearthroll.plans.load.leftovers import (
    write_dwelling_errors,
    write_household_errors,
)
from hearthroll.plans.load.monitoring import (
    find_hot_keys,
    count_join_keys,
    compute_stage_counters,
)
from hearthroll.plans.load.person_rows import (
    PARTS,
    split_household_sections,
    default_schema,
    build_load_rows,
    build_person_rows,
)
from hearthroll.plans.load.person_table import DICTIONARIES, PersonTable, row_folders
from hearthroll.plans.load.rejects import QUARANTINE, write_rejects
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.catalog import OWN_DATASET
from hearthroll.sinks.files import write_dictionaries, write_json_lines
from hearthroll.sinks.versions import Version
from hearthroll.sources.census import Census
from hearthroll.sources.target_schema import TargetSchema

SIDE_OUTPUTS = ("errores", QUARANTINE, "informe")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadConfig:
    """Source, destination and options for a load.

    ``schema_path`` points to a JSON target schema. It defaults to the schema in the input location, then to
    the built-in one. ``suffix`` is appended to the names of the three Parquet inputs. ``operation_type``
    filters to a single ``tipo_operativo``, for trial runs. If ``zero_is_missing`` is false, a declared
    household count of 0 is preserved.
    """

    dataset: str
    table: str
    input_location: str
    output_location: str
    schema_path: str | None = None
    suffix: str = ""
    operation_type: int | None = None
    zero_is_missing: bool = True


@dataclass(frozen=True)
class LoadReport:
    table: PersonTable
    version: Version
    counters: dict[str, int] = field(default_factory=dict)
    hot_keys: list[dict] = field(default_factory=list)


def read_validated_census(
    spark: SparkSession, folder: str, suffix: str, operation_type: int | None
) -> Census:
    """Read and validate the census inputs, optionally filtering by operation type."""
    row_filter = (
        None if operation_type is None else col("tipo_operativo") == operation_type
    )
    return Census(spark, folder, suffix=suffix, keep=row_filter, verify=True)


def run_load(
    spark: SparkSession,
    config: LoadConfig,
    schema: TargetSchema | None = None,
    side_outputs: bool = True,
) -> LoadReport:
    """Replace the data and schema of ``dataset.table`` with nested person rows built from the input location.

    The rows, both error outputs, the quarantine and the run report are written to a new version. It is
    published last, after its person count has been reconciled with the input. If the run fails earlier
    or the counts differ, readers continue to see the previous version.
    """
    table = PersonTable(spark, config.output_location, config.dataset, config.table)
    schema = schema or _find_input_schema(spark, config) or default_schema()
    census = read_validated_census(
        spark, config.input_location, config.suffix, config.operation_type
    )
    persons = census.identified(PERSONS)
    # Build the plan before writing, so an invalid input or schema fails without touching the outputs.
    load_df = build_load_rows(census, schema, config.zero_is_missing)

    settings = {
        "schema": schema.text,
        "suffix": census.suffix,
        "operation_type": config.operation_type,
        "zero_is_missing": config.zero_is_missing,
    }
    draft = table.history.draft(
        [*row_folders(PARTS), DICTIONARIES, *(SIDE_OUTPUTS if side_outputs else ())],
        settings,
    )
    write_tasks = (
        partial(table.write, draft, load_df),
        partial(write_dictionaries, census, draft.path(DICTIONARIES)),
    )
    if not side_outputs:
        expected_count, written_count, _ = run_concurrently(
            spark, persons.count, *write_tasks
        )
        table.publish(draft, written_count, expected_count)
        return LoadReport(table, draft)

    reject_tasks = (
        partial(write_rejects, census, level, draft.folder) for level in LEVELS
    )
    diagnostics_task = partial(_write_join_diagnostics, census, draft.folder)
    (counters, hot_keys), written_count, *_ = run_concurrently(
        spark, diagnostics_task, *write_tasks, *reject_tasks
    )
    table.publish(draft, written_count, counters["persons_written"])
    log.info("Loaded %s.%s: %s", config.dataset, config.table, counters)
    log.info(
        "Rows of the hottest join keys: %s",
        {key["clave"]: key["filas"] for key in hot_keys},
    )
    return LoadReport(table, draft, counters, hot_keys)


def _find_input_schema(spark: SparkSession, config: LoadConfig) -> TargetSchema | None:
    if config.schema_path:
        return TargetSchema.read(spark, config.schema_path)
    return TargetSchema.find(spark, config.input_location)


def _write_join_diagnostics(
    census: Census, output: str
) -> tuple[dict[str, int], list[dict]]:
    """Write the error outputs, counters and hot keys, all derived from the same two join key aggregations."""
    by_dwelling, by_household = join_counts = count_join_keys(census)
    for key_counts in join_counts:
        key_counts.counts.persist()
    try:
        counters = write_json_lines(
            compute_stage_counters(*join_counts), f"{output}/informe/contadores"
        ).collect()
        hot_keys, *_ = run_concurrently(
            census.spark,
            lambda: write_json_lines(
                find_hot_keys(*join_counts), f"{output}/informe/claves_calientes"
            ).collect(),
            partial(write_dwelling_errors, census, by_dwelling, output),
            partial(write_household_errors, census, by_household, output),
        )
    finally:
        for key_counts in join_counts:
            key_counts.counts.unpersist()
    return dict(sorted(counters)), [row.asDict() for row in sorted(hot_keys)]


def get_or_load_table(
    spark: SparkSession, folder: str, output: str | None, dataset: str, name: str
) -> PersonTable:
    """Return the person table under ``output``, loading it from ``folder`` first if it does not exist."""
    config = LoadConfig(dataset, name, folder, output_folder(spark, output))
    table = PersonTable(spark, config.output_location, dataset, name)
    return (
        table if table.exists() else run_load(spark, config, side_outputs=False).table
    )


def census_table_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    dataset: str = OWN_DATASET,
    table: str = PERSONS.table,
) -> DataFrame:
    """Run the full load and return the written table, with the household and dwelling structs split by section."""
    return split_household_sections(
        run_load(
            spark, LoadConfig(dataset, table, folder, output_folder(spark, output))
        ).table.read()
    )


def person_table_schema_change(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    dataset: str = OWN_DATASET,
    table: str = PERSONS.table,
    suffix: str = "",
    schema: str = "",
) -> DataFrame:
    """Reload the person table with a new target schema, expire its older versions, and return the new one.

    The schema comes from the JSON file ``schema``, falling back to the one in the input folder and then to
    the bundled revised schema. The revised schema drops religion and the household's location, adds schooling
    and the dwelling's area, makes ``cant_per`` a string and requires ``edad``. If the table does not exist,
    it is first published with the default schema.
    """
    config = LoadConfig(
        dataset, table, folder, output_folder(spark, output), schema or None, suffix
    )
    new_schema = _find_input_schema(spark, config) or default_schema(
        "person_table_revised"
    )
    if not PersonTable(spark, config.output_location, dataset, table).exists():
        # Building the plan rejects a schema that is incompatible with the inputs before either version is written.
        build_person_rows(
            read_validated_census(spark, folder, suffix, None), new_schema
        )
        run_load(spark, config, default_schema())
    reloaded_table = run_load(spark, config, new_schema).table
    log.info("No longer needed: %s", reloaded_table.expire())
    return split_household_sections(reloaded_table.read())
