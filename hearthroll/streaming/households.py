"""Parse and upsert household files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthroll.functions.records import get_sections, split_record
from hearthroll.layout import DWELLINGS, HOUSEHOLDS
from hearthroll.operators.joins import salted_join
from hearthroll.operators.skew import find_hot_keys
from hearthroll.plans.ingest.household_files import (
    LINE_VERSION_COLUMNS,
    get_accepted_lines,
    get_latest_households,
    get_rejected_lines,
)
from hearthroll.plans.load.rejects import QUARANTINE
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.tables import KeyedTable, StoredTable
from hearthroll.sources.census import HOUSEHOLD_LINES, Census
from hearthroll.sources.delimited import parse_lines
from hearthroll.streaming.lookup import UnitLookup
from hearthroll.streaming.runner import Pace, read_feed, run_stream


def stream_household_upsert(
    spark: SparkSession, folder: str, output: str | None = None, trigger: Pace = Pace()
) -> DataFrame:
    """Upsert each household's latest valid line, with its dwelling nested, and return the resulting table.

    Invalid lines are quarantined and never overwrite existing rows. Each batch writes only its own households.
    """
    census = Census(spark, folder)
    output = output_folder(spark, output)
    table = KeyedTable(
        spark, f"{output}/hogares_vigentes", HOUSEHOLDS.key, LINE_VERSION_COLUMNS
    )
    quarantine = StoredTable(spark, f"{output}/{QUARANTINE}/hogares_vigentes")
    dwelling_lookup = UnitLookup(
        census, DWELLINGS, DWELLINGS.values, f"{table.store.location}/consulta"
    )

    def upsert_households(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = get_accepted_lines(batch_df)
        hot_keys = find_hot_keys(accepted_df, DWELLINGS.key)
        table.upsert(
            salted_join(
                get_latest_households(batch_df),
                dwelling_lookup.records(accepted_df),
                DWELLINGS.key,
                hot=hot_keys,
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(upsert_households, batch_df, batch_id),
            partial(quarantine.append, get_rejected_lines(batch_df), batch_id),
        )

    parsed_df = parse_lines(
        read_feed(spark, folder, HOUSEHOLD_LINES, trigger), HOUSEHOLDS
    )
    run_stream(parsed_df, process_batch, table.store, trigger)
    dwelling_columns = split_record(
        "vivienda", "vivienda", get_sections(DWELLINGS, ids=())
    )
    return table.read().select(
        *HOUSEHOLDS.key, "id_linea", *HOUSEHOLDS.values, *dwelling_columns
    )
