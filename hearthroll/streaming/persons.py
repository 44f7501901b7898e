"""Decode person revisions as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from hearthroll.functions.keys import is_key_complete, null_key_names
from hearthroll.functions.records import alias_fields
from hearthroll.layout import HOUSEHOLDS, PERSONS
from hearthroll.operators.codebook import description_lookup
from hearthroll.operators.joins import salted_join
from hearthroll.operators.skew import find_hot_keys
from hearthroll.plans.load.person_rows import decode_person
from hearthroll.plans.load.rejects import QUARANTINE
from hearthroll.plans.revisions.feed import is_deletion
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.tables import StoredTable
from hearthroll.sources.census import PERSON_REVISIONS, Census
from hearthroll.streaming.history import ordered_table, deduplicate_against_table
from hearthroll.streaming.lookup import UnitLookup
from hearthroll.streaming.runner import Pace, read_feed, run_stream


def stream_person_decode(
    spark: SparkSession, folder: str, output: str | None = None, trigger: Pace = Pace()
) -> DataFrame:
    """Append deduplicated, decoded person revisions with their household type to a table, and return the table.

    Revisions with a null key column are quarantined, and deletions are skipped.
    """
    census = Census(spark, folder)
    output = output_folder(spark, output)
    table = ordered_table(spark, f"{output}/revisiones_decodificadas", "id_revision")
    quarantine = ordered_table(
        spark, f"{output}/{QUARANTINE}/{PERSON_REVISIONS}", "id_revision"
    )
    household_lookup = UnitLookup(
        census, HOUSEHOLDS, ["tipologia_hogar"], f"{table.location}/consulta"
    )
    has_complete_key = is_key_complete(PERSONS.key)

    def append_valid(batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = batch_df.filter(has_complete_key & ~is_deletion()).select(
            "id_revision", "emitida", *PERSONS.columns
        )
        hot_keys = find_hot_keys(upserts_df, HOUSEHOLDS.key)
        enriched_df = salted_join(
            _filter_new_revisions(upserts_df, table),
            household_lookup.records(upserts_df),
            HOUSEHOLDS.key,
            hot=hot_keys,
        )
        table.append(_decode_revisions(enriched_df, census), batch_id)

    def quarantine_invalid(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = _filter_new_revisions(
            batch_df.filter(~has_complete_key), quarantine
        )
        quarantine.append(
            rejected_df.withColumn("faltan", null_key_names(PERSONS.key)), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(append_valid, batch_df, batch_id),
            partial(quarantine_invalid, batch_df, batch_id),
        )

    # Notes can be long, so keep them only for quarantined rows.
    feed_df = read_feed(spark, folder, PERSON_REVISIONS, trigger).withColumn(
        "nota", when(~has_complete_key, col("nota"))
    )
    run_stream(feed_df, process_batch, table, trigger)
    return table.read()


def _filter_new_revisions(revisions_df: DataFrame, table: StoredTable) -> DataFrame:
    return deduplicate_against_table(
        revisions_df, table, ["id_revision"], "id_revision"
    )


def _decode_revisions(revisions_df: DataFrame, census: Census) -> DataFrame:
    decoded_df, person_fields = decode_person(revisions_df, census.codebook)
    enriched_df = census.codebook.codes.look_up(
        decoded_df, {"type": description_lookup("hogar.tipologia_hogar")}
    )
    household_type = when(isnotnull("hogar"), col("type")).alias("tipologia_hogar")
    return enriched_df.select(
        "id_revision", "emitida", *alias_fields(person_fields), household_type
    )
