"""Person revisions: the merged table and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, unix_micros, when

from hearthroll.functions.keys import is_key_complete, names_where
from hearthroll.layout import PERSONS, REVISION_STAMP
from hearthroll.operators.joins import salted_join
from hearthroll.operators.ordering import with_window_stats
from hearthroll.operators.skew import find_hot_keys
from hearthroll.plans.homes import build_unit_records
from hearthroll.plans.revisions.feed import is_deletion, get_latest_revisions
from hearthroll.session import output_folder
from hearthroll.sinks.tables import KeyedTable
from hearthroll.sources.census import PERSON_REVISIONS, Census


def get_or_create_persons_table(census: Census, location: str) -> KeyedTable:
    """Return the merge target for person revisions, initializing it from the census if it does not exist.

    Each row stores its revision's version columns, and deleted persons remain as tombstones flagged ``borrada``.
    An older revision that arrives in a later merge is therefore ignored, as it would be within a single merge.
    """
    table = KeyedTable(census.spark, location, PERSONS.key, REVISION_STAMP)
    if not table.store.exists():
        revision_defaults = [
            "CAST(NULL AS timestamp) AS emitida",
            "CAST(NULL AS bigint) AS id_revision",
            "false AS borrada",
        ]
        table.upsert(
            census.units(PERSONS).selectExpr(
                *PERSONS.key, *revision_defaults, *PERSONS.values
            )
        )
    return table


def merge_revisions(table: KeyedTable, feed: DataFrame) -> DataFrame:
    """Upsert a full or partial feed in a single write and return the non-deleted persons."""
    table.upsert(get_latest_revisions(feed, PERSONS))
    return table.read().filter(~col("borrada")).select(*PERSONS.columns, "id_revision")


def person_revisions_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the person revision feed's inserts, updates and deletes into a stored table and return that table."""
    census = Census(spark, folder)
    table = get_or_create_persons_table(
        census, f"{output_folder(spark, output)}/personas_revisadas"
    )
    return merge_revisions(table, census.table(PERSON_REVISIONS))


def person_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each revised person, with its validity interval and changed columns (SCD Type 2).

    The first version is compared with the person's census row, and a deletion is treated as all nulls.
    """
    census = Census(spark, folder)
    feed = (
        census.table(PERSON_REVISIONS)
        .filter(is_key_complete(PERSONS.key))
        .withColumn("_issued", unix_micros("emitida"))
    )
    values = when(~is_deletion(), struct(*PERSONS.values))
    revisions = feed.select(
        *PERSONS.key,
        *REVISION_STAMP,
        "_issued",
        is_deletion().alias("borrada"),
        values.alias("valores"),
    ).distinct()
    versions = with_window_stats(
        revisions,
        PERSONS.key,
        ["_issued", "id_revision"],
        carry=struct("emitida", "valores"),
        sample_of=feed,
    )

    census_records = build_unit_records(census, PERSONS, PERSONS.values, wanted=feed)
    with_previous = salted_join(
        versions, census_records, PERSONS.key, hot=find_hot_keys(feed, PERSONS.key)
    ).withColumn(
        "antes",
        when(col("preceding") == 0, col("persona")).otherwise(col("previous.valores")),
    )
    changed_columns = names_where(
        {
            name: expr(f"valores.{name} IS DISTINCT FROM antes.{name}")
            for name in PERSONS.values
        }
    )
    return with_previous.select(
        "id_revision",
        *PERSONS.key,
        (col("preceding") + 1).cast("int").alias("version"),
        col("emitida").alias("desde"),
        col("following.emitida").alias("hasta"),
        "borrada",
        changed_columns.alias("cambios"),
    )
