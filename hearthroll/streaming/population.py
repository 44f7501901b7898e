"""Streaming population counts per commune, updated as revisions insert, move and delete persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from hearthroll.functions.keys import is_key_complete
from hearthroll.layout import PERSONS, REVISION_STAMP
from hearthroll.operators.joins import prefilter_by_keys
from hearthroll.operators.picks import latest_row_per_key
from hearthroll.plans.revisions.feed import get_latest_revisions
from hearthroll.session import output_folder
from hearthroll.sinks.tables import StoredTable
from hearthroll.sources.census import PERSON_REVISIONS, Census
from hearthroll.streaming.lookup import UnitLookup
from hearthroll.streaming.runner import Pace, read_feed, run_stream

_COUNT_COLUMNS = ("inicial", "entradas", "salidas")


def stream_commune_population(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of each commune's census population, current population, inflow and outflow.

    The census is aggregated once. Each micro-batch then appends its moves to a log and applies their deltas
    to the counts. Both writes are idempotent by batch id, so a restart between them applies nothing twice.
    Compacting the log keeps only the latest move per person.
    """
    census = Census(spark, folder)
    output = output_folder(spark, output)
    counts = StoredTable(spark, f"{output}/poblacion_comunal")
    move_log = StoredTable(
        spark,
        f"{output}/traslados",
        lambda df: latest_row_per_key(df, PERSONS.key, ["stamp"]),
    )
    person_lookup = UnitLookup(
        census, PERSONS, ["comuna"], f"{counts.location}/consulta"
    )
    if not counts.exists():
        counts.replace(
            _aggregate_totals(
                person_lookup.units.selectExpr(
                    "comuna", "1 AS inicial", "0 AS entradas", "0 AS salidas"
                )
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not move_log.has_batch(batch_id):
            move_log.append(_detect_moves(batch_df, move_log, person_lookup), batch_id)
        counts.replace(
            _aggregate_totals(
                counts.read()
                .drop("actual")
                .unionByName(_compute_count_deltas(move_log.read_last()))
            ),
            batch_id,
        )

    feed = read_feed(spark, folder, PERSON_REVISIONS, pace).filter(
        is_key_complete(PERSONS.key)
    )
    revisions = feed.select(*PERSONS.key, *REVISION_STAMP, "accion", "comuna")
    run_stream(revisions, write_batch, counts, pace)
    return counts.read()


def _detect_moves(
    batch_df: DataFrame, move_log: StoredTable, person_lookup: UnitLookup
) -> DataFrame:
    """Return each person's latest revision in the batch, if newer than any logged one, with three locations.

    ``origin`` is the census location, ``before`` the location before the revision and ``after`` the new one.
    A location is a struct with a nullable commune; the struct itself is null when the person does not exist.
    """
    key_columns = list(PERSONS.key)
    latest_revisions = get_latest_revisions(batch_df, PERSONS, ["comuna"]).select(
        *key_columns,
        struct(*REVISION_STAMP).alias("stamp"),
        when(~col("borrada"), struct("comuna")).alias("after"),
    )
    origins = person_lookup.records(batch_df).withColumnRenamed(
        PERSONS.record, "origin"
    )
    moves = latest_revisions.join(origins, key_columns, "left")
    if not move_log.exists():
        return moves.withColumn("before", col("origin"))

    previous_moves = (
        prefilter_by_keys(move_log.read(), batch_df, key_columns)
        .groupBy(*key_columns)
        .agg(F.max(struct("stamp", "after")).alias("held"))
    )
    newer_moves = moves.join(previous_moves, key_columns, "left").filter(
        "held IS NULL OR stamp > held.stamp"
    )
    return newer_moves.withColumn(
        "before", expr("IF(held IS NULL, origin, held.after)")
    ).drop("held")


def _compute_count_deltas(moves: DataFrame) -> DataFrame:
    """Compute inflow and outflow deltas: -1 for ``before`` and +1 for ``after``, where they differ from ``origin``."""
    signed_locations = moves.selectExpr(
        "origin", "stack(2, before, -1, after, 1) AS (place, sign)"
    )
    changed_locations = signed_locations.filter("place IS DISTINCT FROM origin")
    deltas = changed_locations.selectExpr(
        "stack(2, place, sign, 0, origin, 0, sign) AS (place, entradas, salidas)"
    )
    return deltas.filter("place IS NOT NULL").selectExpr(
        "place.comuna", "0 AS inicial", "entradas", "salidas"
    )


def _aggregate_totals(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("comuna").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.withColumn("actual", expr("inicial + entradas - salidas")).filter(
        "inicial > 0 OR actual > 0"
    )
