"""Daily ingestion metrics for the two revision feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, unix_micros

from hearthroll.functions.numbers import floor_div
from hearthroll.plans.revisions.feed import is_deletion
from hearthroll.session import output_folder
from hearthroll.sinks.tables import StoredTable
from hearthroll.streaming.history import ordered_table, deduplicate_against_table
from hearthroll.streaming.runner import (
    MICROS_PER_SECOND,
    REVISION_KEY,
    Pace,
    read_both_feeds,
    run_stream,
)

_MICROS_PER_DAY = 24 * 3600 * MICROS_PER_SECOND


def stream_daily_intake(
    spark: SparkSession, folder: str, output: str | None = None, trigger: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of revision, deletion and lateness metrics per feed, UTC issue date and region.

    A revision is late if it arrives more than 24 hours after it was issued; it still updates the row for its issue
    date. The stream is stateless: each batch appends unseen revisions to a log and adds them to the totals.
    Both writes are idempotent by batch ID, so a failure between them cannot cause double counting.
    """
    output = output_folder(spark, output)
    revision_log = ordered_table(spark, f"{output}/revisiones_contadas", "id_revision")
    totals = StoredTable(spark, f"{output}/ingreso_diario")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision_log.append(
            deduplicate_against_table(
                batch_df, revision_log, REVISION_KEY, "id_revision"
            ),
            batch_id,
        )
        new_df = revision_log.read_last().drop("id_revision")
        daily_totals_df = (
            (totals.read().unionByName(new_df) if totals.exists() else new_df)
            .groupBy("fuente", "dia", "region")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("revisiones", "bajas", "tardias")
                ),
                F.max("demora_maxima").alias("demora_maxima"),
            )
        )
        totals.replace(daily_totals_df, batch_id)

    issued_micros = unix_micros("emitida")
    delay_micros = unix_micros("recibida") - issued_micros
    revisions_df = read_both_feeds(
        spark, folder, trigger, "emitida", "recibida", "accion", "region"
    ).select(
        *REVISION_KEY,
        date_from_unix_date(
            floor_div(issued_micros, _MICROS_PER_DAY).cast("int")
        ).alias("dia"),
        "region",
        lit(1).alias("revisiones"),
        is_deletion().cast("int").alias("bajas"),
        (delay_micros > _MICROS_PER_DAY).cast("int").alias("tardias"),
        floor_div(delay_micros, MICROS_PER_SECOND).alias("demora_maxima"),
    )
    run_stream(revisions_df, process_batch, totals, trigger)
    return totals.read()
