"""Join the two feeds into visits: revisions of a person and their dwelling issued within an hour of each other.

Spark's stream-stream outer join requires a watermark, which would drop late-arriving revisions. Instead,
each micro-batch is joined to the stored revision history, reading only the time range that overlaps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, sequence, unix_micros

from hearthroll.functions.numbers import floor_div
from hearthroll.layout import DWELLINGS
from hearthroll.operators.joins import salted_join
from hearthroll.session import output_folder
from hearthroll.sinks.tables import StoredTable
from hearthroll.streaming.history import (
    ordered_table,
    read_overlapping_range,
    deduplicate_against_table,
)
from hearthroll.streaming.runner import (
    MICROS_PER_SECOND,
    REVISION_KEY,
    Pace,
    read_both_feeds,
    run_stream,
)

VISIT_WINDOW_MICROS = 3600 * MICROS_PER_SECOND


def stream_visit_match(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Left join person revisions to the dwelling revisions of the same visit, then store and return the result.

    ``segundos`` is the person revision's issue time minus the dwelling revision's, in seconds.
    """
    output = output_folder(spark, output)
    history = ordered_table(spark, f"{output}/revisiones_vistas", "issued")
    matches = StoredTable(spark, f"{output}/visitas")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_against_table(
            batch_df, history, REVISION_KEY, "issued"
        ).withColumn("batch", lit(batch_id))
        history.append(new_df.sortWithinPartitions("issued"), batch_id)
        matches.append(
            _find_new_matches(
                read_overlapping_range(
                    history, batch_df, "issued", VISIT_WINDOW_MICROS
                ),
                batch_id,
            ),
            batch_id,
        )

    revisions = read_both_feeds(
        spark, folder, trigger_config, *DWELLINGS.key, "emitida"
    )
    stream_df = revisions.withColumn("issued", unix_micros("emitida")).drop("emitida")
    run_stream(stream_df, write_batch, matches, trigger_config)
    return current_matches(matches.read())


def current_matches(stored_df: DataFrame) -> DataFrame:
    """Return the stored rows, excluding unmatched rows superseded by a match in a later batch."""
    is_unmatched = isnull("revision_vivienda")
    late_match_ids = stored_df.filter("posterior").select("revision_persona").distinct()
    unmatched_df = stored_df.filter(is_unmatched).join(
        late_match_ids, "revision_persona", "left_anti"
    )
    return stored_df.filter(~is_unmatched).unionByName(unmatched_df).drop("posterior")


def _find_new_matches(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Join new person revisions to all dwelling revisions, and earlier person revisions to new dwelling revisions."""
    new_df = history_df.filter(col("batch") == batch_id)
    earlier_df = history_df.filter(col("batch") < batch_id)
    new_person_matches = _join_by_dwelling_and_hour(
        new_df, history_df, "left"
    ).withColumn("posterior", lit(False))
    return new_person_matches.unionByName(
        _join_by_dwelling_and_hour(earlier_df, new_df, "inner").withColumn(
            "posterior", lit(True)
        )
    )


def _join_by_dwelling_and_hour(
    person_source_df: DataFrame, dwelling_source_df: DataFrame, how: str
) -> DataFrame:
    """Join on dwelling key and hour bucket, so that only revisions in the same or adjacent hours are compared."""
    hour_bucket = floor_div(col("issued"), VISIT_WINDOW_MICROS)
    persons = person_source_df.filter("fuente = 'personas'").select(
        col("id_revision").alias("revision_persona"),
        *DWELLINGS.key,
        "issued",
        hour_bucket.alias("hour"),
    )
    dwellings = dwelling_source_df.filter("fuente = 'viviendas'").select(
        col("id_revision").alias("revision_vivienda"),
        *DWELLINGS.key,
        col("issued").alias("dwelling_issued"),
        explode(sequence(hour_bucket - 1, hour_bucket + 1)).alias("hour"),
    )
    gap_micros = col("issued") - col("dwelling_issued")
    joined = salted_join(
        persons,
        dwellings,
        [*DWELLINGS.key, "hour"],
        how,
        condition=F.abs(gap_micros) <= VISIT_WINDOW_MICROS,
    )
    return joined.select(
        "revision_persona",
        "revision_vivienda",
        *DWELLINGS.key,
        floor_div(gap_micros, MICROS_PER_SECOND).alias("segundos"),
    )
