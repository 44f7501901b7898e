"""Selective query on the clustering columns of the stored person table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthroll.layout import OLD_AGE, PERSONS
from hearthroll.plans.load.job import get_or_load_table
from hearthroll.sinks.catalog import OWN_DATASET


def clustered_table_lookup(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    dataset: str = OWN_DATASET,
    table: str = PERSONS.table,
    sex: str = "Femenino",
    marital_status: str = "En viudez",
    min_age: int = OLD_AGE,
) -> DataFrame:
    """Return matching persons and their living conditions; by default, widowed women aged 65 or over.

    The filter uses the three clustering columns, so data skipping avoids reading nearly all of the stored
    person table. The table is loaded first if it does not exist.
    """
    persons = get_or_load_table(spark, folder, output, dataset, table).read()
    predicate = (
        (col("sexo") == sex)
        & (col("edad") >= min_age)
        & (col("p23_est_civil") == marital_status)
    )
    return persons.filter(predicate).select(
        *PERSONS.key,
        "edad",
        "ubicacion.comuna",
        "hogar.tipologia_hogar",
        "hogar.vivienda.p6_fuente_agua",
    )
