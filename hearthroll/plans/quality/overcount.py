"""Detection of households that may have been counted at two addresses, which key checks cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64

from hearthroll.layout import HOUSEHOLDS, PERSONS, PRIVATE
from hearthroll.operators.joins import salted_join
from hearthroll.session import materialize
from hearthroll.sources.census import Census

# Columns expected to match across two interviews of the same person.
MATCH_COLUMNS = (
    "comuna",
    "parentesco",
    "sexo",
    "edad",
    "p23_est_civil",
    "p25_lug_nacimiento_rec",
)
_SIGNATURE_COLUMNS = ("miembros", "first_sum", "second_sum")


def households_counted_twice(
    spark: SparkSession, folder: str, *, min_members: int = 1
) -> DataFrame:
    """Return private households whose members match another's one-to-one, as candidates for field verification.

    Each row includes the size of its duplicate group (``iguales``) and the group's minimum key (``grupo``).
    Small households often match by chance; filter on ``miembros``, or exclude them with ``min_members``.

    Households are grouped by an order-independent signature made of two sums of 64-bit member hashes,
    which avoids pairwise comparisons and collecting members into lists.
    """
    persons = Census(spark, folder).units(PERSONS, "tipo_operativo", *MATCH_COLUMNS)
    hash_cols = [expr for name in MATCH_COLUMNS for expr in (isnull(name), col(name))]
    households = (
        persons.filter(col("tipo_operativo") == PRIVATE)
        .groupBy(*HOUSEHOLDS.key)
        .agg(
            count("*").alias("miembros"),
            *(
                F.sum(xxhash64(lit(name), *hash_cols).cast("decimal(28,0)")).alias(name)
                for name in _SIGNATURE_COLUMNS[1:]
            ),
        )
    )
    signatures = materialize(households.filter(col("miembros") >= min_members))

    groups = signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
        count("*").alias("iguales"), F.min(struct(*HOUSEHOLDS.key)).alias("grupo")
    )
    duplicates = salted_join(
        signatures, groups.filter(col("iguales") > 1), _SIGNATURE_COLUMNS, "inner"
    )
    return duplicates.select(*HOUSEHOLDS.key, "miembros", "iguales", "grupo")
