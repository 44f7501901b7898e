"""Previews of the person table that shuffle only small aggregates, never a row per person or key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hearthroll.functions.keys import key_to_string
from hearthroll.functions.numbers import is_age_in_range
from hearthroll.layout import DWELLINGS, HOUSEHOLDS, LEVELS, PERSONS
from hearthroll.sources.census import Census

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# Number of tasks that partially merge a large commune's sketches before the final merge.
_MERGE_PARALLELISM = 32
PERCENTILES = (10, 25, 50, 75, 90)
HEAVY_HITTER_KEYS = {
    "vivienda": DWELLINGS.key,
    "hogar": HOUSEHOLDS.key,
    "comuna": ("comuna",),
}
_NUM_BUCKETS = 4096


def approx_distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of dwellings, households and persons per commune, region and country.

    HyperLogLog sketches are built once per commune and merged for the higher rollup levels.
    """
    persons = Census(spark, folder).identified(PERSONS)
    sketches = (
        persons.withColumn("lane", spark_partition_id() % _MERGE_PARALLELISM)
        .groupBy("region", "comuna", "lane")
        .agg(
            F.count("*").alias("filas"),
            *(
                hll_sketch_agg(xxhash64(*level.key), SKETCH_BITS).alias(level.table)
                for level in LEVELS
            ),
        )
    )
    rollup_df = sketches.rollup("region", "comuna").agg(
        (2 - bit_count(grouping_id())).alias("nivel"),
        F.sum("filas").alias("filas"),
        *(hll_union_agg(level.table).alias(level.table) for level in LEVELS),
    )
    # The estimate of an unmerged sketch depends on insertion order. Merging the sketch
    # with itself makes the estimate depend only on the set of values.
    estimates = (
        hll_sketch_estimate(hll_union(level.table, level.table)).alias(level.table)
        for level in LEVELS
    )
    estimates_df = rollup_df.select("nivel", "region", "comuna", "filas", *estimates)
    # A rollup of empty input has no grand total, so join a placeholder to guarantee the country row.
    country = spark.range(1).select(lit(0).alias("nivel"))
    return estimates_df.join(country, "nivel", "full").fillna(
        0, ["filas", *(level.table for level in LEVELS)]
    )


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute age quartiles and the 10th and 90th percentiles per commune and sex, for box plots.

    With only 86 distinct ages, a histogram is smaller than a quantile sketch and is exact.
    """
    age_counts = (
        Census(spark, folder)
        .identified(PERSONS)
        .filter(is_age_in_range())
        .groupBy("comuna", "sexo", "edad")
        .count()
    )
    window = Window.partitionBy("comuna", "sexo")
    cumulative = age_counts.withColumns(
        {
            "n": F.sum("count").over(window),
            "so_far": F.sum("count").over(window.orderBy("edad")),
        }
    )
    return cumulative.groupBy("comuna", "sexo", "n").agg(
        *(
            expr(
                f"min(edad) FILTER (WHERE 100 * so_far >= {percent} * n) AS p{percent}"
            )
            for percent in PERCENTILES
        )
    )


def approx_heavy_keys(
    spark: SparkSession, folder: str, *, percent: int = 1
) -> DataFrame:
    """Detect skew by finding the dwellings, households and communes with at least ``percent``% of person rows.

    The first pass counts rows per hash bucket for each key type. A heavy hitter's bucket must also reach the
    threshold, and at most 100 buckets per type can at 1%, so the second pass counts only the keys in those buckets.
    """
    persons = Census(spark, folder).rows(PERSONS)
    buckets = {
        key_type: pmod(xxhash64(*key), _NUM_BUCKETS) + index * _NUM_BUCKETS
        for index, (key_type, key) in enumerate(HEAVY_HITTER_KEYS.items())
    }
    bucket_counts = (
        persons.select(explode(array(*buckets.values())).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    total = sum(count for _, count in bucket_counts) // len(HEAVY_HITTER_KEYS)
    heavy_buckets = [
        bucket for bucket, count in bucket_counts if 100 * count >= percent * total
    ]

    # Group on numeric keys, with nulls for columns outside the key type, and convert to strings only at the end.
    columns = (*HOUSEHOLDS.key, "comuna")

    def build_candidate_key(key_type: str) -> Column:
        key = (
            when(lit(name in HEAVY_HITTER_KEYS[key_type]), col(name)).alias(name)
            for name in columns
        )
        return when(
            buckets[key_type].isin(heavy_buckets),
            struct(lit(key_type).alias("tipo"), *key),
        )

    candidates = persons.select(
        inline(array(*map(build_candidate_key, HEAVY_HITTER_KEYS)))
    )
    key_counts = candidates.filter(isnotnull("tipo")).groupBy("tipo", *columns).count()
    key_string = coalesce(
        *(
            when(col("tipo") == key_type, key_to_string(key))
            for key_type, key in HEAVY_HITTER_KEYS.items()
        )
    )
    return key_counts.filter(100 * col("count") >= percent * total).select(
        "tipo",
        key_string.alias("clave"),
        col("count").alias("filas"),
        lit(total).cast("bigint").alias("total"),
    )
