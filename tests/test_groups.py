"""Test per-group deduplication, window statistics and list aggregation against plain Python results."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql.functions import col, count

from hearthroll.operators import lists
from hearthroll.operators.groups import multiset_difference
from hearthroll.operators.ordering import with_window_stats
from hearthroll.operators.picks import latest_row_per_key, min_row_per_key
from hearthroll.plans import hierarchy, load
from tests.compare import sorted_tuples
from tests.inputs import write_input_tables


def test_min_row_per_key_selects_entire_row_with_nulls_first(spark):
    df = spark.sql(
        "VALUES (1, 2, 1), (1, 1, 9), (2, 0, 0), (2, NULL, 5), (NULL, 3, 3) AS t(k, a, b)"
    )
    assert sorted_tuples(min_row_per_key(df, ["k"])) == [
        (None, 3, 3),
        (1, 1, 9),
        (2, None, 5),
    ]
    assert sorted_tuples(min_row_per_key(df, ["k"], ["b"], also=[count("*")])) == [
        (None, 3, 1),
        (1, 9, 2),
        (2, 5, 2),
    ]


def test_latest_row_per_key_treats_null_timestamp_as_oldest(spark):
    df = spark.sql(
        "VALUES ('z', 1, NULL, 9), ('y', 1, 5, 1), ('x', 1, 5, 2) AS t(value, k, day, number)"
    )
    assert sorted_tuples(latest_row_per_key(df, ["k"], ["day", "number"])) == [
        ("x", 1, 5, 2)
    ]


def test_multiset_difference_returns_rows_with_different_counts(spark):
    old_df = spark.sql("VALUES (1), (1), (2), (NULL)")
    new_df = spark.sql("VALUES (1), (2), (3), (NULL)")
    assert sorted_tuples(multiset_difference(old_df, new_df, "old", "new")) == [
        (1, 2, 1),
        (3, 0, 1),
    ]


def test_window_stats_span_range_partitions_of_hot_key(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 + 100 END AS k",
        "nullif(id * 37 % 900 - 450, 0) AS place",
        "id % 4 AS weight",
        "IF(id % 211 < 3, id, NULL) AS rare",
    )
    actual_df = with_window_stats(
        df, ["k"], ["place"], weight=col("weight"), carry=col("rare")
    )

    groups, expected = defaultdict(list), []
    for row in sorted_tuples(df):
        groups[row[0]].append(row)
    for group in groups.values():
        _, _, weights, sparse_values = zip(*group)
        for index, row in enumerate(group):
            previous = next(
                (
                    value
                    for value in reversed(sparse_values[:index])
                    if value is not None
                ),
                None,
            )
            following = next(
                (value for value in sparse_values[index + 1 :] if value is not None),
                None,
            )
            expected.append(
                (*row, sum(weights[:index]), sum(weights), previous, following)
            )
    assert sorted_tuples(actual_df) == expected


def test_cogroup_collects_million_row_key_into_one_sorted_list(spark, as_if_skewed):
    left_df = spark.range(1_050_010).selectExpr(
        "IF(id < 1050000, NULL, id) AS k", "-id AS a"
    )
    right_df = spark.sql("VALUES (bigint(NULL), 1), (3, 2) AS t(k, b)")
    grouped_df = lists.cogroup({"left": left_df, "right": right_df}, ["k"]).filter(
        "k IS NULL OR k = 3"
    )
    assert sorted_tuples(
        grouped_df.selectExpr(
            "k", "left.a = sequence(-1049999L, 0L) AS whole", "right.b"
        )
    ) == [(None, True, [1]), (3, False, [2])]


def test_list_aggregation_jobs_return_one_row_per_hot_key(spark, tmp_path, as_if_large):
    regions = [None, *[1] * 2_000, *range(2, 700)]
    input_dir = write_input_tables(
        tmp_path,
        viviendas=[(5, region) for region in reversed(regions)],
        hogares=[(1, 6, region) for region in reversed(regions)],
        personas=[(7, 1, 1, region) for region in reversed(regions)],
    )
    for job, column, expected in (
        (load.dwellings_without_household, "viviendas_claves", [(5, regions)]),
        (load.households_without_person, "hogar_claves", [(6, regions)]),
        (
            hierarchy.dwelling_household_cogroup,
            "hogares_claves",
            [(5, []), (6, regions)],
        ),
        (hierarchy.household_rosters, "personas_claves", [(7, regions)]),
    ):
        assert (
            sorted_tuples(
                job(spark, input_dir).select("id_vivienda", f"{column}.region")
            )
            == expected
        )
