"""Tests that dictionary lookups return the same results with inlined literals and with joins."""

from __future__ import annotations

from pyspark.sql.functions import lit

from hearthroll.operators import lookup
from hearthroll.operators.codebook import description_lookup
from hearthroll.operators.lookup import Dictionary, Lookup
from hearthroll.plans.hierarchy import households_with_dwelling
from tests.compare import assert_matches_reference_sql, sorted_tuples

ENTRIES_SQL = """VALUES
    ('code', '1', 'one'), ('code', '1', 'One'), ('code', '-99', 'no answer'), ('code', '2', NULL),
    ('code', '07', 'padded'), ('code', '0:85', 'range'), ('code', 'NA', 'not asked'), ('other', '3', 'elsewhere')
"""


def test_numeric_codes_match_only_canonical_strings(spark, either_way):
    df = spark.sql("VALUES (NULL), (-99), (1), (1), (2), (3), (7) AS t(code)")
    lookups = {
        "text": description_lookup("code"),
        "strict": description_lookup("code", null_code=None),
    }
    assert sorted_tuples(Dictionary(spark.sql(ENTRIES_SQL)).look_up(df, lookups)) == [
        (None, "not asked", None),
        (-99, "no answer", "no answer"),
        (1, "one", "one"),
        (1, "one", "one"),
        (2, None, None),
        (3, "3", "3"),
        (7, "7", "7"),
    ]


def test_string_codes_match_exactly(spark, either_way):
    df = spark.sql("VALUES (' 1'), ('07'), ('2'), ('NA'), ('na') AS t(code)")
    decoded_df = Dictionary(spark.sql(ENTRIES_SQL)).look_up(
        df, {"text": description_lookup("code")}
    )
    assert sorted_tuples(decoded_df) == [
        (" 1", " 1"),
        ("07", "padded"),
        ("2", None),
        ("NA", "not asked"),
        ("na", "na"),
    ]


def test_lookup_handles_many_codes(spark, either_way):
    entries_df = spark.range(-300, 300, 3).selectExpr(
        "'id'", "string(id)", "concat('place ', id)"
    )
    decoded_df = Dictionary(entries_df).look_up(
        spark.range(-300, 300), {"name": Lookup("id", "id", lit("?"))}
    )
    assert sorted_tuples(decoded_df) == [
        (code, "?" if code % 3 else f"place {code}") for code in range(-300, 300)
    ]


def test_lookup_handles_skewed_codes_when_dictionary_is_too_large_to_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "INLINE_CHARACTERS", 10)
    df = spark.range(300).selectExpr("IF(id < 200, 1, nullif(id % 4, 0)) AS code")
    decoded_df = Dictionary(spark.sql(ENTRIES_SQL)).look_up(
        df, {"code": description_lookup("code")}
    )
    assert sorted_tuples(decoded_df.groupBy("code").count()) == [
        (None, 25),
        ("3", 25),
        ("not asked", 25),
        ("one", 225),
    ]


def test_decodes_nested_records(spark, awkward, either_way):
    assert_matches_reference_sql(
        households_with_dwelling, households_with_dwelling(spark, awkward), awkward
    )
