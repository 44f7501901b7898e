"""Parse manually edited dictionary editions from numbered raw lines (``numero``, ``texto``).

The line with the lowest number is the header. For duplicate keys the last line takes precedence, as
the file's editor would expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    translate,
    trim,
    when,
)

from hearthroll.layout import DIVISIONS
from hearthroll.operators.groups import first_matching_route
from hearthroll.operators.picks import latest_row_per_key

CODE_FIELDS = ("campo", "codigo", "descripcion")
TERRITORY_FIELDS = ("codigo", "division", "territorio")

# Manual editing can introduce zero-width spaces and carriage returns.
_INVISIBLE_CHARS = "\N{ZERO WIDTH SPACE}\r"
# Matches a quoted or unquoted CSV value. Possessive quantifiers avoid a stack overflow on very long lines.
_CSV_VALUE_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_VALUE_PATTERN},{_CSV_VALUE_PATTERN},{_CSV_VALUE_PATTERN}\z"
)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary file as lines numbered from 1. Numbering requires reading the file as a single record."""
    lines = split(regexp_replace("value", r"\n\z", ""), "\n")
    numbered_df = spark.read.text(path, wholetext=True).select(
        posexplode(lines).alias("index", "texto")
    )
    return numbered_df.select(
        (col("index") + 1).cast("bigint").alias("numero"), "texto"
    )


def parse_code_lines(lines_df: DataFrame) -> DataFrame:
    """Each ``campo;codigo;descripcion`` line with its ``estado``: blank, malformed or ok.

    Quotes are plain text, so a ``;`` in a description makes the line malformed. The three fields are
    null unless the line is ok; the description may be null even then.
    """
    text = _strip_invisible_chars()
    parts = split(text, ";", len(CODE_FIELDS) + 1)
    fields = {
        name: nullif(trim(get(parts, index)), lit(""))
        for index, name in enumerate(CODE_FIELDS)
    }
    is_malformed = (
        (size(parts) != len(CODE_FIELDS)) | isnull("campo") | isnull("codigo")
    )
    status = first_matching_route(
        {"blank": trim(text) == "", "malformed": is_malformed}, otherwise="ok"
    )
    parsed_df = _drop_header(lines_df).withColumns(fields).withColumn("estado", status)
    return parsed_df.withColumns(
        {name: when(col("estado") == "ok", col(name)) for name in CODE_FIELDS}
    )


def build_code_edition(lines_df: DataFrame) -> DataFrame:
    """Build the code dictionary from the last valid line for each ``campo`` and ``codigo``."""
    valid_df = (
        parse_code_lines(lines_df)
        .filter(col("estado") == "ok")
        .select("numero", *CODE_FIELDS)
    )
    return latest_row_per_key(valid_df, ["campo", "codigo"], ["numero"]).select(
        *CODE_FIELDS
    )


def parse_territory_lines(lines_df: DataFrame) -> DataFrame:
    """Each ``codigo,division,territorio`` line with its three values and whether it is ``valida``.

    A value wholly in double quotes may hold commas and doubled quotes; any other quote spoils the line.
    """

    def extract_field(group: int) -> Column:
        raw_value = regexp_extract(_strip_invisible_chars(), _CSV_LINE_PATTERN, group)
        unquoted = regexp_replace(raw_value, r'\A"|"\z', "")
        return trim(replace(unquoted, lit('""'), lit('"')))

    is_valid = (
        col("codigo").rlike(r"\A[0-9]+\z")
        & col("division").isin(*DIVISIONS.values())
        & (col("territorio") != "")
    )
    fields = {
        name: extract_field(group)
        for group, name in enumerate(TERRITORY_FIELDS, start=1)
    }
    return _drop_header(lines_df).withColumns(fields).withColumn("valida", is_valid)


def build_territory_edition(lines_df: DataFrame) -> DataFrame:
    """Build the territory dictionary from the last valid line for each ``codigo`` and ``division``."""
    valid_df = (
        parse_territory_lines(lines_df)
        .filter("valida")
        .select("numero", *TERRITORY_FIELDS)
    )
    return latest_row_per_key(valid_df, ["codigo", "division"], ["numero"]).select(
        *TERRITORY_FIELDS
    )


def _strip_invisible_chars() -> Column:
    return translate("texto", _INVISIBLE_CHARS, "")


def _drop_header(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("numero") > lines_df.select(F.min("numero")).scalar())
