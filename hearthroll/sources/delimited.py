"""Parse raw ``;``-delimited microdata lines against a level's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    replace,
    size,
    split,
    substring_index,
    trim,
)

from hearthroll.functions.keys import is_key_complete
from hearthroll.layout import NOT_ASKED, Level, column_type
from hearthroll.operators.groups import first_matching_route

ACCEPTED = "ok"
# Matches an integer, NA or an empty field, optionally space-padded. A cast alone would accept "+5" and tabs.
_FIELD_PATTERN = rf" *+(?:-?[0-9]++|{NOT_ASKED})? *+"


def parse_lines(lines_df: DataFrame, level: Level) -> DataFrame:
    """Parse ``texto`` into the level's main columns and an ``estado`` status. Malformed lines never raise.

    ``estado`` is the first match among blank, header, field_count, bad_value (not an integer, or
    overflows its column type), missing_id and ok. The parsed columns are null unless the status is ok.
    """
    field_count = len(level.columns)
    # After stripping spaces and NA, each field of a well-formed line is numeric or empty. Failed casts are
    # slow, so skip the cast for empty fields.
    stripped_line = replace(replace("_line", lit(" ")), lit(NOT_ASKED))
    cleaned_df = lines_df.withColumn("_line", replace("texto", lit("\r")))
    split_df = cleaned_df.withColumn(
        "_bare", split(stripped_line, ";", field_count + 1)
    )
    field_exprs = {
        name: f"get(_bare, {index})" for index, name in enumerate(level.columns)
    }
    cast_exprs = (
        f"IF({expr} = '', NULL, try_cast({expr} AS {column_type(name)})) {name}"
        for name, expr in field_exprs.items()
    )
    typed_df = split_df.selectExpr("*", *cast_exprs)
    overflow_expr = " OR ".join(
        f"({name} IS NULL AND {expr} != '')" for name, expr in field_exprs.items()
    )
    status = first_matching_route(
        {
            "blank": trim("_line") == "",
            "header": trim(substring_index("_line", ";", 1)) == level.columns[0],
            "field_count": size("_bare") != field_count,
            "bad_value": ~col("_line").rlike(
                rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{field_count - 1}}}\z"
            )
            | F.expr(overflow_expr),
            "missing_id": ~is_key_complete(level.key),
        },
        otherwise=ACCEPTED,
    )
    # The explode blocks predicate pushdown. Without it, a filter on estado would re-evaluate the split for
    # every field it references.
    classified_df = typed_df.select(
        *lines_df.columns, *level.columns, explode(array(status)).alias("estado")
    )
    return classified_df.selectExpr(
        *lines_df.columns,
        "estado",
        *(
            f"IF(estado = '{ACCEPTED}', {name}, NULL) AS {name}"
            for name in level.columns
        ),
    )
