"""Decode census codes into descriptions and territory names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from hearthroll.functions.records import (
    Fields,
    without_wholestage_codegen,
    alias_fields,
    nullable_struct,
)
from hearthroll.layout import DIVISIONS, LOCATION, NO_NAME, NOT_ASKED, TERRITORY, Level
from hearthroll.operators.lookup import Dictionary, Lookup


def description_lookup(source: str, null_code: str | None = NOT_ASKED) -> Lookup:
    """Build a lookup for a coded column's description, falling back to the code as a string.

    ``source`` may be a nested field; the last part of its path is used as the dictionary's ``campo``.
    """
    return Lookup(
        source.rpartition(".")[2], source, col(source).cast("string"), null_code
    )


def territory_name_lookup(source: str, level: str) -> Lookup:
    """Build a lookup for a territory name at ``level`` (region, provincia or comuna), falling back to ``S/I``."""
    return Lookup(DIVISIONS[level], source, lit(NO_NAME))


class Codebook:
    """Decodes census rows using the code and territory dictionaries.

    Territories are looked up by code and division together, since one code may be both a region and a
    province. ``null_code`` is the dictionary code for a null answer; None leaves nulls unchanged.
    """

    def __init__(
        self,
        codes: Dictionary,
        territories: Dictionary,
        null_code: str | None = NOT_ASKED,
    ):
        self.codes = codes
        self.territories = territories
        self.null_code = null_code

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the codes in the given columns with their descriptions."""
        return self.codes.look_up(
            df, {name: description_lookup(name, self.null_code) for name in columns}
        )

    def decode_counts(self, counts: DataFrame) -> DataFrame:
        """Replace ``valor`` with its description in long-format value counts, where ``campo`` varies by row."""
        code = col("valor").cast("string")
        coded = counts.withColumn("codigo", coalesce(code, lit(self.null_code)))
        joined = coded.join(
            self.codes.texts().withColumn("_listed", lit(True)),
            ["campo", "codigo"],
            "left",
        )
        description = when(col("_listed"), col("texto")).otherwise(code)
        return joined.withColumn("valor", description).select(*counts.columns)

    def name(self, df: DataFrame, level: str, columns: Mapping[str, str]) -> DataFrame:
        """For each ``target: source`` pair, set ``target`` to the name of the territory code in ``source``."""
        return self.territories.look_up(
            df,
            {
                target: territory_name_lookup(source, level)
                for target, source in columns.items()
            },
        )

    def listed(
        self, df: DataFrame, level: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """For each ``target: source`` pair, flag whether ``source`` is a known territory code at ``level``."""
        null_name = lit(None).cast("string")
        lookups = {
            target: Lookup(DIVISIONS[level], source, null_name)
            for target, source in columns.items()
        }
        return self.territories.look_up(df, lookups).withColumns(
            {name: isnotnull(name) for name in columns}
        )

    def describe(
        self, df: DataFrame, level: Level, within: str | None = None
    ) -> DataFrame:
        """Decode every coded column of a level and add ``ubicacion``, a struct of its territory names.

        Ids, quantities and the territory codes themselves are unchanged. If ``within`` is given, the level's
        columns are the fields of that struct column, and null structs stay null.
        """
        decoded, fields = self.described_fields(df, level, within)
        updates = (
            fields
            if within is None
            else {within: nullable_struct(fields, null_with=within)}
        )
        return decoded.select(
            *alias_fields({**{name: col(name) for name in df.columns}, **updates})
        )

    def described_fields(
        self, df: DataFrame, level: Level, within: str | None = None
    ) -> tuple[DataFrame, Fields]:
        """Return the DataFrame with lookups applied and the field expressions that ``describe`` selects from it.

        This lets a caller clean and nest several levels in a single projection.
        """
        available_cols = (
            df.columns if within is None else df.schema[within].dataType.names
        )
        source_cols = {
            name: name if within is None else f"{within}.{name}"
            for name in available_cols
            if name in level.all_columns
        }
        text_cols = {name: f"_{level.record}_{name}" for name in source_cols}
        coded_cols = level.coded(source_cols)

        df = self.codes.look_up(
            df,
            {
                text_cols[name]: description_lookup(source_cols[name], self.null_code)
                for name in coded_cols
            },
        )
        df = self.territories.look_up(
            df,
            {
                text_cols[name]: territory_name_lookup(source_cols[name], name)
                for name in TERRITORY
            },
        )
        fields = {
            name: col(text_cols[name] if name in coded_cols else source_cols[name])
            for name in source_cols
        }
        location = struct(
            *(
                without_wholestage_codegen(col(text_cols[name])).alias(name)
                for name in TERRITORY
            )
        )
        return df, {**fields, LOCATION: location}
