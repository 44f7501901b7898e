"""Load a warehouse table's target schema from JSON and conform DataFrames to it."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from hearthroll import storage

_SPARK_TYPES = {
    "INTEGER": LongType(),
    "STRING": StringType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}


@dataclass(frozen=True)
class TargetSchema:
    """A table's schema and its required (non-null) top-level columns.

    The JSON format is a list of fields, each with a ``name``, a ``type``, an optional ``mode`` (NULLABLE
    by default, or REQUIRED) and, for the RECORD type, nested ``fields``. Non-null constraints do not survive
    a Parquet round trip, so every column is nullable in Spark and the load validates ``required`` itself.
    """

    columns: StructType
    required: tuple[str, ...]
    text: str

    @classmethod
    def parse(cls, text: str) -> TargetSchema:
        document = json.loads(text)
        fields = document["fields"] if isinstance(document, dict) else document
        required = tuple(
            field["name"] for field in fields if field.get("mode") == "REQUIRED"
        )
        return cls(
            _parse_struct(fields, modes=("NULLABLE", "REQUIRED")), required, text
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TargetSchema:
        """Read a JSON schema file from any file system that Spark supports."""
        return cls.parse(storage.read_text(spark, path))

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> TargetSchema | None:
        """Load the folder's single ``*schema.json`` file, or return None if there is none."""
        names = sorted(storage.list_file_sizes(spark, folder, "*schema.json"))
        if len(names) > 1:
            raise ValueError(f"{folder} has several target schemas: {', '.join(names)}")
        return cls.read(spark, f"{folder}/{names[0]}") if names else None

    def declares(self, path: str) -> bool:
        """Return whether the schema contains the field path, which may be nested (e.g. ``hogar.area``)."""
        return path in _paths(self.columns)

    def conform(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Select and cast the declared fields in schema order, followed by ``extra_columns``.

        Raises ``ValueError`` if a declared field is missing, which Spark would otherwise fill with nulls, or
        if a declared type is incompatible with the field's values, such as a numeric type for a description.
        """
        actual_paths = set(_paths(df.schema))
        if missing_paths := [
            path for path in _paths(self.columns) if path not in actual_paths
        ]:
            raise ValueError(
                f"The target schema declares fields that the rows lack: {', '.join(missing_paths)}"
            )
        output_schema = StructType(
            [*self.columns, *(df.schema[name] for name in extra_columns)]
        )
        if df.schema.simpleString() == output_schema.simpleString():
            return df
        try:
            return df.to(output_schema)
        except AnalysisException as error:
            raise ValueError(
                f"The rows do not fit the target schema: {error.getMessage()}"
            ) from None


def _parse_struct(fields: list[dict], modes: tuple[str, ...]) -> StructType:
    struct = StructType()
    for field in fields:
        name = field["name"]
        field_type = field["type"]
        mode = field.get("mode", "NULLABLE")
        if mode not in modes:
            raise ValueError(
                f"Field {name} has the mode {mode}; here it must be {' or '.join(modes)}"
            )
        if field_type != "RECORD" and field_type not in _SPARK_TYPES:
            raise ValueError(f"Field {name} has the unknown type {field_type}")
        struct.add(
            name,
            (
                _parse_struct(field["fields"], modes=("NULLABLE",))
                if field_type == "RECORD"
                else _SPARK_TYPES[field_type]
            ),
        )
    return struct


def _paths(struct: StructType, prefix: str = "") -> Iterator[str]:
    for field in struct:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _paths(field.dataType, f"{prefix}{field.name}.")
