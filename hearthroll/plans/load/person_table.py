"""The versioned person table and the catalog entry that exposes its current version to SQL users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthroll.operators.codebook import Codebook
from hearthroll.operators.groups import union_all
from hearthroll.plans.load.person_rows import (
    CODES,
    HOUSED,
    MISSING,
    PART,
    PARTS,
    UNHOUSED,
    with_unpacked_codes,
)
from hearthroll.sinks import catalog
from hearthroll.sinks.files import write_partitions
from hearthroll.sinks.versions import VersionHistory, Version
from hearthroll.sources.census import Census
from hearthroll.sources.target_schema import TargetSchema

DICTIONARIES = "diccionarios"
_ROWS_FOLDER = "personas"
_PUBLISHED_PARTS = (HOUSED, UNHOUSED)


def row_folders(partitions: Sequence[str]) -> list[str]:
    """Return the paths of the given partitions, relative to a version's folder."""
    return [f"{_ROWS_FOLDER}/{PART}={partition}" for partition in partitions]


class PersonTable:
    """The table ``dataset.name``, with versions stored under ``<output>/<dataset>/<name>``.

    Each version contains the rows and side outputs of its load. It also stores the schema, options and
    dictionaries it was loaded with, so corrections process rows the same way as the original load.
    """

    def __init__(self, spark: SparkSession, output: str, dataset: str, name: str):
        catalog.qualified_name(dataset, name)
        self.spark = spark
        self.dataset = dataset
        self.name = name
        self._home = f"{output.rstrip('/')}/{dataset}"
        self.history = VersionHistory(spark, f"{self._home}/{name}")

    def exists(self) -> bool:
        return any(self.history.versions())

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a version's published rows (default: current). The snapshot is unaffected by later versions."""
        folders = map(
            self.history.version(version_number).path, row_folders(_PUBLISHED_PARTS)
        )
        return self.spark.read.parquet(*folders).drop(CODES, MISSING)

    def stored(self, version: Version, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions of a version, including internal columns, with the codes unpacked."""
        return union_all(
            [
                with_unpacked_codes(df, get_version_schema(version))
                for df in self.as_written(version, partitions)
            ]
        )

    def as_written(
        self, version: Version, partitions: Sequence[str]
    ) -> list[DataFrame]:
        """Read each partition separately, as stored. Packings can differ between partitions from different versions."""
        return [
            self.spark.read.parquet(version.path(folder))
            for folder in row_folders(partitions)
        ]

    def codebook(self, version: Version) -> Codebook:
        return Census(self.spark, version.path(DICTIONARIES)).codebook

    def write(self, draft: Version, df: DataFrame) -> int:
        """Write the partitions that the draft does not inherit, and return the row count of the written files."""
        new_partitions = [
            partition
            for partition, folder in zip(PARTS, row_folders(PARTS))
            if draft.parts[folder] == draft.number
        ]
        return write_partitions(
            df,
            f"{draft.folder}/{_ROWS_FOLDER}",
            PART,
            new_partitions,
            compression="zstd",
        ).count()

    def publish(self, draft: Version, written_count: int, expected_count: int) -> None:
        """Commit a draft as the current version, after checking its row count for lost or duplicated persons."""
        if written_count != expected_count:
            raise RuntimeError(
                f"{expected_count} persons were accepted but {written_count} stored"
            )
        self.history.commit(draft)
        self.announce()

    def announce(self) -> None:
        """Point the catalog entry at the current version, creating the dataset if it does not exist."""
        version = self.history.version()
        folders = [version.path(folder) for folder in row_folders(_PUBLISHED_PARTS)]
        catalog.create_dataset(self.spark, self.dataset, self._home)
        catalog.publish(
            self.spark,
            self.dataset,
            self.name,
            folders,
            get_version_schema(version).columns.names,
        )

    def expire(self, keep: int = 1) -> list[str]:
        """Expire superseded and uncommitted versions, and return the folders that are no longer referenced."""
        self.announce()
        return self.history.expire(keep)


def get_version_schema(version: Version) -> TargetSchema:
    return TargetSchema.parse(version.settings["schema"])
