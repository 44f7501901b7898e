"""Reader for a census input folder: three microdata tables, their dictionaries and the revision feeds."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from hearthroll import storage
from hearthroll.functions.keys import is_key_complete
from hearthroll.functions.records import alias_fields
from hearthroll.layout import DWELLINGS, LEVELS, PERSONS, Level, column_type, schema_of
from hearthroll.operators.codebook import Codebook
from hearthroll.operators.joins import prefilter_by_keys, split_by_keys
from hearthroll.operators.lookup import Dictionary
from hearthroll.operators.packing import Packing
from hearthroll.operators.picks import min_row_per_key
from hearthroll.operators.skew import HotKeys, find_hot_keys
from hearthroll.sources.unique_keys import is_marked_unique

# Session config key for the microdata file name suffix used by every job.
SUFFIX_SETTING = "spark.hearthroll.suffix"

CODES = "codigos_otros"
TERRITORIES = "codigos_territoriales"
PLACES = "codigos_especificos"
CODE_LINES = "codigos_lineas"
TERRITORY_LINES = "territorios_lineas"
HOUSEHOLD_LINES = "hogares_lineas"
PERSON_REVISIONS = "personas_revisiones"
DWELLING_REVISIONS = "viviendas_revisiones"

_REVISION_SCHEMA_TEMPLATE = "id_revision bigint, emitida timestamp, recibida timestamp, accion string, {}, nota string"
SCHEMAS = {
    **{level.table: schema_of(level.all_columns) for level in LEVELS},
    CODES: "campo string, codigo string, descripcion string",
    TERRITORIES: "codigo string, division string, territorio string",
    PLACES: "codigo string, territorio string",
    CODE_LINES: "numero bigint, texto string",
    TERRITORY_LINES: "numero bigint, texto string",
    HOUSEHOLD_LINES: "id_linea bigint, archivo string, recibida timestamp, texto string",
    PERSON_REVISIONS: _REVISION_SCHEMA_TEMPLATE.format(schema_of(PERSONS.columns)),
    DWELLING_REVISIONS: _REVISION_SCHEMA_TEMPLATE.format(schema_of(DWELLINGS.columns)),
}
# The dictionaries may be delivered as CSV files with a header, each with its own separator.
CSV_SEPARATORS = {CODES: ";", TERRITORIES: ",", PLACES: ","}


@contextmanager
def microdata_suffix(spark: SparkSession, suffix: str) -> Iterator[None]:
    """Make jobs started in this context read ``personas<suffix>.parquet``, etc. An empty suffix is a no-op."""
    previous_suffix = spark.conf.get(SUFFIX_SETTING, "")
    spark.conf.set(SUFFIX_SETTING, suffix or previous_suffix)
    try:
        yield
    finally:
        spark.conf.set(SUFFIX_SETTING, previous_suffix)


class Census:
    """Reads the tables in an input folder using their declared schemas.

    Each table is a Parquet file or folder named ``<name>.parquet``. For dictionaries, ``<name>.csv``
    takes precedence if it exists.

    ``suffix`` is appended to the three microdata file names, as in ``personas_2012.parquet``; it
    defaults to the session's ``SUFFIX_SETTING``.
    ``keep`` is a predicate on raw codes that is pushed down to all three scans. With ``verify``, each
    microdata table is checked for its main columns and cast to the declared types, at the cost of one
    footer read per table; otherwise the declared schema is assumed. ``frames`` overrides files by
    table name, for tables that are in memory or in a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        suffix: str = "",
        keep: Column | None = None,
        verify: bool = False,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix or spark.conf.get(SUFFIX_SETTING, "")
        self._keep = keep
        self._verify = verify
        self._frames = frames or {}
        self._rows: dict[Level, DataFrame] = {}
        self._hot_keys: dict[tuple[Level, Level], HotKeys] = {}

    def table(self, name: str) -> DataFrame:
        """Read a dictionary, a feed or a table of raw lines."""
        if name in self._frames:
            return self._frames[name]
        reader = self.spark.read.schema(SCHEMAS[name])
        csv_path = f"{self.folder}/{name}.csv"
        if name in CSV_SEPARATORS and storage.exists(self.spark, csv_path):
            return reader.csv(
                csv_path,
                sep=CSV_SEPARATORS[name],
                header=True,
                escape='"',
                mode="FAILFAST",
            )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def dictionaries(self) -> list[str]:
        """Return the names of the available dictionaries."""
        files = storage.list_file_sizes(self.spark, self.folder, "codigos_*")
        available = {
            *self._frames,
            *(name.removesuffix(".csv").removesuffix(".parquet") for name in files),
        }
        return [name for name in CSV_SEPARATORS if name in available]

    def rows(self, level: Level) -> DataFrame:
        """Return a level's raw rows, including duplicates and null IDs."""
        if level not in self._rows:
            path = self._path(level)
            if level.table in self._frames:
                df = _cast_to_schema(self._frames[level.table], level, level.table)
            elif self._verify:
                df = _cast_to_schema(self.spark.read.parquet(path), level, path)
            else:
                df = self.spark.read.schema(SCHEMAS[level.table]).parquet(path)
            self._rows[level] = df if self._keep is None else df.filter(self._keep)
        return self._rows[level]

    def identified(self, level: Level) -> DataFrame:
        """Return a level's rows that have no null key columns, including duplicates."""
        return self.rows(level).filter(is_key_complete(level.key))

    def units(
        self, level: Level, *columns: str, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate dwellings, households or persons, keeping the minimum row for each key.

        The result has the key and ``columns``, which default to the main columns. When joining to a small
        DataFrame, pass it as ``wanted`` so only matching keys are shuffled. Tables marked unique skip the shuffle.
        """
        df = self.identified(level)
        columns = columns or level.values
        if wanted is not None:
            df = prefilter_by_keys(df, wanted, level.key)
        return self._one_per_key(level, df, columns)

    def packed_units(
        self, level: Level, packing: Packing, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Like ``units``, but return packed words. ``packing`` must cover a prefix of the level's value columns."""
        df = self.identified(level)
        if wanted is not None:
            df, _ = split_by_keys(df, wanted, level.key)
        return self._one_per_key(
            level,
            df.select(*level.key, *alias_fields(packing.packed(df.columns))),
            packing.words,
        )

    def _one_per_key(
        self, level: Level, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        if level.table not in self._frames and is_marked_unique(
            self.spark, self._path(level)
        ):
            return df.select(*level.key, *columns)
        return min_row_per_key(df, level.key, columns)

    def hot_keys(self, level: Level, parent: Level) -> HotKeys:
        """Return the skewed ``parent`` keys that account for a large share of this level's rows."""
        if (level, parent) not in self._hot_keys:
            self._hot_keys[level, parent] = find_hot_keys(self.rows(level), parent.key)
        return self._hot_keys[level, parent]

    @cached_property
    def codebook(self) -> Codebook:
        territories_df = self.table(TERRITORIES).select(
            "division", "codigo", "territorio"
        )
        return Codebook(Dictionary(self.table(CODES)), Dictionary(territories_df))

    @cached_property
    def places(self) -> Dictionary:
        """The dictionary of place codes (countries, regions and communes), all under the field ``lugar``."""
        return Dictionary(
            self.table(PLACES).selectExpr("'lugar'", "codigo", "territorio")
        )

    def _path(self, level: Level) -> str:
        return f"{self.folder}/{level.table}{self.suffix}.parquet"


def _cast_to_schema(df: DataFrame, level: Level, source: str) -> DataFrame:
    actual_columns = df.columns
    if missing_columns := [
        name for name in level.columns if name not in actual_columns
    ]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_columns)}")
    selected_columns = [name for name in level.all_columns if name in actual_columns]
    return df.selectExpr(
        *(f"CAST({name} AS {column_type(name)}) AS {name}" for name in selected_columns)
    )
