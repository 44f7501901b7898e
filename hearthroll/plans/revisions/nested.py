"""Apply corrections to the published person table, where parent records are denormalized into each person row.

The table stores the latest revision per key and the raw codes for every row. A correction merges a feed into
those revisions, applies them to the codes and decodes again, so only codes are ever shuffled. The merge is
idempotent and order-independent: feeds can be reordered, split or replayed with the same result.

Given the output folder, ``dataset`` and ``table`` of a load, these jobs correct that load's table and publish
the new version. If the table does not exist, it is loaded first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hearthroll.functions.records import alias_fields, select_struct_fields
from hearthroll.layout import (
    DWELLINGS,
    HOUSEHOLDS,
    LEVELS,
    PERSONS,
    REVISION_STAMP,
    TERRITORY,
    Level,
)
from hearthroll.operators import bounds
from hearthroll.operators.groups import union_all
from hearthroll.operators.joins import prefilter_by_keys, salted_join, split_by_keys
from hearthroll.operators.picks import latest_row_per_key
from hearthroll.operators.skew import find_hot_keys
from hearthroll.plans.homes import build_unit_records
from hearthroll.plans.ingest.household_files import (
    LINE_VERSION_COLUMNS,
    get_latest_households,
)
from hearthroll.plans.load.job import read_validated_census, get_or_load_table
from hearthroll.plans.load.person_rows import (
    CLUSTER_COLUMNS,
    CODES,
    HOUSED,
    PARTS,
    UNHOUSED,
    Packings,
    split_household_sections,
    build_nested_codes,
    packed_codes,
    build_packings,
    reusable_packed_columns,
    read_stored_codes,
    stored_packings,
    build_stored_rows,
    with_cluster_columns,
)
from hearthroll.plans.load.person_table import (
    PersonTable,
    row_folders,
    get_version_schema,
)
from hearthroll.plans.load.rejects import QUARANTINE
from hearthroll.plans.revisions.feed import get_latest_revisions
from hearthroll.session import materialize, run_concurrently
from hearthroll.sinks.catalog import OWN_DATASET
from hearthroll.sinks.files import write_parquet
from hearthroll.sources.census import (
    DWELLING_REVISIONS,
    HOUSEHOLD_LINES,
    PERSON_REVISIONS,
)
from hearthroll.sources.delimited import parse_lines

_FEEDS = {
    DWELLINGS: DWELLING_REVISIONS,
    HOUSEHOLDS: HOUSEHOLD_LINES,
    PERSONS: PERSON_REVISIONS,
}
_VERSION_COLUMNS = {
    DWELLINGS: REVISION_STAMP,
    HOUSEHOLDS: LINE_VERSION_COLUMNS,
    PERSONS: REVISION_STAMP,
}
_LATEST_REVISION_PATHS = {level: f"entregas/{level.table}" for level in LEVELS}


class Correction:
    """Applies revisions to the current version of a table. ``folder`` contains the feeds and the source census."""

    def __init__(self, table: PersonTable, folder: str):
        self.table = table
        self.version = table.history.version()
        self.settings, self.schema = self.version.settings, get_version_schema(
            self.version
        )
        self.census = read_validated_census(
            table.spark,
            folder,
            self.settings["suffix"],
            self.settings["operation_type"],
        )

    def delivered(self, level: Level) -> DataFrame:
        """Return the latest revision per key in a level's feed, with its version columns, ``borrada`` and values."""
        feed = self.census.table(_FEEDS[level])
        if level is HOUSEHOLDS:
            return get_latest_households(parse_lines(feed, HOUSEHOLDS)).withColumn(
                "borrada", lit(False)
            )
        return get_latest_revisions(feed, level)

    def apply_feeds(self, *levels: Level) -> None:
        self.apply({level: self.delivered(level) for level in levels})

    def apply(
        self, incoming: Mapping[Level, DataFrame], parts: Sequence[str] = PARTS
    ) -> None:
        """Publish a new version with the incoming revisions, unless none is newer than the stored ones.

        ``parts`` lists the partitions that the revisions can affect. The others are carried over without being read.
        """
        spark = self.table.spark
        updates = dict(
            zip(
                incoming,
                run_concurrently(
                    spark, *(partial(self._news, *item) for item in incoming.items())
                ),
            )
        )
        updates = {level: df for level, df in updates.items() if not df.isEmpty()}
        if not updates:
            self.table.announce()
            return
        draft = self.table.history.draft(
            [*row_folders(parts), *map(_LATEST_REVISION_PATHS.get, updates)],
            self.settings,
            self.version,
        )
        revisions = {
            level: self._held(level)
            for level in LEVELS
            if _LATEST_REVISION_PATHS[level] in self.version.parts
        }
        for level, df in updates.items():
            if level in revisions:
                df = latest_row_per_key(
                    revisions[level].unionByName(df), level.key, _VERSION_COLUMNS[level]
                )
            revisions[level] = write_parquet(
                df, draft.path(_LATEST_REVISION_PATHS[level])
            )

        partition_dfs = self.table.as_written(self.version, parts)
        # New rows get their parent records from the census, so parent-level revisions must be reapplied.
        lowest_level_index = max(map(LEVELS.index, updates))
        revisions = {
            level: revisions[level]
            for level in LEVELS[lowest_level_index::-1]
            if level in revisions
        }
        packings = self._packings(partition_dfs, revisions)
        stored = read_stored_codes(
            partition_dfs, self.schema, reusable_packed_columns(partition_dfs, packings)
        )
        codes, persons = self._with_winners(stored, revisions, packings)

        codebook = self.table.codebook(self.version)
        df = build_stored_rows(
            codes,
            packings,
            persons,
            codebook,
            self.schema,
            self.settings["zero_is_missing"],
        )
        self.table.publish(
            draft,
            *run_concurrently(
                spark, partial(self.table.write, draft, df), persons.count
            ),
        )

    def _packings(
        self, parts: Sequence[DataFrame], revisions: Mapping[Level, DataFrame]
    ) -> Packings:
        """Build packings that cover the stored values, the revised values and any parents added from the census."""
        stored, existing_packings = read_stored_codes(parts, self.schema), list(
            filter(None, map(stored_packings, parts))
        )
        if len(existing_packings) == len(parts):
            stored = stored.filter(lit(False))
        units = {
            level: [stored if level is PERSONS else stored.select(f"{level.record}.*")]
            for level in LEVELS
        }
        for level, df in revisions.items():
            units[level].append(df.select(*level.values))
        for level in LEVELS[: max(map(LEVELS.index, revisions))]:
            units[level].append(self.census.identified(level))
        return build_packings(
            self.schema,
            {level: union_all(dfs) for level, dfs in units.items()},
            existing_packings,
        )

    def _with_winners(
        self,
        stored: DataFrame,
        revisions: Mapping[Level, DataFrame],
        packings: Packings,
    ) -> tuple[DataFrame, DataFrame]:
        """Apply the latest revisions, lowest level first, and return the packed codes and the persons' cluster columns.

        If the revisions are too large to broadcast, a row skips the shuffles until it may match a revised key.
        """
        pack = partial(packed_codes, packings=packings, schema=self.schema)
        persons = stored.select(*PERSONS.key, *CLUSTER_COLUMNS)
        affected = []
        remaining = [stored]
        needs_shuffle = not all(map(bounds.fits_broadcast, revisions.values()))
        for level, df in revisions.items():
            if remaining:
                candidates, *remaining = (
                    split_by_keys(remaining[0], df, level.key)
                    if needs_shuffle
                    else remaining
                )
                affected.append(pack(candidates))
            codes = union_all(affected)
            records = self._records(level, df, packings)
            if level is PERSONS:
                upserts = records.filter(isnotnull(packings[level].words[0])).drop(
                    *_VERSION_COLUMNS[level]
                )
                upserts = materialize(
                    build_nested_codes(self.census, packings, upserts)
                )
                keys = df.select(*level.key)
                affected = [_joined(codes, keys, level, "left_anti", stored), upserts]
                person_dfs = [
                    _joined(
                        candidates.select(*persons.columns),
                        keys,
                        level,
                        "left_anti",
                        stored,
                    ),
                    *remaining,
                ]
                person_dfs.append(with_cluster_columns(upserts, packings))
                persons = union_all(
                    [person_df.select(*CLUSTER_COLUMNS) for person_df in person_dfs]
                )
                continue
            if level is HOUSEHOLDS:
                dwellings = build_unit_records(
                    self.census, DWELLINGS, packings[DWELLINGS], wanted=df
                )
                records = materialize(salted_join(records, dwellings, DWELLINGS.key))
            affected = [_apply_patches(codes, records, level, stored)]

        has_household = isnotnull(packings[HOUSEHOLDS].words[0])
        codes = union_all([*affected, *map(pack, remaining)])
        return (
            codes.withColumns(
                {
                    word: when(has_household, col(word))
                    for word in packings[DWELLINGS].words
                }
            ),
            persons,
        )

    def _held(self, level: Level) -> DataFrame:
        return self.table.spark.read.parquet(
            self.version.path(_LATEST_REVISION_PATHS[level])
        )

    def _news(self, level: Level, incoming: DataFrame) -> DataFrame:
        """Return the incoming revisions whose key has no stored revision or an older one."""
        if _LATEST_REVISION_PATHS[level] in self.version.parts:
            row_version = struct(*_VERSION_COLUMNS[level])
            joined = incoming.join(
                self._held(level).select(*level.key, row_version.alias("held")),
                list(level.key),
                "left",
            )
            incoming = joined.filter(isnull("held") | (row_version > col("held"))).drop(
                "held"
            )
        return materialize(incoming)

    def _records(
        self, level: Level, revisions: DataFrame, packings: Packings
    ) -> DataFrame:
        """Return each revision's key, id and packed words. The words are null for deleted or filtered-out units."""
        is_included = ~col("borrada")
        if self.settings["operation_type"] is not None:
            is_included &= col("tipo_operativo") == self.settings["operation_type"]
        words = {
            name: when(is_included, word)
            for name, word in packings[level].packed(level.values).items()
        }
        return revisions.select(
            *level.key, _VERSION_COLUMNS[level][-1], *alias_fields(words)
        )


def _joined(
    codes: DataFrame, patches: DataFrame, level: Level, how: str, stored: DataFrame
) -> DataFrame:
    """Join codes to patches, broadcasting the patches if they fit and otherwise salting the hot keys of ``stored``."""
    if bounds.fits_broadcast(patches):
        return codes.join(broadcast(patches), list(level.key), how)
    return salted_join(
        codes, patches, level.key, how, hot=find_hot_keys(stored, level.key)
    )


def _apply_patches(
    codes: DataFrame, patches: DataFrame, level: Level, stored: DataFrame
) -> DataFrame:
    """Overwrite each row's values with the patch for its key, leaving unmatched rows unchanged."""
    value_columns = patches.drop(*level.key).columns
    joined = _joined(
        codes,
        patches.select(*level.key, struct(*value_columns).alias("patch")),
        level,
        "left",
        stored,
    )
    patched_columns = {
        name: expr(f"IF(patch IS NULL, {name}, patch.{name})") for name in value_columns
    }
    return joined.withColumns(patched_columns).select(*codes.columns)


def _get_corrected_persons(
    table: PersonTable, partition: str, id_column: str, record: str, *also
) -> DataFrame:
    """Return a partition's persons with a revision id in ``id_column``, along with the revised record's sections."""
    df = split_household_sections(
        table.stored(table.history.version(), [partition]).filter(
            isnotnull(f"{CODES}.{id_column}")
        )
    )
    ids = (f"{CODES}.{name}" for name in (*PERSONS.key, id_column))
    return df.select(
        *ids,
        *also,
        *(name for name in df.columns if name.startswith(f"{record}_")),
        CODES,
    )


def person_table_catch_up(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    dataset: str = OWN_DATASET,
    table: str = PERSONS.table,
    feeds: str = "viviendas,hogares,personas",
) -> DataFrame:
    """Apply the ``feeds`` to the published person table and return it split into sections by topic.

    The result equals a fresh load in which each latest revision is the only row for its key. Deletes do not
    cascade to child records. The load's error outputs and report are left unchanged.
    """
    levels = {level.table: level for level in LEVELS}
    if unknown := set(feeds.split(",")) - levels.keys():
        raise ValueError(
            f"The feeds are {', '.join(levels)}, not {', '.join(sorted(unknown))}"
        )
    person_table = get_or_load_table(spark, folder, output, dataset, table)
    Correction(person_table, folder).apply_feeds(*map(levels.get, feeds.split(",")))
    return split_household_sections(person_table.read())


def dwelling_revisions_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    dataset: str = OWN_DATASET,
    table: str = PERSONS.table,
) -> DataFrame:
    """Apply dwelling revisions to the person table and return the affected persons in census households.

    Deleting a dwelling sets the dwelling record to null in its person rows.
    """
    person_table = get_or_load_table(spark, folder, output, dataset, table)
    Correction(person_table, folder).apply_feeds(DWELLINGS)
    return _get_corrected_persons(
        person_table, HOUSED, "id_revision", DWELLINGS.record
    ).drop(CODES)


def late_household_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    dataset: str = OWN_DATASET,
    table: str = PERSONS.table,
) -> DataFrame:
    """Backfill late-arriving households that are missing from the census and return the affected persons.

    Only the files of persons loaded without a household are rewritten.
    """
    person_table = get_or_load_table(spark, folder, output, dataset, table)
    correction = Correction(person_table, folder)
    incoming = materialize(correction.delivered(HOUSEHOLDS))
    census_keys = prefilter_by_keys(
        correction.census.identified(HOUSEHOLDS), incoming, HOUSEHOLDS.key
    ).select(*HOUSEHOLDS.key)
    correction.apply(
        {
            HOUSEHOLDS: incoming.join(
                census_keys.distinct(), census_keys.columns, "left_anti"
            )
        },
        (UNHOUSED, QUARANTINE),
    )

    territory_codes = select_struct_fields(f"{CODES}.hogar", TERRITORY).alias(
        "hogar_claves"
    )
    backfilled = _get_corrected_persons(
        person_table, UNHOUSED, "id_linea", HOUSEHOLDS.record, territory_codes
    )
    return backfilled.withColumn("tiene_vivienda", isnotnull(f"{CODES}.vivienda")).drop(
        CODES, "hogar_ubicacion"
    )
