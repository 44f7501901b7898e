"""Code lookups against a dictionary of (campo, codigo) -> texto."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from hearthroll.functions.constants import constant_map
from hearthroll.operators import bounds
from hearthroll.operators.joins import salted_join
from hearthroll.operators.skew import find_hot_keys

# A dictionary within both limits is inlined into the query plan as literals; a larger one is joined.
INLINE_ENTRIES = 5_000
INLINE_CHARACTERS = 1_000_000
# Spark map lookups are linear scans, so long code lists are bucketed into maps of about this size.
_CODES_PER_MAP = 24
_ENTRY_OVERHEAD = 64
_PLAIN_INTEGER_RE = re.compile(r"0|-?[1-9][0-9]{0,18}")


@dataclass(frozen=True)
class Lookup:
    """A lookup of column ``source`` among the codes of ``field``, with ``otherwise`` as the fallback.

    Values match on their exact string form, so ``7`` matches neither ``07`` nor ``0:85``. Null
    matches ``null_code``, if given. A matched code returns its text even if that text is null.
    """

    field: str
    source: str
    otherwise: Column
    null_code: str | None = None


class Dictionary:
    """Applies lookups without adding, dropping or moving rows.

    A small dictionary (the common case) is collected once and inlined into the plan as map literals.
    Any number of lookups is then a single projection, which can run after the last shuffle so that codes
    are shuffled instead of text. A dictionary over the limits is joined instead, once per lookup: with a
    broadcast join if the field's measured size allows it, and with a salted join otherwise.
    Duplicate codes resolve to the lexicographically greatest text.
    """

    def __init__(self, entries: DataFrame):
        """``entries`` has three string columns: the field, the code and its text."""
        self.entries = entries.toDF("campo", "codigo", "texto").dropna(
            subset=["campo", "codigo"]
        )
        self._maps: dict[tuple[str, bool], list[Column]] = {}

    def look_up(self, df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
        """Add or replace one column for each lookup."""
        if self._inline is None:
            return self._joined(df, lookups)
        source_schema = df.select(
            *(lookup.source for lookup in lookups.values())
        ).schema
        return df.withColumns(
            {
                name: self._constant(
                    lookup, isinstance(source_field.dataType, IntegralType)
                )
                for (name, lookup), source_field in zip(lookups.items(), source_schema)
            }
        )

    def texts(self) -> DataFrame:
        """Return the entries deduplicated to one ``texto`` per ``campo`` and ``codigo``."""
        return self.entries.groupBy("campo", "codigo").agg(
            F.max("texto").alias("texto")
        )

    @cached_property
    def _inline(self) -> dict[str, dict[str, str | None]] | None:
        total_chars = zeroifnull(F.sum(length(concat_ws("", *self.entries.columns))))
        can_inline = (count("*") <= INLINE_ENTRIES) & (total_chars <= INLINE_CHARACTERS)
        head = self.entries.coalesce(1).limit(INLINE_ENTRIES + 1)
        [[collected]] = head.agg(when(can_inline, collect_list(struct("*")))).collect()
        if collected is None:
            return None
        entries_by_field = defaultdict(dict)
        for field, code, text in sorted(
            collected, key=lambda entry: (entry.texto is not None, entry.texto)
        ):
            entries_by_field[field][code] = text
        return dict(entries_by_field)

    def _constant(self, lookup: Lookup, is_integer: bool) -> Column:
        field_entries = self._inline.get(lookup.field, {})
        texts = _integer_codes(field_entries) if is_integer else field_entries
        code = col(lookup.source) if is_integer else col(lookup.source).cast("string")

        fallback = lookup.otherwise
        if lookup.null_code in field_entries:
            fallback = when(code.isNull(), field_entries[lookup.null_code]).otherwise(
                fallback
            )
        if null_text_codes := [value for value, text in texts.items() if text is None]:
            fallback = when(code.isin(null_text_codes), None).otherwise(fallback)

        if (lookup.field, is_integer) not in self._maps:
            self._maps[lookup.field, is_integer] = _constant_maps(texts, is_integer)
        maps = self._maps[lookup.field, is_integer]
        code_map = (
            maps[0]
            if len(maps) == 1
            else array(*maps)[pmod(code, len(maps)).cast("int")]
        )
        return coalesce(code_map[code], fallback)

    def _joined(self, df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
        texts = self.texts().filter(
            col("campo").isin([lookup.field for lookup in lookups.values()])
        )
        entry_bytes = _ENTRY_OVERHEAD + octet_length(concat_ws("", "codigo", "texto"))
        field_bytes = dict(texts.groupBy("campo").agg(F.sum(entry_bytes)).collect())

        joined, results = df, {}
        for index, (name, lookup) in enumerate(lookups.items()):
            match_col = f"_hit_{index}"
            code = coalesce(col(lookup.source).cast("string"), lit(lookup.null_code))
            lookup_df = texts.filter(col("campo") == lookup.field).select(
                col("codigo").alias("_code"), struct("texto").alias(match_col)
            )
            if field_bytes.get(lookup.field, 0) <= bounds.BROADCAST_BYTES:
                joined = joined.join(
                    broadcast(lookup_df), code == col("_code"), "left"
                ).drop("_code")
            else:
                hot_keys = find_hot_keys(df.select(code.alias("_code")), ["_code"])
                joined = salted_join(
                    joined.withColumn("_code", code), lookup_df, ["_code"], hot=hot_keys
                ).drop("_code")
            results[name] = when(isnull(match_col), lookup.otherwise).otherwise(
                col(f"{match_col}.texto")
            )
        return joined.withColumns(results).drop(
            *(f"_hit_{index}" for index in range(len(lookups)))
        )


def _integer_codes(listed: Mapping[str, str | None]) -> dict[int, str | None]:
    """Return the entries an integer can match, keyed by int so the source column needs no cast to string."""
    int_entries = {
        int(code): text
        for code, text in listed.items()
        if _PLAIN_INTEGER_RE.fullmatch(code)
    }
    return {
        code: text for code, text in int_entries.items() if -(1 << 63) <= code < 1 << 63
    }


def _constant_maps(
    texts: Mapping[int | str, str | None], is_integer: bool
) -> list[Column]:
    """Build map literals from the entries, bucketing integer codes modulo the number of maps."""
    if not is_integer:
        return [constant_map(texts, "string", "string")]
    buckets = [{} for _ in range(len(texts) // _CODES_PER_MAP + 1)]
    for code, text in texts.items():
        buckets[code % len(buckets)][code] = text
    return [constant_map(bucket, "bigint", "string") for bucket in buckets]
