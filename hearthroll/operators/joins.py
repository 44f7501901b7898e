"""Joins between the levels of a hierarchy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, struct

from hearthroll.operators import bounds
from hearthroll.operators.skew import HotKeys, find_hot_keys

_SALT = "_salt"
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# The Bloom filter is a table of 64-bit words: target keys per word, and broadcast bytes per word.
_KEYS_PER_WORD, _WORD_BYTES = 4, 40


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left`` to spread them across tasks.

    Each hot key's rows are split into salt buckets, and its matching rows in ``right`` are replicated per bucket.
    All other keys join as usual, and Spark may still broadcast ``right`` if it is small enough.

    By default, ``hot`` is detected from ``left``. If ``left`` is expensive to compute, pass the hot keys of
    its source table. With ``null_safe``, null keys match each other. The result has the columns of
    ``left``, followed by the non-key columns of ``right``.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    hot = find_hot_keys(left, key) if hot is None else hot
    join_cols = list(key)
    if hot:
        left = left.withColumn(_SALT, hot.salt(left))
        right = right.withColumn(_SALT, hot.every_salt())
        join_cols.append(_SALT)

    right_aliases = {name: f"_partner_{name}" for name in join_cols}
    predicates = [
        col(name).eqNullSafe(col(alias)) if null_safe else col(name) == col(alias)
        for name, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, predicates), how
    )
    return joined.drop(_SALT, *right_aliases.values())


def to_keyed_struct(
    df: DataFrame,
    key: Sequence[str],
    struct_col: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Select the key and a struct of ``fields`` (default: all columns), which is null if unmatched in a left join."""
    return df.select(
        *key, struct(*(df.columns if fields is None else fields)).alias(struct_col)
    )


def join_parent_struct(
    children: DataFrame,
    parents: DataFrame,
    key: Sequence[str],
    struct_col: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Left join each child to its parent's ``fields``, nested in ``struct_col``, which is null for orphans.

    ``parents`` must have one row per key; deduplicate it with ``min_row_per_key`` if needed.
    """
    return salted_join(children, to_keyed_struct(parents, key, struct_col, fields), key)


def find_childless_parents(
    parents: DataFrame, children: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the parent rows that no child references. Null keys never match."""
    return salted_join(parents, children.select(*key).distinct(), key, "left_anti")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows of ``df`` that a later join with ``keys_df`` would discard, to avoid shuffling them.

    The scan is filtered with a broadcast semi join. If the keys are too large to broadcast, ``df`` is
    returned unchanged and the later join does the filtering.
    """
    for keys in (keys_df.select(*key), keys_df.select(*key).distinct()):
        if bounds.fits_broadcast(keys):
            return df.join(broadcast(keys), list(key), "left_semi").select(*df.columns)
    return df


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate grows with the number
    of keys, so the first DataFrame still needs a join to confirm its matches.
    """
    num_words = max(
        1, min(keys_df.count() // _KEYS_PER_WORD, bounds.BROADCAST_BYTES // _WORD_BYTES)
    )
    types = dict(df.dtypes)
    hash_sql = (
        f"xxhash64({', '.join(f'try_cast({name} AS {types[name]})' for name in key)})"
    )
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)
