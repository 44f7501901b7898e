"""Column expressions for integer arithmetic, age bucketing and sentinel value replacement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hearthroll.layout import SUPPRESSED, TOP_AGE, UNKNOWN_NUMBER


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive divisor. Exact for every bigint, unlike ``floor(a / b)``."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def is_age_in_range(min_age: int = 0, max_age: int = TOP_AGE) -> Column:
    """Check whether ``edad`` is within the inclusive range, which defaults to all valid ages."""
    return col("edad").between(min_age, max_age)


def age_group(width: int) -> Column:
    """Round ``edad`` down to a multiple of ``width``, or return -1 for an invalid age."""
    return when(is_age_in_range(), col("edad") - col("edad") % width).otherwise(
        UNKNOWN_NUMBER
    )


def broad_age_group() -> Column:
    """Return the lower bound of an adult's age group: 15, 30, 45, or 60 for ages 60 and over."""
    return least(col("edad") - col("edad") % 15, lit(60))


def sentinel_to_unknown(value: Column, sentinel: int = SUPPRESSED) -> Column:
    """Replace the sentinel with -1 and cast to bigint, preserving nulls."""
    return when(value == sentinel, UNKNOWN_NUMBER).otherwise(value).cast("bigint")


def missing_to_unknown(value: Column, zero_is_missing: bool = True) -> Column:
    """Cast a count to bigint, replacing null (and zero, if ``zero_is_missing``) with -1."""
    is_known = value != 0 if zero_is_missing else value.isNotNull()
    return when(is_known, value).otherwise(UNKNOWN_NUMBER).cast("bigint")


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows that match the condition, returning 0 if none do."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a pseudorandom number in [0, 1), so the result is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
