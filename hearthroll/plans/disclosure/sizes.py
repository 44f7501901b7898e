"""Distribution of child records per parent, binned so that no individual parent is identifiable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    log,
    map_from_arrays,
    try_element_at,
)

# Bins are log-scaled and span at least this ratio, so there are at most a few hundred.
_BIN_WIDTH_RATIO = 1.1
# A parent is an outlier if it exceeds this multiple of the largest size that ``min_support`` parents reach.
_OUTLIER_FACTOR = 4


@dataclass
class _SizeBin:
    low: int
    parents: int = 0
    children: int = 0


@dataclass(frozen=True)
class SizeDistribution:
    """Mean size per bin, keyed by lower bound, for the ``parents`` with at most ``limit`` children.

    ``outsized`` is the number of outlier parents above the limit, and ``apart`` is their total child count.
    """

    means: dict[int, float]
    parents: int
    limit: int
    outsized: int
    apart: int

    @classmethod
    def learn(
        cls, parents: DataFrame, size_col: str, min_support: int
    ) -> SizeDistribution:
        """Fit bins of at least ``min_support`` parents, if that many exist. Common small sizes get their own bin."""
        log_bucket = floor(log(_BIN_WIDTH_RATIO, col(size_col) + 0.5))
        histogram = sorted(
            parents.groupBy(log_bucket)
            .agg(F.min(size_col), F.count("*"), F.sum(size_col))
            .collect()
        )
        cumulative_count, outlier_threshold = 0, 0
        for _, lower_bound, count, _ in reversed(histogram):
            cumulative_count, outlier_threshold = (
                cumulative_count + count,
                _OUTLIER_FACTOR * max(lower_bound, 1),
            )
            if cumulative_count >= min_support:
                break
        outlier_buckets = [row for row in histogram if row[1] > outlier_threshold]

        bins: list[_SizeBin] = []
        remaining_parents = sum(count for _, _, count, _ in histogram) - sum(
            count for _, _, count, _ in outlier_buckets
        )
        for _, lower_bound, count, num_children in histogram[
            : len(histogram) - len(outlier_buckets)
        ]:
            if not bins or bins[-1].parents >= min_support <= remaining_parents:
                bins.append(_SizeBin(lower_bound))
            bins[-1].parents += count
            bins[-1].children += num_children
            remaining_parents -= count
        return cls(
            means={
                size_bin.low: size_bin.children / size_bin.parents for size_bin in bins
            }
            or {0: 0.0},
            parents=sum(size_bin.parents for size_bin in bins),
            limit=(
                outlier_buckets[0][1] - 1
                if outlier_buckets
                else sum(size_bin.children for size_bin in bins)
            ),
            outsized=sum(count for _, _, count, _ in outlier_buckets),
            apart=sum(num_children for *_, num_children in outlier_buckets),
        )

    def class_of(self, size: Column) -> Column:
        return array_max(
            F.filter(lit(list(self.means)), lambda lower_bound: lower_bound <= size)
        )

    def drawn(self, lower_bound: Column, quantile: Column) -> Column:
        """Sample a size uniformly around the mean of the bin at ``lower_bound``, using ``quantile`` in [0, 1)."""
        mean = try_element_at(
            map_from_arrays(lit(list(self.means)), lit(list(self.means.values()))),
            lower_bound,
        )
        return F.round(lower_bound + 2 * (mean - lower_bound) * quantile).cast("bigint")
