"""A Bayesian network over categorical columns, fitted from counts and sampled with joins.

Each column is conditioned on a few parent columns that are sampled before it. The network is stored as a
table with one row per column and value of its first parent (the ``wide`` context). Each row holds the
distribution given that value, plus distributions also conditioned on the other parents (the ``fine``
contexts). Distributions below the minimum support are dropped, and sampling backs off to the next coarser
one, as in a pruned regression tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    first,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearthroll.functions.numbers import uniform
from hearthroll.operators import bounds
from hearthroll.operators.joins import salted_join
from hearthroll.session import materialize

# Maps each sampled column to its parent columns, most informative first.
Dependencies = Mapping[str, Sequence[str]]
# A distribution's guide table splits [0, 1) into this many equal-width slots per value.
_SLOTS_PER_VALUE = 4


def count_cells(df: DataFrame, dependencies: Dependencies) -> DataFrame:
    """Count each column's values for every combination of its parents' values, in a single pass."""
    stack_args = ", ".join(
        ", ".join(
            [
                f"xxhash64('{column}')",
                *_context_hash_exprs(column, parent_cols),
                f"int({column})",
            ]
        )
        for column, parent_cols in dependencies.items()
    )
    stacked = df.selectExpr(
        f"stack({len(dependencies)}, {stack_args}) AS (column, wide, fine, value)"
    )
    return stacked.groupBy(*stacked.columns).count()


class BayesianNetwork:
    """Conditional distributions estimated from cell counts.

    Values seen in fewer than ``min_support`` units are never sampled, and distributions estimated from
    fewer than ``min_support`` units are never used.
    """

    def __init__(self, cell_counts: DataFrame, min_support: int):
        nodes = materialize(
            _nodes(_conditional_distributions(cell_counts, min_support))
        )
        self._nodes = nodes.select("wide", struct("wider", "finer"))
        num_cells = nodes.agg(F.sum("cells")).first()[0] or 0
        self._fits_broadcast = num_cells <= bounds.BROADCAST_ROWS

    def draw(
        self,
        df: DataFrame,
        dependencies: Dependencies,
        key: Sequence[str],
        seed: int,
        **quantiles: Column,
    ) -> DataFrame:
        """Add the sampled columns. Randomness depends only on the row key and seed, so retries are deterministic.

        A column is null where it has no fitted distribution. ``quantiles`` overrides the random quantile for the
        named columns. If an override covers [0, 1) evenly, the sampled frequencies closely match the distribution.
        """
        for layer in _topological_layers(dependencies):
            joined, sampling_inputs, value_exprs = df, [], []
            for column in layer:
                wide_hash, fine_hash = _context_hash_exprs(column, dependencies[column])
                joined = self._with_node(joined, expr(wide_hash), f"_{column}")
                distribution = expr(
                    f"coalesce(_{column}.finer[{fine_hash}], _{column}.wider)"
                )
                quantile = quantiles.get(
                    column, uniform(*key, xxhash64(lit(column), lit(seed)))
                )
                sampling_inputs += [
                    distribution.alias(f"_{column}"),
                    quantile.alias(f"_{column}_luck"),
                ]
                value_index = _inverse_cdf_sql(f"_{column}", f"_{column}_luck")
                value_exprs.append(f"get(_{column}.values, {value_index}) AS {column}")
            df = joined.select(*df.columns, *sampling_inputs).selectExpr(
                *df.columns, *value_exprs
            )
        return df

    def _with_node(
        self, df: DataFrame, wide_hash: Column, output_col: str
    ) -> DataFrame:
        """Join each row to the node for its wide context, adding it as the struct column ``output_col``."""
        nodes = self._nodes.toDF("_wide", output_col)
        if self._fits_broadcast:
            return df.join(broadcast(nodes), wide_hash == col("_wide"), "left").drop(
                "_wide"
            )
        return salted_join(
            materialize(df.withColumn("_wide", wide_hash)), nodes, ["_wide"]
        )


def _inverse_cdf_sql(distribution: str, quantile: str) -> str:
    """Return SQL that counts the cumulative probabilities less than or equal to ``quantile``.

    The guide table (Chen and Asau, 1974) gives the count before the slot of ``quantile``, and the result is almost
    always at most one higher. Only the remaining cases need a full array scan, which has no Spark codegen support.
    """
    start_index = f"get({distribution}.guide, {_guide_slot_sql(quantile, f'{distribution}.shares')})"
    fast_path = " ".join(
        f"WHEN get({distribution}.shares, {start_index} + {offset}) > {quantile} THEN {start_index} + {offset}"
        for offset in (0, 1)
    )
    return f"CASE {fast_path} ELSE size(filter({distribution}.shares, share -> share <= {quantile})) END"


def _guide_slot_sql(quantile: str, cdf: str) -> str:
    return f"try_cast({quantile} * ({_SLOTS_PER_VALUE} * size({cdf})) AS int)"


def _topological_layers(dependencies: Dependencies) -> Iterator[Sequence[str]]:
    """Yield groups of columns that can be sampled together, in topological order."""
    sorter = TopologicalSorter(
        {
            column: dependencies.keys() & parent_cols
            for column, parent_cols in dependencies.items()
        }
    )
    sorter.prepare()
    while columns := sorter.get_ready():
        yield sorted(columns)
        sorter.done(*columns)


def _conditional_distributions(cell_counts: DataFrame, min_support: int) -> DataFrame:
    """Compute each context's ``odds``: its values and cumulative probabilities, or null if below ``min_support``.

    For each slot, the ``guide`` table holds the number of cumulative probabilities in earlier slots.
    A null ``fine`` aggregates over the whole wide context. If ``wide`` is also null, the row covers all units.
    """
    context_cols = ("column", "wide", "fine")

    def total_count_by(*columns: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*columns))

    # Cells per column scale with cardinality, not row count, so one shuffle by column serves all the steps below.
    frequent_cells = (
        cell_counts.repartition("column")
        .withColumn("common", total_count_by("column", "value") >= min_support)
        .filter("common")
    )
    rollup_expr = "stack(3, wide, fine, wide, NULL, NULL, NULL) AS (wide, fine)"
    counts = (
        frequent_cells.selectExpr("column", rollup_expr, "value", "count")
        .groupBy(*context_cols, "value")
        .agg(F.sum("count").alias("count"))
    )
    cumulative_prob = F.sum("count").over(
        Window.partitionBy(*context_cols).orderBy("value")
    ) / total_count_by(*context_cols)
    cdf = sort_array(collect_list(struct("share", "value")))
    distributions = (
        counts.withColumn("share", cumulative_prob)
        .groupBy(*context_cols)
        .agg(
            F.sum("count").alias("units"),
            cdf["share"].alias("shares"),
            cdf["value"].alias("values"),
        )
    )
    num_slots = f"{_guide_slot_sql('share', 'shares')} - IF(passed = 0, -1, {_guide_slot_sql('shares[passed - 1]', 'shares')})"
    guide_table = expr(
        f"flatten(transform(shares, (share, passed) -> array_repeat(passed, {num_slots}))) AS guide"
    )
    distribution_struct = when(
        col("units") >= min_support, struct("shares", "values", guide_table)
    )
    return distributions.select(*context_cols, distribution_struct.alias("odds"))


def _nodes(distributions: DataFrame) -> DataFrame:
    """Build one row per ``wide`` context with its fallback distribution, map of ``finer`` ones and cell count."""
    marginal = first(when(isnull("wide"), col("odds")), ignorenulls=True).over(
        Window.partitionBy("column")
    )
    nodes = (
        distributions.withColumn("overall", marginal)
        .filter("wide IS NOT NULL")
        .groupBy("column", "wide")
        .agg(
            expr(
                "coalesce(first(odds) FILTER (WHERE fine IS NULL), first(overall)) AS wider"
            ),
            expr(
                "collect_list(struct(fine, odds)) FILTER (WHERE fine IS NOT NULL AND odds IS NOT NULL) AS finer"
            ),
        )
    )
    cell_count_expr = "size(wider.values) + size(flatten(finer.odds.values)) AS cells"
    return nodes.selectExpr(
        "wide", "wider", "map_from_entries(finer) AS finer", cell_count_expr
    )


def _context_hash_exprs(column: str, parent_cols: Sequence[str]) -> list[str]:
    """Return SQL for a column's context hashes: wide (the first parent) and fine (the remaining parents).

    Null is hashed as a distinct value. Both hashes include the column name so one table can hold all columns.
    """
    hash_args = [f", {name} IS NULL, bigint({name})" for name in parent_cols]
    return [
        f"xxhash64(xxhash64('{column}'){''.join(part)})"
        for part in (hash_args[:1], hash_args[1:])
    ]
