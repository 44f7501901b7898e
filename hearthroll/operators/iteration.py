"""Iterative algorithms on tables of counts between places or groups.

Spark first aggregates the census into such a table. Its size scales with the number of codes rather than
persons, so running each iteration as a Spark job would be nearly all overhead. Tables of up to ``LOCAL_ROWS``
rows are solved on the driver; larger ones use joins, materializing each iteration to the shared folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from hearthroll.operators import bounds
from hearthroll.operators.joins import salted_join
from hearthroll.session import materialize

LOCAL_ROWS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the integer edges (``a``, ``b``) with the smallest node id in its ``component``."""
    edges = edges.selectExpr("CAST(a AS bigint)", "CAST(b AS bigint)")
    local_edges = bounds.to_arrow_if_small(edges, LOCAL_ROWS)
    if local_edges is None:
        return _components_by_contraction(edges)

    nodes, endpoints = np.unique(
        [local_edges["a"].to_numpy(), local_edges["b"].to_numpy()], return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return edges.sparkSession.createDataFrame(
        pa.table({"node": nodes, "component": nodes[root]})
    )


def _components_by_contraction(edges: DataFrame) -> DataFrame:
    """Find components by randomised contraction (Bögeholz, Brand and Todor, 2020) in O(log n) iterations."""
    labels = (
        edges.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .withColumn("label", col("node"))
    )
    edges = materialize(edges.filter("a != b"))
    for step in count():
        if edges.isEmpty():
            break
        # Map each node to whichever of itself and its neighbours comes first in this iteration's random order.
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (source, target)"
        )
        representative = min_by("target", xxhash64("target", lit(step)))
        node_map = materialize(
            neighbours.groupBy("source").agg(representative.alias("target"))
        )
        edges = materialize(
            _remap_nodes(_remap_nodes(edges, "a", node_map), "b", node_map)
            .filter("a != b")
            .distinct()
        )
        labels = materialize(_remap_nodes(labels, "label", node_map))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return salted_join(labels, component_ids, ["label"]).select("node", "component")


def _remap_nodes(df: DataFrame, column: str, node_map: DataFrame) -> DataFrame:
    joined = salted_join(df, node_map.withColumnRenamed("source", column), [column])
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def redistribute(
    start: DataFrame, rates: DataFrame, steps: Mapping[str, int]
) -> DataFrame:
    """Apply transition rates iteratively, adding a column of amounts for each ``name: step count`` in ``steps``.

    ``start`` has ``node`` and ``amount`` for every node. ``rates`` has ``source``, ``target`` and the
    ``share`` of the source's amount transferred to the target per step; each node's shares sum to 1.
    """
    max_step = max(steps.values())
    local_rates = bounds.to_arrow_if_small(rates, LOCAL_ROWS)
    if local_rates is None:
        rates, result = materialize(rates), start
        amounts = start.select("node", col("amount").cast("double"))
        for step in range(1, max_step + 1):
            flows = salted_join(
                rates, amounts.withColumnRenamed("node", "source"), ["source"], "inner"
            )
            inflows = flows.groupBy(col("target").alias("node")).agg(
                expr("sum(share * amount) AS amount")
            )
            amounts = materialize(inflows)
            for name in (
                name for name, output_step in steps.items() if output_step == step
            ):
                result = result.join(
                    amounts.withColumnRenamed("amount", name), "node", "left"
                ).fillna({name: 0.0})
        return result

    # Safe to collect: every node has a rate, so there are no more nodes than rates.
    result = start.toArrow().sort_by("node")
    nodes = result["node"].to_numpy()
    source, target = (
        np.searchsorted(nodes, local_rates[endpoint].to_numpy())
        for endpoint in ("source", "target")
    )
    share = local_rates["share"].to_numpy()
    history = [result["amount"].to_numpy()]
    for _ in range(max_step):
        history.append(
            np.bincount(
                target, weights=share * history[-1][source], minlength=result.num_rows
            )
        )
    for name, step in steps.items():
        result = result.append_column(name, pa.array(history[step], pa.float64()))
    return start.sparkSession.createDataFrame(result)


def rake(
    cells: DataFrame,
    margins: Sequence[str],
    population_col: str,
    sample_col: str,
    passes: int,
) -> DataFrame:
    """Run iterative proportional fitting and return the sampled cells, each with its per-member ``weight``.

    Each pass scales the weights to match ``population_col`` on each margin in turn. Margins must not be null.
    """
    local_cells = bounds.to_arrow_if_small(cells, LOCAL_ROWS)
    if local_cells is None:
        return _rake_with_joins(cells, margins, population_col, sample_col, passes)

    population = local_cells[population_col].to_numpy()
    sample_size = local_cells[sample_col].to_numpy()
    groups = [
        np.unique(local_cells[margin].to_numpy(), return_inverse=True)[1]
        for margin in margins
    ]
    weight = np.ones(local_cells.num_rows)
    for group in groups * passes:
        target = np.bincount(group, population)[group]
        current = np.bincount(group, weight * sample_size)[group]
        weight *= np.divide(
            target, current, out=np.ones_like(weight), where=sample_size > 0
        )
    weighted = local_cells.append_column("weight", pa.array(weight)).filter(
        sample_size > 0
    )
    return cells.sparkSession.createDataFrame(weighted)


def _rake_with_joins(
    cells: DataFrame,
    margins: Sequence[str],
    population_col: str,
    sample_col: str,
    passes: int,
) -> DataFrame:
    cells = materialize(cells.withColumn("weight", lit(1.0)))
    for margin in list(margins) * passes:
        factors = cells.groupBy(margin).agg(
            expr(
                f"try_divide(sum({population_col}), sum(weight * {sample_col})) AS _factor"
            )
        )
        scaled = salted_join(cells, factors, [margin]).withColumn(
            "weight", expr("weight * coalesce(_factor, 1)")
        )
        cells = materialize(scaled.drop("_factor"))
    return cells.filter(col(sample_col) > 0)
