"""Connected components of a document graph, computed entirely on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthroll.session import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the (``a``, ``b``) edge list to ``root``, the smallest node in its component.

    Each iteration links a node's smaller neighbours to their minimum and then applies pointer jumping, as in
    the star operations of Kiveris et al. (2014), so long paths shrink geometrically. Nodes are reduced with
    partial aggregation, and join inputs are materialized so that Spark can split skewed keys.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        relinked_edges = edges.join(parents, "node").selectExpr(
            "if(root = parent, node, root) AS node",
            "parent AS root",
            "root != parent AS moved",
        )
        compressed_edges = relinked_edges.join(
            parents.withColumnRenamed("node", "root"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(parent, root) AS root",
            "moved OR parent IS NOT NULL AS moved",
        )
        edges = materialize(
            compressed_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").count() == 0:
            return edges.drop("moved")
