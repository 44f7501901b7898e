"""Apply the census load's three-level denormalization to customers, orders and order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from hearthroll.layout import LOCATION, NO_NAME
from hearthroll.operators.joins import find_childless_parents, join_parent_struct
from hearthroll.operators.lookup import Dictionary, Lookup
from hearthroll.session import output_folder, run_concurrently
from hearthroll.sinks.files import write_json_lines
from hearthroll.sinks.tables import StoredTable

# Read schemas for the input tables. Customer and order keys are unique.
ORDER_TABLES = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_mktsegment string, c_nationkey int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_returnflag string",
}


def order_hierarchy_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write every order line with its order, customer and location nested, and return the stored table.

    Customers without orders and orders without lines are written to two JSON Lines error outputs.
    """
    output = output_folder(spark, output)
    regions, nations, customers, orders, lines = (
        spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
        for name, schema in ORDER_TABLES.items()
    )
    # Join keys must have the same name on both sides.
    customer_dim = customers.withColumnRenamed("c_custkey", "o_custkey")
    line_order_keys = lines.select(col("l_orderkey").alias("o_orderkey"))

    customer_dim = _with_location(customer_dim, nations, regions)
    enriched_orders = join_parent_struct(
        orders,
        customer_dim,
        ["o_custkey"],
        "cliente",
        ["c_name", "c_mktsegment", LOCATION],
    )
    enriched_orders = enriched_orders.withColumnRenamed("o_orderkey", "l_orderkey")
    enriched_lines = join_parent_struct(
        lines,
        enriched_orders,
        ["l_orderkey"],
        "pedido",
        ["o_orderstatus", "o_orderpriority", "cliente"],
    )

    customers_without_orders = find_childless_parents(
        customers, orders.select(col("o_custkey").alias("c_custkey")), ["c_custkey"]
    )
    orders_without_lines = find_childless_parents(
        orders, line_order_keys, ["o_orderkey"]
    )
    table = StoredTable(spark, f"{output}/lineas")
    run_concurrently(
        spark,
        partial(table.replace, enriched_lines),
        partial(
            write_json_lines,
            customers_without_orders,
            f"{output}/errores/clientes_sin_pedidos",
        ),
        partial(
            write_json_lines,
            orders_without_lines,
            f"{output}/errores/pedidos_sin_lineas",
        ),
    )
    return table.read()


def _with_location(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add an ``ubicacion`` struct with each customer's nation and region names."""
    location_names = nations.join(
        regions, col("n_regionkey") == col("r_regionkey"), "left"
    ).select(
        col("n_nationkey").cast("string").alias("codigo"),
        col("r_name").alias("region"),
        col("n_name").alias("nacion"),
    )
    location_cols = ["region", "nacion"]
    entries = (
        location_names.unpivot("codigo", location_cols, "campo", "texto")
        .dropna()
        .select("campo", "codigo", "texto")
    )
    lookups = {
        name: Lookup(name, "c_nationkey", lit(NO_NAME)) for name in location_cols
    }
    return (
        Dictionary(entries)
        .look_up(customers, lookups)
        .withColumn(LOCATION, struct(*location_cols))
    )
