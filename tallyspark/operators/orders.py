"""Jobs over orders and their line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def late_shipments(lineitem: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Line items shipped more than ``days`` calendar days after their order was placed."""
    placed = orders.select(
        F.col("o_orderkey").alias("l_orderkey"), "o_custkey", "o_orderpriority",
        F.to_date("o_orderdate").alias("order_date"),
    )
    shipped = lineitem.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", F.to_date("l_shipdate").alias("ship_date")
    )
    late = (shipped["l_orderkey"] == placed["l_orderkey"]) & (F.col("ship_date") > F.date_add("order_date", days))
    return shipped.join(placed, late).select(
        shipped["l_orderkey"], F.col("l_linenumber").cast("int").alias("l_linenumber"), "l_partkey", "l_suppkey",
        "o_custkey", "o_orderpriority", "order_date", "ship_date",
        F.date_diff("ship_date", "order_date").alias("days_to_ship"),
    )
