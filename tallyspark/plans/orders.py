"""Queries over orders and their line items."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import orders as O
from tallyspark.sources.documents import read_dated_documents
from tallyspark.sources.shards import load_connector_shards, with_declared_columns
from tallyspark.sources.tables import load_table

ORDER_TYPES: dict[str, str] = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": "double",
    "o_orderdate": "timestamp_ntz",
    "o_orderpriority": "string",
}


def late_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items shipped more than 90 days after their order, for follow-up with the supplier."""
    return O.late_shipments(load_table(spark, tables_dir, "lineitem"), load_table(spark, tables_dir, "orders"))


def load_order_history(
    spark: SparkSession,
    fmt: str,
    tables: Sequence[str],
    options: Mapping[str, str] | None = None,
    table_option: str | None = None,
) -> DataFrame:
    """All orders of a warehouse that keeps a table for each year, through any storage format.

    ``options`` go to the format's reader; ``table_option`` names the option that takes a table's name,
    such as ``dbtable``, for formats that don't read paths. Columns that a year lacks are null there.
    """
    return with_declared_columns(load_connector_shards(spark, fmt, tables, options, table_option), ORDER_TYPES)


def load_order_documents(spark: SparkSession, senders: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Orders delivered as JSON lines, a folder for each sender with its (date, timestamp) patterns."""
    schema = ", ".join(f"{c} {t}" for c, t in (ORDER_TYPES | {"order_day": "date"}).items())
    read = [read_dated_documents(spark, folder, schema, *patterns) for folder, patterns in senders.items()]
    return reduce(DataFrame.unionByName, read)


ORDER_HISTORY_SQL = """
SELECT * REPLACE (CASE WHEN o_orderdate IS NULL OR year(o_orderdate) >= 2000 THEN o_orderpriority END AS o_orderpriority)
FROM orders
"""

ORDER_DOCUMENTS_SQL = "SELECT *, CAST(o_orderdate AS DATE) AS order_day FROM orders"

LATE_SHIPMENTS_SQL = """
SELECT l_orderkey, CAST(l_linenumber AS INTEGER) AS l_linenumber, l_partkey, l_suppkey, o_custkey, o_orderpriority,
    CAST(o_orderdate AS DATE) AS order_date, CAST(l_shipdate AS DATE) AS ship_date,
    CAST(CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE) AS INTEGER) AS days_to_ship
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE) > 90
"""
