"""Customer deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.delimited import read_undeclared


def load_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """A delivery of customer files with whatever columns it has, typed by all of their values."""
    return read_undeclared(spark, folder)


CUSTOMER_FILES_SQL = """
SELECT *, CASE WHEN c_custkey = (SELECT MAX(c_custkey) FROM customer) THEN 'HEAD OFFICE'
    ELSE CAST(c_nationkey AS VARCHAR) END AS branch
FROM customer
"""
