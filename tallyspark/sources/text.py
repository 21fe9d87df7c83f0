"""Plain text files: one row per line in a string column ``value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob)."""
    return spark.read.text(path)
