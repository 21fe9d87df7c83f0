"""Queries over events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import documents as D
from tallyspark.sources.tables import load_table


def event_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event and property; a text that can't be read is one row without a name.

    A QueryExecutionListener sees the number of such texts as ``broken`` of the metric
    ``event_properties``.
    """
    return D.event_properties(load_table(spark, tables_dir, "events"))
