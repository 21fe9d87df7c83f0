"""Queries over stored fractions (``fractions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import fractions as FO
from tallyspark.sources.tables import load_table


def fraction_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fraction in lowest terms with the sign on the numerator."""
    return FO.reduce_fractions(load_table(spark, tables_dir, "fractions"))


def fraction_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fraction's value as a double."""
    return FO.fractions_to_double(load_table(spark, tables_dir, "fractions"))


def fraction_batch_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of each batch's fractions in lowest terms."""
    return FO.batch_sums(load_table(spark, tables_dir, "fractions"))


def fraction_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fractions counted by validity class."""
    return FO.validity_report(load_table(spark, tables_dir, "fractions"))


# --- SQL statements of the same results, for DuckDB over the tables as views -------------

FRACTION_PARTS_CTE = """
WITH p AS (
    SELECT frac_id, batch_id, frac,
        frac IS NOT NULL AND len(frac) = 2 AND frac[1] IS NOT NULL AND frac[2] IS NOT NULL AND frac[2] <> 0 AS ok,
        frac[1] AS n, frac[2] AS d
    FROM fractions
)
"""

FRACTION_REDUCE_SQL = FRACTION_PARTS_CTE + """
SELECT frac_id,
    CASE WHEN ok THEN CAST(sign(d) * n // gcd(n, d) AS BIGINT) END AS num,
    CASE WHEN ok THEN CAST(abs(d) // gcd(n, d) AS BIGINT) END AS den
FROM p
"""

FRACTION_TO_DOUBLE_SQL = FRACTION_PARTS_CTE + """
SELECT frac_id, CASE WHEN ok THEN CAST(n AS DOUBLE) / CAST(d AS DOUBLE) END AS value FROM p
"""

FRACTION_VALIDITY_REPORT_SQL = """
SELECT CASE WHEN frac IS NULL THEN 'null' WHEN len(frac) <> 2 THEN 'wrong_length'
            WHEN frac[1] IS NULL OR frac[2] IS NULL THEN 'null_element'
            WHEN frac[2] = 0 THEN 'zero_denominator' WHEN frac[2] < 0 THEN 'negative_denominator'
            ELSE 'ok' END AS class,
    CAST(COUNT(*) AS BIGINT) AS rows
FROM fractions GROUP BY 1
"""
