"""Connected components of links between documents, by alternating star contractions.

Each round points every node at the least node next to it, first over its larger neighbours, then
over its smaller ones, until all nodes of a component point at its least node. The number of rounds
grows with the logarithm of the longest chain. Least neighbours are counted before the shuffle and
joined back as a table of their own, which lets Spark split the rows of a node with many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.tables import ensure_scratch_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b) but the least of each component."""
    ensure_scratch_dir(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).checkpoint()
        larger = both.where("other > node").join(least, "node")
        hung = larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct().checkpoint()
        least = hung.groupBy("high").agg(F.min("low").alias("least")).checkpoint()
        smaller = hung.join(least, "high").where("low <> least").select("low", "least")
        edges = least.union(smaller).toDF("high", "low").distinct().checkpoint()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
