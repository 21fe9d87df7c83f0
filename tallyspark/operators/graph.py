"""Connected components over a membership table, by alternating star contractions.

Nodes are linked through hubs: two nodes that belong to the same hub are connected. Every member of
a hub is linked with the hub's smallest member, which keeps the links linear in the memberships even
when one hub holds a large share of the nodes. Each round points every node at the smallest node next
to it, first over its larger neighbours, then over its smaller ones, until every node points at the
smallest node of its component. The number of rounds grows with the logarithm of the longest chain.

Links are written to files and read back every round, each time to the same few folders. That keeps the
lineage short and tells Spark their true size. After a checkpoint it would go on with the size it had
guessed for the join before, and as guesses multiply, that number alone would fill the driver's memory
after some ten rounds. The joins merge sorted rows, since a table that is broadcast in every round stays
in the driver's memory until its next clean-up. Smallest neighbours are joined back as a table of their
own, which lets Spark split the rows of a node with many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.tables import new_work_dir


def connected_components(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``memberships`` has columns (node, hub); ``nodes`` has one column ``node`` and may list
    nodes without any membership, which form components of their own.
    Returns (node, component, component_size).
    """
    work = new_work_dir(memberships.sparkSession, "components")
    nodes = _stored(nodes.select("node").where(F.col("node").isNotNull()).distinct(), f"{work}/nodes")
    members = memberships.select("node", "hub").where(F.col("hub").isNotNull()).distinct()
    members = _stored(members.join(nodes.hint("merge"), "node", "left_semi"), f"{work}/members")
    smallest = members.groupBy("hub").agg(F.min("node").alias("low"))
    links = members.join(smallest.hint("merge"), "hub").where("node <> low")
    stars = _contracted(links.select(F.col("node").alias("high"), "low").distinct(), work)
    labels = nodes.join(stars.withColumnRenamed("high", "node").hint("merge"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), "component").select("node", "component", "component_size")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _contracted(links: DataFrame, work: str) -> DataFrame:
    """Links (high, low) turned into one from each node to the smallest node of its component."""
    while True:
        links = _stored(links, f"{work}/links")
        both = links.union(links.select("low", "high")).toDF("node", "other")
        near = both.groupBy("node").agg(
            F.min("other").alias("least"),
            F.count_if(F.col("other") < F.col("node")).alias("smaller"),
            F.count_if(F.col("other") > F.col("node")).alias("larger"),
        )
        near = _stored(near, f"{work}/near")
        # Done when no node has two smaller neighbours, or one on either side.
        if near.where("smaller > 1 or (smaller = 1 and larger > 0)").isEmpty():
            return links
        hung = both.where("other > node").join(near.hint("merge"), "node")
        hung = hung.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        hung = _stored(hung, f"{work}/hung")
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        smaller = hung.join(least.hint("merge"), "high").where("low <> least").select("low", "least")
        links = least.union(smaller).toDF("high", "low").distinct()
