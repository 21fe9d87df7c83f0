"""Mix the sources of a corpus to target weights by repeating or thinning their documents.

One aggregate gives each source's size; the targets are then a small table with a row for each
source, and every document takes part on its own: it is emitted ``floor(rate)`` times, plus once
more if a draw seeded by its key falls below the fraction of its source's rate. No document waits
for another, so a source that holds a third of the corpus is no heavier than any other.

The draws of a source lie on a circle, and the documents in an arc as long as the fraction get the
extra copy. Any start of the arc gives every document the same chance, so each source gets the start
with which the words taken come closest to its target. This matters where few documents, or a few very
long ones, make up a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.texts import hash_draw, sent_if_small
from tallyspark.sources.tables import ensure_scratch_dir

#: Starts of the arc to choose from.
STARTS = 64


def source_targets(
    docs: DataFrame, source: str, size: Column, weights: tuple[float, ...], share: float, most_repeats: float
) -> DataFrame:
    """One row for each source: ``mix_source``, ``source_size``, ``target`` and ``rate``.

    Sources in code point order, null last, take the weights in turn and split ``share`` times the
    whole corpus by them. A source never gives more than ``most_repeats`` times its size; what it
    can't give goes to the others by weight. The rate is the target over the size (0 if empty).
    """
    sizes = docs.groupBy(F.col(source).alias("mix_source")).agg(F.sum(size).cast("long").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighted = sizes.select("mix_source", "source_size", weight.alias("weight")).withColumn(
        "most", F.col("source_size") * float(most_repeats)
    )
    # Sources fill up in the order of most / weight. Each row gets the level (words for a weight of
    # one) at which what is left would be shared by itself and the rows after it.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("mix_source").asc_nulls_last())
    everything = Window.partitionBy()
    given = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn(
        "level", (F.sum("source_size").over(everything) * float(share) - given) / sharing
    ).withColumn("free", F.col("level") < F.col("most") / F.col("weight"))
    level = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    target = F.when(F.col("free"), F.least("most", F.col("weight") * level)).otherwise(F.col("most"))
    return levels.withColumn("target", target).select(
        "mix_source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def best_starts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets with ``start``, where the arc of the draws that give an extra copy begins.

    ``rows`` have ``draw``, ``mix_source`` and ``size``. Their sizes are added up for each of STARTS
    slices of the circle. An arc is some whole slices and the first part of another.
    """
    arc = (F.col("rate") - F.floor("rate")) * STARTS
    known = targets.select(F.col("mix_source").alias("own"), arc.alias("arc"))
    place = F.col("draw") * STARTS
    slices = (
        rows.join(sent_if_small(known), rows["mix_source"].eqNullSafe(known["own"]))
        .groupBy("mix_source", "arc", F.floor(place).cast("int").alias("slice"))
        .agg(F.sum("size").alias("whole"), F.sum(F.when(place % 1 < F.col("arc") % 1, F.col("size"))).alias("part"))
        .groupBy("mix_source", "arc")
        .agg(F.map_from_entries(F.collect_list(F.struct("slice", F.struct("whole", "part")))).alias("slices"))
    )

    def words(slice_: Column, field: str) -> Column:
        return F.coalesce(F.try_element_at("slices", (slice_ % STARTS).cast("int"))[field], F.lit(0)).cast("double")

    def miss(start: Column) -> Column:
        taken = F.aggregate(
            F.sequence(F.lit(0), F.lit(STARTS - 1)),
            words(start + F.floor("arc"), "part"),
            lambda total, i: total + F.when(i < F.floor("arc"), words(start + i, "whole")).otherwise(0.0),
        )
        return F.struct(F.abs(taken - F.col("wanted")).alias("miss"), start.alias("start"))

    everything = F.aggregate(F.map_values("slices"), F.lit(0.0), lambda t, s: t + F.coalesce(s["whole"], F.lit(0)))
    starts = slices.withColumn("wanted", everything * F.col("arc") / STARTS).select(
        F.col("mix_source").alias("own"),
        (F.array_min(F.transform(F.sequence(F.lit(0), F.lit(STARTS - 1)), miss))["start"] / STARTS).alias("start"),
    )
    return targets.join(starts, targets["mix_source"].eqNullSafe(starts["own"])).drop("own")


def with_copies(
    docs: DataFrame,
    key: str,
    source: str,
    size: Column,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """The documents with ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    Input columns of those names are replaced. Reruns agree, and rows with equal keys share a
    draw. A null source is a source of its own; an empty table stays empty.
    """
    ensure_scratch_dir(docs.sparkSession)
    draw = hash_draw(F.col(key), seed)
    rows = docs.select(draw.alias("draw"), F.col(source).alias("mix_source"), size.alias("size")).checkpoint()
    targets = source_targets(rows, "mix_source", F.col("size"), weights, share, most_repeats).checkpoint()
    targets = sent_if_small(best_starts(rows, targets).checkpoint())
    kept = docs.drop("source_size", "target", "copies", "mix_source", "rate", "start")
    along = (hash_draw(kept[key], seed) - F.col("start") + 1) % 1
    extra = (along < F.col("rate") - F.floor("rate")).cast("long")
    return kept.join(targets, kept[source].eqNullSafe(targets["mix_source"]), "left").select(
        *[kept[c] for c in kept.columns], "source_size", "target", (F.floor("rate") + extra).alias("copies")
    )


def mix(docs: DataFrame, key: str, source: str, size: Column, **settings) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, columns as they were."""
    counted = with_copies(docs, key, source, size, **settings)
    repeated = counted.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*docs.columns)
