"""Hard negatives: vectors of another label that lie almost as close to an anchor as its own kind.

The anchors meet all vectors in blocks, so that a task scores a bounded number of pairs. A block keeps
an anchor's nearest vectors of the same label, and once the positives are known, the best vectors of
other labels below each of them: no other pair can be in the result. These scores are shuffled by
anchor and sorted within partitions by (anchor, descending score, id). One pass over the sorted rows
opens a window at each positive and hands out negatives until the window is full or left behind, so
a task holds the open windows only, however many rows an anchor has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import ensure_scratch_dir

#: Anchors and vectors that one task compares, at most on average.
ANCHORS_AT_ONCE, VECTORS_AT_ONCE = 4096, 32_768
#: Rows of the score matrix that are held at once.
SCORED_AT_ONCE = 256
#: Whole numbers up to this size, and sums of them, are exact in double precision.
EXACT = 2.0**53

_PAIRS = "anchor long, other long, score long"


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows that hold whole numbers, exact up to 64 bits; beyond them it fails."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    return (np.vectorize(int, otypes=[object])(a) @ np.vectorize(int, otypes=[object])(b).T).astype(np.int64)


def _first(score: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by key, highest first."""
    if len(score) > n:
        near = np.flatnonzero(score >= np.partition(score, len(score) - n)[len(score) - n])
    else:
        near = np.arange(len(score))
    return near[np.lexsort((key[near], -score[near]))][:n]


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    if not found:
        return pd.DataFrame({"anchor": [], "other": [], "score": []}, dtype="int64")
    return pd.DataFrame({
        "anchor": np.repeat([anchor for anchor, _, _ in found], [len(other) for _, other, _ in found]),
        "other": np.concatenate([other for _, other, _ in found]),
        "score": np.concatenate([score for _, _, score in found]),
    })


def _scores(anchors: pd.DataFrame, others: pd.DataFrame, scale: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place with its scores against all others."""
    if not len(anchors) or not len(others):
        return
    a, b = (np.floor(scale * np.stack(rows["vector"].to_numpy()).astype(np.float64)) for rows in (anchors, others))
    for at in range(0, len(a), SCORED_AT_ONCE):
        for i, row in enumerate(whole_products(a[at : at + SCORED_AT_ONCE], b)):
            yield at + i, row


def nearest_alike(anchors: pd.DataFrame, others: pd.DataFrame, n: int, scale: float) -> pd.DataFrame:
    """Each anchor's n best other rows of its label in one block."""
    key, label, found = others["key"].to_numpy(), others["label"].to_numpy(), []
    for i, score in _scores(anchors, others, scale):
        own = anchors["key"].iloc[i]
        alike = np.flatnonzero((label == anchors["label"].iloc[i]) & (key != own))
        alike = alike[_first(score[alike], key[alike], n)]
        found.append((own, key[alike], score[alike]))
    return _pairs(found)


def best_below(anchors: pd.DataFrame, others: pd.DataFrame, n: int, least: int, scale: float) -> pd.DataFrame:
    """For each positive score of each anchor, the n best rows of other labels in its window."""
    key, label, found = others["key"].to_numpy(), others["label"].to_numpy(), []
    for i, score in _scores(anchors, others, scale):
        unlike = np.flatnonzero(label != anchors["label"].iloc[i])
        kept = []
        for top in {int(p) for p in anchors["positives"].iloc[i]}:
            within = unlike[(score[unlike] <= top) & (100 * score[unlike] >= least * top)]
            kept.append(within[_first(score[within], key[within], n)])
        kept = np.unique(np.concatenate(kept))
        found.append((anchors["key"].iloc[i], key[kept], score[kept]))
    return _pairs(found)


def open_windows(batches: Iterator[pd.DataFrame], n: int, least: int) -> Iterator[pd.DataFrame]:
    """Negatives of each positive, from rows sorted by anchor and descending score.

    At equal scores positives come first. A window closes when it has ``n`` negatives or when the
    scores fall below ``least`` percent of its positive's.
    """
    anchor, windows = None, []
    for batch in batches:
        out = []
        for own, score, negative, other in batch[["anchor", "score", "negative", "other"]].itertuples(index=False, name=None):
            if own != anchor:
                anchor, windows = own, []
            if not negative:
                windows.append([other, score, 0])
                continue
            windows = [w for w in windows if w[2] < n and 100 * score >= least * w[1]]
            for window in windows:
                window[2] += 1
                out.append((own, window[0], window[2], other, window[1], score))
        yield pd.DataFrame(
            out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        )


def _in_blocks(anchors: DataFrame, others: DataFrame, counts: tuple[int, int], search, schema: str) -> DataFrame:
    """Every block of anchors with every block of vectors of the same dimension, a pair to a task."""
    tasks = anchors.sparkSession.sparkContext.defaultParallelism
    high = -(-counts[0] // ANCHORS_AT_ONCE)
    wide = max(-(-counts[1] // VECTORS_AT_ONCE), min(tasks, -(-counts[1] // 512)))

    def placed(rows: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("key"), F.lit(of)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        found = rows.withColumn(own, place).withColumn(other, every)
        return found.toDF(*found.columns)  # columns of its own, as both sides come from one table

    by = ["size", "row", "column"]
    left = placed(anchors, "row", high, "column", wide).groupBy(*by)
    return left.cogroup(placed(others, "column", wide, "row", high).groupBy(*by)).applyInPandas(search, schema)


def hard_negatives(
    vectors: DataFrame,
    key: str,
    embedding: str,
    label: str,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    scale: float = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down. The ``positives`` best other rows of an anchor's label are its positives; for each,
    the ``negatives`` best rows of other labels follow that score at most as high as the positive and
    at least ``least`` percent of it. Ties go to the smaller key. Keys are whole numbers.

    Rows with a null key, label or vector, or with a null or non-finite component, take no part. Of
    rows that repeat a key, the least by label and vector counts. Vectors of different dimension never
    pair. Anchors without positives, and an empty table, give no rows. Further columns are ignored.
    """
    ensure_scratch_dir(vectors.sparkSession)
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("key"),
        is_anchor.alias("is_anchor"),
        F.struct(F.col(label).alias("label"), F.col(embedding).alias("vector")).alias("row"),
    )
    members = (
        rows.groupBy("key")
        .agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
        .select("key", "is_anchor", "row.label", "row.vector", F.size("row.vector").alias("size"))
        .checkpoint()
    )
    others = members.drop("is_anchor")
    counts = members.agg(F.count_if("is_anchor"), F.count(F.lit(1))).first()
    if not counts[0]:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    anchors = members.where("is_anchor").drop("is_anchor")

    alike = _in_blocks(anchors, others, counts, lambda a, b: nearest_alike(a, b, positives, scale), _PAIRS)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "other"))
    chosen = alike.withColumn("place", place).where(F.col("place") <= positives).drop("place").checkpoint()
    scores = chosen.groupBy(F.col("anchor").alias("key")).agg(F.collect_set("score").alias("positives"))
    unlike = _in_blocks(
        anchors.join(scores, "key"), others, counts, lambda a, b: best_below(a, b, negatives, least, scale), _PAIRS
    )
    pairs = chosen.withColumn("negative", F.lit(False)).unionByName(unlike.withColumn("negative", F.lit(True)))
    ordered = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "other")
    return ordered.mapInPandas(lambda batches: open_windows(batches, negatives, least), _RESULT)


_RESULT = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)
