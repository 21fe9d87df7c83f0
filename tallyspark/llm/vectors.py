"""Near duplicates among embeddings, by product quantisation with an exact check.

Coarse centroids divide the vectors into inverted lists. What a vector differs by from its centroid
is coded part by part. Every vector visits the lists of its nearest centroids, where table lookups
give its distance to each code; whatever could be close enough given the code's own error is then
compared exactly, in double precision. Equal vectors are one entry with a count, so a group of copies
costs a single comparison. A list with very many vectors is cut into parts, each for one task.

Only the index is fitted on a sample. Every vector is in a list and every vector searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.simhash import join_roots
from tallyspark.llm.texts import hash_draw
from tallyspark.sources.tables import ensure_scratch_dir

#: Vectors that the index is fitted on, at most, and the lists it makes of them.
SAMPLE, MOST_LISTS, VECTORS_PER_LIST = 20_000, 2048, 200
PARTS, CODES = 8, 32
PROBES = 8
#: Vectors of a list that one task searches.
PART_ROWS = 8192
QUERIES_AT_ONCE = 256


def nearest(points: np.ndarray, centers: np.ndarray, n: int = 1) -> np.ndarray:
    """The n nearest centers of each point, nearest first."""
    far = (centers**2).sum(1) - 2 * points @ centers.T
    if n == 1:
        return far.argmin(1)[:, None]
    some = np.argpartition(far, n - 1, axis=1)[:, :n] if n < len(centers) else np.tile(np.arange(len(centers)), (len(points), 1))
    return np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(1, kind="stable"), 1)


def k_means(points: np.ndarray, k: int, steps: int = 8, seed: int = 2) -> np.ndarray:
    centers = points[np.random.default_rng(seed).choice(len(points), k, replace=False)].copy()
    for _ in range(steps):
        own = nearest(points, centers)[:, 0]
        sizes = np.bincount(own, minlength=k)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, points)
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


@dataclass
class Index:
    centers: np.ndarray
    books: list[np.ndarray]  # for each part of the dimensions, its code vectors
    cuts: np.ndarray

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of each part of what is left of vectors, and how far the code is off."""
        codes = np.stack([nearest(rest[:, a:b], book)[:, 0] for a, b, book in self._parts()], 1)
        told = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], 1)
        return codes.astype(np.uint8), np.linalg.norm(rest - told, axis=1)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distance of each vector (as left by the list's centroid) to each code."""
        total = np.zeros((len(rest), len(codes)), np.float32)
        for i, (a, b, book) in enumerate(self._parts()):
            part = rest[:, a:b]
            table = (part**2).sum(1)[:, None] + (book**2).sum(1) - 2 * part @ book.T
            total += table.astype(np.float32)[:, codes[:, i]]
        return np.maximum(total, 0)

    def _parts(self):
        return zip(self.cuts, self.cuts[1:], self.books, strict=False)


def fit_index(units: np.ndarray, vectors: int) -> Index:
    """Fit on unit vectors that stand for ``vectors`` of them."""
    lists = max(1, min(MOST_LISTS, vectors // VECTORS_PER_LIST, len(units) // 4))
    centers = k_means(units, lists)
    rest = units - centers[nearest(units, centers)[:, 0]]
    cuts = np.linspace(0, units.shape[1], min(PARTS, units.shape[1]) + 1).astype(int)
    books = [k_means(rest[:, a:b], min(CODES, len(rest))) for a, b in zip(cuts, cuts[1:], strict=False)]
    return Index(centers, books, cuts)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one dimension as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps very large and very small ones from overflowing
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fitted(units: np.ndarray, width: int) -> np.ndarray:
    """The rows cut or filled up with zeros to the dimension of the index."""
    return np.pad(units[:, :width], ((0, 0), (0, max(0, width - units.shape[1]))))


def search_list(rows: pd.DataFrame, index: Index, least: float) -> pd.DataFrame:
    """Search one part of a list: (a, b, links) with links of a if a = b, else a link of the forest."""
    units = unit_rows(rows["vector"])
    width = index.centers.shape[1]
    rest = fitted(units, width) - index.centers[rows["list"].iloc[0]]
    is_member = rows["member"].to_numpy()
    member, guests = np.flatnonzero(is_member), np.flatnonzero(~is_member)
    if not len(member) or not len(guests):
        return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
    codes, off = index.codes(rest[member])
    if units.shape[1] != width:
        off = np.full(len(member), np.inf)  # the codes say nothing about what was cut off
    reach = (np.sqrt(2 - 2 * least) + off + 1e-4) ** 2
    home, copies, node = (rows[c].to_numpy() for c in ("home", "copies", "node"))
    visits = np.stack(rows["visits"].to_numpy())
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(guests), QUERIES_AT_ONCE):
        asking = guests[at : at + QUERIES_AT_ONCE]
        maybe = index.distances(rest[asking], codes) <= reach
        q, m = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
        close = (units[asking[q]] @ units[member[m]].T >= least) & maybe[np.ix_(q, m)]
        a, b = np.nonzero(close)
        a, b = asking[q[a]], member[m[b]]
        a, b = a[node[a] != node[b]], b[node[a] != node[b]]
        np.add.at(links, a, copies[b])
        # A member that does not visit the list of the asking vector won't find it there.
        unmet = ~(visits[b] == home[a][:, None]).any(1)
        np.add.at(links, b[unmet], copies[a[unmet]])
        join_roots(root, a, b)
    counted, linked = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({
        "a": np.concatenate([node[counted], node[linked]]),
        "b": np.concatenate([node[counted], node[root[linked]]]),
        "links": np.concatenate([links[counted], np.zeros(len(linked), np.int64)]),
    })


def near_vectors(vectors: DataFrame, key: str, embedding: str, least: float = 0.9) -> DataFrame:
    """(key, ``n_links``, ``component_id``, ``kept``): one row for each vector.

    Vectors link if their cosine is ``least`` or more; the component is the least key that links
    lead to, and its vector is kept. Vectors that are null, empty or all zero, or that hold a null or
    non-finite component, link with nothing, and vectors of different dimension never link.
    """
    ensure_scratch_dir(vectors.sparkSession)
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        embedding, lambda x: x != 0
    )
    rows = vectors.select(F.col(key), F.when(usable, F.col(embedding)).alias("vector"))
    distinct = (
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min(key).cast("long").alias("node"), F.count(F.lit(1)).alias("copies"))
        .where("node is not null")
        .checkpoint()
    )
    count = distinct.count()
    alone = rows.where("vector is null").select(
        key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id")
    )
    if count:
        found = _links(distinct, count, least).checkpoint()
        sums = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
        named = (
            distinct.join(sums, "node", "left")
            .join(components(found.where("a <> b").select("a", "b")), "node", "left")
            .select(
                "vector",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"),
            )
        )
        alone = alone.unionByName(rows.join(named, "vector").select(key, "n_links", "component_id"))
    return alone.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def _links(distinct: DataFrame, count: int, least: float) -> DataFrame:
    sample = distinct.where(hash_draw(F.col("node"), 23) < SAMPLE / count).limit(2 * SAMPLE).toPandas()
    if not len(sample):
        sample = distinct.limit(1).toPandas()
    width = int(sample["vector"].map(len).mode().iloc[0])
    index = fit_index(unit_rows(sample["vector"][sample["vector"].map(len) == width]), count)
    probes = min(PROBES, len(index.centers))

    def visits(vectors: pd.Series) -> pd.Series:
        found = np.empty(len(vectors), object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for i, own in zip(at, nearest(fitted(unit_rows(vectors.iloc[at]), width), index.centers, probes), strict=True):
                found[i] = own
        return pd.Series(found)

    visiting = F.pandas_udf(visits, "array<int>")
    placed = distinct.withColumn("visits", visiting(F.col("vector"))).withColumn("home", F.col("visits")[0]).checkpoint()
    # Each list is cut by its members and by the vectors that visit it, and every cut of the one
    # meets every cut of the other in a task of its own.
    every = placed.select("*", F.size("vector").alias("size"), F.explode("visits").alias("list"))
    lists = every.groupBy("list", "size").agg(
        F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("guests"),
        F.ceil(F.count(F.when(F.col("list") == F.col("home"), 1)) / PART_ROWS).cast("int").alias("hosts"),
    )
    cut = every.join(F.broadcast(lists), ["list", "size"])  # a row for each list and dimension

    def blocks(rows: DataFrame, member: bool, own: str, other: str) -> DataFrame:
        return (
            rows.withColumn(own, F.pmod(F.xxhash64("node"), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .withColumn("block", F.xxhash64("list", "size", "guests", "hosts"))
            .select("node", "copies", "vector", "visits", "home", "list", F.lit(member).alias("member"), "block")
        )

    asking = blocks(cut.where("hosts > 0"), False, "guests", "hosts")
    searched = asking.unionByName(blocks(cut.where("list = home"), True, "hosts", "guests"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return search_list(rows, index, least)

    return searched.groupBy("block").applyInPandas(search, "a long, b long, links long")
