"""Near duplicates by SimHash: fingerprints compared in tiles with exclusive-or and bit counts.

Documents first become 64-bit fingerprints, and equal fingerprints one row. Two fingerprints that
differ in at most ``radius`` bits agree on at least one of ``radius + 1`` segments, so tiles hold
fingerprints that share a segment; sorted by their number of set bits, pairs of tiles whose counts
are further apart than the radius are skipped. No link is lost. A segment shared by very many
fingerprints is cut into parts that meet in pairs, each pair in one task. Tasks return the links
as a forest, at most one row for each fingerprint and tile, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyspark.llm.components import components
from tallyspark.llm.texts import send_few_texts, words_of
from tallyspark.sources.tables import ensure_scratch_dir

TILE = 256
#: Fingerprints of one segment value that one task compares; more are cut into parts of this size.
PART = 16_384
HASHES_AT_ONCE = 1 << 18


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number; 0 without words."""
    words = words_of(text)
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    totals = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE], strict=False)
        totals += bit_totals(np.array([xxh64_intdigest(line[s:e], 42) for s, e in spans], np.uint64))
    return int(np.packbits(totals * 2 > len(ends)).view(">i8")[0])


def bit_totals(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, highest bit first."""
    padded = np.zeros((len(hashes) + 127) // 128 * 128, ">u8")
    padded[: len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8)).reshape(-1, 128, 64)
    return bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[i] and b[i] for all i in the forest ``root``, where roots are least."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := root[root], root):
            root[:] = up


def tile_forest(block: np.ndarray, prints: np.ndarray, ones: np.ndarray, nodes: np.ndarray, radius: int):
    """Links between rows of equal block within the radius, as (node, least node) of a forest.

    Rows are sorted by block and number of set bits.
    """
    names, at = np.unique(nodes, return_inverse=True)
    root = np.arange(len(names))
    for i in range(0, len(prints), TILE):
        last = min(i + TILE, len(prints)) - 1
        for j in range(i, len(prints), TILE):
            if j > i and (block[j] != block[last] or int(ones[j]) - int(ones[last]) > radius):
                break
            near = np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE]) <= radius
            if i == j:
                near = np.triu(near, 1)
            if near.any():
                a, b = np.nonzero(near)
                join_roots(root, at[a + i], at[b + j])
    linked = np.flatnonzero(root != np.arange(len(names)))
    return names[linked], names[root[linked]]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other.

    ``prints`` has one row for each distinct ``print`` (long) with its ``node`` (long).
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    segments = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned(F.shiftleft("print", 64 - hi), 64 - hi + lo).alias("value"))
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False))
    ])
    rows = prints.select("print", "node", F.inline(segments))
    crowded = (
        rows.groupBy("segment", "value").count().where(F.col("count") > PART)
        .select("segment", "value", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
        .checkpoint()
    )
    placed = rows.join(crowded, ["segment", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    mine = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.struct(F.least(mine, o).alias("p"), F.greatest(mine, o).alias("q")))
    tiled = (
        placed.select("print", "node", "segment", "value", F.inline(pairs))
        .select("print", "node", F.xxhash64("segment", "value", "p", "q").alias("block"), F.bit_count("print").alias("ones"))
        .repartition("block")
        .sortWithinPartitions("block", "ones")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def forest(rows: pd.DataFrame) -> pd.DataFrame:
            columns = (rows["block"].to_numpy(), rows["print"].to_numpy().view(np.uint64), rows["ones"].to_numpy(), rows["node"].to_numpy())
            return pd.DataFrame(dict(zip(("a", "b"), tile_forest(*columns, radius), strict=True)))

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) < 4 * PART:
                continue
            rows = pd.concat(waiting, ignore_index=True)
            cut = int(np.searchsorted(rows["block"].to_numpy(), rows["block"].iloc[-1]))  # the last block may go on
            waiting = [rows.iloc[cut:]]
            if cut:
                yield forest(rows.iloc[:cut])
        if waiting:
            yield forest(pd.concat(waiting, ignore_index=True))

    return tiled.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(key, ``content``, ``fingerprint`` long, ``component_id``): one row for each document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; the component is
    the least key that links lead to, the document's own included. Texts without words have the
    fingerprint 0 and are linked like any other. Rows without a key get a null component unless
    they share a fingerprint with rows that have one. ``content`` is Spark's xxhash64 of the text; it
    tells rows apart that repeat a key.
    """
    ensure_scratch_dir(docs.sparkSession)
    send_few_texts(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    marked = docs.select(
        F.col(key), F.xxhash64(text).alias("content"), fingerprint(F.col(text)).alias("fingerprint")
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node")).checkpoint()
    links = fingerprint_links(distinct.where("node is not null").select(F.col("fingerprint").alias("print"), "node"), radius)
    found = components(links)
    named = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select(key, "content", "fingerprint", "component_id")
