"""Drop lines that repeat across documents, word for word or up to a few words.

As in a log parser, lines descend a tree of templates: by their number of words first, then by the
leading words at their start and at a few later places, so that lines may vary anywhere. Numbers,
addresses and links are fields, which all count as the same word there. At a node each line is
compared, place by place, with the first line there, the node's template. Lines that don't follow it
go on to deeper nodes, by more leading words. Lines that consist mostly of fields, such as rows of a
table, only go if they are equal. Nodes are hashed and lines only joined, so no group of lines is
ever gathered in one place, however many it has.

Most lines meet no other at any node. A first pass over the texts finds those that may, by hashes
alone, and marks them in a bit set of fixed size. Only marked lines are written and compared.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType
from xxhash import xxh32_intdigest, xxh64_intdigest

from tallyspark.llm.texts import send_few_texts, sent_if_small
from tallyspark.sources.tables import ensure_scratch_dir, new_work_dir

#: Words with a digit, an at sign or a scheme, or without a letter, are fields of a template.
FIELD = re.compile(rb"[0-9@]|://|^[^A-Za-z\x80-\xff]*$")
#: One of so many literal words may differ between lines of one template.
VARIES = 5
#: At most so many places of a line, evenly spaced, lead into the tree.
ENTRIES = 6
#: How many leading words the nodes of each level share.
DEPTHS = (4, 8, 16)
MOST_REMEMBERED = 1 << 17
#: The bit set of lines that may repeat has 2 to this power words of 64 bits: 16 MB for any corpus.
#: In a very large one more lines are marked by chance, which costs time but changes no result.
MARK_WORDS = 21
#: Odd, so that the lines of a document get ids far apart.
STEP = 0x9E3779B97F4A7C15
#: What tells a line from all others; the content tells rows apart that repeat a key.
PLACE = ["_key", "_content", "line"]


class Codes(dict):
    """A number for each word, 0 for fields; starts anew when full."""

    def __missing__(self, word: bytes) -> int:
        code = 0 if FIELD.search(word) else xxh32_intdigest(word) or 1
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[word] = code
        return code

    def of(self, words: list[bytes]) -> array:
        return array("I", map(self.__getitem__, words))


def same_template(line: bytes, first: bytes) -> bool:
    """Whether few enough places differ between two lines, given as packed codes."""
    own, other = np.frombuffer(line, np.uint32), np.frombuffer(first, np.uint32)
    return len(own) == len(other) and np.count_nonzero(own != other) * VARIES <= np.count_nonzero(own)


@F.pandas_udf(BooleanType())
def follows(own: pd.Series, first: pd.Series) -> pd.Series:
    return pd.Series([same_template(a, b) for a, b in zip(own, first, strict=True)], dtype=bool)


@F.pandas_udf(StringType())
def without_lines(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, dropped in batches:
        kept = []
        for t, gone in zip(texts, dropped, strict=True):
            if t is not None and gone is not None and len(gone):
                gone = set(gone)
                t = "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)
            kept.append(t)
        yield pd.Series(kept, dtype=object)


def follows_templates(codes: array, least_words: int) -> bool:
    """Whether enough words of a line are literal."""
    return len(codes) - codes.count(0) >= max(least_words, len(codes) / 2)


def first_nodes(words: list[bytes], codes: array, least_words: int) -> list[int]:
    """Hashes of the nodes of the first level that a line passes, and of all its words."""
    found = [xxh64_intdigest(b" ".join(words))]
    if follows_templates(codes, least_words):
        n, packed = len(codes), codes.tobytes()
        entries = min(n // VARIES + 1, ENTRIES)
        for entry in range(entries):
            start, end = n * entry // entries, n * (entry + 1) // entries
            found.append(xxh64_intdigest(packed[4 * start : 4 * min(end, start + DEPTHS[0])], n * ENTRIES + entry))
    return found


def marked_lines(keyed: DataFrame, least_words: int) -> np.ndarray:
    """A bit set of the lines that pass a node of the first level which another line passes too.

    Of the lines of a batch that meet at a node only one is sent on under that node, so common lines
    don't pile up in one task.
    """

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            rows, numbers, counts, found = [], array("Q"), [], array("Q")
            for row, t in enumerate(batch.column(1)):
                for i, line in enumerate((t.as_py() or b"").split(b"\n")):
                    words = line.split()
                    if len(words) >= least_words:
                        own = first_nodes(words, codes.of(words), least_words)
                        found.extend(own)
                        rows.append(row)
                        numbers.append(i)
                        counts.append(len(own))
            if not rows:
                continue
            ids = np.repeat(line_ids(batch.column(0), rows, numbers), counts)
            node = np.array(found, np.uint64)
            _, first, at, times = np.unique(node, return_index=True, return_inverse=True, return_counts=True)
            others = np.ones(len(node), bool)
            others[first] = False
            node[others] = ids[others]  # has met its like already
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), pa.array(ids.view(np.int64)), pa.array(times[at] > 1)], ["node", "id", "met"]
            )

    sent = keyed.select("_row", F.col("_text").cast("binary")).mapInArrow(passed, "node long, id long, met boolean")
    met = sent.withColumn("lines", F.count(F.lit(1)).over(Window.partitionBy("node"))).where("met or lines > 1")
    words = (
        met.groupBy(F.shiftrightunsigned("id", 64 - MARK_WORDS).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits")).toPandas()
    )
    marks = np.zeros(1 << MARK_WORDS, np.uint64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def line_ids(documents: pa.Array, rows: list[int] | np.ndarray, numbers: array | np.ndarray) -> np.ndarray:
    """A 64-bit id for each line, from the hash of its document and its number there."""
    hashes = documents.to_numpy(zero_copy_only=False).view(np.uint64)
    return hashes[np.asarray(rows, np.int64)] + np.asarray(numbers, np.uint64) * np.uint64(STEP)


def coded_lines(keyed: DataFrame, least_words: int, marks: Broadcast) -> DataFrame:
    """One row for each marked line: its place, a hash of its words, their codes.

    The codes are null if too few words are literal for the line to follow a template.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            split = [(t.as_py() or b"").split(b"\n") for t in batch.column(3)]
            sizes = np.array([len(own) for own in split], np.int64)
            row = np.repeat(np.arange(len(split)), sizes)
            number = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids = line_ids(batch.column(2), row, number)
            marked = np.flatnonzero(marks.value[ids >> np.uint64(64 - MARK_WORDS)] >> (ids & np.uint64(63)) & np.uint64(1))
            rows, numbers, hashes, packed = [], [], array("Q"), []
            for r, i in zip(row[marked].tolist(), number[marked].tolist(), strict=True):
                words = split[r][i].split()
                if len(words) < least_words:
                    continue
                own = codes.of(words)
                rows.append(r)
                numbers.append(i)
                hashes.append(xxh64_intdigest(b" ".join(words)))
                packed.append(own.tobytes() if follows_templates(own, least_words) else None)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(numbers, pa.int32()),
                 pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(packed, pa.binary())],
                [*PLACE, "words", "codes"],
            )

    kind = keyed.schema["_key"].dataType.simpleString()
    texts = keyed.select("_key", "_content", "_row", F.col("_text").cast("binary"))
    return texts.mapInArrow(coded, f"_key {kind}, _content long, line int, words long, codes binary")


def nodes(lines: DataFrame) -> DataFrame:
    """The nodes that each line passes, by leading words.

    A line enters at one place more than may differ, up to ``ENTRIES``. So of two short lines of one
    template, some stretch always agrees. Each stretch leads to a node on every level it is long
    enough for.
    """
    n = F.expr("length(codes) div 4")
    entries = F.least(F.floor(n / VARIES) + 1, F.lit(ENTRIES)).cast("int")
    entered = lines.where("codes is not null").select(*PLACE, "codes", n.alias("n"), entries.alias("entries")).select(
        "*", F.explode(F.sequence(F.lit(1), "entries")).alias("entry")
    )
    start, end = F.expr("n * (entry - 1) div entries"), F.expr("n * entry div entries")

    def leading(depth: int) -> Column:
        stretch = F.col("codes").substr((4 * start + 1).cast("int"), (4 * F.least(end - start, F.lit(depth))).cast("int"))
        return F.xxhash64("n", "entry", stretch)

    return entered.select(*PLACE, F.explode(F.array_distinct(F.array(*[leading(depth) for depth in DEPTHS]))).alias("node"))


def met_before(placed: DataFrame, node: str) -> DataFrame:
    """The rows whose node another document passes too, with the smallest key there as ``first``."""
    repeated = (
        placed.groupBy(node).agg(F.min("_key").alias("first"), F.max("_key").alias("last"))
        .where("first < last").select(node, "first").checkpoint()
    )
    return placed.join(sent_if_small(repeated), node)


def lines_of_templates(placed: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that follow the template of a node they pass, as pairs of places."""
    firsts = (
        placed.groupBy("node").agg(F.min(F.struct(*PLACE)).alias("template"), F.max("_key").alias("last"))
        .where("template._key < last").select("node", "template")
    )
    met = placed.join(firsts, "node").where("_key > template._key")
    pairs = met.select(F.struct(*PLACE).alias("place"), "template").distinct().checkpoint()
    coded = lines.select(F.struct(*PLACE).alias("place"), "codes")
    templates = pairs.select("template").distinct().checkpoint()
    first = coded.toDF("template", "first_codes").join(sent_if_small(templates), "template", "left_semi")
    return (
        coded.join(sent_if_small(pairs), "place").join(first, "template")
        .where(follows("codes", "first_codes")).select("place", "template").checkpoint()
    )


def drop_repeated_lines(docs: DataFrame, key: str, text: str, least_words: int = 3) -> DataFrame:
    """The documents without lines that a document of smaller key has, up to fields and a few words.

    What a line is dropped for stays in the corpus, and lines that repeat within one document only
    are left alone. ``dropped_lines`` counts what went. Lines of fewer than ``least_words`` words
    stay, as do texts that are null and documents without a key. Repeated rows are one document. A
    document of which every line goes stays with an empty text. Texts and lines of any length are
    compared whole, and an empty table gives an empty one. An input column named dropped_lines is
    replaced.
    """
    spark = docs.sparkSession
    ensure_scratch_dir(spark)
    send_few_texts(spark)
    content = F.xxhash64(text)
    keyed = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), content.alias("_content"), F.xxhash64(key, content).alias("_row"), F.col(text).alias("_text")
    )
    marks = spark.sparkContext.broadcast(marked_lines(keyed, least_words))
    folder = new_work_dir(spark, "lines")
    coded_lines(keyed, least_words, marks).write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")
    equal = met_before(marked.select(*PLACE, "words"), "words").where("_key > first").select(*PLACE).distinct().checkpoint()
    others = marked.where("codes is not null").join(sent_if_small(equal), PLACE, "left_anti")
    others.select(*PLACE, "codes").dropDuplicates(PLACE).write.parquet(f"{folder}/others")
    lines = spark.read.parquet(f"{folder}/others")
    met_before(nodes(lines), "node").select(*PLACE, "node").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    alike = lines_of_templates(placed, lines)
    similar, needed = None, None  # lines dropped so far, and the templates they were dropped for
    while True:
        if needed is not None:
            alike = alike.join(sent_if_small(needed.toDF("place")), "place", "left_anti")
        going = alike.select(F.col("place").alias("template")).distinct()
        dropped = alike.join(going, "template", "left_anti").checkpoint()  # only for lines that stay
        if dropped.isEmpty():
            break
        places = sent_if_small(dropped.select("place").distinct().checkpoint())
        similar = (places if similar is None else similar.union(places)).checkpoint()
        found = dropped.select("template")
        needed = (found if needed is None else needed.union(found)).distinct().checkpoint()
        # Only nodes that lost a line can have another template now; what is known of the others holds.
        touched = placed.join(places.select("place.*"), PLACE, "left_semi").select("node").distinct().checkpoint()
        left = placed.join(sent_if_small(touched), "node", "left_semi").join(sent_if_small(similar).select("place.*"), PLACE, "left_anti")
        known = alike.join(places, "place", "left_anti").join(places.toDF("template"), "template", "left_anti")
        alike = known.select("place", "template").union(lines_of_templates(left, lines)).distinct().checkpoint()

    gone = equal if similar is None else equal.union(similar.select("place.*"))
    lost = gone.groupBy("_key", "_content").agg(F.collect_set("line").alias("_gone"))
    kept = docs.drop("dropped_lines").withColumn("_content", content)
    joined = kept.join(lost, (kept[key] == lost["_key"]) & (kept["_content"] == lost["_content"]), "left")
    shorter = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(without_lines(F.col(text), F.col("_gone")))
    return joined.select(
        *[shorter.alias(text) if c == text else kept[c] for c in docs.columns if c != "dropped_lines"],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("dropped_lines"),
    )
