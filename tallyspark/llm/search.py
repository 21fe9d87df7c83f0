"""Ranked lexical search: the best documents for each query text, by bounds on document intervals.

Every task indexes its documents in chunks. A term's posting list carries what the term adds to each
document's score, with a sparse table that gives the largest entry between any two places in constant
time. For a query, the sum of these maxima bounds every document of an interval. The search takes the
interval with the highest bound, scores the document where its largest entry lies, and divides the
interval there; it ends when no bound reaches the worst of the best documents found so far. These
carry over from chunk to chunk, and only they leave the task.

A document's terms are counted once for a block of queries; their document frequencies come from all
documents before any score is taken.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.texts import send_few_texts
from tallyspark.sources.tables import new_work_dir

#: Documents indexed at once, and intervals divided at once.
CHUNK, AT_ONCE = 4096, 256
#: Query texts searched for together: at most this many, and about this many bytes.
QUERIES_AT_ONCE, BYTES_AT_ONCE = 1000, 4_000_000

#: Letters and digits stay, A-Z in lower case, every other ASCII character parts terms.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

_HITS = "doc long, n long, terms array<int>, times array<int>"
_FOUND = "item int, doc long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """UTF-8 terms of a text: runs of letters, digits and all that is not ASCII."""
    return text.encode("utf-8").translate(_PLAIN).split() if text else []


@dataclass
class Queries:
    """A block of queries: the number of each term, and each query's terms with their repeats."""

    keys: list
    number: dict[bytes, int]
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, keys: list, texts: list[str | None]) -> Queries:
        counts = [Counter(terms_of(text)) for text in texts]
        number = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        terms = [np.array([number[t] for t in sorted(count)], np.int64) for count in counts]
        times = [np.array([count[t] for t in sorted(count)], np.int64) for count in counts]
        return cls(keys, number, terms, times)


@dataclass
class Corpus:
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Postings:
    """Posting lists of one chunk with a range-maximum table over each.

    All lists lie one after the other, ordered by term and place of the document. ``best[k, i]`` is
    the position of the largest of the 2**k entries from i on; questions stay within one list.
    """

    def __init__(self, size: int, terms: np.ndarray, places: np.ndarray, adds: np.ndarray) -> None:
        at = terms * size + places
        order = np.argsort(at, kind="stable")
        self.size, self.at, self.adds, self.places = size, at[order], adds[order], places[order]
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        self.best = np.tile(np.arange(len(at), dtype=np.int32), (longest.bit_length(), 1))
        for k in range(1, len(self.best)):
            half = 1 << (k - 1)
            left, right = self.best[k - 1, :-half], self.best[k - 1, half:]
            self.best[k, :-half] = np.where(self.adds[left] >= self.adds[right], left, right)

    def largest(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term (row) and interval (column): the largest entry, 0 if none, and its document.

        Quickest if terms and intervals are in order, as the lists are then read from front to back.
        """
        start = terms[:, None] * self.size
        a, b = np.searchsorted(self.at, start + low).ravel(), np.searchsorted(self.at, start + high).ravel()
        held = np.flatnonzero(a < b)
        a, b = a[held], b[held]
        level = np.frexp(b - a)[1] - 1
        left, right = self.best[level, a], self.best[level, b - (1 << level)]
        top = np.where(self.adds[left] >= self.adds[right], left, right)
        adds, places = np.zeros((2, len(terms) * len(low)), np.int64)
        adds[held], places[held] = self.adds[top], self.places[top]
        return adds.reshape(len(terms), -1), places.reshape(len(terms), -1)


class Best:
    """The n highest scores seen so far with their documents, ties to the smaller key."""

    def __init__(self, n: int) -> None:
        self.n, self.docs, self.scores = n, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a document must reach to be of interest."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.n else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        docs, scores = np.concatenate([self.docs, docs[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((docs, -scores))[: self.n]
        self.docs, self.scores = docs[order], scores[order]


def search(postings: Postings, docs: np.ndarray, terms: np.ndarray, times: np.ndarray, best: Best) -> int:
    """Add a chunk's best documents for one query; returns how many documents were scored."""
    scored = 0

    def bounded(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The intervals (low, high, bound, document to divide at) that could hold a good document."""
        adds, places = postings.largest(terms, low, high)
        adds *= times[:, None]
        found = np.stack([low, high, adds.sum(0), places[adds.argmax(0), np.arange(len(low))]])
        return found[:, found[2] >= best.least]

    waiting = bounded(np.array([0]), np.array([len(docs)])) if len(terms) else np.zeros((4, 0), np.int64)
    while waiting.shape[1]:
        now, waiting = waiting, waiting[:, :0]
        if now.shape[1] > AT_ONCE:
            order = np.argpartition(-now[2], AT_ONCE)
            now, waiting = now[:, order[:AT_ONCE]], now[:, order[AT_ONCE:]]
        low, high, _, split = now[:, now[0].argsort()]
        best.add(docs[split], (postings.largest(terms, split, split + 1)[0] * times[:, None]).sum(0))
        scored += len(split)
        low, high = np.stack([low, split + 1], 1).ravel(), np.stack([split, high], 1).ravel()
        filled = low < high
        waiting = waiting[:, waiting[2] >= best.least]
        waiting = np.concatenate([waiting, bounded(low[filled], high[filled])], axis=1)
    return scored


def _count_terms(batches: Iterator[pd.DataFrame], number: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Length of every document with a term, and its counts of the query terms."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"], batch["text"], strict=True):
            terms = terms_of(text)
            if terms:
                found = Counter(map(number.get, terms))
                found.pop(None, None)
                rows.append((doc, len(terms), list(found), list(found.values())))
        yield pd.DataFrame(rows, columns=["doc", "n", "terms", "times"])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about CHUNK rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= CHUNK:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if rows:
        yield pd.concat(held, ignore_index=True)


def index_chunk(rows: pd.DataFrame, corpus: Corpus) -> Postings:
    """Posting lists of the rows, each entry what the term adds to the document's score."""
    places = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
    terms, times = (np.concatenate(rows[c].to_numpy()).astype(np.int64) for c in ("terms", "times"))
    norm = 75 + (25 * rows["n"].to_numpy(np.int64) * corpus.documents) // corpus.length
    adds = corpus.weights[terms] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[places]))
    return Postings(len(rows), terms, places, adds)


def _search_task(batches: Iterator[pd.DataFrame], queries: Queries, corpus: Corpus, n: int) -> Iterator[pd.DataFrame]:
    best = [Best(n) for _ in queries.keys]
    for rows in _chunks(batches):
        postings, docs = index_chunk(rows, corpus), rows["doc"].to_numpy(np.int64)
        for terms, times, found in zip(queries.terms, queries.times, best, strict=True):
            search(postings, docs, terms, times, found)
    for item, found in enumerate(best):
        yield pd.DataFrame({"item": np.full(len(found.docs), item, np.int32), "doc": found.docs, "score": found.scores})


def _search_block(docs: DataFrame, queries: Queries, n: int) -> DataFrame:
    """(item, doc, score) of the n best documents of each query of a block, all documents searched."""
    number = queries.number
    hits = docs.mapInPandas(lambda batches: _count_terms(batches, number), _HITS).checkpoint()
    documents, length = hits.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(number), np.int64)
    for term, count in hits.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count  # one row for each query term of the block
    corpus = Corpus(documents, length or 1, np.array([term_weight(documents, int(c)) for c in holding], np.int64))
    able = hits.where((F.size("terms") > 0) & F.col("doc").isNotNull())
    found = able.mapInPandas(lambda batches: _search_task(batches, queries, corpus, n), _FOUND)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", place.cast("int")).where(F.col("rank") <= n)


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    keys, texts, held = [], [], 0
    for key, text in queries.toLocalIterator():
        keys.append(key)
        texts.append(text)
        held += len(text or "")
        if len(keys) == QUERIES_AT_ONCE or held > BYTES_AT_ONCE:
            yield Queries.of(keys, texts)
            keys, texts, held = [], [], 0
    if keys:
        yield Queries.of(keys, texts)


def ranked_search(
    docs: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, n: int = 20
) -> DataFrame:
    """(query_key, ``rank``, key, ``score``): the n best documents for each query, all if fewer score.

    Ties go to the smaller document key, which is a whole number. Query terms count with their
    repeats. Null and empty texts have no terms: such documents count nowhere, such queries give no
    rows. Repeated document rows are documents of their own, equal query rows count once, and a
    document with a null key counts in the statistics only. Very long texts are read whole. Further
    columns are ignored.

    Queries are searched for in blocks of bounded size. Each block reads the documents once and is
    stored below the session's shared folder.
    """
    spark = docs.sparkSession
    send_few_texts(spark)
    plain = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("key"), F.col(query_text).alias("text")).distinct()
    folder, kind = new_work_dir(spark, "search"), asked.schema["key"].dataType.simpleString()
    out = f"item {kind}, rank int, doc long, score long"
    stored = []
    for block in _query_blocks(asked):
        names = spark.createDataFrame(list(enumerate(block.keys)), f"item int, name {kind}")
        found = _search_block(plain, block, n).join(F.broadcast(names), "item")  # QUERIES_AT_ONCE rows at most
        stored.append(os.path.join(folder, f"block-{len(stored)}"))
        found.select(F.col("name").alias("item"), "rank", "doc", "score").write.parquet(stored[-1])
    result = spark.read.schema(out).parquet(*stored) if stored else spark.createDataFrame([], out)
    return result.toDF(query_key, "rank", key, "score")
