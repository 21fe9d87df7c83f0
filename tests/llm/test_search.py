"""Ranked search against scores of every document; all rows made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from tallyspark.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall(text.translate(LOWER)) if text else []


def brute_force(docs, items, n):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    everything, number = sum(size for *_, size in counts), len(counts)
    held = Counter(t for _, c, _ in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c, size in counts:
            m = 75 + 25 * size * number // everything
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if t in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:n], 1)}
    return found


def made_up(seed=5, n=700):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("été", "Sun", "moon", "x") for b in range(30)]
    weights = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(1, 60))) + "!") for i in range(n)]
    docs += [(n + i, docs[i][1]) for i in range(60)]  # ties
    docs += [(None, "sun1 moon2"), (5000, None), (5001, ""), (5002, "\t ?"), (5003, "Sun1 " * 50_000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 20)))) for i in range(25)]
    return docs, items + [(100, None), (101, ""), (102, "nowhere"), (103, "SUN1 sun1, sun1")]


@pytest.mark.parametrize("chunk,at_once", [(4096, 1000), (64, 7)])
def test_equals_brute_force(spark, monkeypatch, chunk, at_once):
    monkeypatch.setattr(search, "CHUNK", chunk)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    docs, items = made_up()
    df = spark.createDataFrame([(*row, 0, "clash") for row in docs], "doc_id long, text string, score int, item string").repartition(3)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = search.ranked_search(df, "doc_id", "text", queries, "item_id", "text", n=6)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(docs, items, 6)


def test_bounds_spare_documents():
    docs, items = made_up(n=3000)
    queries = search.Queries.of([0], [items[0][1]])
    import pandas as pd

    rows = next(search._count_terms(iter([pd.DataFrame(docs, columns=["doc", "text"]).dropna()]), queries.number))
    corpus = search.Corpus(len(rows), int(rows["n"].sum()), search.np.full(len(queries.number), 1000))
    best = search.Best(5)
    scored = search.search(search.index_chunk(rows, corpus), rows["doc"].to_numpy("int64"), queries.terms[0], queries.times[0], best)
    assert len(best.docs) == 5 and scored < len(rows) / 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "sun")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "sun")], "item_id long, text string")
    for left, right in ((docs.limit(0), items), (docs, items.limit(0))):
        assert search.ranked_search(left, "doc_id", "text", right, "item_id", "text").count() == 0
