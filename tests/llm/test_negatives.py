"""Hard negatives against every pair, one by one; all rows made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, key string"


def brute_force(rows, is_anchor):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for a, v, label in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, own) for i, w, own in usable if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)}
    return found


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    near = rng.normal(size=(4, 6))
    rows = [(i, [float(np.float32(x)) for x in near[i % 4] + rng.integers(-2, 3, 6) / 8], int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[i][1], (rows[i][2] + i) % 3) for i in range(40)]  # equal vectors, so ties
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    return rows + [(400 + i, v, 1) for i, v in enumerate(odd)] + [(500, [1.0] * 6, None)]


@pytest.mark.parametrize("at_once", [32_768, 50])
def test_equals_brute_force(spark, vectors, monkeypatch, at_once):
    monkeypatch.setattr(negatives, "VECTORS_AT_ONCE", at_once)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    df = spark.createDataFrame([(*row, 0.0, "clash") for row in vectors], SCHEMA).repartition(5)
    got = negatives.hard_negatives(df, "vec_id", "embedding", "label", F.col("vec_id") % 3 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) > 500 and len(set(rows)) == len(rows)
    assert set(rows) == brute_force(vectors, lambda i: i % 3 == 0)


def test_repeated_rows_count_once_and_empty_tables_give_none(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2)] * 2
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = negatives.hard_negatives(df, "vec_id", "embedding", "label", F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert negatives.hard_negatives(df.limit(0), "vec_id", "embedding", "label", F.lit(True)).count() == 0


def test_products_are_exact_beyond_double_precision():
    big = np.array([[2.0**31 + 1, 1.0]])
    assert negatives.whole_products(big, big).tolist() == [[(2**31 + 1) ** 2 + 1]]
