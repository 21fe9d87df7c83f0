"""Fractions: known answers, every validity class, exact batch sums and overflow."""

from fractions import Fraction

import pytest

from tallyspark.operators import fractions as FO

SCHEMA = "frac_id long, batch_id long, frac array<long>"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_reduce_known_answers(spark):
    rows = [(1, 1, [3, 6]), (2, 1, [1, 0]), (3, 1, [4, -6]), (4, 1, [0, -5]), (5, 1, None),
            (6, 1, [1, 2, 3]), (7, 1, [1, None]), (8, 1, [-7, 7]), (9, 1, [2**62, 2**61])]
    got = {r["frac_id"]: (r["num"], r["den"]) for r in FO.reduce_fractions(frame(spark, rows)).collect()}
    assert got == {1: (1, 2), 2: (None, None), 3: (-2, 3), 4: (0, 1), 5: (None, None), 6: (None, None),
                   7: (None, None), 8: (-1, 1), 9: (2, 1)}


def test_to_double_known_answers(spark):
    rows = [(1, 1, [2, 8]), (2, 1, [1, 2]), (3, 1, [10, 0]), (4, 1, [1])]
    got = {r["frac_id"]: r["value"] for r in FO.fractions_to_double(frame(spark, rows)).collect()}
    assert got == {1: 0.25, 2: 0.5, 3: None, 4: None}


def test_validity_classes(spark):
    rows = [(1, 1, None), (2, 1, []), (3, 1, [1, None]), (4, 1, [1, 0]), (5, 1, [1, -2]), (6, 1, [1, 2]), (7, 1, [1, 2])]
    got = {r["class"]: r["rows"] for r in FO.validity_report(frame(spark, rows)).collect()}
    assert got == {"null": 1, "wrong_length": 1, "null_element": 1, "zero_denominator": 1,
                   "negative_denominator": 1, "ok": 2}


def test_batch_sums_exact_across_many_arrow_batches(spark):
    rows = [(i, i // 3, [i % 17 - 8, i % 13 + 1]) for i in range(30000)]
    rows.append((10**6, 5, [1, 0]))  # makes batch 5 unusable
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "997")
    try:
        got = {r["batch_id"]: (r["fractions"], r["num"], r["den"])
               for r in FO.batch_sums(frame(spark, rows).repartition(7)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for fid, batch, (n, d) in rows:
        count, total, ok = want.get(batch, (0, Fraction(0), True))
        if d == 0:
            want[batch] = (count + 1, total, False)
        else:
            want[batch] = (count + 1, total + Fraction(n, d), ok)
    assert got == {b: (c, t.numerator if ok else None, t.denominator if ok else None) for b, (c, t, ok) in want.items()}
    assert got[0] == (3, *(lambda f: (f.numerator, f.denominator))(Fraction(-8, 1) + Fraction(-7, 2) + Fraction(-6, 3)))


def test_known_sums(spark):
    rows = [(1, 1, [1, 4]), (2, 1, [1, 4]), (3, 2, [5, 8]), (4, 2, [1, 4])]
    got = {r["batch_id"]: (r["num"], r["den"]) for r in FO.batch_sums(frame(spark, rows)).collect()}
    assert got == {1: (1, 2), 2: (7, 8)}


def test_batch_sum_overflow_fails(spark):
    big = 2**62
    rows = [(1, 1, [big, 1]), (2, 1, [big, 1]), (3, 1, [big, 1])]
    with pytest.raises(Exception):
        FO.batch_sums(frame(spark, rows)).collect()


def test_batch_sums_on_sample_table(spark, small_dir):
    from tallyspark.plans.fractions import fraction_batch_sum
    from tallyspark.sources.tables import load_table

    rows = load_table(spark, small_dir, "fractions").collect()
    want = {}
    for r in rows:
        count, total, ok = want.get(r["batch_id"], (0, Fraction(0), True))
        f = r["frac"]
        usable = f is not None and len(f) == 2 and None not in f and f[1] != 0
        want[r["batch_id"]] = (count + 1, total + Fraction(f[0], f[1]) if usable else total, ok and usable)
    got = {r["batch_id"]: (r["fractions"], r["num"], r["den"]) for r in fraction_batch_sum(spark, small_dir).collect()}
    assert got == {b: (c, t.numerator if ok else None, t.denominator if ok else None) for b, (c, t, ok) in want.items()}
