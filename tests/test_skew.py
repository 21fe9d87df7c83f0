"""Hot keys: one key holding a large share of the rows still gives exact results, and the work
for it is combined map-side before the shuffle."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from tallyspark.operators import broadcast as B
from tallyspark.operators import fractions as FO
from tallyspark.operators import text as T


def test_hot_service_commercial_share(spark):
    n = 30000
    logs = spark.range(n).select(
        F.col("id").alias("BroadcastLogID"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("long").alias("LogServiceID"),
        F.lit(dt.date(2022, 7, 1)).alias("LogDate"),
        (F.col("id") % 2 + 10).cast("long").alias("ProgramClassID"),
        F.lit(None).cast("long").alias("CategoryID"),
        F.format_string("00:00:%02d", (F.col("id") % 60).cast("int")).alias("Duration"),
    ).repartition(16)
    ids = spark.range(1, 52).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("LogIdentifierID"), F.col("id").alias("LogServiceID"),
        F.lit(1).cast("long").alias("PrimaryFG"))
    classes = spark.createDataFrame([(10, "COM", "c", 1), (11, "PGR", "p", 1)],
                                    "ProgramClassID long, ProgramClassCD string, EnglishDescription string, ActiveFG int")
    got = {r["LogIdentifierID"]: (r["duration_commercial"], r["duration_total"])
           for r in B.commercial_ratio_report(logs, ids, classes).collect()}
    hot = [i for i in range(n) if i % 3 == 0]
    assert got["C1"] == (sum(i % 60 for i in hot if i % 2 == 0), sum(i % 60 for i in hot))


def test_hot_batch_exact_sum(spark):
    rows = [(i, 0 if i % 3 else i + 1, [1, (i % 7) + 1]) for i in range(20000)]
    df = spark.createDataFrame(rows, "frac_id long, batch_id long, frac array<long>").repartition(12)
    got = {r["batch_id"]: (r["fractions"], r["num"], r["den"]) for r in FO.batch_sums(df).collect()}
    hot = sum((Fraction(1, (i % 7) + 1) for i in range(20000) if i % 3), Fraction(0))
    assert got[0] == (sum(1 for i in range(20000) if i % 3), hot.numerator, hot.denominator)


def test_hot_word_counts(spark):
    lines = spark.range(5000).select(
        F.col("id").alias("line_id"), (F.col("id") % 4).alias("book_id"),
        F.when(F.col("id") % 10 == 0, F.lit("rare words here")).otherwise(F.lit("the the the the")).alias("value"),
    ).repartition(8)
    got = {r["word"]: r["count"] for r in T.word_frequency(T.tokens(lines)).collect()}
    assert got == {"the": 4 * 4500, "rare": 500, "words": 500, "here": 500}
    shares = {(r["book_id"], r["word"]): r["book_share"] for r in T.words_per_book(T.tokens(lines, keep=["book_id"])).collect()}
    assert abs(sum(v for (b, w), v in shares.items() if w == "the") - 1.0) < 1e-12
