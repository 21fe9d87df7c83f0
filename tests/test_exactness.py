"""Values at the limits of their types, and texts that hold line breaks; all rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.fractions import reduced
from tallyspark.operators import broadcast as B
from tallyspark.operators import fleet as FL
from tallyspark.operators import orders as O
from tallyspark.plans.broadcast import BROADCAST_LOG_TYPES, ingest_broadcast_logs


def test_fractions_beyond_double_precision(spark):
    big, least = 9007199254740993, -(1 << 63)
    rows = [[big, 1], [-big * 2, -4], [least, 2], [least, least], [least, -1], [6, -4]]
    got = [tuple(r) for r in spark.createDataFrame([(r,) for r in rows], "frac array<long>").select(*reduced("frac")).collect()]
    assert got[:4] == [(big, 1), (big, 2), (least // 2, 1), (1, 1)] and got[4][0] is None and got[5] == (-3, 2)


def test_capacity_beyond_64_bits(spark):
    day, size = dt.date(2022, 7, 1), (1 << 62)
    rows = [(day, f"s{i}", "M", size, 0) for i in range(4)]
    df = spark.createDataFrame(rows, "date date, serial_number string, model string, capacity_bytes long, failure int")
    assert FL.fleet_capacity_first_day(df).first()["total_capacity_TB"] == 4 * size / 1024**4
    assert FL.daily_fleet_status(df).first()["capacity_TB"] == 4 * size / 1024**4


def test_rejected_log_rows_keep_every_column(spark, workdir):
    values = {c: "1" for c in BROADCAST_LOG_TYPES} | {"LogDate": "2022-07-01", "LogEntryDate": "2022-07-01", "Duration": "00:00:30.0000000"}
    good = values | {"ProgramTitle": "two\nlines"}
    bad = good | {"BroadcastLogID": "x", "ProgramTitle": "kept | whole\ntoo"}
    spark.createDataFrame([tuple(good.values()), tuple(bad.values())], list(values)).write.options(sep="|", header="true").csv(f"{workdir}/in")
    stored = ingest_broadcast_logs(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/bad")
    assert [r["ProgramTitle"] for r in stored.collect()] == ["two\nlines"]
    rejected = [r.asDict() for r in spark.read.parquet(f"{workdir}/bad").collect()]
    assert rejected == [bad | {"surplus": None, "reason": "BroadcastLogID not a number"}]


def test_wide_logs(spark):
    logs = spark.createDataFrame([(1, 7, 5, None, "00:01:00.0000000"), (2, 8, 5, 3, "x")], "BroadcastLogID long, LogServiceID long, CategoryID long, ProgramClassID long, Duration string")
    names = spark.createDataFrame([("A", 7, 1), ("B", 7, 1), ("C", 7, 0)], "LogIdentifierID string, LogServiceID long, PrimaryFG long")
    codes = spark.createDataFrame([(5, " X ", "ten")], "id long, code string, EnglishDescription string")
    wide = B.wide_logs(logs, names, codes.toDF("CategoryID", "CategoryCD", "EnglishDescription"), codes.toDF("ProgramClassID", "ProgramClassCD", "EnglishDescription"))
    assert sorted((r[0], r[1], *r[6:]) for r in wide.collect()) == [("A", 1, 60, " X ", "ten", None, None), ("B", 1, 60, " X ", "ten", None, None)]


def test_late_shipments(spark):
    day = dt.date(2022, 1, 1)
    orders = spark.createDataFrame([(1, 9, "HIGH", day)], "o_orderkey long, o_custkey long, o_orderpriority string, o_orderdate date")
    rows = [(k, n, 1, 1, day + dt.timedelta(d) if d else None) for k, n, d in [(1, 1, 90), (1, 2, 91), (1, 3, None), (2, 4, 200)]]
    items = spark.createDataFrame(rows, "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, l_shipdate date")
    assert [(r.l_linenumber, r.days_to_ship) for r in O.late_shipments(items, orders).select(F.col("*")).collect()] == [(2, 91)]
