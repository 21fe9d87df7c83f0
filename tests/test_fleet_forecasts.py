"""Survival, warnings, trends and risk of drives, on drives that are made up for the test."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tallyspark.operators import fleet as FL
from tallyspark.sources.tables import load_table
from tests.test_plans import plan

START = dt.date(2022, 7, 1)
SCHEMA = (
    "date date, serial_number string, model string, failure int, smart_5_raw long, smart_187_raw long, "
    "smart_197_raw long, smart_194_raw long, smart_9_raw long"
)


def drive(spark, days):
    """Rows of (day, serial, model, failure[, smart_5, smart_187, smart_197, temperature, hours])."""
    rows = [(START + dt.timedelta(day), *rest, *[None] * (8 - len(rest))) for day, *rest in days]
    return spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3)  # some rows repeat


def test_survival(spark):
    days = [
        (0, "a", "M", 0), (10, "a", "M", 1), (12, "a", "M", 0), (0, "b", "M", 0), (10, "b", "M", 0), (0, "c", "M", 0),
        (20, "c", "M", 1), (5, "d", "M", 0), (0, "e", "M", 0), (30, "e", "N", 1), (3, "f", "N", 0), (4, "f", "N", 0),
    ]
    got = FL.survival_by_model(drive(spark, days)).orderBy("age_days").collect()
    assert [(r.model, r.age_days, r.at_risk, r.failures) for r in got] == [("M", 10, 4, 1), ("M", 20, 2, 1), ("M", 30, 1, 1)]
    assert np.allclose([r.survival for r in got], [3 / 4, 3 / 8, 0])
    assert FL.survival_by_model(drive(spark, days).limit(0)).count() == 0


def test_warning_signs(spark):
    days = [
        (0, "a", "M", 0, 0), (4, "a", "M", 0, 3), (9, "a", "M", 1, 0), (0, "b", "M", 1, 1), (3, "c", "M", 0, 2),
        (5, "d", "M", 1, 0), (6, "e", "M", 1),
    ]
    got = {r.counter: tuple(r)[1:] for r in FL.warning_signs(drive(spark, days)).collect()}
    assert got == {"smart_5_raw": (4, 3, 3, 1, 1, 1 / 3, 1 / 3, 5.0), **dict.fromkeys(FL.ERROR_COUNTERS[1:], (0, 0, 0, 0, 0, None, None, None))}
    assert FL.warning_signs(drive(spark, days).limit(0)).count() == 3


def test_one_false_reading_does_not_bend_a_trend(spark):
    days = [(i, "a", "M", 0, None, None, None, 200 if i == 7 else 30 + i // 2) for i in range(0, 60, 2)]
    days += [(0, "b", "M", 0, None, None, None, 30), (1, "b", "N", 0), (0, "c", "M", 0)]
    got = {r.serial_number: tuple(r)[1:] for r in FL.temperature_trends(drive(spark, days)).collect()}
    assert got == {"a": ("M", 30, 0.5), "b": ("N", 1, None), "c": ("M", 0, None)}


def test_trends_of_odd_rows(spark):
    days = [(0, "a", "M", 0, None, None, None, 30), (2, "a", None, 0, None, None, None, 34), (0, None, "M", 0, None, None, None, 5)]
    days += [(0, "b", "M", 0), (1, "b", "M", 0, None, None, None, 9), (1, "b", "N", 0, None, None, None, 9)]  # one day with two models
    df = drive(spark, days)
    got = {r.serial_number: tuple(r)[1:3] for r in FL.temperature_trends(df).collect()}
    assert got == {"a": (None, 2), "b": ("N", 2)}
    assert FL.temperature_trends(df.where("serial_number = 'a'")).first().degrees_per_day == 2.0
    assert FL.temperature_trends(df.limit(0)).collect() == []


def test_trends_read_the_dealt_out_rows_once(spark, tiny_dir):
    assert plan(FL.temperature_trends(load_table(spark, tiny_dir, "drive_days"))).count("Arguments: hashpartitioning(") == 1


def test_risk_finds_the_weak_model_and_ignores_the_future(spark):
    rng, days = np.random.default_rng(4), []
    for i in range(300):
        weak = i % 3 == 0
        end = int(rng.integers(20, 170)) if rng.random() < (0.5 if weak else 0.05) else 180
        days += [(d, f"s{i}", "weak" if weak else "good", int(d == end < 180), None, 0, 0, 30) for d in range(end + 1)]
    df, cutoff = drive(spark, days), START + dt.timedelta(130)
    found = {r.serial_number: (r.model, r.risk) for r in FL.failure_risk(df, cutoff).collect()}
    running = {s for d, s, *_ in days if d == 130} - {s for d, s, _, f, *_ in days if f and d <= 130}
    assert set(found) == running and all(0 <= risk <= 1 for _, risk in found.values())
    risks = dict(found.values())
    assert len(set(found.values())) == 2 and risks["weak"] > 3 * risks["good"]
    changed = df.where(F.col("date") <= F.lit(cutoff)).unionByName(drive(spark, [(140, "s1", "good", 1)]))
    assert {r.serial_number: (r.model, r.risk) for r in FL.failure_risk(changed, cutoff).collect()} == found
    first_day = FL.failure_risk(df, START).collect()
    assert len(first_day) == 300 and len({r.risk for r in first_day}) == 1  # nothing to learn from yet


def test_risk_on_the_sample_fleet(spark, data_root):
    """Drives that fail in the month after the cutoff have the higher risk more often than not."""
    days = load_table(spark, os.path.join(data_root, "sf0.1"), "drive_days")
    cutoff = dt.date(2022, 11, 30)
    failing = {r[0] for r in days.where((F.col("failure") == 1) & (F.col("date") > F.lit(cutoff))).select("serial_number").collect()}
    risks = FL.failure_risk(days, cutoff).collect()
    bad, good = (np.array([r.risk for r in risks if (r.serial_number in failing) == side]) for side in (True, False))
    assert len(bad) >= 30
    assert ((bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2) > 0.58
