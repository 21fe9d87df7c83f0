"""Fleet jobs on invented drive-days: repeats, bad capacities, band edges and tied rates."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import fleet as FL

GIB = 1024**3
SCHEMA = "date date, serial_number string, model string, capacity_bytes long, failure int, smart_5_raw long, smart_194_raw long"


def day(n):
    return dt.date(2022, 7, 1) + dt.timedelta(days=n)


ROWS = [
    (day(0), "a1", "M1", 2048 * GIB, 0, 0, 30),
    (day(1), "a1", "M1", 2048 * GIB, 0, 3, 31),
    (day(2), "a1", "M1", 2048 * GIB, 1, 5, 32),
    (day(2), "a1", "M1", 2048 * GIB, 1, 5, 32),      # exact repeat
    (day(0), "b1", "M2", math.ceil(2048 / 1.25 * GIB), 0, None, 40),  # lower band edge
    (day(1), "b1", "M2", math.ceil(2048 / 1.25 * GIB), 0, 2, None),
    (day(0), "c1", "M3", 2560 * GIB, 0, 1, 25),       # upper band edge
    (day(0), "d1", "M4", None, 1, 0, 20),             # null capacity, failed
    (day(0), "e1", "M4", -1, 0, 0, 20),               # non-positive capacity
    (day(3), "e1", "M4", 4096 * GIB, 0, 0, 22),       # second capacity for M4
    (day(1), "f1", "M5", 4096 * GIB, 0, 9, 50),
]


@pytest.fixture(scope="module")
def days(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_reliability_summary_keeps_zero_failure_groups(days):
    got = {(r["model"], r["capacity_GB"]): tuple(r)[2:] for r in FL.reliability_summary(days).collect()}
    assert got[("M1", 2048.0)] == (3, 1, 1 / 3)
    assert got[("M2", math.ceil(2048 / 1.25 * GIB) / GIB)] == (2, 0, 0.0)
    assert got[("M4", None)] == (2, 1, 0.5)
    assert got[("M4", 4096.0)] == (1, 0, 0.0)


def test_band_is_inclusive_and_ordered(days):
    got = [tuple(r) for r in FL.most_reliable_in_band(FL.reliability_summary(days)).collect()]
    assert got == [("M3", 2560.0, 0.0), ("M2", math.ceil(2048 / 1.25 * GIB) / GIB, 0.0), ("M1", 2048.0, 1 / 3)]


def test_per_target_top_three(days):
    got = [tuple(r) for r in FL.most_reliable_per_target(FL.reliability_summary(days), (2048, 4096)).orderBy("target_GB", "rank").collect()]
    assert [g[:3] for g in got] == [(2048, 1, "M3"), (2048, 2, "M2"), (2048, 3, "M1"), (4096, 1, "M4"), (4096, 2, "M5")]


def test_failure_rate_leaves_out_clean_models(days):
    got = [r["model"] for r in FL.failure_rate(days).collect()]
    assert got == ["M4", "M1"]


def test_capacity_range_and_first_day(days):
    assert FL.capacity_range(days).collect() == []
    ranged = {r["model"]: (r["min_GB"], r["max_GB"]) for r in FL.capacity_range(days, only_varying=False).collect()}
    assert "M4" in ranged and ranged["M4"] == (4096.0, 4096.0)
    first = FL.fleet_capacity_first_day(days).collect()[0]
    assert first["first_date"] == day(0) and first["drives"] == 5
    assert first["total_capacity_TB"] == pytest.approx((2048 + math.ceil(2048 / 1.25 * GIB) / GIB + 2560) / 1024, rel=1e-9)


def test_mean_age_and_lifecycle(days):
    ages = {r["model"]: tuple(r)[1:] for r in FL.mean_age_at_failure(days, cutoff=dt.date(2022, 7, 11)).collect()}
    assert ages["M1"] == (1, 1, 2.0)
    assert ages["M4"] == (2, 1, (0 + 10) / 2)
    life = {r["serial_number"]: tuple(r)[1:] for r in FL.drive_lifecycle(days).collect()}
    assert life["a1"] == ("M1", day(0), day(2), 3, day(2), 1)


def test_smart_deltas_use_previous_row(days):
    got = {(r["serial_number"], r["date"]): tuple(r)[2:] for r in FL.smart_deltas(days).collect()}
    assert got[("a1", day(1))] == (3, 0, 5, 3)
    assert got[("b1", day(1))] == (2, None, None, None)
    assert len(got) == 10


def test_profile_and_quartiles(days):
    prof = {r["column_name"]: tuple(r)[1:] for r in FL.profile(days, ["smart_5_raw", "failure"]).collect()}
    vals = [r[5] for r in ROWS if r[5] is not None]
    assert prof["smart_5_raw"][0] == len(vals) and prof["smart_5_raw"][1] == pytest.approx(sum(vals) / len(vals))
    q = {r["column_name"]: tuple(r)[1:] for r in FL.quartiles(days, ["smart_194_raw"]).collect()}
    temps = sorted(r[6] for r in ROWS if r[6] is not None)
    assert all(v in temps for v in q["smart_194_raw"])


def test_daily_status_and_quarters(days):
    status = {r["date"]: tuple(r)[1:] for r in FL.daily_fleet_status(days).collect()}
    assert status[day(2)] == (1, 1, 2.0, 1)
    quarters = {(r["year"], r["quarter"], r["model"]): (r["drive_days"], r["failures"]) for r in FL.drive_days_by_quarter(days).collect()}
    assert quarters[(2022, "Q3", "M1")] == (3, 1)


@pytest.mark.parametrize("job", [FL.drive_lifecycle, FL.reallocation_jumps, FL.temperature_trends])
def test_tasks_hold_a_bounded_number_of_drive_days(spark, days, job, monkeypatch):
    """More drive-days make more tasks, however few bytes they take once compressed."""
    monkeypatch.setattr(FL, "ROWS_PER_TASK", 100)
    many = days.crossJoin(spark.range(200)).withColumn("serial_number", F.concat("serial_number", F.col("id").cast("string")))
    assert job(many).rdd.getNumPartitions() == len(ROWS) * 200 // 100
