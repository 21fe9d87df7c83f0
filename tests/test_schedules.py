"""Breaks and shared airtime of channels, and curves of stations, against plain loops; rows are made up for the test."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tallyspark.operators import broadcast as B
from tallyspark.operators import weather as W
from tests.test_plans import plan

DAY = dt.date(2022, 7, 1)


def test_breaks(spark):
    classes = spark.createDataFrame([(1, " COM "), (2, "PGM"), (3, "PRO")], "ProgramClassID long, ProgramClassCD string").selectExpr("*", "'x' AS EnglishDescription")
    kinds = [(5, 1), (1, 1), (2, 3), (4, None), (7, 2), (7, 1), (9, 99), (10, 3)]
    rows = [(100 - i, 7, DAY, seq, kind, f"0{i}:00:00", "00:00:30.0" if i % 2 else "bad") for i, (seq, kind) in enumerate(kinds)]
    rows.append((200, 7, DAY + dt.timedelta(1), 0, 1, "00:00:00", "00:01:00.0"))
    logs = spark.createDataFrame(rows, "BroadcastLogID long, LogServiceID long, LogDate date, SequenceNO long, ProgramClassID long, StartTime string, Duration string")
    assert sorted(tuple(r) for r in B.commercial_breaks(logs, classes).collect()) == [
        (93, 7, DAY, "07:00:00", 1, 30), (99, 7, DAY, "01:00:00", 2, 30), (100, 7, DAY, "00:00:00", 2, 30),
        (200, 7, DAY + dt.timedelta(1), "00:00:00", 1, 60),
    ]


def seconds(start, end):
    """Seconds of the day that a segment covers."""
    def at(text):
        parts = text.split(":") if text and len(text) == 8 else []
        good = len(parts) == 3 and all(p.isdigit() for p in parts) and int(parts[0]) < 24 and max(map(int, parts[1:])) < 60
        return int(parts[0]) * 3600 + int(parts[1]) * 60 + int(parts[2]) if good else None

    a, b = at(start), at(end)
    if a is None or b is None or a == b:
        return []
    return list(range(a, b)) if a < b else [*range(a, 86400), *range(b)]


def test_shared_airtime(spark):
    draw = random.Random(6)

    def clock():
        return draw.choice(["00:00:00", "23:59:59", "24:00:00", "7:00:00", "", "12:00:00\n"]) if draw.random() < 0.15 else f"00:0{draw.randrange(3)}:{draw.randrange(60):02}"

    rows = [(draw.randrange(5), DAY + dt.timedelta(draw.randrange(2)), draw.choice(["A", "A", "a", None]), clock(), clock()) for _ in range(150)]
    rows.append((9, DAY, "A", "", ""))
    on_air = defaultdict(set)
    for service, day, title, a, b in rows:
        for s in seconds(a, b):
            on_air[day, title, s].add(service)
    want = {}
    for service in {r[0] for r in rows}:
        covered = [(day, title, s) for own, day, title, a, b in rows if own == service for s in seconds(a, b)]
        shared = sum(1 for key in covered if key[1] is not None and len(on_air[key]) > 1)
        want[service] = (len(covered), shared, shared / len(covered) if covered else None)
    logs = spark.createDataFrame(rows, "LogServiceID long, LogDate date, ProgramTitle string, StartTime string, EndTime string")
    assert {r[0]: tuple(r)[1:] for r in B.shared_airtime(logs).collect()} == want


LOGS = "LogServiceID long, LogDate date, ProgramTitle string, StartTime string, EndTime string"


def test_shared_airtime_of_long_and_odd_rows(spark):
    rows = [
        (1, DAY, "A", "05:00:00", "19:00:00"), (2, DAY, "A", "22:00:00", "06:30:00"), (2, DAY, "A", "11:59:59", "12:00:01"),
        (3, DAY, "B", "00:00:00", "23:59:59"), (3, DAY, "B", "00:00:00", "23:59:59"), (4, DAY, "B", "18:00:00", "00:00:00"),
        (None, DAY, "C", "01:00:00", "02:00:00"), (5, DAY, "C", "01:30:00", "03:00:00"), (6, None, "A", "05:00:00", "06:00:00"),
        (7, None, "A", "05:00:00", "06:00:00"), (8, DAY, "A", None, "06:00:00"),
    ]
    got = {r[0]: tuple(r)[1:3] for r in B.shared_airtime(spark.createDataFrame(rows, LOGS)).collect()}
    assert got == {
        0: (0, 0), 1: (50400, 5402), 2: (30602, 5402), 3: (2 * 86399, 2 * 21599), 4: (21600, 21599), 5: (5400, 1800),
        6: (3600, 0), 7: (3600, 0), 8: (0, 0),
    }
    assert B.shared_airtime(spark.createDataFrame([], LOGS)).collect() == []


def test_shared_airtime_deals_out_changes_twice_and_totals_once(spark):
    """Two shuffles for a service's and a title's own order, two for the totals of services."""
    assert plan(B.shared_airtime(spark.createDataFrame([], LOGS))).count("Arguments: hashpartitioning(") <= 4


@pytest.mark.parametrize("year", [2019, 2020])
def test_readings_on_a_curve_give_it_back(spark, year):
    days = 366 if year == 2020 else 365
    first, peak = dt.date(year, 1, 1), 200.25

    def row(station, day):
        date = first + dt.timedelta(day - 1)
        temp = 50 + 20 * math.cos(2 * math.pi * (day - peak) / days)
        return (station, "w", str(year), f"{date.month:02}", f"{date.day:02}", temp)

    rows = [row("a", d) for d in range(1, days, 9)] + [row("b", d) for d in (1, 100, 300)] + [row("c", 5), row("c", 9)]
    rows += [("a", "w", str(year), "02", "30", 500.0), ("d", "w", str(year), "13", "01", 5.0)]  # no dates
    df = spark.createDataFrame(rows, "stn string, wban string, year string, mo string, da string, temp double")
    got = {r.stn: r for r in W.year_curves(df).collect()}
    assert set(got) == {"a", "b", "c"} and got["a"].readings == len(range(1, days, 9))
    for station in "ab":
        assert tuple(got[station])[4:] == pytest.approx((50, 70, 30, peak), abs=1e-6)
    assert tuple(got["c"])[3:] == (2, None, None, None, None)
