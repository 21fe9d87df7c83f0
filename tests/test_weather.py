"""Weather jobs against brute-force Python versions on random readings with many ties."""

import math
import random
from collections import defaultdict

import pytest

from tallyspark.operators import weather as W

SCHEMA = ("stn string, wban string, year string, mo string, da string, temp double, count_temp long, "
          "dewp double, count_dewp long, max double, min double, prcp double")


def invent_readings(seed=7, n_stations=5):
    rnd = random.Random(seed)
    rows = []
    for s in range(n_stations):
        for year in ("2019", "2020"):
            for mo in ("01", "02"):
                for da in range(1, 29, rnd.choice([1, 2, 3])):
                    temp = rnd.choice([10.0, 12.5, 12.5, 30.1, 45.0, 9999.9, None, rnd.randint(0, 8) / 2])
                    count = rnd.choice([4, 8, 8, 24, None])
                    rows.append((f"S{s}", "W1", year, mo, f"{da:02d}", temp, count, 1.0, 1, 2.0, 0.0,
                                 rnd.choice([0.1, 99.99])))
    rows += rows[:7]                                           # exact repeats
    rows.append(("S0", "W1", "2020", None, "05", 11.0, 8, 1.0, 1, 2.0, 0.0, 0.0))  # missing month
    return rows


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(invent_readings(), SCHEMA)


def clean_rows():
    seen = set()
    out = []
    for r in invent_readings():
        if None in (r[2], r[3], r[4], r[5]) or r[5] == 9999.9 or r in seen:
            continue
        seen.add(r)
        out.append(r)
    return out


def test_clean_readings(raw):
    got = sorted(map(tuple, W.clean_readings(raw).collect()), key=str)
    assert got == sorted(clean_rows(), key=str)


def test_extremes_keep_ties(raw):
    clean = W.clean_readings(raw)
    by_year = defaultdict(list)
    for r in clean_rows():
        by_year[r[2]].append(r)
    want_min = sorted((r[2], r[3], r[4], r[0], r[1], r[5]) for rows in by_year.values()
                      for r in rows if r[5] == min(x[5] for x in rows))
    assert sorted(map(tuple, W.coldest_per_year(clean).collect())) == want_min
    want_max = sorted((r[2], r[3], r[4], r[0], r[1], r[5]) for rows in by_year.values()
                      for r in rows if r[5] == max(x[5] for x in rows))
    assert sorted(map(tuple, W.warmest_per_year(clean).collect())) == want_max


def test_gap_to_previous_matches_sorted_scan(raw):
    by_year = defaultdict(list)
    for r in clean_rows():
        by_year[r[2]].append(r)
    want = []
    for year, rows in by_year.items():
        rows.sort(key=lambda r: (r[5], r[0], r[1], r[3], r[4]))
        for i, r in enumerate(rows):
            p1 = rows[i - 1][5] if i >= 1 else None
            p2 = rows[i - 2][5] if i >= 2 else None
            gap = None if p1 is None else round(r[5] - p1, 2)
            want.append((year, r[3], r[4], r[0], r[1], r[5], p1, p2, gap))
    got = [tuple(x) for x in W.gap_to_previous(W.clean_readings(raw)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_rank_measures_match_definitions(raw):
    groups = defaultdict(list)
    for r in clean_rows():
        groups[(r[2], r[3])].append(r)
    want = []
    for (year, mo), rows in groups.items():
        key = lambda r: (-math.inf if r[6] is None else r[6])  # nulls first
        rows.sort(key=lambda r: (key(r), r[0], r[1], r[4]))
        n = len(rows)
        values = sorted({key(r) for r in rows})
        for i, r in enumerate(rows):
            below = sum(1 for x in rows if key(x) < key(r))
            upto = sum(1 for x in rows if key(x) <= key(r))
            rank = below + 1
            want.append((year, mo, r[4], r[0], r[1], r[6], rank, values.index(key(r)) + 1,
                         (rank - 1) / (n - 1) if n > 1 else 0.0, upto / n, i + 1, 1 if i + 1 <= math.ceil(n / 2) else 2))
    got = [tuple(x) for x in W.rank_measures(W.clean_readings(raw)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_station_sequence_and_median(raw):
    clean = W.clean_readings(raw)
    seq = {(r["stn"], r["year"], r["mo"], r["da"]): (r["prev_temp"], r["days_since_prev"])
           for r in W.station_sequence(clean).collect()}
    rows = sorted((r for r in clean_rows() if r[0] == "S1"), key=lambda r: (r[2], r[3], r[4]))
    assert seq[("S1", rows[0][2], rows[0][3], rows[0][4])] == (None, None)
    assert seq[("S1", rows[1][2], rows[1][3], rows[1][4])][0] == rows[0][5]
    med = {(r["stn"], r["year"]): r["median_temp"] for r in W.median_per_station_year(clean).collect()}
    temps = sorted(r[5] for r in clean_rows() if r[0] == "S2" and r[2] == "2019")
    mid = len(temps) // 2
    assert med[("S2", "2019")] == (temps[mid] if len(temps) % 2 else (temps[mid - 1] + temps[mid]) / 2)


def test_gap_report_counts_every_reason(raw):
    got = {(r["stn"], r["year"]): tuple(r)[2:] for r in W.gap_report(raw).collect()}
    rows = [r for r in invent_readings() if r[0] == "S0" and r[2] == "2020"]
    distinct = set(rows)
    assert got[("S0", "2020")] == (
        len(rows), len(rows) - len(distinct),
        sum(1 for r in rows if r[3] is None or r[4] is None),
        sum(1 for r in rows if r[5] is None),
        sum(1 for r in rows if r[5] == 9999.9),
        sum(1 for r in rows if r[11] == 99.99),
        sum(1 for r in distinct if None not in (r[3], r[4], r[5]) and r[5] != 9999.9),
    )


def test_conversions_known_answers(spark):
    df = spark.createDataFrame([("s", "w", "2020", "01", "01", 37.2), ("s", "w", "2020", "01", "02", 71.6)],
                               "stn string, wban string, year string, mo string, da string, temp double")
    got = [r["temp_c"] for r in W.with_conversions(df).orderBy("da").collect()]
    assert got[0] == pytest.approx(2.8888888888888906) and got[1] == pytest.approx(21.999999999999996)


def test_freezing_streaks_break_on_gaps_and_prefer_earliest(spark):
    rows = [("s", "w", "2021", "01", f"{d:02d}", t) for d, t in
            [(1, 20.0), (2, 25.0), (4, 10.0), (5, 11.0), (6, 40.0), (7, 31.9), (8, 31.0), (9, 32.0)]]
    df = spark.createDataFrame(rows, "stn string, wban string, year string, mo string, da string, temp double")
    warm = spark.createDataFrame([("s", "w", "2020", "07", "01", 80.0)], df.schema)
    got = [tuple(r) for r in W.freezing_streaks(df, W.station_years(df.union(warm))).collect()]
    import datetime as dt
    assert sorted(got) == [("s", "w", "2020", 0, 0, None), ("s", "w", "2021", 6, 2, dt.date(2021, 1, 1))]


def test_missing_days_in_leap_year(spark):
    rows = [("s", "w", "2020", "02", "29", 1.0), ("s", "w", "2020", "03", "01", 2.0), ("s", "w", "2021", "01", "01", 3.0)]
    df = spark.createDataFrame(rows, "stn string, wban string, year string, mo string, da string, temp double")
    silent = spark.createDataFrame([("t", "w", "2021", None, None, None)], df.schema)
    got = sorted(tuple(r) for r in W.missing_days(df, W.station_years(df.union(silent))).collect())
    assert got == [("s", "w", "2020", 366, 2, 364), ("s", "w", "2021", 365, 1, 364), ("t", "w", "2021", 365, 0, 365)]
