"""Broadcast log jobs on small invented star schemas with the awkward cases spelled out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.durations import duration_seconds, duration_valid
from tallyspark.operators import broadcast as B

LOG_SCHEMA = "BroadcastLogID long, LogServiceID long, LogDate date, ProgramClassID long, CategoryID long, Duration string, ProgramTitle string"
D = dt.date(2022, 7, 1)


def logs(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture()
def star(spark):
    identifiers = spark.createDataFrame(
        [
            ("AAA", 1, 1),
            ("AAB", 1, 0),   # non-primary sign of service 1
            ("BBB", 2, 1),
            ("BBC", 2, 1),   # second primary sign of service 2
            ("CCC", 3, 1),   # service whose durations are all malformed
            ("DDD", 4, 0),   # service with only a non-primary sign
        ],
        "LogIdentifierID string, LogServiceID long, PrimaryFG long",
    )
    classes = spark.createDataFrame(
        [
            (10, "COM ", "Commercial", "x", 1),
            (11, "PRC", "Promotion", "x", 1),
            (12, " PGR", "Program", "x", 1),
            (13, "COM", "Commercial (old)", "x", 0),
        ],
        "ProgramClassID long, ProgramClassCD string, EnglishDescription string, FrenchDescription string, ActiveFG int",
    )
    facts = logs(
        spark,
        [
            (1, 1, D, 10, 1, "00:01:00.0000000", "A"),
            (2, 1, D, 12, 1, "00:03:00.0000000", "A"),
            (3, 1, D, 11, 1, "00:00:40", "B"),
            (4, 1, D, 99, 1, "00:00:20", "B"),       # class id missing from the code table
            (5, 1, D, None, None, "bad", "C"),       # malformed duration, null class
            (6, 2, D, 13, 2, "00:00:30", "C"),
            (7, 2, D, 12, 2, "00:00:30", None),
            (8, 3, D, 10, 2, "xx:yy:zz", "D"),
            (9, 4, D, 10, 2, "00:10:00", "D"),
            (10, 5, D, 10, 2, "00:10:00", "D"),      # service with no call sign at all
        ],
    )
    return facts, identifiers, classes


def test_duration_parsing(spark):
    texts = ["01:00:00.0000000", " 00:01:00", "24:00:00", "xx:yy:zz", "0:00:30.000", "00:30", None,
             "12a34b56", "١٢:00:00", "00:00:59extra", "0"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [tuple(r) for r in df.select(duration_seconds("d"), duration_valid("d")).collect()]
    assert got == [
        (3600, True), (None, False), (86400, True), (None, False), (None, False), (None, False),
        (None, False), (12 * 3600 + 34 * 60 + 56, True), (None, False), (59, True), (None, False),
    ]


def test_commercial_ratio(star):
    facts, ids, classes = star
    got = {r["LogIdentifierID"]: tuple(r)[1:] for r in B.commercial_ratio_report(facts, ids, classes).collect()}
    assert got == {
        "AAA": (100, 300, 100 / 300),
        "BBB": (30, 60, 0.5),
        "BBC": (30, 60, 0.5),
        "CCC": (0, 0, None),
    }


def test_weighted_ratio_and_percent(star):
    facts, ids, classes = star
    got = {r["LogIdentifierID"]: tuple(r)[1:] for r in B.weighted_commercial_ratio(facts, ids, classes).collect()}
    assert got["AAA"] == (60 + 0.75 * 40, 300, 90 / 300, 30.0)
    assert got["CCC"] == (0.0, 0, None, None)


def test_histogram_and_null_policies(star):
    facts, ids, classes = star
    report = B.commercial_ratio_report(facts, ids, classes)
    hist = {r["commercial_ratio"]: (r["channels"], r["pct"]) for r in B.ratio_histogram(report).collect()}
    assert hist == {0.3: (1, 25.0), 0.5: (2, 50.0), None: (1, 25.0)}
    zero = {r["LogIdentifierID"]: r["commercial_ratio"] for r in B.zero_filled_ratio(report).collect()}
    assert zero["CCC"] == 0.0 and len(zero) == 4
    assert {r["LogIdentifierID"] for r in B.drop_undefined_ratio(report).collect()} == {"AAA", "BBB", "BBC"}


def test_owner_label_keeps_unmatched(spark, star):
    facts, ids, classes = star
    owners = spark.createDataFrame(
        [("AAA", 7, "Owner, Inc. "), ("aaa", 8, "case differs")], "LogIdentifierID string, UndertakingNO long, Undertaking_Name string"
    )
    got = {r["LogIdentifierID"]: (r["UndertakingNO"], r["Undertaking_Name"])
           for r in B.label_with_owner(B.commercial_ratio_report(facts, ids, classes), owners).collect()}
    assert got["AAA"] == (7, "Owner, Inc. ") and got["BBB"] == (None, None) and len(got) == 4


def test_airtime_by_class_counts_joined_rows(star):
    facts, ids, classes = star
    got = {(r[0], r[1]): (r[2], r[3]) for r in B.airtime_by_program_class(facts, ids, classes).collect()}
    assert got == {
        ("COM", "Commercial"): (60, 2),
        ("PGR", "Program"): (180 + 60, 3),
        ("PRC", "Promotion"): (40, 1),
        ("COM", "Commercial (old)"): (60, 2),
        (None, None): (20, 2),
    }


def test_unattributed_services_and_channels_with_logs(star):
    facts, ids, _ = star
    got = {r["LogServiceID"]: r["log_rows"] for r in B.logs_without_primary_channel(facts, ids).collect()}
    assert got == {4: 1, 5: 1}
    signs = {r["LogIdentifierID"] for r in B.channels_with_logs(facts, ids).collect()}
    assert signs == {"AAA", "BBB", "BBC", "CCC"}


def test_category_usage_full(spark, star):
    facts, _, _ = star
    cats = spark.createDataFrame([(1, "010", "News"), (3, "030", "Unused")], "CategoryID long, CategoryCD string, EnglishDescription string")
    got = {r["CategoryID"]: (r["CategoryCD"], r["log_rows"], r["known"]) for r in B.category_usage(facts, cats).collect()}
    assert got == {1: ("010", 4, True), 2: (None, 5, False), 3: ("030", 0, True), None: (None, 1, False)}


def test_channel_day_grid_fills_zeros(spark):
    ids = spark.createDataFrame([("AAA", 1, 1), ("BBB", 2, 1)], "LogIdentifierID string, LogServiceID long, PrimaryFG long")
    facts = logs(spark, [(1, 1, dt.date(2022, 7, 1), 1, 1, "00:00:10", "x"), (2, 1, dt.date(2022, 7, 3), 1, 1, "bad", "x")])
    got = sorted(tuple(r) for r in B.channel_day_airtime_grid(facts, ids).collect())
    days = [dt.date(2022, 7, d) for d in (1, 2, 3)]
    assert got == sorted(
        [("AAA", days[0], 10, 1), ("AAA", days[1], 0, 0), ("AAA", days[2], 0, 1)]
        + [("BBB", d, 0, 0) for d in days]
    )


def test_code_map_fails_on_duplicate_active_code(spark):
    classes = spark.createDataFrame(
        [(1, " COM", "a", 1), (2, "COM ", "b", 1), (3, "PRC", "c", 1)],
        "ProgramClassID long, ProgramClassCD string, EnglishDescription string, ActiveFG int",
    )
    with pytest.raises(Exception):
        B.program_class_code_map(classes).collect()
    ok = B.program_class_code_map(classes.where("ProgramClassID <> 2")).collect()
    assert ok[0]["code_map"] == {"COM": "a", "PRC": "c"}


def test_longest_segments_and_title_frequency(spark):
    rows = [(i, 1 + i % 2, D, 1, 1, f"00:00:{10 + i % 3:02d}", "T" if i % 4 else "t") for i in range(1, 30)]
    facts = logs(spark, rows)
    top = [r["BroadcastLogID"] for r in B.longest_segments(facts).collect()]
    expected = sorted((r for r in rows), key=lambda r: (-(10 + r[0] % 3), r[0]))[:10]
    assert top == [r[0] for r in expected]
    freq = [tuple(r) for r in B.program_title_frequency(facts).collect()]
    assert [f[0] for f in freq] == ["T", "t"]


def test_undertaking_lists(spark):
    signs = spark.createDataFrame(
        [("B", 1, "Name "), ("A", 1, "Name"), ("C", 2, "X")], "LogIdentifierID string, UndertakingNO long, Undertaking_Name string"
    )
    got = {r["UndertakingNO"]: (r["call_sign_list"], r["call_signs"], r["names"]) for r in B.undertaking_call_sign_lists(signs).collect()}
    assert got == {1: (["A", "B"], 2, 2), 2: (["C"], 1, 1)}


def test_dayparts_cover_every_hour(spark):
    df = spark.createDataFrame([(f"{h:02d}:30:00",) for h in range(24)] + [("xx:00:00",)], "StartTime string")
    got = [r[0] for r in df.select(B.daypart_of("StartTime")).collect()]
    assert got == ["night"] * 6 + ["morning"] * 6 + ["daytime"] * 6 + ["prime time"] * 5 + ["late night", None]


def test_code_map_fails_on_null_code(spark):
    classes = spark.createDataFrame(
        [(1, None, "a", 1), (2, "PRC", "c", 1)],
        "ProgramClassID long, ProgramClassCD string, EnglishDescription string, ActiveFG int",
    )
    with pytest.raises(Exception):
        B.program_class_code_map(classes).collect()
