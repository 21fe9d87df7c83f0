"""Show documents: nested reshaping, tenure spans, the JSON feed and the catalogue merge."""

import calendar
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import shows as S
from tallyspark.sources.keyed_table import compact_keyed_table, merge_by_key, read_keyed_table
from tallyspark.sources.show_documents import SHOW_SCHEMA

D = dt.date


def episode(i, name, airdate):
    return {"id": i, "url": None, "name": name, "season": 1, "number": i, "airdate": airdate, "airtime": None,
            "airstamp": None, "runtime": None, "image": None, "summary": None, "_links": None}


def show(i, episodes, days=None, network=None, language="English", rating=None):
    return {"id": i, "url": f"u{i}", "name": f"Show {i}", "type": "Scripted", "language": language, "genres": [],
            "status": "Ended", "runtime": 30, "premiered": "2020-01-01", "officialSite": None,
            "schedule": None if days is None else {"time": "20:00", "days": days},
            "rating": {"average": rating}, "weight": 1, "network": network, "webChannel": None, "summary": None,
            "updated": 100 + i, "_embedded": None if episodes is None else {"episodes": episodes}}


@pytest.fixture(scope="module")
def shows(spark):
    net = {"id": 7, "name": "Net", "country": {"name": "C", "code": "CC", "timezone": "Z"}}
    docs = [
        show(1, [episode(10, "Pilot", D(2020, 1, 31)), episode(11, "Ünïcode", D(2020, 2, 29)),
                 episode(11, "Ünïcode", D(2020, 2, 29))], days=["Monday", "Sunday", "Monday", "Saturday"], network=net),
        show(2, [], days=[], network=net, rating=8.0),
        show(3, None, language=None),
        show(4, [episode(20, None, None), episode(21, "Later", D(2020, 2, 29))], days=["Sunday"]),
        show(5, [episode(30, "A", D(2019, 2, 28)), episode(31, "B", D(2020, 2, 29))], network=net, rating=6.0),
    ]
    return spark.createDataFrame(docs, SHOW_SCHEMA)


def period(first, last):
    months = (last.year - first.year) * 12 + last.month - first.month - (1 if last.day < first.day else 0)
    y, m = divmod(first.month - 1 + months, 12)
    shifted = D(first.year + y, m + 1, min(first.day, calendar.monthrange(first.year + y, m + 1)[1]))
    return months, (last - shifted).days, (last - first).days


def test_flatten_and_positions(shows):
    flat = S.episodes_flat(shows).collect()
    assert len(flat) == 7 and sum(1 for r in flat if r["episode_id"] == 11) == 2
    pos = sorted((r["show_id"], r["pos"]) for r in S.episode_positions(shows).collect())
    assert pos == [(1, 0), (1, 1), (1, 2), (4, 0), (4, 1), (5, 0), (5, 1)]
    pairs = {(r["show_id"], r["position"]): (r["airdate"], r["name"]) for r in S.airdate_name_pairs(shows).collect()}
    assert pairs[(4, 0)] == (None, None) and pairs[(1, 1)] == (D(2020, 2, 29), "Ünïcode")


def test_name_lengths_stay_nested(shows):
    got = {r["id"]: r["episodes"] for r in S.with_episode_name_lengths(shows).collect()}
    assert got[3] is None and got[2] == []
    assert [e["name_length"] for e in got[1]] == [5, 7, 7] and got[4][0]["name_length"] is None


def test_tenure_spans_match_calendar_rule(shows):
    got = {r["id"]: tuple(r)[2:] for r in S.tenure(shows).collect()}
    assert got[1] == (D(2020, 1, 31), D(2020, 2, 29), *period(D(2020, 1, 31), D(2020, 2, 29)))
    assert got[5] == (D(2019, 2, 28), D(2020, 2, 29), *period(D(2019, 2, 28), D(2020, 2, 29)))
    assert got[2] == (None,) * 5 and got[3] == (None,) * 5
    assert got[4][0] == D(2020, 2, 29) and got[4][2:] == (0, 0, 0)
    longest = [tuple(r) for r in S.longest_tenure(S.tenure(shows)).collect()]
    assert longest == [(5, "Show 5", 366)]


def test_schedule_days(shows):
    got = {r["id"]: tuple(r)[1:] for r in S.schedule_days(shows).collect()}
    assert got[1] == (3, 1, ["Sunday", "Saturday"])
    assert got[2] == (0, 0, []) and got[3] == (None, None, None) and got[4] == (1, 0, ["Sunday"])


def test_network_summary_and_nesting(shows):
    summary = {r["network_id"]: tuple(r)[1:] for r in S.network_summary(shows).collect()}
    assert summary == {7: ("Net", 3, ["English"], 7.0, 2)}
    nested = S.nest_by_network(shows).collect()[0]
    assert [s["id"] for s in nested["shows"]] == [1, 2, 5]
    counts = {(r["language"], r["type"]): (r["shows"], r["with_episodes"]) for r in S.language_counts(shows).collect()}
    assert counts == {("English", "Scripted"): (4, 3), (None, "Scripted"): (1, 0)}


# Documents below are made up for the test: malformed on purpose.
FEED = [
    (1, dt.datetime(2023, 1, 1), json.dumps({"id": 1, "name": "New name", "updated": 500, "weight": 41,
                                               "premiered": "2020-01-01", "rating": {"average": 7}})),
    (2, dt.datetime(2023, 1, 2), '{"id": 2, "name": "cut off", "updated": 9'),
    (3, dt.datetime(2023, 1, 3), json.dumps({"id": 3, "runtime": "thirty", "updated": 900, "weight": "heavy"})),
    (4, dt.datetime(2023, 1, 4), json.dumps({"name": "no id", "updated": 900, "weight": None})),
    (5, dt.datetime(2023, 1, 5), json.dumps({"id": 4, "premiered": "17/02/2016", "updated": 900})),
    (6, dt.datetime(2023, 1, 6), json.dumps({"id": 9, "name": "brand new", "updated": 1, "weight": 2**63 - 1})),
    (7, dt.datetime(2023, 1, 7), json.dumps({"id": 1, "name": "older version", "updated": 400, "weight": 1.5})),
    (8, dt.datetime(2022, 12, 1), json.dumps({"id": 5, "name": "same time, earlier arrival", "updated": 105})),
    (9, dt.datetime(2023, 1, 8), "[1, 2]"),
    (10, dt.datetime(2023, 1, 9), json.dumps({"id": 1, "name": "older version, later arrival", "updated": 450})),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, "update_id long, received_at timestamp_ntz, body string")


def test_validated_and_quarantined(feed):
    parsed = S.parsed_feed(feed)
    fitting = {r["update_id"]: r for r in S.fitting_documents(parsed).collect()}
    assert set(fitting) == {1, 6, 8, 10}
    assert fitting[1]["premiered"] == D(2020, 1, 1) and fitting[1]["rating_average"] == 7.0 and fitting[1]["episodes"] == 0
    misfits = {r["update_id"]: r["reason"] for r in S.misfit_documents(parsed).collect()}
    assert set(misfits) == {2, 3, 4, 5, 7, 9}
    assert misfits[2] == "not complete JSON" and misfits[4] == "no numeric id"


def test_strict_mode_fails(feed):
    with pytest.raises(Exception):
        S.fail_on_misfit(S.parsed_feed(feed)).collect()


def test_permissive_nulls_only_misfits(feed):
    got = {r["update_id"]: r for r in S.permissive_documents(feed).collect()}
    assert len(got) == len(FEED)
    assert got[3]["id"] == 3 and got[3]["runtime"] is None and got[3]["updated"] == 900
    assert got[5]["premiered"] is None and got[5]["id"] == 4
    assert got[2]["id"] is None and got[2]["corrupt_record"] == FEED[1][2]
    assert got[3]["corrupt_record"] is None


def test_weight_increment(feed):
    got = {r["update_id"]: (r["weight_type"], r["new_weight"]) for r in S.weight_increment(feed).collect()}
    assert got[1] == ("number", "42") and got[3] == ("string", '"heavy"') and got[4] == ("null", None)
    assert got[5] == ("absent", None) and got[7] == ("number", "1.5") and got[6] == ("number", str(2**63))
    assert 2 not in got and 9 not in got


def test_values_of_the_wrong_type_and_trailing_text(spark):
    # Made up for the test: each body but the last two has one fault.
    bodies = [
        '{"id": 1} more', '{"id": 2, "name": 5}', '{"id": 3, "status": {"now": "Ended"}}',
        '{"id": 4, "name": "d", "rating": {"average": "NaN"}}', '{"id": 5, "genres": ["Drama", 7]}', "{'id': 6}",
        '{"id": 7, "name": "first", "name": "last"}', '{"id": 8, "name": null, "genres": ["Drama", null]}',
    ]
    rows = spark.createDataFrame([(i, dt.datetime(2023, 1, 1), b) for i, b in enumerate(bodies, 1)], "update_id long, received_at timestamp_ntz, body string")
    reasons = {r["update_id"]: r["reason"] for r in S.parsed_feed(rows).collect()}
    misfit = "a field does not fit its declared type"
    assert reasons == {1: "not complete JSON", 2: misfit, 3: misfit, 4: misfit, 5: misfit, 6: "not complete JSON", 7: None, 8: None}
    got = {r["update_id"]: r for r in S.permissive_documents(rows).collect()}
    assert got[2]["name"] is None and got[2]["id"] == 2 and got[3]["status"] is None
    assert got[4]["rating_average"] is None and got[4]["name"] == "d" and got[7]["name"] == "last"
    assert [i for i in got if got[i]["corrupt_record"]] == [1, 6]


def test_other_weights_keep_their_text(spark):
    texts = {"1.0": "1.0", "1.50": "1.50", '{"b":1,"a":2}': '{"b":1,"a":2}', "-1": "0", "true": "true", "2E3": "2E3", "9" * 40: "9" * 40}
    rows = spark.createDataFrame(list(enumerate([f'{{"weight": {t}}}' for t in texts] + ['{"weight": 1} x'])), "update_id int, body string")
    assert [r["new_weight"] for r in S.weight_increment(rows).orderBy("update_id").collect()] == list(texts.values())


def test_catalog_merge_newest_wins_and_is_idempotent(spark, shows, feed, workdir):
    path = f"{workdir}/catalog"
    merge_by_key(S.catalog_rows(shows), path, "id", S.newest_per_id)
    docs = S.document_rows(S.fitting_documents(S.parsed_feed(feed)))
    merge_by_key(docs, path, "id", S.newest_per_id)
    first = {r["id"]: (r["name"], r["updated"], r["update_id"]) for r in read_keyed_table(spark, path, S.newest_per_id).collect()}
    assert first[1] == ("New name", 500, 1)          # the later, older version 10 does not win
    assert first[9] == ("brand new", 1, 6)           # inserted
    assert first[5] == ("same time, earlier arrival", 105, 8)  # ties on updated: a document beats the record
    assert first[2] == ("Show 2", 102, None)
    assert spark.read.parquet(path).count() == len(first) + 2  # the two records that changed have an old version
    files_before = sorted(p.path for p in spark.read.parquet(path).select(F.input_file_name().alias("path")).distinct().collect())
    merge_by_key(docs, path, "id", S.newest_per_id)
    files_after = sorted(p.path for p in spark.read.parquet(path).select(F.input_file_name().alias("path")).distinct().collect())
    assert files_before == files_after
    assert {r["id"]: (r["name"], r["updated"], r["update_id"]) for r in read_keyed_table(spark, path, S.newest_per_id).collect()} == first

    compact_keyed_table(spark, path, f"{workdir}/compact", S.newest_per_id)
    assert spark.read.parquet(f"{workdir}/compact").count() == len(first)
    merge_by_key(docs, f"{workdir}/compact", "id", S.newest_per_id)
    assert spark.read.parquet(f"{workdir}/compact").count() == len(first)


def test_episode_air_gaps(shows):
    got = {r["id"]: (r["dated_episodes"], r["longest_gap_days"]) for r in S.episode_air_gaps(shows).collect()}
    assert got == {1: (2, 29), 2: (0, None), 3: (0, None), 4: (1, None), 5: (2, 366)}
