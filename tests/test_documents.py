"""Documents whose shape isn't settled; all of them are made up for the test, some broken on purpose."""

import datetime as dt
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Observation

from tallyspark.functions.json_text import object_members, plain_value
from tallyspark.operators import documents as D
from tallyspark.operators import shows as S
from tallyspark.plans import shows as plans
from tallyspark.sources.tables import load_table
from tests.test_feed_bruteforce import classify
from tests.test_sources import write_text

values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
)


@given(st.dictionaries(st.text(), values), st.booleans())
def test_members_keep_their_text(document, ascii_only):
    text = json.dumps(document, indent=1, ensure_ascii=ascii_only)
    members = object_members(text)
    assert {name: json.loads(value) for name, value in members.items()} == document
    assert all(value in text for value in members.values())


@pytest.mark.parametrize("text", ["", "{", "[]", "1", '{"a":1,}', '{"a" 1}', "{'a':1}", '{"a":NaN}', '{"a":1}}', '{,}', None, '{"a":1 "b":2}'])
def test_anything_else_is_no_object(text):
    assert object_members(text) is None


def test_plain_values():
    assert [plain_value(v) for v in ('"a\\u00e9\\n"', "null", "1.50", "[1, 2]", "true", '"\\ud800"')] == ["aé\n", None, "1.50", "[1, 2]", "true", "�"]


def test_event_properties(spark):
    day = dt.datetime(2024, 1, 1)
    texts = ['{"a": "x", "A" : [1, 2], "a": 1.50, "n": null}', "{}", None, "broken", '{"a": {"b" : 1e5}}', '{"a": {"b" : 1e5}}']
    rows = [(i, day, 7, "view", 1.0, text) for i, text in enumerate(texts)]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    got = D.event_properties(events)
    assert {(r.event_id, r.name, r.value) for r in got.collect()} == {
        (0, "a", "1.50"), (0, "A", "[1, 2]"), (0, "n", None), (3, None, "broken"), (4, "a", '{"b" : 1e5}'), (5, "a", '{"b" : 1e5}'),
    }
    assert [tuple(r) for r in D.broken_properties(got).collect()] == [("view", 1)]


def test_weights_pass_through_as_written(spark):
    bodies = ['{"weight": 41}', '{"weight": "caf\\u00e9"}', '{"weight": [1, 2]}', '{"weight": 1.5, "a": {"weight": 1.50}}', '{"weight":null}', "{}", '{"weight": -0}', '{"weight": true}', "[1]"]
    df = spark.createDataFrame(list(enumerate(bodies)), "update_id long, body string")
    assert [tuple(r)[1:] for r in S.weight_increment(df).orderBy("update_id").collect()] == [
        ("number", "42"), ("string", '"caf\\u00e9"'), ("array", "[1, 2]"), ("number", "1.5"), ("null", None), ("absent", None), ("number", "1"), ("boolean", "true"),
    ]


def test_broken_files_are_named_and_the_others_read(spark, workdir):
    files = {
        "1.json": '{\n"id": 5,\n "name": "é", "updated": 1.5, "genres": ["b", null, "b"], "_embedded": {"episodes": [{}, null]}}\n',
        "2.json": '{\n"id": 5', "3.json": '{\n"id": "5", "name": 7, "genres": ["a", 1]} ', "4.json": "", "5.json": "[{}]", "6.json": '{"id": 1} {"id": 2}',
    }
    for name, text in files.items():
        write_text(f"{workdir}/archive/{name}", text)
    with open(f"{workdir}/archive/7.json", "wb") as file:
        file.write(b'{"name": "\xff"}')
    got = {r.file_name: tuple(r)[1:] for r in plans.load_show_files(spark, f"{workdir}/archive").collect()}
    no = (False, None, None, None, None, None)
    assert got == {
        "1.json": (True, 5, "é", None, ["b", None, "b"], 2), "2.json": no, "3.json": (True, None, None, None, None, 0), "4.json": no, "5.json": no, "6.json": no, "7.json": no,
    }


def test_many_small_files_share_tasks(spark, workdir):
    for i in range(640):
        write_text(f"{workdir}/archive/{i}.json", "{}" if i else "")
    loaded = plans.load_show_files(spark, f"{workdir}/archive")
    assert loaded.count() == 640
    assert loaded.rdd.getNumPartitions() < 20


def test_schema_report(spark):
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL("id long, name string, score double, day date, tags array<string>, parts array<struct<n: long, at: struct<x: long>>>")
    whole = {"id": 1, "name": "a", "score": 5, "day": "2020-01-01", "tags": ["a", None], "parts": [{"n": 1, "at": None}, None]}
    bodies = [
        whole, {**whole, "id": 1.0, "more": {"deep": 1}, "parts": [{"n": "1", "at": {}}, {"at": 3, "N": 1}, 7]},
        {**whole, "score": True, "tags": ["a", 1, 2], "parts": None}, {"id": None},
    ]
    texts = [json.dumps(b) for b in bodies] + ["[]", "{", '{"id": NaN}']
    df = spark.createDataFrame([(10 + i, text) for i, text in enumerate(texts)], "update_id long, body string")
    assert {tuple(r) for r in D.schema_report(df, "update_id", "body", schema).collect()} == {
        ("id", "retyped", 1, 11), ("more", "added", 1, 11), ("parts.n", "retyped", 1, 11), ("parts.at.x", "missing", 1, 11),
        ("parts.at", "retyped", 1, 11), ("parts.n", "missing", 1, 11), ("parts.N", "added", 1, 11), ("parts", "retyped", 1, 11),
        ("score", "retyped", 1, 12), ("tags", "retyped", 1, 12), (None, "unreadable", 3, 14),
        *[(name, "missing", 1, 13) for name in ("name", "score", "day", "tags", "parts")],
    }


def changes(shows, updates):
    """What each show's newest fitting document changes, worked out one document at a time."""
    newest = {}
    for r in updates:
        reason, doc = classify(r["body"])
        if reason is None:
            key = (doc.get("updated") is not None, doc.get("updated") or 0, r["received_at"], r["update_id"])
            if doc["id"] not in newest or key > newest[doc["id"]][0]:
                newest[doc["id"]] = (key, doc)
    stored, found = {r["id"]: r for r in shows}, {}
    for show, (key, doc) in newest.items():
        old = stored.get(show)
        if old is not None and (not key[0] or key[1] < old["updated"]):
            continue
        before, after = ({g for g in (x or []) if g is not None} for x in (old and old["genres"], doc.get("genres")))
        ratings = (doc.get("rating") or {}).get("average"), (old and old["rating"] or {"average": None})["average"]
        found[show] = (
            key[3], old is None, old and old["status"], doc.get("status"), None if None in ratings else ratings[0] - ratings[1],
            sorted(before & after), sorted(after - before), sorted(before - after),
        )
    return found


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_feed_changes_match_python(spark, data_root, tables):
    shows, updates = (load_table(spark, f"{data_root}/{tables}", t) for t in ("tv_shows", "show_updates"))
    got = {r["id"]: tuple(r)[1:] for r in S.feed_changes(shows, S.parsed_feed(updates)).collect()}
    assert got == changes(shows.select("id", "status", "updated", "genres", "rating").collect(), updates.collect())


def test_feed_changes_with_odd_genres(spark):
    shows = spark.createDataFrame([(1, 5, "Ended", ["b", None, "a", "a"], (7.0,)), (2, 9, None, None, None)], "id long, updated long, status string, genres array<string>, rating struct<average: double>")
    bodies = ['{"id":1,"updated":5,"genres":["a","c","C","c",null]}', '{"id":2,"updated":8}', '{"id":3,"updated":1,"status":"New","genres":["z","b"]}']
    feed = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], "update_id long, received_at timestamp_ntz, body string")
    assert {tuple(map(str, r)) for r in S.feed_changes(shows, S.parsed_feed(feed)).collect()} == {
        ("1", "0", "False", "Ended", "None", "None", "['a']", "['C', 'c']", "['b']"), ("3", "2", "True", "None", "New", "None", "[]", "['b', 'z']", "[]"),
    }


def test_broken_texts_are_reported_with_the_run(spark):
    events = spark.createDataFrame([(1, None, 1, "a", "x"), (2, None, 1, "a", "{}")], "event_id long, ts timestamp_ntz, user_id long, event_type string, props string")
    seen = Observation("broken texts")
    D.event_properties(events, seen).collect()
    assert seen.get == {"broken": 1}
