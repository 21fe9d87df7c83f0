"""The JSON feed jobs on the sample tables against a plain-Python reading of every document."""

import datetime as dt
import json
import re

import pytest

from tallyspark.operators import shows as S
from tallyspark.sources.show_documents import SHOW_SCHEMA
from tallyspark.sources.tables import load_table

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _is_date(v):
    if not isinstance(v, str) or not ISO.match(v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def fits(value, dtype, path=""):
    """Does a parsed JSON value fit a Spark type (null always fits)?"""
    from pyspark.sql import types as T

    if value is None:
        return True
    if path in ("premiered", "_embedded.episodes.airdate"):
        return _is_date(value)
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool)
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, T.TimestampType):
        return isinstance(value, str)
    if isinstance(dtype, T.DateType):
        return _is_date(value)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(fits(v, dtype.elementType, path) for v in value)
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict) and all(
            fits(value.get(f.name), f.dataType, f"{path}.{f.name}".lstrip(".")) for f in dtype.fields
        )
    raise AssertionError(dtype)


def classify(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "not complete JSON", None
    if not isinstance(doc, dict) or not fits(doc, SHOW_SCHEMA):
        return "a field does not fit its declared type", doc
    if doc.get("id") is None:
        return "no numeric id", doc
    return None, doc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_root):
    return load_table(spark, f"{data_root}/{request.param}", "show_updates")


def test_fitting_and_misfits_match_python(feed):
    rows = feed.collect()
    want = {r["update_id"]: classify(r["body"]) for r in rows}
    parsed = S.parsed_feed(feed)
    got = {r["update_id"]: r["reason"] for r in parsed.select("update_id", "reason").collect()}
    assert got == {k: v[0] for k, v in want.items()}
    fitting = {r["update_id"]: r for r in S.fitting_documents(parsed).collect()}
    for uid, (reason, doc) in want.items():
        if reason is None:
            r = fitting[uid]
            assert (r["id"], r["name"], r["weight"], r["updated"]) == (doc["id"], doc.get("name"), doc.get("weight"), doc.get("updated"))
            eps = (doc.get("_embedded") or {}).get("episodes")
            assert r["episodes"] == (len(eps) if eps is not None else 0)


def test_weight_increment_matches_python(feed):
    want = {}
    for r in feed.collect():
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        if "weight" not in doc:
            want[r["update_id"]] = ("absent", None)
        elif doc["weight"] is None:
            want[r["update_id"]] = ("null", None)
        elif isinstance(doc["weight"], bool):
            want[r["update_id"]] = ("boolean", json.dumps(doc["weight"]))
        elif isinstance(doc["weight"], int):
            want[r["update_id"]] = ("number", str(doc["weight"] + 1))
        elif isinstance(doc["weight"], float):
            want[r["update_id"]] = ("number", None)
        elif isinstance(doc["weight"], str):
            want[r["update_id"]] = ("string", json.dumps(doc["weight"]))
    got = {r["update_id"]: (r["weight_type"], r["new_weight"]) for r in S.weight_increment(feed).collect()}
    assert set(got) == set(want)
    for k, (kind, text) in want.items():
        assert got[k][0] == kind
        if text is not None:
            assert got[k][1] == text


def test_catalog_winner_matches_python(spark, data_root, workdir):
    from tallyspark.plans.shows import catalog_upsert_job

    tables = f"{data_root}/sf0.01"
    shows = load_table(spark, tables, "tv_shows")
    feed = load_table(spark, tables, "show_updates")
    got = {r["id"]: (r["name"], r["updated"], r["update_id"])
           for r in catalog_upsert_job(spark, shows, feed, f"{workdir}/cat", f"{workdir}/q").collect()}
    lowest = -(2**63)
    # Ordering: greatest updated (null lowest), then a document over the stored record, then
    # the later received_at, then the larger update_id.
    best = {r["id"]: ((r["updated"], 0, 0.0, -1), (r["name"], r["updated"], None))
            for r in shows.select("id", "name", "updated").collect()}
    for r in feed.collect():
        reason, doc = classify(r["body"])
        if reason is not None:
            continue
        updated = doc.get("updated")
        key = (lowest if updated is None else updated, 1, r["received_at"].timestamp(), r["update_id"])
        if doc["id"] not in best or key > best[doc["id"]][0]:
            best[doc["id"]] = (key, (doc.get("name"), updated, r["update_id"]))
    assert got == {k: v[1] for k, v in best.items()}


def test_permissive_matches_python(feed):
    got = {r["update_id"]: r for r in S.permissive_documents(feed).collect()}
    rows = feed.collect()
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["update_id"]]
        try:
            doc = json.loads(r["body"])
        except ValueError:
            assert g["corrupt_record"] == r["body"] and g["id"] is None
            continue
        assert g["corrupt_record"] is None
        if not isinstance(doc, dict):
            continue
        for field in ("id", "runtime", "weight", "updated"):
            v = doc.get(field)
            ok = isinstance(v, int) and not isinstance(v, bool)
            assert g[field] == (v if ok else None), (r["update_id"], field)
        p = doc.get("premiered")
        assert g["premiered"] == (dt.date.fromisoformat(p) if _is_date(p) else None)
