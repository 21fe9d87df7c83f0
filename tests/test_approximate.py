"""Approximate answers on the sample tables, checked against exact ranks and counts."""

import bisect
from collections import defaultdict

import pytest

from tallyspark.operators import fleet as FL
from tallyspark.operators import weather as W
from tallyspark.plans import fleet, text, weather
from tallyspark.sources.tables import load_table


def rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    return value in sorted_values and lo - tolerance * n <= target <= hi + tolerance * n


def test_drive_quartiles(spark, small_dir):
    days = load_table(spark, small_dir, "drive_days")
    columns = {c: sorted(r[0] for r in days.select(c).collect() if r[0] is not None) for c in FL.NUMERIC_COLUMNS}
    got = {r["column_name"]: r for r in fleet.drive_days_quartiles(spark, small_dir).collect()}
    assert set(got) == {c for c, v in columns.items() if v}
    for c, row in got.items():
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert rank_ok(columns[c], row[key], q), (c, key)


def test_temperature_percentiles(spark, small_dir):
    days = load_table(spark, small_dir, "drive_days").where("smart_194_raw IS NOT NULL")
    per_model = defaultdict(list)
    for r in days.select("model", "smart_194_raw").collect():
        per_model[r[0]].append(r[1])
    for r in fleet.drive_temperature_percentiles(spark, small_dir).collect():
        values = sorted(per_model[r["model"]])
        assert r["readings"] == len(values)
        assert rank_ok(values, r["p50"], 0.5) and rank_ok(values, r["p95"], 0.95)


def test_drive_estimates(spark, small_dir):
    days = load_table(spark, small_dir, "drive_days")
    exact = defaultdict(set)
    for r in days.select("model", "serial_number").collect():
        exact[r[0]].add(r[1])
    got = {r["model"]: r["drives_estimate"] for r in fleet.approx_drives_per_model(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for model, serials in exact.items():
        assert abs(got[model] - len(serials)) <= 0.05 * len(serials)


def test_vocabulary_estimates(spark, small_dir):
    from tallyspark.operators import text as T

    words = T.tokens(load_table(spark, small_dir, "novel_lines"), keep=["book_id"])
    exact = defaultdict(set)
    for r in words.collect():
        exact[r["book_id"]].add(r["word"])
    got = {r["book_id"]: r["distinct_words"] for r in text.approx_distinct_words_per_book(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for book, vocab in exact.items():
        assert abs(got[book] - len(vocab)) <= 0.05 * len(vocab)


def test_station_deciles(spark, small_dir):
    clean = W.clean_readings(load_table(spark, small_dir, "weather_daily"))
    per_station = defaultdict(list)
    for r in clean.select("stn", "temp").collect():
        per_station[r[0]].append(r[1])
    rows = weather.station_temperature_quantiles(spark, small_dir).collect()
    assert len(rows) == 9 * len(per_station)
    for r in rows:
        values = sorted(per_station[r["stn"]])
        assert r["readings"] == len(values)
        assert rank_ok(values, r["value"], r["decile"] / 10), (r["stn"], r["decile"])


@pytest.mark.parametrize("name", ["episode_name_lengths", "shows_to_nested_by_network"])
def test_nested_outputs_round_trip(spark, small_dir, name):
    from tallyspark.plans import shows

    df = getattr(shows, name)(spark, small_dir)
    raw = load_table(spark, small_dir, "tv_shows")
    if name == "episode_name_lengths":
        flat = {r["id"]: r["episodes"] for r in df.collect()}
        for r in raw.select("id", "_embedded.episodes").collect():
            eps = r["episodes"]
            assert (flat[r["id"]] is None) == (eps is None)
            if eps is not None:
                assert [(e["id"], e["name"]) for e in flat[r["id"]]] == [(e["id"], e["name"]) for e in eps]
                assert all(e["name_length"] == (None if e["name"] is None else len(e["name"])) for e in flat[r["id"]])
    else:
        nested = {r["network_id"]: [s["id"] for s in r["shows"]] for r in df.collect()}
        want = defaultdict(list)
        for r in raw.select("id", "network.id").collect():
            if r[1] is not None:
                want[r[1]].append(r[0])
        assert nested == {k: sorted(v) for k, v in want.items()}
