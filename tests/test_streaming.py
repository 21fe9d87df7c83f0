"""Streaming jobs stopped and restarted over files that arrive in several steps."""

import datetime as dt
from collections import Counter

from tallyspark.operators import fleet as FL
from tallyspark.operators import text as T
from tallyspark.streaming import jobs


def test_word_count_stream_survives_restart(spark, workdir):
    batches = [["the cat", "The dog"], ["a  cat's tale", ""], ["dog dog", "été"], ["the end"]]
    lines = []
    src = f"{workdir}/src"
    for step, chunk in enumerate(batches):
        rows = [(step * 10 + i, 1, i, v) for i, v in enumerate(chunk)]
        lines += rows
        spark.createDataFrame(rows, "line_id long, book_id long, line_no int, value string").coalesce(1).write.mode(
            "append").parquet(src)
        if step in (1, 3):  # the job runs twice, the second time from the first run's checkpoint
            result = jobs.word_count_stream(spark, src, f"{workdir}/counts", f"{workdir}/ckpt", 1)
    got = {r["word"]: r["count"] for r in result.collect()}
    all_lines = spark.createDataFrame(lines, "line_id long, book_id long, line_no int, value string")
    want = {r["word"]: r["count"] for r in T.word_frequency(T.tokens(all_lines)).collect()}
    assert got == want and got["dog"] == 3
    assert Counter(r["_batch"] for r in spark.read.parquet(f"{workdir}/counts").select("_batch").collect())


def test_drive_stream_drops_repeats_across_batches(spark, workdir):
    d = dt.date(2022, 7, 1)
    chunks = [
        [(d, "s1", "M", 1, 0), (d, "s2", "M", 1, 1)],
        [(d, "s1", "M", 1, 0), (d + dt.timedelta(days=1), "s1", "M", 1, 0)],   # repeat
        [(d, "s3", "M", 1, 0)],                                                 # late row for day 1
    ]
    schema = "date date, serial_number string, model string, capacity_bytes long, failure int"
    src = f"{workdir}/src"
    rows = []
    for step, chunk in enumerate(chunks):
        rows += chunk
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(src)
        result = jobs.drive_failure_stream_counts(spark, src, f"{workdir}/counts", f"{workdir}/ckpt", 1)
    got = {(r["date"], r["model"]): (r["drive_days"], r["failures"]) for r in result.collect()}
    assert got == {(d, "M"): (3, 1), (d + dt.timedelta(days=1), "M"): (1, 0)}
    batch = FL.dedup_drive_days(spark.createDataFrame(rows, schema))
    assert batch.count() == 4


def test_drive_stream_counts_rows_of_any_lateness(spark, workdir):
    d = dt.date(2022, 7, 1)
    schema = "date date, serial_number string, model string, capacity_bytes long, failure int"
    src = f"{workdir}/src"
    late = d + dt.timedelta(days=1)
    for chunk in ([(d + dt.timedelta(days=90), "s1", "M", 1, 0)], [(late, "s2", "M", 1, 1)]):
        spark.createDataFrame(chunk, schema).write.mode("append").parquet(src)
        result = jobs.drive_failure_stream_counts(spark, src, f"{workdir}/counts", f"{workdir}/ckpt")
    got = {r["date"]: (r["drive_days"], r["failures"]) for r in result.collect()}
    assert got == {d + dt.timedelta(days=90): (1, 0), late: (1, 1)}


def test_compacted_change_log_equals_current_state(spark, workdir):
    from pyspark.sql import functions as F

    from tallyspark.streaming.changelog import read_current, write_batch

    log, want = f"{workdir}/log", {}
    for batch in [0, 1, 2, 2, 3, 3, 4]:  # replayed batches replace their own folders
        rows = {"a": batch, f"w{batch}": 1}
        want |= rows
        write_batch(spark.createDataFrame(list(rows.items()), "word string, count long"), batch, log, ["word"], 2)
        assert {r["word"]: r["count"] for r in read_current(spark, log, ["word"]).collect()} == want
    full = spark.read.parquet(log).where("_full = 'true'").groupBy("_batch").agg(F.count(F.lit(1))).collect()
    assert sorted(map(tuple, full)) == [(1, 3), (3, 5)]


def test_share_and_catalogue_streams_survive_restarts(spark, data_root, workdir):
    """Each stream runs once for every half of its input and ends with what the batch job finds."""
    from tallyspark.operators import broadcast as B
    from tallyspark.plans.shows import catalog_upsert_job
    from tallyspark.sources.tables import load_table

    logs, names, classes, shows, feed = (
        load_table(spark, f"{data_root}/sf0.001", t)
        for t in ("broadcast_logs", "log_identifiers", "program_classes", "tv_shows", "show_updates")
    )
    for half in (0, 1):
        logs.where(f"BroadcastLogID % 2 = {half}").write.mode("append").parquet(f"{workdir}/logs")
        feed.where(f"update_id % 2 = {half}").write.mode("append").parquet(f"{workdir}/feed")
        shares = jobs.commercial_ratio_stream(spark, f"{workdir}/logs", names, classes, f"{workdir}/shares", f"{workdir}/c1")
        found = jobs.show_catalog_upsert_stream(
            spark, f"{workdir}/feed", shows, f"{workdir}/shows", f"{workdir}/bad", f"{workdir}/c2"
        )
    assert Counter(shares.collect()) == Counter(B.commercial_ratio_report(logs, names, classes).collect())
    batch = catalog_upsert_job(spark, shows, feed, f"{workdir}/batch", f"{workdir}/bad2")
    assert Counter(found.collect()) == Counter(batch.collect())


def test_stream_whose_first_batch_yields_no_words(spark, workdir):
    src = f"{workdir}/src"
    schema = "line_id long, book_id long, line_no int, value string"
    spark.createDataFrame([(1, 1, 1, "42 (--)")], schema).coalesce(1).write.parquet(src)
    first = jobs.word_count_stream(spark, src, f"{workdir}/counts", f"{workdir}/ckpt", 1)
    assert first.collect() == []
    spark.createDataFrame([(2, 1, 2, "word word")], schema).coalesce(1).write.mode("append").parquet(src)
    second = jobs.word_count_stream(spark, src, f"{workdir}/counts", f"{workdir}/ckpt", 1)
    assert [tuple(r) for r in second.collect()] == [("word", 2)]
