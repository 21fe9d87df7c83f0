"""Physical plans: pruning and pushdown reach the scan, no Python in native jobs, top-k without
a global sort, per-year extremes without a window over a whole year."""

import contextlib
import io

from tallyspark.plans import broadcast, fractions, text, weather


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_commercial_ratio_is_native_and_pushes_filters(spark, tiny_dir):
    p = plan(broadcast.commercial_ratio_report(spark, tiny_dir))
    assert "Python" not in p
    assert "EqualTo(PrimaryFG,1)" in p
    assert "ReadSchema: struct<LogServiceID:bigint,ProgramClassID:bigint,Duration:string>" in p
    assert "HashAggregate" in p and "partial_sum" in p


def test_top_words_reads_one_column_and_takes_top_k(spark, tiny_dir):
    p = plan(text.top_words(spark, tiny_dir))
    assert "ReadSchema: struct<value:string>" in p
    assert "TakeOrderedAndProject" in p


def test_yearly_extremes_have_no_window(spark, tiny_dir):
    p = plan(weather.yearly_coldest_readings(spark, tiny_dir))
    assert "Window" not in p


def test_gcd_runs_as_arrow_batches(spark, tiny_dir):
    p = plan(fractions.fraction_reduce(spark, tiny_dir))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p


def _count(text: str, needle: str) -> int:
    return text.count(needle)


def test_commercial_ratio_shuffles_once_before_the_join(spark, tiny_dir):
    from pyspark.sql import functions as F

    from tallyspark.operators import broadcast as B
    from tallyspark.sources.tables import load_table

    df = B.commercial_ratio_report(
        load_table(spark, tiny_dir, "broadcast_logs"),
        load_table(spark, tiny_dir, "log_identifiers"),
        load_table(spark, tiny_dir, "program_classes"),
    ).select(F.col("LogIdentifierID"))
    assert _count(plan(df), "Arguments: hashpartitioning(") == 1


def test_per_year_tables_are_broadcast(spark, tiny_dir):
    p = plan(weather.readings_with_year_average(spark, tiny_dir))
    assert "BroadcastHashJoin" in p and "Window" not in p


def test_word_shares_use_no_window(spark, tiny_dir):
    assert "Window" not in plan(text.words_per_book(spark, tiny_dir))


def test_drive_day_dedup_is_hash_based(spark, tiny_dir):
    from tallyspark.plans import fleet

    p = plan(fleet.drive_reliability_summary(spark, tiny_dir))
    assert "SortAggregate" not in p and "ReadSchema: struct<date:date,serial_number:string,model:string,capacity_bytes:bigint,failure:int>" in p


def test_top_k_per_group_is_limited_before_the_shuffle(spark, tiny_dir):
    p = plan(text.top_word_pairs_per_book(spark, tiny_dir))
    assert "WindowGroupLimit" in p


def test_tie_leaders_are_limited_before_the_shuffle(spark, tiny_dir):
    p = plan(weather.reading_gap_to_previous(spark, tiny_dir))
    assert "WindowGroupLimit" in p and "SortMergeJoin" not in p
