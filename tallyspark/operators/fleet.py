"""Reliability analysis of a storage fleet from daily drive statistics.

One input row is one drive (``serial_number``) on one day (``date``), with ``failure`` 1 on the
day the drive failed. Rows equal in (date, serial_number) are copies of each other, so every
job that counts drive-days first keeps one row per (date, serial_number) -- after narrowing to
the columns it needs, so the de-duplicating shuffle carries only those columns; the partial
aggregate of that de-duplication collapses copies map-side.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Functions of this module travel to the Python workers by value, so the workers don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most drive-days that one task holds in memory, some 100 to 400 bytes each.
ROWS_PER_TASK = 500_000

GIB = 1024**3
TIB = 1024**4

# Counter columns profiled by the describe-style jobs, in table order.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "capacity_bytes",
    "failure",
    "smart_1_normalized",
    "smart_1_raw",
    "smart_5_raw",
    "smart_9_raw",
    "smart_187_raw",
    "smart_194_raw",
    "smart_197_raw",
    "smart_18_normalized",
    "smart_18_raw",
)


def dedup_drive_days(
    drive_days: DataFrame, columns: Sequence[str] | None = None, by_drive: bool = False
) -> DataFrame:
    """One row per (date, serial_number), narrowed to ``columns`` (plus the two keys).

    Copies agree on every column, so a distinct over the narrowed columns keeps exactly one row
    per key; it runs as a hash aggregate with map-side partial de-duplication. With ``by_drive``
    the rows are dealt out by drive, which later steps for each drive use without a shuffle. Their
    number sets the number of tasks: drive-days compress so well that tasks of a set size in bytes, which
    Spark would choose, hold too many of them. Counting reads no columns.
    """
    if columns is not None:
        keep = ["date", "serial_number"] + [c for c in columns if c not in ("date", "serial_number")]
        drive_days = drive_days.select(*keep)
    if by_drive:
        tasks = max(drive_days.sparkSession.sparkContext.defaultParallelism, -(-drive_days.count() // ROWS_PER_TASK))
        drive_days = drive_days.repartition(tasks, "serial_number")
    return drive_days.distinct()


def distinct_rows(drive_days: DataFrame) -> DataFrame:
    """Every distinct row once, comparing all columns (nulls equal)."""
    return drive_days.distinct()


def capacity_gb(capacity_bytes: Column | str = "capacity_bytes") -> Column:
    """Capacity in units of 1024^3 bytes; null for a null or non-positive byte count."""
    c = F.col(capacity_bytes) if isinstance(capacity_bytes, str) else capacity_bytes
    return F.when(c > 0, c / F.lit(float(GIB))).cast("double")


def _is_failure() -> Column:
    return F.col("failure") == 1


def reliability_summary(drive_days: DataFrame, by_capacity: bool = True) -> DataFrame:
    """drive_days, failures and failure_rate per model (and capacity_GB), zero-failure groups kept.

    One aggregate computes both counts, so groups without failures get a rate of 0.0 and the
    failures of null keys are not lost to a join.
    """
    cols = ["model", "failure"] + (["capacity_bytes"] if by_capacity else [])
    days = dedup_drive_days(drive_days, cols)
    keys = ["model"]
    if by_capacity:
        days = days.withColumn("capacity_GB", capacity_gb())
        keys.append("capacity_GB")
    return (
        days.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("drive_days"), F.count_if(_is_failure()).alias("failures"))
        .withColumn("failure_rate", (F.col("failures") / F.col("drive_days")).cast("double"))
    )


def failure_rate(drive_days: DataFrame, by_capacity: bool = False) -> DataFrame:
    """The summary restricted to groups with at least one failure, worst first."""
    return (
        reliability_summary(drive_days, by_capacity)
        .where(F.col("failures") >= 1)
        .orderBy(F.col("failure_rate").desc())
    )


def _band(target_gb: Column, precision: float) -> Column:
    """capacity_GB from target / (1 + precision) to target x (1 + precision), both ends included."""
    return F.col("capacity_GB").between(target_gb / F.lit(1.0 + precision), target_gb * F.lit(1.0 + precision))


def _reliable_order() -> list[Column]:
    return [F.col("failure_rate").asc(), F.col("capacity_GB").desc(), F.col("model").asc()]


def most_reliable_in_band(summary: DataFrame, capacity_gb_target: float = 2048, precision: float = 0.25,
                          top_n: int = 3) -> DataFrame:
    """Groups with capacity from target/(1+p) to target*(1+p) inclusive; lowest rate first."""
    return (
        summary.where(_band(F.lit(float(capacity_gb_target)), precision))
        .orderBy(*_reliable_order())
        .limit(top_n)
        .select("model", "capacity_GB", "failure_rate")
    )


def most_reliable_per_target(summary: DataFrame, targets: Iterable[int] = (500, 1024, 2048, 4096),
                             precision: float = 0.25, top_n: int = 3) -> DataFrame:
    """The ``top_n`` most reliable groups for each target capacity, numbered from 1.

    Each summary row is paired with the targets as a literal array (no join); a group may
    appear under two targets. The per-target limit runs on the small summary table.
    """
    paired = summary.withColumn("target_GB", F.explode(F.array(*[F.lit(int(t)) for t in targets])))
    inside = paired.where(_band(F.col("target_GB").cast("double"), precision))
    ranked = inside.withColumn(
        "rank", F.row_number().over(Window.partitionBy("target_GB").orderBy(*_reliable_order()))
    )
    return ranked.where(F.col("rank") <= top_n).select(
        F.col("target_GB").cast("int").alias("target_GB"),
        F.col("rank").cast("int").alias("rank"),
        "model",
        "capacity_GB",
        "failure_rate",
    )


def capacity_range(drive_days: DataFrame, only_varying: bool = True) -> DataFrame:
    """Least and greatest capacity_GB per model, ignoring null and non-positive capacities."""
    ranged = (
        drive_days.select("model", capacity_gb().alias("capacity_GB"))
        .where(F.col("capacity_GB").isNotNull())
        .groupBy("model")
        .agg(F.min("capacity_GB").alias("min_GB"), F.max("capacity_GB").alias("max_GB"))
    )
    return ranged.where(F.col("min_GB") != F.col("max_GB")) if only_varying else ranged


def drive_lifecycle(drive_days: DataFrame) -> DataFrame:
    """Per drive: smallest model, first and last date, distinct days, first failure, failure days."""
    days = dedup_drive_days(drive_days, ["model", "failure"], by_drive=True)
    return days.groupBy("serial_number").agg(
        F.min("model").alias("model"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_seen"),
        F.min(F.when(_is_failure(), F.col("date"))).alias("failure_date"),
        F.count_if(_is_failure()).alias("failures"),
    )


def mean_age_at_failure(drive_days: DataFrame, cutoff: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Models ranked by the mean age their drives reach before failing.

    A drive's age runs from its first day to its first failure, or to ``cutoff`` when it never
    failed; its model is the one it reported on its first day (the smallest if several).
    """
    per_drive = drive_days.groupBy("serial_number").agg(
        F.min(F.struct("date", "model")).alias("first"),
        F.min(F.when(_is_failure(), F.col("date"))).alias("failure_date"),
    )
    aged = per_drive.select(
        F.col("first.model").alias("model"),
        F.col("failure_date").isNotNull().alias("failed"),
        F.datediff(F.coalesce("failure_date", F.lit(cutoff)), F.col("first.date")).alias("age_days"),
    )
    return (
        aged.groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("drives"),
            F.count_if("failed").alias("failed_drives"),
            F.avg("age_days").alias("mean_age_days"),
        )
        .orderBy(F.col("mean_age_days").desc(), F.col("model"))
    )


def fleet_capacity_first_day(drive_days: DataFrame) -> DataFrame:
    """Drives and total capacity (units of 1024^4 bytes) on the earliest date of the records.

    The earliest date is a scalar subquery used as a filter, so only that day's rows reach the
    de-duplication and the sum.
    """
    first = drive_days.agg(F.min("date")).scalar()
    day = dedup_drive_days(drive_days.where(F.col("date") == first), ["capacity_bytes"])
    return day.groupBy(F.col("date").alias("first_date")).agg(
        F.count(F.lit(1)).alias("drives"),
        (F.coalesce(F.sum(F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes").cast("decimal(20,0)"))), F.lit(0)).cast("double")
         / F.lit(float(TIB))).alias("total_capacity_TB"),
    )


def daily_fleet_status(drive_days: DataFrame) -> DataFrame:
    """Per date: drives reporting, failures, capacity (1024^4 bytes) and distinct models."""
    days = dedup_drive_days(drive_days, ["model", "capacity_bytes", "failure"])
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("drives"),
        F.count_if(_is_failure()).alias("failures"),
        (F.coalesce(F.sum(F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes").cast("decimal(20,0)"))), F.lit(0)).cast("double")
         / F.lit(float(TIB))).alias("capacity_TB"),
        F.countDistinct("model").alias("models"),
    )


def smart_deltas(drive_days: DataFrame, counter: str = "smart_5_raw", keep: Sequence[str] = ()) -> DataFrame:
    """Per drive in date order: the counter, its previous and next value and the change.

    The window is partitioned by drive, so a partition holds at most one row per day.
    ``keep`` names further columns to carry along.
    """
    days = dedup_drive_days(drive_days, [counter, *keep], by_drive=True)
    w = Window.partitionBy("serial_number").orderBy("date")
    prev = F.lag(counter).over(w)
    return days.select(
        "serial_number",
        "date",
        *keep,
        counter,
        prev.alias(f"prev_{counter}"),
        F.lead(counter).over(w).alias(f"next_{counter}"),
        (F.col(counter) - prev).alias("delta"),
    )


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, one row per column.

    All statistics come from one global aggregate (one scan, partial aggregates merged in a
    single small task) and are then turned into rows with ``stack``.
    """
    stats = []
    for c in columns:
        x = F.col(c).cast("double")
        stats += [
            F.count(c).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*stats)
    parts = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in columns
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, count, mean, stddev, min, max)"
    )


def quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each column with at least one value.

    ``percentile_approx`` keeps a bounded sketch per column (relative rank error 1/accuracy).
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__n`, `{c}__q`" for c in columns)
    rows = wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column_name, n, q)")
    return rows.where(F.col("n") > 0).select(
        "column_name",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def temperature_percentiles(drive_days: DataFrame, column: str = "smart_194_raw", accuracy: int = 10000) -> DataFrame:
    """Per model: readings with a temperature, approximate median and 95th percentile."""
    q = F.percentile_approx(column, [0.5, 0.95], accuracy)
    return (
        drive_days.where(F.col(column).isNotNull())
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("model", "readings", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95"))
    )


def drives_per_model(drive_days: DataFrame) -> DataFrame:
    """Distinct serial numbers per model, counted exactly in two aggregates.

    The (model, serial_number) pairs are de-duplicated first (partially, map-side), then counted
    per model. The pairs are far fewer than the drive-day rows, so this costs one small shuffle,
    and unlike a HyperLogLog sketch the count stays exact for models with few drives, where a
    single register collision would already be an error of several percent.
    """
    pairs = drive_days.select("model", "serial_number").distinct()
    return pairs.groupBy("model").agg(F.count("serial_number").alias("drives_estimate"))


def quarter_of(date: Column | str = "date") -> Column:
    """'Q1'..'Q4' of the date's calendar year."""
    d = F.col(date) if isinstance(date, str) else date
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def drive_days_by_quarter(drive_days: DataFrame) -> DataFrame:
    """Drive-days and failures per (year, quarter, model).

    The per-quarter aggregates are one grouped aggregate with the quarter as a key, which
    produces the same rows as aggregating each quarter separately and stacking the results,
    with a single scan and shuffle.
    """
    days = dedup_drive_days(drive_days, ["model", "failure"])
    return days.groupBy(
        F.year("date").alias("year"), quarter_of("date").alias("quarter"), "model"
    ).agg(F.count(F.lit(1)).alias("drive_days"), F.count_if(_is_failure()).alias("failures"))


def failures_by_age_band(drive_days: DataFrame, band_hours: int = 8760) -> DataFrame:
    """Per model and power-on-hours band (smart_9_raw // band_hours, null when unreported):
    drive-days, failures and failures per 1,000 drive-days, to compare wear-out."""
    days = dedup_drive_days(drive_days, ["model", "failure", "smart_9_raw"])
    band = F.floor(F.col("smart_9_raw") / F.lit(band_hours)).cast("int")
    return (
        days.groupBy("model", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("drive_days"), F.count_if(_is_failure()).alias("failures"))
        .withColumn("failures_per_1000", (F.col("failures") * 1000.0 / F.col("drive_days")).cast("double"))
    )


def reallocation_jumps(drive_days: DataFrame, threshold: int = 10) -> DataFrame:
    """Drive-days on which the reallocated sector count rose by at least ``threshold`` since the
    drive's previous report, with the drive's model."""
    deltas = smart_deltas(drive_days, keep=["model"])
    return deltas.where(F.col("delta") >= threshold).select(
        "serial_number", "date", "model", "smart_5_raw", "delta"
    )


def survival_by_model(drive_days: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of each model's drives at every age at which one of them failed.

    A drive's age runs in days from its first report to its first failure, or to its last report if it
    never failed; until then it counts as at risk. The windows hold one row for each age of a model.
    """
    drives = drive_days.groupBy("serial_number").agg(
        F.min(F.struct("date", "model")).alias("first"),
        F.max("date").alias("last"),
        F.min(F.when(_is_failure(), F.col("date"))).alias("failed"),
    )
    ages = drives.groupBy(
        F.col("first.model").alias("model"),
        F.date_diff(F.coalesce("failed", "last"), F.col("first.date")).alias("age_days"),
    ).agg(F.count(F.lit(1)).alias("drives"), F.count("failed").alias("failures"))
    older, up_to = (Window.partitionBy("model").orderBy(order) for order in (F.desc("age_days"), F.asc("age_days")))
    at_risk = ages.withColumn("at_risk", F.sum("drives").over(older)).where("failures > 0")
    return at_risk.select(
        "model", "age_days", "at_risk", "failures",
        F.product(1 - F.col("failures") / F.col("at_risk")).over(up_to).alias("survival"),
    )


#: Counters of errors that a drive corrected or could not correct; above 0 they are a warning.
ERROR_COUNTERS: tuple[str, ...] = ("smart_5_raw", "smart_187_raw", "smart_197_raw")


def warning_signs(drive_days: DataFrame, counters: Sequence[str] = ERROR_COUNTERS) -> DataFrame:
    """How well each counter warns of failures: failures caught, false alarms and days of notice.

    A drive is warned about from its first day with a counter above 0. Only drives that report a
    counter take part in its row, and every counter has a row.
    """
    first = [F.min(F.when(F.col(c) > 0, F.col("date"))).alias(f"{c}_warned") for c in counters]
    drives = drive_days.groupBy("serial_number").agg(
        F.min(F.when(_is_failure(), F.col("date"))).alias("failed"), *first, *[F.count(c).alias(c) for c in counters]
    )
    failed, rows = F.col("failed"), []
    for c in counters:
        warned, reports = F.col(f"{c}_warned"), F.col(c) > 0
        rows.append(F.struct(
            F.lit(c).alias("counter"),
            F.count_if(reports).alias("drives"),
            F.count(warned).alias("warned"),
            F.count_if(reports & failed.isNotNull()).alias("failed"),
            F.count_if(warned < failed).alias("failed_after_warning"),
            F.count_if(warned == failed).alias("failed_same_day"),
            F.avg(F.when(warned < failed, F.date_diff(failed, warned))).alias("notice"),
        ))
    caught = F.col("failed_after_warning")
    return drives.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).select(
        "counter", "drives", "warned", "failed", "failed_after_warning", "failed_same_day",
        F.try_divide(caught, "failed").alias("caught_share"),
        F.try_divide(caught, "warned").alias("hit_share"),
        F.col("notice").alias("mean_notice_days"),
    )


def median_slope(day: pd.Series, value: pd.Series) -> float:
    """Median of the slopes between every two readings, which single false readings hardly move.

    The readings of one drive have one row for each day, so their pairs fit in memory.
    """
    known = value.notna().to_numpy()
    days, values = day.to_numpy(dtype="float64")[known], value.to_numpy(dtype="float64")[known]
    if len(days) < 2:
        return None
    a, b = np.triu_indices(len(days), 1)
    return float(np.median((values[b] - values[a]) / (days[b] - days[a])))


def temperature_trends(drive_days: DataFrame, reading: str = "smart_194_raw") -> DataFrame:
    """Per drive: its latest model, its temperature readings and their trend in degrees per day.

    The trend is null with fewer than two readings; rows without a serial number belong to no drive. Rows are
    dealt out by drive and read once: Spark can't mix its own aggregates with one in Python, so a window over
    each drive's days finds its model and number of readings.
    """
    days = dedup_drive_days(drive_days, ["model", reading], by_drive=True).where("serial_number is not null")
    drive = Window.partitionBy("serial_number")
    readings = days.select(
        "serial_number", "date", reading,
        F.max(F.struct("date", "model")).over(drive)["model"].alias("model"), F.count(reading).over(drive).alias("readings"),
    )
    trend = F.pandas_udf(median_slope, "double")
    return readings.groupBy("serial_number", "model", "readings").agg(
        trend(F.unix_date("date"), F.col(reading)).alias("degrees_per_day")
    )


def failure_risk(
    drive_days: DataFrame,
    cutoff: dt.date,
    days_ahead: int = 31,
    snapshots: int = 6,
    counters: Sequence[str] = ERROR_COUNTERS,
    weight: float = 20.0,
) -> DataFrame:
    """Risk of each drive running at ``cutoff`` to fail within ``days_ahead`` days, from 0 to 1.

    Learned from the fleet's past up to the cutoff: on up to ``snapshots`` earlier days, that many days
    apart, which running drives had which traits, and which of them failed before the next snapshot.
    Traits are the model, whether an error counter had risen above 0, and years of power-on time,
    each also when unknown. A drive's risk is the fleet's rate times how much more or less often
    drives with each of its traits failed. Traits of few drives are drawn towards the fleet's rate, as
    if ``weight`` more drives had them.
    """
    known = drive_days.where(F.col("date") <= F.lit(cutoff))
    days = [cutoff - dt.timedelta(days_ahead * i) for i in range(snapshots + 1)]
    warned = [F.min(F.when(F.col(c) > 0, F.col("date"))).alias(c) for c in counters]
    history = known.groupBy("serial_number").agg(F.min(F.when(_is_failure(), F.col("date"))).alias("failed"), *warned)
    running = (
        dedup_drive_days(known.where(F.col("date").isin(days)), ["model", "smart_9_raw"])
        .join(history, "serial_number")
        .where(F.col("failed").isNull() | (F.col("failed") > F.col("date")))
    )
    warnings = [F.concat(F.lit(f"{c} risen: "), (F.coalesce(c, F.lit(dt.date.max)) <= F.col("date")).cast("string")) for c in counters]
    age = F.concat(F.lit("years on: "), F.coalesce(F.floor(F.col("smart_9_raw") / 8760).cast("string"), F.lit("unknown")))
    seen = running.select(
        "serial_number", "date", "model", F.array(F.concat(F.lit("model: "), "model"), age, *warnings).alias("traits"),
        F.coalesce(F.col("failed") <= F.date_add("date", days_ahead), F.lit(False)).cast("int").alias("fails"),
    )
    past = seen.where(F.col("date") < F.lit(cutoff))
    rate = past.select(((F.coalesce(F.sum("fails"), F.lit(0)) + 0.5) / (F.count(F.lit(1)) + 1)).alias("rate")).scalar()
    counted = past.select("fails", F.explode("traits").alias("trait")).groupBy("trait").agg(
        F.ln((F.sum("fails") + weight * rate) / ((F.count(F.lit(1)) + weight) * rate)).alias("more")
    )
    # One entry for each model, year of age and counter: a small map, looked up without a join on
    # traits that most drives share. Traits not met before change nothing.
    more = counted.select(F.map_from_entries(F.collect_list(F.struct("trait", "more"))).alias("more")).scalar()
    times = F.aggregate("traits", F.lit(0.0), lambda sum, t: sum + F.coalesce(F.try_element_at("more", t), F.lit(0.0)))
    # Rounded, so that the last digits of the sums don't show.
    risk = F.round(1 - F.exp(-rate * F.exp(times)), 12)
    now = seen.where(F.col("date") == F.lit(cutoff)).withColumn("more", more)
    return now.select("serial_number", "model", risk.alias("risk"))
