"""Analysis of daily weather readings (one row per station and day, Fahrenheit).

Clean readings have year, month, day and temperature present, no 9999.9 sentinel, no ``date``
column, and exact repeats once.

Per-year and per-month measures are computed from small aggregates instead of windows over a
whole year or month: a window partitioned by year would put a year's readings into one task.
Extremes and means come from a grouped aggregate joined back on its key; rank-type measures
and neighbours in temperature order come from counts of tied values, whose windows run over
one row per distinct value; only windows whose partitions are bounded by the calendar (one
station's days) run over raw readings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.temperature import convert_temperature

# Marker for a missing temperature, and for missing precipitation.
TEMP_SENTINEL = 9999.9
PRCP_SENTINEL = 99.99

READING_COLUMNS = ("stn", "wban", "year", "mo", "da", "temp", "count_temp", "dewp", "count_dewp",
                   "max", "min", "prcp")


def station_years(readings: DataFrame) -> DataFrame:
    """Every station and year of the table, usable readings or not."""
    return readings.select("stn", "wban", "year").distinct()


def usable_readings(readings: DataFrame, sentinel: float = TEMP_SENTINEL) -> DataFrame:
    """Rows with a full date and a temperature, repeats included, without ``date``."""
    kept = readings.na.drop(subset=["year", "mo", "da", "temp"]).where(F.col("temp") != sentinel)
    return kept.drop("date")


def clean_readings(readings: DataFrame, sentinel: float = TEMP_SENTINEL, by: Sequence[str] = ()) -> DataFrame:
    """Drop rows missing a date part or the temperature, drop the sentinel, drop ``date``,
    keep each exactly repeated row once.

    Rows are dealt out by the columns ``by``, if any, and later steps for each of their values need
    no shuffle of their own.
    """
    usable = usable_readings(readings, sentinel)
    return (usable.repartition(*by) if by else usable).distinct()


def reading_date(year: str = "year", mo: str = "mo", da: str = "da") -> Column:
    """The calendar date of a reading from its zero-padded text parts (null if invalid)."""
    return F.try_to_date(F.concat_ws("-", year, mo, da), "yyyy-MM-dd")


def _per_year(table: DataFrame) -> DataFrame:
    """Mark a per-year aggregate for broadcasting: it holds one row per calendar year, a size
    bounded by the time span of the data rather than by its volume. The planner cannot see
    that bound in its estimate of an aggregate over a large table."""
    return F.broadcast(table)


def _extreme_per_year(usable: DataFrame, fn) -> DataFrame:
    """Repeats don't move a year's extreme, so only the rows that tie for it are made distinct."""
    bound = _per_year(usable.groupBy("year").agg(fn("temp").alias("temp")))
    tied = usable.join(bound, ["year", "temp"]).distinct()
    return tied.select("year", "mo", "da", "stn", "wban", "temp")


def coldest_per_year(usable: DataFrame) -> DataFrame:
    """Every reading that ties for its year's lowest temperature."""
    return _extreme_per_year(usable, F.min)


def warmest_per_year(usable: DataFrame) -> DataFrame:
    """Every reading that ties for its year's highest temperature."""
    return _extreme_per_year(usable, F.max)


def with_year_statistics(clean: DataFrame) -> DataFrame:
    """Each reading with its year's mean, minimum and maximum and its distance to the mean."""
    stats = _per_year(clean.groupBy("year").agg(
        F.avg("temp").alias("avg_temp"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp")
    ))
    return clean.join(stats, "year").select(
        "year", "mo", "da", "stn", "wban", "temp", "avg_temp", "min_temp", "max_temp",
        (F.col("temp") - F.col("avg_temp")).alias("temp_minus_avg"),
    )


def top_station_by_average(clean: DataFrame) -> DataFrame:
    """Per year, the station(s) with the highest mean temperature.

    The ranking window runs over the per-(year, station) aggregate, one row per station.
    """
    per_station = clean.groupBy("year", "stn").agg(
        F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("readings")
    )
    best = F.rank().over(Window.partitionBy("year").orderBy(F.col("avg_temp").desc()))
    return per_station.withColumn("r", best).where(F.col("r") == 1).select("year", "stn", "avg_temp", "readings")


def gap_to_previous(clean: DataFrame) -> DataFrame:
    """Within each year in (temp, stn, wban, mo, da) order: the previous two temperatures and
    the gap to the previous one, rounded to two decimals.

    Readings that tie on temperature follow each other, so a reading's predecessors are either
    its own temperature or the next lower distinct temperatures. Only each tie group's first
    two readings need to be told apart: a row number limited to 2, which Spark also applies to
    each map partition before the shuffle, finds them without moving the other readings. The
    neighbouring distinct temperatures come from a window over one row per (year, temperature),
    and the readings are joined once to that per-value table.
    """
    order_keys = ["stn", "wban", "mo", "da"]
    rest = [c for c in clean.columns if c not in ("year", "temp", *order_keys)]
    rows = clean.withColumn("_pos", F.struct(*order_keys, *rest))
    counts = rows.groupBy("year", "temp").agg(F.count(F.lit(1)).alias("n"))
    in_tie = Window.partitionBy("year", "temp").orderBy("_pos")
    k = F.col("k")
    leaders = (
        rows.select("year", "temp", "_pos")
        .withColumn("k", F.row_number().over(in_tie))
        .where(k <= 2)
        .groupBy("year", "temp")
        .agg(
            F.min(F.when(k == 1, F.col("_pos"))).alias("_first"),
            F.min(F.when(k == 2, F.col("_pos"))).alias("_second"),
        )
    )
    by_value = Window.partitionBy("year").orderBy("temp")
    ties = counts.join(leaders, ["year", "temp"]).select(
        "year", "temp", "_first", "_second",
        F.lag("temp", 1).over(by_value).alias("t1"),
        F.lag("temp", 2).over(by_value).alias("t2"),
        F.lag("n", 1).over(by_value).alias("n1"),
    )
    joined = rows.join(ties, ["year", "temp"])
    is_first = F.col("_pos").eqNullSafe(F.col("_first"))
    is_second = F.col("_pos").eqNullSafe(F.col("_second"))
    prev1 = F.when(is_first, F.col("t1")).otherwise(F.col("temp"))
    prev2 = (
        F.when(is_first, F.when(F.col("n1") >= 2, F.col("t1")).otherwise(F.col("t2")))
        .when(is_second, F.col("t1"))
        .otherwise(F.col("temp"))
    )
    return joined.select(
        "year", "mo", "da", "stn", "wban", "temp",
        prev1.alias("previous_temp"),
        prev2.alias("previous_temp_2"),
        F.round(F.col("temp") - prev1, 2).alias("gap"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null, keeping the left copy of each key."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    return left.join(r, cond).drop(*[f"_r_{c}" for c in keys])


def rank_measures(clean: DataFrame, order_col: str = "count_temp") -> DataFrame:
    """rank, dense_rank, percent_rank, cume_dist, row_number and ntile(2) of ``order_col``
    within (year, mo), nulls first; row_number and ntile use the total order
    (order_col, stn, wban, da).

    Built from counts: per distinct value (how many readings tie), per station within a value,
    and per reading within a station -- each window partition is bounded by the number of
    distinct values, of stations, or of days in a month.
    """
    part = ["year", "mo"]
    per_value = clean.groupBy(*part, order_col).agg(F.count(F.lit(1)).alias("c"))
    w_value = Window.partitionBy(*part).orderBy(F.col(order_col).asc_nulls_first())
    all_rows = Window.partitionBy(*part)
    before = F.coalesce(
        F.sum("c").over(w_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    per_value = per_value.select(
        *part, order_col, "c",
        before.alias("before"),
        F.row_number().over(w_value).alias("dense_rnk"),
        F.sum("c").over(all_rows).alias("total"),
    )
    per_station = clean.groupBy(*part, order_col, "stn").agg(F.count(F.lit(1)).alias("cs"))
    w_station = Window.partitionBy(*part, order_col).orderBy("stn")
    per_station = per_station.select(
        *part, order_col, "stn",
        F.coalesce(F.sum("cs").over(w_station.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("station_offset"),
    )
    w_day = Window.partitionBy(*part, order_col, "stn").orderBy("wban", "da")
    rows = clean.select(*part, "da", "stn", "wban", order_col).withColumn(
        "in_station", F.row_number().over(w_day)
    )
    rows = _null_safe_join(rows, per_station, [*part, order_col, "stn"])
    rows = _null_safe_join(rows, per_value, [*part, order_col])
    rnk = F.col("before") + 1
    total = F.col("total")
    row_num = F.col("before") + F.col("station_offset") + F.col("in_station")
    return rows.select(
        "year", "mo", "da", "stn", "wban", order_col,
        rnk.cast("int").alias("rnk"),
        F.col("dense_rnk").cast("int").alias("dense_rnk"),
        F.when(total > 1, (rnk - 1) / (total - 1)).otherwise(F.lit(0.0)).cast("double").alias("pct_rank"),
        ((F.col("before") + F.col("c")) / total).cast("double").alias("cume_dist"),
        row_num.cast("int").alias("row_num"),
        F.when(row_num <= F.ceil(total / 2), 1).otherwise(2).cast("int").alias("half"),
    )


def station_sequence(clean: DataFrame) -> DataFrame:
    """Each station's readings with the previous and next temperature in date order and the
    days since the previous reading. Partitions hold one station's days."""
    w = Window.partitionBy("stn", "wban").orderBy("year", "mo", "da", "temp")
    day = reading_date()
    return clean.select(
        "stn", "wban", "year", "mo", "da", "temp",
        F.lag("temp").over(w).alias("prev_temp"),
        F.lead("temp").over(w).alias("next_temp"),
        F.datediff(day, F.lag(day).over(w)).alias("days_since_prev"),
    )


def with_conversions(clean: DataFrame) -> DataFrame:
    """Fahrenheit readings with Celsius, Kelvin and Rankine."""
    return clean.select(
        "stn", "wban", "year", "mo", "da", "temp",
        convert_temperature("temp", "F", "C").alias("temp_c"),
        convert_temperature("temp", "F", "K").alias("temp_k"),
        convert_temperature("temp", "F", "R").alias("temp_r"),
    )


def median_per_station_year(clean: DataFrame) -> DataFrame:
    """Exact median temperature per (stn, year); the mean of the middle two for even counts."""
    return clean.groupBy("stn", "year").agg(
        F.count(F.lit(1)).alias("readings"), F.median("temp").cast("double").alias("median_temp")
    )


def centered_per_station(clean: DataFrame) -> DataFrame:
    """Each reading minus its station's mean, and divided by the station's population stddev."""
    stats = clean.groupBy("stn", "wban").agg(
        F.avg("temp").alias("mean"), F.stddev_pop("temp").alias("sd")
    )
    centered = F.col("temp") - F.col("mean")
    return clean.join(stats, ["stn", "wban"]).select(
        "stn", "wban", "year", "mo", "da", "temp",
        centered.alias("centered"),
        F.when(F.col("sd") != 0, centered / F.col("sd")).alias("zscore"),
    )


def monthly_stats(clean: DataFrame, freezing: float = 32.0) -> DataFrame:
    """Per (stn, year, mo): readings, minimum, maximum, mean and days below freezing."""
    return clean.groupBy("stn", "year", "mo").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"),
        F.count_if(F.col("temp") < freezing).alias("days_below_freezing"),
    )


def gap_report(readings: DataFrame) -> DataFrame:
    """Per (stn, year) over the rows as stored: rows, repeats, and why rows are unusable.

    One aggregate per distinct row (copies counted, map-side) feeds one aggregate per
    (stn, year).
    """
    cols = readings.columns
    distinct = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("long")

    clean = (
        F.col("mo").isNotNull() & F.col("da").isNotNull() & F.col("temp").isNotNull()
        & (F.col("temp") != TEMP_SENTINEL)
    )
    return distinct.groupBy("stn", "year").agg(
        F.sum(copies).cast("long").alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        rows_where(F.col("mo").isNull() | F.col("da").isNull()).alias("missing_date_part"),
        rows_where(F.col("temp").isNull()).alias("temp_null"),
        rows_where(F.col("temp") == TEMP_SENTINEL).alias("temp_sentinel"),
        rows_where(F.col("prcp") == PRCP_SENTINEL).alias("prcp_sentinel"),
        F.count_if(F.coalesce(clean, F.lit(False))).alias("clean"),
    )


def deciles_per_station(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate temperature deciles 1..9 per station with its exact reading count."""
    levels = [i / 10 for i in range(1, 10)]
    per = clean.groupBy("stn").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp", levels, accuracy).alias("q"),
    )
    return per.select("stn", "readings", F.posexplode("q").alias("i", "value")).select(
        "stn", (F.col("i") + 1).cast("int").alias("decile"), "readings", "value"
    )


def freezing_streaks(clean: DataFrame, every: DataFrame, freezing: float = 32.0) -> DataFrame:
    """Per (stn, wban, year): days below freezing and the longest run of consecutive calendar
    days below freezing, with the first day of that run (the earliest if several tie).

    Gaps and islands: among a station-year's freezing days in date order, the day number minus
    the row number is constant within a run of consecutive days. The window is partitioned by
    station and year, so it holds at most 366 rows. Each row of ``every`` (see ``station_years``)
    is in the result; one without a freezing day has zero days and no start.
    """
    cold = clean.where(F.col("temp") < freezing).select("stn", "wban", "year", reading_date().alias("day"))
    cold = cold.where(F.col("day").isNotNull()).distinct()
    w = Window.partitionBy("stn", "wban", "year").orderBy("day")
    islands = cold.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("stn", "wban", "year", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start")
    )
    longest = runs.groupBy("stn", "wban", "year").agg(
        F.sum("length").alias("freezing_days"),
        F.max(F.struct(F.col("length"), F.date_diff(F.lit("9999-12-31").cast("date"), F.col("start")).alias("_earlier"), F.col("start"))).alias("best"),
    )
    return every.join(longest, ["stn", "wban", "year"], "left").select(
        "stn", "wban", "year",
        F.coalesce("freezing_days", F.lit(0)).cast("long").alias("freezing_days"),
        F.coalesce("best.length", F.lit(0)).cast("long").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
    )


def missing_days(clean: DataFrame, every: DataFrame) -> DataFrame:
    """Per (stn, wban, year): calendar days of the year, days with a usable reading, and the
    days without one, to judge coverage before analysis. Each row of ``every`` (see
    ``station_years``) is in the result, also without a single usable reading."""
    day = reading_date()
    per_year = clean.select("stn", "wban", "year", day.alias("day")).where(F.col("day").isNotNull())
    first = F.to_date(F.concat(F.col("year"), F.lit("-01-01")))
    days_in_year = F.datediff(F.add_months(first, 12), first)
    found = per_year.groupBy("stn", "wban", "year").agg(F.countDistinct("day").alias("found"))
    with_reading = F.coalesce("found", F.lit(0))
    return every.join(found, ["stn", "wban", "year"], "left").select(
        "stn", "wban", "year",
        days_in_year.cast("int").alias("days_in_year"),
        with_reading.cast("int").alias("days_with_reading"),
        (days_in_year - with_reading).cast("int").alias("missing_days"),
    )


_CURVE = "stn string, wban string, year string, readings long, curve_mean double, curve_max double, curve_min double, peak_day double"


def fit_year_curve(readings: pd.DataFrame) -> pd.DataFrame:
    """The yearly wave that lies nearest to one station's readings of one year, as one row."""
    day, days, temp = (readings[c].to_numpy(dtype="float64") for c in ("day", "days", "temp"))
    row = readings[["stn", "wban", "year"]].iloc[:1].assign(readings=len(readings))
    if len(np.unique(day)) < 3:
        return row.assign(curve_mean=None, curve_max=None, curve_min=None, peak_day=None)
    angle = 2 * np.pi * (day - 1) / days
    wave = np.stack([np.ones_like(angle), np.cos(angle), np.sin(angle)], axis=1)
    mean, a, b = np.linalg.lstsq(wave, temp, rcond=None)[0]
    height, peak = np.hypot(a, b), np.arctan2(b, a) / (2 * np.pi) % 1 % 1  # once more for what rounds up to 1
    return row.assign(
        curve_mean=mean, curve_max=mean + height, curve_min=mean - height, peak_day=1 + peak * days[0]
    )


def year_curves(clean: DataFrame) -> DataFrame:
    """Each station's year as one smooth curve: its mean, highest and lowest value and warmest day.

    The curve is a constant and one wave a year, fitted by least squares; it is null with readings on
    fewer than three dates. A group has at most the readings of one station's year.
    """
    date = reading_date()
    dated = clean.where(date.isNotNull()).select(
        "stn", "wban", "year", "temp", F.dayofyear(date).alias("day"),
        F.dayofyear(F.make_date(F.year(date), F.lit(12), F.lit(31))).alias("days"),
    )
    return dated.groupBy("stn", "wban", "year").applyInPandas(fit_year_curve, _CURVE)


def daily_series(clean: DataFrame) -> DataFrame:
    """A temperature for every date of a station from its first to its last reading.

    Between readings it lies on the straight line from one to the next, and ``gap_days`` tells how many
    dates lie between them. The window holds one row for each date with a reading of a station.
    """
    date = reading_date()
    days = (
        clean.where(date.isNotNull()).groupBy("stn", "wban", date.alias("date")).agg(F.avg("temp").alias("temp"))
    )
    w = Window.partitionBy("stn", "wban").orderBy("date")
    ahead = days.select(
        "*", F.lead("temp").over(w).alias("next_temp"), F.date_diff(F.lead("date").over(w), "date").alias("span")
    )
    steps = F.sequence(F.lit(0), F.coalesce("span", F.lit(1)) - 1)
    return ahead.select("*", F.explode(steps).alias("step")).select(
        "stn", "wban",
        F.date_add("date", F.col("step")).alias("date"),
        F.when(F.col("step") == 0, F.col("temp"))
        .otherwise(F.col("temp") + (F.col("next_temp") - F.col("temp")) * F.col("step") / F.col("span"))
        .alias("temp"),
        F.when(F.col("step") == 0, 0).otherwise(F.col("span") - 1).alias("gap_days"),
    )
