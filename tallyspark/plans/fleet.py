"""Queries over daily drive statistics (``drive_days``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import fleet as FL
from tallyspark.sources.shards import read_csv_shards, stack_by_name, stack_shared_columns
from tallyspark.sources.tables import load_table, write_partitioned

# Columns every quarterly delivery must carry.
REQUIRED_DRIVE_COLUMNS: tuple[str, ...] = ("model", "capacity_bytes", "date", "failure")

# Types of the drive-day columns; counters not listed are longs.
DRIVE_DAY_TYPES = {"date": "date", "serial_number": "string", "model": "string", "failure": "int"}


def _drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "drive_days")


def ingest_quarter_folders(
    spark: SparkSession, folders: Sequence[str], output_path: str,
    required: Sequence[str] = REQUIRED_DRIVE_COLUMNS, quarantine_path: str | None = None,
) -> DataFrame:
    """Stack quarterly CSV folders on their shared columns, type them, store them as Parquet.

    Rows with more fields than their file's header go to ``quarantine_path`` (beside the output unless
    given) with all their fields, as nobody knows which of their values belong where. Output replaces ``output_path``, partitioned by
    date. Returns the stored rows.
    """
    shards = read_csv_shards(spark, folders)
    rejected = stack_by_name([rows.where("surplus is not null") for _, rows in shards])
    stacked = stack_shared_columns([(name, rows.where("surplus is null").drop("surplus")) for name, rows in shards], required)
    rejected.write.mode("overwrite").parquet(quarantine_path or f"{output_path.rstrip('/')}_quarantine")
    typed = stacked.select(
        *[F.col(c).cast(DRIVE_DAY_TYPES.get(c, "bigint")).alias(c) for c in stacked.columns]
    )
    write_partitioned(typed, output_path, "date")
    stored = spark.read.schema(typed.schema).parquet(output_path)
    return stored.select(
        *[F.col(c).cast(DRIVE_DAY_TYPES.get(c, "bigint")).alias(c) for c in stacked.columns]
    )


def drive_reliability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate per model and capacity, zero-failure groups kept at 0."""
    return FL.reliability_summary(_drives(spark, tables_dir))


def most_reliable_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most reliable models of about 2 TB (2048 GiB +- 25%)."""
    return FL.most_reliable_in_band(FL.reliability_summary(_drives(spark, tables_dir)))


def reliable_drives_for_capacities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most reliable models for 500, 1024, 2048 and 4096 GiB."""
    return FL.most_reliable_per_target(FL.reliability_summary(_drives(spark, tables_dir)))


def model_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate per model with at least one failure, worst first."""
    return FL.failure_rate(_drives(spark, tables_dir)).select(
        "model", "drive_days", "failures", "failure_rate"
    )


def model_capacity_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate per model and capacity with at least one failure, worst first."""
    return FL.failure_rate(_drives(spark, tables_dir), by_capacity=True)


def drive_capacity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models reported with more than one capacity."""
    return FL.capacity_range(_drives(spark, tables_dir))


def mean_age_at_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models by mean age of their drives at failure, survivors counted to 2023-01-01."""
    return FL.mean_age_at_failure(_drives(spark, tables_dir))


def fleet_capacity_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet capacity on the first day of the records."""
    return FL.fleet_capacity_first_day(_drives(spark, tables_dir))


def drive_days_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-day rows with exact repeats removed."""
    return FL.distinct_rows(_drives(spark, tables_dir))


def drive_smart_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the reallocated sector count of every drive."""
    return FL.smart_deltas(_drives(spark, tables_dir))


def drive_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive: model, observation window, days seen and first failure."""
    return FL.drive_lifecycle(_drives(spark, tables_dir))


def daily_fleet_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: drives reporting, failures, capacity and models."""
    return FL.daily_fleet_status(_drives(spark, tables_dir))


def drive_days_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every numeric drive-day column."""
    return FL.profile(_drives(spark, tables_dir), FL.NUMERIC_COLUMNS)


def drive_days_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric drive-day column."""
    return FL.quartiles(_drives(spark, tables_dir), FL.NUMERIC_COLUMNS)


def drive_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of drive temperature per model."""
    return FL.temperature_percentiles(_drives(spark, tables_dir))


def approx_drives_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct drives per model (counted exactly)."""
    return FL.drives_per_model(_drives(spark, tables_dir))


def drive_days_by_quarter_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days and failures per year, quarter and model."""
    return FL.drive_days_by_quarter(_drives(spark, tables_dir))


def drive_survival_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each model's drives still running at each age at which one failed."""
    return FL.survival_by_model(_drives(spark, tables_dir))


def failure_warning_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per error counter: failures it warned of, false alarms and days of notice."""
    return FL.warning_signs(_drives(spark, tables_dir))


def drive_temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees per day by which each drive grows hotter, whatever single false readings say."""
    return FL.temperature_trends(_drives(spark, tables_dir))


def drive_failure_risk(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2022, 11, 30)) -> DataFrame:
    """Risk of each drive running at the cutoff to fail within the next 31 days."""
    return FL.failure_risk(_drives(spark, tables_dir), cutoff)


def reallocation_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drive-days whose reallocated sector count rose by 10 or more since the previous report."""
    return FL.reallocation_jumps(_drives(spark, tables_dir))


def drive_failures_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per 1,000 drive-days by model and year of power-on hours."""
    return FL.failures_by_age_band(_drives(spark, tables_dir))


def store_model_summary(
    spark: SparkSession, drive_days: DataFrame, table_name: str, location: str,
    view_name: str = "drive_days",
) -> DataFrame:
    """Register the fleet rows as a view, store the per-model summary as a named Parquet table.

    The summary is a SQL statement over the view (a CTE de-duplicates the drive-days first);
    the table is created or replaced at ``location``. Returns the rows read back from the
    stored table.
    """
    drive_days.createOrReplaceTempView(view_name)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMP VIEW `{view_name}_summary` AS
        WITH days AS (SELECT DISTINCT date, serial_number, model, failure FROM `{view_name}`)
        SELECT model, COUNT(*) AS drive_days, COUNT_IF(failure = 1) AS failures,
               CAST(COUNT_IF(failure = 1) AS DOUBLE) / COUNT(*) AS failure_rate
        FROM days GROUP BY model
        """
    )
    summary = spark.table(f"{view_name}_summary")
    summary.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table_name)
    return spark.table(table_name)


# --- SQL statements of the same results, for DuckDB over the tables as views -------------

DEDUP_DAYS_CTE = "WITH d AS (SELECT DISTINCT * FROM drive_days)\n"

RELIABILITY_SUMMARY_SQL = DEDUP_DAYS_CTE + """
, g AS (
    SELECT model, CASE WHEN capacity_bytes > 0 THEN capacity_bytes / 1073741824.0 END AS capacity_GB, failure FROM d
)
SELECT model, CAST(capacity_GB AS DOUBLE) AS capacity_GB, CAST(COUNT(*) AS BIGINT) AS drive_days,
    CAST(COUNT(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures,
    CAST(COUNT(*) FILTER (WHERE failure = 1) AS DOUBLE) / COUNT(*) AS failure_rate
FROM g GROUP BY model, capacity_GB
"""

MOST_RELIABLE_DRIVES_SQL = f"""
SELECT model, capacity_GB, failure_rate FROM ({RELIABILITY_SUMMARY_SQL})
WHERE capacity_GB BETWEEN 2048 / 1.25 AND 2048 * 1.25
ORDER BY failure_rate ASC, capacity_GB DESC, model ASC LIMIT 3
"""

RELIABLE_DRIVES_FOR_CAPACITIES_SQL = f"""
WITH s AS ({RELIABILITY_SUMMARY_SQL}),
r AS (
    SELECT t.target_GB, s.model, s.capacity_GB, s.failure_rate,
        ROW_NUMBER() OVER (PARTITION BY t.target_GB ORDER BY s.failure_rate ASC, s.capacity_GB DESC, s.model ASC) AS rank
    FROM s JOIN (VALUES (500), (1024), (2048), (4096)) t(target_GB)
      ON s.capacity_GB BETWEEN t.target_GB / 1.25 AND t.target_GB * 1.25
)
SELECT CAST(target_GB AS INTEGER) AS target_GB, CAST(rank AS INTEGER) AS rank, model, capacity_GB, failure_rate
FROM r WHERE rank <= 3
"""

MODEL_FAILURE_RATE_SQL = DEDUP_DAYS_CTE + """
SELECT model, CAST(COUNT(*) AS BIGINT) AS drive_days, CAST(COUNT(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures,
    CAST(COUNT(*) FILTER (WHERE failure = 1) AS DOUBLE) / COUNT(*) AS failure_rate
FROM d GROUP BY model HAVING COUNT(*) FILTER (WHERE failure = 1) >= 1
"""

MODEL_CAPACITY_FAILURE_RATE_SQL = f"SELECT * FROM ({RELIABILITY_SUMMARY_SQL}) WHERE failures >= 1"

DRIVE_CAPACITY_RANGE_SQL = """
SELECT model, MIN(capacity_bytes / 1073741824.0)::DOUBLE AS min_GB, MAX(capacity_bytes / 1073741824.0)::DOUBLE AS max_GB
FROM drive_days WHERE capacity_bytes > 0 GROUP BY model
HAVING MIN(capacity_bytes) <> MAX(capacity_bytes)
"""

MEAN_AGE_AT_FAILURE_SQL = """
WITH f AS (SELECT serial_number, MIN(date) AS first_seen, MIN(date) FILTER (WHERE failure = 1) AS failure_date
           FROM drive_days GROUP BY serial_number),
m AS (SELECT d.serial_number, MIN(d.model) AS model FROM drive_days d JOIN f
        ON d.serial_number = f.serial_number AND d.date = f.first_seen GROUP BY d.serial_number)
SELECT m.model, CAST(COUNT(*) AS BIGINT) AS drives, CAST(COUNT(f.failure_date) AS BIGINT) AS failed_drives,
    AVG(COALESCE(f.failure_date, DATE '2023-01-01') - f.first_seen)::DOUBLE AS mean_age_days
FROM f JOIN m ON f.serial_number = m.serial_number GROUP BY m.model
"""

FLEET_CAPACITY_FIRST_DAY_SQL = """
WITH d AS (SELECT DISTINCT date, serial_number, capacity_bytes FROM drive_days
           WHERE date = (SELECT MIN(date) FROM drive_days))
SELECT date AS first_date, CAST(COUNT(DISTINCT serial_number) AS BIGINT) AS drives,
    COALESCE(SUM(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END), 0) / 1099511627776.0 AS total_capacity_TB
FROM d GROUP BY date
"""

DRIVE_DAYS_DEDUP_SQL = "SELECT DISTINCT * FROM drive_days"

DRIVE_SMART_DELTAS_SQL = DEDUP_DAYS_CTE + """
SELECT serial_number, date, smart_5_raw,
    LAG(smart_5_raw) OVER w AS prev_smart_5_raw, LEAD(smart_5_raw) OVER w AS next_smart_5_raw,
    smart_5_raw - LAG(smart_5_raw) OVER w AS delta
FROM d WINDOW w AS (PARTITION BY serial_number ORDER BY date)
"""

DRIVE_LIFECYCLE_SQL = """
SELECT serial_number, MIN(model) AS model, MIN(date) AS first_date, MAX(date) AS last_date,
    CAST(COUNT(DISTINCT date) AS BIGINT) AS days_seen, MIN(date) FILTER (WHERE failure = 1) AS failure_date,
    CAST(COUNT(DISTINCT date) FILTER (WHERE failure = 1) AS BIGINT) AS failures
FROM drive_days GROUP BY serial_number
"""

DAILY_FLEET_STATUS_SQL = DEDUP_DAYS_CTE + """
SELECT date, CAST(COUNT(DISTINCT serial_number) AS BIGINT) AS drives,
    CAST(COUNT(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures,
    COALESCE(SUM(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END), 0) / 1099511627776.0 AS capacity_TB,
    CAST(COUNT(DISTINCT model) AS BIGINT) AS models
FROM d GROUP BY date
"""

DRIVE_DAYS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c})::DOUBLE AS mean,
    STDDEV_SAMP({c})::DOUBLE AS stddev, MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max FROM drive_days"""
    for c in FL.NUMERIC_COLUMNS
)

DRIVE_DAYS_BY_QUARTER_UNION_SQL = DEDUP_DAYS_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, 'Q' || quarter(date) AS quarter, model,
    CAST(COUNT(*) AS BIGINT) AS drive_days, CAST(COUNT(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures
FROM d GROUP BY 1, 2, 3
"""

DRIVE_SUMMARY_TABLE_SQL = DEDUP_DAYS_CTE + """
SELECT model, CAST(COUNT(*) AS BIGINT) AS drive_days, CAST(COUNT(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures,
    CAST(COUNT(*) FILTER (WHERE failure = 1) AS DOUBLE) / COUNT(*) AS failure_rate
FROM d GROUP BY model
"""

DRIVE_QUARTER_INGEST_SQL = """
SELECT date, serial_number, model, capacity_bytes, failure, smart_1_normalized, smart_1_raw, smart_5_raw,
    smart_9_raw, smart_187_raw, smart_194_raw, smart_197_raw
FROM drive_days
"""

DRIVE_FAILURE_STREAM_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT date, serial_number, model, failure FROM drive_days)
SELECT date, model, CAST(COUNT(*) AS BIGINT) AS drive_days, CAST(COUNT(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures
FROM d GROUP BY date, model
"""

APPROX_DRIVES_PER_MODEL_SQL = """
SELECT model, CAST(COUNT(DISTINCT serial_number) AS BIGINT) AS drives_estimate FROM drive_days GROUP BY model
"""

DRIVE_FAILURES_BY_AGE_BAND_SQL = DEDUP_DAYS_CTE + """
SELECT model, CAST(floor(smart_9_raw / 8760) AS INTEGER) AS age_band, CAST(COUNT(*) AS BIGINT) AS drive_days,
    CAST(COUNT(*) FILTER (WHERE failure = 1) AS BIGINT) AS failures,
    1000.0 * COUNT(*) FILTER (WHERE failure = 1) / COUNT(*) AS failures_per_1000
FROM d GROUP BY 1, 2
"""

REALLOCATION_JUMPS_SQL = DEDUP_DAYS_CTE + """
SELECT serial_number, date, model, smart_5_raw, delta FROM (
    SELECT serial_number, date, model, smart_5_raw,
        smart_5_raw - LAG(smart_5_raw) OVER (PARTITION BY serial_number ORDER BY date) AS delta
    FROM d
) WHERE delta >= 10
"""

DRIVE_SURVIVAL_BY_MODEL_SQL = """
WITH f AS (
    SELECT serial_number, arg_min(model, date) AS model, MIN(date) AS first, MAX(date) AS last,
        MIN(date) FILTER (WHERE failure = 1) AS failed
    FROM drive_days GROUP BY 1
), a AS (SELECT model, CAST(COALESCE(failed, last) - first AS INTEGER) AS age_days, failed FROM f),
r AS (
    SELECT model, age_days, COUNT(failed) AS failures,
        (SELECT COUNT(*) FROM a b WHERE b.model = a.model AND b.age_days >= a.age_days) AS at_risk
    FROM a GROUP BY model, age_days HAVING COUNT(failed) > 0
)
SELECT model, age_days, at_risk, failures,
    (SELECT product(1 - b.failures / b.at_risk) FROM r b WHERE b.model = r.model AND b.age_days <= r.age_days) AS survival
FROM r
"""

FAILURE_WARNING_SIGNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS counter, COUNT(*) AS drives, COUNT(w) AS warned, COUNT(f) AS failed,
    COUNT(*) FILTER (WHERE w < f) AS failed_after_warning, COUNT(*) FILTER (WHERE w = f) AS failed_same_day,
    COUNT(*) FILTER (WHERE w < f) / NULLIF(COUNT(f), 0) AS caught_share,
    COUNT(*) FILTER (WHERE w < f) / NULLIF(COUNT(w), 0) AS hit_share, AVG(f - w) FILTER (WHERE w < f) AS mean_notice_days
FROM (SELECT MIN(date) FILTER (WHERE {c} > 0) AS w, MIN(date) FILTER (WHERE failure = 1) AS f
    FROM drive_days GROUP BY serial_number HAVING COUNT({c}) > 0)"""
    for c in FL.ERROR_COUNTERS
)

DRIVE_TEMPERATURE_TRENDS_SQL = """
WITH d AS (SELECT DISTINCT date, serial_number, model, smart_194_raw AS t FROM drive_days),
s AS (
    SELECT a.serial_number, median((b.t - a.t) / (b.date - a.date)) AS degrees_per_day
    FROM d a JOIN d b ON a.serial_number = b.serial_number AND a.date < b.date
    WHERE a.t IS NOT NULL AND b.t IS NOT NULL GROUP BY 1
)
SELECT serial_number, arg_max(model, date) AS model, COUNT(t) AS readings, any_value(degrees_per_day) AS degrees_per_day
FROM d LEFT JOIN s USING (serial_number) GROUP BY 1
"""
