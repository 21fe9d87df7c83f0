"""Queries over daily weather readings (``weather_daily``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import weather as W
from tallyspark.sources.shards import stack_by_name
from tallyspark.sources.tables import load_table, write_partitioned


def _clean(spark: SparkSession, tables_dir: str, by: Sequence[str] = ()) -> DataFrame:
    return W.clean_readings(load_table(spark, tables_dir, "weather_daily"), by=by)


def ingest_yearly_folders(spark: SparkSession, folders: Sequence[str], output_path: str) -> DataFrame:
    """Stack yearly Parquet folders by column name, clean them, store them partitioned by year.

    Years whose files lack a column (``date`` before 2020) get nulls there before the column is
    dropped. Returns the stored readings.
    """
    stacked = stack_by_name([spark.read.parquet(f) for f in folders])
    clean = W.clean_readings(stacked).select(*W.READING_COLUMNS)
    write_partitioned(clean, output_path, "year")
    stored = spark.read.schema(clean.schema).parquet(output_path)
    return stored.selectExpr(*[f"CAST(year AS STRING) AS year" if c == "year" else c for c in W.READING_COLUMNS])


def yearly_coldest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading that ties for its year's lowest temperature."""
    return W.coldest_per_year(W.usable_readings(load_table(spark, tables_dir, "weather_daily")))


def yearly_warmest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading that ties for its year's highest temperature."""
    return W.warmest_per_year(W.usable_readings(load_table(spark, tables_dir, "weather_daily")))


def station_highest_yearly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the station with the highest mean temperature."""
    return W.top_station_by_average(_clean(spark, tables_dir))


def readings_with_year_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean reading with its year's mean, minimum and maximum."""
    return W.with_year_statistics(_clean(spark, tables_dir))


def reading_gap_to_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap to the next lower reading in temperature order, within each year."""
    return W.gap_to_previous(_clean(spark, tables_dir))


def station_year_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One smooth curve for each station and year: mean, highest, lowest and warmest day."""
    return W.year_curves(_clean(spark, tables_dir, by=("stn", "wban", "year")))


def station_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A temperature for every date of every station, gaps filled on a straight line."""
    return W.daily_series(_clean(spark, tables_dir, by=("stn", "wban")))


def readings_rank_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-type measures of each reading's sample count within its month."""
    return W.rank_measures(_clean(spark, tables_dir, by=("year", "mo", "stn")))


def station_temperature_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's readings with the previous and next temperature."""
    return W.station_sequence(_clean(spark, tables_dir, by=("stn", "wban")))


def temperature_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings in Celsius, Kelvin and Rankine."""
    return W.with_conversions(_clean(spark, tables_dir))


def station_median_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median temperature per station and year."""
    return W.median_per_station_year(_clean(spark, tables_dir))


def station_centered_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings relative to their station's mean and spread."""
    return W.centered_per_station(_clean(spark, tables_dir))


def station_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly minimum, maximum and mean temperature per station."""
    return W.monthly_stats(_clean(spark, tables_dir))


def weather_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year, how many rows are unusable and why."""
    return W.gap_report(load_table(spark, tables_dir, "weather_daily"))


def station_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature deciles per station."""
    return W.deciles_per_station(_clean(spark, tables_dir))


def station_freezing_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: freezing days and the longest run of consecutive freezing days."""
    return W.freezing_streaks(_clean(spark, tables_dir), W.station_years(load_table(spark, tables_dir, "weather_daily")))


def station_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: calendar days without a usable reading."""
    return W.missing_days(_clean(spark, tables_dir), W.station_years(load_table(spark, tables_dir, "weather_daily")))


# --- SQL statements of the same results, for DuckDB over the tables as views -------------

CLEAN_READINGS_CTE = """
WITH c AS (
    SELECT DISTINCT stn, wban, year, mo, da, temp, count_temp, dewp, count_dewp, max, min, prcp
    FROM weather_daily
    WHERE year IS NOT NULL AND mo IS NOT NULL AND da IS NOT NULL AND temp IS NOT NULL AND temp <> 9999.9
)
"""

CLEAN_READINGS_SQL = CLEAN_READINGS_CTE + "SELECT * FROM c"

YEARLY_COLDEST_READINGS_SQL = CLEAN_READINGS_CTE + """
SELECT year, mo, da, stn, wban, temp FROM c
WHERE temp = (SELECT MIN(temp) FROM c c2 WHERE c2.year = c.year)
"""

YEARLY_WARMEST_READINGS_SQL = CLEAN_READINGS_CTE + """
SELECT year, mo, da, stn, wban, temp FROM c
WHERE temp = (SELECT MAX(temp) FROM c c2 WHERE c2.year = c.year)
"""

STATION_HIGHEST_YEARLY_AVERAGE_SQL = CLEAN_READINGS_CTE + """
, a AS (SELECT year, stn, AVG(temp) AS avg_temp, CAST(COUNT(*) AS BIGINT) AS readings FROM c GROUP BY 1, 2)
SELECT year, stn, avg_temp, readings FROM a
WHERE avg_temp = (SELECT MAX(avg_temp) FROM a a2 WHERE a2.year = a.year)
"""

READINGS_WITH_YEAR_AVERAGE_SQL = CLEAN_READINGS_CTE + """
SELECT year, mo, da, stn, wban, temp,
    AVG(temp) OVER (PARTITION BY year) AS avg_temp, MIN(temp) OVER (PARTITION BY year) AS min_temp,
    MAX(temp) OVER (PARTITION BY year) AS max_temp, temp - AVG(temp) OVER (PARTITION BY year) AS temp_minus_avg
FROM c
"""

READING_GAP_TO_PREVIOUS_SQL = CLEAN_READINGS_CTE + """
SELECT year, mo, da, stn, wban, temp, LAG(temp, 1) OVER w AS previous_temp, LAG(temp, 2) OVER w AS previous_temp_2,
    round(temp - LAG(temp, 1) OVER w, 2) AS gap
FROM c WINDOW w AS (PARTITION BY year ORDER BY temp, stn, wban, mo, da)
"""

READINGS_RANK_MEASURES_SQL = CLEAN_READINGS_CTE + """
SELECT year, mo, da, stn, wban, count_temp,
    CAST(RANK() OVER w AS INTEGER) AS rnk, CAST(DENSE_RANK() OVER w AS INTEGER) AS dense_rnk,
    PERCENT_RANK() OVER w AS pct_rank, CUME_DIST() OVER w AS cume_dist,
    CAST(ROW_NUMBER() OVER t AS INTEGER) AS row_num, CAST(NTILE(2) OVER t AS INTEGER) AS half
FROM c
WINDOW w AS (PARTITION BY year, mo ORDER BY count_temp NULLS FIRST),
       t AS (PARTITION BY year, mo ORDER BY count_temp NULLS FIRST, stn, wban, da)
"""

STATION_TEMPERATURE_SEQUENCE_SQL = CLEAN_READINGS_CTE + """
SELECT stn, wban, year, mo, da, temp, LAG(temp) OVER w AS prev_temp, LEAD(temp) OVER w AS next_temp,
    CAST(CAST(year || '-' || mo || '-' || da AS DATE) - LAG(CAST(year || '-' || mo || '-' || da AS DATE)) OVER w AS INTEGER)
        AS days_since_prev
FROM c WINDOW w AS (PARTITION BY stn, wban ORDER BY year, mo, da, temp)
"""

TEMPERATURE_CONVERSION_SQL = CLEAN_READINGS_CTE + """
SELECT stn, wban, year, mo, da, temp, (temp - 32.0) * 5.0 / 9.0 AS temp_c,
    (temp - 32.0) * 5.0 / 9.0 + 273.15 AS temp_k, temp + 459.67 AS temp_r
FROM c
"""

STATION_MEDIAN_TEMPERATURE_SQL = CLEAN_READINGS_CTE + """
SELECT stn, year, CAST(COUNT(*) AS BIGINT) AS readings, quantile_cont(temp, 0.5) AS median_temp FROM c GROUP BY 1, 2
"""

STATION_CENTERED_TEMPERATURES_SQL = CLEAN_READINGS_CTE + """
SELECT stn, wban, year, mo, da, temp, temp - AVG(temp) OVER s AS centered,
    (temp - AVG(temp) OVER s) / NULLIF(STDDEV_POP(temp) OVER s, 0) AS zscore
FROM c WINDOW s AS (PARTITION BY stn, wban)
"""

STATION_MONTHLY_STATS_SQL = CLEAN_READINGS_CTE + """
SELECT stn, year, mo, CAST(COUNT(*) AS BIGINT) AS readings, MIN(temp) AS min_temp, MAX(temp) AS max_temp,
    AVG(temp) AS avg_temp, CAST(COUNT(*) FILTER (WHERE temp < 32.0) AS BIGINT) AS days_below_freezing
FROM c GROUP BY 1, 2, 3
"""

WEATHER_GAP_REPORT_SQL = """
WITH d AS (SELECT *, COUNT(*) AS copies FROM weather_daily GROUP BY ALL)
SELECT stn, year, CAST(SUM(copies) AS BIGINT) AS rows, CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows,
    CAST(COALESCE(SUM(copies) FILTER (WHERE mo IS NULL OR da IS NULL), 0) AS BIGINT) AS missing_date_part,
    CAST(COALESCE(SUM(copies) FILTER (WHERE temp IS NULL), 0) AS BIGINT) AS temp_null,
    CAST(COALESCE(SUM(copies) FILTER (WHERE temp = 9999.9), 0) AS BIGINT) AS temp_sentinel,
    CAST(COALESCE(SUM(copies) FILTER (WHERE prcp = 99.99), 0) AS BIGINT) AS prcp_sentinel,
    CAST(COUNT(*) FILTER (WHERE mo IS NOT NULL AND da IS NOT NULL AND temp IS NOT NULL AND temp <> 9999.9) AS BIGINT) AS clean
FROM d GROUP BY stn, year
"""

STATION_FREEZING_STREAKS_SQL = CLEAN_READINGS_CTE + """
, cold AS (
    SELECT DISTINCT stn, wban, year, TRY_CAST(year || '-' || mo || '-' || da AS DATE) AS day FROM c WHERE temp < 32.0
), islands AS (
    SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY stn, wban, year ORDER BY day) AS INTEGER) AS island
    FROM cold WHERE day IS NOT NULL
), runs AS (
    SELECT stn, wban, year, island, COUNT(*) AS length, MIN(day) AS start FROM islands GROUP BY ALL
), ranked AS (
    SELECT *, SUM(length) OVER (PARTITION BY stn, wban, year) AS freezing_days,
        ROW_NUMBER() OVER (PARTITION BY stn, wban, year ORDER BY length DESC, start ASC) AS r
    FROM runs
)
SELECT stn, wban, year, CAST(COALESCE(freezing_days, 0) AS BIGINT) AS freezing_days,
    CAST(COALESCE(length, 0) AS BIGINT) AS longest_streak, start AS streak_start
FROM (SELECT DISTINCT stn, wban, year FROM weather_daily) e
LEFT JOIN (FROM ranked WHERE r = 1) USING (stn, wban, year)
"""

STATION_MISSING_DAYS_SQL = CLEAN_READINGS_CTE + """
, d AS (SELECT DISTINCT stn, wban, year, TRY_CAST(year || '-' || mo || '-' || da AS DATE) AS day FROM c)
SELECT stn, wban, year,
    CAST(CAST(year || '-12-31' AS DATE) - CAST(year || '-01-01' AS DATE) + 1 AS INTEGER) AS days_in_year,
    CAST(COUNT(day) AS INTEGER) AS days_with_reading,
    CAST(CAST(year || '-12-31' AS DATE) - CAST(year || '-01-01' AS DATE) + 1 - COUNT(day) AS INTEGER) AS missing_days
FROM (SELECT DISTINCT stn, wban, year FROM weather_daily) e LEFT JOIN d USING (stn, wban, year) GROUP BY stn, wban, year
"""

STATION_DAILY_SERIES_SQL = CLEAN_READINGS_CTE + """
, d AS (
    SELECT stn, wban, TRY_CAST(year || '-' || mo || '-' || da AS DATE) AS date, AVG(temp) AS temp FROM c
    WHERE TRY_CAST(year || '-' || mo || '-' || da AS DATE) IS NOT NULL GROUP BY 1, 2, 3
), n AS (
    SELECT *, LEAD(temp) OVER w AS next_temp, COALESCE(LEAD(date) OVER w - date, 1) AS span
    FROM d WINDOW w AS (PARTITION BY stn, wban ORDER BY date)
), s AS (SELECT *, unnest(range(span)) AS step FROM n)
SELECT stn, wban, CAST(date + CAST(step AS INTEGER) AS DATE) AS date,
    CASE WHEN step = 0 THEN temp ELSE temp + (next_temp - temp) * step / span END AS temp,
    CAST(CASE WHEN step = 0 THEN 0 ELSE span - 1 END AS INTEGER) AS gap_days
FROM s
"""
