"""Queries over TV show documents (``tv_shows``) and the document feed (``show_updates``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import shows as S
from tallyspark.operators.documents import schema_report, show_files
from tallyspark.sources.delimited import write_single_file
from tallyspark.sources.documents import read_document_files, save_schema, saved_schema
from tallyspark.sources.keyed_table import merge_by_key, read_keyed_table
from tallyspark.sources.show_documents import check_documents, read_documents_strict
from tallyspark.sources.tables import load_table, new_work_dir

TENURE_SCHEMA = (
    "id bigint, name string, first_airdate date, last_airdate date, span_months int, "
    "span_rest_days int, span_days int"
)


def _shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "tv_shows")


def tenure_report_job(spark: SparkSession, documents_path: str, output_path: str) -> DataFrame:
    """Read show documents strictly, write each show's tenure as one tab-separated file.

    Fails when any document does not fit the declared schema. Returns the rows read back.
    """
    # The check parses every field of every document; caching that parse lets the report
    # reuse it instead of parsing the JSON a second time.
    shows = read_documents_strict(spark, documents_path).persist(StorageLevel.DISK_ONLY)
    try:
        check_documents(shows)
        write_single_file(S.tenure(shows), output_path, sep="\t", order=["id"])
    finally:
        shows.unpersist()
    return spark.read.schema(TENURE_SCHEMA).options(
        sep="\t", header="true", multiLine="true",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(output_path)


def validated_ingest_job(
    spark: SparkSession, updates: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Fitting feed documents, flattened; misfits go to ``quarantine_path`` with a reason.

    In strict mode the first misfit fails the job instead.
    """
    parsed = S.parsed_feed(updates)
    if strict:
        parsed = S.fail_on_misfit(parsed)
    else:
        S.misfit_documents(parsed).write.mode("overwrite").parquet(quarantine_path)
    return S.fitting_documents(parsed)


def catalog_upsert_job(
    spark: SparkSession, shows: DataFrame | None, updates: DataFrame, catalog_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Merge the feed into the catalogue table at ``catalog_path``, newest version winning.

    ``shows`` (the current catalogue records) seeds the table when given. Only changed rows are
    written; running again on the same input changes nothing.
    """
    if shows is not None:
        merge_by_key(S.catalog_rows(shows), catalog_path, "id", S.newest_per_id)
    parsed = S.parsed_feed(updates).persist(StorageLevel.MEMORY_AND_DISK)  # read for misfits and for the merge
    try:
        S.misfit_documents(parsed).write.mode("overwrite").parquet(quarantine_path)
        merge_by_key(S.document_rows(S.fitting_documents(parsed)), catalog_path, "id", S.newest_per_id)
    finally:
        parsed.unpersist()
    return read_keyed_table(spark, catalog_path, S.newest_per_id).select(*S.CATALOG_COLUMNS)


def longest_tenure_show(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The show or shows whose episodes span the longest time."""
    return S.longest_tenure(S.tenure(_shows(spark, tables_dir)))


def show_episodes_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per episode with its show."""
    return S.episodes_flat(_shows(spark, tables_dir))


def episode_airdate_name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's air date paired with its name by position."""
    return S.airdate_name_pairs(_shows(spark, tables_dir))


def episode_name_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode records extended with their name length, inside the nested list."""
    return S.with_episode_name_lengths(_shows(spark, tables_dir))


def shows_flat_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show records with network, country and rating fields as top-level columns."""
    return S.flat_network(_shows(spark, tables_dir))


def show_json_validated_ingest(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Fitting documents of the feed (misfits quarantined when a folder is given)."""
    updates = load_table(spark, tables_dir, "show_updates")
    if quarantine_path is None:
        return S.fitting_documents(S.parsed_feed(updates))
    return validated_ingest_job(spark, updates, quarantine_path)


def show_json_permissive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the feed with the fields that fit."""
    return S.permissive_documents(load_table(spark, tables_dir, "show_updates"))


def show_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the feed would change in the catalogue: new shows, status, rating and genres."""
    return S.feed_changes(_shows(spark, tables_dir), S.parsed_feed(load_table(spark, tables_dir, "show_updates")))


def load_show_files(spark: SparkSession, folder: str) -> DataFrame:
    """The main fields of every show document of an archive with one to a file, broken files named."""
    return show_files(read_document_files(spark, folder))


def show_feed_schema_report(spark: SparkSession, tables_dir: str, schema_path: str | None = None) -> DataFrame:
    """Missing, added and retyped fields of the feed, compared with the catalogue's saved schema.

    Without a ``schema_path`` the schema of the catalogue is saved first, below the session's shared folder.
    """
    if schema_path is None:
        schema_path = new_work_dir(spark, "show-schema")
        save_schema(spark, _shows(spark, tables_dir).schema, schema_path)
    updates = load_table(spark, tables_dir, "show_updates")
    return schema_report(updates, "update_id", "body", saved_schema(spark, schema_path))


def network_show_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network: shows, languages and mean rating."""
    return S.network_summary(_shows(spark, tables_dir))


def episode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode with its position in its show's list."""
    return S.episode_positions(_shows(spark, tables_dir))


def show_schedule_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly schedule days per show: count, Monday's position, weekend days."""
    return S.schedule_days(_shows(spark, tables_dir))


def show_weight_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer weights of the feed documents plus one, other values unchanged."""
    return S.weight_increment(load_table(spark, tables_dir, "show_updates"))


def show_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows per language and type."""
    return S.language_counts(_shows(spark, tables_dir))


def shows_to_nested_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per network holding its shows."""
    return S.nest_by_network(_shows(spark, tables_dir))


def episode_air_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per show: dated episodes and the longest gap between consecutive air dates."""
    return S.episode_air_gaps(_shows(spark, tables_dir))


# --- SQL statements of the same results, for DuckDB over the tables as views -------------

SHOW_EPISODES_FLAT_SQL = """
SELECT id AS show_id, e.id AS episode_id, e.season AS season, e.number AS number, e.airdate AS airdate, e.name AS name
FROM (SELECT id, unnest(_embedded.episodes) AS e FROM tv_shows)
"""

EPISODE_POSITIONS_SQL = """
SELECT show_id, CAST(pos - 1 AS INTEGER) AS pos, e.id AS episode_id, e.season AS season, e.number AS number
FROM (SELECT id AS show_id, unnest(_embedded.episodes) AS e, generate_subscripts(_embedded.episodes, 1) AS pos FROM tv_shows)
"""

EPISODE_AIRDATE_NAME_PAIRS_SQL = """
SELECT show_id, CAST(pos - 1 AS INTEGER) AS position, e.airdate AS airdate, e.name AS name
FROM (SELECT id AS show_id, unnest(_embedded.episodes) AS e, generate_subscripts(_embedded.episodes, 1) AS pos FROM tv_shows)
"""

TENURE_SQL = """
WITH s AS (
    SELECT id, name, list_min(list_filter([e.airdate FOR e IN _embedded.episodes], lambda x: x IS NOT NULL)) AS f,
           list_max(list_filter([e.airdate FOR e IN _embedded.episodes], lambda x: x IS NOT NULL)) AS l
    FROM tv_shows
), m AS (
    SELECT *, (year(l) - year(f)) * 12 + month(l) - month(f) - CASE WHEN day(l) < day(f) THEN 1 ELSE 0 END AS months FROM s
)
SELECT id, name, f AS first_airdate, l AS last_airdate, CAST(months AS INTEGER) AS span_months,
    CAST(l - CAST(f + to_months(CAST(months AS INTEGER)) AS DATE) AS INTEGER) AS span_rest_days,
    CAST(l - f AS INTEGER) AS span_days
FROM m
"""

LONGEST_TENURE_SHOW_SQL = f"""
WITH t AS ({TENURE_SQL})
SELECT id, name, span_days FROM t WHERE span_days = (SELECT MAX(span_days) FROM t)
"""

SHOWS_FLAT_NETWORK_SQL = """
SELECT id, name, type, language, status, premiered, network.id AS network_id, network.name AS network_name,
    network.country.code AS country_code, network.country.name AS country_name,
    network.country.timezone AS country_timezone, webChannel AS web_channel, rating.average AS rating_average,
    CAST(len(_embedded.episodes) AS INTEGER) AS episode_count
FROM tv_shows
"""

NETWORK_SHOW_SUMMARY_SQL = """
SELECT network.id AS network_id, MIN(network.name) AS network_name, CAST(COUNT(*) AS BIGINT) AS shows,
    list_sort(list(DISTINCT language) FILTER (WHERE language IS NOT NULL)) AS languages,
    AVG(rating.average) AS mean_rating, CAST(COUNT(rating.average) AS BIGINT) AS rated_shows
FROM tv_shows WHERE network.id IS NOT NULL GROUP BY network.id
"""

SHOW_SCHEDULE_DAYS_SQL = """
SELECT id,
    CASE WHEN schedule.days IS NOT NULL THEN CAST(len(list_distinct(schedule.days)) AS INTEGER) END AS day_count,
    CASE WHEN schedule.days IS NOT NULL THEN CAST(COALESCE(list_position(schedule.days, 'Monday'), 0) AS INTEGER) END
        AS monday_position,
    CASE WHEN schedule.days IS NOT NULL THEN
        list_filter(list_filter(schedule.days, lambda d, i: list_position(schedule.days, d) = i),
                    lambda d: d IN ('Saturday', 'Sunday')) END AS weekend_days
FROM tv_shows
"""

SHOW_LANGUAGE_COUNTS_SQL = """
SELECT language, type, CAST(COUNT(*) AS BIGINT) AS shows,
    CAST(COUNT(*) FILTER (WHERE len(_embedded.episodes) > 0) AS BIGINT) AS with_episodes
FROM tv_shows GROUP BY language, type
"""

EPISODE_AIR_GAPS_SQL = """
WITH d AS (
    SELECT DISTINCT id, e.airdate AS airdate FROM (SELECT id, unnest(_embedded.episodes) AS e FROM tv_shows)
    WHERE e.airdate IS NOT NULL
), g AS (
    SELECT id, airdate - LAG(airdate) OVER (PARTITION BY id ORDER BY airdate) AS gap FROM d
), per AS (
    SELECT id, COUNT(*) AS n, MAX(gap) AS longest FROM g GROUP BY id
)
SELECT s.id, CAST(COALESCE(per.n, 0) AS INTEGER) AS dated_episodes, CAST(per.longest AS INTEGER) AS longest_gap_days
FROM tv_shows s LEFT JOIN per ON s.id = per.id
"""
