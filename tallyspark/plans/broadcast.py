"""Queries over the broadcast logs star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.durations import duration_seconds, duration_valid
from tallyspark.operators import broadcast as B
from tallyspark.operators.graph import connected_components
from tallyspark.operators.profile import profile_every_column
from tallyspark.sources.tables import load_table, write_partitioned


def _star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        load_table(spark, tables_dir, "broadcast_logs"),
        load_table(spark, tables_dir, "log_identifiers"),
        load_table(spark, tables_dir, "program_classes"),
    )


def commercial_ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of commercial airtime per primary call sign, highest share first."""
    logs, ids, classes = _star(spark, tables_dir)
    return B.commercial_ratio_report(logs, ids, classes).orderBy(
        F.col("commercial_ratio").desc_nulls_last(), "LogIdentifierID"
    )


def primetime_commercial_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial share per primary call sign over segments starting from 18:00 to 22:59."""
    logs, ids, classes = _star(spark, tables_dir)
    return B.commercial_ratio_report(logs.where(B.in_hours("StartTime", 18, 23)), ids, classes)


def channel_daypart_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airtime per primary call sign, daypart and program class code."""
    logs, ids, classes = _star(spark, tables_dir)
    return B.daypart_profile(logs, ids, classes)


def weighted_commercial_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial share where promotion of upcoming programs counts three quarters."""
    logs, ids, classes = _star(spark, tables_dir)
    return B.weighted_commercial_ratio(logs, ids, classes)


def commercial_ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call signs per tenth of commercial ratio, as counts and percentages."""
    logs, ids, classes = _star(spark, tables_dir)
    return B.ratio_histogram(B.commercial_ratio_report(logs, ids, classes))


def commercial_ratio_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial ratio per call sign with undefined ratios set to zero."""
    logs, ids, classes = _star(spark, tables_dir)
    return B.zero_filled_ratio(B.commercial_ratio_report(logs, ids, classes))


def commercial_ratio_with_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial ratio per call sign labelled with its owning undertaking."""
    logs, ids, classes = _star(spark, tables_dir)
    report = B.commercial_ratio_report(logs, ids, classes)
    return B.label_with_owner(report, load_table(spark, tables_dir, "call_signs"))


def airtime_by_program_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged airtime per program class code and description, largest first."""
    logs, ids, classes = _star(spark, tables_dir)
    return B.airtime_by_program_class(logs, ids, classes)


def broadcast_duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of every log row in seconds, with a flag for malformed text."""
    return B.duration_report(load_table(spark, tables_dir, "broadcast_logs"))


def logs_without_primary_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services whose logs cannot be attributed to a primary call sign."""
    logs, ids, _ = _star(spark, tables_dir)
    return B.logs_without_primary_channel(logs, ids)


def category_usage_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes matched with their use in the logs, keeping both unmatched sides."""
    logs = load_table(spark, tables_dir, "broadcast_logs")
    return B.category_usage(logs, load_table(spark, tables_dir, "category_codes"))


def channel_day_airtime_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily airtime of every primary call sign on every day of the period, zeros included."""
    logs, ids, _ = _star(spark, tables_dir)
    return B.channel_day_airtime_grid(logs, ids)


def longest_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest logged segments."""
    return B.longest_segments(load_table(spark, tables_dir, "broadcast_logs"))


def program_title_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most aired titles with their airtime and number of services."""
    return B.program_title_frequency(load_table(spark, tables_dir, "broadcast_logs"))


def program_class_code_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active program class codes folded into one code -> description map."""
    return B.program_class_code_map(load_table(spark, tables_dir, "program_classes"))


def undertaking_call_sign_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each undertaking, its call signs as one sorted list."""
    return B.undertaking_call_sign_lists(load_table(spark, tables_dir, "call_signs"))


def channels_with_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary call signs that have at least one log row."""
    logs, ids, _ = _star(spark, tables_dir)
    return B.channels_with_logs(logs, ids)


def category_airtime_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airtime per primary call sign and program category."""
    logs, ids, _ = _star(spark, tables_dir)
    return B.category_airtime_by_channel(logs, ids, load_table(spark, tables_dir, "category_codes"))


def undertaking_channel_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ownership clusters of call signs linked by shared services or shared undertakings."""
    ids = load_table(spark, tables_dir, "log_identifiers")
    owners = load_table(spark, tables_dir, "call_signs")
    memberships = ids.select(
        F.col("LogIdentifierID").alias("node"),
        F.concat(F.lit("service:"), F.col("LogServiceID").cast("string")).alias("hub"),
    ).unionByName(
        owners.select(
            F.col("LogIdentifierID").alias("node"),
            F.concat(F.lit("undertaking:"), F.col("UndertakingNO").cast("string")).alias("hub"),
        )
    )
    nodes = ids.select(F.col("LogIdentifierID").alias("node")).union(
        owners.select(F.col("LogIdentifierID").alias("node"))
    ).distinct()
    groups = connected_components(memberships, nodes)
    return groups.select(
        F.col("node").alias("LogIdentifierID"),
        F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"),
    )


# --- SQL statements of the same results, for DuckDB over the tables as views -------------

DURATION_SECONDS_SQL_EXPR = (
    "CASE WHEN regexp_matches(Duration, '(?s)^[0-9]{2}.[0-9]{2}.[0-9]{2}') THEN "
    "CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + CAST(substr(Duration, 4, 2) AS INTEGER) * 60 "
    "+ CAST(substr(Duration, 7, 2) AS INTEGER) END"
)

JOINED_LOGS_CTE = f"""
WITH logs AS (
    SELECT *, {DURATION_SECONDS_SQL_EXPR} AS duration_seconds FROM broadcast_logs
), prim AS (
    SELECT LogIdentifierID, LogServiceID FROM log_identifiers WHERE PrimaryFG = 1
), cls AS (
    SELECT ProgramClassID, trim(ProgramClassCD) AS code, EnglishDescription AS descr
    FROM program_classes
), joined AS (
    SELECT p.LogIdentifierID, l.duration_seconds, c.code, c.descr
    FROM logs l JOIN prim p ON l.LogServiceID = p.LogServiceID
    LEFT JOIN cls c ON l.ProgramClassID = c.ProgramClassID
)
"""

COMMERCIAL_CODES_SQL = "('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL')"

COMMERCIAL_RATIO_SQL = JOINED_LOGS_CTE + f"""
, agg AS (
    SELECT LogIdentifierID,
        CAST(COALESCE(SUM(CASE WHEN code IN {COMMERCIAL_CODES_SQL} THEN duration_seconds ELSE 0 END), 0) AS BIGINT) AS duration_commercial,
        CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS duration_total
    FROM joined GROUP BY LogIdentifierID
)
SELECT LogIdentifierID, duration_commercial, duration_total,
    CAST(duration_commercial AS DOUBLE) / NULLIF(duration_total, 0) AS commercial_ratio
FROM agg
"""

WEIGHTED_COMMERCIAL_RATIO_SQL = JOINED_LOGS_CTE + """
, agg AS (
    SELECT LogIdentifierID,
        CAST(COALESCE(SUM(CASE WHEN code = 'PRC' THEN 0.75
                              WHEN code IN ('COM', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL') THEN 1.0
                              ELSE 0.0 END * duration_seconds), 0) AS DOUBLE) AS duration_commercial,
        CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS duration_total
    FROM joined GROUP BY LogIdentifierID
)
SELECT LogIdentifierID, duration_commercial, duration_total,
    duration_commercial / NULLIF(duration_total, 0) AS commercial_ratio,
    round(100.0 * duration_commercial / NULLIF(duration_total, 0), 1) AS commercial_ratio_percent
FROM agg
"""

COMMERCIAL_RATIO_HISTOGRAM_SQL = f"""
WITH report AS ({COMMERCIAL_RATIO_SQL}),
b AS (SELECT round(commercial_ratio, 1) AS commercial_ratio, COUNT(*) AS channels FROM report GROUP BY 1)
SELECT commercial_ratio, CAST(channels AS BIGINT) AS channels,
    100.0 * channels / SUM(channels) OVER () AS pct
FROM b
"""

COMMERCIAL_RATIO_ZERO_FILLED_SQL = f"""
SELECT LogIdentifierID, duration_commercial, duration_total, COALESCE(commercial_ratio, 0.0) AS commercial_ratio
FROM ({COMMERCIAL_RATIO_SQL})
"""

COMMERCIAL_RATIO_WITH_OWNER_SQL = f"""
SELECT r.*, c.UndertakingNO, c.Undertaking_Name
FROM ({COMMERCIAL_RATIO_SQL}) r LEFT JOIN call_signs c ON r.LogIdentifierID = c.LogIdentifierID
"""

AIRTIME_BY_PROGRAM_CLASS_SQL = JOINED_LOGS_CTE + """
SELECT code AS ProgramClassCD, descr AS ProgramClass_Description,
    CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS duration_total,
    CAST(COUNT(*) AS BIGINT) AS log_rows
FROM joined GROUP BY 1, 2
"""

BROADCAST_DURATION_SECONDS_SQL = f"""
SELECT BroadcastLogID, {DURATION_SECONDS_SQL_EXPR} AS duration_seconds,
    COALESCE(regexp_matches(Duration, '(?s)^[0-9]{{2}}.[0-9]{{2}}.[0-9]{{2}}'), false) AS duration_valid
FROM broadcast_logs
"""

LOGS_WITHOUT_PRIMARY_CHANNEL_SQL = """
SELECT LogServiceID, CAST(COUNT(*) AS BIGINT) AS log_rows, MIN(LogDate) AS first_date, MAX(LogDate) AS last_date
FROM broadcast_logs l
WHERE NOT EXISTS (SELECT 1 FROM log_identifiers i WHERE i.LogServiceID = l.LogServiceID AND i.PrimaryFG = 1)
GROUP BY LogServiceID
"""

CATEGORY_USAGE_FULL_SQL = """
WITH used AS (SELECT CategoryID, COUNT(*) AS log_rows FROM broadcast_logs GROUP BY CategoryID)
SELECT COALESCE(u.CategoryID, c.CategoryID) AS CategoryID, c.CategoryCD, c.EnglishDescription,
    CAST(COALESCE(u.log_rows, 0) AS BIGINT) AS log_rows, c.CategoryID IS NOT NULL AS known
FROM used u FULL OUTER JOIN category_codes c ON u.CategoryID = c.CategoryID
"""

CHANNEL_DAY_AIRTIME_GRID_SQL = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS LogDate
    FROM (SELECT MIN(LogDate) AS lo, MAX(LogDate) AS hi FROM broadcast_logs) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
), signs AS (
    SELECT DISTINCT LogIdentifierID, LogServiceID FROM log_identifiers WHERE PrimaryFG = 1
), daily AS (
    SELECT LogServiceID, LogDate, SUM({DURATION_SECONDS_SQL_EXPR}) AS airtime, COUNT(*) AS n
    FROM broadcast_logs GROUP BY 1, 2
)
SELECT s.LogIdentifierID, d.LogDate, CAST(COALESCE(y.airtime, 0) AS BIGINT) AS airtime_seconds,
    CAST(COALESCE(y.n, 0) AS BIGINT) AS log_rows
FROM signs s CROSS JOIN days d
LEFT JOIN daily y ON y.LogServiceID = s.LogServiceID AND y.LogDate = d.LogDate
"""

CATEGORY_AIRTIME_BY_CHANNEL_SQL = f"""
SELECT p.LogIdentifierID, l.CategoryID, c.CategoryCD, c.EnglishDescription AS Category_Description,
    CAST(COALESCE(SUM({DURATION_SECONDS_SQL_EXPR}), 0) AS BIGINT) AS airtime_seconds, CAST(COUNT(*) AS BIGINT) AS log_rows
FROM broadcast_logs l JOIN log_identifiers p ON l.LogServiceID = p.LogServiceID AND p.PrimaryFG = 1
LEFT JOIN category_codes c ON l.CategoryID = c.CategoryID
GROUP BY p.LogIdentifierID, l.CategoryID, c.CategoryCD, c.EnglishDescription
"""

LONGEST_SEGMENTS_SQL = f"""
SELECT BroadcastLogID, LogServiceID, LogDate, ProgramTitle, duration_seconds
FROM (SELECT *, {DURATION_SECONDS_SQL_EXPR} AS duration_seconds FROM broadcast_logs)
WHERE duration_seconds IS NOT NULL
ORDER BY duration_seconds DESC, BroadcastLogID ASC LIMIT 10
"""

PROGRAM_TITLE_FREQUENCY_SQL = f"""
SELECT ProgramTitle, CAST(COUNT(*) AS BIGINT) AS log_rows,
    CAST(COALESCE(SUM({DURATION_SECONDS_SQL_EXPR}), 0) AS BIGINT) AS airtime_seconds,
    CAST(COUNT(DISTINCT LogServiceID) AS BIGINT) AS services
FROM broadcast_logs WHERE ProgramTitle IS NOT NULL
GROUP BY ProgramTitle ORDER BY log_rows DESC, ProgramTitle ASC LIMIT 20
"""

CHANNELS_WITH_LOGS_SQL = """
SELECT LogIdentifierID, LogServiceID FROM log_identifiers i
WHERE PrimaryFG = 1 AND EXISTS (SELECT 1 FROM broadcast_logs l WHERE l.LogServiceID = i.LogServiceID)
"""

UNDERTAKING_CALL_SIGN_LISTS_SQL = """
SELECT UndertakingNO, list_sort(list(DISTINCT LogIdentifierID)) AS call_sign_list,
    CAST(COUNT(DISTINCT LogIdentifierID) AS BIGINT) AS call_signs,
    CAST(COUNT(DISTINCT Undertaking_Name) AS BIGINT) AS names
FROM call_signs GROUP BY UndertakingNO
"""

UNDERTAKING_CHANNEL_GROUPS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT LogIdentifierID AS node FROM log_identifiers UNION SELECT LogIdentifierID FROM call_signs
), edges AS (
    SELECT a.LogIdentifierID AS a, b.LogIdentifierID AS b FROM log_identifiers a
    JOIN log_identifiers b ON a.LogServiceID = b.LogServiceID
    UNION SELECT a.LogIdentifierID, b.LogIdentifierID FROM call_signs a
    JOIN call_signs b ON a.UndertakingNO = b.UndertakingNO
), reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
), comp AS (
    SELECT node, MIN(other) AS group_id FROM reach GROUP BY node
)
SELECT node AS LogIdentifierID, group_id,
    CAST(COUNT(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size
FROM comp
"""


# --- deliveries of delimited files ---------------------------------------------------------

# Declared column types of delivered broadcast log files, in file order.
BROADCAST_LOG_TYPES: dict[str, str] = {
    "BroadcastLogID": "bigint",
    "LogServiceID": "bigint",
    "LogDate": "date",
    "SequenceNO": "bigint",
    "AudienceTargetAgeID": "bigint",
    "CategoryID": "bigint",
    "ClosedCaptionID": "bigint",
    "CountryOfOriginID": "bigint",
    "ProgramClassID": "bigint",
    "Duration": "string",
    "StartTime": "string",
    "EndTime": "string",
    "LogEntryDate": "date",
    "ProductionNO": "string",
    "ProgramTitle": "string",
}

# Declared column types of a delivered call-sign file.
CALL_SIGN_TYPES: dict[str, str] = {
    "LogIdentifierID": "string",
    "UndertakingNO": "bigint",
    "Undertaking_Name": "string",
}


def _typed(name: str, kind: str):
    raw = F.col(name)
    if kind == "date":
        return F.try_to_date(raw, "yyyy-MM-dd")
    if kind == "string":
        return raw
    return raw.try_cast(kind)


def ingest_broadcast_logs(
    spark: SparkSession, path: str, output_path: str, quarantine_path: str, sep: str = "|"
) -> DataFrame:
    """Load delivered broadcast log files under the declared schema.

    Every column is read as text and typed with ``try_cast``; a row is valid when its
    BroadcastLogID, LogServiceID and LogDate are present and well typed and its Duration has
    two-digit hours, minutes and seconds. Rows with surplus fields and invalid rows go, as delivered, with a reason to
    ``quarantine_path``; valid rows, typed and with duration_seconds, replace ``output_path`` as
    Parquet partitioned by LogDate. Returns the stored valid rows.
    """
    from tallyspark.sources.delimited import read_delivery

    raw = read_delivery(spark, path, sep=sep, multi_line=True, required=list(BROADCAST_LOG_TYPES))
    typed = raw.select(
        F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("_raw"),
        *[_typed(c, t).alias(c) for c, t in BROADCAST_LOG_TYPES.items()],
    )

    def bad(c: str):
        return F.col(f"_raw.{c}").isNotNull() & F.col(c).isNull()

    reason = (
        F.when(F.col("_raw.surplus").isNotNull(), "more fields than columns")
        .when(F.col("_raw.BroadcastLogID").isNull(), "BroadcastLogID missing")
        .when(bad("BroadcastLogID"), "BroadcastLogID not a number")
        .when(F.col("_raw.LogServiceID").isNull(), "LogServiceID missing")
        .when(bad("LogServiceID"), "LogServiceID not a number")
        .when(F.col("_raw.LogDate").isNull(), "LogDate missing")
        .when(bad("LogDate"), "LogDate not a yyyy-MM-dd date")
        .when(~duration_valid("Duration"), "Duration not HH:MM:SS")
    )
    checked = typed.withColumn("reason", reason)
    checked.where(F.col("reason").isNotNull()).select("reason", "_raw.*").write.mode("overwrite").parquet(quarantine_path)
    valid = checked.where(F.col("reason").isNull()).select(
        *BROADCAST_LOG_TYPES, duration_seconds("Duration").alias("duration_seconds")
    )
    write_partitioned(valid, output_path, "LogDate")
    stored = spark.read.schema(valid.schema).parquet(output_path)
    return stored.select(
        *[F.col(c).cast(t).alias(c) for c, t in BROADCAST_LOG_TYPES.items()],
        F.col("duration_seconds").cast("int"),
    )


def ingest_call_signs(spark: SparkSession, path: str, quote: str = "$", sep: str = ",") -> DataFrame:
    """Read a delivered call-sign file: header line, optional byte-order mark, custom quote.

    Fails when a declared column is missing from the header. Text keeps its exact content,
    outer spaces included.
    """
    from tallyspark.sources.delimited import read_delimited_as_text, read_header, require_columns

    header = read_header(spark, path, sep=sep, quote=quote)
    require_columns(header, list(CALL_SIGN_TYPES), path)
    raw = read_delimited_as_text(spark, path, header, sep=sep, quote=quote)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in CALL_SIGN_TYPES.items()])


BROADCAST_LOGS_CSV_INGEST_SQL = f"""
SELECT *, {DURATION_SECONDS_SQL_EXPR} AS duration_seconds FROM broadcast_logs
WHERE BroadcastLogID IS NOT NULL AND LogServiceID IS NOT NULL AND LogDate IS NOT NULL
  AND regexp_matches(Duration, '(?s)^[0-9]{{2}}.[0-9]{{2}}.[0-9]{{2}}')
"""

CALL_SIGNS_CSV_INGEST_SQL = "SELECT LogIdentifierID, UndertakingNO, Undertaking_Name FROM call_signs"

PRIMETIME_COMMERCIAL_RATIO_SQL = COMMERCIAL_RATIO_SQL.replace(
    "SELECT *, " + DURATION_SECONDS_SQL_EXPR + " AS duration_seconds FROM broadcast_logs",
    "SELECT *, " + DURATION_SECONDS_SQL_EXPR + " AS duration_seconds FROM broadcast_logs "
    "WHERE TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) BETWEEN 18 AND 22",
)

CHANNEL_DAYPART_PROFILE_SQL = f"""
WITH l AS (
    SELECT LogServiceID, ProgramClassID, {DURATION_SECONDS_SQL_EXPR} AS d,
        CASE WHEN TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) BETWEEN 0 AND 5 THEN 'night'
             WHEN TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) BETWEEN 6 AND 11 THEN 'morning'
             WHEN TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) BETWEEN 12 AND 17 THEN 'daytime'
             WHEN TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) BETWEEN 18 AND 22 THEN 'prime time'
             WHEN TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) = 23 THEN 'late night' END AS daypart
    FROM broadcast_logs
)
SELECT p.LogIdentifierID, l.daypart, trim(c.ProgramClassCD) AS ProgramClassCD,
    CAST(COALESCE(SUM(l.d), 0) AS BIGINT) AS airtime_seconds, CAST(COUNT(*) AS BIGINT) AS log_rows
FROM l JOIN log_identifiers p ON l.LogServiceID = p.LogServiceID AND p.PrimaryFG = 1
LEFT JOIN program_classes c ON l.ProgramClassID = c.ProgramClassID
GROUP BY 1, 2, 3
"""


def broadcast_logs_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, mean, spread and range of every log column, texts and dates included."""
    return profile_every_column(load_table(spark, tables_dir, "broadcast_logs"))


def commercial_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commercial break with its first segment, number of segments and length."""
    return B.commercial_breaks(*[load_table(spark, tables_dir, t) for t in ("broadcast_logs", "program_classes")])


def shared_airtime_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airtime per service, and how much of it runs at the same moment on another service."""
    return B.shared_airtime(load_table(spark, tables_dir, "broadcast_logs"))


BROADCAST_LOGS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, COUNT(*) - COUNT({c}) AS nulls,
    {f"AVG({c})" if t == "bigint" else "CAST(NULL AS DOUBLE)"} AS mean,
    {f"STDDEV_SAMP({c})" if t == "bigint" else "CAST(NULL AS DOUBLE)"} AS stddev,
    CAST(MIN({c}) AS VARCHAR) AS min, CAST(MAX({c}) AS VARCHAR) AS max FROM broadcast_logs"""
    for c, t in BROADCAST_LOG_TYPES.items()
)

COMMERCIAL_BREAKS_SQL = f"""
WITH l AS (
    SELECT b.*, {DURATION_SECONDS_SQL_EXPR} AS seconds,
        COALESCE(trim(ProgramClassCD) IN {COMMERCIAL_CODES_SQL}, FALSE) AS commercial
    FROM broadcast_logs b LEFT JOIN program_classes USING (ProgramClassID)
), n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY LogServiceID, LogDate ORDER BY SequenceNO, BroadcastLogID)
        - ROW_NUMBER() OVER (PARTITION BY LogServiceID, LogDate, commercial ORDER BY SequenceNO, BroadcastLogID) AS run
    FROM l
)
SELECT arg_min(BroadcastLogID, (SequenceNO, BroadcastLogID)) AS first_log_id, LogServiceID, LogDate,
    arg_min(StartTime, (SequenceNO, BroadcastLogID)) AS start_time, COUNT(*) AS segments,
    CAST(COALESCE(SUM(seconds), 0) AS BIGINT) AS break_seconds
FROM n WHERE commercial GROUP BY LogServiceID, LogDate, run
"""


def store_wide_logs(
    spark: SparkSession, logs: DataFrame, identifiers: DataFrame, categories: DataFrame, classes: DataFrame, path: str
) -> DataFrame:
    """Save every log row with its channel, category and program class as pipe-separated text.

    Earlier output at ``path`` is replaced. Returns the wide rows as computed.
    """
    wide = B.wide_logs(logs, identifiers, categories, classes)
    wide.write.mode("overwrite").options(
        sep="|", header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
    return wide

