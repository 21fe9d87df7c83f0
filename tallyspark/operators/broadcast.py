"""Airtime analysis of TV broadcast logs over a star schema.

The fact table is ``broadcast_logs`` (one row per aired segment). ``log_identifiers`` links a
channel service to its call signs, ``program_classes`` and ``category_codes`` are code tables and
``call_signs`` names the owner of each call sign.

Every job that ends per call sign or per class first aggregates the fact table per service (or
per service and class), with the fixed-size class code table looked up map-side. The partial
aggregate runs before the shuffle, so the shuffle carries at most services x classes rows per
task whatever the size of the logs, a hot service cannot overload a task, and the join to the
link table works on that small table instead of the facts. Sums are distributive, so the result
is the same as joining every log row first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.durations import duration_seconds, duration_valid

# Program class codes that count as commercial airtime.
COMMERCIAL_CODES: tuple[str, ...] = ("COM", "PRC", "PGI", "PRO", "LOC", "SPO", "MER", "SOL")

# Weights of the weighted share: promotion of upcoming programs (PRC) counts three quarters,
# the other commercial codes count fully.
PROMOTION_WEIGHTS: dict[str, float] = {
    "COM": 1.0,
    "PRC": 0.75,
    "PGI": 1.0,
    "PRO": 1.0,
    "LOC": 1.0,
    "SPO": 1.0,
    "MER": 1.0,
    "SOL": 1.0,
}


def with_duration_seconds(logs: DataFrame, source: str = "Duration") -> DataFrame:
    """Add ``duration_seconds`` (int, null when malformed) parsed from ``source``."""
    return logs.withColumn("duration_seconds", duration_seconds(source))


def duration_report(logs: DataFrame) -> DataFrame:
    """One row per log row: BroadcastLogID, duration_seconds and duration_valid."""
    return logs.select(
        "BroadcastLogID",
        duration_seconds("Duration").alias("duration_seconds"),
        duration_valid("Duration").alias("duration_valid"),
    )


def primary_call_signs(identifiers: DataFrame) -> DataFrame:
    """Call signs flagged primary for their service: LogIdentifierID, LogServiceID."""
    return identifiers.where(F.col("PrimaryFG") == 1).select("LogIdentifierID", "LogServiceID")


def class_codes(classes: DataFrame) -> DataFrame:
    """ProgramClassID with its code stripped of outer spaces and its English description."""
    return classes.select(
        "ProgramClassID",
        F.trim(F.col("ProgramClassCD")).alias("ProgramClassCD"),
        F.col("EnglishDescription").alias("ProgramClass_Description"),
    )


def _weight_of(code: Column, weights: Mapping[str, float]) -> Column:
    """Weight of a class code from a literal code -> weight map; codes not in it weigh 0."""
    codes = list(weights)
    table = F.map_from_arrays(
        F.array(*[F.lit(c) for c in codes]), F.array(*[F.lit(float(weights[c])) for c in codes])
    )
    return F.coalesce(F.try_element_at(table, code), F.lit(0.0))


def _service_totals(logs: DataFrame, classes: DataFrame, commercial: Column) -> DataFrame:
    """Per service: summed ``commercial`` seconds and all valid seconds.

    Spark looks the small class code table up map-side; the logs then go through a single partial
    aggregate per service before the only shuffle.
    """
    coded = logs.select(
        "LogServiceID", "ProgramClassID", duration_seconds("Duration").alias("duration")
    ).join(class_codes(classes), "ProgramClassID", "left")
    return coded.groupBy("LogServiceID").agg(
        F.sum(commercial).alias("duration_commercial"),
        F.sum("duration").alias("duration_total"),
    )


def _ratio(commercial: Column, total: Column) -> Column:
    return F.when(total != 0, commercial / total).cast("double")


def commercial_ratio_report(
    logs: DataFrame,
    identifiers: DataFrame,
    classes: DataFrame,
    codes: Sequence[str] = COMMERCIAL_CODES,
) -> DataFrame:
    """Commercial share of airtime per primary call sign.

    Log rows are joined to the primary call signs of their service (inner: services without
    one drop out, a service with two primary call signs counts for both) and to their program
    class by id (left). duration_commercial sums the valid seconds of rows whose trimmed class
    code is in ``codes``; duration_total sums all valid seconds; both are 0 when nothing is
    valid. commercial_ratio is their quotient, null when the total is 0.
    """
    code = F.col("ProgramClassCD")
    commercial = F.when(code.isin(list(codes)), F.col("duration")).otherwise(F.lit(0))
    totals = _service_totals(logs, classes, commercial)
    joined = totals.join(primary_call_signs(identifiers), "LogServiceID")
    comm = F.coalesce(F.col("duration_commercial"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("duration_total"), F.lit(0)).cast("long")
    return joined.select(
        "LogIdentifierID",
        comm.alias("duration_commercial"),
        total.alias("duration_total"),
        _ratio(comm, total).alias("commercial_ratio"),
    )


def weighted_commercial_ratio(
    logs: DataFrame,
    identifiers: DataFrame,
    classes: DataFrame,
    weights: Mapping[str, float] = PROMOTION_WEIGHTS,
) -> DataFrame:
    """Commercial share where each class code carries a weight (codes not listed weigh 0).

    Adds commercial_ratio_percent: 100 x ratio rounded to one decimal, halves away from zero.
    """
    weighted = _weight_of(F.col("ProgramClassCD"), weights) * F.col("duration")
    totals = _service_totals(logs, classes, weighted)
    joined = totals.join(primary_call_signs(identifiers), "LogServiceID")
    comm = F.coalesce(F.col("duration_commercial"), F.lit(0.0)).cast("double")
    total = F.coalesce(F.col("duration_total"), F.lit(0)).cast("long")
    ratio = _ratio(comm, total)
    return joined.select(
        "LogIdentifierID",
        comm.alias("duration_commercial"),
        total.alias("duration_total"),
        ratio.alias("commercial_ratio"),
        F.round(ratio * 100.0, 1).alias("commercial_ratio_percent"),
    )


def ratio_histogram(report: DataFrame, digits: int = 1) -> DataFrame:
    """Call signs per rounded commercial_ratio (null is its own bucket), with percentages.

    The bucket table holds at most 10^digits + 2 rows, so the unpartitioned window that turns
    counts into percentages runs over a bounded handful of rows.
    """
    buckets = report.groupBy(F.round("commercial_ratio", digits).alias("commercial_ratio")).agg(
        F.count(F.lit(1)).alias("channels")
    )
    total = F.sum("channels").over(Window.partitionBy())
    return buckets.withColumn("pct", (F.col("channels") * 100.0 / total).cast("double"))


def zero_filled_ratio(report: DataFrame) -> DataFrame:
    """The report with an undefined ratio set to 0.0; no row is dropped."""
    return report.withColumn("commercial_ratio", F.coalesce("commercial_ratio", F.lit(0.0)))


def drop_undefined_ratio(report: DataFrame) -> DataFrame:
    """The report without call signs whose ratio is undefined."""
    return report.na.drop(subset=["commercial_ratio"])


def label_with_owner(report: DataFrame, call_signs: DataFrame) -> DataFrame:
    """Add UndertakingNO and Undertaking_Name by exact LogIdentifierID; unmatched rows stay."""
    owners = call_signs.select("LogIdentifierID", "UndertakingNO", "Undertaking_Name")
    return report.join(owners, "LogIdentifierID", "left")


def airtime_by_program_class(logs: DataFrame, identifiers: DataFrame, classes: DataFrame) -> DataFrame:
    """Airtime and log rows per trimmed class code and description, largest first.

    Counts the joined rows: a log row of a service with two primary call signs counts twice.
    Rows without a known class form one group with null keys. The class table is looked up
    map-side and the logs are reduced per (service, code, description) before the join.
    """
    coded = logs.select(
        "LogServiceID", "ProgramClassID", duration_seconds("Duration").alias("duration")
    ).join(class_codes(classes), "ProgramClassID", "left")
    per_service = coded.groupBy("LogServiceID", "ProgramClassCD", "ProgramClass_Description").agg(
        F.sum("duration").alias("duration"), F.count(F.lit(1)).alias("log_rows")
    )
    signs = primary_call_signs(identifiers).groupBy("LogServiceID").agg(F.count(F.lit(1)).alias("signs"))
    return (
        per_service.join(signs, "LogServiceID")
        .groupBy("ProgramClassCD", "ProgramClass_Description")
        .agg(
            F.coalesce(F.sum(F.col("duration") * F.col("signs")), F.lit(0)).cast("long").alias("duration_total"),
            F.sum(F.col("log_rows") * F.col("signs")).cast("long").alias("log_rows"),
        )
        .orderBy(F.col("duration_total").desc(), F.col("log_rows").desc())
    )


def logs_without_primary_channel(logs: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Services whose log rows have no primary call sign: row count and first and last LogDate."""
    per_service = logs.groupBy("LogServiceID").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min("LogDate").alias("first_date"),
        F.max("LogDate").alias("last_date"),
    )
    attributed = primary_call_signs(identifiers).select("LogServiceID")
    return per_service.join(attributed, "LogServiceID", "left_anti")


def category_usage(logs: DataFrame, categories: DataFrame) -> DataFrame:
    """Log rows per CategoryID matched both ways with the category code table.

    Unused codes get 0 rows; ids missing from the table, and the null id, get null code and
    description and ``known`` false.
    """
    used = logs.groupBy("CategoryID").agg(F.count(F.lit(1)).alias("log_rows"))
    codes = categories.select(
        F.col("CategoryID").alias("code_id"), "CategoryCD", "EnglishDescription"
    )
    both = used.join(codes, used["CategoryID"] == codes["code_id"], "full_outer")
    return both.select(
        F.coalesce("CategoryID", "code_id").alias("CategoryID"),
        "CategoryCD",
        "EnglishDescription",
        F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
        F.col("code_id").isNotNull().alias("known"),
    )


def channel_day_airtime_grid(logs: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Airtime and rows for every primary call sign on every day of the logging period.

    The first and last LogDate are one scalar subquery; each call sign row expands that range
    with ``sequence``, so the grid needs no join to build. The logs are reduced per
    (service, day) before they meet the grid.
    """
    span = logs.agg(F.struct(F.min("LogDate").alias("first"), F.max("LogDate").alias("last"))).scalar()
    grid = primary_call_signs(identifiers).select(
        "LogIdentifierID",
        "LogServiceID",
        F.explode(F.sequence(span["first"], span["last"])).alias("LogDate"),
    )
    daily = logs.groupBy("LogServiceID", "LogDate").agg(
        F.sum(duration_seconds("Duration")).alias("airtime"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grid.join(daily, ["LogServiceID", "LogDate"], "left").select(
        "LogIdentifierID",
        "LogDate",
        F.coalesce("airtime", F.lit(0)).cast("long").alias("airtime_seconds"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("log_rows"),
    )


def longest_segments(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest valid duration, ties by BroadcastLogID (a top-k)."""
    return (
        with_duration_seconds(logs)
        .where(F.col("duration_seconds").isNotNull())
        .select("BroadcastLogID", "LogServiceID", "LogDate", "ProgramTitle", "duration_seconds")
        .orderBy(F.col("duration_seconds").desc(), F.col("BroadcastLogID").asc())
        .limit(n)
    )


def program_title_frequency(logs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` titles with the most log rows (ties by title), with airtime and services."""
    return (
        logs.where(F.col("ProgramTitle").isNotNull())
        .groupBy("ProgramTitle")
        .agg(
            F.count(F.lit(1)).alias("log_rows"),
            F.coalesce(F.sum(duration_seconds("Duration")), F.lit(0)).cast("long").alias("airtime_seconds"),
            F.countDistinct("LogServiceID").alias("services"),
        )
        .orderBy(F.col("log_rows").desc(), F.col("ProgramTitle").asc())
        .limit(n)
    )


def program_class_code_map(classes: DataFrame) -> DataFrame:
    """One row holding ``code_map``: trimmed code -> English description of the active classes.

    Two active rows with the same trimmed code make the job fail instead of choosing one.
    The code table is a fixed-size lookup, so folding it into one row is bounded.
    """
    active = classes.where(F.col("ActiveFG") == 1).select(
        F.trim("ProgramClassCD").alias("code"), F.col("EnglishDescription").alias("description")
    )
    folded = active.groupBy().agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("code").alias("codes"),
        F.map_from_entries(F.collect_list(F.struct("code", "description"))).alias("code_map"),
    )
    return folded.select(
        F.when(
            F.col("entries") == F.col("codes"), F.col("code_map")
        ).otherwise(F.raise_error(F.lit("two active program classes share a trimmed code")).cast("map<string,string>"))
        .alias("code_map")
    )


def undertaking_call_sign_lists(call_signs: DataFrame) -> DataFrame:
    """Per UndertakingNO: its sorted distinct call signs, their number and distinct names."""
    return call_signs.groupBy("UndertakingNO").agg(
        F.array_sort(F.collect_set("LogIdentifierID")).alias("call_sign_list"),
        F.countDistinct("LogIdentifierID").alias("call_signs"),
        F.countDistinct("Undertaking_Name").alias("names"),
    )


def channels_with_logs(logs: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Primary call signs whose service has at least one log row, each once.

    The logs are reduced to their distinct services (map-side) before the semi-join.
    """
    services = logs.select("LogServiceID").distinct()
    return primary_call_signs(identifiers).join(services, "LogServiceID", "left_semi").select(
        "LogIdentifierID", "LogServiceID"
    )


def category_codes(categories: DataFrame) -> DataFrame:
    """CategoryID with its code and English description."""
    return categories.select(
        "CategoryID", "CategoryCD", F.col("EnglishDescription").alias("Category_Description")
    )


def category_airtime_by_channel(logs: DataFrame, identifiers: DataFrame, categories: DataFrame) -> DataFrame:
    """Airtime and log rows per primary call sign and CategoryID, with the category's code.

    The logs are reduced per (service, category) before they meet the call signs; the category
    table is a fixed-size code table and is broadcast. Unknown and null ids keep their rows
    with a null code and description.
    """
    per_service = logs.groupBy("LogServiceID", "CategoryID").agg(
        F.sum(duration_seconds("Duration")).alias("airtime"), F.count(F.lit(1)).alias("rows")
    )
    joined = per_service.join(primary_call_signs(identifiers), "LogServiceID").join(
        category_codes(categories), "CategoryID", "left"
    )
    return joined.select(
        "LogIdentifierID",
        "CategoryID",
        "CategoryCD",
        "Category_Description",
        F.coalesce("airtime", F.lit(0)).cast("long").alias("airtime_seconds"),
        F.col("rows").cast("long").alias("log_rows"),
    )


def in_hours(start_time: Column | str, first_hour: int, end_hour: int) -> Column:
    """True when the HH of an ``HH:MM:SS`` start time lies in [first_hour, end_hour)."""
    c = F.col(start_time) if isinstance(start_time, str) else start_time
    hour = F.substring(c, 1, 2).try_cast("int")
    return F.coalesce((hour >= first_hour) & (hour < end_hour), F.lit(False))


# Dayparts by the hour a segment starts: [first hour, end hour).
DAYPARTS: tuple[tuple[str, int, int], ...] = (
    ("night", 0, 6),
    ("morning", 6, 12),
    ("daytime", 12, 18),
    ("prime time", 18, 23),
    ("late night", 23, 24),
)


def daypart_of(start_time: Column | str, dayparts: tuple[tuple[str, int, int], ...] = DAYPARTS) -> Column:
    """Name of the daypart an ``HH:MM:SS`` start time falls in (null when the hour is unreadable)."""
    expr = F.lit(None).cast("string")
    for name, first, end in reversed(dayparts):
        expr = F.when(in_hours(start_time, first, end), F.lit(name)).otherwise(expr)
    return expr


def daypart_profile(logs: DataFrame, identifiers: DataFrame, classes: DataFrame) -> DataFrame:
    """Airtime and log rows per primary call sign, daypart and trimmed program class code.

    The logs are reduced per (service, daypart, class) with the fixed-size class table looked
    up map-side, before they meet the call signs.
    """
    coded = logs.select(
        "LogServiceID", "ProgramClassID", daypart_of("StartTime").alias("daypart"),
        duration_seconds("Duration").alias("duration"),
    ).join(class_codes(classes).select("ProgramClassID", "ProgramClassCD"), "ProgramClassID", "left")
    per_service = coded.groupBy("LogServiceID", "daypart", "ProgramClassCD").agg(
        F.sum("duration").alias("airtime"), F.count(F.lit(1)).alias("rows")
    )
    return per_service.join(primary_call_signs(identifiers), "LogServiceID").select(
        "LogIdentifierID", "daypart", "ProgramClassCD",
        F.coalesce("airtime", F.lit(0)).cast("long").alias("airtime_seconds"),
        F.col("rows").cast("long").alias("log_rows"),
    )


def wide_logs(logs: DataFrame, identifiers: DataFrame, categories: DataFrame, classes: DataFrame) -> DataFrame:
    """Every log row under each primary call sign of its service, with the texts of its codes.

    Unknown or null codes leave nulls; codes and descriptions stay as stored. The code tables are
    small files, which Spark sends to the tasks by itself.
    """
    channels = identifiers.where(F.col("PrimaryFG") == 1).select("LogServiceID", "LogIdentifierID")
    category = categories.select("CategoryID", "CategoryCD", F.col("EnglishDescription").alias("Category_Description"))
    program = classes.select(
        "ProgramClassID", "ProgramClassCD", F.col("EnglishDescription").alias("ProgramClass_Description")
    )
    joined = logs.join(channels, "LogServiceID").join(category, "CategoryID", "left").join(program, "ProgramClassID", "left")
    return joined.select(
        "LogIdentifierID", *logs.columns, duration_seconds("Duration").cast("int").alias("duration_seconds"),
        "CategoryCD", "Category_Description", "ProgramClassCD", "ProgramClass_Description",
    )


def commercial_breaks(logs: DataFrame, classes: DataFrame, codes: Sequence[str] = COMMERCIAL_CODES) -> DataFrame:
    """Every run of commercial segments that follow each other in a service's day.

    Segments go by SequenceNO, ties by BroadcastLogID; any other segment ends a break, and so does the
    end of the day. The windows hold one service's day, by which the rows are shuffled once.
    """
    coded = logs.select(
        "BroadcastLogID", "LogServiceID", "LogDate", "SequenceNO", "StartTime", "ProgramClassID",
        duration_seconds("Duration").alias("duration"),
    ).join(class_codes(classes), "ProgramClassID", "left")
    day = Window.partitionBy("LogServiceID", "LogDate").orderBy("SequenceNO", "BroadcastLogID")
    commercial = F.coalesce(F.col("ProgramClassCD").isin(list(codes)), F.lit(False))
    # The segments of a break have the same number of other segments before them.
    numbered = coded.select("*", commercial.alias("commercial"), F.count_if(~commercial).over(day).alias("break"))
    first = F.min(F.struct("SequenceNO", "BroadcastLogID", "StartTime"))
    return (
        numbered.where("commercial")
        .groupBy("LogServiceID", "LogDate", "break")
        .agg(
            first.alias("first"), F.count(F.lit(1)).alias("segments"),
            F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("break_seconds"),
        )
        .select(
            F.col("first.BroadcastLogID").alias("first_log_id"), "LogServiceID", "LogDate",
            F.col("first.StartTime").alias("start_time"), "segments", "break_seconds",
        )
    )


#: Seconds of a day and of its quarters, and a time of day from 00:00:00 to 23:59:59.
DAY = 86_400
QUARTER_DAY = DAY // 4
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _second_of_day(time: str) -> Column:
    part = [F.substring(time, at, 2).cast("int") for at in (1, 4, 7)]
    return F.when(F.col(time).rlike(TIME_OF_DAY), part[0] * 3600 + part[1] * 60 + part[2])


def shared_airtime(logs: DataFrame) -> DataFrame:
    """Per service: seconds on air, and those at which another service runs the same title.

    A segment that ends earlier than it starts goes on from midnight, under the same date. Segments with a title
    become changes at the seconds where they start and end. From these come, for each date and title, the seconds
    so far at which two or more services ran it; a segment's share is that count at its end less that at its
    start. Days are cut in quarters, each counted by itself, so that a title on air everywhere all day is not
    the work of one task.
    """
    start, end = _second_of_day("StartTime"), _second_of_day("EndTime")
    length = F.when(start > end, end - start + DAY).otherwise(end - start)
    # A missing service has no airtime of its own, but others can share theirs with it.
    aired = logs.groupBy("LogServiceID").agg(F.sum(F.when(F.col("LogServiceID").isNotNull(), length)).alias("airtime_seconds"))

    within = F.struct(start.alias("since"), end.alias("until"))
    over = F.struct(start.alias("since"), F.lit(DAY).alias("until")), F.struct(F.lit(0).alias("since"), end.alias("until"))
    spans = F.when(start < end, F.array(within)).when(start > end, F.array(*over))
    first, last = F.floor(F.col("since") / QUARTER_DAY), F.floor((F.col("until") - 1) / QUARTER_DAY)
    opens = F.col("quarter") * QUARTER_DAY
    edges = F.array(
        F.struct(F.greatest("since", opens).alias("at"), F.lit(1).alias("on")),
        F.struct(F.least("until", opens + QUARTER_DAY).alias("at"), F.lit(-1).alias("on")),
    )
    group = ["LogDate", "ProgramTitle", "quarter"]
    changes = (
        logs.where("LogDate is not null AND ProgramTitle is not null")
        .select("LogServiceID", "LogDate", "ProgramTitle", F.inline(spans))
        .where("since < until")
        .withColumn("quarter", F.explode(F.sequence(first, last)))
        .select("LogServiceID", *group, F.inline(edges))
    )
    own, title = Window.partitionBy(*group, "LogServiceID").orderBy("at"), Window.partitionBy(*group).orderBy("at")
    running = changes.withColumn("runs", (F.sum("on").over(own) > 0).cast("int"))
    turned = running.withColumn("turned", F.col("runs") - F.lag("runs", 1, 0).over(own))
    # Of several changes at one second only the last is followed by a later second, so its time counts once.
    span = F.when(F.sum("turned").over(title) > 1, F.lead("at").over(title) - F.col("at")).otherwise(0)
    before = F.coalesce(F.sum("span").over(title.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    so_far = turned.withColumn("span", span).withColumn("shared", before)
    sums = so_far.groupBy("LogServiceID").agg((-F.sum(F.col("on") * F.col("shared"))).alias("shared_seconds"))
    services = aired.join(sums, "LogServiceID", "left").na.fill(0)
    return services.withColumn("shared_ratio", F.try_divide("shared_seconds", "airtime_seconds"))
