"""Reshaping and summarising TV show documents (one row per show, episodes nested).

Episode-level work uses generators (``explode``, ``posexplode``, ``inline``) and higher-order
array functions, which run row by row inside one stage: no shuffle is needed to flatten or to
rewrite a show's own episode list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.json_text import member_text
from tallyspark.sources.show_documents import is_complete_json, parse_documents, text_of, texts_fit


def _episodes() -> Column:
    return F.col("_embedded.episodes")


def episodes_flat(shows: DataFrame) -> DataFrame:
    """One row per episode element (null and empty lists give none, repeats give repeats)."""
    return shows.select(F.col("id").alias("show_id"), F.explode(_episodes()).alias("e")).select(
        "show_id",
        F.col("e.id").alias("episode_id"),
        F.col("e.season").alias("season"),
        F.col("e.number").alias("number"),
        F.col("e.airdate").alias("airdate"),
        F.col("e.name").alias("name"),
    )


def episode_positions(shows: DataFrame) -> DataFrame:
    """Each episode element with its position in the show's list, from 0."""
    return shows.select(F.col("id").alias("show_id"), F.posexplode(_episodes()).alias("pos", "e")).select(
        "show_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.id").alias("episode_id"),
        F.col("e.season").alias("season"),
        F.col("e.number").alias("number"),
    )


def airdate_name_pairs(shows: DataFrame) -> DataFrame:
    """The parallel arrays of air dates and names zipped and exploded with their position.

    ``episodes.airdate`` and ``episodes.name`` are each an array over the episode list, so the
    i-th date and the i-th name belong to the same episode.
    """
    zipped = F.arrays_zip(
        F.col("_embedded.episodes.airdate").alias("airdate"), F.col("_embedded.episodes.name").alias("name")
    )
    return shows.select(F.col("id").alias("show_id"), F.posexplode(zipped).alias("position", "p")).select(
        "show_id",
        F.col("position").cast("int").alias("position"),
        F.col("p.airdate").alias("airdate"),
        F.col("p.name").alias("name"),
    )


def with_episode_name_lengths(shows: DataFrame) -> DataFrame:
    """Each show's episodes cut to id, name, airdate plus name_length (code points), in place."""
    enriched = F.transform(
        _episodes(),
        lambda e: F.struct(
            e["id"].alias("id"),
            e["name"].alias("name"),
            e["airdate"].alias("airdate"),
            F.char_length(e["name"]).cast("int").alias("name_length"),
        ),
    )
    return shows.select("id", enriched.alias("episodes"))


def flat_network(shows: DataFrame) -> DataFrame:
    """Network, country and rating fields lifted to top-level columns."""
    return shows.select(
        "id", "name", "type", "language", "status", "premiered",
        F.col("network.id").alias("network_id"),
        F.col("network.name").alias("network_name"),
        F.col("network.country.code").alias("country_code"),
        F.col("network.country.name").alias("country_name"),
        F.col("network.country.timezone").alias("country_timezone"),
        F.col("webChannel").alias("web_channel"),
        F.col("rating.average").alias("rating_average"),
        F.when(_episodes().isNotNull(), F.size(_episodes())).cast("int").alias("episode_count"),
    )


def tenure(shows: DataFrame) -> DataFrame:
    """First and last episode air date per show and the span between them.

    span_months counts whole months (one less when the last day of month is before the
    first's), span_rest_days the days left after adding those months to the first date
    (clamped to month end), span_days the days in total.
    """
    dates = F.col("_embedded.episodes.airdate")
    spans = shows.select(
        "id", "name", F.array_min(dates).alias("first_airdate"), F.array_max(dates).alias("last_airdate")
    )
    first, last = F.col("first_airdate"), F.col("last_airdate")
    months = (
        (F.year(last) - F.year(first)) * 12
        + (F.month(last) - F.month(first))
        - F.when(F.dayofmonth(last) < F.dayofmonth(first), 1).otherwise(0)
    ).cast("int")
    return spans.withColumn("span_months", months).select(
        "id", "name", "first_airdate", "last_airdate", "span_months",
        F.datediff(last, F.add_months(first, F.col("span_months"))).cast("int").alias("span_rest_days"),
        F.datediff(last, first).cast("int").alias("span_days"),
    )


def longest_tenure(tenures: DataFrame) -> DataFrame:
    """Every show whose span_days equals the largest span (ties kept)."""
    longest = tenures.agg(F.max("span_days")).scalar()
    return tenures.where(F.col("span_days") == longest).select("id", "name", "span_days")


def network_summary(shows: DataFrame) -> DataFrame:
    """Per network id: smallest name, shows, sorted distinct languages, mean rating."""
    return (
        shows.where(F.col("network.id").isNotNull())
        .groupBy(F.col("network.id").alias("network_id"))
        .agg(
            F.min("network.name").alias("network_name"),
            F.count(F.lit(1)).alias("shows"),
            F.array_sort(F.collect_set("language")).alias("languages"),
            F.avg("rating.average").alias("mean_rating"),
            F.count("rating.average").alias("rated_shows"),
        )
    )


def schedule_days(shows: DataFrame) -> DataFrame:
    """Distinct schedule days, 1-based position of the first Monday, weekend days in order."""
    days = F.col("schedule.days")
    distinct = F.array_distinct(days)
    present = days.isNotNull()
    return shows.select(
        "id",
        F.when(present, F.size(distinct)).cast("int").alias("day_count"),
        F.when(present, F.array_position(days, "Monday")).cast("int").alias("monday_position"),
        F.when(present, F.filter(distinct, lambda d: d.isin("Saturday", "Sunday"))).alias("weekend_days"),
    )


def language_counts(shows: DataFrame) -> DataFrame:
    """Shows per (language, type), nulls grouped, and how many have at least one episode."""
    return shows.groupBy("language", "type").agg(
        F.count(F.lit(1)).alias("shows"),
        F.count_if(F.coalesce(F.size(_episodes()) > 0, F.lit(False))).alias("with_episodes"),
    )


def nest_by_network(shows: DataFrame) -> DataFrame:
    """One row per network id holding its shows as structs sorted by id."""
    return (
        shows.where(F.col("network.id").isNotNull())
        .groupBy(F.col("network.id").alias("network_id"))
        .agg(F.array_sort(F.collect_list(F.struct("id", "name", "premiered"))).alias("shows"))
    )


def weight_increment(updates: DataFrame) -> DataFrame:
    """Add one to each JSON object's integer ``weight``; other values pass through as written.

    Whether a number is an integer is read off its text, so 1.0 stays 1.0. Integers are
    incremented as decimal(38, 0), so no 64-bit overflow can occur; longer ones pass through.
    Bodies that are not complete JSON objects give no row.
    """
    rows = updates.select("update_id", member_text("body", "weight").alias("w")).where("w.is_object")
    text = F.col("w.text")
    starts = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
    kinds = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
    kind = F.when(text.isNull(), "absent").otherwise(F.coalesce(F.try_element_at(kinds, F.substring(text, 1, 1)), F.lit("number")))
    more = F.when(text.rlike("^-?[0-9]+$"), (text.try_cast("decimal(38,0)") + F.lit(1)).try_cast("decimal(38,0)").cast("string"))
    return rows.select(
        "update_id", kind.alias("weight_type"), F.when(text != "null", F.coalesce(more, text)).alias("new_weight")
    )


# --- the document feed -----------------------------------------------------------------

def parsed_feed(updates: DataFrame) -> DataFrame:
    """update_id, received_at, the parsed document ``d`` and why it does not fit (null if it does)."""
    doc = parse_documents("body")
    reason = (
        F.when(~F.coalesce(F.col("_complete"), F.lit(False)), "not complete JSON")
        .when(F.col("d._corrupt_record").isNotNull() | ~texts_fit(F.col("d")), "a field does not fit its declared type")
        .when(F.col("d.id").isNull(), "no numeric id")
    )
    return (
        updates.select("update_id", "received_at", "body", doc.alias("d"), is_complete_json("body").alias("_complete"))
        .withColumn("reason", reason)
        .drop("_complete")
    )


def fitting_documents(parsed: DataFrame) -> DataFrame:
    """The documents of the feed that fit the declared schema, flattened."""
    eps = F.col("d._embedded.episodes")
    return parsed.where(F.col("reason").isNull()).select(
        "update_id",
        "received_at",
        F.col("d.id").alias("id"),
        text_of(F.col("d.name")).alias("name"),
        text_of(F.col("d.status")).alias("status"),
        F.col("d.runtime").alias("runtime"),
        F.col("d.premiered").alias("premiered"),
        F.col("d.weight").alias("weight"),
        F.col("d.rating.average").alias("rating_average"),
        F.col("d.network.id").alias("network_id"),
        F.col("d.updated").alias("updated"),
        F.coalesce(F.size(eps), F.lit(0)).cast("int").alias("episodes"),
    )


def misfit_documents(parsed: DataFrame) -> DataFrame:
    """update_id, received_at, reason and body of each document that does not fit."""
    return parsed.where(F.col("reason").isNotNull()).select("update_id", "received_at", "reason", "body")


def fail_on_misfit(parsed: DataFrame) -> DataFrame:
    """The same rows, raising an error in the executor on the first document that does not fit."""
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("show document "), F.col("update_id").cast("string"), F.lit(": "), F.col("reason"))),
    )
    return parsed.where(F.col("reason").isNull() | check.isNull())


def permissive_documents(updates: DataFrame) -> DataFrame:
    """Every feed row with the fields that fit; incomplete JSON nulls all and keeps its text."""
    parsed = parsed_feed(updates)
    complete = F.col("reason").isNull() | (F.col("reason") != "not complete JSON")

    def field(path: str) -> Column:
        return F.when(complete, F.col(path))

    def text(path: str) -> Column:
        return F.when(complete, text_of(F.col(path)))

    return parsed.select(
        "update_id",
        field("d.id").alias("id"),
        text("d.name").alias("name"),
        text("d.status").alias("status"),
        field("d.runtime").alias("runtime"),
        field("d.premiered").alias("premiered"),
        field("d.weight").alias("weight"),
        field("d.rating.average").alias("rating_average"),
        field("d.network.id").alias("network_id"),
        field("d.updated").alias("updated"),
        F.when(~complete, F.col("body")).alias("corrupt_record"),
    )


# --- catalogue merge -------------------------------------------------------------------

CATALOG_COLUMNS = ("id", "name", "status", "runtime", "weight", "rating_average", "updated", "update_id")


def catalog_rows(shows: DataFrame) -> DataFrame:
    """Catalogue rows from show records; they count as received before every document."""
    return shows.select(
        "id", "name", "status", "runtime", "weight",
        F.col("rating.average").alias("rating_average"),
        "updated",
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def document_rows(documents: DataFrame) -> DataFrame:
    """Catalogue candidates from fitting feed documents."""
    return documents.select(
        "id", "name", "status", "runtime", "weight", "rating_average", "updated", "update_id",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def newest_per_id(candidates: DataFrame) -> DataFrame:
    """One row per id: the greatest ``updated``, then the later received_at (null = earliest),
    then the larger update_id. A grouped maximum of a struct, with map-side partial
    aggregation, so an id with many versions does not gather them in one task."""
    payload = [c for c in candidates.columns if c not in ("id",)]
    ordered = F.struct(
        F.col("updated").alias("_k1"), F.col("received_at").alias("_k2"), F.col("update_id").alias("_k3"),
        *[F.col(c) for c in payload],
    )
    best = candidates.groupBy("id").agg(F.max(ordered).alias("b"))
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in payload])


def episode_air_gaps(shows: DataFrame) -> DataFrame:
    """Per show: distinct dated episodes and the longest gap in days between consecutive dates.

    Runs on each show's own episode list with array functions, so no shuffle is needed. The gap
    is null with fewer than two distinct air dates.
    """
    dates = F.array_sort(F.array_distinct(F.filter(F.col("_embedded.episodes.airdate"), lambda d: d.isNotNull())))
    n = F.size(dates)
    gaps = F.transform(
        F.sequence(F.lit(1), n - 1), lambda i: F.datediff(F.element_at(dates, i + 1), F.element_at(dates, i))
    )
    return shows.select(
        "id",
        F.coalesce(n, F.lit(0)).cast("int").alias("dated_episodes"),
        F.when(n >= 2, F.array_max(gaps)).cast("int").alias("longest_gap_days"),
    )


def feed_changes(shows: DataFrame, parsed: DataFrame) -> DataFrame:
    """What the newest fitting document of each show would change in the catalogue.

    Shows whose catalogue record is newer than all their documents give no row. Genres are compared as
    sets: those that stay, those added and those removed, each in order. See ``parsed_feed``.
    """
    fitting = parsed.where("reason is null")
    version = F.struct(
        F.col("d.updated").alias("updated"), "received_at", "update_id", text_of(F.col("d.status")).alias("status"),
        F.col("d.rating.average").alias("rating"), F.transform("d.genres", text_of).alias("genres"),
    )
    newest = fitting.groupBy(F.col("d.id").alias("id")).agg(F.max(version).alias("new"))
    stored = shows.select(
        "id", F.struct("updated", "status", F.col("rating.average").alias("rating"), "genres").alias("old")
    )

    def distinct(genres: str) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.coalesce(genres, F.array().cast("array<string>")))))

    old, new = distinct("old.genres"), distinct("new.genres")
    wins = F.col("old.updated").isNull() | (F.col("new.updated") >= F.col("old.updated"))
    return newest.join(stored, "id", "left").where(wins).select(
        "id",
        F.col("new.update_id").alias("update_id"),
        F.col("old").isNull().alias("is_new"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        (F.col("new.rating") - F.col("old.rating")).alias("rating_change"),
        F.array_intersect(new, old).alias("genres_kept"),
        F.array_except(new, old).alias("genres_added"),
        F.array_except(old, new).alias("genres_removed"),
    )
