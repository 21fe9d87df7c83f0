"""JSON documents whose shape isn't settled: free properties, files of their own, stray fields."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.json_text import members_or_text
from tallyspark.sources.show_documents import is_complete_json, text_of


def event_properties(events: DataFrame, metric: str = "event_properties") -> DataFrame:
    """One row per event and member of its ``props``: name and value, as text.

    Texts lose their quotes and escapes, other values keep their JSON text, and null stays null. A text
    that isn't one complete JSON object gives a row with a null name and the whole text. How many
    there are is reported under ``metric`` as ``broken`` to whoever observes the run, with no extra pass.
    """
    members = events.select("event_id", "ts", "user_id", "event_type", F.inline(members_or_text("props")))
    return members.observe(metric, F.count_if(F.col("name").isNull()).alias("broken"))


def broken_properties(properties: DataFrame) -> DataFrame:
    """The number of property texts that could not be read, per event type."""
    return properties.where("name is null").groupBy("event_type").agg(F.count(F.lit(1)).alias("broken"))


def show_files(files: DataFrame) -> DataFrame:
    """The main fields of each file that holds one show document; see ``read_document_files``.

    ``readable`` is false if a file doesn't hold one complete JSON object; its fields are null then. A
    field that is absent, or whose value is of another type, is null by itself.
    """
    document = F.from_json(
        "body",
        "id long, name variant, updated long, genres array<variant>, _embedded struct<episodes: array<variant>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    readable = is_complete_json("body") & F.col("body").rlike(r"^\s*\{")
    rows = files.select("file_name", readable.alias("readable"), F.when(readable, document).alias("d"))
    genres = F.transform("d.genres", text_of)
    fit = F.forall("d.genres", lambda g: F.coalesce(F.schema_of_variant(g).isin("STRING", "VOID"), F.lit(True)))
    return rows.select(
        "file_name",
        "readable",
        F.col("d.id").alias("id"),
        text_of(F.col("d.name")).alias("name"),
        F.col("d.updated").alias("updated"),
        F.when(fit, genres).alias("genres"),
        F.when(F.col("readable"), F.coalesce(F.size("d._embedded.episodes"), F.lit(0))).cast("int").alias("episodes"),
    )


# --- departures from a saved schema ------------------------------------------------------

def _kind(schema: T.DataType) -> type | tuple[type, ...]:
    """Python types that a parsed JSON value of a Spark type may have."""
    if isinstance(schema, T.StructType):
        return dict
    if isinstance(schema, T.ArrayType):
        return list
    if isinstance(schema, T.BooleanType):
        return bool
    if isinstance(schema, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int
    return (int, float) if isinstance(schema, T.NumericType) else str


def differences(value: object, schema: T.DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """(path, difference) of everything in a parsed JSON value that departs from a schema.

    A path joins field names by dots, also through lists. Nulls fit every type, and nothing below a
    missing, added or retyped value counts.
    """
    if value is None:
        return
    kind = _kind(schema)
    if not isinstance(value, kind) or (isinstance(value, bool) and kind is not bool):
        yield path, "retyped"
    elif isinstance(schema, T.ArrayType):
        for element in value:
            yield from differences(element, schema.elementType, path)
    elif isinstance(schema, T.StructType):
        before = f"{path}." if path else ""
        known = {field.name: field.dataType for field in schema.fields}
        yield from ((before + name, "missing") for name in known if name not in value)
        for name, inner in value.items():
            if name in known:
                yield from differences(inner, known[name], before + name)
            else:
                yield before + name, "added"


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def document_differences(body: str, schema: T.StructType) -> set[tuple[str | None, str]]:
    """The distinct differences of one document, or that it is unreadable."""
    try:
        # Digits don't matter, only whether a number is whole.
        document = json.loads(body, parse_constant=_refuse, parse_int=len, parse_float=lambda text: 0.5)
        if isinstance(document, dict):
            return set(differences(document, schema))
    except (TypeError, ValueError, RecursionError):
        pass
    return {(None, "unreadable")}


def schema_report(documents: DataFrame, key: str, body: str, schema: T.StructType) -> DataFrame:
    """Where JSON documents depart from a schema: path, difference, documents and the first one's key.

    ``difference`` is missing, added or retyped; bodies that aren't one complete JSON object together
    give a row with a null path and ``unreadable``. Each task adds up its own rows before the shuffle.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (own, path, difference)
                for own, text in zip(batch["key"], batch["body"], strict=True)
                for path, difference in document_differences(text, schema)
            ]
            yield pd.DataFrame(rows, columns=["key", "path", "difference"])

    kind = documents.schema[key].dataType.simpleString()
    found = documents.select(F.col(key).alias("key"), F.col(body).alias("body")).mapInPandas(
        compare, f"key {kind}, path string, difference string"
    )
    return found.groupBy("path", "difference").agg(
        F.count(F.lit(1)).alias("documents"), F.min("key").alias(f"first_{key}")
    )
