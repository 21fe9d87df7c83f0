"""TV show documents: the declared schema, strict and permissive readers, JSON text parsing."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPISODE_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("airdate", T.DateType()),
        T.StructField("airtime", T.StringType()),
        T.StructField("airstamp", T.TimestampType()),
        T.StructField("runtime", T.LongType()),
        T.StructField("image", T.StructType([T.StructField("medium", T.StringType()), T.StructField("original", T.StringType())])),
        T.StructField("summary", T.StringType()),
        T.StructField(
            "_links",
            T.StructType([T.StructField("self", T.StructType([T.StructField("href", T.StringType())]))]),
        ),
    ]
)

# Declared schema of one show document; every field may be null.
SHOW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("runtime", T.LongType()),
        T.StructField("premiered", T.StringType()),
        T.StructField("officialSite", T.StringType()),
        T.StructField(
            "schedule",
            T.StructType([T.StructField("time", T.StringType()), T.StructField("days", T.ArrayType(T.StringType()))]),
        ),
        T.StructField("rating", T.StructType([T.StructField("average", T.DoubleType())])),
        T.StructField("weight", T.LongType()),
        T.StructField(
            "network",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField(
                        "country",
                        T.StructType(
                            [
                                T.StructField("name", T.StringType()),
                                T.StructField("code", T.StringType()),
                                T.StructField("timezone", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("webChannel", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("updated", T.LongType()),
        T.StructField("_embedded", T.StructType([T.StructField("episodes", T.ArrayType(EPISODE_TYPE))])),
    ]
)



def _with_typed_text(kind: T.DataType) -> T.DataType:
    """The type with every string as VARIANT, which still tells text from numbers and objects."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_typed_text(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_typed_text(f.dataType)) for f in kind.fields])
    return kind


# The same document as delivered in a feed: ``premiered`` must be an ISO date there.
FEED_SCHEMA = T.StructType(
    [T.StructField("premiered", T.DateType()) if f.name == "premiered" else f for f in SHOW_SCHEMA.fields]
)
_PARSED_SCHEMA = T.StructType([*_with_typed_text(FEED_SCHEMA).fields, T.StructField("_corrupt_record", T.StringType())])

# Single quotes and the text "NaN" for a number are no JSON.
_JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_documents_strict(
    spark: SparkSession, path: str, schema: T.StructType = SHOW_SCHEMA, multi_line: bool = False
) -> DataFrame:
    """JSON documents under a declared schema; a document that does not fit fails the job.

    By default one document per line; with ``multi_line`` one (possibly indented) document per
    file, which Spark cannot split, so each file is read by one task.
    """
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", dateFormat="yyyy-MM-dd", multiLine=str(multi_line).lower())
        .json(path)
    )


def check_documents(df: DataFrame) -> None:
    """Parse every field of every document once, so that a strict reader fails on any misfit.

    Spark converts only the fields a query uses; hashing all columns makes it convert all.
    """
    df.agg(F.max(F.xxhash64(*df.columns))).collect()


def parse_documents(body: Column | str) -> Column:
    """Struct of the feed schema parsed from JSON text, with text fields as VARIANT (see ``text_of``).

    Misfit fields are null, with the document in ``_corrupt_record``; of a repeated key the last
    value counts. Text fields hold whatever value the document has; ``texts_fit`` checks them.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, _PARSED_SCHEMA, _JSON_OPTIONS)


def text_of(value: Column) -> Column:
    """The text of a parsed text field, null if the document has a value of another type there."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def texts_fit(value: Column, kind: T.DataType = FEED_SCHEMA) -> Column:
    """True when every text field of a parsed document is text, null or absent."""
    if isinstance(kind, T.StringType):
        return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.forall(value, lambda v: texts_fit(v, kind.elementType)), F.lit(True))
    if isinstance(kind, T.StructType):
        return reduce(and_, [texts_fit(value.getField(f.name), f.dataType) for f in kind.fields], F.lit(True))
    return F.lit(True)


def is_complete_json(body: Column | str) -> Column:
    """True when the text is one complete JSON value with nothing after it.

    The text becomes the first element of an array that ends with a hash of the text. Anything after
    the value, or a value cut short, leaves an array without that end.
    """
    b = F.col(body) if isinstance(body, str) else body
    end = F.xxhash64(b).cast("string")
    both = F.from_json(F.concat(F.lit("["), b, F.lit(","), end, F.lit("]")), "array<string>", _JSON_OPTIONS)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == end), F.lit(False))
