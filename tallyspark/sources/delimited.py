"""Delimited text in and out: single-file reports, typed reads under declared schemas."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Writer options that keep text exactly as stored: no trimming of outer spaces.
_KEEP_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_single_file(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    order: Sequence[Column | str] = (),
    quote: str | None = None,
) -> None:
    """Replace ``path`` with a folder holding one delimited file, rows in ``order``.

    Everything upstream runs in parallel; only the final sort and write happen in one task,
    which is what a single output file requires. Meant for reports, not for fact tables.
    """
    single = df.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    writer = single.write.mode("overwrite").options(sep=sep, header=str(header).lower(), **_KEEP_TEXT)
    if quote is not None:
        writer = writer.option("quote", quote)
    writer.csv(path)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    sep: str = ",",
    header: bool = True,
    quote: str | None = None,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited text under a declared schema, keeping outer spaces of text fields.

    With ``multi_line`` quoted fields may hold line breaks; each file is then read by one task, so
    large deliveries should come as many files. Further ``options`` go to Spark's reader.
    """
    reader = spark.read.schema(schema).options(
        sep=sep, header=str(header).lower(), multiLine=str(multi_line).lower(), **_KEEP_TEXT, **options
    )
    if quote is not None:
        reader = reader.option("quote", quote)
    return reader.csv(path)


def read_header(spark: SparkSession, path: str, sep: str = ",", quote: str | None = None) -> list[str]:
    """Column names of a delimited file or folder, taken from its header line.

    A byte-order mark in front of the first name is removed. Only the header line is read.
    """
    reader = spark.read.options(sep=sep, header="true")
    if quote is not None:
        reader = reader.option("quote", quote)
    return [name.lstrip("﻿") for name in reader.csv(path).columns]


def read_delimited_as_text(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str],
    sep: str = ",",
    quote: str | None = None,
    header: bool = True,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited files with every listed column as a string, for validation before typing.

    The names come from the caller (normally the file's own header, see ``read_header``) so a
    byte-order mark or a different column order cannot shift values between columns.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return read_delimited(spark, path, schema, sep=sep, header=header, quote=quote, multi_line=multi_line, **options)


def files_by_header(
    spark: SparkSession, path: str, sep: str = ",", quote: str | None = None, multi_line: bool = False
) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files of a delivery under the columns that their own header lines name, in file order.

    Beside the columns stands whether rows of these files may have more fields. A line has at most one field
    more than separators, quoted ones included; with ``multi_line`` rows go beyond a line, so any file may.
    One job finds the first line of every file that isn't blank; files without one are left out.
    """
    lines, at_start = spark.read.text(path).where("trim(value) <> ''"), F.col("_metadata.file_block_start") == 0
    separators = F.octet_length("value") - F.octet_length(F.replace("value", F.lit(sep), F.lit("")))
    if multi_line:
        lines, separators = lines.where(at_start), F.lit(0)
    # The start of a file is read by one task from front to back, so the first line seen is the first. With a set of
    # the few counts, unlike their maximum, Spark aggregates by hash and doesn't sort the lines.
    first = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.first(F.when(at_start, F.col("value")), ignorenulls=True).alias("line"), F.collect_set(separators).alias("counts")
    )
    found: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file, line, counts in sorted(first.where("line is not null").collect()):
        header = next(csv.reader([line.lstrip("\ufeff")], delimiter=sep, quotechar=quote or '"'))
        found.setdefault((tuple(header), multi_line or max(counts) >= len(header)), []).append(unquote(file))
    return found


def read_delivery(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    quote: str | None = None,
    multi_line: bool = False,
    required: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """All files of a folder as text, each read by its own header and stacked by column name.

    A column that only some files have is null in the others. A row with more fields than its header
    names has its whole text in the last column, ``surplus``, which is null in all other rows; with
    ``multi_line`` Spark does not keep that text, and the first extra field stands there. Fails when
    a file lacks a ``required`` column.
    """
    frames = []
    for (header, longer), files in files_by_header(spark, path, sep=sep, quote=quote, multi_line=multi_line).items():
        require_columns(header, required, path)
        # The reader keeps the text of a row whose number of fields is not that of the schema.
        beyond = ["_next", "_corrupt_record"] if longer else []
        rows = read_delimited_as_text(
            spark, files, [*header, *beyond], sep=sep, quote=quote, multi_line=multi_line, **options
        )
        # Where no row can be longer, Spark knows that surplus is null and doesn't read the files to look for it.
        surplus = F.when(F.col("_next").isNotNull(), F.coalesce("_corrupt_record", "_next")) if longer else F.lit(None)
        frames.append(rows.select(*[F.col(f"`{c}`") for c in header], surplus.cast("string").alias("surplus")))
    if not frames:
        raise ValueError(f"{path}: no file with a header")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.select(*[F.col(f"`{c}`") for c in stacked.columns if c != "surplus"], "surplus")


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def find_types(df: DataFrame) -> dict[str, str | None]:
    """The narrowest of bigint, double and string that holds every value of each text column.

    All values count, so one text among numbers makes its column a string. So do numbers that are
    beyond the range of the type and would come back changed. A column without values has no type.
    """
    checks = []
    for name in df.columns:
        value = F.col(f"`{name}`")
        size, digits = F.abs(value.try_cast("double")), value.rlike(WHOLE_NUMBER)
        exact = F.when(digits, size < 2.0**53).otherwise(size < float("inf"))
        checks.append(F.struct(
            F.count(value).alias("values"),
            F.count_if(digits & value.try_cast("bigint").isNotNull()).alias("whole"),
            F.count_if(value.rlike(NUMBER) & exact).alias("numbers"),
        ))

    def narrowest(values: int, whole: int, numbers: int) -> str | None:
        if not values:
            return None
        return "bigint" if whole == values else "double" if numbers == values else "string"

    return {name: narrowest(*counts) for name, counts in zip(df.columns, df.agg(F.array(*checks)).first()[0], strict=True)}


def read_undeclared(spark: SparkSession, path: str, sep: str = ",", quote: str = '"') -> DataFrame:
    """All files of a delivery whose columns nobody has declared, typed by all of their values.

    Every file is read by its own header. Empty fields are null and quoted empty ones are empty texts;
    a doubled quote stands for one, and quoted texts may hold line breaks. Fields beyond a header come
    back in ``surplus``, a column that is there only if some row has such fields.
    """
    nothing = f"null-{uuid.uuid4().hex}"  # no text of the delivery, so that only empty fields are null
    rows = read_delivery(
        spark, path, sep=sep, quote=quote, multi_line=True, escape=quote, nullValue=nothing, emptyValue="", lineSep="\n"
    )
    types = find_types(rows)
    if types["surplus"] is None:
        del types["surplus"]
    return rows.select([F.col(f"`{name}`").cast(kind or "string").alias(name) for name, kind in types.items()])


def require_columns(found: Sequence[str], required: Sequence[str], where: str) -> None:
    """Fail, naming the input and the column, when a required column is absent."""
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"{where}: required column(s) missing: {', '.join(missing)}")
