"""Profile of any table: how full its columns are and what range their values have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_digits(value: Column, kind: T.DataType) -> Column:
    """A value as text, fractional numbers without an exponent where 38 digits hold them."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        digits = F.regexp_replace(value.try_cast("decimal(38,15)").cast("string"), r"\.?0+$", "")
        exact = F.when(digits.try_cast("double") == value.cast("double"), digits)
        return F.coalesce(exact, value.cast("string"))
    return value.cast("string")


def profile_every_column(df: DataFrame) -> DataFrame:
    """column_name, count, nulls, mean, stddev, min and max of each column, in one pass.

    Mean and sample standard deviation are for numbers, minimum and maximum for all that can be
    ordered, written as text. Texts compare in code-point order, also where they look like numbers.
    The statistics of a column without values are null.
    """
    parts = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        number = isinstance(field.dataType, T.NumericType)
        ordered = not isinstance(field.dataType, (T.MapType, T.VariantType))
        nothing, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
        parts.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(column).alias("count"),
            (F.count(F.lit(1)) - F.count(column)).alias("nulls"),
            (F.avg(column.cast("double")) if number else nothing).alias("mean"),
            (F.stddev_samp(column.cast("double")) if number else nothing).alias("stddev"),
            (plain_digits(F.min(column), field.dataType) if ordered else no_text).alias("min"),
            (plain_digits(F.max(column), field.dataType) if ordered else no_text).alias("max"),
        ))
    return df.agg(F.array(*parts).alias("columns")).select(F.inline("columns"))
