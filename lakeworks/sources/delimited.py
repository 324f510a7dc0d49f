"""Headerless delimited text (for example pipe-separated benchmark dumps) under a declared schema.

Lines are split on the delimiter with no quoting, so quote characters are data.  A line with the
wrong number of fields goes to a quarantine with its text; one trailing delimiter is accepted.
Every field is converted with ``try_cast``: an empty field or one that does not parse is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_lines(lines: DataFrame, n_fields: int, sep: str = "|") -> DataFrame:
    """(fields, well_formed, line) for each line of a ``value`` text column."""
    fields = F.split(F.col("value"), re.escape(sep), -1)
    trailing = (F.size(fields) == n_fields + 1) & (F.element_at(fields, -1) == "")
    good = (F.size(fields) == n_fields) | trailing
    return lines.select(F.when(trailing, F.slice(fields, 1, n_fields)).otherwise(fields).alias("fields"),
                        good.alias("well_formed"), F.col("value").alias("line"))


def typed_field(text: Column, dt: T.DataType) -> Column:
    value = F.nullif(text, F.lit(""))
    return value if isinstance(dt, T.StringType) else value.try_cast(dt)


def parse(split: DataFrame, schema: T.StructType) -> DataFrame:
    return split.where(F.col("well_formed")).select(
        *[typed_field(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the text files under ``path``."""
    split = split_lines(spark.read.text(path), len(schema.fields), sep)
    return parse(split, schema), split.where(~F.col("well_formed")).select("line")


def write(df: DataFrame, path: str, sep: str = "|", date_format: str = "yyyy-MM-dd") -> None:
    """Write rows as headerless delimited text in column order, nulls as empty fields."""
    def text(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, date_format)
        return F.coalesce(c.cast("string"), F.lit(""))
    df.select(F.concat_ws(sep, *[text(f) for f in df.schema.fields]).alias("value")).write.mode("overwrite").text(path)


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.count(F.lit(1)).alias("lines"))
