"""Schema drift in partitioned CSV tables: per-partition column types and conforming reads.

Every partition is read once as text.  Per (partition, column) the value kinds are counted
with conditional aggregates, which Spark combines map-side, so a partition holding most rows
is no hot spot.  The table's declared types win: conforming is one ``try_cast`` per field.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.file_types import FileLayouts

INT_TEXT = r"^\s*[+-]?\d+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def type_name(dt: T.DataType) -> str:
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    return "string"


def read_text_partitions(spark: SparkSession, root: str, columns: list[str], partition_col: str, sep: str = ";") -> DataFrame:
    """All partitions of a header-carrying CSV table with every field as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField(partition_col, T.StringType())])
    return (spark.read.schema(schema).option("sep", sep).option("header", True).option("nullValue", "")
            .option("emptyValue", "").option("basePath", root).csv(root))


def partition_types(text: DataFrame, columns: list[str], partition_col: str) -> DataFrame:
    """(partition, column_name, partition_type): 'unknown' when every value is empty, else the
    narrowest of int, double and string that fits all non-empty values."""
    aggs = []
    for c in columns:
        v = F.trim(F.col(c))
        present = v.isNotNull() & (v != "")
        aggs += [F.count_if(present).alias(f"{c}__n"), F.count_if(present & v.rlike(INT_TEXT)).alias(f"{c}__i"),
                 F.count_if(present & v.rlike(DECIMAL_TEXT)).alias(f"{c}__d")]
    counts = text.groupBy(partition_col).agg(*aggs)
    per_col = [F.struct(F.lit(c).alias("column_name"),
                        F.when(F.col(f"{c}__n") == 0, "unknown").when(F.col(f"{c}__i") == F.col(f"{c}__n"), "int")
                        .when(F.col(f"{c}__d") == F.col(f"{c}__n"), "double").otherwise("string").alias("partition_type"))
               for c in columns]
    return counts.select(F.col(partition_col).alias("partition"), F.explode(F.array(*per_col)).alias("t")).select("partition", "t.*")


def drift_report(types: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Rows whose partition type differs from the declared table type."""
    declared = [(f.name, type_name(f.dataType)) for f in table_schema.fields]
    table = types.sparkSession.createDataFrame(declared, "column_name string, table_type string")
    return types.join(table, "column_name").where(F.col("partition_type") != F.col("table_type")) \
        .select("partition", "column_name", "partition_type", "table_type")


def conform(text: DataFrame, table_schema: T.StructType, partition_col: str) -> DataFrame:
    """Fields converted to the declared types; empty or unconvertible values become null."""
    cols = [F.nullif(F.trim(F.col(f.name)), F.lit("")).try_cast(f.dataType).alias(f.name)
            if not isinstance(f.dataType, T.StringType) else F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            for f in table_schema.fields]
    return text.select(F.col(partition_col).alias("partition"), *cols)


def conversion_failures(text: DataFrame, table_schema: T.StructType, partition_col: str) -> DataFrame:
    """Per partition and column, how many non-empty values failed to convert."""
    aggs = []
    for f in table_schema.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        v = F.nullif(F.trim(F.col(f.name)), F.lit(""))
        aggs.append(F.count_if(v.isNotNull() & v.try_cast(f.dataType).isNull()).alias(f.name))
    counts = text.groupBy(F.col(partition_col).alias("partition")).agg(*aggs)
    names = [f.name for f in table_schema.fields if not isinstance(f.dataType, T.StringType)]
    return counts.select("partition", F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("failed")) for n in names])).alias("x")) \
        .select("partition", "x.*").where(F.col("failed") > 0)


def parquet_drift(spark: SparkSession, root: str, partition_col: str, table_schema: T.StructType) -> DataFrame:
    """(partition, column_name, partition_type, table_type) where a Parquet partition has files that
    store a column under another type than the table declares (matched by name)."""
    found = FileLayouts(spark, root).differences(table_schema).where("file_type IS NOT NULL")
    partition = F.regexp_extract("path", f"/{re.escape(partition_col)}=([^/]*)/", 1)
    return found.select(partition.alias("partition"), "column_name", F.col("file_type").alias("partition_type"), "table_type").distinct()


def conform_parquet(spark: SparkSession, root: str, partition_col: str, table_schema: T.StructType) -> DataFrame:
    """Read a Parquet table whose files store columns under different types; values that do not
    convert and missing columns are null."""
    partition = T.StructType([T.StructField(partition_col, T.StringType())])
    rows = FileLayouts(spark, root).converted(table_schema, partition)
    return rows.select(F.col(partition_col).alias("partition"), *table_schema.names)
