"""Jobs over a partitioned table whose partitions drift from the declared column types: CSV
partitions are typed from their values, Parquet partitions from their stored schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeworks.operators import drift
from lakeworks.operators.file_types import FileLayouts
from lakeworks.sources import storage
from lakeworks.sources.partitioned import balanced


def schema_drift_report(spark: SparkSession, root: str, table_schema: T.StructType, partition_col: str) -> DataFrame:
    """(partition, column_name, partition_type, table_type) for every column whose values in a
    partition do not fit the table's declared type."""
    text = drift.read_text_partitions(spark, root, table_schema.fieldNames(), partition_col)
    return drift.drift_report(drift.partition_types(text, table_schema.fieldNames(), partition_col), table_schema)


def schema_conform(spark: SparkSession, root: str, table_schema: T.StructType, partition_col: str, out: str) -> DataFrame:
    """Read every partition under the declared types.

    Writes the failed conversions per partition and column to ``out/failures`` and a Parquet
    copy of the drifting partitions, converted, to ``out/conformed`` (partitions whose types
    already match are left alone); returns the conformed rows of all partitions.
    """
    text = drift.read_text_partitions(spark, root, table_schema.fieldNames(), partition_col)
    drift.conversion_failures(text, table_schema, partition_col).write.mode("overwrite").parquet(out + "/failures")
    report = drift.drift_report(drift.partition_types(text, table_schema.fieldNames(), partition_col), table_schema)
    report.write.mode("overwrite").parquet(out + "/drift")
    drifting = spark.read.parquet(out + "/drift").select("partition").distinct()
    rows = drift.conform(text, table_schema, partition_col)
    (balanced(rows.join(drifting, "partition", "left_semi"), ["partition"]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("partition").parquet(out + "/conformed"))
    return rows


def conversion_failures(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out + "/failures")



def parquet_schema_drift_report(spark: SparkSession, root: str, table_schema: T.StructType, partition_col: str) -> DataFrame:
    """Partitions of a Parquet table that store a column under another type than declared."""
    return drift.parquet_drift(spark, root, partition_col, table_schema)


def parquet_schema_conform(spark: SparkSession, root: str, table_schema: T.StructType, partition_col: str) -> DataFrame:
    """All partitions of a drifting Parquet table read under the declared types."""
    return drift.conform_parquet(spark, root, partition_col, table_schema)


def parquet_type_repair(spark: SparkSession, root: str, table_schema: T.StructType, partitions: T.StructType, out: str) -> DataFrame:
    """Bring a Parquet table whose files disagree on column types under its declared types.

    Each run writes ``out/differences`` (file, column, stored and declared type), ``out/rows`` (the repaired
    table) and ``out/failures`` (values per file and column that don't convert and became null), each as a new
    version.  Returns the repaired rows as written.
    """
    layouts = FileLayouts(spark, root)
    storage.publish(layouts.differences(table_schema), f"{out}/differences")
    storage.publish(layouts.failures(table_schema), f"{out}/failures")
    rows = balanced(layouts.converted(table_schema, partitions), partitions.names)
    path = storage.publish(rows, f"{out}/rows", partition_by=partitions.names)
    return spark.read.schema(T.StructType(table_schema.fields + partitions.fields)).parquet(path)
