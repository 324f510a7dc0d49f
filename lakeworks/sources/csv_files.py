"""Semicolon-separated CSV: reports with a header and fixed column order, partitioned exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.sources.partitioned import balanced

SEP = ";"


def write_report(report: DataFrame, path: str, sep: str = SEP) -> None:
    """Write a small report as one CSV file with a header line, columns in the frame's order.

    A report has one row per reported key (a few hundred at most), so a single output file
    is the useful shape; nulls are written as empty fields.
    """
    (report.coalesce(1).write.mode("overwrite").option("sep", sep).option("header", True)
        .option("nullValue", "").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_report(spark: SparkSession, path: str, sep: str = SEP) -> DataFrame:
    """Read a report back by its header; all fields as text."""
    return spark.read.option("sep", sep).option("header", True).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sep: str = SEP, quote_all: bool = True) -> None:
    """Export a table as header-carrying CSV partitions ``partition_col=value``."""
    (balanced(df, [partition_col]).write.mode("overwrite").partitionBy(partition_col)
        .option("sep", sep).option("header", True).option("quoteAll", quote_all)
        .option("nullValue", "").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
