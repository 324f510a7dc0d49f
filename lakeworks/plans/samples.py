"""Benchmark sample reports over ``run_samples``: measurement lists and truncated-mean pivots,
exported as ';'-separated CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import samples
from lakeworks.sources import csv_files
from lakeworks.sources.tables import job_dir, load


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "run_samples")


def measurement_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered list of durations per experiment, memory size, method, item size and shape."""
    return samples.measurement_lists(_samples(spark, data_dir))


def measurement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample with its position in its group's ordered list (the long form)."""
    return samples.measurement_series(_samples(spark, data_dir))


def cold_start_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Truncated mean start-up time per memory size and client method, exported as CSV."""
    report = samples.cold_start_report(_samples(spark, data_dir))
    path = out or job_dir(spark, "cold_start_report", data_dir) + "/report"
    csv_files.write_report(report, path)
    return report


def large_item_read_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Truncated mean read and parse times per memory size and item size, shape and method."""
    report = samples.large_item_report(_samples(spark, data_dir))
    path = out or job_dir(spark, "large_item_read_report", data_dir) + "/report"
    csv_files.write_report(report, path)
    return report


def csv_report_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the cold-start report as ';' CSV and return it read back through its header."""
    path = out or job_dir(spark, "csv_report_export", data_dir) + "/report"
    csv_files.write_report(samples.cold_start_report(_samples(spark, data_dir)), path)
    back = csv_files.read_report(spark, path)
    return back.select("memorySize", F.col("client").cast("bigint"), F.col("resource").cast("bigint"))


# Reference SQL for DuckDB over tables registered under their names.
MEASUREMENT_LISTS_SQL = """
SELECT experiment, memory_size, test_method, item_size_kb, item_shape,
       CAST(coalesce(list(duration_ms ORDER BY recorded_at, sample_id) FILTER (WHERE duration_ms IS NOT NULL), []) AS BIGINT[]) AS samples,
       CAST(count(duration_ms) AS BIGINT) AS sample_count
FROM run_samples GROUP BY ALL
"""
MEASUREMENT_SERIES_SQL = """
SELECT experiment, memory_size, test_method, item_size_kb, item_shape,
       row_number() OVER (PARTITION BY experiment, memory_size, test_method, item_size_kb, item_shape
                          ORDER BY recorded_at, sample_id) - 1 AS position, duration_ms
FROM run_samples WHERE duration_ms IS NOT NULL
"""
COLD_START_SQL = """
SELECT memory_size AS memorySize,
  CAST(trunc(sum(duration_ms) FILTER (WHERE test_method = 'client') / count(duration_ms) FILTER (WHERE test_method = 'client')) AS BIGINT) AS client,
  CAST(trunc(sum(duration_ms) FILTER (WHERE test_method = 'resource') / count(duration_ms) FILTER (WHERE test_method = 'resource')) AS BIGINT) AS resource
FROM run_samples WHERE experiment = 'init' GROUP BY memory_size
"""


def _large_item_sql() -> str:
    cols = []
    for label in samples.large_item_labels():
        if label.startswith("DESERIALIZE_"):
            cond = f"test_method = 'deserialize' AND item_shape = '{label.split('_', 1)[1]}'"
        else:
            size, shape, letter = label.split("_")
            method = "client" if letter == "C" else "resource"
            cond = f"test_method = '{method}' AND item_size_kb = {size[:-2]} AND item_shape = '{shape}'"
        cols.append(f"CAST(trunc(sum(duration_ms) FILTER (WHERE {cond}) / count(duration_ms) FILTER (WHERE {cond})) AS BIGINT) AS \"{label}\"")
    return ("SELECT memory_size AS memorySize, " + ", ".join(cols)
            + " FROM run_samples WHERE experiment = 'large_items' GROUP BY memory_size")


LARGE_ITEM_SQL = _large_item_sql()
