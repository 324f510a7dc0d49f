"""Benchmark samples: ordered measurement lists and truncated-mean pivot reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ["experiment", "memory_size", "test_method", "item_size_kb", "item_shape"]
SIZES = [4, 64, 128, 256, 400]
SHAPES = ["FLAT", "NESTED"]
METHOD_LETTERS = {"client": "C", "resource": "R"}


def measurement_lists(samples: DataFrame) -> DataFrame:
    """One list per group of the non-null durations ordered by (recorded_at, sample_id).

    The list is the result itself, so each group's durations end in one row; only the three
    sort fields travel with each duration and nulls are dropped before the shuffle.
    """
    entry = F.when(F.col("duration_ms").isNotNull(), F.struct("recorded_at", "sample_id", "duration_ms"))
    out = samples.groupBy(*GROUP).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return out.select(*GROUP, F.transform("entries", lambda e: e["duration_ms"]).cast("array<bigint>").alias("samples"),
                      F.size("entries").cast("bigint").alias("sample_count"))


def measurement_series(samples: DataFrame) -> DataFrame:
    """Long form of the measurement lists: one row per non-null duration with its position in
    its group's (recorded_at, sample_id) order.  A group holding most samples is numbered by
    many tasks, so this form scales where one list per group cannot."""
    from lakeworks.operators.layout import group_row_index

    rows = samples.where(F.col("duration_ms").isNotNull()).select(*GROUP, "recorded_at", "sample_id", "duration_ms")
    numbered = group_row_index(rows, GROUP, [F.col("recorded_at"), F.col("sample_id")])
    return numbered.select(*GROUP, F.col("position").cast("bigint"), "duration_ms")


def truncated_mean(c: Column) -> Column:
    """Mean of the non-null values truncated toward zero; null when there are none."""
    s, n = F.sum(c), F.count(c)
    return F.when(n > 0, ((s - s % n) / n).cast("bigint"))


def cold_start_report(samples: DataFrame) -> DataFrame:
    """Per memory size of the 'init' experiment, the truncated mean per client method."""
    init = samples.where(F.col("experiment") == "init")
    out = init.groupBy(F.col("memory_size").alias("memorySize")).pivot("test_method", ["client", "resource"]) \
        .agg(truncated_mean(F.col("duration_ms")))
    return out.select("memorySize", F.col("client").cast("bigint"), F.col("resource").cast("bigint"))


def large_item_labels() -> list[str]:
    labels = [f"{s}KB_{h}_{m}" for s in SIZES for h in SHAPES for m in ("C", "R")]
    return labels + [f"DESERIALIZE_{h}" for h in SHAPES]


def large_item_report(samples: DataFrame) -> DataFrame:
    """Per memory size of the 'large_items' experiment, one truncated mean per size, shape and
    method, plus deserialisation per shape over all sizes."""
    li = samples.where(F.col("experiment") == "large_items")
    letter = F.when(F.col("test_method") == "client", "C").when(F.col("test_method") == "resource", "R")
    label = (F.when(F.col("test_method") == "deserialize", F.concat(F.lit("DESERIALIZE_"), F.col("item_shape")))
             .otherwise(F.concat(F.col("item_size_kb").cast("string"), F.lit("KB_"), F.col("item_shape"), F.lit("_"), letter)))
    labels = large_item_labels()
    out = li.withColumn("label", label).groupBy(F.col("memory_size").alias("memorySize")).pivot("label", labels) \
        .agg(truncated_mean(F.col("duration_ms")))
    return out.select("memorySize", *[F.col(f"`{x}`").cast("bigint").alias(x) for x in labels])
