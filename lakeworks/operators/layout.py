"""Physical layout of Parquet tables: clustered writes, row-group statistics and skipping.

A clustered write range-partitions the rows on the sort columns and sorts inside each
partition, so every file covers a narrow key range and row groups of a fixed row count carry
tight min/max statistics.  ``skipping_report`` predicts, from those statistics alone, how many
row groups each filter must read under a given ordering.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import ship_package, stored
from lakeworks.sources.storage import open_on_worker

ROW_COUNT_LIMIT = "parquet.block.row.count.limit"
MICROS = "TIMESTAMP_MICROS"


def clustered_write(df: DataFrame, path: str, sort_columns: list[str], group_rows: int = 200_000,
                    files: int | None = None) -> None:
    """Write ``df`` globally ordered by ``sort_columns`` in row groups of ``group_rows`` rows.

    Timestamps are stored as microsecond instants so that their min/max statistics are usable.
    """
    spark = df.sparkSession
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    spark.conf.set(key, MICROS)
    try:
        ordered = df.repartitionByRange(files, *sort_columns) if files else df.repartitionByRange(*sort_columns)
        (ordered.sortWithinPartitions(*sort_columns).write.mode("overwrite")
            .option(ROW_COUNT_LIMIT, str(group_rows)).parquet(path))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _ranged(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` dealt into sorted ranges of ``order``, with range ``_pid`` and increasing ``_mid``.

    Range boundaries are sampled anew in each run of a plan, so the result is stored once and all
    counts and numbers come from that copy.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))


def global_row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Number rows 0.. in a total order without pulling them into one partition.

    Each row gets its place in its sorted range plus the number of rows in earlier ranges; the only
    single-partition step works on one row per range.
    """
    ranged = _ranged(df, order)
    pieces = ranged.groupBy(F.col("_pid").alias("_p")).agg(F.min("_mid").alias("_start"), F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    out = ranged.join(F.broadcast(offsets), F.col("_pid") == F.col("_p"))
    return out.select(*df.columns, (F.col("_offset") + F.col("_mid") - F.col("_start")).alias(name))


def group_row_index(df: DataFrame, groups: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 0.. within each group in ``order``, even when one group holds most rows.

    Rows are dealt into ranges of (groups, order), so a large group is split across many tasks.
    Each range holds one run of a group; prefix sums over earlier ranges give each run its offset.
    """
    marked = _ranged(df, [*[F.col(g) for g in groups], *order])
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    gkeys = [f"_g{i}" for i in range(len(groups))]
    pieces = (marked.select(F.col("_pid").alias("_p"), F.col("_mid"), *renamed)
              .groupBy("_p", *gkeys).agg(F.min("_mid").alias("_start"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*gkeys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    cond = [F.col("_pid") == F.col("_p")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, gkeys)]
    j = marked.join(pieces, cond)
    return j.select(*df.columns, (F.col("_offset") + F.col("_mid") - F.col("_start")).alias(name))


def group_bounds(df: DataFrame, order: list[Column], group_rows: int, columns: list[str]) -> DataFrame:
    """Min and max (nulls ignored) of ``columns`` for consecutive groups of ``group_rows`` rows."""
    indexed = global_row_index(df, order)
    grouped = indexed.withColumn("group_id", F.expr(f"row_index div {int(group_rows)}"))
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return grouped.groupBy("group_id").agg(*aggs)


def may_equal(col: str, value) -> Column:
    lo, hi = F.col(f"{col}_min"), F.col(f"{col}_max")
    return F.coalesce((lo <= F.lit(value)) & (hi >= F.lit(value)), F.lit(False))


def may_be_in(col: str, values: list) -> Column:
    out = F.lit(False)
    for v in values:
        out = out | may_equal(col, v)
    return out


def may_be_at_most(col: str, bound) -> Column:
    return F.coalesce(F.col(f"{col}_min") <= F.lit(bound), F.lit(False))


def skipping_counts(bounds: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Per predicate, the number of groups and how many of them must be read."""
    return bounds.select(
        F.count(F.lit(1)).alias("groups_total"),
        *[F.count_if(p).alias(f"read_{i}") for i, p in enumerate(predicates.values())],
    ).select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("predicate"), F.col("groups_total"), F.col(f"read_{i}").cast("bigint").alias("groups_read"))
            for i, name in enumerate(predicates)
        ])).alias("r")
    ).select("r.*")


ROWGROUP_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_group", T.IntegerType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("total_byte_size", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("physical_type", T.StringType()),
    T.StructField("logical_type", T.StringType()),
    T.StructField("compressed_bytes", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
])


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bytes):
        try:
            return v.decode("utf-8")
        except UnicodeDecodeError:
            return v.hex()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, Decimal):
        return str(v)
    return str(v)


def _footer_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        rows = []
        for uri in batch["path"]:
            with open_on_worker(uri) as fh:
                meta = pq.ParquetFile(fh).metadata
            for g in range(meta.num_row_groups):
                rg = meta.row_group(g)
                for c in range(rg.num_columns):
                    col = rg.column(c)
                    st = col.statistics if col.is_stats_set else None
                    has = st is not None and st.has_min_max
                    rows.append((uri, g, rg.num_rows, rg.total_byte_size, col.path_in_schema, col.physical_type,
                                 str(st.logical_type) if st is not None else None, col.total_compressed_size,
                                 st.null_count if st is not None and st.has_null_count else None,
                                 _text(st.min) if has else None, _text(st.max) if has else None))
        yield pd.DataFrame(rows, columns=ROWGROUP_SCHEMA.fieldNames())


def rowgroup_stats(spark: SparkSession, path: str) -> DataFrame:
    """One row per (file, row group, column) of the Parquet files under ``path``.

    Files are listed by Spark (no content read) and each task opens only the footers of its
    files, so the work spreads over the cluster and no data pages are read.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path"))
    return files.repartition(max(1, spark.sparkContext.defaultParallelism), "path").mapInPandas(_footer_rows, ROWGROUP_SCHEMA)
