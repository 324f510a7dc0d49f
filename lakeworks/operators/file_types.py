"""Parquet tables whose files store columns under different types, even within one partition.

Executors read the footer of every file; no data page is opened for that.  Files with equal columns share a
layout.  Each layout is then scanned under its own types and converted to the declared ones, and the scans are
united by column name.  The driver keeps one path per file, as it does for any scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import ship_package, stored
from lakeworks.sources.storage import open_on_worker

REPORT = "path string, column_name string, file_type string, table_type string"
FAILURES = "path string, column_name string, failed bigint"


def _footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        layouts = []
        for path in batch["path"]:
            with open_on_worker(path) as file:
                columns = pq.ParquetFile(file).metadata.schema
                found = [columns.column(i) for i in range(len(columns))]
            layouts.append("\n".join(f"{c.path} {c.physical_type} {c.logical_type}" for c in found))
        yield pd.DataFrame({"path": batch["path"], "layout": layouts})


class FileLayouts:
    """The files below ``root`` and the schema of each layout that occurs among them."""

    def __init__(self, spark: SparkSession, root: str):
        ship_package(spark)
        self.spark, self.root = spark, root
        listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", "*.parquet").load(root).select("path"))
        tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
        footers = listed.repartition(tasks, "path").mapInPandas(_footers, "path string, layout string")
        self.files = stored(footers.select("path", F.xxhash64("layout").alias("layout")))
        self.paths: dict[int, list[str]] = {}
        for path, layout in self.files.collect():
            self.paths.setdefault(layout, []).append(path)
        self.schemas = {layout: spark.read.parquet(paths[0]).schema for layout, paths in self.paths.items()}

    def differences(self, declared: T.StructType) -> DataFrame:
        """(path, column_name, file_type, table_type) of columns stored under another type than declared.

        ``file_type`` is null where the file lacks the column.
        """
        rows = []
        for layout, schema in self.schemas.items():
            kinds = {f.name: f.dataType for f in schema}
            rows += [(layout, f.name, kinds[f.name].simpleString() if f.name in kinds else None, f.dataType.simpleString())
                     for f in declared if kinds.get(f.name) != f.dataType]
        found = self.spark.createDataFrame(rows, REPORT.replace("path string", "layout bigint"))
        return self.files.join(F.broadcast(found), "layout").drop("layout")

    def _scan(self, layout: int, partitions: T.StructType) -> DataFrame:
        own = [f for f in self.schemas[layout] if f.name not in partitions.names]
        reader = self.spark.read.schema(T.StructType(own + partitions.fields)).option("basePath", self.root)
        return reader.parquet(*self.paths[layout])

    def converted(self, declared: T.StructType, partitions: T.StructType) -> DataFrame:
        """Every row of every file under the declared types, then the partition columns.

        Columns are matched by name.  Missing columns and values that don't convert are null.
        """
        scans = [self._scan(layout, partitions) for layout in self.paths]
        parts = [scan.select(*[_as_declared(scan, f).alias(f.name) for f in declared], *partitions.names) for scan in scans]
        empty = self.spark.createDataFrame([], T.StructType(declared.fields + partitions.fields))
        return reduce(DataFrame.unionByName, parts) if parts else empty

    def failures(self, declared: T.StructType) -> DataFrame:
        """(path, column_name, failed): how many values of a file don't convert.  Reads only columns whose type differs."""
        out = self.spark.createDataFrame([], FAILURES)
        for layout, schema in self.schemas.items():
            kinds = {f.name: f.dataType for f in schema}
            changed = [f for f in declared if f.name in kinds and kinds[f.name] != f.dataType]
            if not changed:
                continue
            scan = self._scan(layout, T.StructType())
            lost = [F.count_if(F.col(f.name).isNotNull() & _as_declared(scan, f).isNull()).alias(f.name) for f in changed]
            counts = scan.groupBy(F.col("_metadata.file_path").alias("path")).agg(*lost)
            named = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("failed")) for f in changed])
            out = out.unionByName(counts.select("path", F.explode(named).alias("c")).select("path", "c.*"))
        return out.where("failed > 0")


def _as_declared(scan: DataFrame, field: T.StructField) -> Column:
    """The column under its declared type; null where the file lacks it or no conversion between the types exists."""
    missing = F.lit(None).cast(field.dataType)
    if field.name not in scan.columns:
        return missing
    value = F.col(f"`{field.name}`").try_cast(field.dataType)
    try:
        scan.select(value)
    except AnalysisException:
        return missing
    return value
