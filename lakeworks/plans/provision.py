"""Provisioning a benchmark database from raw delimited text, and ad hoc SQL over it.

Each raw table is declared over its text files with a fixed schema (nothing is staged or
copied), converted once to Parquet (orders by year/month of the order date, lineitem by
ship_year/ship_month), registered in the catalog, and counted for a row-count manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources import delimited, partitioned, storage


@dataclass
class TableSpec:
    name: str
    schema: T.StructType
    partition_date: str | None = None
    partition_names: tuple[str, str] = ("year", "month")
    raw_path: str = ""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def provision(spark: SparkSession, database: str, location: str, specs: list[TableSpec], drop_raw: bool = False) -> DataFrame:
    """Create the database, declare raw tables, convert each once to Parquet, report counts.

    Malformed lines are kept in ``quarantine/<table>`` and the counts in ``manifest`` below ``location``.
    """
    db = _quote(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location.rstrip('/')}/_database'")
    manifest = []
    for spec in specs:
        raw_table = f"{db}.{_quote(spec.name + '_raw')}"
        ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {raw_table} ({ddl}) USING csv "
                  f"OPTIONS (path '{spec.raw_path}', sep '|', quote '', header 'false', mode 'PERMISSIVE')")
        rows, malformed = delimited.read(spark, spec.raw_path, spec.schema)
        malformed.write.mode("overwrite").parquet(f"{location.rstrip('/')}/quarantine/{spec.name}")
        target = f"{location.rstrip('/')}/{spec.name}"
        parts: list[str] = []
        if spec.partition_date:
            y, m = spec.partition_names
            rows = rows.withColumns({y: F.year(spec.partition_date), m: F.month(spec.partition_date)})
            parts = [y, m]
            rows = partitioned.balanced(rows, parts)
        storage.write_once(rows, target, parts)
        table = f"{db}.{_quote(spec.name)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{target}'")
        if parts:
            spark.sql(f"MSCK REPAIR TABLE {table}")
        if drop_raw:
            spark.sql(f"DROP TABLE IF EXISTS {raw_table}")
        raw_rows = spark.read.text(spec.raw_path).count()
        converted = spark.table(table)
        n = converted.count()
        pc = converted.select(*parts).distinct().count() if parts else 0
        manifest.append((spec.name, raw_rows, n, pc))
    counts = spark.createDataFrame(manifest, "table_name string, raw_rows bigint, converted_rows bigint, partition_count bigint")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{location.rstrip('/')}/manifest")
    return counts


def run_sql(spark: SparkSession, query: str, database: str | None = None, args: dict | None = None,
            save_to: str | None = None) -> DataFrame:
    """Run caller-supplied SQL, optionally in ``database`` and with named parameters; when
    ``save_to`` is given the result is written there as Parquet and read back.  The session stays in its database."""
    before = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        result = spark.sql(query, args=args or None)
    finally:
        spark.catalog.setCurrentDatabase(before)
    if save_to:
        result.write.mode("overwrite").parquet(save_to)
        return spark.read.parquet(save_to)
    return result
