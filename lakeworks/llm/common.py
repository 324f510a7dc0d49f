"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import ship_package
from lakeworks.sources.tables import work_root

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The files go to the folder named by ``spark.checkpoint.dir``, which all executors share, so
    the loss of an executor does not lose them.
    """
    sc = df.sparkSession.sparkContext
    ship_package(df.sparkSession)
    if not sc.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as a compressed Parquet table: a fraction of the size when rows are many."""
    spark = df.sparkSession
    ship_package(spark)
    path = f"{work_root(spark)}/corpus/{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unit_hash(*cols: Column, seed: int = 0) -> Column:
    """A number in (0, 1) that depends only on the column values and the seed."""
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``rows`` rows of ``df`` chosen by a hash of ``key``.  Keys alone are sorted; whole rows are read once they are chosen."""
    place = unit_hash(F.col(key))
    last = df.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    return df.where(place <= F.lit(last)).limit(rows)


class Memo(dict):
    """Remembers ``fn(key)``; starts afresh at ``limit`` entries so that memory stays bounded."""

    def __init__(self, fn: Callable, limit: int = 400_000):
        super().__init__()
        self.fn, self.limit = fn, limit

    def __missing__(self, key):
        value = self.fn(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
