"""File-system queries and versioned snapshots on any Hadoop-compatible store.

A snapshot table is a folder of numbered versions, ``<root>/v=<n>``.  Each version is written
by one Spark job; the output committer makes its files visible only at job commit and then
writes ``_SUCCESS``.  Readers take the highest version carrying that marker, so a new version is
published last and a failed or half-written attempt is never read.  Writing the same version
number again (a replayed micro-batch) overwrites it with the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def open_on_worker(path: str):
    """A file opened inside a task, without Spark.  ``path`` is taken as Spark lists it, '%' signs included."""
    import pyarrow.fs as pafs

    scheme, remote, rest = path.partition("://")
    if not remote:
        return pafs.LocalFileSystem().open_input_file(path.removeprefix("file:"))
    host, _, name = rest.partition("/")
    fs, top = pafs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return fs.open_input_file(f"{top.rstrip('/')}/{name}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isDirectory()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in child_dirs(spark, root):
        if name.startswith("v=") and name[2:].isdigit() and exists(spark, f"{root}/{name}/{SUCCESS}"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def publish(df: DataFrame, root: str, version: int | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as snapshot ``version`` (next free number by default) and return its path."""
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, root)
        version = 0 if last is None else last + 1
    path = version_path(root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_once(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``target`` unless something is there.

    The files are written beside the target and renamed at the end, so a write that breaks off
    leaves no target and the next run starts it again.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    if exists(spark, target):
        return
    stage = f"{target}_writing_{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(stage)
    fs, path = _fs(spark, stage)
    if exists(spark, target) or not fs.rename(path, _fs(spark, target)[1]):
        raise RuntimeError(f"{target} was written by another job; the rows of this one are in {stage}")


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, version))
