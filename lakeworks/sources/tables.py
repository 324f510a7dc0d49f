"""Loading named Parquet tables and locating the job workspace."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from lakeworks.sources.storage import is_dir

UTC = "UTC"

_session_hooks: list = []
_prepared: set[int] = set()


def on_session(hook) -> None:
    """Register ``hook(spark)``, run once per SparkContext before a job first loads a table
    (for example to ship this package or to name a checkpoint folder for a local session)."""
    _session_hooks.append(hook)
    _prepared.clear()


def _prepare(spark: SparkSession) -> None:
    key = id(spark.sparkContext)
    if key not in _prepared:
        _prepared.add(key)
        for hook in _session_hooks:
            hook(spark)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so instants render and truncate the same everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; an explicit column list keeps the scan narrow."""
    _prepare(spark)
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


#: Files of one micro-batch, so that the first run over a long history is done in steps.
FILES_PER_BATCH = 1000


def stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared (batch-read) schema.

    A table stored as a folder of files is watched itself.  For a table in one file its parent is
    watched and only files named like the table are taken.  Either way later micro-batches pick up
    new files.
    """
    use_utc(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    folder = is_dir(spark, path)
    if not folder:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(path if folder else data_dir)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    Job outputs, snapshots and streaming checkpoints live below it so that they survive the
    loss of any executor.  The setting must name storage every executor can reach.
    """
    _prepare(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/") + "/lakeworks"


# Layout version of the state kept in job workspaces; a change of layout gets a new number so
# that state written by an older layout is never read back.
STATE_VERSION = "s2"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable workspace of one job over one input folder, so reruns find earlier state."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", job)
    return f"{work_root(spark)}/{STATE_VERSION}/{safe}/{tag}"
