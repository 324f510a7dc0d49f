"""Session helpers: shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lakeworks`` importable in executor Python workers (``addPyFile`` of a zip).

    Jobs that run Python on executors (``mapInPandas``, stateful streaming) pickle references
    to this package; on a cluster the package has to travel with the job.  Done once per
    SparkContext.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="lakeworks-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("lakeworks", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(id(sc))


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The files go to the folder named by ``spark.checkpoint.dir``, which all executors share, so
    the loss of an executor does not lose them.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(folder)
    return df.checkpoint()
