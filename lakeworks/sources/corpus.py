"""Reading a folder tree of Markdown files as a corpus table ``(path, content)``.

Folders are listed and files opened by executors, path by path.  So names that start with '_' or '.', which
Spark's own listing skips, are read like all others, and a table of paths from an inventory will do in place of a
folder.  Files are read whole and decoded as UTF-8.  The path is the file's location relative to ``root``, so
the result can be fed to the same jobs as a table of articles.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import ship_package

#: Bytes of files that a task holds before it hands them on.
HELD = 16_000_000


def _store(root: str):
    """The file system of ``root`` and the folder's path in it.  Local paths are taken as they are."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(root if "://" in root else root.removeprefix("file:"))


def _below(root: str, folder: str, deep: bool) -> list[tuple[str, bool]]:
    """(path relative to ``root``, whether it is a folder) of what ``folder`` holds."""
    import pyarrow.fs as pafs

    fs, top = _store(root)
    top = top.rstrip("/")
    found = fs.get_file_info(pafs.FileSelector(f"{top}/{folder}".rstrip("/"), recursive=deep))
    return [(info.path[len(top) + 1:], info.type == pafs.FileType.Directory) for info in found]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path) of every file below ``root``, relative to it.  Executors list the sub-folders."""
    ship_package(spark)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, folder in zip(batch["path"], batch["folder"]):
                files = [p for p, deeper in _below(root, path, True) if not deeper] if folder else [path]
                yield pd.DataFrame({"path": files}, dtype=object)

    top = _below(root, "", False)
    return spark.createDataFrame(top, "path string, folder boolean").repartition(max(1, len(top)), "path").mapInPandas(listed, "path string")


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """(path, content, modified_at) of the files that ``paths`` (path, relative to ``root``) names, as bytes."""
    spark = paths.sparkSession
    ship_package(spark)

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, top = _store(root)
        rows, held = [], 0
        for batch in batches:
            for path in batch["path"]:
                name = f"{top.rstrip('/')}/{path}"
                with fs.open_input_stream(name) as stream:
                    rows.append((path, stream.read(), fs.get_file_info(name).mtime))
                held += len(rows[-1][1])
                if held > HELD:
                    yield pd.DataFrame(rows, columns=["path", "content", "modified_at"])
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=["path", "content", "modified_at"])

    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return paths.select("path").repartition(tasks, "path").mapInPandas(opened, "path string, content binary, modified_at timestamp")


def read_markdown_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, content, modified_at) of every ``*.md`` / ``*.MD`` file below ``root``."""
    names = list_files(spark, root).where(F.lower("path").endswith(".md"))
    return read_files(names, root).withColumn("content", F.decode("content", "UTF-8"))
