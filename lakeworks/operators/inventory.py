"""Object inventories and edge locations: listings, classes, folder sizes, tags, fuzzy names."""

from __future__ import annotations

import difflib
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import ship_package

MIB = 1_048_576

# File classes in the order they are tested; the first case-sensitive suffix match wins.
FILE_CLASSES = [
    ("code", [".json", ".py", ".yaml", ".yml"]),
    ("archive", [".zip", ".gz", ".tar"]),
    ("text", [".txt"]),
    ("pdf", [".pdf"]),
    ("tabular", [".csv", ".parquet", ".avro"]),
    ("image", [".jpg", ".jpeg", ".png", ".gif", ".webp", ".bmp"]),
]
# Suffixes that can be shown inline, and the size limit for it.
PREVIEW_SUFFIXES = [".json", ".yaml", ".yml", ".ini", ".config", ".py", ".js", ".sh", ".java", ".rb", ".txt"]
PREVIEW_LIMIT = 2 * MIB


def prefix_listing(objects: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Direct children of ``prefix``: sub-folders (ending '/') and objects right under it."""
    k = F.col("key")
    under = objects.where((F.col("bucket") == bucket) & k.startswith(prefix) & (k != prefix))
    rest = F.substring(k, len(prefix) + 1, 1 << 30)
    is_folder = F.instr(rest, "/") > 0
    child = F.when(is_folder, F.concat(F.lit(prefix), F.substring_index(rest, "/", 1), F.lit("/"))).otherwise(k)
    return (under.select(child.alias("child"), is_folder.alias("is_folder"), F.when(~is_folder, F.col("size")).alias("size"))
            .groupBy("child", "is_folder").agg(F.max("size").alias("size")))


def file_class(key: Column) -> Column:
    out = F.when(key.endswith("/"), "folder")
    for name, suffixes in FILE_CLASSES:
        hit = F.lit(False)
        for s in suffixes:
            hit = hit | key.endswith(s)
        out = out.when(hit, name)
    return out.otherwise("generic")


def classify(objects: DataFrame) -> DataFrame:
    k = F.col("key")
    preview = F.lit(False)
    for s in PREVIEW_SUFFIXES:
        preview = preview | k.endswith(s)
    return objects.select(
        "bucket", "key", F.substring_index(k, "/", -1).alias("name"), file_class(k).alias("file_class"),
        (F.col("size") / F.lit(MIB)).cast("double").alias("size_mib"),
        (preview & (F.col("size") < PREVIEW_LIMIT)).alias("previewable"),
    )


def folder_sizes(objects: DataFrame) -> DataFrame:
    """Object count and bytes under every folder ('' and each '/'-ended key prefix).

    Each key is expanded to its ancestor folders and the totals are a grouped sum, combined
    map-side, so a bucket or folder holding a large share of the keys is no hot spot.
    """
    ex = objects.select("bucket", "key", "size", F.explode(_folders(F.col("key"))).alias("folder"))
    inside = F.col("folder") != F.col("key")
    return ex.groupBy("bucket", "folder").agg(
        F.count_if(inside).cast("bigint").alias("objects"),
        F.coalesce(F.sum(F.when(inside, F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def _folders(key: Column) -> Column:
    """'' and each '/'-ended prefix of a key."""
    parts = F.split(key, "/", -1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def folder_growth(objects: DataFrame) -> DataFrame:
    """Objects and bytes last written under every folder on each UTC day."""
    added = objects.select("bucket", "key", "size", F.to_date("last_modified").alias("day"), F.explode(_folders(F.col("key"))).alias("folder"))
    return added.where("folder <> key").groupBy("bucket", "folder", "day").agg(
        F.count(F.lit(1)).alias("objects_added"), F.sum("size").alias("bytes_added"))


def regional_edge_caches(locations: DataFrame, suffix: str = "#regional-edge-caches") -> DataFrame:
    hit = F.exists(F.col("tags"), lambda t: F.coalesce(t["id"].endswith(suffix), F.lit(False)))
    return locations.where(F.coalesce(hit, F.lit(False)))


MATCH_SCHEMA = T.StructType([
    T.StructField("probe", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("compared", T.LongType()),
])


class NameIndex:
    """How often each letter occurs in each of some names.

    The letters that two texts share, however placed, bound their similarity from above, so most names are ruled
    out without being compared.
    """

    def __init__(self, names: tuple[str, ...]):
        self.names = names
        self.letters = {letter: i for i, letter in enumerate(sorted(set("".join(names))))}
        self.sizes = np.array([len(name) for name in names])
        self.counts = np.stack([self._count(name) for name in names])

    def _count(self, text: str) -> np.ndarray:
        return np.bincount([self.letters[c] for c in text if c in self.letters], minlength=len(self.letters))

    def best_match(self, probe: str, cutoff: float) -> tuple[str | None, float, int]:
        """Most similar name by the Ratcliff-Obershelp ratio (candidate first), its score and how many were compared.

        Ties go to the greater name.  The name is None when no score reaches ``cutoff``.
        """
        bound = 2 * np.minimum(self.counts, self._count(probe)).sum(1) / np.maximum(self.sizes + len(probe), 1)
        bound[self.sizes + len(probe) == 0] = 1
        matcher = difflib.SequenceMatcher(None, autojunk=False)
        matcher.set_seq2(probe)
        best, compared = (cutoff, ""), 0
        found = False
        for i in np.argsort(-bound, kind="stable").tolist():
            if bound[i] < best[0] - 1e-9:
                break
            matcher.set_seq1(self.names[i])
            compared += 1
            score = (matcher.ratio(), self.names[i])
            if score >= best:
                best, found = score, True
        return (best[1] if found else None), best[0], compared


@functools.lru_cache(maxsize=64)
def _index(names: tuple[str, ...]) -> NameIndex:
    """Remembers the index of a block while its rows pass by."""
    return NameIndex(names)


#: Candidate names compared in one call, and the number of such blocks up to which they are broadcast.
NAMES_PER_BLOCK, BROADCAST_BLOCKS = 100, 1000


def name_scores(texts: DataFrame, candidates: DataFrame, cutoffs: dict[str, float]) -> DataFrame:
    """Best name for each distinct (probe, field): area_name, score and ``compared``, the number of names compared.

    The distinct names of ``candidates`` (name) are dealt into blocks.  Each probe meets every block once and
    keeps its best name over all of them; ``cutoffs`` has the least score of each field.
    """
    names = candidates.select("name").where(F.col("name").isNotNull()).distinct()
    blocks = max(1, -(-names.count() // NAMES_PER_BLOCK))
    listed = names.groupBy(F.pmod(F.xxhash64("name"), F.lit(blocks)).alias("block")).agg(F.collect_list("name").alias("names"))
    if blocks <= BROADCAST_BLOCKS:
        listed = F.broadcast(listed)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(probe, field, *_index(tuple(block)).best_match(probe, cutoffs[field]))
                    for probe, field, block in zip(pdf["probe"], pdf["field"], pdf["names"])]
            yield pd.DataFrame(rows, columns=MATCH_SCHEMA.fieldNames())

    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    paired = texts.withColumn("block", every_block).join(listed, "block").select("probe", "field", "names")
    best = F.max(F.when(F.col("area_name").isNotNull(), F.struct("score", "area_name"))).alias("best")
    return paired.mapInPandas(score, MATCH_SCHEMA).groupBy("probe", "field").agg(best, F.sum("compared").alias("compared")).select(
        "probe", "field", "best.area_name", "best.score", "compared")


def fuzzy_match(probes: DataFrame, candidates: DataFrame, name_col: str, fallback_col: str,
                cutoff: float = 0.4, fallback_cutoff: float = 0.3) -> DataFrame:
    """Best candidate per distinct probe text, by name first and by the fallback text second."""
    ship_package(probes.sparkSession)
    texts = (probes.select(F.col(name_col).alias("probe"), F.lit("name").alias("field"))
             .unionByName(probes.select(F.col(fallback_col).alias("probe"), F.lit("description").alias("field")))
             .where(F.col("probe").isNotNull()).distinct())
    scored = name_scores(texts, candidates, {"name": cutoff, "description": fallback_cutoff})
    by_name = scored.where(F.col("field") == "name").select(F.col("probe").alias("n_probe"), F.col("area_name").alias("n_area"), F.col("score").alias("n_score"))
    by_desc = scored.where(F.col("field") == "description").select(F.col("probe").alias("d_probe"), F.col("area_name").alias("d_area"), F.col("score").alias("d_score"))
    j = (probes.join(by_name, probes[name_col] == by_name.n_probe, "left")
         .join(by_desc, probes[fallback_col] == by_desc.d_probe, "left"))
    use_name = F.col("n_area").isNotNull()
    use_desc = ~use_name & F.col("d_area").isNotNull()
    return j.select(
        "*",
        F.when(use_name, F.col("n_area")).when(use_desc, F.col("d_area")).alias("area_name"),
        F.when(use_name, "name").when(use_desc, "description").alias("matched_on"),
        F.when(use_name, F.col("n_score")).when(use_desc, F.col("d_score")).alias("score"),
    ).drop("n_probe", "n_area", "n_score", "d_probe", "d_area", "d_score")
