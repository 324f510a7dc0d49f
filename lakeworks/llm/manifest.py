"""Merkle manifest of a data set: one hash that commits to every row, and a proof for each row.

The rows of a group are the leaves of a tree in which every ``FANOUT`` consecutive nodes have one parent, the
hash of their joined texts; the roots of the groups, in order, are the leaves of one more tree.  Trees are
built in aligned blocks of ``FANOUT ** LEVELS`` leaves, each by a task of its own that appends nodes to a log in
the order of their completion, which is postorder.  The blocks' last nodes are the leaves of the next tier of
blocks, until one block is left.  The place of any node in its log follows from the sizes of the subtrees before
it, so siblings are read by place and a log needs no index.

Defined results: a null group is a group of its own and comes first, as do null ids within a group; rows with
one id are ordered by their hashes.  A table without rows has no root and gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.common import written
from lakeworks.operators.layout import global_row_index, group_row_index
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

FANOUT, LEVELS = 3, 6


def depth_of(leaves: int, levels: int) -> int:
    """Levels above the leaves of a block in a tree of so many leaves."""
    depth = 0
    while depth < levels and FANOUT ** depth < leaves:
        depth += 1
    return depth


def build_log(leaves: list[str], depth: int) -> list[str]:
    """All nodes above and with ``leaves``, in the order of their completion."""
    log, open_runs = [], [[] for _ in range(depth)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for run in open_runs:
            run.append(node)
            if len(run) < FANOUT and number < len(leaves):
                break
            node = sha256("".join(run).encode()).hexdigest()
            run.clear()
            log.append(node)
    return log


def places(level: int, leaves: int, depth: int) -> np.ndarray:
    """Where the log has each node of a level: after the nodes below it, before it and above those before it."""
    index = np.arange(-(-leaves // FANOUT ** level))
    below = sum(-(-np.minimum((index + 1) * FANOUT ** level, leaves) // FANOUT ** lower) for lower in range(level))
    return index + below + sum(index // FANOUT ** (higher - level) for higher in range(level + 1, depth + 1))


def proofs(log: list[str], leaves: int, depth: int) -> list[tuple[str, str]]:
    """For each leaf its siblings' hashes up to the last node, joined, and its ``turns``: place and size of each run."""
    paths = [("", "")]
    for level in range(depth - 1, -1, -1):
        nodes = [log[i] for i in places(level, leaves, depth).tolist()]
        below = []
        for i in range(len(nodes)):
            start = i - i % FANOUT
            run = nodes[start:start + FANOUT]
            siblings, turns = paths[i // FANOUT]
            below.append(("".join(run[:i - start] + run[i - start + 1:]) + siblings, f"{i - start}{len(run)}{turns}"))
        paths = below
    return paths


def folded(leaf: str, siblings: str, turns: str) -> str:
    """The root that follows from a leaf and its proof."""
    at = 0
    for place, size in zip(turns[::2], turns[1::2]):
        before, end = at + 64 * int(place), at + 64 * (int(size) - 1)
        leaf = sha256((siblings[at:before] + leaf + siblings[before:end]).encode()).hexdigest()
        at = end
    return leaf


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of ``nodes`` (tree, number, leaf, row) with their logs, then of the blocks' last nodes, and so on."""
    build = F.udf(lambda leaves, depth: build_log(leaves, depth), "array<string>")
    depth = F.udf(lambda leaves: depth_of(leaves, levels), "int")
    tiers: list[DataFrame] = []
    while True:
        blocks = nodes.groupBy("tree", F.expr(f"number div {FANOUT ** levels}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("number", *[c for c in ("leaf", "row") if c in nodes.columns]))).alias("items"))
        sizes = blocks.groupBy(F.col("tree").alias("_tree")).agg(F.sum(F.size("items")).alias("leaves"))
        blocks = blocks.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "block", "items", depth("leaves").alias("depth"))
        tiers.append(written(blocks.withColumn("log", build("items.leaf", "depth"))))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("number"), F.element_at("log", -1).alias("leaf"))


def _proven(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first tier with siblings and turns up to their tree's root and on by ``above``.

    ``above`` has these for each tree, and other columns that its nodes inherit.
    """
    prove = F.udf(lambda log, leaves, depth: proofs(log, leaves, depth), "array<struct<siblings:string,turns:string>>")
    inherited = [c for c in above.columns if c not in ("tree", "siblings", "turns")]
    for tier in reversed(tiers):
        found, over = tier.withColumn("paths", prove("log", F.size("items"), "depth")).alias("t"), above.alias("a")
        on = F.col("t.tree").eqNullSafe(F.col("a.tree"))
        if "number" in above.columns:
            on = on & (F.col("t.block") == F.col("a.number"))
        found = found.join(over, on).select("t.tree", "a.siblings", "a.turns", *[f"a.{c}" for c in inherited],
                                            F.explode(F.arrays_zip("t.items", "t.paths")).alias("x"))
        above = found.select("tree", "x.items.*", F.concat("x.paths.siblings", "siblings").alias("siblings"),
                             F.concat("x.paths.turns", "turns").alias("turns"), *inherited)
    return above


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """A proof for each of ``rows``, whose column ``leaf`` has their hashes: row, leaf, subroot, root, siblings, turns.

    ``row`` has the row's own columns.  ``siblings`` and ``turns`` are what ``folded`` needs to get from the
    leaf to the root.
    """
    ship_package(rows.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    named = rows.select(row.alias("row")).select("row", *[F.col("row").getField(c).alias(n) for n, c in (
        ("tree", group), ("order", order), ("leaf", leaf))])
    trees = _tiers(group_row_index(named, ["tree"], [F.col("order"), F.col("leaf")], "number"), levels)
    subroots = trees[-1].select(F.struct("tree").alias("row"), F.element_at("log", -1).alias("leaf"))
    subroots = global_row_index(subroots, [F.col("row.tree").asc_nulls_first()], "number").withColumn("tree", F.lit(0))
    top = _tiers(subroots, levels)
    roots = top[-1].select("tree", F.lit("").alias("siblings"), F.lit("").alias("turns"), F.element_at("log", -1).alias("root"))
    groups = _proven(top, roots).select("row.tree", "siblings", "turns", "root", F.col("leaf").alias("subroot"))
    return _proven(trees, written(groups)).select("row", "leaf", "subroot", "root", "siblings", "turns")


def row_hash(columns: list[Column]) -> Column:
    """Hash of a row's values: each as its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in columns]).cast("binary"), 256)


@F.pandas_udf(T.StringType())
def root_from(leaf: pd.Series, siblings: pd.Series, turns: pd.Series) -> pd.Series:
    """``folded`` for columns."""
    return pd.Series([folded(*row) for row in zip(leaf, siblings, turns)], dtype=object)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every row of ``documents``, and whether its proof holds.

    Half of the rows, chosen by id, are checked after their text has lost its line feeds: those proofs must fail.
    """
    docs = load(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    seen = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", row_hash([*known, F.col("text")]).alias("leaf"), row_hash([*known, seen]).alias("seen"))
    proven = manifest(rows, "source", "doc_id").withColumn("folded_root", root_from("row.seen", "siblings", "turns"))
    return proven.select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.col("siblings").cast("binary"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
