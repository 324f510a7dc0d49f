"""Exact deduplication with a separate path for texts that are copied very often.

Two texts are equal when they are identical after deleting all ASCII white space.  Of equal texts
the longest original stays, then the smallest id.  A Misra-Gries style sketch (``approx_top_k``)
names the digests that may be frequent; their winners are computed exactly with map-side partial
aggregation and broadcast, so the copies of a hot text never meet in one task.  All other digests
take an ordinary shuffle.

Defined results: a null text counts as empty, empty texts are equal to each other, a null id sorts
after all others, and of rows that agree in id and text exactly one stays.  An empty table gives an
empty result.  Extra columns, whatever their names, pass through ``drop_exact_copies`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import SPACE, saved
from lakeworks.sources.tables import load

#: How many digests the sketch reports and tracks; both bound the broadcast table of winners.
FREQUENT, TRACKED = 1_000, 20_000


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text in UTF-8 without ASCII white space."""
    squeezed = F.coalesce(text, F.lit(""))
    for char in SPACE:
        squeezed = F.replace(squeezed, F.lit(char), F.lit(""))
    return F.sha2(squeezed.cast("binary"), 256)


def _winners(keys: DataFrame) -> DataFrame:
    """Digest, winner and group size of the digests that the sketch names: at most ``FREQUENT`` rows."""
    frequent = (keys.agg(F.expr(f"approx_top_k(_digest, {FREQUENT}, {TRACKED})").alias("top"))
                .select(F.explode("top.item").alias("_digest")))
    best = F.struct((-F.col("_chars")).alias("neg"), F.col("_id").isNull().alias("none"), F.col("_id").alias("id"))
    return (keys.join(F.broadcast(frequent), "_digest", "left_semi").groupBy("_digest")
            .agg(F.min(best).alias("_best"), F.count(F.lit(1)).alias("_size")))


def _is_winner() -> Column:
    return (F.col("_chars") == -F.col("_best.neg")) & F.col("_id").eqNullSafe(F.col("_best.id"))


def _by_rank(*more: Column):
    return Window.partitionBy("_digest").orderBy(F.desc("_chars"), F.asc_nulls_last("_id"), *more)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    keys = saved(docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_digest"),
                             F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("_chars")))
    marked = keys.join(F.broadcast(saved(_winners(keys))), "_digest", "left")
    hot_copy = F.col("_best").isNotNull() & ~_is_winner()
    everyone = Window.partitionBy("_digest")
    removed = marked.where(hot_copy).select(
        F.col("_id").alias("doc_id"), F.col("_best.id").alias("keep_id"), F.col("_size").alias("group_size"),
        F.lit(False).alias("kept"), F.col("_digest").alias("text_sha256"))
    rest = marked.where(~hot_copy).select(
        F.col("_id").alias("doc_id"), F.first("_id").over(_by_rank()).alias("keep_id"),
        F.coalesce("_size", F.count(F.lit(1)).over(everyone)).alias("group_size"),
        (F.row_number().over(_by_rank()) == 1).alias("kept"), F.col("_digest").alias("text_sha256"))
    return removed.unionByName(rest)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts and its own columns."""
    columns = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    keyed = row.select("_row", F.col("_row").getField(id_col).alias("_id"),
                       text_digest(F.col("_row").getField(text_col)).alias("_digest"),
                       F.length(F.coalesce(F.col("_row").getField(text_col), F.lit(""))).alias("_chars"))
    winners = saved(_winners(saved(keyed.drop("_row"))))
    left = keyed.join(F.broadcast(winners), "_digest", "left").where(F.col("_best").isNull() | _is_winner())
    ranked = left.select("_row", F.row_number().over(_by_rank()).alias("_rank"))
    return ranked.where("_rank = 1").select("_row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-copy groups of the whole ``documents`` table."""
    return exact_groups(load(spark, data_dir, "documents", ["doc_id", "text"]))


#: The same groups stated in SQL over the ``documents`` table.
EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS n,
                  sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS h FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       row_number() OVER w = 1 AS kept, h AS text_sha256
FROM d WINDOW w AS (PARTITION BY h ORDER BY n DESC, doc_id NULLS LAST)
"""
