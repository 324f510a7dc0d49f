"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic.  The cells' token totals are raked: scaled to
the source targets, then the language targets, then the topic targets, and again until they agree with
all three.  That gives each cell's weight in the wanted mix.

The sample has a token budget, half of the corpus unless another is given.  No document can be drawn
twice, so a group that is smaller than its part of the budget is kept whole and the other groups share
what it lacks in proportion to their targets.  The cells are raked to these reachable totals with chances
of at most 1.  A rare cell therefore never limits how much is drawn of the others.

Targets that aren't given are the present shares raised to ``TEMPER`` and normalised, which moves weight
from the largest groups to the small ones.

Defined results: null sources, languages and texts are groups of their own; a null text has no tokens and
counts as one.  The draw depends only on a row's id and text, so repeated rows are drawn alike.  Groups
without a given target get none.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import saved, unit_hash
from lakeworks.sources.tables import load

MARGINS = ("source", "lang", "topic")
TEMPER, SWEEPS = 0.7, 12
#: Part of all tokens that is drawn when no budget is given.
BUDGET = 0.5
#: Cells are broadcast up to this number; beyond it they are joined by a shuffle.
BROADCAST_CELLS = 100_000


def topic_of(text: Column) -> Column:
    """A coarse topic from marks that hold in any language."""
    return (F.when(text.rlike("(?i)licen[sc]ed? under|copyright"), "licence")
            .when(text.rlike("@[A-Za-z0-9-]+\\.|\\+[0-9]"), "contact")
            .when(text.rlike("[0-9]{4}"), "figures").otherwise("prose"))


def _filled(ratio: np.ndarray, tokens: np.ndarray, group: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``ratio`` scaled in each group so that tokens times min(1, ratio) add up to ``wanted``.

    Members that reach 1 are taken whole and the others scaled again, until no more of them reach it.
    """
    factor, whole = np.ones(len(wanted)), np.zeros(len(ratio), bool)
    while True:
        lack = wanted - np.bincount(group, tokens * whole, len(wanted))
        scaled = np.bincount(group, tokens * ratio * ~whole, len(wanted))
        np.divide(lack, scaled, out=factor, where=scaled > 0)
        now = whole | (ratio * factor[group] >= 1)
        if (now == whole).all():
            return np.minimum(ratio * factor[group], 1e60)
        whole = now


def raked(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, budget: float | None = None) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``weight``, its share of the wanted mix, and ``chance``.

    ``budget`` is the number of tokens to draw.  The cells are as many as combinations of groups occur; they
    are raked on the driver.
    """
    table = cells.select(*MARGINS, "tokens").toArrow().sort_by([(m, "ascending") for m in MARGINS])
    if not table.num_rows:
        return cells.select(*MARGINS, "tokens", F.lit(0.0).alias("weight"), F.lit(0.0).alias("chance"))
    tokens = table.column("tokens").to_numpy().astype(float)
    weight, groups = tokens.copy(), []
    for margin in MARGINS:
        coded = pa.concat_arrays(table.column(margin).chunks).dictionary_encode("encode")
        group = coded.indices.to_numpy()
        if margin in (targets or {}):
            share = np.array([targets[margin].get(name or "", 0.0) for name in coded.dictionary.to_pylist()]) / sum(targets[margin].values())
        else:
            share = np.bincount(group, tokens) ** TEMPER
            share /= share.sum()
        groups.append((group, share))
    for _ in range(SWEEPS):
        for group, share in groups:
            total = np.bincount(group, weight, len(share))
            weight *= np.divide(share, total, out=np.zeros(len(share)), where=total > 0)[group]
    usable = tokens * (weight > 0)
    drawn = np.array([min(tokens.sum() * BUDGET if budget is None else budget, usable.sum())])
    reachable = []
    for group, share in groups:
        present = np.bincount(group, usable, len(share))
        part = np.divide(share, present, out=np.zeros(len(share)), where=present > 0)
        reachable.append(present * np.minimum(1, _filled(part, present, np.zeros(len(share), int), drawn)))
    chance = weight / tokens
    for _ in range(SWEEPS):
        for (group, _), wanted in zip(groups, reachable, strict=True):
            chance = _filled(chance, usable, group, wanted)
    chance = np.where(chance < 1 - 1e-9, chance, 1.0)
    return cells.sparkSession.createDataFrame(table.append_column("weight", pa.array(weight)).append_column("chance", pa.array(chance)))


def drawn(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 11, budget: float | None = None) -> DataFrame:
    """The drawn rows of ``docs`` (doc_id, text, lang, source, any others), each as struct ``row`` with its topic, tokens and chance."""
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = F.greatest(F.lit(1), F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("bigint")
    known = docs.select(F.struct(*docs.columns).alias("row"), topic_of(text).alias("topic"), tokens.alias("tokens"))
    groups = [F.col("row.source").alias("source"), F.col("row.lang").alias("lang"), "topic"]
    cells = saved(known.groupBy(*groups).agg(F.sum("tokens").alias("tokens")))
    chances = saved(raked(cells, targets, budget)).select("source", "lang", F.col("topic").alias("cell_topic"), "chance")
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    same = (F.col("row.source").eqNullSafe(F.col("source")) & F.col("row.lang").eqNullSafe(F.col("lang"))
            & (F.col("topic") == F.col("cell_topic")))
    place = unit_hash(F.col("row.doc_id"), F.col("row.text"), seed=seed)
    return known.join(chances, same).where(place <= F.col("chance")).select("row", "topic", "tokens", "chance")


def mixed(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 11, budget: float | None = None) -> DataFrame:
    """The drawn rows of ``docs`` with all their own columns.  ``budget`` is the number of tokens to draw."""
    return drawn(docs, targets, seed, budget).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample of the whole ``documents`` table, with each drawn document's cell and chance."""
    docs = load(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return drawn(docs).select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "chance")
