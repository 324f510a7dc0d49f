"""Near-duplicate documents by DartMinHash signatures.

A text is the set of its shingles of five words.  Each shingle throws darts whose number, rank and
coordinate follow from its hash alone; a signature keeps, for each coordinate, the dart of lowest rank.
Rank ranges are opened one after the other only until every coordinate has a dart, so the work is about
one hash a shingle and a few darts a coordinate, whatever the text's length.  Two signatures agree in a
coordinate with the probability of the texts' Jaccard similarity (weighted, if weights are given).

Documents that agree in a whole band of coordinates are compared exactly, each with one leader of its
bucket.  The first leader is the text that shares the most buckets with others: the original among edited
copies, which may be less like each other than like it.  Buckets that still hold several classes get
another leader, until a turn joins no classes.  So a turn compares at most as many pairs as there are seats
in buckets.  The texts of buckets that hold several classes even then meet in an exact join on their rarest
shingles, which finds every similar pair among them: texts around a long common passage share buckets with
all others, but rare shingles only with their copies.  Equal texts are one node from the start, so their
number never matters.

Defined results: a null text counts as empty, empty texts form one class, and a text under five words is
one shingle.  A class is named by its smallest document id (nulls last), whose first row stays.  An empty
table gives an empty result.  Extra columns pass through ``drop_near_copies`` unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import SPACE, written
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

WORDS, SIMILAR = 5, 0.8
#: 26 bands of 5 coordinates find a pair of similarity 0.8 with a probability of 0.9999.
BANDS, ROWS = 26, 5
COORDINATES = BANDS * ROWS
#: Shingles worked on together, and the width of the first rank range.
BLOCK, FIRST = 400_000, 1 / 32


def node_of(text: Column) -> Column:
    """Equal texts have equal nodes: 16 bytes of digest."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def shingles(text: Column) -> Column:
    """The distinct shingle hashes of a text.

    One-element arrays bind what is used in every step; the optimizer would else repeat it there.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE)), "[\\x20\\x09-\\x0D]+")
    bound = F.array(F.transform(words, lambda w: F.xxhash64(w)))

    def of(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WORDS)])))

    return F.transform(bound, of)[0]


def similarity(one: Column, two: Column) -> Column:
    """Jaccard similarity of two texts' shingles."""
    def of(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["s"], sets["t"]))
        return common / (F.size(sets["s"]) + F.size(sets["t"]) - common)

    return F.transform(F.array(F.struct(shingles(one).alias("s"), shingles(two).alias("t"))), of)[0]


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


def dart_signatures(elements: np.ndarray, owner: np.ndarray, texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signature (``texts`` x ``COORDINATES``) of each owner's elements; whole-number weights default to 1."""
    elements = elements.astype(np.uint64)
    if weights is not None:
        copy = np.arange(weights.sum()) - np.repeat(weights.cumsum() - weights, weights)
        elements, owner = np.repeat(elements, weights) + copy.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019), np.repeat(owner, weights)
    signatures = np.zeros((texts, COORDINATES), np.uint64)
    empty = np.ones((texts, COORDINATES), bool)
    low, width, level = 0.0, FIRST, 1
    while len(elements):
        cells = max(1, int(width))
        seeds = _mix(elements, level)
        if cells > 1:
            seeds = _mix(np.repeat(seeds, cells) + np.tile(np.arange(cells, dtype=np.uint64), len(seeds)), 3)
        area, chance, draws = width / cells, 0.0, _unit(_mix(seeds, 5))
        darts, term = np.zeros(len(seeds), np.int64), np.exp(-area)
        for k in range(1, 16):
            chance += term
            darts += draws > chance
            term *= area / k
        many = darts.nonzero()[0]
        number = darts[many]
        which = np.repeat(many, number)
        turn = np.arange(len(which)) - np.repeat(number.cumsum() - number, number)
        dart = _mix(seeds[which] + turn.astype(np.uint64), 7)
        rank = (which % cells + _unit(_mix(dart, 11))) * area
        seat = owner[which // cells] * COORDINATES + (_mix(dart, 13) % np.uint64(COORDINATES)).astype(np.int64)
        order = np.lexsort((rank, seat))
        seat, first = np.unique(seat[order], return_index=True)
        free = empty.flat[seat]
        signatures.flat[seat[free]] = dart[order][first[free]]
        empty.flat[seat[free]] = False
        going = empty.any(1)[owner]
        elements, owner = elements[going], owner[going]
        low, level = low + width, level + 1
        width = max(FIRST, low)
    return signatures


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.int64())
    for batch in batches:
        lists, at = batch.column("shingles"), 0
        sizes = np.diff(lists.offsets.to_numpy())
        while at < len(sizes):
            end = max(at + 1, at + int(np.searchsorted(sizes[at:].cumsum(), BLOCK)))
            part = lists.slice(at, end - at)
            owner = np.repeat(np.arange(end - at), sizes[at:end])
            signatures = dart_signatures(part.flatten().to_numpy().view(np.uint64), owner, end - at)
            keys = np.zeros((end - at, BANDS), np.uint64)
            for row in range(ROWS):
                keys = _mix(keys + signatures[:, row::ROWS], 17)
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)).cast(kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, end - at), batch.column("node").slice(at, end - at), bands],
                                             ["doc_id", "node", "bands"])
            at = end


def components(links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node for links (a, b), by alternating star contractions."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        links = written(large.join(small, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*").where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity."""
    one = texts.select(F.col("node").alias("a"), F.col("text").alias("_one"))
    two = texts.select(F.col("node").alias("b"), F.col("text").alias("_two"))
    return pairs.join(one, "a").join(two, "b").where(similarity(F.col("_one"), F.col("_two")) >= SIMILAR).select("a", "b")


def _rooted(nodes: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``nodes`` with ``root``, the smallest node of the class found so far."""
    if roots is None:
        return nodes.withColumn("root", F.col("node"))
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _mixed(seats: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The seats in buckets that still hold several classes."""
    buckets = _rooted(seats, roots).groupBy("band", "bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return seats.join(buckets.select("band", "bucket"), ["band", "bucket"], "left_semi")


def _rare_pairs(seats: DataFrame, texts: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Pairs (a, b) of different classes that can be similar, among the texts of buckets with several classes.

    In any common order of shingles, similar texts share one among their first few; here the rarest come first,
    led by those that only one class has.  A shared shingle counts only if enough others can follow it.
    """
    nodes = written(_rooted(_mixed(seats.where("n > 2"), roots), roots).select("node", "root").distinct())
    sets = written(texts.join(nodes, "node").select("node", "root", shingles(F.col("text")).alias("s")))
    # Only shingles of several classes are worth a row of their own.
    common = written(sets.select("root", F.explode("s").alias("s")).groupBy("s").agg(
        F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("s", "n"))
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), F.desc("s")))
    ranked = sets.select("node", F.size("s").alias("size"), F.explode("s").alias("s")).join(common, "s").withColumn("left", left)
    # Texts of sizes x <= y are similar only with SIMILAR / (1 + SIMILAR) * (x + y) common shingles.
    first = written(ranked.where(F.col("left") >= F.col("size") * SIMILAR - 1e-6).join(nodes, "node").select("s", "node", "root", "size", "left"))
    main = first.groupBy("s").agg(F.mode("root").alias("main"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    first = first.join(main.select("s", "main"), "s").withColumn("own", F.col("root") == F.col("main"))
    # The smaller text of a pair has the shingle earlier still.  Members of a shingle's largest class meet only the other classes.
    one = first.where(F.col("left") >= F.col("size") * (2 * SIMILAR / (1 + SIMILAR)) - 1e-6).select(
        "s", "own", *[F.col(c).alias(f"_{c}") for c in ("node", "root", "size", "left")])
    other = first.select("s", "node", "root", "size", "left", F.explode(F.when(F.col("own"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True)))).alias("own"))
    enough = F.least("left", "_left") >= (F.col("size") + F.col("_size")) * (SIMILAR / (1 + SIMILAR)) - 1e-6
    return one.join(other, ["s", "own"]).where((F.col("root") != F.col("_root")) & enough).select(
        F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")).distinct()


def near_roots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, node (its text) and root (the smallest node of its class)."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source = source.withColumn("node", node_of(F.col("text")))
    shingled = source.select("doc_id", "node", shingles(F.col("text")).alias("shingles"))
    keys = written(shingled.mapInArrow(_bands, "doc_id bigint, node binary, bands array<bigint>"))
    nodes = keys.groupBy("node").agg(F.first("bands").alias("bands"))
    seats = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    crowded = seats.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    seats = written(seats.join(crowded, ["band", "bucket"]))
    texts = source.join(seats.select("node").distinct(), "node", "left_semi")
    texts = written(texts.groupBy("node").agg(F.first("text").alias("text")))
    central = seats.groupBy("node").agg(F.sum("n").alias("turn"))
    roots, links, tried, turn, last = None, None, None, 0, False
    while True:
        if last:
            pairs = _rare_pairs(seats, texts, roots)
        else:
            placed = seats.join(central, "node") if turn == 0 else seats.withColumn("turn", F.xxhash64("node", F.lit(turn)))
            placed = _rooted(placed, roots)
            leaders = placed.groupBy("band", "bucket").agg(F.max(F.struct("turn", "node", "root")).alias("lead"))
            pairs = placed.join(leaders, ["band", "bucket"]).where(F.col("root") != F.col("lead.root")).select(
                F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = written(pairs)
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = written(_similar(pairs, texts))
        joined = not found.isEmpty()
        if joined:
            links = found if links is None else links.unionByName(found)
            roots = components(links)
            # Settled buckets have nothing more to give.
            seats = seats if last else written(_mixed(seats, roots))
        if last:
            break
        turn, last = turn + 1, not joined
    return _rooted(keys.select("doc_id", "node"), roots)


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept."""
    named = near_roots(docs, id_col, text_col)
    sizes = named.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return named.join(sizes, "root").select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class and its own columns."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first")
    kept = near_roots(docs, id_col, text_col).groupBy("root").agg(first).select("first.doc_id", "first.node").alias("k")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row = row.withColumns({"id": F.col("row").getField(id_col).cast("bigint"), "node": node_of(F.col("row").getField(text_col))}).alias("d")
    row = row.join(kept, F.col("d.id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.node") == F.col("k.node")), "left_semi")
    # Rows that agree in id and text are left over several times.
    turn = F.row_number().over(Window.partitionBy("node").orderBy(F.lit(1)))
    return row.select("row", turn.alias("turn")).where("turn = 1").select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate classes of the whole ``documents`` table."""
    return near_classes(load(spark, data_dir, "documents", ["doc_id", "text"]))
