"""Removal of word passages that occur earlier in the corpus, by seeds that are extended both ways.

A window is ``WINDOW`` consecutive words.  Its seed is the run of ``SEED`` words inside it with the smallest
hash, so equal windows have equal seeds.  Neighbouring windows with one seed form a stretch: the seed,
extended to both sides as far as windows choose it.  Documents meet only on shared seeds:

1. Equal stretches hold equal windows, so all but the earliest one repeat.
2. The earliest copies of different stretches around one seed may still share some windows, as at the edges of
   a common passage.  Only their windows are compared one by one.

The windows found this way are merged in each document; what they cover are its maximal repeats.

No task gathers the rows of a seed that very many documents share: its earliest places come from an aggregate
that combines on the map side, and those of the most frequent contents are broadcast (at most ``FREQUENT``).

Defined results: a null text has no words.  Documents are ordered by id, null ids first, and rows with one id
by their text's hash; rows that agree in id and text count as one document and get equal results.  An empty
table gives an empty result.  Other columns of the input are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import Memo, saved, written
from lakeworks.sources.tables import load

#: Any 20 consecutive words hold 16 runs of 5 words, one of which is the seed.
WINDOW, SEED = 20, 5
CHOICES = WINDOW - SEED + 1
#: Words worked on together.
BLOCK = 400_000
#: How many frequent keys are broadcast, and how many the sketch of seeds tracks.
FREQUENT, TRACKED = 1_000, 20_000
#: An odd base and its inverse modulo 2**64, for hashes of word runs of any length.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

DOCUMENT = ["doc_id", "tie"]


def _word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def _hashed(texts: list[bytes], known: Memo) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in one row, and where each text ends.  Words part at ASCII white space."""
    words = [text.split() for text in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    return np.fromiter((known[w] for part in words for w in part), np.uint64, int(ends[-1]) if len(ends) else 0), ends


def _run_hasher(words: np.ndarray):
    """A function of arrays (start, end) that gives the hash of each run of words."""
    powers, inverse = np.full((2, len(words) + 1), 1, np.uint64)
    powers[1:], inverse[1:] = BASE, INVERSE
    powers, inverse = powers.cumprod(), inverse.cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    return lambda start, end: (sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)


def _scattered(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def stretches(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, seed hash and content hash of each stretch.

    ``words`` holds the word hashes of several texts, which end at ``ends``.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    windows = np.maximum(ends - starts - WINDOW + 1, 0)
    first = np.repeat(starts - (windows.cumsum() - windows), windows) + np.arange(windows.sum())
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    run = _run_hasher(words)
    at = np.arange(len(words) - SEED + 1)
    seeds = _scattered(run(at, at + SEED))
    value, place, width = seeds, at, 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        later = value[step:] < value[:-step]
        value, place = np.where(later, value[step:], value[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    chosen = place[first]
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    number = np.diff(np.append(new, len(first)))
    begin = first[new]
    text = np.searchsorted(ends, begin, side="right")
    return text, begin - starts[text], number, seeds[chosen[new]], run(begin, begin + number + (WINDOW - 1))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose texts have about as many words as are worked on together."""
    for batch in batches:
        sizes = np.cumsum([len(t) for t in _texts(batch)])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // (BLOCK * 6))) + 1).tolist(), batch.num_rows]
        for one, two in zip(cuts, cuts[1:]):
            if two > one:
                yield batch.slice(one, two - one)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = Memo(_word_hash)
    for batch in _blocks(batches):
        text, begin, number, seed, content = stretches(*_hashed(_texts(batch), known))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(text)), batch.column("tie").take(pa.array(text)),
            pa.array(begin * CHOICES + number - 1), pa.array(seed.view(np.int64)), pa.array(content.view(np.int64))],
            ["doc_id", "tie", "at", "seed", "content"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the listed stretches, as stretches of one window."""
    known = Memo(_word_hash)
    for batch in _blocks(batches):
        words, ends = _hashed(_texts(batch), known)
        lists = batch.column("looked")
        at = lists.flatten().to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        number = at % CHOICES + 1
        text, begin = np.repeat(text, number), np.repeat(at // CHOICES, number)
        begin += np.arange(len(begin)) - np.repeat(number.cumsum() - number, number)
        start = np.concatenate([[0], ends[:-1]]).astype(np.int64)[text] + begin
        run = _run_hasher(words)
        halves = run(start, start + WINDOW // 2), run(start + WINDOW // 2, start + WINDOW)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(text)), batch.column("tie").take(pa.array(text)), pa.array(begin * CHOICES),
            *[pa.array(h.view(np.int64)) for h in halves]], ["doc_id", "tie", "at", "seed", "content"])


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the covered words; ``listed`` has copied stretches, ``looked`` new ones and ``fresh`` their new windows."""
    def covered(row: dict, words: int) -> np.ndarray:
        whole, parts, fresh = [np.array(row[name] or [], np.int64) for name in ("listed", "looked", "fresh")]
        windows = np.zeros(words + 1, bool)
        for at in parts.tolist():
            windows[at // CHOICES:at // CHOICES + at % CHOICES + 1] = True
        windows[fresh // CHOICES] = False
        single = np.flatnonzero(windows)
        change = np.zeros(words + 1, np.int64)
        np.add.at(change, np.concatenate([whole // CHOICES, single]), 1)
        np.add.at(change, np.concatenate([whole // CHOICES + whole % CHOICES, single]) + WINDOW, -1)
        return change.cumsum()[:-1] > 0

    for batch in batches:
        counts, removed, kept = [], [], []
        for text, row in zip(_texts(batch), batch.select(["listed", "looked", "fresh"]).to_pylist()):
            words = text.split()
            counts.append(len(words))
            if row["listed"] or row["looked"]:
                gone = covered(row, len(words)).tolist()
                words = [w for w, g in zip(words, gone) if not g]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


STRETCH = "doc_id bigint, tie int, at bigint, seed bigint, content bigint"


def _place() -> Column:
    return F.struct(*DOCUMENT, "at")


def _repeated_stretches(found: DataFrame) -> DataFrame:
    """The stretches that share their seed: place, whether it is the earliest of its content, whether contents differ."""
    top = saved(found.agg(F.expr(f"approx_top_k(seed, {FREQUENT}, {TRACKED})").alias("top")).select(F.explode("top.item").alias("seed")))
    # Seeds of few documents: one shuffle brings all their stretches together.
    together, alike = Window.partitionBy("seed"), Window.partitionBy("seed", "content")
    few = found.join(F.broadcast(top), "seed", "left_anti").withColumns({
        "least": F.min("content").over(together), "most": F.max("content").over(together), "n": F.count(F.lit(1)).over(together),
    }).where("n > 1").withColumn("first", F.min(_place()).over(alike)).select(
        *DOCUMENT, "at", (_place() == F.col("first")).alias("new"), (F.col("least") < F.col("most")).alias("mixed"))
    # Frequent seeds: the earliest places are combined before the shuffle, and those of frequent contents broadcast.
    many, key = found.join(F.broadcast(top), "seed", "left_semi"), ["seed", "content"]
    firsts = written(many.groupBy(*key).agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("n")))
    often = saved(firsts.orderBy(F.desc("n")).limit(FREQUENT))
    seldom = firsts.join(F.broadcast(often.select(*key)), key, "left_anti")
    rest = many.join(F.broadcast(often.select(*key)), key, "left_anti")
    marked = many.join(F.broadcast(often), key).unionByName(rest.join(seldom, key)).select(
        *DOCUMENT, "at", (_place() == F.col("first")).alias("new"), F.lit(True).alias("mixed"))
    return few.where("mixed or not new").unionByName(marked)


def _with_lists(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """``texts`` with the lists of each document, if any."""
    t, found = texts.alias("t"), lists.alias("l")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")) for c in DOCUMENT]
    return t.join(found, same, "left").select("t.*", *[F.col(f"l.{c}") for c in lists.columns if c not in DOCUMENT])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (the words left, joined by blanks)."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.hash(text_col).alias("tie"), F.col(text_col).alias("text"))
    judged = written(_repeated_stretches(written(texts.mapInArrow(_stretch_rows, STRETCH))))
    stretch = judged.groupBy(*DOCUMENT).agg(F.collect_set(F.when(~F.col("new"), F.col("at"))).alias("listed"),
                                            F.collect_set(F.when(F.col("new"), F.col("at"))).alias("looked"))
    # Of each window in new stretches only the earliest is new, so no window has to be joined with its copies.
    windows = _with_lists(texts, stretch).where(F.size("looked") > 0).mapInArrow(_window_rows, STRETCH)
    fresh = windows.groupBy("seed", "content").agg(F.min(_place()).alias("first")).groupBy(
        F.col("first.doc_id").alias("doc_id"), F.col("first.tie").alias("tie")).agg(F.collect_list("first.at").alias("fresh"))
    return _with_lists(_with_lists(texts, stretch), fresh).mapInArrow(
        _kept_rows, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of the ``documents`` table repeats earlier passages, and a digest of the rest."""
    left = without_repeats(load(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
