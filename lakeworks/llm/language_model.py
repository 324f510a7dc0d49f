"""Language-model scores from a log-bilinear neural model.

Every word seen often enough is a class of its own, so the model's vocabulary grows with the corpus; the rare
rest shares one class.  A class is scored by the product of its output vector with a transformed vector of the
class before it.  Each Spark task trains on all neighbouring words of its own texts by noise-contrastive
estimation: true followers are told from words drawn at random.  After each round the tasks' vectors are
averaged, weighted by how often a task saw the class.  Batched matrix products then give the exact normaliser
of every class.  Inside the shared class a word has its smoothed share of the training counts.  Counts of words
beyond a broadcast head are joined by a shuffle.

Defined results: a null or empty text is its end token alone.  Rows with a null id take part in training.
Repeated rows count each time.  Without training texts all words are equally unseen.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import saved
from lakeworks.llm.toxicity import held_out
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

#: Most words that every task holds, occurrences from which on one of them is a class, and vector length.
HEAD, SEEN, WIDTH = 50_000, 10, 16
#: Words drawn at random for a batch of pairs, size of a batch, passes over the corpus, and step size.
NOISE, BATCH, ROUNDS, RATE = 256, 4096, 1, 0.05
#: Pieces in which the tasks' vectors are averaged.
PIECES = 32
END = b"\n"
FLUSH = 300_000


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A to Z in lower case, then the end token."""
    return [*(text or b"").lower().split(), END]


def _key(word: bytes) -> int:
    """The value of Spark's ``xxhash64`` for these bytes."""
    n = xxhash.xxh64_intdigest(word, seed=42)
    return n - (1 << 64) if n >> 63 else n


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        seen.clear()
        return out

    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen.update(tokens(text))
            if len(seen) > FLUSH:
                yield rows()
    yield rows()


class Vectors:
    """Log-bilinear model over ``n`` classes; row ``n`` stands for the start of a text.

    The last column of ``after`` is the class's bias.
    """

    def __init__(self, counts: np.ndarray, seed: int = 5):
        self.n, rng = len(counts), np.random.default_rng(seed)
        self.noise = (counts + 0.5) / (counts + 0.5).sum()
        self.before = rng.normal(0, 0.1, (self.n + 1, WIDTH)).astype(np.float32)
        self.after = rng.normal(0, 0.1, (self.n + 1, WIDTH + 1)).astype(np.float32)
        self.after[:-1, -1] = np.log(self.noise)
        self.turn = np.eye(WIDTH, dtype=np.float32)

    def rows(self) -> np.ndarray:
        """All parameters as one matrix: a row per class, then those of the transformation."""
        turn = np.concatenate([self.turn, np.zeros((WIDTH, WIDTH + 1), np.float32)], 1)
        return np.concatenate([np.concatenate([self.before, self.after], 1), turn])

    def set_rows(self, rows: np.ndarray) -> None:
        self.before, self.after = rows[:self.n + 1, :WIDTH].copy(), rows[:self.n + 1, WIDTH:].copy()
        self.turn = rows[self.n + 1:, :WIDTH].copy()

    def inner(self, ids: np.ndarray | slice) -> np.ndarray:
        """The transformed vectors that are multiplied with rows of ``after``."""
        turned = self.before[ids] @ self.turn
        return np.concatenate([turned, np.ones((len(turned), 1), np.float32)], 1)

    def log_normalisers(self, first: int, last: int) -> np.ndarray:
        """Log of the summed scores of all classes after each of the classes ``first`` to ``last``."""
        scores = self.inner(slice(first, last)) @ self.after[:self.n].T
        top = scores.max(1, keepdims=True)
        return (top + np.log(np.exp(scores - top).sum(1, keepdims=True)))[:, 0]


def _chance(x: np.ndarray) -> np.ndarray:
    """The logistic function, worked out within ``x``."""
    np.clip(x, -30, 30, out=x)
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Trainer:
    """Noise-contrastive steps on pairs of neighbouring classes, with step sizes that shrink per class."""

    def __init__(self, model: Vectors, seed: int):
        self.m, self.rng, self.heap = model, np.random.default_rng(seed), np.cumsum(model.noise)
        self.level = np.log(NOISE * model.noise).astype(np.float32)
        self.used = [np.full(model.n + 1, 1e-2, np.float32) for _ in range(2)]
        self.turned = np.full((WIDTH, WIDTH), 1e-2, np.float32)
        self.seen = np.zeros(model.n + 1 + WIDTH)
        self.room = np.empty((BATCH, NOISE), np.float32)

    @staticmethod
    def _move(values: np.ndarray, used: np.ndarray, ids: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
        rows, slope = ids[order[starts]], np.add.reduceat(slopes[order], starts, axis=0)
        used[rows] += (slope ** 2).mean(1)
        values[rows] += RATE * slope / np.sqrt(used[rows])[:, None]

    def _step(self, first: np.ndarray, then: np.ndarray) -> None:
        m = self.m
        drawn = np.minimum(np.searchsorted(self.heap, self.rng.random(NOISE)), m.n - 1)
        old, inner, true, false = m.before[first], m.inner(first), m.after[then], m.after[drawn]
        right = 1 - _chance((inner * true).sum(1, keepdims=True) - self.level[then, None])
        wrong = np.matmul(inner, false.T, out=self.room[:len(first)])
        wrong -= self.level[drawn]
        np.negative(_chance(wrong), out=wrong)
        slope = (right * true + wrong @ false)[:, :-1]
        turned = old.T @ slope
        self._move(m.before, self.used[0], first, slope @ m.turn.T)
        self._move(m.after, self.used[1], np.concatenate([then, drawn]), np.concatenate([right * inner, wrong.T @ inner]))
        self.turned += turned ** 2
        m.turn += RATE * turned / np.sqrt(self.turned)

    def learn(self, pairs: np.ndarray) -> None:
        """Steps over ``pairs`` [before and after, pair] in random order."""
        size, n = pairs.shape[1], self.m.n + 1
        pairs = pairs[:, self.rng.permutation(size)]
        for at in range(0, size, BATCH):
            self._step(*pairs[:, at:at + BATCH])
        self.seen[:n] += np.bincount(pairs.ravel(), minlength=n)
        self.seen[n:] += size


def _summed(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(b, np.float64) for b in table.column("sums").to_pylist()], axis=0)
    return pa.table({"piece": table.column("piece")[:1], "part": table.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def trained(texts: DataFrame, classes: dict[bytes, int], counts: np.ndarray) -> Vectors:
    """A model of the neighbouring words of all ``texts``; the last of ``counts`` belongs to all other words."""
    model, other = Vectors(counts), len(counts) - 1
    sc, schema = texts.sparkSession.sparkContext, "piece int, part int, sums binary"
    for turn in range(ROUNDS):
        shared = sc.broadcast((classes, model))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            classes, model = shared.value
            part = TaskContext.get().partitionId()
            trainer = Trainer(copy.deepcopy(model), seed=part * ROUNDS + turn)
            waiting, held = [], 0
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    words = tokens(text)
                    ids = np.fromiter(chain([other + 1], map(classes.get, words, repeat(other))), np.int64, len(words) + 1)
                    waiting.append(np.stack([ids[:-1], ids[1:]]))
                    held += len(words)
                    if held >= 16 * BATCH:
                        trainer.learn(np.concatenate(waiting, 1))
                        waiting, held = [], 0
            if waiting:
                trainer.learn(np.concatenate(waiting, 1))
            rows = trainer.m.rows() * trainer.seen[:, None]
            pieces = np.array_split(np.concatenate([rows, trainer.seen[:, None]], 1), PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([part] * PIECES, pa.int32()),
                                              pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "part", "sums"])

        sums = texts.mapInArrow(learn, schema).withColumn("part", F.col("part") % 256)
        sums = sums.groupBy("piece", "part").applyInArrow(_summed, schema).groupBy("piece").applyInArrow(_summed, schema).collect()
        if sums:
            total = np.concatenate([np.frombuffer(r.sums, np.float64) for r in sorted(sums, key=lambda r: r.piece)]).reshape(-1, 2 * WIDTH + 2)
            seen = total[:, -1:]
            model.set_rows(np.where(seen > 0, total[:, :-1] / np.maximum(seen, 1), model.rows()).astype(np.float32))
    return model


def normalisers(spark: SparkSession, model: Vectors) -> np.ndarray:
    """Log-normaliser of every class, worked out by blocks in Spark tasks."""
    shared, block = spark.sparkContext.broadcast(model), 128

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column(0).to_pylist():
                found = shared.value.log_normalisers(first, first + block)
                yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([found.tolist()], pa.list_(pa.float64()))], ["id", "logs"])

    rows = spark.range(0, model.n + 1, block).mapInArrow(work, "id bigint, logs array<double>").collect()
    return np.concatenate([r.logs for r in sorted(rows, key=lambda r: r.id)])


def head_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, at most ``HEAD``.  Words of similar counts are in or out together."""
    step = F.floor(F.log2("n") * 8).alias("step")
    least, total = None, 0
    for row in sorted(counts.groupBy(step).count().collect(), reverse=True):
        total += row["count"]
        if total > HEAD:
            break
        least = row.step
    found = counts.where(step >= least).collect() if least is not None else []
    return sorted(((bytes(r.word), r.n) for r in found), key=lambda w: (-w[1], w[0]))


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text), learned from column ``text`` of all of ``training``."""
    spark = docs.sparkSession
    ship_package(spark)
    learn = training.select(F.col("text").cast("binary").alias("text"))
    counts = saved(learn.mapInArrow(_counts, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = head_words(counts)
    head = {w: i for i, (w, _) in enumerate(top)}
    number = np.array([n for _, n in top] + [0], np.float64)
    other = int((number >= SEEN).sum())
    model = trained(learn, {w: i for w, i in head.items() if i < other}, np.append(number[:other], sums.n - number[:other].sum()))
    rest = np.log10(max(1.0, sums.n - number[:other].sum() + max(0, sums.v - other) + 1))
    shared = spark.sparkContext.broadcast((head, np.log10(number + 1), model.inner(slice(None)), model.after, normalisers(spark, model)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, logs, before, after, norms = shared.value
        missing = len(logs) - 1
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                words = tokens(text)
                ids = np.fromiter(map(head.get, words, repeat(missing)), np.int64, len(words))
                kinds = np.minimum(ids, other)
                past, model = np.concatenate([[other + 1], kinds[:-1]]), 0.0
                for at in range(0, len(kinds), FLUSH):
                    one, two = past[at:at + FLUSH], kinds[at:at + FLUSH]
                    model += (np.einsum("ij,ij->i", before[one], after[two]) - norms[one]).sum() / np.log(10)
                others = kinds == other
                unknown = (ids == missing).nonzero()[0]
                rows.append((len(words), len(words) - len(unknown), logs[ids].sum(), model + logs[ids[others]].sum() - rest * others.sum(),
                             [_key(words[i]) for i in unknown]))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 5, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["row", "doc_id", "n_tokens", "known", "logs", "model", "tail"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    parts = saved(source.mapInArrow(score, "row bigint, doc_id bigint, n_tokens bigint, known bigint, logs double, model double, tail array<bigint>"))
    keyed = counts.join(F.broadcast(spark.createDataFrame([(w,) for w in head], "word binary")), "word", "left_anti") if head else counts
    keyed = keyed.select(F.xxhash64("word").alias("key"), F.log10(F.col("n") + 1).alias("log"))
    tail = parts.select("row", F.explode("tail").alias("key")).join(keyed, "key").groupBy("row").agg(
        F.sum("log").alias("tail_logs"), F.count(F.lit(1)).alias("tail_known"))
    unit = float(np.log10(sums.n + sums.v + 1))
    more = F.coalesce("tail_logs", F.lit(0.0))
    return parts.drop("tail").join(tail, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"), F.lit(sums.n).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * unit).alias("base_score"), (F.col("model") + more).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from all documents outside the held-out fold."""
    docs = load(spark, data_dir, "documents", ["doc_id", "text"])
    result = scored(docs, docs.where(~held_out(F.col("doc_id"), 7, 2)))
    return result.select("doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
