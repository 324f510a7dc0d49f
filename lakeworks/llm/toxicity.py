"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams, so a misspelling that was never seen shares most of its
vectors with the words it imitates.  The softmax reads the average embedding of a passage of a few
words.  A document is as toxic as its worst passage: averaged over a whole text, one insult among
thousands of words would vanish.  Training alternates between picking each document's worst passage
under the present model and fitting embeddings and output weights together on those passages.
Because the output is linear in the average, each distinct word needs only one number when scoring.

Defined results: a null or empty text gets the score of the bias alone.  Passages run over all words, also
those that a text repeats.  Without labelled documents of both classes every score is the share of
toxic ones (0.5 without any).  Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import unit_hash
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

#: Most labelled documents used for training.
TRAINING_ROWS = 4_000
PASSAGE = 2
BUCKETS, WIDTH, NGRAMS = 1 << 18, 4, (3, 4, 5, 6, 8)
ROUNDS, EPOCHS, BATCH, RATE, SCALE = 4, 3, 64, 0.05, 10.0
#: Documents whose new words are valued together, and words whose values a task remembers.
BLOCK, REMEMBERED = 200, 500_000
_MARKS = re.compile(r"[\W_]+")


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of all words, and the index of the word each belongs to.

    Words are taken in lower case, without punctuation and with marks at both ends.
    """
    joined = "\n".join(f"<{_MARKS.sub('', w.lower())}>" for w in words)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner, found, owners = np.cumsum(codes == 10), [], []
    for n in NGRAMS:
        last = len(codes) - n + 1
        if last <= 0:
            continue
        mixed = np.full(last, n, np.uint64)
        for k in range(n):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k:last + k]
        inside = (owner[:last] == owner[n - 1:]) & (codes[:last] != 10)
        found.append((mixed[inside] >> np.uint64(29)) % np.uint64(BUCKETS))
        owners.append(owner[:last][inside])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def word_values(words: list[str], parts: np.ndarray) -> np.ndarray:
    """Mean part of each word's n-grams; 0 for a word without any."""
    ids, owner = subwords(words)
    return np.bincount(owner, parts[ids], len(words)) / np.maximum(1, np.bincount(owner, minlength=len(words)))


def worst_passage(values: np.ndarray) -> tuple[int, float]:
    """Start and mean value of the run of ``PASSAGE`` words with the highest mean."""
    if len(values) <= PASSAGE:
        return 0, float(values.mean()) if len(values) else 0.0
    sums = np.concatenate([[0.0], values.cumsum()])
    means = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
    start = int(means.argmax())
    return start, float(means[start])


def _start(texts: list[list[str]], labels: np.ndarray) -> np.ndarray:
    """First guess of each bucket's part: log-ratio of the shares of toxic and other texts that have it."""
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(texts, labels, strict=True):
        seen[label, np.unique(subwords(words)[0])] += 1
    return np.log((seen[1] + 0.3) / (labels.sum() + 1)) - np.log((seen[0] + 1) / ((1 - labels).sum() + 2))


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on texts and 0/1 labels; return each bucket's part in the log-odds, and the bias."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.array([0.0, math.log(share / (1 - share))])
    if not len(labels) or labels.min() == labels.max():
        return np.zeros(BUCKETS), float(bias[1])
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, (WIDTH, BUCKETS)).astype(np.float32)
    output = rng.normal(0, 0.5, (WIDTH, 2))
    seen_v, seen_o = np.full(vectors.shape, 1e-6, np.float32), np.full(output.shape, 1e-6)
    texts = [t.split() for t in texts]
    distinct = [list(dict.fromkeys(words)) for words in texts]
    parts = _start(distinct, labels)
    for _ in range(ROUNDS):
        passages = []
        for words, own in zip(texts, distinct, strict=True):
            known = dict(zip(own, word_values(own, parts).tolist(), strict=True))
            start, _ = worst_passage(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
            ids, owner = subwords(words[start:start + PASSAGE])
            passages.append([ids[owner == k] for k in range(len(words[start:start + PASSAGE]))])
        for _ in range(EPOCHS):
            order = rng.permutation(len(passages))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                words = [(i, w, len(passages[r])) for i, r in enumerate(rows) for w in passages[r]]
                if not words:
                    continue
                ids = np.concatenate([w for _, w, _ in words])
                owner = np.repeat([i for i, _, _ in words], [len(w) for _, w, _ in words])
                weights = np.repeat([SCALE / (max(1, len(w)) * n) for _, w, n in words], [len(w) for _, w, _ in words])
                hidden = np.stack([np.bincount(owner, v[ids] * weights, len(rows)) for v in vectors], 1)
                scores = hidden @ output + bias
                wrong = np.exp(scores - scores.max(1, keepdims=True))
                wrong /= wrong.sum(1, keepdims=True)
                wrong[np.arange(len(rows)), labels[rows]] -= 1
                wrong /= len(rows)
                back = wrong @ output.T
                used, where = np.unique(ids, return_inverse=True)
                for k in range(WIDTH):
                    slope = np.bincount(where, back[owner, k] * weights, len(used))
                    seen_v[k, used] += slope ** 2
                    vectors[k, used] -= RATE * slope / np.sqrt(seen_v[k, used])
                slope = hidden.T @ wrong
                seen_o += slope ** 2
                output -= RATE * slope / np.sqrt(seen_o)
                bias -= RATE * wrong.sum(0)
        parts = SCALE * (output[:, 1] - output[:, 0]) @ vectors
    return parts, float(bias[1] - bias[0])


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, learned from ``labelled`` (text, label 0/1)."""
    ship_package(docs.sparkSession)
    sample = labelled.select("text", "label").limit(TRAINING_ROWS).collect()
    parts, bias = train([r.text or "" for r in sample], np.array([r.label for r in sample], np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(parts.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known = shared.value, {}
        for batch in batches:
            out = []
            for at in range(0, batch.num_rows, BLOCK):
                texts = [(t or "").split() for t in batch.column(1).slice(at, BLOCK).to_pylist()]
                if len(known) > REMEMBERED:
                    known.clear()
                new = list({w for words in texts for w in words if w not in known})
                known.update(zip(new, word_values(new, parts).tolist(), strict=True))
                for words in texts:
                    odds = bias + worst_passage(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))[1]
                    out.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.float64())], ["doc_id", "score"])

    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(score, "doc_id bigint, score double")


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from training: its id's checksum falls into ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, rows: int) -> DataFrame:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their ids."""
    marks = (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(column).alias("label")).orderBy(unit_hash(F.col("doc_id")), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "label")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels.toxic`` outside the held-out fold."""
    docs = load(spark, data_dir, "documents", ["doc_id", "text"])
    labels = load(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    scores = toxicity_scores(docs, labelled_sample(docs, labels, "toxic", TRAINING_ROWS))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
