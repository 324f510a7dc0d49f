"""Quality filter by importance resampling over hashed n-grams.

Two generative bag-of-n-gram models are compared: one of texts labelled good (the target), one of the
whole raw corpus.  The n-grams run over the words themselves.  A second set runs over the forms of words
(their case, digits and punctuation, and whether a word repeats the one before), which also tells
boilerplate and shouting in words never seen.  A document's weight is the likelihood ratio of the two models
per word.  Half of the good labelled texts form the target, the others set the level.  Documents are then drawn without replacement in proportion to a power of their weight, by keeping the
k largest sums of log-weight and Gumbel noise; k is the number of documents whose own weight reaches
the level that separates the labelled documents best.

Defined results: a text without words has the log-weight 0 and is always kept.  Noise depends only on a
document's id and text, so reruns and repeated rows decide alike; rows that tie at the k-th place all
stay.  Without good labels, or without bad ones, every document stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import Memo, saved, unit_hash
from lakeworks.llm.toxicity import labelled_sample
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

#: Most labelled documents that the target model and the level are fitted on.
LABELLED_ROWS = 4_000
#: Buckets of the n-grams of words, of those of forms, and of both.
WORDS, FORMS = 1 << 14, 1 << 12
BUCKETS = WORDS + FORMS
#: Power of the weights: log-weights per word are multiplied by it before noise is added.
SHARPNESS = 200.0
_REPEAT = 7
_RUNS = ((re.compile(r"[^\W\d_]+"), None), (re.compile(r"\d+"), "9"), (re.compile(r"([^\w\s])\1+"), r"\1\1"))


def _letters(run: re.Match) -> str:
    s = run.group()
    return "x" if s.islower() else "X" if s.isupper() and len(s) > 1 else "Xx"


def word_codes(word: str) -> int:
    """The checksum of the word in lower case in the upper half and that of its form in the lower half."""
    form = _RUNS[0][0].sub(_letters, word)
    for pattern, put in _RUNS[1:]:
        form = pattern.sub(put, form)
    return (zlib.crc32(word.lower().encode("utf-8", "replace")) >> 1) << 32 | zlib.crc32(form.encode("utf-8", "replace"))


def _ngrams(words: np.ndarray, buckets: int) -> list[np.ndarray]:
    pairs = words[1:] * 1_000_003 + words[:-1] * 31
    return [words % buckets, (pairs ^ (pairs >> 17)) % buckets]


def ngram_buckets(codes: np.ndarray) -> np.ndarray:
    """Buckets of the one- and two-word n-grams of words, then of forms."""
    forms = codes & 0xFFFFFFFF
    forms[1:][codes[1:] == codes[:-1]] = _REPEAT
    return np.concatenate([*_ngrams(codes >> 32, WORDS), *(b + WORDS for b in _ngrams(forms, FORMS))])


def _codes(text: str | None, known: Memo) -> np.ndarray:
    words = (text or "").split()
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def _count(texts, known: Memo) -> np.ndarray:
    total = np.zeros(BUCKETS, np.int64)
    for text in texts:
        codes = _codes(text, known)
        if len(codes):
            total += np.bincount(ngram_buckets(codes), minlength=BUCKETS)
    return total


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in column ``text`` of all of ``docs``: at most ``BUCKETS`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Memo(word_codes), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += _count(batch.column(0).to_pylist(), known)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    for row in found:
        total[row.bucket] = row.n
    return total


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket; target counts are smoothed towards the raw corpus."""
    out = []
    for part in (slice(0, WORDS), slice(WORDS, BUCKETS)):
        base = (raw[part] + 0.5) / (raw[part] + 0.5).sum()
        mix = target[part] + 0.5 * len(base) * base
        out.append(np.log(mix / mix.sum()) - np.log(base))
    return np.concatenate(out)


def _log_weight(text: str | None, ratio: np.ndarray, known: Memo) -> float | None:
    codes = _codes(text, known)
    return float(ratio[ngram_buckets(codes)].sum()) / len(codes) if len(codes) else None


def fitted(sample: list[tuple[str | None, int]], raw: np.ndarray) -> tuple[np.ndarray, float]:
    """Ratio of each bucket and the level, from labelled texts (1: good) and the counts of the raw corpus."""
    known = Memo(word_codes)
    good = [text for text, label in sample if label == 1]
    target = [text for text in good if zlib.crc32((text or "").encode("utf-8", "replace")) % 2]
    if not target or len(target) == len(good):
        target = good
    ratio = log_ratio(_count(target, known), raw)
    seen = set(target) if len(target) < len(good) else set()
    judged = [(_log_weight(text, ratio, known), label) for text, label in sample if text not in seen]
    judged = [(weight, label) for weight, label in judged if weight is not None]
    weights, labels = np.array([w for w, _ in judged]), np.array([y for _, y in judged], np.int64)
    if not len(labels) or labels.min() == labels.max():
        return np.zeros(BUCKETS), -np.inf
    return ratio, _level(weights, labels)


def _level(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on keeping makes the fewest mistakes, each class counting half."""
    order = np.argsort(weights, kind="stable")
    kept_out = good[order].cumsum() / max(1, good.sum()) - (1 - good[order]).cumsum() / max(1, (1 - good).sum())
    best = int(kept_out.argmin())
    if kept_out[best] >= 0:
        return -np.inf
    after = weights[order[min(best + 1, len(order) - 1)]]
    return float(weights[order[best]] + after) / 2


def quality_weights(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, float]:
    """``docs`` as rows (doc_id, text_hash, log_weight), and the level that separates good from bad.

    ``log_weight`` is null for texts without words.
    ``labelled`` has columns ``text`` and ``label`` (1: good).
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = [(r.text, r.label) for r in labelled.limit(LABELLED_ROWS).collect()]
    ratio, level = fitted(sample, ngram_counts(source))
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ratio = Memo(word_codes), shared.value
        for batch in batches:
            out = [_log_weight(t, ratio, known) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(out, pa.float64())],
                                             ["doc_id", "text_hash", "log_weight"])

    kind = source.schema["doc_id"].dataType.simpleString()
    hashed = source.withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(weigh, f"doc_id {kind}, text_hash bigint, log_weight double"), level


def resampled(weights: DataFrame, level: float) -> DataFrame:
    """``weights`` with ``kept``: whether the row is among the k of the Gumbel top-k draw."""
    noise = -F.log(-F.log(unit_hash(F.col("doc_id"), F.col("text_hash"))))
    keyed = saved(weights.withColumn("rank_key", F.col("log_weight") * SHARPNESS + noise))
    counts = keyed.agg(F.count("log_weight").alias("n"), F.count_if(F.col("log_weight") >= F.lit(level)).alias("k")).first()
    if counts.k == counts.n:
        return keyed.withColumn("kept", F.lit(True))
    least = kth_largest(keyed, "rank_key", counts.k) if counts.k else np.inf
    return keyed.withColumn("kept", F.coalesce(F.col("rank_key") >= F.lit(float(least)), F.lit(True)))


def kth_largest(df: DataFrame, column: str, k: int, parts: int = 1024) -> float:
    """The exact k-th largest value of a column, found by counting ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / parts
        if low + width in (low, high):
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(parts - 1)).alias("place")
        inside = df.where(F.col(column).between(low, high)).groupBy(place)
        found = inside.agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(found, key=lambda r: -r.place):
            if row.n >= k:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) that the draw keeps, with their own columns."""
    weights, level = quality_weights(docs, labelled_sample(docs, labels, "quality", LABELLED_ROWS))
    dropped = resampled(weights, level).where(~F.col("kept")).select("doc_id", "text_hash").distinct()
    left, right = docs.alias("d"), dropped.alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_hash"))
    return left.join(right, same, "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-weight and decision of every row of the ``documents`` table."""
    docs = load(spark, data_dir, "documents", ["doc_id", "text"])
    labels = load(spark, data_dir, "labels", ["doc_id", "quality"])
    weights, level = quality_weights(docs, labelled_sample(docs, labels, "quality", LABELLED_ROWS))
    return resampled(weights, level).select("doc_id", F.coalesce("log_weight", F.lit(0.0)).alias("log_weight"), "kept")
