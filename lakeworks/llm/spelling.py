"""Spelling variants: words that differ by one edit, grouped under their most frequent form.

Two words are near if one inserted, deleted or replaced code point turns one into the other.  That is so when
their common prefix and common suffix together reach the longer length minus one.  The edit leaves the first or
the last half of the shorter word as it was, so only words that share a half are compared.

Words that share a half are dealt into blocks of about ``TILE`` words.  Each pair of blocks is a tile, a dense
comparison of padded code-point matrices in one task, so a half that very many words share is spread over many
tasks.  Small tiles are compared many at once.  A tile gives only the near pairs it finds.

Defined results: a null text has no words, a null id counts as an empty one, and an empty table gives an empty
result.  Repeated rows count each time.  Other columns of the input are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import written
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

#: Words of a block, and how many code-point comparisons a matrix may hold.
TILE, CELLS = 512, 1 << 22
#: Words that a task counts before it hands its counts on.
COUNTED = 200_000
LETTERS = re.compile("[a-zÀ-ÿ]+")


def _counts(rows: Iterator[tuple], words_of: Callable) -> Iterator[pa.RecordBatch]:
    found: Counter = Counter()
    for row in rows:
        found.update(words_of(*row))
        if len(found) > COUNTED:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
            found.clear()
    yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})


def runs(text: str | None) -> list[str]:
    """Runs of Latin letters with A-Z in lower case."""
    return LETTERS.findall((text or "").encode().lower().decode())


def slipped_runs(doc_id: int | None, text: str | None) -> dict[str, int]:
    """Counts of a document's runs, where about one run in 97 loses a letter, chosen by document and run."""
    found: dict[str, int] = {}
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in Counter(runs(text)).items():
        chosen = crc32(run.encode(), start)
        if chosen % 97 == 0:
            at = chosen % len(run)
            run = run[:at] + run[at + 1:]
        found[run] = found.get(run, 0) + n
    return found


def word_counts(docs: DataFrame, words_of: Callable, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n) over all texts; ``words_of(id, text)`` gives the words of one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counts((row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])), words_of)

    return docs.select(id_col, text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def single_edits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a group are one edit apart, and how long their common prefix is.

    ``words`` has the code points of each group's words, padded with zeros: groups x words x letters.  Equal
    words have no meaningful answer.
    """
    size = (words != 0).sum(2)
    back = size[:, :, None] - 1 - np.arange(words.shape[2])
    turned = np.where(back < 0, 0, np.take_along_axis(words, np.maximum(back, 0), 2))
    ahead, behind = [(w[:, :, None] != w[:, None, :]).argmax(3) for w in (words, turned)]
    one, two = size[:, :, None], size[:, None, :]
    return (ahead + behind >= np.maximum(one, two) - 1) & (np.abs(one - two) <= 1), ahead


PAIRS = "word string, near string, near_n bigint"


def _tile_pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near pairs, both ways, of whole tiles.  Tiles of like size and word length are compared at once."""
    tile, short = rows["tile"].to_numpy(), rows["short"].to_numpy()
    left, right, ahead = (rows[c].to_numpy(zero_copy_only=False) for c in ("left", "right", "ahead"))
    word, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
    size = pc.utf8_length(word).to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
    members = np.diff(np.append(starts, len(tile)))
    kinds = np.ceil(np.log2([members, np.maximum.reduceat(size, starts)])).astype(int).T
    for kind in np.unique(kinds, axis=0):
        many, letters = (1 << kind).tolist()
        chosen = np.flatnonzero((kinds == kind).all(1))
        step = max(1, CELLS // (many * many * letters))
        for part in np.split(chosen, range(step, len(chosen), step)):
            there = np.arange(many) < members[part][:, None]
            at = np.where(there, starts[part][:, None] + np.arange(many), starts[part][:, None])
            points = np.array(word.take(pa.array(at.ravel())).to_pylist(), f"U{letters}").view(np.uint32).reshape(*at.shape, letters)
            near, common = single_edits(points)
            # A block's comparison with itself brings up each pair twice.
            own = (left & right)[at]
            near &= there[:, :, None] & there[:, None, :] & left[at][:, :, None] & right[at][:, None, :]
            near &= ~(own[:, :, None] & own[:, None, :]) | np.triu(np.ones((many, many), bool), 1)
            near &= np.minimum(size[at][:, :, None], size[at][:, None, :]) == short[at][:, :, None]
            # Pairs that share both halves are found by their first ones.
            near &= ahead[at][:, :, None] | (common < (short[at] // 2)[:, :, None])
            group, one, two = near.nonzero()
            one, two = at[group, one], at[group, two]
            one, two = pa.array(np.concatenate([one, two])), pa.array(np.concatenate([two, one]))
            yield pa.RecordBatch.from_arrays([word.take(one), word.take(two), n.take(two)], ["word", "near", "near_n"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of rows that are sorted by tile; a tile may go on in the next batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        tile = rows["tile"].to_numpy()
        end = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        if end:
            yield from _tile_pairs(rows.slice(0, end))
        held = rows.slice(end)
    if held is not None and len(held):
        yield from _tile_pairs(held)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of near words in ``words`` (word, n; no word twice), both ways."""
    spark = words.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    size = F.length("word")
    # A word is the shorter one, or as long, in some pairs, and one longer in others.
    roles = F.array(*[F.struct((size - less).alias("short"), F.lit(ahead).alias("ahead")) for less in (0, 1) for ahead in (True, False)])
    rows = words.select("word", "n", F.explode(roles).alias("r")).select("word", "n", "r.*")
    half = F.expr("IF(ahead, left(word, short div 2), right(word, short - short div 2))")
    rows = rows.withColumn("key", F.xxhash64("ahead", "short", half))
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.max("short").alias("letters")).where("members > 1")
    blocks = F.least("members", F.ceil(F.col("members") * F.greatest(F.col("letters"), F.lit(16)) / (16 * TILE))).cast("int")
    rows = rows.join(groups.select("key", blocks.alias("blocks")), "key")
    rows = rows.withColumn("mine", F.expr("CAST(pmod(xxhash64(word), blocks) AS INT)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tiles = rows.select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("tile"),
                        F.expr("mine <= other").alias("left"), F.expr("mine >= other").alias("right"), "ahead", "short", "word", "n")
    return tiles.repartition(tasks, "tile").sortWithinPartitions("tile").mapInArrow(_compared, PAIRS)


def roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where a word's chain of forms ends.

    Each step at least doubles a word's count, so chains are no longer than the logarithm of the greatest
    count, ``most``; each turn doubles how far a word sees.
    """
    seen = forms.select("word", F.col("form").alias("root"))
    for _ in range(int(np.log2(np.log2(max(most, 2)) + 1)) + 1):
        onward = seen.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        seen = written(seen.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return seen


def variants(words: DataFrame) -> DataFrame:
    """``words`` (word, n) with form, root, n_near and form_n.

    The form is the most frequent near word (ties: the first in code-point order) if it is at least twice as
    frequent as the word; the root is where the forms of forms end, or the word itself.
    """
    ship_package(words.sparkSession)
    words = written(words)
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("neg"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("has_form", F.coalesce(-F.col("best.neg") >= 2 * F.col("n"), F.lit(False)))
    found = written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("IF(has_form, best.near, NULL)").alias("form"),
                                 F.expr("IF(has_form, -best.neg, NULL)").alias("form_n")))
    most = found.agg(F.max("n")).first()[0] or 0
    ends = roots(found.where("form IS NOT NULL"), most)
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variants among the words of at least 5 letters that occur 3 times in the ``documents`` table.

    Some runs first lose a letter, chosen by document and run, so that every corpus has slips to find.
    """
    ship_package(spark)
    words = word_counts(load(spark, data_dir, "documents", ["doc_id", "text"]), slipped_runs)
    return variants(words.where((F.length("word") >= 5) & (F.col("n") >= 3)))
