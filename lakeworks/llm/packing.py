"""Packing documents into training sequences with a grouping genetic algorithm.

Texts become token ids, each document ends with id 0, and documents longer than a sequence are cut.
The pieces are dealt into groups of bounded size.  Only the lengths of a group's pieces matter, so a
solution is a list of bins of lengths.  Several islands evolve solutions of the same group in
parallel: crossover injects the well-filled bins of one parent into the other, drops the bins that
would then use a piece twice, and places the displaced pieces by best fit.  After each epoch every
island passes its best solution to the next one.  Last, pieces take the seats of their length.

Defined results: a null or empty text is the single id 0.  Repeated rows are packed once per row.
An empty table gives an empty result.
"""

from __future__ import annotations

import array
import functools
import itertools
import os
import random
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import Memo, saved
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

SEQUENCE = 2048
#: Pieces in a group, islands a group, epochs between which elites migrate, offspring an epoch.
GROUP, ISLANDS, EPOCHS, OFFSPRING, POPULATION = 50_000, 3, 2, 4, 3
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: What stands between runs of letters: contractions, single digits and runs of other marks.
_DIGITS = "0123456789²³¹¼½¾"
_MARK = re.escape("".join(c for c in map(chr, range(0x250)) if not c.isalnum() and not c.isspace()) + "\u0307")
_BETWEEN = re.compile(f"([{_DIGITS}{_MARK}](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<![{_DIGITS}])[{_MARK}]*|))")
#: Control characters that Python's ``split`` takes for white space and the tokenizer doesn't.
_CONTROLS = re.compile("[\x1c-\x1f]")
_OTHER = re.compile("[^\x00-ɏ]|<\\|")
#: Byte-level vocabularies write printable bytes as themselves and the others as letters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class TokenBytes:
    """Token ids of whole texts as little-endian 32-bit bytes, equal to the tokenizer's own.

    The vocabulary marks the end of a word and holds no blanks, so a blank stands for that mark:
    the merges then run over whole texts as plain byte pairs.  Words with characters beyond
    extended Latin go through the tokenizer's own pipeline, which never joins characters across
    white space.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        special = {token.content for token in self.whole.get_added_tokens_decoder().values()}
        ranks = {}
        for word, number in vocabulary.items():
            if word not in special:
                ends = len(word) > 4 and word.endswith("</w>")
                ranks[bytes(_BYTES[c] for c in (word[:-4] if ends else word)) + b" " * ends] = number
        self.plain = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.word = Memo(lambda word: self.whole.encode(word, add_special_tokens=False).ids)

    def _ids(self, text: str) -> list[int]:
        plain = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
        words = " ".join(_BETWEEN.split(plain)).split()
        return self.plain.encode_ordinary(" ".join(words) + " ") if words else []

    def __call__(self, text: str) -> bytes:
        if _CONTROLS.search(text):
            ids = self.whole.encode(text, add_special_tokens=False).ids
        elif _OTHER.search(text):
            ids = []
            for other, words in itertools.groupby(text.split(), lambda word: bool(_OTHER.search(word))):
                if other:
                    ids.extend(itertools.chain.from_iterable(map(self.word.__getitem__, words)))
                else:
                    ids.extend(self._ids(" ".join(words)))
        else:
            ids = self._ids(text)
        return array.array("I", ids).tobytes()


@functools.cache
def token_bytes(path: str) -> TokenBytes:
    """One instance a process, so that a worker's later tasks know the words of its earlier ones."""
    return TokenBytes(path)


def tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of at most ``SEQUENCE`` ids of every row (doc_id, text), with the checksum of their ids."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_bytes(tokenizer_path(tokenizer))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = ids_of(text or "") + bytes(4)
                for k, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                    part = ids[at:at + 4 * SEQUENCE]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], bins: list[list[int]]) -> list[list[int]]:
    """Put each length into the fullest bin that still takes it, opening bins as needed."""
    room: dict[int, list[int]] = {}
    mask = 0
    for i, b in enumerate(bins):
        free = SEQUENCE - sum(b)
        room.setdefault(free, []).append(i)
        mask |= 1 << free
    for length in lengths:
        fits = mask >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            i = room[free].pop()
            if not room[free]:
                mask ^= 1 << free
            bins[i].append(length)
        else:
            free, i = SEQUENCE, len(bins)
            bins.append([length])
        free -= length
        room.setdefault(free, []).append(i)
        mask |= 1 << free
    return bins


def _in_order(left: Counter, noise: float, rng: random.Random) -> list[int]:
    """The lengths from long to short, a little out of order for variety."""
    every = sorted(left.elements(), reverse=True)
    return sorted(every, key=lambda n: -n * (1 + noise * rng.random())) if noise else every


def crossover(one: list[list[int]], other: list[list[int]], lengths: Counter, rng: random.Random) -> list[list[int]]:
    """A child of two solutions: the fullest bins of ``other`` first, then the bins of ``one`` that still fit in."""
    left, child = Counter(lengths), []

    def take(b: list[int]) -> bool:
        need = Counter(b)
        if any(left[n] < k for n, k in need.items()):
            return False
        left.subtract(need)
        child.append(list(b))
        return True

    full = [b for b in other if sum(b) == SEQUENCE] or sorted(other, key=sum, reverse=True)[:max(1, len(other) // 4)]
    for b in rng.sample(full, (len(full) + 1) // 2):
        take(b)
    for b in sorted(one, key=sum, reverse=True):
        if sum(b) >= SEQUENCE - 8:
            take(b)
    return best_fit(_in_order(+left, 0.0, rng), child)


def fitness(bins: list[list[int]]) -> tuple[int, int]:
    """Fewer bins are better; among equals, the more uneven filling leaves more usable room."""
    return len(bins), -sum(sum(b) ** 2 for b in bins)


def evolve(lengths: Counter, elites: list[list[list[int]]], seed: int) -> list[list[int]]:
    """One epoch of an island; returns its best solution."""
    rng = random.Random(seed)
    least = -(-sum(n * k for n, k in lengths.items()) // SEQUENCE)
    people = [e for e in elites if e]
    while len(people) < POPULATION and not any(len(p) == least for p in people):
        people.append(best_fit(_in_order(lengths, 0.0 if not people else 0.2, rng), []))
    for _ in range(OFFSPRING):
        people.sort(key=fitness)
        if len(people[0]) == least:
            break
        people = people[:POPULATION]
        one, other = rng.sample(people, 2)
        people.append(crossover(one, other, lengths, rng))
    return min(people, key=fitness)


_STATE = "grp bigint, island int, lengths array<struct<length:bigint,n:bigint>>, elite array<array<int>>, bins int, squares bigint"


def _epoch(number: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = Counter({x["length"]: x["n"] for x in row["lengths"]})
                seed = (row["grp"] * ISLANDS + row["island"]) * EPOCHS + number
                best = evolve(lengths, [row["elite"], row["migrant"]], seed)
                bins, squares = fitness(best)
                state = {"grp": row["grp"], "island": row["island"], "lengths": row["lengths"], "elite": best, "bins": bins, "squares": squares}
                yield pa.RecordBatch.from_pylist([state], schema=pa.schema([
                    ("grp", pa.int64()), ("island", pa.int32()), ("lengths", batch.schema.field("lengths").type),
                    ("elite", pa.list_(pa.list_(pa.int32()))), ("bins", pa.int32()), ("squares", pa.int64())]))
    return run


def seats(pieces: DataFrame) -> DataFrame:
    """Bins of each group as rows (grp, length, bin, place) for its pieces shorter than a sequence."""
    counts = pieces.where(F.col("length") < SEQUENCE).groupBy("grp", "length").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("array<array<int>>")
    state = (counts.groupBy("grp").agg(F.sort_array(F.collect_list(F.struct("length", "n"))).alias("lengths"))
             .select("grp", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "lengths", none.alias("elite")))
    ring = Window.partitionBy("grp").orderBy("island")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for number in range(EPOCHS):
        if number:
            state = state.withColumn("migrant", F.coalesce(F.lag("elite").over(ring), F.last("elite").over(whole)))
        else:
            state = state.withColumn("migrant", none)
        dealt = state.select("grp", "island", "lengths", "elite", "migrant").repartition("grp", "island")
        state = saved(dealt.mapInArrow(_epoch(number), _STATE))
    best = state.groupBy("grp").agg(F.min_by("elite", F.struct("bins", "squares", "island")).alias("elite"))
    bins = best.select("grp", F.posexplode("elite").alias("bin", "members"))
    return bins.select("grp", "bin", F.posexplode("members").alias("seat", "length"), "members").select(
        "grp", "bin", F.col("length").cast("bigint").alias("length"),
        F.aggregate(F.slice("members", F.lit(1), F.col("seat")), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("place"))


def pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every row (doc_id, text) with its sequence and its place there."""
    pieces = saved(token_pieces(docs, tokenizer))
    groups = max(1, -(-pieces.count() // GROUP))
    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    alike = Window.partitionBy("grp", "length")
    ranked = dealt.withColumn("rank", F.row_number().over(alike.orderBy("doc_id", "piece", "ids_crc32")))
    open_seats = seats(dealt).withColumn("rank", F.row_number().over(alike.orderBy("bin", "place")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    first = F.shiftleft(F.col("grp"), 32)
    full = ranked.where(F.col("length") == SEQUENCE).select(
        *columns, (first + (1 << 31) + F.col("rank")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    shared = ranked.where(F.col("length") < SEQUENCE).join(open_seats, ["grp", "length", "rank"]).select(
        *columns, (first + F.col("bin")).alias("sequence_id"), F.col("place").alias("offset"))
    return full.unionByName(shared)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of ``SEQUENCE`` ids."""
    return pack(load(spark, data_dir, "documents", ["doc_id", "text"]))
