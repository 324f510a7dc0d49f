"""Document fingerprints by one-permutation MinHash, in Spark's own functions.

Every shingle of five words is hashed once.  The top bits of the hash choose one of ``BINS`` bins and
each bin keeps its smallest hash.  An empty bin borrows from the non-empty bin that comes first in a
random order of its own (optimal densification), so two sets that agree pick the same donor.  Only
the lowest ``BITS`` bits of each bin are stored, and the likeness of two fingerprints is corrected
for the matches that so few bits give by chance.

Defined results: a null text counts as empty; a text under five words is one shingle; empty texts
have equal fingerprints; equal texts always do.  Rows with a null id count as the last ones, rows
with equal ids are ordered by their text's hash.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.common import SPACE
from lakeworks.sources.tables import load

#: Bins are numbered by the hash's top bits as a signed number, hence from -BINS/2.
BINS, BITS, WORDS = 128, 8, 5
_SHIFT, _LOW = 64 - (BINS.bit_length() - 1), (1 << BITS) - 1
_LAST_ID = (1 << 63) - 1


def _bin(value: Column) -> Column:
    return F.shiftright(value, _SHIFT)


def with_bins(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the stored bits of each bin of column ``text`` as array column ``name``."""
    words = F.split(F.btrim(F.col(text), F.lit(SPACE)), "[\\x20\\x09-\\x0D]+")
    hashed = df.withColumn("_w", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.slice("_w", F.lit(1), F.greatest(F.size("_w") - (WORDS - 1), F.lit(1)))
    shingles = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get("_w", i + k) for k in range(1, WORDS)]))
    ordered = hashed.withColumn("_s", F.sort_array(shingles))
    first = F.filter("_s", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_s", i - 1))))
    lowest = ordered.withColumn("_m", first)

    def borrowed(b: Column) -> Column:
        draws = F.transform("_m", lambda h: F.xxhash64(b, _bin(h)).bitwiseAND(F.lit(~_LOW)).bitwiseOR(h.bitwiseAND(F.lit(_LOW))))
        return F.array_min(draws)

    every = F.sequence(F.lit(-BINS // 2).cast("bigint"), F.lit(BINS // 2 - 1).cast("bigint"))
    # The one-element array binds the map once for all bins; inlined, it would be built anew for each.
    own = F.array(F.map_from_arrays(F.transform("_m", _bin), F.col("_m")))
    filled = F.transform(own, lambda mine: F.transform(
        every, lambda b: F.coalesce(mine[b], borrowed(b)).bitwiseAND(F.lit(_LOW)).cast("smallint")))[0]
    return lowest.withColumn(name, filled).drop("_w", "_s", "_m")


def packed(bins: Column) -> Column:
    """The stored bits as lowercase hex."""
    return F.lower(F.array_join(F.transform(bins, lambda v: F.lpad(F.hex(v), BITS // 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1, without the matches expected by chance."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda m: m)) / F.lit(float(BINS))
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def with_successor(df: DataFrame, key: str, tie: str, columns: list[str], parts: int) -> DataFrame:
    """``df`` with struct column ``_next``: ``columns`` of the next row by ``key``; after the last comes the first.

    Rows are dealt into ranges whose first keys are taken from the data.  The first rows of a range
    also go to the range before it, so that every row finds its successor in its own task.
    """
    cuts = [i / parts for i in range(parts)]
    found = df.agg(F.min(key).alias("least"), F.percentile_approx(key, cuts, 10_000).alias("cuts")).first()
    starts = sorted({found["least"], *(found["cuts"] or [])}) if found["least"] is not None else [0]
    firsts = F.lit(starts).cast("array<bigint>")
    own = F.size(F.filter(firsts, lambda s: s <= F.col(key)))
    before = F.when(own == 1, F.lit(len(starts))).otherwise(own - 1)
    seats = F.when(F.array_contains(firsts, F.col(key)), F.array(
        F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(before.alias("range"), F.lit(True).alias("guest"))
    )).otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest"))))
    seated = df.withColumn("_seat", F.explode(seats))
    order = Window.partitionBy("_seat.range").orderBy("_seat.guest", key, tie)
    follow = F.lead(F.struct(*columns)).over(order)
    return seated.withColumn("_next", follow).where(~F.col("_seat.guest")).drop("_seat")


def fingerprint_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, and their likenesses.

    The edited text ends with the first quarter's worth of code points of the next document in
    place of its own last quarter.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    base = with_bins(base.withColumn("n_chars", F.length("_text").cast("bigint")), "_text", "_bins")
    base = base.withColumn("_key", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID))).withColumn("_tie", F.xxhash64("_text"))
    ids = base.sparkSession.conf.get("spark.sql.shuffle.partitions")
    near = with_successor(base, "_key", "_tie", ["_text", "_bins"], int(ids))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring(F.col("_text"), F.lit(1), F.col("n_chars").cast("int") - quarter),
                      F.substring(F.col("_next._text"), F.lit(1), quarter))
    near = near.select("doc_id", "n_chars", "_bins", F.col("_next._bins").alias("_next_bins"), edited.alias("_edited"))
    near = with_bins(near, "_edited", "_edited_bins")
    return near.select(
        "doc_id", "n_chars", F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        packed(F.col("_bins")).alias("fingerprint"), packed(F.col("_edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("_bins"), F.col("_edited_bins")).alias("near_edited"),
        likeness(F.col("_bins"), F.col("_next_bins")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_report(load(spark, data_dir, "documents", ["doc_id", "text"]))
