"""Personal data found by fixed patterns and by the contexts in which such data stands.

E-mail addresses, IP addresses, payment cards and phone numbers that match fixed patterns are the seeds.
The two words before a mention form its pattern.  Patterns and identifiers make a graph: a pattern is as
reliable as the identifiers it introduces, an unknown identifier-like token as reliable as its best
pattern.  Spark passes these scores to and fro for a few rounds; tokens behind reliable patterns are then
reported as well, for example a mistyped card number after "card number", in one piece or in groups.

Defined results: a null or empty text has no spans.  Repeated rows are reported once per row, but an
identifier counts once for a pattern however often it is repeated.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import saved
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring, the score from which a pattern is trusted, and its weight of doubt.
ROUNDS, TRUSTED, DOUBT = 3, 0.8, 2.0
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match never starts inside a run of digits, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TOKEN, _MARKED = re.compile(r"\S+"), re.compile("[0-9@]")
_GROUP = re.compile(r"[+(]*[0-9]+(?:[().-]+[0-9]+)*\)?")
_MARKS = ".,;:!?)|"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of all addresses; the name is read backwards from its @, so long texts are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
            end = host.end()
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of all matches of the fixed patterns, in order."""
    found = []
    if "@" in text:
        found += [(start, 0, end) for start, end in emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) 
                  if all((len(p), p) <= (3, "255") for p in (part.lstrip("0") for part in m.group().split(".")))]
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m.group())) <= 15]
    return sorted(found)


def likely_kind(token: str) -> int | None:
    """The kind that an identifier-like token would be, or None."""
    digits = len(_DIGIT.findall(token))
    if "@" in token.strip("@"):
        return 0
    if digits >= 4 and token.count(".") == 3 and not re.search("[A-Za-z]", token):
        return 1
    if re.search(r"[^\W\d_]", token):
        return None
    return 2 if 16 <= digits <= 19 else 3 if 7 <= digits <= 15 else None


def _grouped(text: str, tokens: list[re.Match], at: int, stop: int) -> tuple[int | None, int]:
    """Kind of the card or phone number written in groups from token ``at`` on, and its last token.

    It takes in further groups until it has the digits of a card, and ends before ``stop``.
    """
    kind, last = None, at
    for i in range(at + 1, len(tokens)):
        group = tokens[i].group().rstrip(_MARKS)
        if (tokens[i].end() > stop or group.startswith("+") or not _GROUP.fullmatch(tokens[i - 1].group()) or not _GROUP.fullmatch(group)
                or text[tokens[i - 1].end():tokens[i].start()] != " "):
            break
        now = likely_kind(text[tokens[at].start():tokens[i].start() + len(group)])
        if now in (2, 3):
            kind, last = now, i
        # Each group has a digit, so after 19 groups no kind can follow.
        if now == 2 or kind is not None and now is None or i - at > 19:
            break
    return kind, last


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Known and possible identifiers with their patterns."""
    every, taken = [(s, k, e, True) for s, k, e in spans], deque((s, e) for s, _, e in spans)
    tokens = [m for m in _TOKEN.finditer(text) if _MARKED.search(m.group())] if _MARKED.search(text) else []
    after = 0
    for i, m in enumerate(tokens):
        if i < after:
            continue
        start, last = m.start(), i
        while taken and taken[0][1] <= start:
            taken.popleft()
        kind = likely_kind(m.group().rstrip(_MARKS))
        if kind is None:
            kind, last = _grouped(text, tokens, i, taken[0][0] if taken else len(text))
        after, end = last + 1, tokens[last].start() + len(tokens[last].group().rstrip(_MARKS))
        if kind is not None and not any(start < e for _, e in takewhile(lambda span: span[0] < end, taken)):
            every.append((start, kind, end, False))
    out = []
    for start, kind, end, known in every:
        before = " ".join(text[max(0, start - 60):start].lower().split()[-2:])
        out.append({"start": start, "kind": kind, "end": end, "known": known, "pattern": before, "value": text[start:end]})
    return out


_FOUND = ("row bigint, doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
          "mentions array<struct<start:int,kind:int,end:int,known:boolean,pattern:string,value:string>>")
_MENTION = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()),
                               ("pattern", pa.string()), ("value", pa.string())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, found = [[] for _ in KINDS], [], []
        for text in batch.column(2).to_pylist():
            text = text or ""
            spans = base_spans(text)
            for k, column in enumerate(counts):
                column.append(sum(kind == k for _, kind, _ in spans))
            digests.append(hashlib.sha256(",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans).encode()).hexdigest())
            found.append(mentions(text, spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()), pa.array(found, _MENTION)],
            ["row", "doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "mentions"])


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Reliable (pattern, kind) pairs of the graph ``edges`` (pattern, kind, value, known)."""
    edges = saved(edges.groupBy("pattern", "kind", "value").agg(F.max("known").alias("known")))
    scores = edges.select("value", "kind", F.col("known").cast("double").alias("score")).groupBy("value", "kind").agg(F.max("score").alias("score"))
    for _ in range(ROUNDS):
        patterns = edges.join(scores, ["value", "kind"]).groupBy("pattern", "kind").agg(
            (F.sum("score") / (F.count(F.lit(1)) + DOUBT)).alias("trust"))
        scores = saved(edges.join(patterns, ["pattern", "kind"]).groupBy("value", "kind").agg(
            F.max(F.when(F.col("known"), 1.0).otherwise(F.col("trust"))).alias("score")))
    patterns = edges.join(scores, ["value", "kind"]).groupBy("pattern", "kind").agg(
        (F.sum("score") / (F.count(F.lit(1)) + DOUBT)).alias("trust"))
    return patterns.where(F.col("trust") >= TRUSTED).select("pattern", "kind")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts and digest of the fixed patterns' spans, and all spans as text."""
    ship_package(docs.sparkSession)
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    found = saved(source.mapInArrow(_find, _FOUND))
    every = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    trusted = trusted_patterns(every.where("pattern <> ''").select("pattern", "kind", "value", "known"))
    more = every.where(~F.col("known")).join(trusted, ["pattern", "kind"]).groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    base = F.transform(F.filter("mentions", lambda m: m["known"]), lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    spans = F.sort_array(F.concat(base, F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    names = F.array(*[F.lit(k) for k in KINDS])
    text = F.array_join(F.transform(spans, lambda m: F.concat_ws(":", names[m["kind"]], m["start"], m["end"])), ",")
    return found.join(more, "row", "left").select("doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", text.alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data(load(spark, data_dir, "documents", ["doc_id", "text"]))
