"""Spelling variants are compared with a version that compares every word with every other one."""

import random
import re
import zlib
from collections import Counter

from lakeworks.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= 2 * n else None, n, len(near))
    result = {}
    for word, (form, n, near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        result[word] = (form, root, n, near, counts[form] if form else None)
    return result


def _rows(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def _made_up(seed, letters="abé", size=260):
    """Words invented for the test, from few letters so that many are near each other."""
    rng = random.Random(seed)
    return {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))): rng.choice([1, 2, 3, 5, 9, 20, 60, 200]) for _ in range(size)}


def test_same_as_comparing_all_words(spark, monkeypatch):
    for seed, tile in ((1, 512), (2, 4)):
        monkeypatch.setattr(spelling, "TILE", tile)
        counts = _made_up(seed)
        assert _rows(spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))) == _expected(counts)


def test_registered_job_on_a_table(spark, scratch):
    rng = random.Random(5)
    words = ["Größe", "strasse", "Straße", "station", "Stations", "nation", "ration", "one", "naïve", "naive", "ÉTUDE"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(30)) + rng.choice(["", "-x2", "\n日本"])) for i in range(400)]
    rows += [(None, "station"), (400, None), (401, ""), (402, "station"), (402, "station")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(scratch + "/documents.parquet")
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert len(counts) > 10 and _rows(spelling.document_spellings(spark, scratch)) == _expected(counts)


def test_very_long_and_no_words(spark):
    long = "ab" * 100_000
    counts = {long: 3, long + "a": 9, long[:-1] + "x": 1}
    assert _rows(spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))) == {
        long: (long + "a", long + "a", 3, 2, 9), long + "a": (None, long + "a", 9, 1, None), long[:-1] + "x": (long, long + "a", 1, 1, 3)}
    assert spelling.variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
