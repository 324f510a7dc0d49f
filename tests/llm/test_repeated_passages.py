"""Removed passages are compared with a version that looks at every window of every text."""

import hashlib
import random

from lakeworks.llm import repeated_passages as rp


def _expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").replace("\x0b", " ").split()
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone[start:start + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[doc_id] = (len(words), sum(gone), kept)
    return out


def _made_up(seed):
    """Texts invented for the test: copies, shared passages with other surroundings, and repeated words."""
    rng = random.Random(seed)
    word = lambda n=400: f"w{rng.randrange(n)}"
    passages = [[word() for _ in range(rng.randrange(8, 60))] for _ in range(6)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += rng.choice(passages)[rng.randrange(0, 3):] if rng.random() < 0.6 else [word() for _ in range(rng.randrange(1, 40))]
        texts.append("  ".join(parts))
    texts += texts[:15] + ["", None, "one", "é " * 70, "a b " * 40, "a b c " * 30, "x " * 19, "x " * 20, "x " * 21, " ".join(passages[0]) + "\n"]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def test_same_as_every_window(spark, monkeypatch):
    for seed, frequent in ((1, 1000), (2, 3)):
        monkeypatch.setattr(rp, "FREQUENT", frequent)
        rows = _made_up(seed)
        found = rp.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == _expected(rows)


def test_registered_job_on_a_table(spark, scratch):
    rows = _made_up(3)
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(scratch + "/documents.parquet")
    found = rp.document_repeats(spark, scratch).collect()
    expected = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in _expected(rows).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def test_odd_rows(spark):
    passage = " ".join(f"v{i}" for i in range(25))
    rows = [(None, passage), (7, passage), (7, passage), (7, "other " + passage), (8, None)]
    found = rp.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    removed = sorted((r.doc_id is not None, r.doc_id or 0, r.n_words, r.n_removed) for r in found)
    assert removed == [(False, 0, 25, 0), (True, 7, 25, 25), (True, 7, 25, 25), (True, 7, 26, 25), (True, 8, 0, 0)]
    empty = rp.without_repeats(spark.createDataFrame([], "doc_id bigint, text string, seed string"))
    assert empty.collect() == []
