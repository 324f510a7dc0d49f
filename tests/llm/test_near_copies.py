"""Near copies among many made-up texts, and what becomes of odd rows."""

import random

from lakeworks.llm import near_dedup


def _words(rng, size):
    return [f"w{rng.randrange(5000)}" for _ in range(size)]


def _similarity(one, two):
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (one.split(), two.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_planted_near_copies_are_found(spark):
    rng = random.Random(8)
    shared, texts, pairs = _words(rng, 160), [], []
    for i in range(300):
        # Every second text holds a long common passage, so all of these share shingles.
        words = _words(rng, 60) + (shared if i % 2 else _words(rng, 100))
        texts.append(" ".join(words))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
            if _similarity(*texts[-2:]) >= 0.8:
                pairs.append((len(texts) - 2, len(texts) - 1))
    found = near_dedup.near_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(pairs) > 80 and sum(classes[a] == classes[b] for a, b in pairs) >= 0.9 * len(pairs)
    for one, two in ((r.doc_id, r.class_id) for r in found if r.doc_id != r.class_id):
        assert _similarity(texts[one], texts[two]) >= 0.8


def test_rows_without_ids_and_clashing_columns_stay(spark):
    rng = random.Random(9)
    one, two = " ".join(_words(rng, 40)), " ".join(_words(rng, 40))
    rows = [(None, one, 1, "a"), (None, two, 2, "b"), (5, one, 3, "c"), (5, one, 3, "c"), (6, None, 4, "d"), (7, "", 5, "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node int, turn string")
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.node, r.turn) for r in kept.collect()) == [(2, "b"), (3, "c"), (4, "d")]
