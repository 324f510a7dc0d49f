"""Corpus operators on small made-up rows: nulls, empty texts, ties, repeated rows, extra columns."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import (
    exact_dedup,
    fingerprints,
    html_text,
    language_model,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, ids=None):
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "en", f"s{i and i % 3}", len(t or "")) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def test_exact_groups_keep_the_longest_then_the_smallest_id(spark):
    docs = frame(spark, ["a b", "a  b", "ab", None, "", " \t", "c", "c"], [5, 3, 1, 9, 8, 7, None, 2])
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()}
    assert got == {(5, 3, 3, False), (3, 3, 3, True), (1, 3, 3, False), (9, 7, 3, False), (8, 7, 3, False), (7, 7, 3, True),
                   (None, 2, 2, False), (2, 2, 2, True)}
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_dropping_exact_copies_keeps_one_repeated_row_and_clashing_columns(spark):
    docs = frame(spark, ["x y", "x y", "z"], [1, 1, 2]).withColumn("_digest", F.lit("mine")).withColumn("_id", F.lit(0))
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["_digest"]) for r in kept.collect()) == [(1, "mine"), (2, "mine")]


def test_fingerprints_estimate_the_share_of_common_shingles(spark):
    texts = [words(400, i) for i in range(6)] + ["", None, "one two"]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_report(frame(spark, texts)).collect()}
    assert len(rows) == 9 and rows[6].fingerprint == rows[7].fingerprint
    for i in range(5):
        assert abs(rows[i].near_edited - 0.6) < 0.2 and rows[i].near_next < 0.1
    assert rows[6].near_next == 1.0
    alone = fingerprints.fingerprint_report(frame(spark, ["only one"])).first()
    assert alone.near_next == 1.0
    assert fingerprints.fingerprint_report(frame(spark, ["x"]).limit(0)).count() == 0


def test_near_copies_form_one_class_and_other_texts_stay_alone(spark):
    base = words(200, 1).split()
    near = base[:100] + ["changed"] + base[101:]
    docs = frame(spark, [" ".join(base), " ".join(near), words(200, 2), None, "", " ".join(base)], [4, 3, 2, 1, 0, 4])
    got = {(r.doc_id, r.class_id) for r in near_dedup.near_classes(docs).collect()}
    assert got == {(4, 3), (3, 3), (2, 2), (1, 0), (0, 0)}
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_copies_less_like_each_other_than_their_original_form_one_class(spark):
    base, rng, texts = words(300, 5).split(), random.Random(6), []
    for copy in range(40):
        # Five changed words leave 84 % of the shingles in common with the original, 71 % with another copy.
        edited = list(base)
        for place in rng.sample(range(1, 29), 5):
            edited[place * 10] = f"changed{copy}x{place}"
        texts.append(" ".join(edited))
    docs = frame(spark, [*texts, " ".join(base), words(300, 7)])
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(docs).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 41: 41}


def test_copies_are_found_among_many_texts_around_one_long_passage(spark):
    # 43 of 50 shingles are common to all texts (similarity 0.75); two more are common to a pair (0.82).
    passage, texts = words(47, 8), []
    for i in range(1500):
        pair = i // 2 if i < 200 else i
        texts.append(f"{passage} p{pair} q{pair} " + " ".join(f"w{i}x{k}" for k in range(5)))
    got = {r.doc_id: r.class_id for r in near_dedup.near_classes(frame(spark, texts)).collect()}
    assert got == {i: i // 2 * 2 if i < 200 else i for i in range(1500)}


def test_dart_signatures_agree_like_weighted_jaccard():
    rng = np.random.default_rng(2)
    a = rng.integers(1, 1 << 62, 600)
    b = np.concatenate([a[:500], rng.integers(1, 1 << 62, 100)])
    one, two = near_dedup.dart_signatures(np.concatenate([a, b]).astype(np.uint64), np.repeat([0, 1], 600), 2)
    assert abs((one == two).mean() - 500 / 700) < 0.15
    weights = np.repeat([3, 1], 600)
    one, two = near_dedup.dart_signatures(np.concatenate([a, a]).astype(np.uint64), np.repeat([0, 1], 600), 2, weights)
    assert abs((one == two).mean() - 1 / 3) < 0.15


def test_token_ids_equal_the_tokenizers_own():
    ids_of = packing.token_bytes(packing.tokenizer_path(None))
    rng = random.Random(5)
    latin = [chr(c) for c in range(0x250)]
    marks = ["'s", "'LL", "!'re", "  ", "\n", "²", "İ", "e\u0301", "中文", "<|endoftext|>", "ǅ", "12", "word"]
    texts = ["", " ", "x" * 5000, "don't 'sam' A1b2_c--d", *latin]
    texts += ["".join(rng.choice(rng.choice((latin, marks, "abcdeth "))) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        expected = ids_of.whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids_of(text), "<u4").tolist() == expected, repr(text)


def test_packing_is_gapless_and_checksums_match_the_tokenizer(spark):
    texts = [words(n, n) for n in (1, 50, 900, 3000)] + [None, "", "don't STOP 12 \x1c über <|endoftext|>"]
    rows = packing.pack(frame(spark, texts)).collect()
    whole = packing.token_bytes(packing.tokenizer_path(None)).whole
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), packing.SEQUENCE))
        for r in pieces:
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= packing.SEQUENCE
    assert packing.pack(frame(spark, ["x"]).limit(0)).count() == 0


def test_crossover_uses_every_length_once():
    from collections import Counter

    rng = random.Random(1)
    lengths = Counter(rng.randint(1, 2000) for _ in range(300))
    every = sorted(lengths.elements(), reverse=True)
    one, other = packing.best_fit(every, []), packing.best_fit(every[::-1], [])
    child = packing.crossover(one, other, lengths, rng)
    assert Counter(n for b in child for n in b) == lengths and max(map(sum, child)) <= packing.SEQUENCE


def test_raking_meets_given_targets(spark):
    cells = spark.createDataFrame([("a", "en", "t", 900), ("a", "de", "t", 50), ("b", "en", "t", 30), ("b", "de", "u", 20)],
                                  "source string, lang string, topic string, tokens bigint")
    targets = {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "de": 2}, "topic": {"t": 4, "u": 1}}
    rows = mixing.raked(cells, targets).collect()
    for margin, want in targets.items():
        for group, share in want.items():
            assert sum(r.weight for r in rows if r[margin] == group) == pytest.approx(share / sum(want.values()), abs=0.02)
    assert max(r.chance for r in rows) == pytest.approx(1.0)


def test_a_rare_cell_is_kept_whole_and_does_not_shrink_the_sample(spark):
    rows = [("a", "en", "t", 60_000), ("a", "de", "t", 20_000), ("b", "en", "t", 15_000), ("b", "de", "u", 5_000)]
    kind = "source string, lang string, topic string, tokens bigint"
    for cells in (rows, [*rows, ("rare", "xx", "t", 3)]):
        got = mixing.raked(spark.createDataFrame(cells, kind)).collect()
        assert sum(r.tokens * r.chance for r in got) == pytest.approx(sum(c[3] for c in cells) / 2, rel=0.001)
        assert max(r.chance for r in got) <= 1
    assert [r.chance for r in got if r.source == "rare"] == [1.0]
    targets = {"source": {"a": 1, "b": 1}}
    got = mixing.raked(spark.createDataFrame(rows, kind), targets, 30_000).collect()
    assert sum(r.tokens * r.chance for r in got if r.source == "b") == pytest.approx(15_000, rel=0.02)


def test_mixing_takes_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, 0), (2, "a b", "en", "s", 3), (2, "a b", "en", "s", 3)], SCHEMA)
    drawn = mixing.mixed(docs)
    assert drawn.columns == docs.columns and drawn.count() <= 3
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mixing_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s", 3), (2, None, None, None, 0)], SCHEMA).selectExpr(
        "*", "doc_id AS _cell", "'mine' AS topic", "-1 AS tokens", "-doc_id AS chance", "7 AS cell_topic", "'x' AS `row`")
    assert sorted(mixing.mixed(docs, budget=1e9).collect()) == sorted(docs.collect())


def test_base_spans_follow_the_patterns():
    text = "write to a.b@mail.example.com or +1 (212) 555-0100, card 4111 1111 1111 1111, not 4111111111111112, host 10.0.0.1 or 300.1.1.1"
    spans = personal_data.base_spans(text)
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in spans] == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (212) 555-0100"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]


def test_reliable_contexts_reveal_mistyped_identifiers(spark):
    # Made-up card numbers: a valid prefix with the check digit that makes it pass.
    cards = [c for c in (f"41111111111{n:05d}" for n in range(2000)) if personal_data.luhn(c)][:30]
    texts = [f"please charge card number {c} today" for c in cards] + ["please charge card number 4111111111111112 today", None, ""]
    rows = {r.doc_id: r for r in personal_data.personal_data(frame(spark, texts)).collect()}
    assert rows[0].n_card == 1 and rows[30].n_card == 0 and rows[30].spans == "card:26:42"
    assert rows[31].spans == rows[32].spans == ""


def test_language_model_is_normalised_and_counts_are_exact(spark):
    model = language_model.Vectors(np.array([50.0, 20, 5, 0]))
    language_model.Trainer(model, 1).learn(np.array([[4, 0, 1, 0, 1, 0], [0, 1, 0, 1, 0, 1]]).repeat(100_000, axis=1))
    chances = np.exp(model.inner(slice(None)) @ model.after[:4].T - model.log_normalisers(0, 5)[:, None])
    assert chances.sum(1) == pytest.approx(np.ones(5), abs=1e-4) and chances[0, 1] > 0.8 and chances[1, 0] > 0.8
    docs = frame(spark, ["A b a", "b", None])
    rows = {r.doc_id: r for r in language_model.scored(docs, docs.where("doc_id < 2")).collect()}
    assert rows[0].train_tokens == 6 and (rows[0].n_tokens, rows[0].n_known, rows[2].n_tokens) == (4, 4, 1)
    assert rows[2].base_score == pytest.approx(np.log10(3 / (6 + 3 + 1)))


def test_toxicity_recognises_unseen_misspellings():
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(300):
        said = words(30, i).split()
        if i % 3 == 0:
            said.insert(rng.randrange(30), rng.choice(["nastyword", "nastywords", "nastyworded"]))
        texts.append(" ".join(said))
        labels.append(int(i % 3 == 0))
    parts, bias = toxicity.train(texts, np.array(labels))

    def odds(text):
        return bias + toxicity.worst_passage(toxicity.word_values(text.split(), parts))[1]

    assert odds(f"{words(20, 901)} nastyworrd {words(20, 902)}") > 0 > odds(words(40, 903))
    assert toxicity.train([], np.array([], int))[1] == 0.0


def test_quality_keeps_prose_and_drops_filler(spark):
    good = [words(60, i).capitalize() + "." for i in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in words(40, i).split()) for i in range(60, 75)]
    docs = frame(spark, [*good, *bad, None])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(75)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.keep_quality(docs, labels).collect()}
    assert kept >= set(range(60)) and not kept & set(range(60, 75))
    assert quality.keep_quality(docs, labels.limit(0)).count() == 76


def test_page_text_leaves_out_side_parts(spark):
    def page(i):
        return (f"<html><title>t{i}</title><script>x='</p>'</script><body><nav><li><a href=/>{words(1, i)}</a></nav><article><h1>{words(4, i)}</h1>"
                f"<p>{words(40, i + 1)} &amp; more.<p>{words(30, i + 2)}.</article><footer>&copy; {words(5, i)}</footer>")

    rows = [(i, None, page(i)) for i in range(120)] + [(120, "u", None), (121, "u", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in html_text.main_text(pages, pages).collect()}
    assert got[7].text == f"{words(4, 7)}\n{words(40, 8)} & more.\n{words(30, 9)}."
    assert got[120].text == got[121].text == "" and got[7].n_chars == len(got[7].text)


def test_quality_tells_filler_in_plain_words_from_prose(spark):
    prose = [words(60, i) for i in range(80)]
    filler = [" ".join(random.Random(i).choices(["cheap", "deal", "bonus", "casino", "winner"], k=60)) for i in range(80, 110)]
    docs = frame(spark, [*prose, *filler, None, " "])
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 110, 2)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.keep_quality(docs, labels).collect()}
    assert kept == {*range(80), 110, 111}


def test_markup_with_signs_in_attributes_and_a_very_long_page():
    assert [b[1] for b in html_text.blocks("""<p title="a > b" x = 'c>d'>Hi</p><p a=">one <p b=two>x""")] == ["Hi", "one", "x"]
    assert [b[1] for b in html_text.blocks("<p title=a'b>it's</p><a href=x>1 > 0</a>")] == ["it's", "1 > 0"]
    long = html_text.blocks("<p>a b</p>" * 50_000)
    groups = list(html_text.similar_lengths([3, len(long), 0, 5, 4]))
    assert groups == [[0, 4, 3], [1]]
    x, mask = html_text._padded([html_text.features(long)])
    assert html_text.Labeller().chances(x, mask).shape == (1, 50_000)
    late = [html_text.features([(("p",), "w " * 3000 + end, 0.0)]) for end in ("one", "two")]
    assert (late[0] != late[1]).any()


def test_language_model_learns_which_words_follow_on_texts_held_out(spark):
    def text(seed):
        rng = random.Random(seed)
        return " ".join(w for _ in range(1500) for w in rng.choice([("north", "sea"), ("old", "town"), ("red", "wine"), ("tall", "tree")]))

    docs = frame(spark, [text(i) for i in range(200)] + ["north sea " * 150_000])
    rows = language_model.scored(docs, docs.where("doc_id < 150")).collect()
    assert len(rows) == 201 and all(r.score > r.base_score * 0.85 for r in rows)
    assert language_model.scored(docs, docs.limit(0)).where("n_known > 0").count() == 0
    assert language_model.scored(docs.limit(0), docs).count() == 0
