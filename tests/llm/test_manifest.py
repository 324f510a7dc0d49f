"""The manifest is compared with trees that are built level by level, and its proofs are folded again."""

import random
import zlib
from hashlib import sha256

import pytest

from lakeworks.llm import manifest as mf


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[i:i + 3])) for i in range(0, len(last), 3)])
    return levels


def _siblings(levels, i):
    out = ""
    for level in levels[:-1]:
        start = i - i % 3
        out += "".join(level[j] for j in range(start, min(start + 3, len(level))) if j != i)
        i //= 3
    return out


def _leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _levels([_leaf(r, r[4]) for r in sorted(groups[name], key=lambda r: r[0])]) for name in names}
    top = _levels([trees[name][-1][0] for name in names])
    out = {}
    for at, name in enumerate(names):
        for i, row in enumerate(sorted(groups[name], key=lambda r: r[0])):
            changed = row[4] is not None and "\n" in row[4] and zlib.crc32(str(row[0]).encode()) % 2 == 0
            out[row[0]] = (_leaf(row, row[4]), trees[name][-1][0], top[-1][0], _hash(_siblings(trees[name], i) + _siblings(top, at)), not changed)
    return out


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 27, 28, 80, 81])
def test_places_in_the_log(leaves):
    nodes = [_hash(str(i)) for i in range(leaves)]
    levels = _levels(nodes)
    depth = mf.depth_of(leaves, 9)
    log = mf.build_log(nodes, depth)
    assert depth == len(levels) - 1 and len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for number, level in enumerate(levels):
        assert [log[i] for i in mf.places(number, leaves, depth)] == level
    for i, (siblings, turns) in enumerate(mf.proofs(log, leaves, depth)):
        assert siblings == _siblings(levels, i) and mf.folded(nodes[i], siblings, turns) == log[-1]


@pytest.mark.parametrize("levels", [1, 6])
def test_registered_job_on_a_table(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(mf.manifest, "__defaults__", ("leaf", levels))
    rng = random.Random(levels)
    sources = [None, "", "web", "web", "web", "web", "büro", "news"] + [f"host{i}" for i in range(8)]
    rows = [(i, rng.choice(sources), rng.choice(["en", None]), rng.choice([None, 12]), rng.choice([None, "", "a\nbé", "plain", "\n"]))
            for i in rng.sample(range(-50, 5000), 150)]
    spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string").repartition(4).write.parquet(
        scratch + "/documents.parquet")
    found = mf.document_manifest(spark, scratch).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == _expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_odd_rows(spark):
    schema = "doc_id bigint, source string, leaf string, name string, tree int, root int"
    rows = [(None, None, _hash("a"), "x", 1, 1), (3, None, _hash("b"), "y", 1, 1), (3, None, _hash("b"), "y", 1, 1), (3, "s", _hash("c"), None, 1, 1)]
    found = mf.manifest(spark.createDataFrame(rows, schema), "source", "doc_id").collect()
    assert len(found) == 4 and {r.row.name for r in found} == {"x", "y", None}
    assert all(mf.folded(r.leaf, r.siblings, r.turns) == r.root for r in found)
    assert mf.manifest(spark.createDataFrame([], schema), "source", "doc_id").collect() == []
