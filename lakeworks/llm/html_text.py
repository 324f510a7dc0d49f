"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks.  A bidirectional LSTM reads for each block its tag path and
its hashed words, and labels it as main text or not with the whole page in view.  It is trained in numpy on
a bounded sample of pages whose own markup tells the article from the rest; for part of them the telling
tags are hidden, so that the labeller also learns from everything else.

Defined results: null and empty pages have empty text.  Scripts, styles, comments and markup never count as
text, unclosed or stray tags do no harm, and a page cut off in the middle is read as far as it goes.
Repeated rows get equal texts.  Without telling markup anywhere all blocks are kept.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.common import hashed_sample
from lakeworks.session import ship_package
from lakeworks.sources.tables import load

#: Most pages used for training, and most blocks of one of them in a training sequence.
TRAINING_PAGES, TRAINING_BLOCKS = 300, 60
PATH, WORDS, HIDDEN, EPOCHS, BATCH, RATE = 48, 16, 12, 12, 20, 0.02
FEATURES = PATH + WORDS + 4
#: Most blocks, padding included, that the labeller reads at once.
TOGETHER = 16_384
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select)\b.*?(?:</\1\s*>|\Z)|"""
    r"""<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code em font i img kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_AGAIN = frozenset("p li dt dd tr td th option".split())
_MAIN = re.compile(r"^(article|main)\b")
_ASIDE = re.compile(r"^(nav|header|footer|aside|form|head|title|button|dialog)\b|\b(ad|ads|advert|comments?|cookie|sidebar|menu|notice|promo|banner|share|related)\b")


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(tag path, text, share of the text inside links) of each text block in page order."""
    path: list[tuple[str, str]] = []
    out, parts, linked, in_link, at = [], [], 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((tuple(p for _, p in path), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m.group(3) or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = (not m.group(2)) if tag == "a" else in_link
            parts.append(" " if tag == "br" else "")
            continue
        close()
        in_link = False
        names = [t for t, _ in path]
        if m.group(2):
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag):]
        elif tag not in _VOID:
            if tag in _AGAIN and names and names[-1] == tag:
                path.pop()
            path.append((tag, f"{tag} {' '.join(_NAMES.findall(m.group(4))).lower()}".strip()))
    parts.append(page[at:])
    close()
    return out


def label(path: tuple[str, ...]) -> int | None:
    """1 inside the article, 0 outside or in one of its side parts, as far as the markup tells."""
    return int(any(_MAIN.search(p) for p in path) and not any(_ASIDE.search(p) for p in path))


def features(found: list[tuple[tuple[str, ...], str, float]], hide: bool = False) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, length, links, and place on the page."""
    x = np.zeros((len(found), FEATURES), np.float32)
    for i, (path, text, linked) in enumerate(found):
        for part in path:
            if not (hide and (_MAIN.search(part) or _ASIDE.search(part))):
                x[i, zlib.crc32(part.encode("utf-8", "replace")) % PATH] = 1
        words = Counter(text.lower().split())
        for word, n in words.items():
            x[i, PATH + zlib.crc32(word.encode("utf-8", "replace")) % WORDS] += n / words.total()
        x[i, -4:] = np.log1p(len(text)) / 5, linked, i / len(found), text[-1] in ".!?"
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM over padded sequences [page, block, feature]."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.cells = [rng.normal(0, 0.2, (FEATURES + HIDDEN + 1, 4 * HIDDEN)) for _ in range(2)]
        self.out = rng.normal(0, 0.2, 2 * HIDDEN + 1)

    def _read(self, x: np.ndarray, cell: np.ndarray, mask: np.ndarray, learn: bool) -> tuple[np.ndarray, list]:
        pages, steps, _ = x.shape
        h, c, seen = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN)), []
        states = np.zeros((pages, steps, HIDDEN))
        for t in range(steps):
            joined = np.concatenate([x[:, t], h, np.ones((pages, 1))], 1)
            gates = joined @ cell
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, on = np.tanh(gates[:, 3 * HIDDEN:]), mask[:, t, None]
            old, c = c, np.where(on, f * c + i * g, c)
            h = np.where(on, o * np.tanh(c), h)
            if learn:
                seen.append((joined, i, f, o, g, old, c, on))
            states[:, t] = h
        return states, seen

    def _both(self, x: np.ndarray, mask: np.ndarray, learn: bool = False):
        one, seen_one = self._read(x, self.cells[0], mask, learn)
        two, seen_two = self._read(x[:, ::-1], self.cells[1], mask[:, ::-1], learn)
        joined = np.concatenate([one, two[:, ::-1], np.ones((*mask.shape, 1))], 2)
        return joined, seen_one, seen_two

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return _sigmoid(self._both(x, mask)[0] @ self.out)

    @staticmethod
    def _back(slopes: np.ndarray, seen: list, cell: np.ndarray) -> np.ndarray:
        total, dh, dc = np.zeros_like(cell), 0.0, 0.0
        for t in range(len(seen) - 1, -1, -1):
            joined, i, f, o, g, old, c, on = seen[t]
            dh = dh + slopes[:, t]
            tanh = np.tanh(c)
            inner = dc + dh * o * (1 - tanh ** 2)
            gates = np.concatenate([inner * g * i * (1 - i), inner * old * f * (1 - f), dh * tanh * o * (1 - o), inner * i * (1 - g ** 2)], 1) * on
            total += joined.T @ gates
            dh = np.where(on, (gates @ cell.T)[:, FEATURES:-1], dh)
            dc = np.where(on, inner * f, dc)
        return total

    def fit(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, seed: int = 3) -> Labeller:
        rng, params = np.random.default_rng(seed), [*self.cells, self.out]
        squares = [np.full_like(p, 1e-6) for p in params]
        for _ in range(EPOCHS):
            order = rng.permutation(len(x))
            for at in range(0, len(order), BATCH):
                rows = order[at:at + BATCH]
                joined, one, two = self._both(x[rows], mask[rows], learn=True)
                wrong = (_sigmoid(joined @ self.out) - y[rows]) * mask[rows] / len(rows)
                back = wrong[..., None] * self.out
                slopes = [self._back(back[..., :HIDDEN], one, self.cells[0]),
                          self._back(back[:, ::-1, HIDDEN:-1], two, self.cells[1]), np.einsum("pt,ptk->k", wrong, joined)]
                for p, g, s in zip(params, slopes, squares, strict=True):
                    s += 0.05 * (g * g - s)
                    p -= RATE * g / np.sqrt(s + 1e-8)
        return self


def similar_lengths(lengths: list[int]) -> Iterator[list[int]]:
    """Numbers of the non-empty pages in groups that are read together: at most ``TOGETHER`` padded blocks, or one page."""
    some: list[int] = []
    for i in sorted((i for i, n in enumerate(lengths) if n), key=lambda i: lengths[i]):
        if some and (len(some) + 1) * lengths[i] > TOGETHER:
            yield some
            some = []
        some.append(i)
    if some:
        yield some


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, rows), default=0)
    x, mask = np.zeros((len(rows), longest, FEATURES), np.float32), np.zeros((len(rows), longest), bool)
    for i, row in enumerate(rows):
        x[i, :len(row)], mask[i, :len(row)] = row, True
    return x, mask


def trained(pages: list[str]) -> Labeller | None:
    """A labeller fitted on pages whose markup tells their article; None if there is no such page."""
    rows, labels = [], []
    for n, page in enumerate(pages):
        found = blocks(page)
        marks = [label(path) for path, _, _ in found]
        if any(marks) and len(found) > 1:
            part = slice(max(0, len(found) - TRAINING_BLOCKS), None) if n % 2 else slice(0, TRAINING_BLOCKS)
            rows.append(features(found, hide=n % 4 == 0)[part])
            labels.append(np.array(marks, np.float32)[part])
    if not rows:
        return None
    x, mask = _padded(rows)
    y = np.zeros(mask.shape, np.float32)
    for i, marks in enumerate(labels):
        y[i, :len(marks)] = marks
    return Labeller().fit(x, mask, y)


def main_text(pages: DataFrame, training: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html), learned from column ``html`` of ``training``."""
    ship_package(pages.sparkSession)
    model = trained([r.html or "" for r in training.select("html").limit(TRAINING_PAGES).collect()])
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts: list[str] = [""] * batch.num_rows
            found = [blocks(p or "") for p in batch.column(2).to_pylist()]
            for some in similar_lengths([len(f) for f in found]):
                x, mask = _padded([features(found[i]) for i in some])
                keep = model.chances(x, mask) >= 0.5 if model else mask
                for i, row in zip(some, keep, strict=True):
                    texts[i] = "\n".join(b[1] for b, k in zip(found[i], row, strict=False) if k)
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    source = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return source.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = load(spark, data_dir, "pages", ["page_id", "url", "html"])
    return main_text(pages, hashed_sample(pages, "page_id", TRAINING_PAGES))
