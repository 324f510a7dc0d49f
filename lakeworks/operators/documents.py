"""Markdown corpora: image links, their context, asset resolution and the alt-text ledger.

The ledger holds one row per (article_path, rel_img_path) and a status that moves from
INFERENCE_REQUIRED to READY_TO_UPDATE to UPDATED.  Every step is a join or aggregate over the
corpus and the ledger; articles are rewritten with ``aggregate(..., replace)`` over their own
ready links, so no article text is collected anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.paths import normalise, parent_folder

# Markdown image link: '!' '[' alt ']' '(' path ')', alt and path greedy within one line.
# (?d) makes only '\n' end a line, so '.' matches every other character.
IMAGE_LINK = r"(?d)!\[(.*)\]\((.*)\)"
# The same link with the shortest alt text and path, so two images on one line are two links.
IMAGE_LINK_SHORTEST = r"(?d)!\[(.*?)\]\((.*?)\)"

INFERENCE_REQUIRED = "INFERENCE_REQUIRED"
READY_TO_UPDATE = "READY_TO_UPDATE"
UPDATED = "UPDATED"

#: An image link up to the end of its target, and names of image files.
IMAGE_TARGET = r"!\[[^\]\n]*\]\(([^ \t\n)]+)"
IMAGE_FILE = r"(?i)\.(png|jpe?g|gif|webp|bmp|svg)\z"

LEDGER_COLUMNS = ["article_path", "rel_img_path", "abs_img_path", "original_link_md", "original_alt_text",
                  "new_alt_text", "new_link_md", "status"]


def normalise_newlines(text: Column) -> Column:
    """CRLF and lone CR become LF; nothing else changes."""
    return F.regexp_replace(text, "\r\n?", "\n")


def corpus(files: DataFrame) -> DataFrame:
    """Markdown articles (suffix '.md' in any case) as (path, text) with normalised newlines."""
    return files.where(F.lower(F.col("path")).endswith(".md")).select("path", normalise_newlines(F.col("content")).alias("text"))


def image_links(docs: DataFrame, greedy: bool = True) -> DataFrame:
    """One row per image link match: path, position (from 0), full_match, alt_text, link_path.

    By default alt text and path are greedy within a line (two images on one line form one
    match); ``greedy=False`` takes the shortest match instead.
    """
    pattern = IMAGE_LINK if greedy else IMAGE_LINK_SHORTEST
    ex = docs.select("path", F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(pattern), 0)).alias("position", "full_match"))
    return ex.select(
        "path", F.col("position").cast("int"), "full_match",
        F.nullif(F.regexp_extract(F.col("full_match"), pattern, 1), F.lit("")).alias("alt_text"),
        F.regexp_extract(F.col("full_match"), pattern, 2).alias("link_path"),
    )


def context_window(text: Column, needle: Column, radius: int = 1000) -> Column:
    """Up to ``radius`` characters on each side of the first occurrence of ``needle``."""
    s = F.instr(text, needle) - 1
    start = F.greatest(s - radius, F.lit(0))
    end = F.least(F.length(text), s + F.length(needle) + radius)
    return F.when(s >= 0, F.substring(text, start + 1, end - start))


def link_context(docs: DataFrame, links: DataFrame, radius: int = 1000) -> DataFrame:
    j = links.join(docs, "path")
    return j.select("path", "position", context_window(F.col("text"), F.col("full_match"), radius).alias("context"))


def resolve_assets(links: DataFrame, inventory_keys: DataFrame, asset_folders: list[str]) -> DataFrame:
    """First candidate path of each link that exists in the inventory (links that resolve only).

    Candidates in order: the path from the site root, beside the article, then under each asset
    folder; each is normalised and matched exactly.  One equi-join against the inventory keys
    replaces per-link existence checks.
    """
    p = F.regexp_replace(F.col("link_path"), "^/", "")
    folder = parent_folder(F.col("path"))
    cands = [p, F.concat(folder, F.lit("/"), p)] + [F.concat(F.lit(a.strip("/")), F.lit("/"), p) for a in asset_folders]
    ex = links.select("path", "position", "link_path", F.posexplode(F.array(*cands)).alias("rank", "candidate"))
    ex = ex.withColumn("candidate", normalise(F.col("candidate"))).where(F.col("candidate").isNotNull())
    keys = inventory_keys.select(F.col("key").alias("candidate")).distinct()
    hits = ex.join(keys, "candidate")
    return hits.groupBy("path", "position", "link_path").agg(F.min_by("candidate", "rank").alias("resolved_key"))


def image_usage(docs: DataFrame, inventory: DataFrame, asset_folders: list[str]) -> DataFrame:
    """Links and articles that lead to each image file of ``inventory`` (key, size), 0 for unused files.

    Every target counts, also several on a line and those followed by a title.
    """
    links = docs.select("path", F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(IMAGE_TARGET), 1)).alias("position", "link_path"))
    per_article = resolve_assets(links, inventory, asset_folders).groupBy("resolved_key", "path").agg(F.count(F.lit(1)).alias("links"))
    used = per_article.groupBy(F.col("resolved_key").alias("key")).agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("articles"))
    images = inventory.where(F.col("key").rlike(IMAGE_FILE))
    return images.join(used, "key", "left").select(
        "key", "size", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("articles", F.lit(0)).alias("articles"))


def new_ledger_rows(links: DataFrame, resolved: DataFrame, ledger: DataFrame, abs_root: str = "/srv/site/",
                    with_alt: bool = False) -> DataFrame:
    """Ledger rows for resolved links not yet in the ledger, first link per (article, path)."""
    cand = links.join(resolved.select("path", "position", "resolved_key"), ["path", "position"])
    if not with_alt:
        cand = cand.where(F.col("alt_text").isNull())
    first = cand.groupBy("path", "link_path").agg(F.min_by(F.struct("full_match", "resolved_key", "alt_text"), "position").alias("f"))
    rows = first.select(
        F.col("path").alias("article_path"), F.col("link_path").alias("rel_img_path"),
        F.concat(F.lit(abs_root), F.col("f.resolved_key")).alias("abs_img_path"),
        F.col("f.full_match").alias("original_link_md"), F.col("f.alt_text").alias("original_alt_text"),
        F.lit(None).cast("string").alias("new_alt_text"), F.lit(None).cast("string").alias("new_link_md"),
        F.lit(INFERENCE_REQUIRED).alias("status"),
    )
    return rows.join(ledger.select("article_path", "rel_img_path"), ["article_path", "rel_img_path"], "left_anti")


def worklist(ledger: DataFrame, status: str = INFERENCE_REQUIRED) -> DataFrame:
    """Per article with at least one link of ``status``: its sorted image paths and their count."""
    return (ledger.where(F.col("status") == status).groupBy("article_path")
            .agg(F.array_sort(F.collect_list("rel_img_path")).alias("rel_img_paths"), F.count(F.lit(1)).alias("links")))


def ready_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where((F.col("status") == READY_TO_UPDATE) & F.col("new_link_md").isNotNull())


def rewrite_articles(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Replace each article's ready links in order of first position in the original text
    (absent last, ties by rel_img_path); every replacement applies to the previous result."""
    ready = ready_rows(ledger).select(F.col("article_path").alias("path"), "rel_img_path", "original_link_md", "new_link_md")
    per_article = ready.groupBy("path").agg(F.collect_list(F.struct("rel_img_path", "original_link_md", "new_link_md")).alias("r"))
    j = docs.join(per_article, "path", "left")
    big = F.lit(2 ** 31 - 1)
    keyed = F.transform(F.coalesce(F.col("r"), F.array()), lambda x: F.struct(
        F.when(F.instr(F.col("text"), x["original_link_md"]) > 0, F.instr(F.col("text"), x["original_link_md"])).otherwise(big).alias("pos"),
        x["rel_img_path"].alias("rel"), x["original_link_md"].alias("old"), x["new_link_md"].alias("new")))
    ordered = F.array_sort(keyed)
    text = F.aggregate(ordered, F.col("text"), lambda acc, x: F.replace(acc, x["old"], x["new"]))
    return j.select("path", text.alias("text"), F.size(ordered).cast("bigint").alias("applied"))


def mark_updated(ledger: DataFrame, docs: DataFrame) -> DataFrame:
    """Ready rows of existing articles become UPDATED; all other rows stay as they are."""
    present = docs.select(F.col("path").alias("article_path"), F.lit(True).alias("present"))
    j = ledger.join(present, "article_path", "left")
    applied = (F.col("status") == READY_TO_UPDATE) & F.col("new_link_md").isNotNull() & F.coalesce(F.col("present"), F.lit(False))
    return j.select(*[F.when(applied, F.lit(UPDATED)).otherwise(F.col("status")).alias("status") if c == "status" else F.col(c)
                      for c in LEDGER_COLUMNS])


CAPTION_SCHEMA = T.StructType([
    T.StructField("article_path", T.StringType()),
    T.StructField("rel_img_path", T.StringType()),
    T.StructField("alt_text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def caption_pending(ledger: DataFrame, docs: DataFrame, model: Callable[..., str],
                    radius: int = 1000, images: DataFrame | None = None) -> DataFrame:
    """Ask ``model(context, rel_img_path, abs_img_path)`` for alt text of every pending link.

    With ``images`` (``path``, ``content`` as from the ``binaryFile`` reader) the image bytes
    are joined on the absolute image path and passed as a fourth argument.  Runs in
    ``mapInPandas`` so each task calls the model for its own slice of links; a failure is
    recorded per row and leaves that link pending.
    """
    pending = ledger.where(F.col("status") == INFERENCE_REQUIRED).join(
        docs.select(F.col("path").alias("article_path"), "text"), "article_path", "left")
    work = pending.select("article_path", "rel_img_path", "abs_img_path",
                          context_window(F.col("text"), F.col("original_link_md"), radius).alias("context"))
    with_bytes = images is not None
    if with_bytes:
        img = images.select(F.regexp_replace(F.col("path"), "^file:", "").alias("abs_img_path"), F.col("content").alias("image"))
        work = work.join(img, "abs_img_path", "left")
    else:
        work = work.withColumn("image", F.lit(None).cast("binary"))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for a, rel, ab, ctx, image in zip(pdf["article_path"], pdf["rel_img_path"], pdf["abs_img_path"], pdf["context"], pdf["image"]):
                try:
                    answer = model(ctx, rel, ab, image) if with_bytes else model(ctx, rel, ab)
                    rows.append((a, rel, str(answer), None))
                except Exception as exc:
                    rows.append((a, rel, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=CAPTION_SCHEMA.fieldNames())

    return work.mapInPandas(call, CAPTION_SCHEMA)


def apply_captions(ledger: DataFrame, captions: DataFrame) -> DataFrame:
    """Store successful captions: new alt text, new link and READY_TO_UPDATE."""
    ok = captions.where(F.col("alt_text").isNotNull()).select("article_path", "rel_img_path", F.col("alt_text").alias("_alt"))
    j = ledger.join(ok, ["article_path", "rel_img_path"], "left")
    hit = F.col("_alt").isNotNull()
    new_link = F.concat(F.lit("!["), F.col("_alt"), F.lit("]("), F.col("rel_img_path"), F.lit(")"))
    repl = {
        "new_alt_text": F.when(hit, F.col("_alt")).otherwise(F.col("new_alt_text")),
        "new_link_md": F.when(hit, new_link).otherwise(F.col("new_link_md")),
        "status": F.when(hit, F.lit(READY_TO_UPDATE)).otherwise(F.col("status")),
    }
    return j.select(*[repl.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])
