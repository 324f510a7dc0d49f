"""Alt-text jobs over a Markdown site: corpus scan, image links, asset resolution, the link
ledger, captioning with a caller-supplied model and article rewriting.

Inputs are the article table ``markdown_files (path, content)``, the object inventory
``bucket_objects`` (bucket 'site-content' holds the site) and the ledger ``link_ledger``.
Ledger and corpus changes are published as new versions; nothing is edited in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import documents as d
from lakeworks.sources import storage
from lakeworks.sources.tables import job_dir, load

SITE_BUCKET = "site-content"
ASSET_FOLDERS = ["static"]


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.corpus(load(spark, data_dir, "markdown_files", ["path", "content"]))


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bucket_objects", ["bucket", "key"]).where(F.col("bucket") == SITE_BUCKET)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "link_ledger", d.LEDGER_COLUMNS)


def markdown_corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Markdown article as text with normalised line ends."""
    return _corpus(spark, data_dir)


def image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image link of every article with its full match, alt text and path."""
    return d.image_links(_corpus(spark, data_dir))


def link_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1,000 characters of text on each side of each link's first occurrence."""
    docs = _corpus(spark, data_dir)
    return d.link_context(docs, d.image_links(docs))


def asset_path_resolve(spark: SparkSession, data_dir: str, asset_folders: list[str] = ASSET_FOLDERS) -> DataFrame:
    """Each image link resolved to the first candidate file present in the site inventory."""
    return d.resolve_assets(d.image_links(_corpus(spark, data_dir)), _inventory(spark, data_dir), asset_folders)


def site_image_usage(spark: SparkSession, data_dir: str, asset_folders: list[str] = ASSET_FOLDERS) -> DataFrame:
    """How many links and articles show each image file of the site; unused files have 0."""
    stored = load(spark, data_dir, "bucket_objects", ["bucket", "key", "size"]).where(F.col("bucket") == SITE_BUCKET)
    return d.image_usage(_corpus(spark, data_dir), stored.select("key", "size"), asset_folders)


def discover(spark: SparkSession, docs: DataFrame, inventory: DataFrame, ledger: DataFrame,
             asset_folders: list[str], update_existing_alt: bool, ws: str) -> DataFrame:
    """New ledger rows for resolved links; unresolved links are written to ``ws/unresolved``."""
    links = d.image_links(docs)
    resolved = d.resolve_assets(links, inventory, asset_folders)
    links.join(resolved.select("path", "position"), ["path", "position"], "left_anti") \
        .write.mode("overwrite").parquet(ws + "/unresolved")
    return d.new_ledger_rows(links, resolved, ledger, with_alt=update_existing_alt)


def link_ledger_merge(spark: SparkSession, data_dir: str, asset_folders: list[str] = ASSET_FOLDERS) -> DataFrame:
    """Add newly found links without alt text as INFERENCE_REQUIRED; publish the merged ledger
    and return the added rows."""
    ws = job_dir(spark, "link_ledger_merge", data_dir)
    ledger = _ledger(spark, data_dir)
    new = discover(spark, _corpus(spark, data_dir), _inventory(spark, data_dir), ledger, asset_folders, False, ws)
    new.write.mode("overwrite").parquet(ws + "/added")
    added = spark.read.parquet(ws + "/added")
    storage.publish(ledger.unionByName(added), ws + "/ledger")
    return added


def alt_text_discovery(spark: SparkSession, data_dir: str, asset_folders: list[str] = ASSET_FOLDERS,
                       update_existing_alt: bool = False) -> DataFrame:
    """Scan the corpus, record links lacking alt text whose image exists; return the whole ledger."""
    ws = job_dir(spark, "alt_text_discovery", data_dir)
    ledger = _ledger(spark, data_dir)
    new = discover(spark, _corpus(spark, data_dir), _inventory(spark, data_dir), ledger, asset_folders, update_existing_alt, ws)
    path = storage.publish(ledger.unionByName(new), ws + "/ledger")
    return spark.read.parquet(path)


def status_worklist(spark: SparkSession, data_dir: str, status: str = d.INFERENCE_REQUIRED) -> DataFrame:
    """The ledger's links of one status grouped by article."""
    return d.worklist(_ledger(spark, data_dir), status)


def rewrite(spark: SparkSession, docs: DataFrame, ledger: DataFrame, ws: str) -> DataFrame:
    """Publish the rewritten corpus and the ledger with applied rows UPDATED; return the corpus."""
    corpus_path = storage.publish(d.rewrite_articles(docs, ledger), ws + "/corpus")
    storage.publish(d.mark_updated(ledger, docs), ws + "/ledger")
    return spark.read.parquet(corpus_path)


def alt_text_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ready image links with their new links in a new corpus version."""
    ws = job_dir(spark, "alt_text_apply", data_dir)
    return rewrite(spark, _corpus(spark, data_dir), _ledger(spark, data_dir), ws)


def generate(spark: SparkSession, docs: DataFrame, ledger: DataFrame, model: Callable[[str, str, str], str], ws: str) -> DataFrame:
    """Caption every pending link, persist the model answers, publish the ready ledger.

    The answers are written before they are used, so a retried or recomputed task never asks
    the model again for rows already answered in this run.
    """
    d.caption_pending(ledger, docs, model).write.mode("overwrite").parquet(ws + "/captions")
    captions = spark.read.parquet(ws + "/captions")
    path = storage.publish(d.apply_captions(ledger, captions), ws + "/ledger")
    return spark.read.parquet(path)


def alt_text_generation(spark: SparkSession, data_dir: str, model: Callable[[str, str, str], str]) -> DataFrame:
    """Caption pending links with ``model(context, rel_img_path, abs_img_path)``; return the ledger."""
    ws = job_dir(spark, "alt_text_generation", data_dir)
    return generate(spark, _corpus(spark, data_dir), _ledger(spark, data_dir), model, ws)


def alt_text_cycle(spark: SparkSession, data_dir: str, model: Callable[[str, str, str], str],
                   asset_folders: list[str] = ASSET_FOLDERS) -> DataFrame:
    """Discovery, captioning and rewriting end to end; return the rewritten corpus.

    Each run continues from what earlier ones published, so new articles are picked up and a stopped
    run loses nothing."""
    ws = job_dir(spark, "alt_text_cycle", data_dir)
    return continue_alt_text(spark, _corpus(spark, data_dir), _inventory(spark, data_dir), _ledger(spark, data_dir), model, ws, asset_folders)


LINK = ["article_path", "rel_img_path"]


def model_answers(spark: SparkSession, ws: str) -> DataFrame:
    """The model's answers of all runs in ``ws``, one per link."""
    path = ws + "/answers"
    rows = spark.read.schema(d.CAPTION_SCHEMA).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], d.CAPTION_SCHEMA)
    return rows.where(F.col("alt_text").isNotNull()).groupBy(*LINK).agg(F.min("alt_text").alias("alt_text"))


def continue_alt_text(spark: SparkSession, docs: DataFrame, inventory: DataFrame, ledger: DataFrame,
                      model: Callable[[str, str, str], str], ws: str, asset_folders: list[str] = ASSET_FOLDERS) -> DataFrame:
    """One alt-text run over the articles ``docs``, from the ledger that the last run in ``ws`` published.

    ``ledger`` is the start of the first run.  Answers are stored before they are used, and a link with
    an answer is never sent to the model again.  Articles get the new links of earlier runs as well,
    since they arrive with the old ones.
    """
    def publish(changed: DataFrame) -> DataFrame:
        return spark.read.parquet(storage.publish(changed, ws + "/ledger"))

    last = storage.read_latest(spark, ws + "/ledger")
    ledger = ledger.dropDuplicates(LINK) if last is None else last
    ledger = publish(ledger.unionByName(discover(spark, docs, inventory, ledger, asset_folders, False, ws)))
    pending = ledger.where(F.col("status") == d.INFERENCE_REQUIRED).join(docs.select(F.col("path").alias("article_path")), "article_path", "left_semi")
    unanswered = pending.join(model_answers(spark, ws), LINK, "left_anti")
    d.caption_pending(unanswered, docs, model).write.mode("append").parquet(ws + "/answers")
    ledger = publish(d.apply_captions(ledger, model_answers(spark, ws).join(pending, LINK, "left_semi")))
    relinked = F.when((F.col("status") == d.UPDATED) & F.col("new_link_md").isNotNull(), d.READY_TO_UPDATE).otherwise(F.col("status"))
    corpus = storage.publish(d.rewrite_articles(docs, ledger.withColumn("status", relinked)), ws + "/corpus")
    publish(d.mark_updated(ledger, docs))
    return spark.read.parquet(corpus)


# Reference SQL for DuckDB over tables registered under their names.
CORPUS_SQL = r"""
SELECT path, regexp_replace(content, '\r\n?', chr(10), 'g') AS text FROM markdown_files WHERE suffix(lower(path), '.md')
"""
WORKLIST_SQL = """
SELECT article_path, list_sort(list(rel_img_path)) AS rel_img_paths, count(*) AS links
FROM link_ledger WHERE status = 'INFERENCE_REQUIRED' GROUP BY article_path
"""


def unresolved_image_links(spark: SparkSession, data_dir: str, asset_folders: list[str] = ASSET_FOLDERS) -> DataFrame:
    """Image links whose file is found under none of the candidate paths (broken images)."""
    links = d.image_links(_corpus(spark, data_dir))
    resolved = d.resolve_assets(links, _inventory(spark, data_dir), asset_folders)
    return links.join(resolved.select("path", "position"), ["path", "position"], "left_anti") \
        .select("path", "position", "full_match", "link_path")
