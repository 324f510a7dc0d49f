"""Batch jobs over page-view deliveries (``view_events``) and queue messages (``queue_messages``)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators import events
from lakeworks.sources import arrivals, partitioned, storage
from lakeworks.sources.tables import job_dir, load, table_path


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "view_events", ["delivery_id", "url", "time", "client_id", "arrived_at"])


def _batch_id(data_dir: str) -> str:
    return hashlib.sha1(table_path(data_dir, "view_events").encode()).hexdigest()[:16]


def count_new_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Count the views in files that the table at ``path`` did not have before; return all counters.

    Counts are stored per file.  So a file counts once, one that was written again replaces its own counts, and
    one that left the table, for instance for an archive, keeps them.
    """
    def count(rows: DataFrame, part: int) -> None:
        counts = rows.where(F.col("url").isNotNull()).groupBy("file", "url").agg(F.count(F.lit(1)).alias("views"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/part={part}")

    taken = arrivals.take_new(spark, path, root, count)
    stored = spark.read.schema("file string, url string, views bigint, part int").parquet(root + "/counts")
    return stored.join(taken, ["file", "part"], "left_semi").groupBy("url").agg(F.sum("views").alias("views"))


def view_counter_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every delivery per URL and add the counts of files that came later to the stored counters."""
    root = job_dir(spark, "view_counter_batch", data_dir)
    return count_new_files(spark, table_path(data_dir, "view_events"), root)


def count_new_identities(spark: SparkSession, batch: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Store the batch's not-yet-seen view identities as its own part; return exact counts.

    The seen set is a folder of parts, one per batch.  A batch is compared with the parts of
    the other batches only, so replaying it rewrites the same part with the same rows.
    """
    parts = root + "/seen"
    others = [d for d in storage.child_dirs(spark, parts) if d != f"batch={batch_id}"
              and storage.exists(spark, f"{parts}/{d}/{storage.SUCCESS}")]
    seen = spark.read.parquet(*[f"{parts}/{d}" for d in others]) if others else None
    events.unseen_identities(batch, seen).write.mode("overwrite").parquet(f"{parts}/batch={batch_id}")
    done = [d for d in storage.child_dirs(spark, parts) if storage.exists(spark, f"{parts}/{d}/{storage.SUCCESS}")]
    return events.exact_view_counts(spark.read.parquet(*[f"{parts}/{d}" for d in done]))


def view_counter_exact(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Count each view identity (url, time text, client id) once across batches and reruns."""
    root = job_dir(spark, "view_counter_exact", data_dir)
    return count_new_identities(spark, _views(spark, data_dir), root, batch_id or _batch_id(data_dir))


def top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed URLs by distinct views."""
    return events.top_urls(events.exact_view_counts(events.view_identities(_views(spark, data_dir))), k)


def view_uniques_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients per URL.  Small URLs need exact counts, so all are counted exactly."""
    return events.unique_clients(_views(spark, data_dir))


DAILY_VIEWS = T.StructType([T.StructField("url", T.StringType()), T.StructField("views", T.LongType()),
                            T.StructField("readers", T.LongType()), T.StructField("day", T.DateType())])
SEEN_VIEWS = "url string, time string, client_id string, view_time timestamp, part int, day date"


def revise_days(spark: SparkSession, new: DataFrame, root: str, part: int) -> None:
    """Add new deliveries to the stored views below ``root`` and replace the traffic table's days that they touch.

    The views are stored by day, so only those days are read again.
    """
    views = events.usable_views(new).withColumn("day", F.to_date("view_time"))
    views.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{root}/views/part={part}")
    seen = spark.read.schema(SEEN_VIEWS).parquet(root + "/views")
    days = [r.day for r in seen.where(F.col("part") == part).select("day").distinct().collect()]
    if days:
        current = events.daily_views(seen.where(F.col("day").isin(days)).drop("part", "day").distinct())
        (current.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(root + "/days"))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct views and readers per day and URL, kept in a table stored by day that late files revise."""
    root = job_dir(spark, "daily_page_views", data_dir)
    partitioned.ensure_table(spark, root + "/days", DAILY_VIEWS, ["day"])
    arrivals.take_new(spark, table_path(data_dir, "view_events"), root, lambda new, part: revise_days(spark, new, root, part))
    return partitioned.read_table(spark, root + "/days", DAILY_VIEWS).select("day", "url", "views", "readers")


def reader_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each reader's views grouped into visits, with entry page, exit page and length."""
    return events.reader_sessions(events.usable_views(_views(spark, data_dir)), gap_minutes)


def view_event_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split deliveries into usable rows (time parsed) and a quarantine with reasons."""
    path = out_dir or job_dir(spark, "view_event_quarantine", data_dir) + "/views"
    split = events.split_views(load(spark, data_dir, "view_events"))
    split = split.withColumn("quarantined", F.col("reason").isNotNull())
    split.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    return spark.read.schema(split.schema).parquet(path).where("quarantined").select("delivery_id", "url", "reason")


def message_pattern_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue messages whose attribute process_with_lambda has stringValue exactly '1'."""
    q = load(spark, data_dir, "queue_messages", ["message_id", "received_at", "receive_count", "body", "attributes"])
    return q.where(events.attribute_matches(F.col("attributes"))).select("message_id", "received_at", "receive_count", "body")


def outcome_routing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify each message as success or failure and write it to that outcome's destination."""
    path = out_dir or job_dir(spark, "outcome_routing", data_dir) + "/routed"
    q = load(spark, data_dir, "queue_messages").withColumn("outcome", events.outcome(F.col("body")))
    q.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return spark.read.schema(q.schema).parquet(path).select("message_id", "received_at", "outcome")


# Reference SQL for DuckDB over tables registered under their names.
VIEW_COUNTS_SQL = "SELECT url, count(*) AS views FROM view_events WHERE url IS NOT NULL GROUP BY url"
EXACT_VIEW_COUNTS_SQL = """
SELECT url, count(*) AS views FROM (SELECT DISTINCT url, time, client_id FROM view_events WHERE url IS NOT NULL) GROUP BY url
"""
TOP_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, url) AS INTEGER) AS rank, url, views
FROM ({EXACT_VIEW_COUNTS_SQL}) ORDER BY views DESC, url LIMIT 10
"""
UNIQUE_CLIENTS_SQL = """
SELECT url, count(DISTINCT client_id) AS unique_clients FROM view_events WHERE url IS NOT NULL GROUP BY url
"""
VIEW_QUARANTINE_SQL = r"""
SELECT delivery_id, url, reason FROM (
  SELECT delivery_id, url, CASE
    WHEN url IS NULL OR trim(url) = '' THEN 'missing_url'
    WHEN client_id IS NULL THEN 'missing_client'
    WHEN time IS NULL THEN 'missing_time'
    WHEN NOT regexp_matches(time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         OR TRY_CAST(time AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
  END AS reason FROM view_events) WHERE reason IS NOT NULL
"""
USABLE_VIEWS_SQL = r"""
SELECT DISTINCT url, time, client_id, TRY_CAST(time AS TIMESTAMPTZ) AS seen_at FROM view_events
WHERE trim(url) <> '' AND client_id IS NOT NULL AND TRY_CAST(time AS TIMESTAMPTZ) IS NOT NULL
  AND regexp_matches(time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
"""
DAILY_PAGE_VIEWS_SQL = f"""
SELECT CAST(seen_at AT TIME ZONE 'UTC' AS DATE) AS day, url, count(*) AS views, count(DISTINCT client_id) AS readers
FROM ({USABLE_VIEWS_SQL}) GROUP BY ALL
"""
READER_SESSIONS_SQL = f"""
WITH v AS (SELECT *, coalesce(seen_at - lag(seen_at) OVER (PARTITION BY client_id ORDER BY seen_at, url) > INTERVAL 30 MINUTE, true) AS starts
           FROM ({USABLE_VIEWS_SQL})),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY client_id ORDER BY seen_at) AS visit FROM v)
SELECT client_id, visit, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS views, count(DISTINCT url) AS pages,
       first(url ORDER BY seen_at, url) AS entry_url, first(url ORDER BY seen_at DESC, url) AS exit_url
FROM n GROUP BY client_id, visit
"""
MESSAGE_FILTER_SQL = r"""
WITH v AS (SELECT *, CASE WHEN json_valid(attributes) THEN attributes END AS va FROM queue_messages)
SELECT message_id, received_at, receive_count, body FROM v
WHERE json_type(json_extract(va, '$.process_with_lambda.stringValue')) = 'VARCHAR'
  AND json_extract_string(va, '$.process_with_lambda.stringValue') = '1'
"""
OUTCOME_SQL = """
WITH v AS (SELECT message_id, received_at, CASE WHEN json_valid(body) THEN body END AS vb FROM queue_messages),
o AS (SELECT message_id, received_at, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS ob FROM v)
SELECT message_id, received_at,
  CASE WHEN ob IS NULL THEN 'failure'
       WHEN NOT list_contains(json_keys(ob), 'return') THEN 'failure'
       WHEN json_type(json_extract(ob, '$.return')) = 'VARCHAR' AND json_extract_string(ob, '$.return') = 'failure' THEN 'failure'
       ELSE 'success' END AS outcome
FROM o
"""
MESSAGE_COUNTS_SQL = """
WITH v AS (SELECT CASE WHEN json_valid(attributes) THEN attributes END AS va FROM queue_messages),
m AS (SELECT coalesce(json_type(json_extract(va, '$.process_with_lambda.stringValue')) = 'VARCHAR'
             AND json_extract_string(va, '$.process_with_lambda.stringValue') = '1', false) AS hit FROM v)
SELECT count(*) FILTER (WHERE hit) AS processed, count(*) FILTER (WHERE NOT hit) AS discarded, count(*) AS received FROM m
"""
OUTCOME_TALLY_SQL = f"SELECT outcome, count(*) AS messages FROM ({OUTCOME_SQL}) GROUP BY outcome"
