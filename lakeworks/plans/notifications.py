"""Batch jobs over storage notifications (``object_notifications``): unwrap, hop latencies,
the measurement table and its per-bucket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators import notifications as n
from lakeworks.sources.tables import load


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return n.object_records(load(spark, data_dir, "object_notifications", ["notification_id", "received_at", "payload"]))


def notification_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object record of direct and topic-wrapped notifications."""
    return _records(spark, data_dir)


def hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-millisecond latencies between creation, topic publication and consumer start."""
    return n.with_latencies(_records(spark, data_dir)).select(
        "notification_id", "record_index", "bucket", "object_key", "s3_to_consumer_ms", "s3_to_topic_ms", "topic_to_consumer_ms")


def measurement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measurement table keyed by (bucket, object_key), latest notification winning."""
    return n.latest_measurements(n.with_latencies(_records(spark, data_dir)))


def latency_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket: measurement count and mean/min/max of each latency."""
    return n.latency_summary(measurement_table(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of source-to-consumer latency per bucket."""
    return n.latency_quantiles(measurement_table(spark, data_dir))


# Reference SQL for DuckDB over tables registered under their names.
RECORDS_SQL = """
WITH el AS (
  SELECT notification_id, received_at, unnest(CAST(json_extract(payload, '$.Records') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(payload, '$.Records') AS JSON[]), 1) AS i
  FROM object_notifications
), inner_rec AS (
  SELECT notification_id, received_at, i, 'topic' AS route,
         json_extract_string(e, '$.Sns.Timestamp') AS topic_time,
         unnest(CAST(json_extract(json_extract_string(e, '$.Sns.Message'), '$.Records') AS JSON[])) AS r,
         generate_subscripts(CAST(json_extract(json_extract_string(e, '$.Sns.Message'), '$.Records') AS JSON[]), 1) AS j
  FROM el WHERE json_extract_string(e, '$.EventSource') = 'aws:sns'
), recs AS (
  SELECT notification_id, received_at, i, j, route, topic_time, r FROM inner_rec
  WHERE json_extract_string(r, '$.eventSource') = 'aws:s3'
  UNION ALL
  SELECT notification_id, received_at, i, 0, 'direct', NULL, e FROM el
  WHERE coalesce(json_extract_string(e, '$.EventSource') <> 'aws:sns', true) AND json_extract_string(e, '$.eventSource') = 'aws:s3'
)
SELECT notification_id, CAST(row_number() OVER (PARTITION BY notification_id ORDER BY i, j) - 1 AS INTEGER) AS record_index,
       received_at, route, json_extract_string(r, '$.s3.bucket.name') AS bucket,
       json_extract_string(r, '$.s3.object.key') AS object_key, json_extract_string(r, '$.eventTime') AS s3_time, topic_time
FROM recs
"""

_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$'"

LATENCY_SQL = f"""
WITH r AS ({RECORDS_SQL}),
t AS (
  SELECT *, CASE WHEN regexp_matches(s3_time, {_ISO}) THEN TRY_CAST(s3_time AS TIMESTAMPTZ) END AS s3,
            CASE WHEN regexp_matches(topic_time, {_ISO}) THEN TRY_CAST(topic_time AS TIMESTAMPTZ) END AS tp
  FROM r)
SELECT notification_id, record_index, bucket, object_key, received_at, s3_time, topic_time,
  CAST(trunc((epoch_us(received_at) - epoch_us(s3)) / 1000) AS BIGINT) AS s3_to_consumer_ms,
  CAST(trunc((epoch_us(tp) - epoch_us(s3)) / 1000) AS BIGINT) AS s3_to_topic_ms,
  CAST(trunc((epoch_us(received_at) - epoch_us(tp)) / 1000) AS BIGINT) AS topic_to_consumer_ms
FROM t
"""

HOP_LATENCY_SQL = f"""
SELECT notification_id, record_index, bucket, object_key, s3_to_consumer_ms, s3_to_topic_ms, topic_to_consumer_ms
FROM ({LATENCY_SQL})
"""

MEASUREMENTS_SQL = f"""
SELECT bucket, object_key, s3_to_consumer_ms, s3_to_topic_ms, topic_to_consumer_ms, s3_time, topic_time, received_at AS consumer_time
FROM (SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY received_at DESC, notification_id DESC, record_index DESC) AS rn
      FROM ({LATENCY_SQL}) WHERE bucket IS NOT NULL AND object_key IS NOT NULL) WHERE rn = 1
"""

LATENCY_SUMMARY_SQL = f"""
SELECT bucket, count(*) AS measurements,
  avg(s3_to_consumer_ms) AS s3_to_consumer_mean, min(s3_to_consumer_ms) AS s3_to_consumer_min, max(s3_to_consumer_ms) AS s3_to_consumer_max,
  avg(s3_to_topic_ms) AS s3_to_topic_mean, min(s3_to_topic_ms) AS s3_to_topic_min, max(s3_to_topic_ms) AS s3_to_topic_max,
  avg(topic_to_consumer_ms) AS topic_to_consumer_mean, min(topic_to_consumer_ms) AS topic_to_consumer_min, max(topic_to_consumer_ms) AS topic_to_consumer_max
FROM ({MEASUREMENTS_SQL}) GROUP BY bucket
"""

LATENCY_BY_HOUR_SQL = f"""
SELECT bucket, date_trunc('hour', received_at) AS hour, count(*) AS records, avg(s3_to_consumer_ms) AS s3_to_consumer_mean,
       min(s3_to_consumer_ms) AS s3_to_consumer_min, max(s3_to_consumer_ms) AS s3_to_consumer_max
FROM ({LATENCY_SQL}) GROUP BY ALL
"""

STREAM_LATENCY_SQL = f"""
SELECT bucket, count(*) AS records, avg(s3_to_consumer_ms) AS s3_to_consumer_mean,
       min(s3_to_consumer_ms) AS s3_to_consumer_min, max(s3_to_consumer_ms) AS s3_to_consumer_max
FROM ({LATENCY_SQL}) GROUP BY bucket
"""
