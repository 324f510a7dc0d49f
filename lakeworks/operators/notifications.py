"""Storage notifications: unwrap direct and topic-wrapped envelopes, hop latencies, summaries.

A notification's payload holds ``Records``.  A record whose ``EventSource`` (exact case) is
``aws:sns`` wraps a direct notification as JSON text in ``Sns.Message``; a record whose
``eventSource`` is ``aws:s3`` is a direct object record.  Unwrapping is expression-only
(``from_json`` to arrays of raw JSON text, ``transform``/``filter``/``flatten``), so it stays in
generated code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.times import iso_instant, millis_between

RAW_ARRAY = "array<string>"
RAW_MAP = "map<string,string>"
# Fields read from an object record (a direct notification record).
RECORD_SCHEMA = "eventTime string, s3 struct<bucket: struct<name: string>, object: struct<key: string>>"

# Event-source values carried by the notifications: a topic delivery and an object-store event.
TOPIC_SOURCE = "aws:sns"
OBJECT_SOURCE = "aws:s3"


def _records(json_text: Column) -> Column:
    """The ``Records`` array of a JSON object as raw element texts (empty when absent)."""
    return F.coalesce(F.from_json(F.get_json_object(json_text, "$.Records"), RAW_ARRAY), F.array().cast(RAW_ARRAY))


def _entry(rec: Column, route: str, topic_time: Column) -> Column:
    return F.struct(rec.alias("rec"), F.lit(route).alias("route"), topic_time.cast("string").alias("topic_time"))


def object_records(notifications: DataFrame) -> DataFrame:
    """One row per object record: notification_id, record_index, received_at, route, bucket,
    object_key (as written), s3_time and topic_time (raw text).

    Each envelope element is parsed once into ``map<string,string>`` (exact-case keys, values
    kept as raw JSON text), and only the records that are taken are read further.
    """

    def per_element(e: Column) -> Column:
        m = F.from_json(e, RAW_MAP)
        sns = F.from_json(m["Sns"], RAW_MAP)
        is_topic = F.coalesce(m["EventSource"] == TOPIC_SOURCE, F.lit(False))
        is_direct = F.coalesce(m["eventSource"] == OBJECT_SOURCE, F.lit(False))
        inner = F.filter(_records(sns["Message"]),
                         lambda r: F.coalesce(F.get_json_object(r, "$.eventSource") == OBJECT_SOURCE, F.lit(False)))
        topic = F.transform(inner, lambda r: _entry(r, "topic", sns["Timestamp"]))
        direct = F.array(_entry(e, "direct", F.lit(None)))
        empty = F.filter(direct, lambda x: F.lit(False))
        return F.when(is_topic, topic).when(is_direct, direct).otherwise(empty)

    taken = F.flatten(F.transform(_records(F.col("payload")), per_element))
    exploded = notifications.select("notification_id", "received_at", F.posexplode(taken).alias("record_index", "r"))
    rec = F.from_json(F.col("r.rec"), RECORD_SCHEMA)
    return exploded.select(
        "notification_id",
        F.col("record_index").cast("int"),
        "received_at",
        F.col("r.route").alias("route"),
        rec["s3"]["bucket"]["name"].alias("bucket"),
        rec["s3"]["object"]["key"].alias("object_key"),
        rec["eventTime"].alias("s3_time"),
        F.col("r.topic_time").alias("topic_time"),
    )


def with_latencies(records: DataFrame) -> DataFrame:
    """Whole-millisecond hops; a missing or unreadable time gives null, never a sentinel."""
    s3 = iso_instant(F.col("s3_time"))
    topic = iso_instant(F.col("topic_time"))
    consumer = F.col("received_at")
    return records.withColumns({
        "s3_to_consumer_ms": millis_between(consumer, s3),
        "s3_to_topic_ms": millis_between(topic, s3),
        "topic_to_consumer_ms": millis_between(consumer, topic),
    })


MEASUREMENT_COLUMNS = ["bucket", "object_key", "s3_to_consumer_ms", "s3_to_topic_ms", "topic_to_consumer_ms",
                       "s3_time", "topic_time", "consumer_time"]


def latest_measurements(records: DataFrame) -> DataFrame:
    """One measurement per (bucket, object_key): the record with the greatest received_at, then
    notification_id, then record_index.  Being a max, it does not depend on arrival order."""
    r = records.where(F.col("bucket").isNotNull() & F.col("object_key").isNotNull())
    order = F.struct("received_at", "notification_id", "record_index")
    best = r.groupBy("bucket", "object_key").agg(F.max_by(
        F.struct("s3_to_consumer_ms", "s3_to_topic_ms", "topic_to_consumer_ms", "s3_time", "topic_time",
                 F.col("received_at").alias("consumer_time")), order).alias("m"))
    return best.select("bucket", "object_key", "m.*")


LATENCIES = ["s3_to_consumer", "s3_to_topic", "topic_to_consumer"]


def latency_summary(measurements: DataFrame) -> DataFrame:
    """Per bucket: row count and mean/min/max of each latency over its non-null values."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("measurements")]
    for name in LATENCIES:
        c = F.col(f"{name}_ms")
        aggs += [F.avg(c).cast("double").alias(f"{name}_mean"), F.min(c).alias(f"{name}_min"), F.max(c).alias(f"{name}_max")]
    return measurements.groupBy("bucket").agg(*aggs)


def latency_quantiles(measurements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of s3_to_consumer_ms per bucket (rank error at most n/accuracy)."""
    c = F.col("s3_to_consumer_ms")
    q = F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy)
    out = measurements.where(c.isNotNull()).groupBy("bucket").agg(F.count(c).cast("bigint").alias("samples"), q.alias("q"))
    return out.select("bucket", "samples", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


def stream_latency_stats(records: DataFrame, keys: tuple[str, ...] = ("bucket",)) -> DataFrame:
    """Per group: number of object records and mean/min/max of s3_to_consumer_ms."""
    c = F.col("s3_to_consumer_ms")
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.avg(c).cast("double").alias("s3_to_consumer_mean"),
        F.min(c).alias("s3_to_consumer_min"), F.max(c).alias("s3_to_consumer_max"))
