"""Batch jobs over the item store's change feed (``change_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import changes
from lakeworks.plans.items import snapshot0
from lakeworks.session import ship_package
from lakeworks.sources import arrivals, storage
from lakeworks.sources.tables import job_dir, load, table_path


def change_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary line per change record: time, centred event name and sorted keys."""
    return changes.summary_lines(load(spark, data_dir, "change_records"))


def change_feed_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed onto the exported snapshot; publish and return the item table.

    Changes that carried no image are written beside the snapshot for inspection.
    """
    ws = job_dir(spark, "change_feed_replica", data_dir)
    feed = load(spark, data_dir, "change_records")
    changes.imageless(feed).write.mode("overwrite").parquet(ws + "/imageless")
    path = storage.publish(changes.replay(snapshot0(spark, data_dir), feed), ws + "/snapshots")
    return spark.read.parquet(path)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes each change added, changed or removed, with old and new value.

    Changes that can't be compared for want of an image are written beside the log.
    """
    ws = job_dir(spark, "attribute_change_log", data_dir)
    ship_package(spark)
    feed = load(spark, data_dir, "change_records")
    changes.incomparable(feed).write.mode("overwrite").parquet(ws + "/incomparable")
    changes.attribute_changes(feed).write.mode("overwrite").parquet(ws + "/log")
    return spark.read.parquet(ws + "/log")


CHANGE_LOG = "event_id string, pk string, sk string, seq decimal(38,0), at timestamp, item string, part int"


def extend_history(spark: SparkSession, new: DataFrame, root: str, part: int) -> None:
    """Publish version ``part`` of the history below ``root``: the one before it with ``new`` change records.

    The versions of the keys that changed are worked out anew from all their changes, so records that come late or
    again are put in their place; the rows of other keys are taken over.
    """
    log = changes.effective(changes.keyed_changes(new, "approx_creation_time")).select(
        "event_id", *changes.KEY, "seq", F.col("approx_creation_time").alias("at"),
        F.when(F.col("event_name") != "REMOVE", F.col("new_image")).alias("item"))
    log.write.mode("overwrite").parquet(f"{root}/changes/part={part}")
    log = spark.read.schema(CHANGE_LOG).parquet(root + "/changes").where(F.col("part") <= part)
    keys = log.where(F.col("part") == part).select(*changes.KEY).distinct()
    first = spark.read.parquet(root + "/base").select(*changes.KEY, F.lit(-1).cast("decimal(38,0)").alias("seq"),
                                                      F.lit(None).cast("timestamp").alias("at"), "item")
    events = first.unionByName(log.dropDuplicates(["event_id"]).drop("event_id", "part")).join(keys, changes.KEY, "left_semi")
    before = spark.read.parquet(storage.version_path(root + "/history", part - 1))
    storage.publish(before.join(keys, changes.KEY, "left_anti").unionByName(changes.item_versions(events)), root + "/history", part)


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every item with its validity period, kept as a table that later change records extend.

    The first run stores the exported snapshot, and later exports do not replace it.
    """
    root = job_dir(spark, "item_version_history", data_dir)
    storage.write_once(snapshot0(spark, data_dir), root + "/base")
    if storage.latest_version(spark, root + "/history") is None:
        none = F.lit(None).cast("timestamp")
        first = spark.read.parquet(root + "/base").withColumns({"version": F.lit(1).cast("bigint"), "valid_from": none, "valid_to": none})
        storage.publish(first.select(*changes.VERSION), root + "/history", 0)
    arrivals.take_new(spark, table_path(data_dir, "change_records"), root, lambda new, part: extend_history(spark, new, root, part))
    return stored_history(spark, data_dir)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The history that the last run published, or None before the first one; see ``changes.as_of``."""
    return storage.read_latest(spark, job_dir(spark, "item_version_history", data_dir) + "/history")


# Reference SQL for DuckDB over tables registered under their names.
_TAG_TEXT = "CASE WHEN len(json_keys({v})) = 1 THEN json_extract_string({v}, '$.' || json_keys({v})[1]) END"

SUMMARY_LINES_SQL = f"""
SELECT event_id, shard_id, sequence_number,
  '[' || strftime(approx_creation_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00] - '
  || CASE WHEN length(event_name) >= 6 THEN event_name
          ELSE repeat(' ', (6 - length(event_name)) // 2) || event_name
               || repeat(' ', 6 - length(event_name) - (6 - length(event_name)) // 2) END
  || ' - ' || (SELECT string_agg(k || '=' || coalesce({_TAG_TEXT.format(v="json_extract(keys, '$.\"' || k || '\"')")}, ''), ', ' ORDER BY k)
              FROM unnest(json_keys(keys)) t(k)) AS line
FROM change_records
"""

CHANGE_RECORDS_SQL = "SELECT * FROM change_records"


def imageless_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """INSERT and MODIFY records delivered without a new image, which a replica cannot apply."""
    return changes.imageless(load(spark, data_dir, "change_records")).select(
        "event_id", "event_name", "shard_id", "sequence_number", "keys", "stream_view_type")


IMAGELESS_CHANGES_SQL = """
SELECT event_id, event_name, shard_id, sequence_number, keys, stream_view_type FROM change_records
WHERE event_name IN ('INSERT', 'MODIFY') AND new_image IS NULL
"""
