import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeworks.operators import layout
from lakeworks.plans import filter_table

UTC = dt.timezone.utc
# Category, number and day of October, each at 04:00 UTC.
TEMPLATES = [("blue", "1.50", 1), ("red", "8.24", 1), ("gray", "95.10", 2), ("blue", "4.00", 3), ("blue", "640.00", 4), ("gray", "0.75", 5)]


def filter_rows(spark):
    rows = [(c, Decimal(n), dt.datetime(2022, 10, d, 4, tzinfo=UTC), f"u{i}") for i, (c, n, d) in enumerate(TEMPLATES)]
    return spark.createDataFrame(rows, "category string, number decimal(9,2), ts timestamp, uuid string")


def test_filters_on_template_rows(spark):
    t = filter_rows(spark)
    bound = "2022-10-03T17:00:00+12:00"
    assert sorted(r.number for r in filter_table.filter_category_equal(t).collect()) == [Decimal("1.50"), Decimal("4.00"), Decimal("640.00")]
    assert {r.category for r in filter_table.filter_category_in(t).collect()} == {"red", "gray"}
    assert sorted(r.number for r in filter_table.filter_amount_bound(t, Decimal("8.24")).collect()) == [Decimal("0.75"), Decimal("1.50"), Decimal("4.00"), Decimal("8.24")]
    assert filter_table.filter_instant_bound(t, bound).count() == 4
    assert filter_table.filter_instant_and_category(t, bound, "blue").count() == 2


def test_pushdown_and_pruning(spark, scratch):
    filter_rows(spark).write.parquet(scratch + "/f")
    df = filter_table.filter_amount_bound(spark.read.parquet(scratch + "/f"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(number), LessThanOrEqual(number,8.24)]" in plan
    assert "ReadSchema: struct<category:string,number:decimal(9,2),ts:timestamp>" in plan


def test_global_row_index_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    order = [F.col("g"), F.col("v")]
    got = layout.global_row_index(df, order).select("g", "v", "row_index")
    want = df.select("g", "v", (F.row_number().over(Window.orderBy(*order)) - 1).alias("row_index"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_skipping_report_and_clustered_write(spark, scratch):
    t = filter_rows(spark)
    report = {(r.layout, r.predicate): (r.groups_total, r.groups_read) for r in filter_table.skipping_report(t, group_rows=2).collect()}
    # Sorted and grouped by twos: [blue, blue] [blue, gray] [gray, red].
    assert report[("sorted", "none")] == (3, 3)
    assert report[("sorted", "equal")] == (3, 2)
    back = filter_table.clustered_write(t, scratch + "/clustered", group_rows=2)
    assert sorted(back.collect()) == sorted(t.collect())
    stats = layout.rowgroup_stats(spark, scratch + "/clustered").where("column_name = 'ts'").collect()
    assert stats and all(r.num_rows <= 2 for r in stats) and all(r.min_value is not None for r in stats)


VIEW_SCHEMA = pa.schema([("delivery_id", pa.int64()), ("url", pa.string()), ("time", pa.string()), ("client_id", pa.string()),
                         ("arrived_at", pa.timestamp("us", tz="UTC")), ("user_agent", pa.string())])


def write_views(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(VIEW_SCHEMA, cols)}, schema=VIEW_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


def views(start_id, days):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return [(start_id + i, "u" if i % 2 else "v", "2026-03-01T00:00:00Z", "c", base + dt.timedelta(days=d), None)
            for i, d in enumerate(days)]


CHANGE_SCHEMA = pa.schema([("event_id", pa.string()), ("event_name", pa.string()), ("shard_id", pa.string()),
                           ("sequence_number", pa.string()), ("approx_creation_time", pa.timestamp("us", tz="UTC")),
                           ("keys", pa.string()), ("new_image", pa.string()), ("old_image", pa.string()),
                           ("size_bytes", pa.int64()), ("stream_view_type", pa.string())])


def write_changes(folder, name, rows):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    full = [(e, n, "s1", seq, t, '{"PK": {"S": "%s"}, "SK": {"S": "x"}}' % pk, img, None, 1, "NEW_IMAGE") for e, n, seq, pk, img in rows]
    cols = list(zip(*full))
    pq.write_table(pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(CHANGE_SCHEMA, cols)}, schema=CHANGE_SCHEMA),
                   os.path.join(folder, name))


def test_group_row_index_splits_a_hot_group(spark):
    # One group holds most rows; numbering must match a per-group row_number.
    df = spark.range(0, 6000).select(F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 3).cast("string")).alias("g"),
                                     (F.col("id") * 7919 % 6000).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None, 1), (None, 0)], "g string, v long"))
    got = layout.group_row_index(df, ["g"], [F.col("v")]).select("g", "v", "position")
    w = Window.partitionBy("g").orderBy("v")
    want = df.select("g", "v", (F.row_number().over(w) - 1).alias("position"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


QUEUE_SCHEMA = pa.schema([("message_id", pa.string()), ("sent_at", pa.timestamp("us", tz="UTC")),
                          ("received_at", pa.timestamp("us", tz="UTC")), ("receive_count", pa.int32()),
                          ("body", pa.string()), ("attributes", pa.string())])


def write_queue(folder, name, rows):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    full = [(m, t, t, 1, body, attrs) for m, body, attrs in rows]
    cols = list(zip(*full))
    pq.write_table(pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(QUEUE_SCHEMA, cols)}, schema=QUEUE_SCHEMA),
                   os.path.join(folder, name))
