import datetime as dt
import os
import random

from pyspark.sql import functions as F

from lakeworks.operators import events, notifications
from lakeworks.plans import events as event_plans
from lakeworks.sources.tables import job_dir

VIEWS = "delivery_id long, url string, time string, client_id string, arrived_at timestamp"


def test_view_counts_plain_and_exact(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, "u", "2026-03-01T10:00:00Z", "c1", t), (2, "u", "2026-03-01T10:00:00Z", "c1", t),  # sent twice
            (3, "u", "2026-03-01T12:00:00+02:00", "c1", t),                                       # same instant, other text
            (4, "U", None, None, t), (5, "U", None, None, t), (6, None, "x", "c", t)]
    df = spark.createDataFrame(rows, VIEWS)
    assert {r.url: r.views for r in events.view_counts(df).collect()} == {"u": 3, "U": 2}
    exact = events.exact_view_counts(events.view_identities(df))
    assert {r.url: r.views for r in exact.collect()} == {"u": 2, "U": 1}


def test_exact_counter_ignores_seen_identities_across_batches_and_reruns(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    b1 = spark.createDataFrame([(1, "u", "a", "c", t), (2, "v", "a", "c", t)], VIEWS)
    b2 = spark.createDataFrame([(3, "u", "a", "c", t), (4, "u", "b", "c", t)], VIEWS)
    event_plans.count_new_identities(spark, b1, scratch, "b1")
    event_plans.count_new_identities(spark, b2, scratch, "b2")
    again = event_plans.count_new_identities(spark, b2, scratch, "b2")
    assert {r.url: r.views for r in again.collect()} == {"u": 2, "v": 1}


def _land(spark, folder, name, rows):
    """Put one more data file into the table."""
    path = f"{folder}/view_events.parquet"
    os.makedirs(path, exist_ok=True)
    frame = spark.createDataFrame(rows, VIEWS).toPandas()
    frame["arrived_at"] = frame["arrived_at"].dt.tz_localize("UTC")
    frame.to_parquet(f"{path}/{name}", coerce_timestamps="us")


def test_files_that_come_later_count_once(spark, scratch):
    t = dt.datetime(2026, 3, 1)

    def counts():
        return {r.url: r.views for r in event_plans.view_counter_batch(spark, scratch).collect()}

    _land(spark, scratch, "1 a.parquet", [(1, "u", "a", "c", t), (2, "u", "a", "c", t), (3, None, "a", "c", t)])
    assert counts() == {"u": 2} and counts() == {"u": 2}
    _land(spark, scratch, "2.parquet", [(4, "v", "a", "c", t), (5, "u", "b", "c", t)])
    assert counts() == {"u": 3, "v": 1} and counts() == {"u": 3, "v": 1}
    _land(spark, scratch, "2.parquet", [(4, "v", "a", "c", t), (5, "v", "b", "c", t), (6, "v", "b", "c", t)])
    assert counts() == {"u": 2, "v": 3}
    os.rename(f"{scratch}/view_events.parquet/1 a.parquet", f"{scratch}/archived.parquet")
    assert counts() == {"u": 2, "v": 3}


def test_late_views_revise_only_their_days(spark, scratch):
    t = dt.datetime(2026, 3, 9)

    def table():
        return {(r.day.day, r.url, r.views, r.readers) for r in event_plans.daily_page_views(spark, scratch).collect()}

    _land(spark, scratch, "1.parquet", [(1, "u", "2026-03-01T23:30:00-05:00", "c1", t), (2, "u", "2026-03-01T10:00:00Z", "c1", t),
                                        (3, "u", "2026-03-01T11:00:00Z", "c1", t)])
    assert table() == {(1, "u", 2, 1), (2, "u", 1, 1)}
    days = f"{job_dir(spark, 'daily_page_views', scratch)}/days"
    untouched = os.listdir(days + "/day=2026-03-02")
    _land(spark, scratch, "2.parquet", [(4, "u", "2026-03-01T12:00:00Z", "c2", t), (5, "u", "2026-03-01T10:00:00Z", "c1", t)])
    for _ in range(2):
        assert table() == {(1, "u", 3, 2), (2, "u", 1, 1)}
    assert os.listdir(days + "/day=2026-03-02") == untouched


def test_visits_cross_midnight_and_end_after_the_gap(spark):
    t = dt.datetime(2026, 3, 9)
    times = ["2026-03-01T23:50:00Z", "2026-03-02T00:20:00Z", "2026-03-02T00:50:01Z"]
    views = spark.createDataFrame([(i, f"u{i}", at, "c", t) for i, at in enumerate(times)], VIEWS)
    got = events.reader_sessions(events.usable_views(views)).collect()
    assert sorted((r.visit, r.views, r.pages, r.entry_url, r.exit_url) for r in got) == [(1, 2, 2, "u0", "u1"), (2, 1, 1, "u2", "u2")]


def test_quarantine_reasons(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, " ", "2026-03-01T10:00:00Z", "c", t), (2, "u", "2026-03-01T10:00:00Z", None, t), (3, "u", None, "c", t),
            (4, "u", "2026-02-30T10:00:00Z", "c", t), (5, "u", "2026-03-01 10:00:00", "c", t),
            (6, "u", "2026-03-01T10:00:00.123456+05:30", "c", t)]
    got = {r.delivery_id: r.reason for r in events.split_views(spark.createDataFrame(rows, VIEWS)).collect()}
    assert got == {1: "missing_url", 2: "missing_client", 3: "missing_time", 4: "bad_time", 5: "bad_time", 6: None}


def test_message_filter_and_outcomes(spark):
    # 20 messages carry the attribute "1" and 20 do not: 20 pass, the rest are discarded.
    attrs = ['{"process_with_lambda":{"stringValue":"1","dataType":"String"}}'] * 20 + [None] * 10 + \
        ['{"process_with_lambda":{"stringValue":"1 "}}', '{"PROCESS_WITH_LAMBDA":{"stringValue":"1"}}',
         '{"process_with_lambda":{"stringValue":1,"more":{"stringValue":"1"}}}', "not json"] + ['{"process_with_lambda":{"stringValue":"0"}}'] * 6
    df = spark.createDataFrame([(a,) for a in attrs], "attributes string")
    assert df.where(events.attribute_matches(F.col("attributes"))).count() == 20
    bodies = ['{"return": "failure"}', '{"return": "Failure"}', '{"return": null}', '{"job": 1}', "plain text",
              '{"a": {"return": "failure"}}', '{"return": "success"', '{"return": 5}', '{"return": NaN}']
    got = [r.o for r in spark.createDataFrame([(b,) for b in bodies], "body string").select(events.outcome(F.col("body")).alias("o")).collect()]
    assert got == ["failure", "success", "success", "failure", "failure", "failure", "failure", "success", "failure"]


DIRECT = ('{"Records": [{"eventSource": "aws:s3", "eventTime": "2026-03-01T10:00:00Z", '
          '"s3": {"bucket": {"name": "b1"}, "object": {"key": "k+1"}}}, {"eventSource": "aws:other"}]}')
WRAPPED = ('{"Records": [{"EventSource": "aws:sns", "Sns": {"Timestamp": "2026-03-01T10:00:01.5+00:00", "Message": '
           '"{\\"Records\\": [{\\"eventSource\\": \\"aws:s3\\", \\"eventTime\\": \\"2026-03-01T10:00:00Z\\", '
           '\\"s3\\": {\\"bucket\\": {\\"name\\": \\"b2\\"}, \\"object\\": {\\"key\\": \\"a\\"}}}, '
           '{\\"eventSource\\": \\"aws:s3\\", \\"s3\\": {\\"bucket\\": {\\"name\\": \\"b2\\"}, \\"object\\": {\\"key\\": \\"b\\"}}}]}"}}]}')


def test_unwrap_and_latencies(spark):
    received = dt.datetime(2026, 3, 1, 10, 0, 2, 1000)
    df = spark.createDataFrame([(1, received, DIRECT), (2, received, WRAPPED), (3, received, "junk")],
                               "notification_id long, received_at timestamp, payload string")
    recs = notifications.with_latencies(notifications.object_records(df)).orderBy("notification_id", "record_index").collect()
    assert [(r.notification_id, r.record_index, r.route, r.bucket, r.object_key) for r in recs] == [
        (1, 0, "direct", "b1", "k+1"), (2, 0, "topic", "b2", "a"), (2, 1, "topic", "b2", "b")]
    d, t1, t2 = recs
    assert (d.s3_to_consumer_ms, d.s3_to_topic_ms, d.topic_to_consumer_ms) == (2001, None, None)
    assert (t1.s3_to_topic_ms, t1.topic_to_consumer_ms) == (1500, 501)
    assert t2.s3_to_consumer_ms is None and t2.topic_to_consumer_ms == 501
    summary = notifications.latency_summary(notifications.latest_measurements(notifications.with_latencies(notifications.object_records(df))))
    got = {r.bucket: (r.measurements, r.s3_to_topic_mean) for r in summary.collect()}
    assert got == {"b1": (1, None), "b2": (2, 1500.0)}


def test_quantiles_are_values_within_rank_tolerance(spark):
    import random

    rnd = random.Random(7)
    values = {"hot": [rnd.randint(0, 10_000) for _ in range(5000)], "small": [5, 1, 3], "none": []}
    rows = [(b, v) for b, vs in values.items() for v in vs] + [("none", None), ("small", None)]
    df = spark.createDataFrame(rows, "bucket string, s3_to_consumer_ms long")
    got = {r.bucket: r for r in notifications.latency_quantiles(df).collect()}
    assert set(got) == {"hot", "small"}
    for bucket in got:
        v = sorted(values[bucket])
        n = len(v)
        assert got[bucket].samples == n
        for q, x in [(0.5, got[bucket].p50_ms), (0.9, got[bucket].p90_ms), (0.99, got[bucket].p99_ms)]:
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert any(abs(r - q * n) <= max(1, 0.01 * n) for r in ranks)
