"""Tables stored as folders of several files, and rows numbered across many of them."""

from pyspark.sql import functions as F

from lakeworks.operators.events import attribute_matches, outcome
from lakeworks.operators.layout import global_row_index, group_row_index
from lakeworks.sources.tables import stream


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    spark.range(100).repartition(4).write.parquet(f"{scratch}/views.parquet")
    query = (stream(spark, scratch, "views").writeStream.format("memory").queryName("folder_views")
             .trigger(availableNow=True).option("checkpointLocation", f"{scratch}/state").start())
    query.awaitTermination()
    assert spark.table("folder_views").count() == 100


def test_row_numbers_are_whole_with_many_files_and_extra_columns(spark, scratch):
    rows = spark.range(200_000).select((F.col("id") % 7).alias("g"), F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    rows.repartition(6).write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    got = global_row_index(stored, [F.col("k")]).agg(F.count("*"), F.countDistinct("row_index"), F.min("row_index"), F.max("row_index")).first()
    assert tuple(got) == (200_000, 200_000, 0, 199_999)
    grouped = group_row_index(stored, ["g"], [F.col("k")]).groupBy("g").agg(
        F.count("*").alias("n"), F.countDistinct("position").alias("d"), F.max("position").alias("m"))
    assert all(r.n == r.d == r.m + 1 for r in grouped.collect())


def test_only_standard_json_counts(spark):
    bodies = ['{"return": "success"}', "{'return': 'success'}", '{"return": "success"} trailing', '{"return": "success"}] x', None]
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select(outcome(F.col("body"))).collect()
    assert [r[0] for r in got] == ["success"] + ["failure"] * 4
    entry = '{"process_with_lambda": {"stringValue": "1", "dataType": "String"}}'
    rows = spark.createDataFrame([(entry,), (entry + " x",), (entry.replace('"', "'"),)], "a string")
    assert [r[0] for r in rows.select(attribute_matches(F.col("a"))).collect()] == [True, False, False]
