import os

from pyspark.sql import functions as F

from lakeworks.operators import items, scans
from lakeworks.sources import corpus, csv_files, delimited
from lakeworks.operators import documents


def test_markdown_files_read_recursively_any_case(spark, scratch):
    os.makedirs(os.path.join(scratch, "site", "posts", "a b"))
    files = {"site/posts/a b/index.md": "![](x.png)\r\n", "site/notes.MD": "note", "site/skip.txt": "x",
             "site/posts/_index.md": "é", "site/.draft.md": "", "site/posts/100%.md": "p"}
    for rel, text in files.items():
        with open(os.path.join(scratch, rel), "w", newline="") as fh:
            fh.write(text)
    df = corpus.read_markdown_files(spark, os.path.join(scratch, "site"))
    got = {r.path: r.content for r in df.collect()}
    assert got == {"posts/a b/index.md": "![](x.png)\r\n", "notes.MD": "note", "posts/_index.md": "é", ".draft.md": "",
                   "posts/100%.md": "p"}
    some = spark.createDataFrame([("posts/_index.md",), ("skip.txt",)], "path string")
    assert {r.path: bytes(r.content).decode() for r in corpus.read_files(some, os.path.join(scratch, "site")).collect()} == {
        "posts/_index.md": "é", "skip.txt": "x"}
    assert [r.text for r in documents.corpus(df).where("path = 'posts/a b/index.md'").collect()] == ["![](x.png)\n"]


def test_delimited_round_trip_and_quarantine(spark, scratch):
    schema = "k long, price decimal(12,2), note string, d date"
    df = spark.createDataFrame([(1, None, '"quoted', None)], "k long, price double, note string, d date") \
        .withColumn("d", F.to_date(F.lit("1996-03-05")))
    delimited.write(df, scratch + "/raw")
    with open(os.path.join(scratch, "raw", "extra.txt"), "w") as fh:
        fh.write("2|1.005|x|1996-02-30\n3|1|too|many|fields\n4|2|trailing|1996-01-01|\n")
    from pyspark.sql.types import _parse_datatype_string
    rows, bad = delimited.read(spark, scratch + "/raw", _parse_datatype_string(schema))
    got = {r.k: (r.price, r.note, r.d) for r in rows.collect()}
    assert got[1][0] is None and got[1][1] == '"quoted' and str(got[1][2]) == "1996-03-05"
    assert str(got[2][0]) == "1.01" and got[2][2] is None
    assert 4 in got and [r.line for r in bad.collect()] == ["3|1|too|many|fields"]


def test_csv_report_round_trip(spark, scratch):
    report = spark.createDataFrame([("128", 5, None), ("256", None, 7)], "memorySize string, client long, resource long")
    csv_files.write_report(report, scratch + "/r")
    text = open([os.path.join(scratch, "r", f) for f in os.listdir(scratch + "/r") if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "memorySize;client;resource"
    back = csv_files.read_report(spark, scratch + "/r").select("memorySize", F.col("client").cast("long"), F.col("resource").cast("long"))
    assert sorted(back.collect()) == sorted(report.collect())


def test_tag_pair_and_key_split(spark):
    df = spark.createDataFrame([("db1", "available", [("auto-stop", "yes")]), ("db2", "stopped", [("auto-stop", "yes")]),
                                ("db3", "available", None), ("db4", "available", [("auto-stop", "no")])],
                               "id string, status string, tags array<struct<key:string,value:string>>")
    assert [r.id for r in scans.where_tag_pair(df, "tags", "auto-stop", "yes", "status", "available").collect()] == ["db1"]
    k = spark.createDataFrame([("CUSTOMER#7#x",)], "pk string")
    prefix, ident = items.split_key(F.col("pk"))
    assert k.select(prefix, ident).first() == ("CUSTOMER", "7#x")


def test_parquet_drift_and_conform(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string

    from lakeworks.operators import drift
    root = scratch + "/t"
    spark.createDataFrame([(1, 2)], "price long, qty int").write.parquet(root + "/supplier=a")
    spark.createDataFrame([(1.5, 3, 9)], "price double, qty int, weight int").write.parquet(root + "/supplier=b")
    spark.createDataFrame([("x", 4)], "price string, qty int").write.parquet(root + "/supplier=c")
    schema = _parse_datatype_string("price double, qty int, weight int")
    report = {(r.partition, r.column_name): r.partition_type for r in drift.parquet_drift(spark, root, "supplier", schema).collect()}
    assert report == {("a", "price"): "bigint", ("c", "price"): "string"}
    got = sorted(tuple(r) for r in drift.conform_parquet(spark, root, "supplier", schema).collect())
    assert got == [("a", 1.0, 2, None), ("b", 1.5, 3, 9), ("c", None, 4, None)]


def test_files_of_one_partition_may_disagree_on_types(spark, scratch):
    from pyspark.sql.types import _parse_datatype_string as parsed

    from lakeworks.plans import drift
    root = scratch + "/t"
    for rows, kinds in [([(1, 2.5, "a")], "id long, price double, part string"),
                        ([("2", 3, "a"), ("x", 4, None)], "id string, price long, part string"),
                        ([(5, [1], "b%c d")], "id int, price array<int>, part string")]:
        spark.createDataFrame(rows, kinds).coalesce(1).write.mode("append").partitionBy("part").parquet(root)
    declared = parsed("id long, price double, note string")
    for version in (0, 1):
        rows = drift.parquet_type_repair(spark, root, declared, parsed("part string"), scratch + "/out")
        assert sorted(map(tuple, rows.collect()), key=str) == [(1, 2.5, None, "a"), (2, 3.0, None, "a"), (5, None, None, "b%c d"), (None, 4.0, None, None)]
        told = spark.read.parquet(f"{scratch}/out/differences/v={version}")
        assert {(r.column_name, r.file_type) for r in told.collect()} == {
            ("id", "string"), ("id", "int"), ("price", "bigint"), ("price", "array<int>"), ("note", None)}
        lost = spark.read.parquet(f"{scratch}/out/failures/v={version}").collect()
        assert sorted((r.column_name, r.failed) for r in lost) == [("id", 1), ("price", 1)]


def test_shortest_link_option(spark):
    from lakeworks.operators import documents as d
    df = spark.createDataFrame([("p.md", "a ![x](one.png) and ![](two.png)")], "path string, text string")
    assert [r.link_path for r in d.image_links(df, greedy=False).collect()] == ["one.png", "two.png"]


def test_provision_is_idempotent_and_keeps_sources(spark, scratch, small_dir):
    from pyspark.sql.types import _parse_datatype_string

    from lakeworks.plans import provision
    from lakeworks.sources.tables import load
    orders = load(spark, small_dir, "orders").withColumn("o_totalprice", F.col("o_totalprice").cast("decimal(12,2)"))
    delimited.write(orders, scratch + "/raw/orders")
    schema = _parse_datatype_string("o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice decimal(12,2), "
                                    "o_orderdate date, o_orderpriority string")
    spec = provision.TableSpec("orders", schema, partition_date="o_orderdate", raw_path=scratch + "/raw/orders")
    first = provision.provision(spark, "prov_test", scratch + "/wh", [spec], drop_raw=True).collect()
    again = provision.provision(spark, "prov_test", scratch + "/wh", [spec]).collect()
    assert first == again and first[0].raw_rows == first[0].converted_rows == orders.count()
    assert os.listdir(scratch + "/raw/orders")
