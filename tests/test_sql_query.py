"""SQL that callers supply."""

from lakeworks.plans import provision


def test_sql_runs_in_its_database_and_leaves_the_session_where_it_was(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS some_shop LOCATION '{scratch}/shop'")
    spark.range(5).write.mode("overwrite").saveAsTable("some_shop.numbers")
    found = provision.run_sql(spark, "SELECT id FROM numbers WHERE id > :least", "some_shop", {"least": 2})
    assert spark.catalog.currentDatabase() == "default" and {r.id for r in found.collect()} == {3, 4}
