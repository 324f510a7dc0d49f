"""Jobs over a filter table ``(category string, number decimal(9,2), ts timestamp, uuid string)``.

They read three of the four columns, apply one predicate each (pushed into the scan), write the
table in a clustered layout, and predict row-group skipping for sorted and unsorted layouts.
Every job takes the table as a DataFrame, typically ``spark.read.parquet(path)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.operators import layout, scans

OUTPUT = ["category", "number", "ts"]
SORT = ["category", "ts", "number"]
DEFAULT_VALUE = "blue"
DEFAULT_VALUES = ["red", "gray"]
DEFAULT_BOUND = Decimal("8.24")
DEFAULT_INSTANT = "1998-06-01T17:00:00+12:00"
GROUP_ROWS = 200_000


def projected_scan(table: DataFrame) -> DataFrame:
    return scans.project(table, OUTPUT)


def filter_category_equal(table: DataFrame, value: str = DEFAULT_VALUE) -> DataFrame:
    return scans.where_equal(table, "category", value).select(*OUTPUT)


def filter_category_in(table: DataFrame, values: list[str] = DEFAULT_VALUES) -> DataFrame:
    return scans.where_in(table, "category", values).select(*OUTPUT)


def filter_amount_bound(table: DataFrame, bound: Decimal = DEFAULT_BOUND) -> DataFrame:
    return scans.where_at_most_decimal(table, "number", bound).select(*OUTPUT)


def filter_instant_bound(table: DataFrame, bound: str = DEFAULT_INSTANT) -> DataFrame:
    return scans.where_at_or_before(table, "ts", bound).select(*OUTPUT)


def filter_instant_and_category(table: DataFrame, bound: str = DEFAULT_INSTANT, value: str = DEFAULT_VALUE) -> DataFrame:
    return scans.where_equal(scans.where_at_or_before(table, "ts", bound), "category", value).select(*OUTPUT)


def clustered_write(table: DataFrame, path: str, sort_columns: list[str] = SORT, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Write the table sorted by ``sort_columns`` in ``group_rows``-row groups; return it read back."""
    layout.clustered_write(table.select("category", "number", "ts", "uuid"), path, sort_columns, group_rows)
    return table.sparkSession.read.parquet(path)


def _predicates() -> dict:
    bound = scans.parse_instant(DEFAULT_INSTANT)
    instant = layout.may_be_at_most("ts", F.lit(bound).cast("timestamp"))
    equal = layout.may_equal("category", DEFAULT_VALUE)
    return {
        "none": F.lit(True),
        "equal": equal,
        "in": layout.may_be_in("category", DEFAULT_VALUES),
        "amount": layout.may_be_at_most("number", F.lit(DEFAULT_BOUND)),
        "instant": instant,
        "instant_and_category": instant & equal,
    }


LAYOUTS = {
    "sorted": ["category", "ts", "number", "uuid"],
    "unsorted": ["uuid", "category", "ts", "number"],
}


def skipping_report(table: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Row groups each default filter must read, by min/max statistics, per layout."""
    out = None
    for name, order in LAYOUTS.items():
        bounds = layout.group_bounds(table, [F.col(c).asc_nulls_first() for c in order], group_rows,
                                     ["category", "number", "ts"])
        counts = layout.skipping_counts(bounds, _predicates()).select(F.lit(name).alias("layout"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out.select("layout", "predicate", F.col("groups_total").cast("bigint"), F.col("groups_read").cast("bigint"))
