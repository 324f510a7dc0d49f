"""Projections and predicates that Spark pushes into the Parquet scan.

Each predicate is written against the stored column with a literal of the column's own type:
a ``Decimal`` bound for a decimal column and an offset-aware instant for a timestamp column.
Catalyst then lists it under ``PushedFilters`` and the reader skips row groups whose min/max
statistics exclude it.  A null never satisfies a comparison, so it never matches.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def where_equal(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == F.lit(value))


def where_in(df: DataFrame, column: str, values: list) -> DataFrame:
    return df.where(F.col(column).isin(list(values)))


def where_at_most_decimal(df: DataFrame, column: str, bound: Decimal | str) -> DataFrame:
    """``column <= bound`` compared exactly as decimals (no floating-point rounding)."""
    return df.where(F.col(column) <= F.lit(Decimal(str(bound))))


def parse_instant(text: str) -> dt.datetime:
    """ISO-8601 text with a UTC offset (or Z) as an aware datetime."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError(f"instant needs a UTC offset: {text!r}")
    return value


def where_at_or_before(df: DataFrame, column: str, instant: str | dt.datetime) -> DataFrame:
    """``column <= instant``; the bound keeps its offset, so 17:00+12:00 means 05:00 UTC."""
    bound = parse_instant(instant) if isinstance(instant, str) else instant
    return df.where(F.col(column) <= F.lit(bound.astimezone(dt.timezone.utc)))


def where_any_tag(df: DataFrame, tags_column: str, field: str, suffix: str) -> DataFrame:
    """Rows whose array of structs holds an element whose ``field`` ends with ``suffix``.

    Null or empty arrays and null fields do not match (``exists`` over them is null or false).
    """
    matches = F.exists(F.col(tags_column), lambda t: F.coalesce(t[field].endswith(suffix), F.lit(False)))
    return df.where(F.coalesce(matches, F.lit(False)))


def where_tag_pair(df: DataFrame, tags_column: str, key: str, value: str,
                   status_column: str | None = None, status: str | None = None) -> DataFrame:
    """Rows holding a ``{key, value}`` tag pair exactly, optionally also in a given status
    (for example resources tagged for shutdown that are still running)."""
    hit = F.coalesce(F.exists(F.col(tags_column), lambda t: (t["key"] == key) & (t["value"] == value)), F.lit(False))
    cond = F.coalesce(hit, F.lit(False))
    if status_column is not None:
        cond = cond & F.coalesce(F.col(status_column) == status, F.lit(False))
    return df.where(cond)
