"""Path normalisation as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise(path: Column) -> Column:
    """Drop empty and '.' segments and let '..' remove the previous one.

    Returns the segments joined by '/', or null when '..' would climb above the root.
    """
    segments = F.split(path, "/", -1)
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(True).alias("ok"))

    def step(acc, seg):
        parts, ok = acc["parts"], acc["ok"]
        up = F.when(F.size(parts) == 0, F.struct(parts.alias("parts"), F.lit(False).alias("ok"))).otherwise(
            F.struct(F.slice(parts, 1, F.size(parts) - 1).alias("parts"), ok.alias("ok")))
        return (F.when((seg == "") | (seg == "."), acc)
                .when(seg == "..", up)
                .otherwise(F.struct(F.array_append(parts, seg).alias("parts"), ok.alias("ok"))))

    folded = F.aggregate(segments, start, step)
    return F.when(folded["ok"], F.array_join(folded["parts"], "/"))


def parent_folder(path: Column) -> Column:
    """Everything before the last '/', or '' for a top-level name."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
