"""ISO-8601 instants: strict validation and parsing into timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date-time with seconds, an optional fraction and a Z or +-HH:MM offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(text: Column) -> Column:
    """The instant of strict ISO text with an offset; null when absent or not a real date-time."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def offset_minutes(text: Column) -> Column:
    """UTC offset of ISO text in minutes (Z is 0); null without an offset."""
    m = F.regexp_extract(text, r"([+-])(\d{2}):(\d{2})$", 0)
    sign = F.when(F.substring(m, 1, 1) == "-", -1).otherwise(1)
    minutes = F.substring(m, 2, 2).cast("int") * 60 + F.substring(m, 5, 2).cast("int")
    return F.when(text.endswith("Z"), F.lit(0)).when(m != "", sign * minutes).cast("int")


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    # Java remainder keeps the dividend's sign, so this truncates toward zero exactly.
    return ((micros - micros % 1000) / 1000).cast("bigint")


def local_iso(instant: Column, offset: Column) -> Column:
    """ISO text of an instant in its own UTC offset with six fractional digits (session in UTC)."""
    local = instant + F.make_dt_interval(mins=offset)
    a = F.abs(offset)
    off = F.concat(F.when(offset < 0, "-").otherwise("+"), F.lpad((a / 60).cast("int").cast("string"), 2, "0"),
                   F.lit(":"), F.lpad((a % 60).cast("string"), 2, "0"))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), off)
