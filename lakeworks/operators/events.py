"""Page-view counting, queue-message filtering and outcome routing.

View counts are plain aggregates, so Spark combines them map-side: a URL that carries a large
share of all views reaches the shuffle as one partial count per task.  Exact counting keys on
the view identity (url, client-side time text, client id); identities are deduplicated with an
aggregate, never by gathering a URL's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.times import iso_instant

IDENTITY = ["url", "time", "client_id"]


def view_counts(views: DataFrame) -> DataFrame:
    """Every delivery with a non-null url counts once: (url, views)."""
    return views.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("views"))


def view_identities(views: DataFrame) -> DataFrame:
    """Distinct view identities with a non-null url; null time or client is a value of its own."""
    return views.where(F.col("url").isNotNull()).select(*IDENTITY).distinct()


def unseen_identities(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Identities of a batch not yet counted (null-safe match against the seen set)."""
    ids = view_identities(batch)
    if seen is None:
        return ids
    cond = [ids[c].eqNullSafe(seen[c]) for c in IDENTITY]
    return ids.join(seen, cond, "left_anti")


def exact_view_counts(identities: DataFrame) -> DataFrame:
    return identities.groupBy("url").agg(F.count(F.lit(1)).alias("views"))


def top_urls(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs with most views, ties by url; a top-k report, so the limit is the feature."""
    ranked = counts.orderBy(F.col("views").desc(), F.col("url").asc()).limit(k)
    w = Window.orderBy(F.col("views").desc(), F.col("url").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "url", F.col("views").cast("bigint"))


def unique_clients(views: DataFrame) -> DataFrame:
    """Distinct non-null clients per url.

    The (url, client) pairs are made distinct first, so a URL with most of the views is spread over
    all tasks and reaches the final count as one partial count per task.
    """
    pairs = views.where(F.col("url").isNotNull()).select("url", "client_id").distinct()
    return pairs.groupBy("url").agg(F.count("client_id").alias("unique_clients"))


def arrival_times(views: DataFrame) -> DataFrame:
    """(url, time, client_id, at) of views with a url; ``at`` is the arrival in microseconds."""
    return views.where(F.col("url").isNotNull()).select(*IDENTITY, F.unix_micros("arrived_at").alias("at")).distinct()


def counted_after_pause(arrivals: Column, pause_us: int) -> Column:
    """How many of a view's sorted arrivals count: the first, and each that comes ``pause_us`` or more after the last counted."""
    start = F.struct(F.lit(None).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("counted"))
    return F.aggregate(arrivals, start, lambda s, at: F.when(
        s["last"].isNull() | (at - s["last"] >= pause_us),
        F.struct(at.alias("last"), (s["counted"] + 1).alias("counted"))).otherwise(s))["counted"]


def revised_counts(new: DataFrame, known: DataFrame | None, pause_us: int) -> DataFrame:
    """(url, change): what new arrivals change in the counts, given all earlier known ones.

    A view that lands late can also lower a count: it may come so shortly before a counted one that the later
    one becomes a repeat.  The sum of all changes does not depend on the order in which views land.
    """
    rows = new.withColumn("fresh", F.lit(True))
    if known is not None:
        same = [new[c].eqNullSafe(known[c]) for c in IDENTITY]
        rows = rows.unionByName(known.join(new.select(*IDENTITY).distinct(), same, "left_semi").withColumn("fresh", F.lit(False)))
    times = rows.groupBy(*IDENTITY).agg(F.sort_array(F.collect_set("at")).alias("all"),
                                        F.sort_array(F.collect_set(F.when(~F.col("fresh"), F.col("at")))).alias("before"))
    change = counted_after_pause(F.col("all"), pause_us) - counted_after_pause(F.col("before"), pause_us)
    return times.groupBy("url").agg(F.sum(change).alias("change"))


def usable_views(views: DataFrame) -> DataFrame:
    """Distinct view identities that pass the quarantine checks, with ``view_time``."""
    return split_views(views).where(F.col("reason").isNull()).select(*IDENTITY, "view_time").distinct()


def daily_views(views: DataFrame) -> DataFrame:
    """Views and distinct readers per UTC day and url of ``usable_views``."""
    per_reader = views.groupBy(F.to_date("view_time").alias("day"), "url", "client_id").agg(F.count(F.lit(1)).alias("views"))
    return per_reader.groupBy("day", "url").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("readers"))


def reader_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client in ``usable_views``; a pause of more than ``gap_minutes`` starts a new one.

    Views are first joined to stretches within one client and day, then the stretches to visits, so
    that the views of a very active client are spread over many tasks.
    """
    gap = gap_minutes * 60_000_000
    rows = views.withColumns({"at": F.unix_micros("view_time"), "day": F.to_date("view_time")})
    within = Window.partitionBy("client_id", "day").orderBy("at")
    rows = rows.withColumn("pause", F.col("at") - F.lag("at").over(within))
    rows = rows.withColumn("stretch", F.count_if(F.col("pause") > gap).over(within))
    stretches = rows.groupBy("client_id", "day", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    across = Window.partitionBy("client_id").orderBy("first")
    stretches = stretches.withColumn("pause", F.col("first") - F.lag("last").over(across))
    stretches = stretches.select("client_id", "day", "stretch", (F.count_if(F.col("pause") > gap).over(across) + 1).alias("visit"))
    visits = rows.join(stretches, ["client_id", "day", "stretch"]).groupBy("client_id", "visit", "url").agg(
        F.count(F.lit(1)).alias("views"), F.min("at").alias("first"), F.max("at").alias("last"))
    return visits.groupBy("client_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages"),
        F.min(F.struct("first", "url"))["url"].alias("entry_url"), F.min(F.struct(-F.col("last"), "url"))["url"].alias("exit_url"))


def quarantine_reason(url: Column, client: Column, time: Column) -> Column:
    """First failing check of a view delivery, or null when it is usable."""
    return (F.when(url.isNull() | (F.trim(url) == ""), "missing_url")
            .when(client.isNull(), "missing_client")
            .when(time.isNull(), "missing_time")
            .when(iso_instant(time).isNull(), "bad_time"))


def split_views(views: DataFrame) -> DataFrame:
    """Every delivery with ``reason`` (null when usable) and ``view_time`` parsed to an instant."""
    return views.withColumns({
        "reason": quarantine_reason(F.col("url"), F.col("client_id"), F.col("time")),
        "view_time": iso_instant(F.col("time")),
    })


def strict_json(text: Column) -> Column:
    """The text if it is one JSON value by the standard, else null.

    Spark's reader takes single quotes by default and ignores what follows the first value; a mark
    set behind the text in an array shows whether the text really ended there.
    """
    mark = "end of text"
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')), "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(parts) == 2) & (parts[1] == mark), text)


def attribute_matches(attributes: Column, name: str = "process_with_lambda", values: tuple = ("1",)) -> Column:
    """True when the attribute JSON has ``name`` (exact case) whose stringValue is a JSON string
    in ``values``; null, unparseable or differently cased attributes give false, never null."""
    value = F.variant_get(F.try_parse_json(strict_json(attributes)), f"$.{name}.stringValue", "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return F.coalesce(text.isin(list(values)), F.lit(False))


def outcome(body: Column) -> Column:
    """'failure' when the body is not a JSON object, has no top-level 'return' key, or its
    'return' is exactly the string 'failure'; otherwise 'success' (also 'Failure' or null)."""
    fields = F.from_json(strict_json(body), "map<string,string>")
    has_return = F.coalesce(F.map_contains_key(fields, "return"), F.lit(False))
    is_failure = F.coalesce(fields["return"] == "failure", F.lit(False))
    return F.when(~has_return | is_failure, "failure").otherwise("success")
