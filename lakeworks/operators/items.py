"""Keyed item tables: snapshots, lookups, secondary index, key-type audit and typed codecs.

An item table has the key columns ``pk`` and ``sk`` and the whole item as tagged JSON text.
Lookups are semi joins on the key, so they scale with the probe table instead of looping over
keys; the secondary index is a filtered, re-keyed projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions import tagged
from lakeworks.functions.times import iso_instant, local_iso, offset_minutes

KEY = ["pk", "sk"]


def latest_snapshot(export: DataFrame, ts: str = "exported_at") -> DataFrame:
    """One row per (pk, sk): the latest ``ts``, ties broken by the greatest item text.

    ``max(struct(ts, item))`` is an ordinary aggregate, so it is combined map-side and a key
    exported many times costs one row per task before the shuffle.
    """
    best = export.groupBy(*KEY).agg(F.max(F.struct(F.col(ts), F.col("item"))).alias("_best"))
    return best.select(*KEY, F.col("_best.item").alias("item"))


def key_lookup(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Items whose exact (pk, sk) occurs in ``keys``; repeated probes give one row."""
    return items.join(keys.select(*KEY), KEY, "left_semi").select(*KEY, "item")


def collection_query(items: DataFrame, partition_keys: DataFrame, sk_prefix: str = "") -> DataFrame:
    """All items of the probe partition keys whose sort key starts with ``sk_prefix``."""
    picked = items.where(F.col("sk").startswith(sk_prefix)) if sk_prefix else items
    return picked.join(partition_keys.select("pk"), "pk", "left_semi").select(*KEY, "item")


def index_entries(items: DataFrame, pk_attr: str = "GSI1PK", sk_attr: str = "GSI1SK") -> DataFrame:
    """Sparse secondary index: items whose two index attributes are both tagged S."""
    ipk = tagged.string_attr(F.col("item"), pk_attr)
    isk = tagged.string_attr(F.col("item"), sk_attr)
    return (items.select(ipk.alias("gsi1pk"), isk.alias("gsi1sk"), *KEY)
            .where(F.col("gsi1pk").isNotNull() & F.col("gsi1sk").isNotNull()))


def key_type_reason(item: Column, index_exists: bool = True,
                    base_keys=("PK", "SK"), index_keys=("GSI1PK", "GSI1SK")) -> Column:
    """Why an item is rejected by its declared string keys, or null when it is accepted.

    A base key must be present and tagged S.  Once the index exists, an index key that is
    present must be tagged S as well; a missing index key is fine.
    """
    bad_base = F.lit(False)
    for k in base_keys:
        bad_base = bad_base | F.coalesce(tagged.tag(tagged.attr(item, k)) != "S", F.lit(True))
    out = F.when(bad_base, F.lit("base_key_type"))
    if index_exists:
        bad_index = F.lit(False)
        for k in index_keys:
            v = tagged.attr(item, k)
            bad_index = bad_index | (v.isNotNull() & F.coalesce(tagged.tag(v) != "S", F.lit(True)))
        out = out.when(bad_index, F.lit("index_key_type"))
    return out


def key_type_audit(items: DataFrame, index_exists: bool = True) -> DataFrame:
    reason = key_type_reason(F.col("item"), index_exists)
    return items.select(*KEY, "item", reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def _binary(value: Column) -> Column:
    return F.unbase64(tagged.scalar(value, "B"))


def _prefixed(bin_value: Column, prefix: bytes) -> Column:
    """UTF-8 text after ``prefix`` when the bytes start with it, else null."""
    n = len(prefix)
    return F.when(F.substring(bin_value, 1, n) == F.lit(bytearray(prefix)),
                  F.decode(F.substring(bin_value, n + 1, 1 << 30), "UTF-8"))


def decode_typed(items: DataFrame) -> DataFrame:
    """Typed columns from tagged items: prefixed binaries carry datetimes (DT:) and floats (FL:)."""
    item = F.col("item")
    created_text = _prefixed(_binary(tagged.attr(item, "created")), b"DT:")
    score_text = _prefixed(_binary(tagged.attr(item, "score")), b"FL:")
    sample_list = F.from_json(tagged.scalar(tagged.attr(item, "samples"), "BS").cast("string"), "array<string>")
    sample_values = F.transform(sample_list, lambda b: _prefixed(F.unbase64(b), b"FL:").try_cast("double"))
    samples = F.when(F.exists(sample_values, lambda v: v.isNull()), F.lit(None)).otherwise(F.array_sort(sample_values))
    return items.select(
        *KEY,
        tagged.string_attr(item, "GSI1PK").alias("gsi1pk"),
        iso_instant(created_text).alias("created"),
        F.when(iso_instant(created_text).isNotNull(), offset_minutes(created_text)).alias("created_offset_minutes"),
        score_text.try_cast("double").alias("score"),
        _binary(tagged.attr(item, "raw")).alias("raw"),
        samples.cast("array<double>").alias("samples"),
    )


def _b64(bin_value: Column) -> Column:
    return F.regexp_replace(F.base64(bin_value), r"[\r\n]", "")


def _prefixed_b64(prefix: str, text: Column) -> Column:
    return _b64(F.encode(F.concat(F.lit(prefix), text), "UTF-8"))


def encode_typed(typed: DataFrame) -> DataFrame:
    """Tagged binary texts for typed columns; the exact inverse of :func:`decode_typed`."""
    sample_b = F.transform(F.col("samples"), lambda s: _prefixed_b64("FL:", s.cast("string")))
    return typed.select(
        *KEY,
        _prefixed_b64("DT:", local_iso(F.col("created"), F.col("created_offset_minutes"))).alias("created_b"),
        _prefixed_b64("FL:", F.col("score").cast("string")).alias("score_b"),
        _b64(F.col("raw")).alias("raw_b"),
        F.array_sort(F.array_distinct(sample_b)).alias("samples_b"),
    )


def payload_elements(items: DataFrame, sk: str = "PAYLOAD", attribute: str = "payload") -> DataFrame:
    """One row per element of a list-of-map payload: position and the S values time, action, id."""
    lst = tagged.scalar(tagged.attr(F.col("item"), attribute), "L")
    picked = items.where(F.col("sk") == sk).select("pk", F.from_json(lst, "array<string>").alias("elements"))
    exploded = picked.select("pk", F.posexplode("elements").alias("position", "element"))
    m = tagged.scalar(F.col("element"), "M")
    return exploded.select(
        "pk", F.col("position").cast("int"),
        *[tagged.string_attr(m, name).alias(name) for name in ("time", "action", "id")],
    )


def client_totals(items: DataFrame) -> DataFrame:
    """Per client profile, the exact sum of its transactions' N-tagged totals.

    Transactions are aggregated per partition key before they meet the client rows, so a
    client owning a large share of all transactions is reduced map-side.
    """
    clients = items.where((F.col("sk") == "PROFILE") & F.col("pk").startswith("CLIENT#")).select("pk").distinct()
    total = tagged.number_attr(F.col("item"), "total")
    tx = (items.where(F.col("sk").startswith("TX#"))
          .select("pk", total.try_cast("decimal(38,10)").alias("amount"), total.isNotNull().alias("is_n"))
          .groupBy("pk")
          .agg(F.sum("amount").alias("s"), F.count_if("is_n").alias("n"), F.count_if(~F.col("is_n")).alias("bad")))
    j = clients.join(tx, "pk", "left")
    return j.select(
        "pk",
        F.coalesce(F.col("s"), F.lit(0)).cast("decimal(38,2)").alias("total_sum"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce(F.col("bad"), F.lit(0)).cast("bigint").alias("skipped_tx"),
    )


def summary_items(totals: DataFrame) -> DataFrame:
    """SUMMARY items ``{PK, SK, totalSum}`` for client totals, as tagged JSON."""
    item = F.to_json(F.struct(
        F.struct(F.col("pk").alias("S")).alias("PK"),
        F.struct(F.lit("SUMMARY").alias("S")).alias("SK"),
        F.struct(F.col("total_sum").cast("string").alias("N")).alias("totalSum"),
    ))
    return totals.select("pk", F.lit("SUMMARY").alias("sk"), item.alias("item"))


def upsert_items(snapshot: DataFrame, new_items: DataFrame) -> DataFrame:
    """Replace or add whole items by key."""
    kept = snapshot.join(new_items.select(*KEY), KEY, "left_anti")
    return kept.unionByName(new_items.select(*KEY, "item"))


def entity_items(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers and their orders as one keyed table with prefixed keys and index keys."""
    cust = customer.select(
        F.concat(F.lit("CUSTOMER#"), F.col("c_custkey").cast("string")).alias("pk"),
        F.lit("METADATA").alias("sk"), F.lit("CUSTOMER").alias("type"), F.col("c_name").alias("name"),
        F.lit(None).cast("decimal(12,2)").alias("order_total"),
        F.lit(None).cast("string").alias("gsi1pk"), F.lit(None).cast("string").alias("gsi1sk"),
    )
    sk = F.concat(F.lit("ORDER#"), F.col("o_orderkey").cast("string"))
    order = orders.where(F.col("o_custkey").isNotNull()).select(
        F.concat(F.lit("CUSTOMER#"), F.col("o_custkey").cast("string")).alias("pk"),
        sk.alias("sk"), F.lit("ORDER").alias("type"), F.lit(None).cast("string").alias("name"),
        F.col("o_totalprice").cast("decimal(12,2)").alias("order_total"),
        sk.alias("gsi1pk"), sk.alias("gsi1sk"),
    )
    return cust.unionByName(order)


def split_key(key: Column) -> tuple[Column, Column]:
    """(prefix, id) of a ``PREFIX#id`` key, split at the first '#'."""
    parts = F.split(key, "#", 2)
    return parts[0], parts[1]


#: Columns of the table of each entity.
ENTITY_COLUMNS = {
    "AUTHOR": ["owner_id", "name", "birthday"], "BOOK": ["owner_id", "record_id", "name"],
    "CLIENT": ["owner_id", "name"], "TRANSACTION": ["owner_id", "record_id", "total", "currency"],
}


def entity_of(pk: Column, sk: Column) -> Column:
    """The entity that an item's keys stand for, or 'OTHER'."""
    author, client = pk.startswith("AUTHOR#"), pk.startswith("CLIENT#")
    return (F.when(author & (sk == "METADATA"), "AUTHOR").when(author & sk.startswith("ISBN#"), "BOOK")
            .when(client & (sk == "PROFILE"), "CLIENT").when(client & sk.startswith("TX#"), "TRANSACTION").otherwise("OTHER"))


def entity_rows(snapshot: DataFrame, entity: str) -> DataFrame:
    """Typed rows of one entity's items; attributes with another tag than expected are null."""
    item, name = F.col("item"), {"AUTHOR": "Name", "BOOK": "Title", "CLIENT": "name"}.get(entity, "name")
    after_mark = {c: F.substring(F.col(k), F.instr(F.col(k), "#") + 1, F.length(k)) for c, k in (("owner_id", "pk"), ("record_id", "sk"))}
    values = after_mark | {
        "name": tagged.string_attr(item, name), "birthday": tagged.string_attr(item, "Birthday"),
        "total": tagged.number_attr(item, "total").try_cast("decimal(38,2)"), "currency": tagged.string_attr(item, "currency")}
    return snapshot.select(*[values[c].alias(c) for c in ENTITY_COLUMNS[entity]])
