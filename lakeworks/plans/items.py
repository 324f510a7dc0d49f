"""Jobs over the keyed item store export (``store_items``) and its request log (``item_updates``).

The export may hold a key more than once; every job starts from snapshot S0, the latest
export row per (pk, sk), ties broken by the greatest item text.  Jobs that change the table
publish the next snapshot as a new version under the job workspace and return it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.item_schema import DATETIME, FLOAT, TEXT, Kind, list_of, load_items, map_of, number, set_of
from lakeworks.operators import items, keyed
from lakeworks.sources import storage
from lakeworks.sources.tables import job_dir, load

KEY = ["pk", "sk"]


def snapshot0(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.latest_snapshot(load(spark, data_dir, "store_items", ["pk", "sk", "item", "exported_at"]))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "item_updates", ["update_id", "pk", "sk", "action", "attributes", "condition"])


def _publish(spark: SparkSession, df: DataFrame, job: str, data_dir: str) -> DataFrame:
    root = job_dir(spark, job, data_dir) + "/snapshots"
    path = storage.publish(df, root)
    return spark.read.parquet(path)


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored items for the distinct full keys named in the request log."""
    return items.key_lookup(snapshot0(spark, data_dir), _requests(spark, data_dir))


def collection_query(spark: SparkSession, data_dir: str, sk_prefix: str = "TX#") -> DataFrame:
    """All items of the request log's partition keys whose sort key starts with ``sk_prefix``."""
    return items.collection_query(snapshot0(spark, data_dir), _requests(spark, data_dir), sk_prefix)


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the sparse GSI1 index (both index keys present and tagged S)."""
    return items.index_entries(snapshot0(spark, data_dir))


def key_type_audit(spark: SparkSession, data_dir: str, index_exists: bool = True, out_dir: str | None = None) -> DataFrame:
    """Accept or reject every exported row by its key types; write both sets in one pass."""
    audited = items.key_type_audit(load(spark, data_dir, "store_items", ["pk", "sk", "item"]), index_exists)
    path = out_dir or job_dir(spark, "key_type_audit", data_dir) + "/audit"
    audited.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return spark.read.schema(audited.schema).parquet(path).select("pk", "sk", "accepted", "reason")


def attribute_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns of the typed-item entities (partition keys starting 'ok-')."""
    s0 = snapshot0(spark, data_dir).where(F.col("pk").startswith("ok-"))
    return items.decode_typed(s0)


def attribute_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded typed items encoded back to tagged binaries."""
    return items.encode_typed(attribute_decode(spark, data_dir))


def item_store_unpack(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unload the store into one typed table per entity, and all other items, unchanged, into ``other``.

    Returns the rows of the four tables with all their columns.
    """
    out = out_dir or job_dir(spark, "item_store_unpack", data_dir)
    split = snapshot0(spark, data_dir).withColumn("entity", items.entity_of(F.col("pk"), F.col("sk")))
    split.write.mode("overwrite").partitionBy("entity").parquet(out + "/split")
    split = spark.read.schema(split.schema).parquet(out + "/split")
    split.where(F.col("entity") == "OTHER").drop("entity").write.mode("overwrite").parquet(out + "/other")
    tables = []
    for entity in items.ENTITY_COLUMNS:
        path = f"{out}/{entity.lower()}"
        items.entity_rows(split.where(F.col("entity") == entity), entity).write.mode("overwrite").parquet(path)
        tables.append(spark.read.parquet(path).withColumn("entity", F.lit(entity)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select("entity", "owner_id", "record_id", "name", "birthday", "total", "currency")


#: The attributes of the store's typed, list and payload items.
ITEM_SCHEMA = {
    "version": number("bigint"), "created": DATETIME, "samples": set_of(FLOAT), "readings": list_of(number("bigint")),
    "meta": map_of(unit=TEXT, host=TEXT), "payload": list_of(map_of(time=TEXT, action=TEXT, id=TEXT)),
}


def item_schema_load(spark: SparkSession, data_dir: str, schema: dict[str, Kind] = ITEM_SCHEMA) -> DataFrame:
    """Every item with typed, nested columns for the declared attributes; ``export_items`` turns them back."""
    return load_items(snapshot0(spark, data_dir), schema)


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the list-of-map payload items."""
    return items.payload_elements(snapshot0(spark, data_dir))


def client_totals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each client's transaction totals and upsert one SUMMARY item per client."""
    ws = job_dir(spark, "client_totals_summary", data_dir)
    s0 = snapshot0(spark, data_dir)
    items.client_totals(s0).write.mode("overwrite").parquet(ws + "/totals")
    totals = spark.read.parquet(ws + "/totals")
    storage.publish(items.upsert_items(s0, items.summary_items(totals)), ws + "/snapshots")
    return totals


def entity_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and their orders packed into one keyed item table."""
    return items.entity_items(load(spark, data_dir, "customer", ["c_custkey", "c_name"]),
                              load(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_totalprice"]))


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the PUT requests to S0 and publish the next snapshot."""
    nxt = keyed.apply_puts(snapshot0(spark, data_dir), _requests(spark, data_dir))
    return _publish(spark, nxt, "keyed_upsert", data_dir)


def keyed_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the DELETE requests to S0 and publish the next snapshot."""
    nxt = keyed.apply_deletes(snapshot0(spark, data_dir), _requests(spark, data_dir))
    return _publish(spark, nxt, "keyed_delete", data_dir)


def _fold_and_publish(spark: SparkSession, data_dir: str, job: str, requests: DataFrame) -> DataFrame:
    ws = job_dir(spark, job, data_dir)
    s0 = snapshot0(spark, data_dir)
    folded_path = ws + "/folded"
    keyed.fold_requests(s0, requests).write.mode("overwrite").parquet(folded_path)
    folded = spark.read.parquet(folded_path)
    folded.where(F.col("kind") == "refused").select("update_id", "pk", "sk", "reason") \
        .write.mode("overwrite").parquet(ws + "/refused")
    return _publish(spark, keyed.merge_folded(s0, folded), job, data_dir)


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply SET, ADD and REMOVE requests in order, refusing mistyped index keys."""
    req = _requests(spark, data_dir).where(F.col("action").isin("SET", "ADD", "REMOVE"))
    return _fold_and_publish(spark, data_dir, "keyed_update", req)


def item_store_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole request log in order; refused requests are listed beside the snapshot."""
    return _fold_and_publish(spark, data_dir, "item_store_apply", _requests(spark, data_dir))


def refused_requests(spark: SparkSession, data_dir: str, job: str = "item_store_apply") -> DataFrame:
    """Requests refused by the last run of ``job`` with their reasons."""
    return spark.read.parquet(job_dir(spark, job, data_dir) + "/refused")


# Reference SQL for DuckDB over tables registered under their names.
SNAPSHOT0_SQL = """
SELECT pk, sk, item FROM (
  SELECT pk, sk, item, row_number() OVER (PARTITION BY pk, sk ORDER BY exported_at DESC, item DESC) AS rn
  FROM store_items) WHERE rn = 1
"""

KEY_LOOKUP_SQL = f"""
SELECT s.pk, s.sk, s.item FROM ({SNAPSHOT0_SQL}) s
WHERE EXISTS (SELECT 1 FROM item_updates u WHERE u.pk = s.pk AND u.sk = s.sk)
"""

COLLECTION_QUERY_SQL = f"""
SELECT s.pk, s.sk, s.item FROM ({SNAPSHOT0_SQL}) s
WHERE starts_with(s.sk, 'TX#') AND EXISTS (SELECT 1 FROM item_updates u WHERE u.pk = s.pk)
"""

INDEX_LOOKUP_SQL = f"""
SELECT gsi1pk, gsi1sk, pk, sk FROM (
  SELECT CASE WHEN json_keys(json_extract(item, '$.GSI1PK')) = ['S'] THEN json_extract_string(item, '$.GSI1PK.S') END AS gsi1pk,
         CASE WHEN json_keys(json_extract(item, '$.GSI1SK')) = ['S'] THEN json_extract_string(item, '$.GSI1SK.S') END AS gsi1sk, pk, sk
  FROM ({SNAPSHOT0_SQL})) WHERE gsi1pk IS NOT NULL AND gsi1sk IS NOT NULL
"""

KEY_TYPE_AUDIT_SQL = """
WITH t AS (
  SELECT pk, sk,
    coalesce(json_keys(json_extract(item, '$.PK')) <> ['S'], true) OR coalesce(json_keys(json_extract(item, '$.SK')) <> ['S'], true) AS bad_base,
    (json_extract(item, '$.GSI1PK') IS NOT NULL AND coalesce(json_keys(json_extract(item, '$.GSI1PK')) <> ['S'], true))
     OR (json_extract(item, '$.GSI1SK') IS NOT NULL AND coalesce(json_keys(json_extract(item, '$.GSI1SK')) <> ['S'], true)) AS bad_index
  FROM store_items)
SELECT pk, sk, NOT (bad_base OR bad_index) AS accepted,
       CASE WHEN bad_base THEN 'base_key_type' WHEN bad_index THEN 'index_key_type' END AS reason
FROM t
"""

PAYLOAD_FLATTEN_SQL = f"""
WITH p AS (
  SELECT pk, CAST(json_extract(item, '$.payload.L') AS JSON[]) AS els FROM ({SNAPSHOT0_SQL})
  WHERE sk = 'PAYLOAD' AND json_keys(json_extract(item, '$.payload')) = ['L']
), e AS (
  SELECT pk, generate_subscripts(els, 1) - 1 AS position, unnest(els) AS el FROM p
)
SELECT pk, CAST(position AS INTEGER) AS position,
  CASE WHEN json_keys(json_extract(el, '$.M.time')) = ['S'] AND json_keys(el) = ['M'] THEN json_extract_string(el, '$.M.time.S') END AS time,
  CASE WHEN json_keys(json_extract(el, '$.M.action')) = ['S'] AND json_keys(el) = ['M'] THEN json_extract_string(el, '$.M.action.S') END AS action,
  CASE WHEN json_keys(json_extract(el, '$.M.id')) = ['S'] AND json_keys(el) = ['M'] THEN json_extract_string(el, '$.M.id.S') END AS id
FROM e
"""

CLIENT_TOTALS_SQL = f"""
WITH s0 AS ({SNAPSHOT0_SQL}),
clients AS (SELECT DISTINCT pk FROM s0 WHERE sk = 'PROFILE' AND starts_with(pk, 'CLIENT#')),
tx AS (
  SELECT pk, CASE WHEN json_keys(json_extract(item, '$.total')) = ['N'] THEN json_extract_string(item, '$.total.N') END AS total FROM s0
  WHERE starts_with(sk, 'TX#'))
SELECT c.pk, CAST(coalesce(sum(TRY_CAST(tx.total AS DECIMAL(38,10))), 0) AS DECIMAL(38,2)) AS total_sum,
       CAST(count(tx.total) AS BIGINT) AS tx_count,
       CAST(count(tx.pk) - count(tx.total) AS BIGINT) AS skipped_tx
FROM clients c LEFT JOIN tx ON tx.pk = c.pk GROUP BY c.pk
"""

def _text_attribute(name: str, tag: str = "S") -> str:
    return f"CASE WHEN json_keys(json_extract(item, '$.{name}')) = ['{tag}'] THEN json_extract_string(item, '$.{name}.{tag}') END"


ENTITY_ROWS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN starts_with(pk, 'AUTHOR#') AND sk = 'METADATA' THEN 'AUTHOR' WHEN starts_with(pk, 'AUTHOR#') AND starts_with(sk, 'ISBN#') THEN 'BOOK'
                 WHEN starts_with(pk, 'CLIENT#') AND sk = 'PROFILE' THEN 'CLIENT'
                 WHEN starts_with(pk, 'CLIENT#') AND starts_with(sk, 'TX#') THEN 'TRANSACTION' END AS entity
  FROM ({SNAPSHOT0_SQL}))
SELECT entity, substr(pk, instr(pk, '#') + 1) AS owner_id,
       CASE WHEN entity IN ('BOOK', 'TRANSACTION') THEN substr(sk, instr(sk, '#') + 1) END AS record_id,
       CASE entity WHEN 'AUTHOR' THEN {_text_attribute("Name")} WHEN 'BOOK' THEN {_text_attribute("Title")}
                   WHEN 'CLIENT' THEN {_text_attribute("name")} END AS name,
       CASE WHEN entity = 'AUTHOR' THEN {_text_attribute("Birthday")} END AS birthday,
       CASE WHEN entity = 'TRANSACTION' THEN TRY_CAST({_text_attribute("total", "N")} AS DECIMAL(38,2)) END AS total,
       CASE WHEN entity = 'TRANSACTION' THEN {_text_attribute("currency")} END AS currency
FROM s WHERE entity IS NOT NULL
"""

ENTITY_ENCODE_SQL = """
SELECT 'CUSTOMER#' || c_custkey AS pk, 'METADATA' AS sk, 'CUSTOMER' AS type, c_name AS name,
       CAST(NULL AS DECIMAL(12,2)) AS order_total, CAST(NULL AS VARCHAR) AS gsi1pk, CAST(NULL AS VARCHAR) AS gsi1sk
FROM customer
UNION ALL
SELECT 'CUSTOMER#' || o_custkey, 'ORDER#' || o_orderkey, 'ORDER', NULL, CAST(o_totalprice AS DECIMAL(12,2)),
       'ORDER#' || o_orderkey, 'ORDER#' || o_orderkey
FROM orders WHERE o_custkey IS NOT NULL
"""

KEYED_DELETE_SQL = f"""
SELECT s.pk, s.sk, s.item FROM ({SNAPSHOT0_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM item_updates u WHERE u.action = 'DELETE' AND u.pk = s.pk AND u.sk = s.sk
                  AND (u.condition IS NULL OR u.condition = 'attribute_exists(PK)'))
"""


def item_store_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the whole log that the store refuses, with update_id and reason."""
    folded = keyed.fold_requests(snapshot0(spark, data_dir), _requests(spark, data_dir))
    return folded.where(F.col("kind") == "refused").select("update_id", "pk", "sk", "reason")
