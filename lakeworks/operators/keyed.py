"""Applying write requests (put, set, add, remove, delete) to a keyed item snapshot.

Requests carry a sequence column (``update_id``) in place of arrival order.  Puts and deletes
only depend on whether the item exists, so they are solved with aggregates and joins: per key,
the first put allowed to create the item and the last put allowed after that.  Set, add and
remove read the current attribute values and may be refused, so each touched key is folded in
request order: rows are hash-partitioned by key and sorted by (key, sequence), and one
``mapInPandas`` pass walks them keeping only the current key's item in memory, however many
requests a key has.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Context, Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.tagged import keyed_item
from lakeworks.session import ship_package

KEY = ["pk", "sk"]
EXISTS = "attribute_exists(PK)"
NOT_EXISTS = "attribute_not_exists(PK)"
SEED = "__SEED__"
INDEX_KEYS = ("GSI1PK", "GSI1SK")

#: Wide enough that sums of the 38-digit numbers of a key-value store are never rounded.
_EXACT = Context(prec=400)


def _with_existence(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    present = snapshot.select(*KEY).distinct().withColumn("existed", F.lit(True))
    return requests.join(present, KEY, "left").withColumn("existed", F.coalesce("existed", F.lit(False)))


def apply_puts(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Whole-item puts in ``update_id`` order with their existence conditions; last write wins."""
    puts = requests.where(F.col("action") == "PUT").select(
        *KEY, "update_id", "condition", keyed_item(F.col("pk"), F.col("sk"), F.col("attributes")).alias("new_item"))
    puts = _with_existence(puts, snapshot)
    cond = F.col("condition")
    may_create = cond.isNull() | (cond == NOT_EXISTS)
    may_replace = cond.isNull() | (cond == EXISTS)
    first = puts.groupBy(*KEY).agg(F.min(F.when(may_create, F.col("update_id"))).alias("first_create"))
    p = puts.join(first, KEY)
    applied = F.when(F.col("existed"), may_replace).otherwise(
        (F.col("update_id") == F.col("first_create"))
        | ((F.col("update_id") > F.col("first_create")) & may_replace))
    winners = (p.where(F.coalesce(applied, F.lit(False)))
               .groupBy(*KEY).agg(F.max_by("new_item", "update_id").alias("item")))
    return snapshot.join(winners.select(*KEY), KEY, "left_anti").select(*KEY, "item").unionByName(winners)


def apply_deletes(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Deletes by exact key; 'attribute_not_exists(PK)' never deletes, a missing key is a no-op."""
    deleting = requests.where((F.col("action") == "DELETE") & (F.col("condition").isNull() | (F.col("condition") == EXISTS)))
    return snapshot.join(deleting.select(*KEY), KEY, "left_anti").select(*KEY, "item")


FOLD_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("pk", T.StringType()),
    T.StructField("sk", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("update_id", T.StringType()),  # text: pandas would round large ids beside missing ones
    T.StructField("reason", T.StringType()),
])


def _number_text(d: Decimal) -> str:
    text = format(d, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text if text not in ("", "-0") else "0"


def _tag(value) -> str | None:
    return next(iter(value)) if isinstance(value, dict) and len(value) == 1 else None


def _apply_one(state: dict | None, pk: str, sk: str, action: str, attrs: dict, cond) -> tuple[dict | None, str | None]:
    """One request against the current item (None when absent): (new state, refusal reason)."""
    if action not in ("PUT", "SET", "ADD", "REMOVE", "DELETE"):
        return state, "unknown_action"
    if (cond == EXISTS and state is None) or (cond == NOT_EXISTS and state is not None):
        return state, "condition_failed"
    if cond not in (None, EXISTS, NOT_EXISTS):
        return state, "unknown_condition"
    base = {"PK": {"S": pk}, "SK": {"S": sk}}
    if action == "DELETE":
        return None, None
    if action == "PUT":
        return {**base, **{k: v for k, v in attrs.items() if k not in base}}, None
    item = dict(state) if state is not None else dict(base)
    if action == "SET":
        item.update({k: v for k, v in attrs.items() if k not in base})
    elif action == "REMOVE":
        for k in attrs:
            if k not in base:
                item.pop(k, None)
    else:
        for k, v in attrs.items():
            cur = item.get(k, {"N": "0"})
            if _tag(v) != "N" or _tag(cur) != "N":
                return state, "add_non_number"
            try:
                item[k] = {"N": _number_text(_EXACT.add(Decimal(str(cur["N"])), Decimal(str(v["N"]))))}
            except (InvalidOperation, TypeError):
                return state, "add_non_number"
    for k in INDEX_KEYS:
        if k in item and _tag(item[k]) != "S":
            return state, "index_key_type"
    return item, None


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    key = None
    state = None

    def finish():
        text = None if state is None else json.dumps(state, separators=(",", ":"), ensure_ascii=False)
        out.append(("item", key[0], key[1], text, None, None))

    for pdf in batches:
        for pk, sk, uid, action, attrs, cond in zip(pdf["pk"], pdf["sk"], pdf["update_id"], pdf["action"],
                                                     pdf["attributes"], pdf["condition"]):
            if key != (pk, sk):
                if key is not None:
                    finish()
                key, state = (pk, sk), None
            if action == SEED:
                state = json.loads(attrs)
                continue
            cond = None if cond is None or (isinstance(cond, float) and pd.isna(cond)) else cond
            try:
                parsed = json.loads(attrs) if isinstance(attrs, str) else {}
            except ValueError:
                parsed = None
            if not isinstance(parsed, dict):
                out.append(("refused", pk, sk, None, uid, "bad_attributes"))
                continue
            state, reason = _apply_one(state, pk, sk, action, parsed, cond)
            if reason is not None:
                out.append(("refused", pk, sk, None, uid, reason))
        if len(out) >= 5000:
            yield pd.DataFrame(out, columns=FOLD_SCHEMA.fieldNames())
            out = []
    if key is not None:
        finish()
    if out:
        yield pd.DataFrame(out, columns=FOLD_SCHEMA.fieldNames())


def fold_requests(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply requests per key in ``update_id`` order.

    Returns rows of kind 'item' (the final item of every touched key, null item when deleted)
    and kind 'refused' (update_id and reason).  Untouched keys are not returned.
    """
    ship_package(requests.sparkSession)
    req = requests.select(*KEY, F.col("update_id").cast("bigint"), "action", "attributes", "condition")
    touched = req.select(*KEY).distinct()
    seeds = snapshot.join(touched, KEY, "left_semi").select(
        *KEY, F.lit(None).cast("bigint").alias("update_id"), F.lit(SEED).alias("action"),
        F.col("item").alias("attributes"), F.lit(None).cast("string").alias("condition"))
    rows = seeds.unionByName(req)
    ordered = rows.repartition(*KEY).sortWithinPartitions(*KEY, F.col("update_id").asc_nulls_first())
    folded = ordered.withColumn("update_id", F.col("update_id").cast("string")).mapInPandas(_fold, FOLD_SCHEMA)
    return folded.withColumn("update_id", F.col("update_id").cast("bigint"))


def merge_folded(snapshot: DataFrame, folded: DataFrame) -> DataFrame:
    """The next snapshot: untouched items plus the surviving items of touched keys."""
    items = folded.where(F.col("kind") == "item")
    kept = snapshot.join(items.select(*KEY), KEY, "left_anti").select(*KEY, "item")
    return kept.unionByName(items.where(F.col("item").isNotNull()).select(*KEY, "item"))
