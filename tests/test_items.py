import base64
import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from lakeworks.operators import items, keyed

ITEMS = "pk string, sk string, item string"


def item(pk, sk, **attrs):
    return json.dumps({"PK": {"S": pk}, "SK": {"S": sk}, **attrs})


def b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


def test_latest_snapshot_keeps_latest_then_greatest_text(spark):
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    export = spark.createDataFrame(
        [("a", "1", "x", t0), ("a", "1", "y", t1), ("a", "1", "w", t1), ("b", "1", "z", t0)],
        "pk string, sk string, item string, exported_at timestamp")
    got = {(r.pk, r.sk): r.item for r in items.latest_snapshot(export).collect()}
    assert got == {("a", "1"): "y", ("b", "1"): "z"}


def test_key_type_audit_and_index(spark):
    rows = [
        ("ok", "1", item("ok", "1", GSI1PK={"S": "g"}, GSI1SK={"S": "h"})),
        ("n", "1", json.dumps({"PK": {"N": "123"}, "SK": {"S": "1"}, "GSI1PK": {"S": "g"}})),
        ("ok2", "1", item("ok2", "1", GSI1PK={"N": "123"})),
        ("nokeys", "1", item("nokeys", "1")),
    ]
    df = spark.createDataFrame(rows, ITEMS)
    audit = {r.pk: (r.accepted, r.reason) for r in items.key_type_audit(df, index_exists=True).collect()}
    assert audit == {"ok": (True, None), "n": (False, "base_key_type"), "ok2": (False, "index_key_type"), "nokeys": (True, None)}
    before = {r.pk: r.reason for r in items.key_type_audit(df, index_exists=False).collect()}
    assert before["ok2"] is None and before["n"] == "base_key_type"
    assert [(r.gsi1pk, r.pk) for r in items.index_entries(df).collect()] == [("g", "ok")]


def test_typed_binaries_round_trip(spark):
    created = "2023-05-05T10:10:10.123456+05:00"
    row = item("ok-1", "ITEM",
               created={"B": b64(b"DT:" + created.encode())},
               score={"B": b64(b"FL:3.14159265359")},
               raw={"B": b64(b"\x00\xffDT")},
               samples={"BS": [b64(b"FL:2.5"), b64(b"FL:-1.0"), b64(b"FL:10000000.0")]},
               GSI1PK={"N": "5"})
    bad = item("ok-2", "ITEM", created={"S": created}, score={"B": b64(b"XX:1.0")})
    df = spark.createDataFrame([("ok-1", "ITEM", row), ("ok-2", "ITEM", bad)], ITEMS)
    dec = {r.pk: r for r in items.decode_typed(df).collect()}
    r = dec["ok-1"]
    assert r.created == dt.datetime(2023, 5, 5, 5, 10, 10, 123456) and r.created_offset_minutes == 300
    assert r.score == 3.14159265359 and bytes(r.raw) == b"\x00\xffDT" and r.samples == [-1.0, 2.5, 1e7]
    assert r.gsi1pk is None
    assert dec["ok-2"].created is None and dec["ok-2"].score is None and dec["ok-2"].samples is None
    enc = {r.pk: r for r in items.encode_typed(items.decode_typed(df)).collect()}["ok-1"]
    assert enc.created_b == b64(b"DT:" + created.encode())
    assert base64.b64decode(enc.raw_b) == b"\x00\xffDT"
    assert float(base64.b64decode(enc.score_b)[3:]) == 3.14159265359
    assert sorted(float(base64.b64decode(s)[3:]) for s in enc.samples_b) == [-1.0, 2.5, 1e7]


def test_client_totals(spark):
    rows = [
        ("CLIENT#idle", "PROFILE", item("CLIENT#idle", "PROFILE")),
        ("CLIENT#busy", "PROFILE", item("CLIENT#busy", "PROFILE")),
        ("CLIENT#busy", "TX#first", item("CLIENT#busy", "TX#first", total={"N": "4.25"})),
        ("CLIENT#busy", "TX#refund", item("CLIENT#busy", "TX#refund", total={"N": "-0.5"})),
        ("CLIENT#busy", "TX#text", item("CLIENT#busy", "TX#text", total={"S": "11"})),
    ]
    got = {r.pk: (r.total_sum, r.tx_count, r.skipped_tx) for r in items.client_totals(spark.createDataFrame(rows, ITEMS)).collect()}
    assert got == {"CLIENT#busy": (Decimal("3.75"), 2, 1), "CLIENT#idle": (Decimal("0.00"), 0, 0)}


REQ = "update_id long, pk string, sk string, action string, attributes string, condition string"


def brute(snapshot, requests, actions):
    state = {(r[0], r[1]): json.loads(r[2]) for r in snapshot}
    for uid, pk, sk, action, attrs, cond in sorted(requests):
        if action not in actions:
            continue
        new, reason = keyed._apply_one(state.get((pk, sk)), pk, sk, action, json.loads(attrs) if attrs else {}, cond)
        if reason is None:
            if new is None:
                state.pop((pk, sk), None)
            else:
                state[(pk, sk)] = new
    return state


def normal(v):
    if isinstance(v, dict):
        if list(v) == ["N"]:
            return ("N", Decimal(v["N"]).normalize())
        return {k: normal(x) for k, x in v.items()}
    return v


def as_state(df):
    return {(r.pk, r.sk): normal(json.loads(r.item)) for r in df.collect()}


SNAP = [("a", "1", item("a", "1", n={"N": "1"}, GSI1PK={"S": "g"})), ("b", "1", item("b", "1", s={"S": "x"})),
        ("c", "1", item("c", "1", GSI1PK={"N": "7"}))]
REQUESTS = [
    (1, "a", "1", "ADD", '{"n": {"N": "2.5"}}', None),
    (2, "a", "1", "ADD", '{"n": {"S": "one"}}', None),               # refused: not a number
    (3, "b", "1", "ADD", '{"s": {"N": "1"}}', None),                 # refused: stored value is text
    (4, "a", "1", "SET", '{"GSI1PK": {"N": "9"}}', None),            # refused: index key mistyped
    (5, "new", "1", "SET", '{"v": {"S": "é "}}', "attribute_exists(PK)"),  # refused: absent
    (6, "new", "1", "SET", '{"v": {"S": "é "}}', None),              # creates the item
    (7, "c", "1", "SET", '{"x": {"S": "y"}}', None),                 # refused: old index key stays mistyped
    (8, "c", "1", "SET", '{"GSI1PK": {"S": "fixed"}}', None),        # repairs it
    (9, "b", "1", "REMOVE", '{"s": {"NULL": true}}', None),
    (10, "b", "1", "PUT", '{"p": {"S": "q"}}', "attribute_not_exists(PK)"),  # refused: exists
    (11, "z", "1", "PUT", '{"p": {"S": "q"}}', "attribute_exists(PK)"),      # refused: absent
    (12, "z", "1", "PUT", '{"p": {"S": "r"}}', None),
    (13, "z", "1", "PUT", '{"p": {"S": "s"}}', "attribute_exists(PK)"),
    (14, "a", "1", "DELETE", None, "attribute_not_exists(PK)"),      # never deletes
    (15, "b", "1", "DELETE", None, None),
    (16, "gone", "1", "DELETE", None, None),                          # missing key: no-op
    (17, "a", "1", "BOGUS", "{}", None),
]


def test_fold_matches_sequential_application(spark):
    snap = spark.createDataFrame(SNAP, ITEMS)
    req = spark.createDataFrame(REQUESTS, REQ)
    folded = keyed.fold_requests(snap, req)
    got = as_state(keyed.merge_folded(snap, folded))
    want = brute(SNAP, REQUESTS, {"PUT", "SET", "ADD", "REMOVE", "DELETE", "BOGUS"})
    assert got == {k: normal(v) for k, v in want.items()}
    assert got[("a", "1")]["n"] == ("N", Decimal("3.5"))
    refused = {r.update_id: r.reason for r in folded.where(F.col("kind") == "refused").collect()}
    assert refused == {2: "add_non_number", 3: "add_non_number", 4: "index_key_type", 5: "condition_failed",
                       7: "index_key_type", 10: "condition_failed", 11: "condition_failed", 14: "condition_failed",
                       17: "unknown_action"}


def test_puts_and_deletes_by_aggregation_match_sequential(spark):
    snap = spark.createDataFrame(SNAP, ITEMS)
    req = spark.createDataFrame(REQUESTS, REQ)
    assert as_state(keyed.apply_puts(snap, req)) == {k: normal(v) for k, v in brute(SNAP, REQUESTS, {"PUT"}).items()}
    assert as_state(keyed.apply_deletes(snap, req)) == {k: normal(v) for k, v in brute(SNAP, REQUESTS, {"DELETE"}).items()}


def test_entity_items_keys_split_back(spark):
    customer = spark.createDataFrame([(7, "Ann")], "c_custkey long, c_name string")
    orders = spark.createDataFrame([(70, 7, 12.345), (71, 8, 1.0), (72, None, 3.0)], "o_orderkey long, o_custkey long, o_totalprice double")
    out = items.entity_items(customer, orders).collect()
    assert {(r.pk, r.sk, r.type) for r in out} == {("CUSTOMER#7", "METADATA", "CUSTOMER"), ("CUSTOMER#7", "ORDER#70", "ORDER"),
                                                 ("CUSTOMER#8", "ORDER#71", "ORDER")}
    assert {r.order_total for r in out if r.type == "ORDER"} == {Decimal("12.35"), Decimal("1.00")}
    assert all(r.pk.split("#", 1)[0] == "CUSTOMER" for r in out)


def test_large_request_ids_are_kept(spark):
    large = 9007199254740993
    snap = spark.createDataFrame([("a", "x", '{"PK": {"S": "a"}}')], "pk string, sk string, item string")
    req = spark.createDataFrame([(large, "a", "x", "PUT", "{}", "attribute_not_exists(PK)"), (large + 2, "b", "x", "SET", "[]", None)],
                                "update_id long, pk string, sk string, action string, attributes string, condition string")
    refused = keyed.fold_requests(snap, req).where("kind = 'refused'").collect()
    assert {(r.update_id, r.reason) for r in refused} == {(large, "condition_failed"), (large + 2, "bad_attributes")}
