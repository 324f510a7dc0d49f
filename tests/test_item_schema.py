"""Typed items are read and exported again; the items are made up for the test."""

import base64
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from lakeworks.functions.item_schema import BINARY, DATETIME, FLOAT, TEXT, export_items, list_of, load_items, map_of, number, set_of
from lakeworks.plans import items as jobs

SCHEMA = {
    "n": number("bigint"), "price": number("decimal(12,2)"), "at": DATETIME, "raw": BINARY, "tags": set_of(TEXT),
    "deep": list_of(map_of(name=TEXT, runs=list_of(list_of(number("bigint"))), odd=map_of(f=FLOAT, when=DATETIME))),
}


def b64(text):
    return base64.b64encode(text.encode()).decode()


def meaning(value):
    """A tagged item with numbers, floats and datetimes by value and sets without order."""
    if isinstance(value, list):
        return [meaning(v) for v in value]
    if not isinstance(value, dict):
        return value
    out = {}
    for tag, v in value.items():
        if tag == "N" and isinstance(v, str):
            v = float(v)
        elif tag in ("B", "BS") and isinstance(v, (str, list)):
            known = []
            for text in [v] if isinstance(v, str) else v:
                data = base64.b64decode(text)
                known.append(repr(float(data[3:])) if data[:3] == b"FL:" else
                             str(dt.datetime.fromisoformat(data[3:].decode())) if data[:3] == b"DT:" else text)
            v = sorted(known)
        elif tag in ("SS", "NS") and isinstance(v, list):
            v = sorted(v)
        out[tag] = meaning(v)
    return out


def one(spark, item):
    row = load_items(spark.createDataFrame([("p", "s", json.dumps(item))], "pk string, sk string, item string"), SCHEMA)
    back = export_items(row, SCHEMA).first()
    assert (back.pk, back.sk) == ("p", "s") and meaning(json.loads(back.item)) == meaning(item)
    return row.first()


def test_nested_values_fill_their_columns_and_come_back(spark):
    item = {"PK": {"S": "p"}, "n": {"N": "5.0"}, "price": {"N": "1E2"}, "at": {"B": b64("DT:2026-03-01T10:00:00.5+05:30")},
            "raw": {"B": base64.b64encode(bytes(range(70))).decode()}, "tags": {"SS": ["é\"", "b", "a,"]},
            "deep": {"L": [{"M": {"name": {"S": "x\n\\"}, "runs": {"L": [{"L": [{"N": "2"}, {"N": "1"}]}, {"L": []}]}}},
                           {"M": {"odd": {"M": {"f": {"B": b64("FL:0.1")}, "when": {"B": b64("DT:2026-03-01T10:00:00Z")}}}}}, {"M": {}}]},
            "other": {"M": {"n": {"NULL": True}, "l": {"L": [{"BOOL": False}]}}}, 'odd "key"': {"S": ""}}
    row = one(spark, item)
    assert row.n == 5 and row.price == 100 and row.at.offset_minutes == 330 and bytes(row.raw) == bytes(range(70)) and row.tags == ["a,", "b", "é\""]
    first, second, third = row.deep
    assert first.name == "x\n\\" and first.runs == [[2, 1], []] and first.odd is None and second.odd.f == 0.1 and third.name is None
    assert set(json.loads(row.rest)) == {"PK", "other", 'odd "key"'}


@pytest.mark.parametrize("name,value", [
    ("n", {"N": "5.5"}), ("n", {"S": "5"}), ("n", {"N": "9223372036854775808"}), ("n", {"N": "1.00000000000000000000000001"}),
    ("price", {"N": "1.005"}), ("at", {"B": b64("FL:1.0")}), ("at", {"B": b64("DT:2026-03-01T10:00:00.1234567Z")}), ("at", {"B": b64("DT:2026-02-30T10:00:00Z")}),
    ("tags", {"NS": ["1"]}), ("deep", {"L": [{"S": "x"}]}), ("deep", {"L": [{"M": {"new": {"S": "x"}}}]}),
    ("deep", {"L": [{"M": {"runs": {"L": [{"L": [{"N": "1"}, {"N": "x"}]}]}}}]}), ("deep", {"L": [{"M": {"name": {"N": "1"}}}]}), ("n", {"NULL": True}),
])
def test_values_that_do_not_fit_stay_in_the_rest(spark, name, value):
    item = {name: value}
    row = load_items(spark.createDataFrame([("p", "s", json.dumps(item))], "pk string, sk string, item string"), SCHEMA)
    found = row.first()
    assert found[name] is None and json.loads(found.rest) == item
    assert json.loads(export_items(row, SCHEMA).first().item) == item


def test_whole_store_comes_back(spark, small_dir):
    last = {}
    for r in pq.read_table(os.path.join(small_dir, "store_items.parquet")).to_pylist():
        key = (r["pk"], r["sk"])
        last[key] = max(last.get(key, (r["exported_at"], "")), (r["exported_at"], r["item"]))
    rows = jobs.item_schema_load(spark, small_dir)
    back = {(r.pk, r.sk): json.loads(r.item) for r in export_items(rows, jobs.ITEM_SCHEMA).collect()}
    assert {k: meaning(v) for k, v in back.items()} == {k: meaning(json.loads(text)) for k, (_, text) in last.items()}
    filled = rows.selectExpr("count(version)", "count(created)", "count(samples)", "count(readings)", "count(meta)", "count(payload)").first()
    assert all(n > 0 for n in filled)
