"""Jobs without reference SQL, checked against straightforward Python over the same tables."""

import datetime as dt
import difflib
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lakeworks.operators.keyed import _apply_one
from lakeworks.plans import documents, events, inventory, items


@pytest.fixture(scope="module")
def table(small_dir):
    def read(name):
        return pq.read_table(os.path.join(small_dir, f"{name}.parquet")).to_pylist()
    return read


def canon(v):
    if isinstance(v, dict):
        if list(v) == ["N"]:
            return ("N", Decimal(v["N"]).normalize())
        return {k: canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [canon(x) for x in v]
    return v


def state_of(df):
    return {(r.pk, r.sk): canon(json.loads(r.item)) for r in df.collect()}


@pytest.fixture(scope="module")
def s0(table):
    best = {}
    for r in table("store_items"):
        k = (r["pk"], r["sk"])
        if k not in best or (r["exported_at"], r["item"]) > (best[k]["exported_at"], best[k]["item"]):
            best[k] = r
    return {k: json.loads(v["item"]) for k, v in best.items()}


def replay_requests(s0, requests, actions):
    state = dict(s0)
    for r in sorted(requests, key=lambda r: r["update_id"]):
        if r["action"] not in actions:
            continue
        attrs = json.loads(r["attributes"]) if r["attributes"] else {}
        new, reason = _apply_one(state.get((r["pk"], r["sk"])), r["pk"], r["sk"], r["action"], attrs, r["condition"])
        if reason is None:
            if new is None:
                state.pop((r["pk"], r["sk"]), None)
            else:
                state[(r["pk"], r["sk"])] = new
    return {k: canon(v) for k, v in state.items()}


@pytest.mark.parametrize("job,actions", [
    (items.keyed_upsert, {"PUT"}), (items.keyed_update, {"SET", "ADD", "REMOVE"}),
    (items.keyed_delete, {"DELETE"}), (items.item_store_apply, {"PUT", "SET", "ADD", "REMOVE", "DELETE", "OTHER"}),
])
def test_request_jobs_match_sequential_replay(spark, small_dir, table, s0, job, actions):
    assert state_of(job(spark, small_dir)) == replay_requests(s0, table("item_updates"), actions)


def test_unique_clients_within_bounds(spark, small_dir, table):
    exact = {}
    for r in table("view_events"):
        if r["url"] is not None:
            exact.setdefault(r["url"], set())
            if r["client_id"] is not None:
                exact[r["url"]].add(r["client_id"])
    got = {r.url: r.unique_clients for r in events.view_uniques_approx(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for url, clients in exact.items():
        n = len(clients)
        assert got[url] == n if n < 100 else abs(got[url] - n) <= 0.05 * n


def test_region_match_agrees_with_difflib(spark, small_dir, table):
    regions = [r for r in table("geo_areas") if r["type"] == "Region"]
    names = [r["name"] for r in regions]
    code = {r["name"]: r["code"] for r in regions}
    want = {}
    for loc in table("edge_locations"):
        if not any(t["id"] and t["id"].endswith("#regional-edge-caches") for t in (loc["tags"] or [])):
            continue
        m, on = difflib.get_close_matches(loc["pin_name"], names, n=1, cutoff=0.4), "name"
        if not m and loc["pin_description"] is not None:
            m, on = difflib.get_close_matches(loc["pin_description"], names, n=1, cutoff=0.3), "description"
        want[loc["pop_id"]] = (m[0], code[m[0]], on) if m else (None, None, None)
    got = {r.pop_id: (r.area_name, r.area_code, r.matched_on) for r in inventory.region_fuzzy_match(spark, small_dir).collect()}
    assert got == want


def normalise(path):
    out = []
    for seg in path.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if not out:
                return None
            out.pop()
        else:
            out.append(seg)
    return "/".join(out)


def test_document_jobs(spark, small_dir, table):
    docs = {f["path"]: f["content"].replace("\r\n", "\n").replace("\r", "\n") for f in table("markdown_files")
            if f["path"].lower().endswith(".md")}
    inventory_keys = {r["key"] for r in table("bucket_objects") if r["bucket"] == "site-content"}
    pattern = re.compile(r"!\[(.*)\]\((.*)\)")
    links = [(p, i, m.group(0), m.group(1) or None, m.group(2)) for p, t in docs.items() for i, m in enumerate(pattern.finditer(t))]
    assert sorted(tuple(r) for r in documents.image_links(spark, small_dir).collect()) == sorted(links)
    resolved = []
    for p, i, full, alt, link in links:
        q = link[1:] if link.startswith("/") else link
        folder = p.rsplit("/", 1)[0] if "/" in p else ""
        for cand in (q, folder + "/" + q, "static/" + q):
            n = normalise(cand)
            if n is not None and n in inventory_keys:
                resolved.append((p, i, link, n))
                break
    assert sorted(tuple(r) for r in documents.asset_path_resolve(spark, small_dir).collect()) == sorted(resolved)
    ledger = table("link_ledger")
    rewritten = []
    for p, t in docs.items():
        ready = [r for r in ledger if r["article_path"] == p and r["status"] == "READY_TO_UPDATE" and r["new_link_md"] is not None]
        ready.sort(key=lambda r: (t.find(r["original_link_md"]) if t.find(r["original_link_md"]) >= 0 else 1 << 40, r["rel_img_path"]))
        for r in ready:
            t = t.replace(r["original_link_md"], r["new_link_md"])
        rewritten.append((p, t, len(ready)))
    assert sorted(tuple(r) for r in documents.alt_text_apply(spark, small_dir).collect()) == sorted(rewritten)
