import datetime as dt
import difflib
import random

from lakeworks.operators import inventory

CHANGES = ("event_id string, event_name string, shard_id string, sequence_number string, approx_creation_time timestamp, "
           "keys string, new_image string, old_image string, size_bytes long, stream_view_type string")


def change(eid, name, seq, pk, image=None):
    keys = '{"SK": {"S": "item"}, "PK": {"S": "%s"}}' % pk
    return (eid, name, "shard-1", seq, dt.datetime(2022, 5, 27, 13, 35, 57), keys, image, None, 10, "NEW_IMAGE")


OBJECTS = "bucket string, key string, size long"


def test_prefix_listing_and_classes(spark):
    objs = spark.createDataFrame([
        ("s", "content/", 0), ("s", "content/a.md", 5), ("s", "content/img/x.JPG", 7), ("s", "content/img/", 0),
        ("s", "content//odd.txt", 1), ("s", "other/b.md", 2), ("t", "content/c.md", 3)], OBJECTS)
    got = {(r.child, r.is_folder, r.size) for r in inventory.prefix_listing(objs, "s", "content/").collect()}
    assert got == {("content/a.md", False, 5), ("content/img/", True, None), ("content//", True, None)}
    cls = {r.key: (r.name, r.file_class, r.previewable) for r in inventory.classify(objs).collect()}
    assert cls["content/img/x.JPG"] == ("x.JPG", "generic", False)
    assert cls["content/img/"] == ("", "folder", False)
    assert cls["content//odd.txt"] == ("odd.txt", "text", True)


def test_folder_sizes_brute_force(spark):
    keys = [("s", "a/b/c.txt", 5), ("s", "a/b/", 0), ("s", "a//d", 2), ("s", "top", 1), ("t", "x/y", 4)]
    got = {(r.bucket, r.folder): (r.objects, r.bytes) for r in inventory.folder_sizes(spark.createDataFrame(keys, OBJECTS)).collect()}
    want = {}
    for b, k, size in keys:
        folders = [""] + [k[: i + 1] for i, ch in enumerate(k) if ch == "/"]
        for f in folders:
            n, s = want.get((b, f), (0, 0))
            want[(b, f)] = (n + 1, s + size) if k != f else (n, s)
    assert got == want


def names_frame(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_fuzzy_match_agrees_with_difflib(spark):
    names = ["Calber (Elbogal)", "Loren (Huselen)", "Nigal (Qurisren)", "Vael (Nesenqu)"]
    probes = [("p1", "Calbr", "Calber, Elbogal"), ("p2", "Zzzz", "Qurisren, Nigal"), ("p3", "Zzzz", None), ("p4", "LOREN", "x")]
    df = spark.createDataFrame(probes, "pop_id string, pin_name string, pin_description string")
    got = {r.pop_id: (r.area_name, r.matched_on) for r in inventory.fuzzy_match(df, names_frame(spark, names), "pin_name", "pin_description").collect()}
    for pop, name, desc in probes:
        m = difflib.get_close_matches(name, names, n=1, cutoff=0.4)
        on = "name"
        if not m and desc is not None:
            m, on = difflib.get_close_matches(desc, names, n=1, cutoff=0.3), "description"
        assert got[pop] == ((m[0], on) if m else (None, None))


def test_fuzzy_match_compares_all_blocks_of_names(spark, monkeypatch):
    names = [f"area {i:03d}" for i in range(60)] + ["area 007", None]
    probes = spark.createDataFrame([("p1", "area 017", None), ("p2", "aera 42", None), ("p3", None, "area 059")],
                                   "pop_id string, pin_name string, pin_description string")

    def matches(candidates):
        found = inventory.fuzzy_match(probes, names_frame(spark, candidates), "pin_name", "pin_description")
        return {r.pop_id: (r.area_name, r.matched_on) for r in found.collect()}

    whole = matches(names)
    assert whole["p1"] == ("area 017", "name") and whole["p3"] == ("area 059", "description")
    assert whole["p2"][0] == difflib.get_close_matches("aera 42", names[:60], n=1, cutoff=0.4)[0]
    monkeypatch.setattr(inventory, "NAMES_PER_BLOCK", 7)
    monkeypatch.setattr(inventory, "BROADCAST_BLOCKS", 2)
    assert matches(names) == whole
    assert matches([]) == {"p1": (None, None), "p2": (None, None), "p3": (None, None)}


def test_letter_counts_rule_names_out_without_changing_the_match(spark):
    rng = random.Random(6)
    names = sorted({"".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(1, 12))) for _ in range(250)})
    probes = [name[:4] + rng.choice("xyab") + name[5:] for name in names[:40]] + ["", "zzz", "a" * 30]
    texts = spark.createDataFrame([(p, "name") for p in sorted(set(probes))], "probe string, field string")
    found = inventory.name_scores(texts, names_frame(spark, names), {"name": 0.4}).collect()
    for r in found:
        score, name = max((difflib.SequenceMatcher(None, name, r.probe, autojunk=False).ratio(), name) for name in names)
        assert (r.area_name, r.score) == ((name, score) if score >= 0.4 else (None, None))
    assert len(found) == len(set(probes)) and sum(r.compared for r in found) < 0.2 * len(found) * len(names)
