"""The stored history of items against a replay of all changes at once; the changes are made up for the test."""

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from lakeworks.plans import changes as jobs

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
EXPORT = pa.schema([("pk", pa.string()), ("sk", pa.string()), ("item", pa.string()), ("exported_at", pa.timestamp("us", tz="UTC"))])
FEED = pa.schema([("event_id", pa.string()), ("event_name", pa.string()), ("sequence_number", pa.string()),
                  ("approx_creation_time", pa.timestamp("us", tz="UTC")), ("keys", pa.string()), ("new_image", pa.string())])


def write(folder, name, rows, schema):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), f"{folder}/{name}")


def feed(rng, keys, size):
    rows = []
    for i in range(size):
        pk, kind = rng.choice(keys), rng.choice(["INSERT", "MODIFY", "MODIFY", "REMOVE"])
        image = json.dumps({"v": rng.randrange(3)}) if kind != "REMOVE" and rng.random() < 0.9 else None
        rows.append((f"e{i}", kind, str(10 ** rng.choice([3, 20]) + i), START + dt.timedelta(minutes=i), json.dumps({"SK": {"S": "s"}, "PK": {"S": pk}}), image))
    return rows


def expected(base, rows):
    out = []
    for pk in {json.loads(r[4])["PK"]["S"] for r in rows} | set(base):
        versions = [[base[pk], None, None]] if pk in base else []
        for _, kind, _, at, keys, image in sorted(set(rows), key=lambda r: int(r[2])):
            if json.loads(keys)["PK"]["S"] != pk or (kind != "REMOVE" and image is None):
                continue
            if versions and versions[-1][2] is None:
                versions[-1][2] = at
            if kind != "REMOVE":
                versions.append([image, at, None])
        out += [(pk, "s", n, *v) for n, v in enumerate(versions, 1)]
    return sorted(out, key=str)


def found(df):
    def utc(t):
        return t and t.astimezone(dt.timezone.utc)
    return sorted([(r.pk, r.sk, r.version, r.item, utc(r.valid_from), utc(r.valid_to)) for r in df.collect()], key=str)


def test_open_versions_are_the_replica(spark, small_dir):
    history = jobs.item_version_history(spark, small_dir).where("valid_to IS NULL").select("pk", "sk", "item")
    replica = jobs.change_feed_replica(spark, small_dir).select("pk", "sk", "item")
    assert history.exceptAll(replica).isEmpty() and replica.exceptAll(history).isEmpty()
