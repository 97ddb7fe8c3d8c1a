"""Cache replay and the file store against plain-Python replays."""

import datetime as dt
import random

from socialake.operators import blobs as bl
from socialake.operators import kv
from socialake import schemas

T0 = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def test_kv_state_matches_replay(spark):
    rng = random.Random(5)
    ops = []
    for seq in range(1, 400):
        ts = T0 + dt.timedelta(minutes=rng.randint(0, 600))
        op = rng.choice(["set", "set", "delete"])
        ttl = rng.choice([None, 0, -1, 30, 600, 7200]) if op == "set" else None
        ops.append((seq, ts, op, rng.choice(["k1", "k2", "k3", "trending:global", "K1"]), f"v{seq}" if op == "set" else None, ttl))
    as_of = T0 + dt.timedelta(minutes=400)
    got = {r.key: (r.value, r.set_at, r.expires_at) for r in kv.kv_state(spark.createDataFrame(ops, schemas.CACHE_OPS), as_of).collect()}
    state = {}
    for seq, ts, op, key, value, ttl in sorted(ops, key=lambda o: (o[1], o[0])):
        if ts > as_of or (op == "set" and ttl is not None and ttl < 0):
            continue
        state[key] = None if op == "delete" else (value, ts, ts + dt.timedelta(seconds=ttl) if ttl and ttl > 0 else None)
    want = {k: v for k, v in state.items() if v is not None and (v[2] is None or v[2] > as_of)}
    norm = {k: (v, s.replace(tzinfo=dt.timezone.utc), e.replace(tzinfo=dt.timezone.utc) if e else None) for k, (v, s, e) in got.items()}
    assert norm == want


def test_blobs_latest_upload_wins(spark):
    rows = [
        ("a/x (1).bin", b"old", T0),
        ("a/x (1).bin", b"new", T0 + dt.timedelta(hours=1)),
        ("b.txt", b"", T0),
        ("c.txt", None, T0),
        ("d.txt", b"\x00\x01", T0),
        ("d.txt", b"\x00\x02", T0),
    ]
    store = bl.ingest_blobs(spark.createDataFrame(rows, schemas.FILE_UPLOADS))
    got = {r.name: (bytes(r.content), r.size) for r in store.collect()}
    assert got == {"a/x (1).bin": (b"new", 3), "b.txt": (b"", 0), "d.txt": (b"\x00\x02", 2)}
    names = spark.createDataFrame([("a/x (1).bin",), ("c.txt",), ("missing/none.bin",)], "name string")
    assert [r.name for r in bl.get_blobs(store, names).collect()] == ["a/x (1).bin"]


def test_cache_entries_answer_every_requested_key(spark, monkeypatch):
    ops = [(1, T0, "set", "a", "1", None), (2, T0, "set", "b", "2", 60), (3, T0, "set", "c", "3", None), (4, T0, "delete", "c", None, None), (5, T0, "set", "A", "5", None)]
    log = spark.createDataFrame(ops, schemas.CACHE_OPS)
    keys = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("never",), (None,)], "key string")
    for sent in (500_000, 2):  # keys sent to every task, or compared after the replay
        monkeypatch.setattr(kv, "SENT_KEYS", sent)
        got = kv.cache_entries(log, keys, T0 + dt.timedelta(hours=1)).collect()
        assert sorted(map(tuple, got)) == [("a", "1"), ("b", None), ("c", None), ("never", None)]


# Made-up object names with everything that a path could trip over.
NAMES = ["a/b c.txt", "A/B C.TXT", "../up", ".hidden", "_private", "", "x" * 700, "né/日本 (1)+%2F~20*.png", "/lead/", "a//b", "é", "f", "/f"]


def test_real_files_keep_their_names_and_bytes(spark, tmp_path):
    first = spark.createDataFrame([(name, bytearray(f"1{name}".encode())) for name in NAMES] + [("gone", None)], "name string, content binary")
    second = spark.createDataFrame([(NAMES[0], bytearray(b"")), ("new", bytearray(b"\x00\xff"))], "name string, content binary")
    store = str(tmp_path / "store")
    for delivery, files in ((1, first), (2, second)):
        folder = f"file://{tmp_path}/files-{delivery}"
        assert bl.write_files(files, folder) == (len(NAMES) if delivery == 1 else 2)
        for _ in range(2):  # ingesting a folder again changes nothing
            bl.ingest_folder(spark, folder, store, delivery)
    got = {r.name: (bytes(r.content), r.size, r.delivery) for r in bl.stored_files(spark, store).collect()}
    want = {name: (f"1{name}".encode(), len(f"1{name}".encode()), 1) for name in NAMES} | {NAMES[0]: (b"", 0, 2), "new": (b"\x00\xff", 2, 2)}
    assert got == want
