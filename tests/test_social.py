"""Feeds, message search and word index on small made-up rows."""

import random
from datetime import datetime, timedelta, timezone

from socialake.operators import graph
from socialake.operators.feeds import feed_entries, feed_rows, user_feeds
from socialake.operators.search import search_index, write_word_index
from socialake.schemas import RAW_TABLES

NOON = datetime(2024, 4, 1, 12, tzinfo=timezone.utc)


def uuids(spark, prefix, ids):
    from socialake.functions.ids import entity_uuid

    return {r.id: r.u for r in spark.createDataFrame([(i,) for i in ids], "id long").select("id", entity_uuid(prefix, "id").alias("u")).collect()}


def test_feeds_match_brute_force_past_blocked_people(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_ROWS", 3)
    rng = random.Random(4)
    users, groups = uuids(spark, "user", range(12)), uuids(spark, "group", range(4))
    # Person 0 writes most messages and is blocked by some, so that their feeds must look deeper.
    sent = [(groups[rng.randrange(4)], NOON + timedelta(minutes=rng.randrange(60)), f"m{i:03}", users[rng.choice([0, 0, 0, rng.randrange(12)])], "hello") for i in range(200)]
    bridge = sorted({(rng.randrange(4), rng.randrange(12)) for _ in range(40)})
    blocks = [(1, 0), (0, 2), (3, 0), (3, 5), (4, 4)]
    got = user_feeds(
        spark.createDataFrame([*bridge, bridge[0], (None, 1)], RAW_TABLES["groups_users_user"]),
        spark.createDataFrame([*sent, sent[0]], RAW_TABLES["group_messages"]),
        spark.createDataFrame([(a, b, "BLOCKED", None) for a, b in blocks] + [(6, 0, "FRIEND", None)], RAW_TABLES["relationships"]),
        k=5,
    )
    expected = set()
    for user in users:
        hidden = {users[b] for a, b in blocks if a == user != b} | {users[a] for a, b in blocks if b == user != a}
        own = {groups[g] for g, u in bridge if u == user}
        seen = sorted((m for m in sent if m[0] in own and m[3] not in hidden), key=lambda m: (-m[1].timestamp(), m[2]))
        expected |= {(user, rank, m[2], m[0]) for rank, m in enumerate(seen[:5], 1)}
    rows = got.collect()
    assert {(r.user_id, r.rank, r.message_id, r.group_id) for r in rows} == expected and len(rows) == len(expected)
    entries = feed_entries(got)
    assert {r.key for r in entries.collect()} == {f"feed:{user}:page1" for user, *_ in expected}
    assert sorted(feed_rows(entries).collect()) == sorted(rows)


def test_search_finds_whole_words_only(spark, tmp_path):
    # The first cafe has its accent as a mark of its own, so its code points differ.
    texts = ["Meet at the PARK", "parking in the park, park!", "parks", "Cafe\u0301 park", "café", None, "", "-- !"]
    rows = [("g", NOON + timedelta(hours=i) if i else None, f"m{i}", "u", text) for i, text in enumerate(texts)]
    path = str(tmp_path / "index")
    write_word_index(spark.createDataFrame([*rows, rows[0]], RAW_TABLES["group_messages"]), path)
    found = search_index(spark, path, ["Park", "the park", "café", "none", "?!", "the park"], k=2)
    assert sorted((r.search, r.rank, r.message_id, r.matches) for r in found.collect()) == [
        ("Park", 1, "m3", 3), ("Park", 2, "m1", 3), ("café", 1, "m4", 1), ("the park", 1, "m1", 2), ("the park", 2, "m0", 2),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and "In(word" in plan.replace("IN", "In") or "EqualTo(word" in plan
