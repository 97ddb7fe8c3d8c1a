"""Table-scale entity operations: lookups, inserts with generated ids, upserts and validation."""

import datetime as dt

from pyspark.sql import functions as F

from socialake import schemas
from socialake.operators import entities as en
from socialake.operators import privacy as pv
from socialake.operators import validation as va

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _users(spark):
    # Made-up accounts for the test; the password values are placeholders, not real hashes.
    rows = [
        (1, "A", "One", "a@x.org", "pw1", T0, None),
        (2, None, "Two", "b@x.org", "pw2", T0, None),
        (3, "C", None, None, "pw3", T0, None),
        (4, "D", "Four", "not-an-email", None, T0, None),
    ]
    return spark.createDataFrame(rows, schemas.APP_USERS)


def test_lookup_users_hides_passwords_and_ignores_unknown_ids(spark):
    ids = spark.createDataFrame([(1,), (1,), (4,), (0,), (-5,)], "id bigint")
    got = en.lookup_users(_users(spark), ids)
    assert got.columns == ["id", "first_name", "last_name", "email"]
    assert sorted(r.id for r in got.collect()) == [1, 4]


def test_insert_users_rejects_and_numbers_after_the_largest_id(spark):
    existing = _users(spark)
    batch = spark.createDataFrame(
        [
            (10, "N", "New", "new@x.org", "p"),
            (11, "N", "Dup", "new@x.org", "p"),
            (12, "E", "Exists", "a@x.org", "p"),
            (13, "M", "Malformed", "bad@", "p"),
            (14, "P", "NoPassword", "np@x.org", None),
            (15, "Q", "Later", "later@x.org", "p"),
            (16, None, None, None, "p"),
        ],
        "source_id bigint, first_name string, last_name string, email string, password string",
    )
    accepted, rejected, table = en.insert_users(existing, batch)
    acc = sorted((r.source_id, r.id) for r in accepted.collect())
    assert [s for s, _ in acc] == [10, 15]
    assert len({i for _, i in acc}) == 2 and min(i for _, i in acc) > 4
    reasons = {r.source_id: r.reason for r in rejected.collect()}
    assert reasons == {11: "email_duplicate_in_batch", 12: "email_exists", 13: "email_malformed", 14: "password_missing", 16: "email_missing"}
    assert table.count() == 6


def test_assign_ids_are_consecutive_in_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("source_id"))
    got = en.assign_ids(df, "source_id", 1000).collect()
    pairs = sorted((r.source_id, r.id) for r in got)
    assert [i for _, i in pairs] == list(range(1001, 1501))


def test_groups_with_members_dedupes_and_keeps_empty_groups(spark):
    groups = spark.createDataFrame([(1, "g1", None, T0, T0), (2, "g2", "d", T0, T0)], schemas.USER_GROUPS)
    bridge = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (1, 99), (None, 1), (2, None)], schemas.GROUPS_USERS_USER)
    got = {r.id: [m.id for m in r.members] for r in en.groups_with_members(groups, bridge, _users(spark)).collect()}
    assert got == {1: [1, 2], 2: []}


def test_upserts_keep_last_write(spark):
    base = spark.createDataFrame(
        [("g", T0, "m1", "u", "old"), ("g", T0, "m1", "u", "old"), (None, T0, "m2", "u", "x")], schemas.GROUP_MESSAGES
    )
    batch = spark.createDataFrame([("g", T0, "m1", "u", "edited: old"), ("g", T0, "m3", "u", "new")], schemas.GROUP_MESSAGES)
    got = {(r.group_id, r.message_id): r.content for r in en.upsert_messages(base, batch).collect()}
    assert got == {("g", "m1"): "edited: old", ("g", "m3"): "new"}
    notes = spark.createDataFrame(
        [("u", T0, "n1", "c", "SENT", None), ("u", T0, "n1", "c", "SEEN", T0), ("u", T0, "n1", "c", "CLICKED", T0 + dt.timedelta(1))],
        schemas.USER_NOTIFICATIONS,
    )
    assert [r.state for r in en.upsert_notifications(notes).collect()] == ["CLICKED"]


def test_validation_lists_every_error(spark):
    got = {r.id: (r.is_valid, list(r.errors)) for r in va.validate_user_records(_users(spark)).collect()}
    assert got == {1: (True, []), 2: (True, []), 3: (False, ["email_missing"]), 4: (False, ["email_malformed", "password_missing"])}


def test_mask_and_erase(spark):
    users = spark.createDataFrame(
        [(1, "A", "B", " Mail@X.org ", "p", T0, None), (2, "C", "D", "mail@x.org", "p", T0, None), (100, "E", "F", None, "p", T0, None)],
        schemas.APP_USERS,
    )
    hashes = [r.email_hash for r in pv.mask_personal_data(users).orderBy("id").collect()]
    assert hashes[0] == hashes[1] and hashes[2] is None
    edges = spark.createDataFrame([(1, 100, "FRIEND", T0), (2, 1, "FRIEND", T0)], schemas.RELATIONSHIPS)
    kept = pv.erase_users({"app_users": users, "relationships": edges}, spark.createDataFrame([(100,)], "id bigint"))
    assert sorted(r.id for r in kept["app_users"].collect()) == [1, 2]
    assert [(r.from_user_id, r.to_user_id) for r in kept["relationships"].collect()] == [(2, 1)]
    again = pv.erase_users(kept, spark.createDataFrame([(100,)], "id bigint"))
    assert again["app_users"].count() == 2 and again["relationships"].count() == 1


def test_lookup_groups_strict_and_lenient(spark):
    groups = spark.createDataFrame([(1, "g1", None, T0, T0), (2, "g2", "d", T0, T0)], schemas.USER_GROUPS)
    bridge = spark.createDataFrame([(1, 1), (2, 2)], schemas.GROUPS_USERS_USER)
    ids = spark.createDataFrame([(2,), (9,)], "id bigint")
    try:
        en.lookup_groups(groups, bridge, _users(spark), ids)
        raise AssertionError("expected UnknownIds")
    except en.UnknownIds as err:
        assert "9" in str(err)
    got = en.lookup_groups(groups, bridge, _users(spark), ids, strict=False).collect()
    assert [(r.id, [m.id for m in r.members]) for r in got] == [(2, [2])]


def test_merge_daily_metrics_is_a_full_outer_join(spark):
    import datetime as dtm

    from socialake.operators import activity as act

    d = dtm.date(2024, 1, 1)
    sessions = spark.createDataFrame([("a", d, 2, dtm.timedelta(seconds=5))], "user_id string, date date, total_nbr_connexion int, total_spend_time interval day to second")
    messages = spark.createDataFrame([("a", d, 3), ("b", d, 1)], "user_id string, date date, total_message_send_this_day int")
    purchases = spark.createDataFrame([("c", d, 2.5)], "user_id string, date date, total_money_spend double")
    got = {r.user_id: (r.total_nbr_connexion, r.total_spend_time.total_seconds(), r.total_message_send_this_day, r.total_money_spend) for r in act.merge_daily_metrics(sessions, messages, purchases).collect()}
    assert got == {"a": (2, 5.0, 3, 0.0), "b": (0, 0.0, 1, 0.0), "c": (0, 0.0, 0, 2.5)}


def test_merged_accounts_hand_over_their_rows(spark, tmp_path):
    from socialake.functions.ids import entity_uuid
    from socialake.operators.privacy import ERASE_REFERENCES
    from socialake.plans.operations import merge_accounts
    from socialake.schemas import RAW_TABLES

    def table(name, rows):
        names = RAW_TABLES[name].fieldNames()
        return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], RAW_TABLES[name])

    uuid = {i: spark.range(1).select(entity_uuid("user", F.lit(i))).first()[0] for i in (1, 2, 3)}
    mails = {1: "a@x.org", 2: " A@x.org", 3: "a@X.org ", 4: "b@x.org", 5: None, 6: None, 7: " ", 8: ""}
    rows = {name: [] for name in ERASE_REFERENCES} | {
        "app_users": [{"id": i, "email": mail} for i, mail in mails.items()],
        "groups_users_user": [{"groups_id": 1, "users_id": u} for u in (1, 2, 2, 4, None)],
        "relationships": [{"from_user_id": a, "to_user_id": b, "relationship_type": "FRIEND"} for a, b in ((2, 2), (2, 3), (4, 3), (4, 1))],
        "group_messages": [{"message_id": m, "user_id": u} for m, u in (("m1", uuid[3]), ("m2", uuid[3].upper()), ("m3", None))],
    }
    counts = merge_accounts({name: table(name, found) for name, found in rows.items()}, str(tmp_path / "one"))
    assert {tuple(r) for r in counts.collect()} == {
        (2, 1, "app_users", 1), (3, 1, "app_users", 1), (2, 1, "groups_users_user", 2),
        (2, 1, "relationships", 2), (3, 1, "relationships", 2), (3, 1, "group_messages", 1),
    }
    merged = {name: spark.read.parquet(str(tmp_path / "one" / "merged" / name)) for name in ERASE_REFERENCES}
    assert sorted(r.id for r in merged["app_users"].collect()) == [1, 4, 5, 6, 7, 8]
    assert sorted((r.from_user_id, r.to_user_id) for r in merged["relationships"].collect()) == [(1, 1), (1, 1), (4, 1), (4, 1)]
    assert {(r.message_id, r.user_id) for r in merged["group_messages"].collect()} == {("m1", uuid[1]), ("m2", uuid[3].upper()), ("m3", None)}
    assert merged["app_users"].columns == RAW_TABLES["app_users"].fieldNames()
    assert merge_accounts(merged, str(tmp_path / "two")).count() == 0
