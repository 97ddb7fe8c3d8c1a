"""Scalar functions: entity UUIDs, UTC dates, text checks and exact rounding."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from socialake.functions import (
    entity_uuid,
    exact_round_ratio,
    has_visible_text,
    is_uuid,
    is_well_formed_email,
    normalize_email,
    utc_date,
    utc_hour,
    week_start,
)

NS = uuid.UUID("f47ac10b-58cc-4372-a567-0e02b2c3d479")


def test_entity_uuid_matches_python(spark):
    ids = [0, 1, 2, 7, 42, 123456789012, -5, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r.u for r in df.select(entity_uuid("user", "id").alias("u")).collect()]
    want = [None if i is None else str(uuid.uuid5(NS, f"user-{i}")) for i in ids]
    assert got == want
    assert want[1] == "694afcf2-355a-5eae-beb2-c246e4bf5d91"
    note = spark.createDataFrame([(1,)], "n bigint").select(entity_uuid("notification", "n")).first()[0]
    assert note == "5b536595-183b-515a-b08d-6431055573e2"


def test_is_uuid(spark):
    cases = [("694afcf2-355a-5eae-beb2-c246e4bf5d91", True), ("694AFCF2-355A-5EAE-BEB2-C246E4BF5D91", True),
             ("694afcf2355a5eaebeb2c246e4bf5d91", False), ("694afcf2-355a-5eae-beb2-c246e4bf5d9", False),
             (" 694afcf2-355a-5eae-beb2-c246e4bf5d91", False), ("", False), (None, False)]
    df = spark.createDataFrame(cases, "v string, want boolean")
    assert all(r.got == r.want for r in df.select(is_uuid("v").alias("got"), "want").collect())


def test_visible_text_uses_unicode_white_space(spark):
    cases = [(" ", False), ("\t\n\r", False), (" 　", False), ("   ", False), ("\x1c\x1f", False),
             ("", False), (" a ", True), ("​", True), ("🙂", True)]
    df = spark.createDataFrame(cases, "v string, want boolean")
    assert [(r.v, r.got) for r in df.select("v", has_visible_text("v").alias("got")).collect()] == [(c, w) for c, w in cases]


def test_email_rules(spark):
    cases = [("a@b.co", True), ("first.last@mail.example.org", True), ("a@b", False), ("@b.co", False), ("a@@b.co", False),
             ("a b@c.de", False), ("a@b..co", False), ("a@.b.co", False), ("a@b.co.", False), ("ü@bü.de", True)]
    df = spark.createDataFrame(cases, "v string, want boolean")
    assert [(r.v, r.got) for r in df.select("v", is_well_formed_email("v").alias("got")).collect()] == cases
    norm = spark.createDataFrame([("  A.B@X.Org　",)], "v string").select(normalize_email("v")).first()[0]
    assert norm == "a.b@x.org"


def test_exact_round_ratio_rounds_halves_away_from_zero(spark):
    cases = [(1005, 1000, 1.01), (-1005, 1000, -1.01), (1, 3, 0.33), (2, 3, 0.67), (5, 1000, 0.01), (-5, 1000, -0.01),
             (4, 1000, 0.0), (0, 7, 0.0), (123456789, 60000000, 2.06)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n bigint, d bigint")
    got = [r.r for r in df.select(exact_round_ratio("n", "d").alias("r")).collect()]
    assert got == [w for _, _, w in cases]


def test_utc_date_and_hour_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(ts,)], "t timestamp").select(utc_date("t").alias("d"), utc_hour("t").alias("h")).first()
        assert row.d == dt.date(2024, 3, 1) and row.h == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_start_is_monday(spark):
    days = [dt.date(2024, 3, 3), dt.date(2024, 3, 4), dt.date(2024, 3, 10)]
    got = [r.w for r in spark.createDataFrame([(d,) for d in days], "d date").select(week_start(F.col("d")).alias("w")).collect()]
    assert got == [dt.date(2024, 2, 26), dt.date(2024, 3, 4), dt.date(2024, 3, 4)]


def test_parse_timestamp_requires_a_leading_date(spark):
    from socialake.functions import parse_timestamp

    df = spark.createDataFrame([("2024-01-15 08:00:00",), ("12:30:00",), ("not-a-date",), (None,)], "v string")
    got = [r.t for r in df.select(parse_timestamp("v").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 15, 8, 0) and got[1:] == [None, None, None]


def test_percent_and_minutes(spark):
    from socialake.functions import duration_minutes, percent

    row = spark.createDataFrame([(1, 3, dt.timedelta(seconds=90))], "p bigint, t bigint, d interval day to second").select(
        percent("p", "t").alias("pct"), duration_minutes("d").alias("m")
    ).first()
    assert row.pct == 33.33 and float(row.m) == 1.5
