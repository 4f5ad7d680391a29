"""Hand-written raw events covering the cleaning rules' corner cases.

The rows are made up for the test: a damaged copy (no time) of an event whose
good copy sits in a later archive, an exact copy in another archive, renamed
accounts and repositories, empty and missing commit lists, a malformed time
and two events without an id.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.functions.times import parse_event_time
from hourglass.operators import activity, gold, quality, silver
from hourglass.schemas import LANDED_EVENT

A = "2024-03-01-0.json"
B = "2024-03-02-0.json"


def commits(n):
    return [(f"sha-{i}", ("Ana", "ana@example.test"), f"commit {i}", True) for i in range(1, n + 1)] if n is not None else None


def event(i, typ, actor, repo, public, created, push_id=None, n_commits=None, src=A):
    payload = (push_id, n_commits, n_commits, None, None, None, None, None, commits(n_commits))
    return (i, typ, (*actor, None), (*repo, None), payload, public, created, None, src)


ROWS = [
    event("1", "PushEvent", (10, "Ana", "Ana"), (100, "Org/Alpha"), True, "2024-03-01T00:10:00Z", 501, 2),
    event("2", "PushEvent", (10, "ana", "ana"), (100, "org/alpha"), True, "2024-03-01T00:20:00Z", 502, 0),
    event("3", "PushEvent", (11, "Bot[bot]", "Bot"), (101, "Org/Beta"), False, "2024-03-01T00:30:00Z", 503, None),
    event("4", "WatchEvent", (12, "Cy", "Cy"), (101, "Org/Beta"), True, "2024-03-01T00:40:00Z"),
    event("5", "WatchEvent", (12, "Cy", "Cy"), (101, "Org/Beta"), True, None),
    event("6", "IssuesEvent", (12, "Cy", "Cy"), (100, "Org/Alpha"), None, None),
    event("1", "PushEvent", (10, "Ana", "Ana"), (100, "Org/Alpha"), True, "2024-03-01T00:10:00Z", 501, 2, src=B),
    event("6", "IssuesEvent", (12, "Cy", "Cy"), (100, "Org/Alpha"), None, "2024-03-02T00:05:00Z", src=B),
    event("7", "PushEvent", (10, "Ana-New", "Ana-New"), (100, "Org/Alpha2"), True, "2024-03-02T00:15:00Z", 504, 4, src=B),
    event("8", "WatchEvent", (12, "Cy", "Cy"), (101, "Org/Beta"), True, "junk", src=B),
    event(None, "WatchEvent", (12, "Cy", "Cy"), (101, "Org/Beta"), True, "2024-03-02T00:25:00Z", src=B),
    event(None, "WatchEvent", (12, "Cy", "Cy"), (101, "Org/Beta"), True, "2024-03-02T00:35:00Z", src=B),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, LANDED_EVENT)


@pytest.fixture()
def clean(raw):
    return silver.clean_events(raw)


def test_silver_rows(clean):
    assert sorted((r.event_id or "") for r in clean.collect()) == ["", "1", "2", "3", "4", "6", "7"]
    six = clean.where("event_id = '6'").first()
    assert six.event_time is not None and six.is_public is None


def test_daily_and_type_counts(clean):
    assert [(str(r.event_date), r.total_events) for r in gold.events_per_day(clean).collect()] == [
        ("2024-03-01", 4), ("2024-03-02", 3)]
    assert {r.event_type: r.total_events for r in gold.events_per_type(clean).collect()} == {
        "PushEvent": 4, "IssuesEvent": 1, "WatchEvent": 1}


def test_rankings(clean):
    assert [(r.actor_login, r.total_events, r.rank) for r in gold.top_actors(clean).collect()] == [
        ("ana", 2, 1), ("cy", 2, 2), ("ana-new", 1, 3), ("bot[bot]", 1, 4)]
    assert [(r.repo_name, r.total_events) for r in gold.top_repos(clean).collect()] == [
        ("org/alpha", 3), ("org/beta", 2), ("org/alpha2", 1)]


def test_commits_mean_ignores_missing_lists(clean, spark):
    assert gold.avg_commits_per_push(clean).first().avg_commits == 2.0
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert gold.avg_commits_per_push(clean).first().avg_commits == 2.0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_visibility_and_dimensions(clean):
    assert {r.is_public: r.total_events for r in gold.events_by_visibility(clean).collect()} == {
        True: 5, False: 1, None: 1}
    assert sorted(tuple(r) for r in gold.dim_actor(clean).collect()) == [
        (10, "ana-new", "Ana-New"), (11, "bot[bot]", "Bot"), (12, "cy", "Cy")]
    assert sorted(tuple(r) for r in gold.dim_repo(clean).collect()) == [(100, "org/alpha2"), (101, "org/beta")]


def test_cleaning_is_idempotent_and_order_free(raw, clean, spark):
    again = silver.clean_events(clean.select(
        F.col("event_id").alias("id"), F.col("event_type").alias("type"),
        F.struct(F.col("actor_id").alias("id"), F.col("actor_login").alias("login"),
                 F.col("actor_display_login").alias("display_login")).alias("actor"),
        F.struct(F.col("repo_id").alias("id"), F.col("repo_name").alias("name")).alias("repo"),
        F.struct(F.col("push_id").alias("push_id"), F.col("commits").alias("commits")).alias("payload"),
        F.col("is_public").alias("public"),
        F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("created_at"),
        F.lit("x").alias("source_file")))
    assert again.exceptAll(clean).isEmpty() and clean.exceptAll(again).isEmpty()
    shuffled = silver.clean_events(raw.repartition(5).orderBy(F.rand(3)))
    assert shuffled.exceptAll(clean).isEmpty() and clean.exceptAll(shuffled).isEmpty()


def test_time_rule(spark):
    texts = ["2025-02-03T10:00:00Z", "2025-02-03T10:00:00.5Z", "2025-02-03T10:00:00.123456Z",
             "2025-02-03T10:00:00+01:00", "2025-02-03T10:00:00-02:30", " 2025-02-03T10:00:00Z",
             "2025-02-03 10:00:00", "2025-02-03T10:00:00", "2025-02-30T10:00:00Z", "2025-02-03T10:00:00.1234567Z",
             "", "junk", None, "1970-01-01T00:00:00Z", "2025-02-03T24:00:00Z", "2025-02-03T10:00:60Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t")).alias("ts")).collect()]
    utc = dt.timezone.utc
    want = [dt.datetime(2025, 2, 3, 10, tzinfo=utc), dt.datetime(2025, 2, 3, 10, 0, 0, 500000, tzinfo=utc),
            dt.datetime(2025, 2, 3, 10, 0, 0, 123456, tzinfo=utc), dt.datetime(2025, 2, 3, 9, tzinfo=utc),
            dt.datetime(2025, 2, 3, 12, 30, tzinfo=utc), None, None, None, None, None, None, None, None,
            dt.datetime(1970, 1, 1, tzinfo=utc), None, None]
    as_utc = [None if g is None else g.replace(tzinfo=utc) for g in got]
    assert as_utc == want


def test_results_do_not_depend_on_session_zone_or_ansi(raw, spark):
    base = sorted(tuple(r) for r in gold.events_per_day(silver.clean_events(raw)).collect())
    hours = sorted(tuple(r) for r in activity.weekday_hour_profile(silver.clean_events(raw)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert sorted(tuple(r) for r in gold.events_per_day(silver.clean_events(raw)).collect()) == base
        assert sorted(tuple(r) for r in activity.weekday_hour_profile(silver.clean_events(raw)).collect()) == hours
        assert quality.time_format_report(raw).count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.ansi.enabled")
