"""Every library query runs over the small tables full of nulls, repeats and
repeated keys, and keeps the basic laws of its result."""

import os

import pytest

from hourglass import jobs

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
         and getattr(getattr(jobs, n), "__module__", "") == "hourglass.jobs"]


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_odd_tables(spark, name):
    df = getattr(jobs, name)(spark, ODD)
    assert df.count() >= 0


def test_laws_on_odd_tables(spark):
    raw = spark.read.parquet(f"{ODD}/gh_events.parquet")
    silver_rows = jobs.clean_events(spark, ODD).count()
    assert sum(r.total_events for r in jobs.events_per_day(spark, ODD).collect()) == silver_rows
    assert sum(r.total_events for r in jobs.events_by_visibility(spark, ODD).collect()) == silver_rows
    assert sum(r.rows for r in jobs.time_format_report(spark, ODD).collect()) == raw.count()
    assert jobs.quarantine_bad_events(spark, ODD).count() + jobs.drop_null_time(spark, ODD).count() == raw.count()
    ids = jobs.clean_events(spark, ODD).where("event_id IS NOT NULL").count()
    assert sum(r.total_events for r in jobs.events_per_actor_login(spark, ODD).collect()) == ids
