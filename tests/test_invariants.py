"""Invariants: dimension keys, and results independent of session settings."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass import jobs
from tests.conftest import data_dir

SETTING_FREE = ["clean_events", "events_per_day", "events_per_hour", "weekday_hour_profile", "top_actors",
                "late_arrival_report", "time_format_report", "actor_sessions", "bot_activity_share",
                "approx_commits_quantiles", "archive_coverage", "resume_fetch_plan", "parse_raw_lines",
                "silver_build_from_lines", "new_repos_per_day"]


def comparable(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DateType)
            else F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.StructType))
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_dimension_keys_are_unique_and_cover_facts(spark):
    folder = data_dir()
    facts = jobs.fact_events(spark, folder)
    for dim, key in ((jobs.dim_actor(spark, folder), "actor_id"), (jobs.dim_repo(spark, folder), "repo_id")):
        assert dim.count() == dim.select(key).distinct().count()
        assert facts.select(key).distinct().join(dim, facts[key].eqNullSafe(dim[key]), "left_anti").count() == 0


@pytest.mark.parametrize("name", SETTING_FREE)
def test_same_result_in_other_zone_and_without_ansi(spark, name):
    folder = data_dir("sf0.001")
    base = comparable(getattr(jobs, name)(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = comparable(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.ansi.enabled")
    assert other == base
