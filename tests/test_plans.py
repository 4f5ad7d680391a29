"""Physical plans: pruning, pushdown, pre-shuffle limits and no Python in core paths."""

from hourglass import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_prunes_nested_columns_and_limits_before_the_final_merge(spark):
    p = plan(jobs.top_actors(spark, data_dir()))
    assert "TakeOrderedAndProject" in p
    assert "WindowGroupLimit" in p  # dedup keeps one row per id per task before the shuffle
    assert "ReadSchema: struct<id:string,actor:struct<login:string>,created_at:string,source_file:string>" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_aggregates_combine_before_the_shuffle(spark):
    p = plan(jobs.events_per_type(spark, data_dir()))
    assert p.count("HashAggregate") >= 2


def test_type_filter_is_pushed_to_the_scan(spark):
    p = plan(jobs.filter_event_type(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,PushEvent)]" in p


def test_silver_partitions_prune_by_date(spark):
    from pyspark.sql import functions as F
    stored = jobs.silver_build_from_events(spark, data_dir("sf0.001"))
    p = plan(stored.where(F.col("event_date") == "2025-02-05"))
    assert "PartitionFilters: [isnotnull(event_date" in p


def test_core_reports_run_without_python(spark):
    for job in (jobs.clean_events, jobs.dim_actor, jobs.actor_sessions, jobs.actor_login_history,
                jobs.duplicate_event_report, jobs.parse_raw_lines, jobs.archive_coverage):
        p = plan(job(spark, data_dir()))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__
