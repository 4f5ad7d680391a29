"""Approximate reports stay within their stated error of the exact answer."""

from hourglass import jobs
from hourglass.operators import activity, quality
from tests.conftest import data_dir


def _ranks_within(sorted_values, value, q, tol):
    n = len(sorted_values)
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    # some rank r in [lo+1, hi] must lie within (q +- tol) * n
    return hi >= (q - tol) * n and lo + 1 <= (q + tol) * n + 1


def test_distinct_actors_within_five_percent(spark, duck):
    got = {r.event_date: r.actors_estimate for r in jobs.approx_distinct_actors_per_day(spark, data_dir()).collect()}
    exact = {r[0]: r[1] for r in duck.execute(activity.DISTINCT_ACTORS_PER_DAY_SQL).fetchall()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_commit_quantiles_within_rank_error(spark, duck):
    sizes = sorted(r[0] for r in duck.execute(activity.COMMITS_PER_PUSH_HISTOGRAM_SQL.replace(
        "SELECT CAST(len(commits) AS BIGINT) AS num_commits, count(*) AS pushes FROM silver\nWHERE event_type = 'PushEvent' GROUP BY 1",
        "SELECT len(commits) FROM silver WHERE event_type = 'PushEvent' AND commits IS NOT NULL")).fetchall())
    rows = jobs.approx_commits_quantiles(spark, data_dir()).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert _ranks_within(sizes, r.value, r.q, 0.01)


def test_arrival_lag_quantiles_within_rank_error(spark, duck):
    lags = sorted(r[0] for r in duck.execute(quality.ARRIVAL_LAGS_CTE_SQL + "SELECT lag_hours FROM lags").fetchall())
    rows = jobs.approx_arrival_lag_quantiles(spark, data_dir()).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert _ranks_within(lags, r.value, r.q, 0.001)


def test_heavy_hitters_bounds(spark, duck):
    from hourglass.operators.silver import SILVER_CTE_SQL
    total = duck.execute(SILVER_CTE_SQL + "SELECT count(*) FROM silver").fetchone()[0]
    exact = dict(duck.execute(SILVER_CTE_SQL + "SELECT repo_name, count(*) FROM silver WHERE repo_name IS NOT NULL GROUP BY 1").fetchall())
    got = {r.repo_name: r.events_estimate for r in jobs.approx_top_repos(spark, data_dir()).collect()}
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total


def test_sample_is_a_repeatable_subset_within_bounds(spark, duck):
    from hourglass.operators.silver import SILVER_CTE_SQL
    per_type = dict(duck.execute(SILVER_CTE_SQL + "SELECT event_type, count(*) FROM silver GROUP BY 1").fetchall())
    a = jobs.sample_events_by_type(spark, data_dir(), 0.1, 5)
    b = jobs.sample_events_by_type(spark, data_dir(), 0.1, 5)
    ids_a = sorted(r.event_id for r in a.select("event_id").collect() if r.event_id)
    ids_b = sorted(r.event_id for r in b.select("event_id").collect() if r.event_id)
    assert ids_a == ids_b
    kept = {r.event_type: r["count"] for r in a.groupBy("event_type").count().collect()}
    for t, n in per_type.items():
        k = kept.get(t, 0)
        assert abs(k - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
