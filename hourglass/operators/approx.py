"""Approximate reports: bounded-memory sketches that stay cheap at any scale.

Each sketch is merged from per-task partial states, so no task ever holds more
than a sketch per group, whatever the skew of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.times import utc_date
from hourglass.plans.lake import materialize


def approx_distinct_actors_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per UTC day.

    ``rsd`` is the relative standard deviation; 0.01 keeps every estimate well
    inside 5% of the exact count.
    """
    return (silver.groupBy(utc_date("event_time").alias("event_date"))
                  .agg(F.approx_count_distinct("actor_id", rsd).alias("actors_estimate")))


def quantiles(values: DataFrame, column: str, qs: list[float], accuracy: int) -> DataFrame:
    """One row per q with an approximate q-quantile of ``column``.

    ``percentile_approx`` has rank error at most n / accuracy.  An empty input
    gives NULL values, still one row per q.
    """
    pct = values.agg(F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in qs]), accuracy).alias("_p"))
    return (pct.select(F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_i", "q"), "_p")
               .select("q", F.get(F.col("_p"), F.col("_i")).cast("long").alias("value")))


def approx_commits_quantiles(silver: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    sizes = (silver.where((F.col("event_type") == "PushEvent") & F.col("commits").isNotNull())
                   .select(F.array_size("commits").alias("n")))
    return quantiles(sizes, "n", list(qs), accuracy)


def approx_arrival_lag_quantiles(lags: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000) -> DataFrame:
    return quantiles(lags, "lag_hours", list(qs), accuracy)


def approx_top_repos(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Repository names holding at least ``share`` of all rows, with counts.

    Counts come from a hash aggregation that combines on every task before
    the shuffle, so a hot name costs one row per task.  The counts are stored
    once and the total (a scalar subquery over them) is their sum, so silver
    is computed a single time; nothing is collected.
    """
    counts = materialize(silver.groupBy("repo_name").agg(F.count(F.lit(1)).alias("events_estimate")))
    total = counts.select(F.sum("events_estimate")).scalar()
    return counts.where(F.col("repo_name").isNotNull() & (F.col("events_estimate") >= F.lit(share) * total))
