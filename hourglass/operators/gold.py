"""Star schema and summary tables over silver.

Silver holds one row per ``event_id`` (the NULL id at most once), so a count of
non-NULL ids equals the number of distinct non-NULL ids.  The aggregates below
use ``count(event_id)`` for that reason: it is one hash aggregation with a
map-side partial step, where ``count(DISTINCT ...)`` would add an extra
aggregation level and shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.times import utc_date
from hourglass.operators.silver import SILVER_CTE_SQL


def fact_events(silver: DataFrame) -> DataFrame:
    """One row per cleaned event with its keys and time."""
    return silver.select("event_id", "event_time", "event_type", "repo_id", "actor_id", "push_id")


def latest_attributes(silver: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per ``key`` (NULL is one row) with the attributes of its latest row.

    Latest means greatest ``event_time``, then greatest ``event_id`` (NULL
    lowest).  ``max_by`` is an aggregate with a partial step on every map task,
    so a key that owns a large share of the rows is reduced before the shuffle.
    """
    latest = F.max_by(F.struct(*attributes), F.struct("event_time", "event_id"))
    return (silver.groupBy(key).agg(latest.alias("_latest"))
                  .select(key, *[F.col(f"_latest.{a}").alias(a) for a in attributes]))


def dim_actor(silver: DataFrame) -> DataFrame:
    return latest_attributes(silver, "actor_id", ["actor_login", "actor_display_login"])


def dim_repo(silver: DataFrame) -> DataFrame:
    return latest_attributes(silver, "repo_id", ["repo_name"])


def events_per_day(silver: DataFrame) -> DataFrame:
    """Silver rows per UTC date, oldest first."""
    return (silver.groupBy(utc_date("event_time").alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("total_events"))
                  .orderBy("event_date"))


def events_per_type(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL ids per event type, largest first, then by type."""
    return (silver.groupBy("event_type")
                  .agg(F.count("event_id").alias("total_events"))
                  .orderBy(F.desc("total_events"), F.asc_nulls_last("event_type")))


def events_per_key(silver: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ids per value of ``key`` (NULL is one group)."""
    return silver.groupBy(key).agg(F.count("event_id").alias("total_events"))


def avg_commits_per_push(silver: DataFrame) -> DataFrame:
    """Mean listed commits per push; a NULL list is left out, never counted as -1.

    ``array_size`` is NULL for a NULL list under every ANSI setting, unlike
    ``size``.  Always exactly one row (NULL when there are no pushes).  A
    precomputed ``num_commits`` column is used when present.
    """
    sizes = F.col("num_commits") if "num_commits" in silver.columns else F.array_size("commits")
    return (silver.where(F.col("event_type") == "PushEvent")
                  .agg(F.avg(sizes).cast("double").alias("avg_commits")))


def events_by_visibility(silver: DataFrame) -> DataFrame:
    return silver.groupBy("is_public").agg(F.count(F.lit(1)).alias("total_events"))


def ranked_top_k(counts: DataFrame, name: str, total: str, k: int) -> DataFrame:
    """The ``k`` largest groups, ranked 1..k with ties broken by name.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top k and only those rows reach the final merge.
    """
    order = [F.desc(total), F.col(name).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_by_events(silver: DataFrame, name: str, k: int = 10) -> DataFrame:
    counts = events_per_key(silver, name)
    return ranked_top_k(counts, name, "total_events", k).select(name, "total_events", "rank")


def top_actors(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_by_events(silver, "actor_login", k)


def top_repos(silver: DataFrame, k: int = 10) -> DataFrame:
    return top_by_events(silver, "repo_name", k)


def top_k_per_group(counts: DataFrame, group: list[str], name: str, total: str, k: int) -> DataFrame:
    """Top ``k`` names per group, ranked without shared ranks.

    The ``row_number() <= k`` filter becomes a partial ``WindowGroupLimit``
    before the shuffle, so a group with many names sends only k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(total), F.col(name).asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w).cast("long"))
                  .where(F.col("rank") <= k))


def fact_enriched(fact: DataFrame, actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Fact rows with the latest login and repository name of their keys.

    Left joins on the dimension keys: a NULL key matches nothing, so its
    attribute is NULL, and the dimensions hold one row per key, so fact rows are
    never dropped or repeated.  The planner picks the join strategy from
    measured sizes (adaptive execution broadcasts a dimension only when it is
    under the broadcast threshold at run time, and splits skewed key
    partitions otherwise).
    """
    a = actors.select("actor_id", "actor_login").where(F.col("actor_id").isNotNull())
    r = repos.select("repo_id", "repo_name").where(F.col("repo_id").isNotNull())
    return (fact.join(a, "actor_id", "left").join(r, "repo_id", "left")
                .select("event_id", "event_time", "event_type", "actor_id", "actor_login", "repo_id", "repo_name"))


GOLD_TABLES = [
    "fact_events", "dim_actor", "dim_repo", "events_per_day", "events_per_type",
    "top_actors", "top_repos", "avg_commits_per_push", "events_by_visibility",
]


def gold_tables(silver: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The nine gold tables, keyed by table name, all built from one silver."""
    return {
        "fact_events": fact_events(silver),
        "dim_actor": dim_actor(silver),
        "dim_repo": dim_repo(silver),
        "events_per_day": events_per_day(silver),
        "events_per_type": events_per_type(silver),
        "top_actors": top_actors(silver, k),
        "top_repos": top_repos(silver, k),
        "avg_commits_per_push": avg_commits_per_push(silver),
        "events_by_visibility": events_by_visibility(silver),
    }


# Reference SQL (DuckDB, over gh_events) for the tables above.

FACT_EVENTS_SQL = SILVER_CTE_SQL + "SELECT event_id, event_time, event_type, repo_id, actor_id, push_id FROM silver"

DIM_ACTOR_SQL = SILVER_CTE_SQL + """
SELECT actor_id, actor_login, actor_display_login FROM (
  SELECT actor_id, actor_login, actor_display_login,
         row_number() OVER (PARTITION BY actor_id ORDER BY event_time DESC, event_id DESC NULLS LAST) AS rn
  FROM silver) WHERE rn = 1
"""

DIM_REPO_SQL = SILVER_CTE_SQL + """
SELECT repo_id, repo_name FROM (
  SELECT repo_id, repo_name,
         row_number() OVER (PARTITION BY repo_id ORDER BY event_time DESC, event_id DESC NULLS LAST) AS rn
  FROM silver) WHERE rn = 1
"""

EVENTS_PER_DAY_SQL = SILVER_CTE_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS total_events FROM silver GROUP BY 1 ORDER BY 1
"""

EVENTS_PER_TYPE_SQL = SILVER_CTE_SQL + """
SELECT event_type, count(DISTINCT event_id) AS total_events FROM silver GROUP BY 1
ORDER BY total_events DESC, event_type ASC NULLS LAST
"""

EVENTS_PER_ACTOR_LOGIN_SQL = SILVER_CTE_SQL + """
SELECT actor_login, count(DISTINCT event_id) AS total_events FROM silver GROUP BY 1
"""

EVENTS_PER_REPO_NAME_SQL = SILVER_CTE_SQL + """
SELECT repo_name, count(DISTINCT event_id) AS total_events FROM silver GROUP BY 1
"""

AVG_COMMITS_PER_PUSH_SQL = SILVER_CTE_SQL + """
SELECT avg(len(commits))::DOUBLE AS avg_commits FROM silver WHERE event_type = 'PushEvent'
"""

EVENTS_BY_VISIBILITY_SQL = SILVER_CTE_SQL + """
SELECT is_public, count(*) AS total_events FROM silver GROUP BY 1
"""

TOP_ACTORS_SQL = SILVER_CTE_SQL + """
SELECT actor_login, total_events,
       row_number() OVER (ORDER BY total_events DESC, actor_login ASC NULLS LAST) AS rank
FROM (SELECT actor_login, count(DISTINCT event_id) AS total_events FROM silver GROUP BY 1)
QUALIFY rank <= 10
"""

TOP_REPOS_SQL = SILVER_CTE_SQL + """
SELECT repo_name, total_events,
       row_number() OVER (ORDER BY total_events DESC, repo_name ASC NULLS LAST) AS rank
FROM (SELECT repo_name, count(DISTINCT event_id) AS total_events FROM silver GROUP BY 1)
QUALIFY rank <= 10
"""

FACT_ENRICHED_SQL = SILVER_CTE_SQL + """,
da AS (SELECT actor_id, actor_login FROM (
  SELECT actor_id, actor_login, row_number() OVER (PARTITION BY actor_id ORDER BY event_time DESC, event_id DESC NULLS LAST) rn
  FROM silver WHERE actor_id IS NOT NULL) WHERE rn = 1),
dr AS (SELECT repo_id, repo_name FROM (
  SELECT repo_id, repo_name, row_number() OVER (PARTITION BY repo_id ORDER BY event_time DESC, event_id DESC NULLS LAST) rn
  FROM silver WHERE repo_id IS NOT NULL) WHERE rn = 1)
SELECT s.event_id, s.event_time, s.event_type, s.actor_id, da.actor_login, s.repo_id, dr.repo_name
FROM silver s LEFT JOIN da ON s.actor_id = da.actor_id LEFT JOIN dr ON s.repo_id = dr.repo_id
"""
