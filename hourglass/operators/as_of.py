"""Values that were valid at the time of each row.

A join of rows with validity intervals compares every row of a key with every
interval of that key.  Here rows and starts of intervals are put in one order of
time instead, and each row takes the last start before it.  Only rows of one key
and hour are ordered together; a summary with one row per key and hour carries
the last start on to later hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.times import hour_index
from hourglass.operators.sequence import ACTOR_LOGIN_HISTORY_SQL, REPO_NAME_HISTORY_SQL
from hourglass.operators.silver import SILVER_CTE_SQL
from hourglass.plans.lake import materialize


def last_start(rows: DataFrame, key: str, ts: str, starts: DataFrame, start: str, name: str) -> DataFrame:
    """``rows`` with a struct ``name``: the row of ``starts`` with the same key and the latest ``start`` not after ``ts``.

    It is NULL if there is none or a key or time is NULL.  ``starts`` has each
    key and time at most once.
    """
    begun = F.struct(*starts.columns)
    marks = materialize(starts.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        F.col(key).alias("_key"), F.col(start).alias("_ts"), hour_index(start).alias("_hour"), begun.alias("_start")))
    events = materialize(rows).select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), hour_index(ts).alias("_hour"), F.struct(*rows.columns).alias("_row"))

    hours = events.select("_key", "_hour").distinct().withColumn("_last", F.lit(None).cast(marks.schema["_start"].dataType)).unionByName(
        marks.groupBy("_key", "_hour").agg(F.max_by("_start", "_ts").alias("_last")))
    hours = hours.groupBy("_key", "_hour").agg(F.first("_last", ignorenulls=True).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).select("_key", "_hour", "_carried")

    both = events.withColumn("_start", F.lit(None).cast(marks.schema["_start"].dataType)).unionByName(
        marks.withColumn("_row", F.lit(None).cast(events.schema["_row"].dataType)))
    within = Window.partitionBy("_key", "_hour").orderBy("_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_found", F.last("_start", ignorenulls=True).over(within)).where(F.col("_row").isNotNull())
    same: Column = F.col("_key").eqNullSafe(F.col("_k")) & F.col("_hour").eqNullSafe(F.col("_h"))
    carried = carried.select(F.col("_key").alias("_k"), F.col("_hour").alias("_h"), "_carried").where("_carried IS NOT NULL")
    return found.join(carried, same, "left").select("_row.*", F.when(F.col("_key").isNotNull(), F.coalesce("_found", "_carried")).alias(name))


def value_as_of(rows: DataFrame, history: DataFrame, key: str, value: str, ts: str = "event_time") -> DataFrame:
    """``rows`` with ``value`` as ``history`` (see ``value_history``) holds it for their key and time."""
    versions = history.where("valid_to IS NULL OR valid_from < valid_to").select(key, value, "valid_from", "valid_to")
    found = last_start(rows.drop(value), key, ts, versions, "valid_from", "_version")
    valid = F.col("_version.valid_to").isNull() | (F.col(ts) < F.col("_version.valid_to"))
    return found.withColumn(value, F.when(valid, F.col(f"_version.{value}"))).drop("_version")


def fact_as_of(events: DataFrame, logins: DataFrame, names: DataFrame) -> DataFrame:
    """Each event with its actor's login and its repository's name at that time."""
    facts = events.select("event_id", "event_time", "event_type", "actor_id", "repo_id")
    named = value_as_of(value_as_of(facts, logins, "actor_id", "actor_login"), names, "repo_id", "repo_name")
    return named.select("event_id", "event_time", "event_type", "actor_id", "actor_login", "repo_id", "repo_name")


def release_followup(kept_raw: DataFrame) -> DataFrame:
    """Per published release: issues opened, stars and forks until the repository's next one."""
    rows = materialize(kept_raw.where("repo.id IS NOT NULL").select(
        F.col("repo.id").alias("repo_id"), "event_time", "type", F.col("payload.action").alias("action")))
    released = rows.where("type = 'ReleaseEvent' AND action = 'published'").select("repo_id", F.col("event_time").alias("released_at")).distinct()
    following = Window.partitionBy("repo_id").orderBy("released_at")
    releases = materialize(released.withColumn("next_released_at", F.lead("released_at").over(following)))
    kinds = {"issues_opened": "type = 'IssuesEvent' AND action = 'opened'", "stars": "type = 'WatchEvent'", "forks": "type = 'ForkEvent'"}
    after = last_start(rows.where(" OR ".join(f"({kind})" for kind in kinds.values())), "repo_id", "event_time", releases, "released_at", "release")
    counts = after.where("release IS NOT NULL").groupBy("repo_id", "release.released_at").agg(
        *(F.count_if(F.expr(kind)).alias(name) for name, kind in kinds.items()))
    return (releases.join(counts, ["repo_id", "released_at"], "left")
                    .select("repo_id", "released_at", "next_released_at", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in kinds)))


# Reference SQL (DuckDB, over gh_events): a join of each release with its repository's rows.
RELEASE_FOLLOWUP_SQL = SILVER_CTE_SQL + """,
releases AS (SELECT repo_id, released_at, lead(released_at) OVER (PARTITION BY repo_id ORDER BY released_at) AS next_released_at
             FROM (SELECT DISTINCT repo.id AS repo_id, event_time AS released_at FROM kept_raw
                   WHERE repo.id IS NOT NULL AND type = 'ReleaseEvent' AND payload.action = 'published'))
SELECT r.repo_id, r.released_at, r.next_released_at,
       count(*) FILTER (WHERE k.type = 'IssuesEvent' AND k.payload.action = 'opened') AS issues_opened,
       count(*) FILTER (WHERE k.type = 'WatchEvent') AS stars, count(*) FILTER (WHERE k.type = 'ForkEvent') AS forks
FROM releases r LEFT JOIN kept_raw k ON k.repo.id = r.repo_id AND k.event_time >= r.released_at
 AND (r.next_released_at IS NULL OR k.event_time < r.next_released_at)
GROUP BY ALL
"""


# Reference SQL (DuckDB, over gh_events and a table of silver rows named facts).
FACT_AS_OF_SQL = f"""
SELECT f.event_id, f.event_time, f.event_type, f.actor_id, a.actor_login, f.repo_id, r.repo_name
FROM facts f
LEFT JOIN ({ACTOR_LOGIN_HISTORY_SQL}) a ON a.actor_id = f.actor_id AND a.valid_from <= f.event_time AND (a.valid_to IS NULL OR f.event_time < a.valid_to)
LEFT JOIN ({REPO_NAME_HISTORY_SQL}) r ON r.repo_id = f.repo_id AND r.valid_from <= f.event_time AND (r.valid_to IS NULL OR f.event_time < r.valid_to)
"""
