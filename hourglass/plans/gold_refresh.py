"""Bring gold up to date from the rows that changed in silver.

Building gold again reads all of silver.  A refresh reads only what a merge
added and removed, and keeps two kinds of state beside the gold tables:

* tallies: for every day, event type, login, repository name and visibility, how
  many events it has.  Added rows are counted in and removed ones out, and the
  six summary tables follow from the tallies.
* latest: each actor's and repository's names with the event they come from.  A
  later event replaces them.  If that event itself was removed, the names are
  looked up in silver again, for those keys only.

Facts change by day, like silver.  A log tells when a refresh has begun and
ended.  After one that did not end, the next one builds gold from silver.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.times import utc_date
from hourglass.operators import gold
from hourglass.operators.gold import ranked_top_k
from hourglass.operators.silver import SILVER_CTE_SQL
from hourglass.plans.gold_build import build_gold, dated_facts, gold_rows, read_gold
from hourglass.plans.lake import Lake, materialize
from hourglass.plans.merge import SILVER_INCREMENTAL_MERGE_SQL, Changes, change_events, merge_lines, read_stored_events
from hourglass.plans.silver_build import read_silver

TALLIES = ["events", "with_id", "listed_pushes", "listed_commits"]
DIMENSIONS = {"dim_actor": ("actor_id", ["actor_login", "actor_display_login"]), "dim_repo": ("repo_id", ["repo_name"])}
RUN_LOG = "run string, ended boolean"

# Each summary table's groups and the tally it reports.
SUMMARIES = {
    "events_per_day": ("event_date", "date", "events"),
    "events_per_type": ("event_type", "string", "with_id"),
    "top_actors": ("actor_login", "string", "with_id"),
    "top_repos": ("repo_name", "string", "with_id"),
    "events_by_visibility": ("is_public", "boolean", "events"),
}


def tally(events: DataFrame) -> DataFrame:
    """Events per summary table and group (``item``, as text)."""
    dated = events.withColumn("event_date", utc_date("event_time"))
    items = F.array(*(F.struct(F.lit(table).alias("table_name"), F.col(group).cast("string").alias("item"))
                      for table, (group, _, _) in SUMMARIES.items()))
    pushed = F.when(F.col("event_type") == "PushEvent", F.col("num_commits"))
    return (dated.select("event_id", pushed.alias("pushed"), F.explode(items).alias("of"))
                 .groupBy("of.table_name", "of.item").agg(
                     F.count(F.lit(1)).alias("events"), F.count("event_id").alias("with_id"),
                     F.count("pushed").alias("listed_pushes"), F.coalesce(F.sum("pushed"), F.lit(0)).alias("listed_commits")))


def add_tallies(*parts: DataFrame) -> DataFrame:
    """The tallies added up; groups that have lost all their events are left out."""
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "item")
            .agg(*(F.sum(c).alias(c) for c in TALLIES)).where("events > 0"))


def summary_tables(tallies: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The six summary tables, as a build from silver gives them."""
    def groups(table: str) -> DataFrame:
        group, kind, total = SUMMARIES[table]
        return tallies.where(F.col("table_name") == table).select(F.col("item").cast(kind).alias(group), F.col(total).alias("total_events"))

    pushes = tallies.where("table_name = 'events_per_type' AND item = 'PushEvent'")
    return {
        "events_per_day": groups("events_per_day").orderBy("event_date"),
        "events_per_type": groups("events_per_type").orderBy(F.desc("total_events"), F.asc_nulls_last("event_type")),
        "top_actors": ranked_top_k(groups("top_actors"), "actor_login", "total_events", k),
        "top_repos": ranked_top_k(groups("top_repos"), "repo_name", "total_events", k),
        "avg_commits_per_push": pushes.agg(F.try_divide(F.sum("listed_commits"), F.sum("listed_pushes")).alias("avg_commits")),
        "events_by_visibility": groups("events_by_visibility"),
    }


def latest_names(events: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Per key, the names of its latest event and that event's time and id, ``as_of``."""
    as_of = F.struct("event_time", "event_id")
    latest = events.groupBy(key).agg(F.max_by(F.struct(*names), as_of).alias("latest"), F.max(as_of).alias("as_of"))
    return latest.select(key, *(F.col(f"latest.{n}").alias(n) for n in names), "as_of")


def _update_names(state: DataFrame, changes: Changes, silver: DataFrame, key: str, names: list[str]) -> DataFrame:
    same: Column = F.col(key).eqNullSafe(F.col("_key"))
    removed = changes.removed.select(F.col(key).alias("_key"), F.struct("event_time", "event_id").alias("_gone"))
    lost = materialize(state.join(removed, same & (F.col("as_of") == F.col("_gone")), "left_semi").select(F.col(key).alias("_key")))
    known = state.unionByName(latest_names(changes.added, key, names))
    if lost.isEmpty():
        again = known
    else:
        again = known.join(lost, same, "left_anti").unionByName(latest_names(silver.join(lost, same, "left_semi"), key, names))
    best = again.groupBy(key).agg(F.max_by(F.struct(*names), "as_of").alias("latest"), F.max("as_of").alias("as_of"))
    return best.select(key, *(F.col(f"latest.{n}").alias(n) for n in names), "as_of")


def _store(table: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path``, from which ``table`` may have been read."""
    stored = materialize(table)
    stored.write.mode("overwrite").parquet(path)
    return stored


def _log(spark: SparkSession, lake: Lake, runs: list[str], ended: bool) -> None:
    spark.createDataFrame([(run, ended) for run in runs], RUN_LOG).coalesce(1).write.mode("append").parquet(lake.gold_state("runs"))


def _interrupted(spark: SparkSession, lake: Lake) -> list[str]:
    """Runs that began and did not end."""
    log = spark.read.schema(RUN_LOG).parquet(lake.gold_state("runs"))
    return [row.run for row in log.groupBy("run").agg(F.bool_or("ended").alias("ended")).where(~F.col("ended")).collect()]


def start_gold(spark: SparkSession, lake: Lake, k: int = 10) -> None:
    """Build gold from stored silver, with the state that later refreshes need."""
    run = uuid.uuid4().hex
    _log(spark, lake, [run], ended=False)
    _build(spark, lake, k)
    _log(spark, lake, [run], ended=True)


def _build(spark: SparkSession, lake: Lake, k: int) -> None:
    silver = read_silver(spark, lake.silver)
    build_gold(spark, silver, lake, k)
    events = gold_rows(silver)
    _store(tally(events), lake.gold_state("tallies"))
    for table, (key, names) in DIMENSIONS.items():
        _store(latest_names(events, key, names), lake.gold_state(table))


def refresh_gold(spark: SparkSession, lake: Lake, changes: Changes, k: int = 10) -> None:
    """Apply changes of silver, already stored there, to all nine gold tables."""
    changes = Changes(materialize(gold_rows(changes.added)), materialize(gold_rows(changes.removed)))
    if changes.added.isEmpty() and changes.removed.isEmpty():
        return
    facts = read_stored_events(spark, lake.gold("fact_events"), read_gold(spark, lake, "fact_events").schema)
    replaced = None if changes.removed.isEmpty() else changes.removed.select("event_id")
    change_events(facts, lake.gold("fact_events"), replaced, dated_facts(changes.added))

    removed = tally(changes.removed).select("table_name", "item", *((-F.col(c)).alias(c) for c in TALLIES))
    tallies = _store(add_tallies(spark.read.parquet(lake.gold_state("tallies")), tally(changes.added), removed), lake.gold_state("tallies"))
    for name, table in summary_tables(tallies, k).items():
        table.write.mode("overwrite").parquet(lake.gold(name))
    silver = gold_rows(read_silver(spark, lake.silver))
    for table, (key, names) in DIMENSIONS.items():
        state = _store(_update_names(spark.read.parquet(lake.gold_state(table)), changes, silver, key, names), lake.gold_state(table))
        state.drop("as_of").write.mode("overwrite").parquet(lake.gold(table))


def merge_and_refresh(spark: SparkSession, lines: DataFrame, lake: Lake, k: int = 10) -> None:
    """Merge a batch of archive lines into silver and bring gold up to date.

    Gold must have been started with ``start_gold``.  The same batch again
    changes nothing.
    """
    interrupted, run = _interrupted(spark, lake), uuid.uuid4().hex
    _log(spark, lake, [run], ended=False)
    changes = merge_lines(spark, lines, lake)
    if interrupted:
        _build(spark, lake, k)
    else:
        refresh_gold(spark, lake, changes, k)
    _log(spark, lake, [run, *interrupted], ended=True)


def listed_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored summary tables in one list: ``table_name``, ``item`` (the group as text) and ``value``."""
    parts = [read_gold(spark, lake, table).select(F.lit(table).alias("table_name"), F.col(group).cast("string").alias("item"),
                                                  F.col("total_events").cast("double").alias("value"))
             for table, (group, _, _) in SUMMARIES.items()]
    average = read_gold(spark, lake, "avg_commits_per_push").select(
        F.lit("avg_commits_per_push").alias("table_name"), F.lit(None).cast("string").alias("item"), F.col("avg_commits").alias("value"))
    return reduce(DataFrame.unionByName, [*parts, average])


def _summaries_sql() -> str:
    groups = {table: (group, "total_events") for table, (group, _, _) in SUMMARIES.items()} | {"avg_commits_per_push": ("NULL", "avg_commits")}
    parts = [f"SELECT '{table}' AS table_name, CAST({item} AS VARCHAR) AS item, CAST({value} AS DOUBLE) AS value FROM ("
             + getattr(gold, f"{table.upper()}_SQL").replace(SILVER_CTE_SQL, "WITH silver AS (SELECT * FROM merged)") + ")"
             for table, (item, value) in groups.items()]
    return f"WITH merged AS ({SILVER_INCREMENTAL_MERGE_SQL})\n" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB, over gh_events and archive_lines): the summary tables over merged silver.
GOLD_INCREMENTAL_REFRESH_SQL = _summaries_sql()
