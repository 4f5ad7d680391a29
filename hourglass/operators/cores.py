"""Core numbers of repositories in the graph of who acts where.

A node's core number is the largest k for which a group of nodes contains it and
links each member to at least k others of the group.  Peeling off the loosest
node one by one finds it, but not in parallel.  Here every repository starts with
its number of links as an estimate.  Then actors and repositories take turns: each
node asks for the largest k such that k neighbours have an estimate of at least
k, and takes that as its own.  Estimates only fall, and when those of the
repositories no longer change, they are the core numbers.

A node only counts its neighbours by estimate, so a node with very many links
is summed up by the tasks that hold them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.plans.lake import materialize, store_pass, temporary_folder


def supported_cores(edges: DataFrame, cores: DataFrame, other: str, node: str) -> DataFrame:
    """Per ``node``, the largest k such that k of its neighbours ``other`` have a ``core`` of at least k."""
    levels = edges.join(cores, other).groupBy(node, "core").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy(node).orderBy(F.desc("core")))
    return levels.withColumn("supported", F.least("core", at_least)).groupBy(node).agg(F.max("supported").alias("core"))


def repo_core_numbers(silver: DataFrame) -> DataFrame:
    """Per repository with a known actor: ``actors`` linked to it and its ``core`` number."""
    known = silver.where("actor_id IS NOT NULL AND repo_id IS NOT NULL").select("actor_id", "repo_id").distinct()
    with temporary_folder(silver.sparkSession) as folder:
        edges = store_pass(known, folder)
        actors = store_pass(edges.groupBy("repo_id").agg(F.count(F.lit(1)).alias("actors")), folder)
        repos, before = actors.withColumnRenamed("actors", "core"), None
        while (now := repos.agg(F.sum("core")).first()[0]) != before:
            before = now
            active = store_pass(supported_cores(edges, repos, "repo_id", "actor_id"), folder)
            repos = store_pass(supported_cores(edges, active, "actor_id", "repo_id"), folder)
        return materialize(actors.join(repos, "repo_id").select("repo_id", "actors", "core"))
