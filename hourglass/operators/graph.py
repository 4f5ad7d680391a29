"""Connected components of link tables, and of the actor-repository graph.

Components are found by alternating two star steps over the edge table.  The
large step ties every neighbour above a node to the node's smallest neighbour;
the small step ties a node's smaller neighbours to the smallest of them.  Both
keep components intact and shorten paths, so even a long chain becomes a star
around its smallest node in few passes, whatever order its ids are in.  The
passes end when the edges no longer change; no pass count is set.

Each pass is two aggregations with map-side minimums and two joins; the edges
are stored in a shared temporary folder every pass, which keeps plans short and
survives lost executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.plans.lake import materialize, store_pass, temporary_folder


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, its smallest node.

    Links are undirected and may repeat; links with a null end and links from
    a node to itself are ignored, and nodes without a link are not returned.
    """
    ordered = (links.where(F.col(left) != F.col(right))
                    .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component")))
    with temporary_folder(links.sparkSession) as folder:
        edges = store_pass(ordered.distinct(), folder)
        before = None
        while (now := _fingerprint(edges)) != before:
            before = now
            edges = store_pass(_small_star(_large_star(edges)), folder)
        roots = edges.select(F.col("component").alias("node"), "component").distinct()
        return materialize(edges.unionByName(roots))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.min("component").alias("lowest"))
    return (both.join(lowest, "node").where(F.col("component") > F.col("node"))
                .select(F.col("component").alias("node"), F.least("lowest", "node").alias("component")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = (edges.join(lowest, "node").where(F.col("component") != F.col("lowest"))
                  .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "component")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    code = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.sum(F.shiftright(code, 24))).first())


def actor_repo_components(silver: DataFrame) -> DataFrame:
    """One row per actor: ``actor_id`` and ``component`` (smallest actor id).

    Each repository links its actors to the smallest of them, so the graph
    holds one link per actor and repository, however busy a repository is.
    """
    edges = materialize(silver.where(F.col("actor_id").isNotNull() & F.col("repo_id").isNotNull())
                              .select("actor_id", "repo_id").distinct())
    first = edges.groupBy("repo_id").agg(F.min("actor_id").alias("first_actor"))
    found = connected_components(edges.join(first, "repo_id"), "actor_id", "first_actor")
    return (edges.select("actor_id").distinct()
                 .join(found.withColumnRenamed("node", "actor_id"), "actor_id", "left")
                 .select("actor_id", F.coalesce("component", "actor_id").alias("component")))
