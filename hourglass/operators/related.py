"""Repositories starred by the same people.

Counting shared stargazers pairs all repositories that one account starred, so
an account with many stars costs its square.  The few busiest accounts are
therefore not paired.  Each repository gets a mask that tells which of them
starred it, and two masks give the number of busy stargazers in common.  Pairs
of repositories that share no other account need no list either: among
repositories with equal masks only those with the smallest ids can be among the
nearest of any repository.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.silver import SILVER_CTE_SQL
from hourglass.plans.lake import materialize

BUSY_STARS = 1000
MOST_BUSY = 12
SLICE_PAIRS = 250_000
TASK_SLICES = 4


def related_repos(silver: DataFrame, k: int = 5, busy_stars: int = BUSY_STARS) -> DataFrame:
    """The ``k`` repositories that share most stargazers with each one.

    Stargazers are the distinct accounts with a WatchEvent.  Ties go to the
    smaller id.  At most ``MOST_BUSY`` accounts with over ``busy_stars`` stars are
    kept out of the pairing; this changes the cost and not the result.
    """
    stars = materialize(silver.where("event_type = 'WatchEvent' AND actor_id IS NOT NULL AND repo_id IS NOT NULL")
                              .select("actor_id", "repo_id").distinct())
    counts = materialize(stars.groupBy("actor_id").agg(F.count(F.lit(1)).alias("stars")))
    busiest = counts.where(F.col("stars") > busy_stars).orderBy(F.desc("stars"), "actor_id").limit(MOST_BUSY).collect()
    busy = [row.actor_id for row in busiest]
    bit = F.lit(0)
    for place, actor in enumerate(busy):
        bit = F.when(F.col("actor_id") == actor, 1 << place).otherwise(bit)
    masks = materialize(stars.where(F.col("actor_id").isin(busy)).groupBy("repo_id").agg(F.bit_or(bit).alias("mask")))

    others = stars.join(counts.where(~F.col("actor_id").isin(busy)), "actor_id").join(masks, "repo_id", "left")
    # the ranks within the list hold: a pair beyond them has k better ones, whatever the masks add
    found = (_nearest(_shared_stargazers(others), k).drop("rank").unionByName(_related_by_mask(masks, k))
             .groupBy("repo_id", "related_repo_id").agg(F.max("shared").alias("shared")))
    return _nearest(found, k).select("repo_id", "rank", "related_repo_id", "shared")


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("repo_id").orderBy(F.desc("shared"), "related_repo_id")
    return pairs.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)


def _shared_stargazers(stars: DataFrame, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """All pairs of repositories that one account starred, seen from either side, with their common stargazers.

    ``stars`` has the account's number of ``stars`` and the repository's ``mask``.
    An account's pairs are made in slices, and the number of tasks follows the
    number of pairs: about ``TASK_SLICES`` slices each.
    """
    slices = F.ceil(F.col("stars") * F.col("stars") / slice_pairs)
    made = stars.select(F.sum("stars")).first()[0] or 0  # each star is paired with all of its account's
    tasks = max(int(stars.sparkSession.conf.get("spark.sql.shuffle.partitions")), made // (slice_pairs * TASK_SLICES))
    mask = F.coalesce("mask", F.lit(0))
    one = stars.select("actor_id", F.pmod(F.xxhash64("repo_id"), slices).alias("slice"), "repo_id", mask.alias("own"))
    two = stars.select("actor_id", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"),
                       F.col("repo_id").alias("related_repo_id"), mask.alias("other"))
    pairs = (one.repartition(tasks, "actor_id", "slice").join(two.repartition(tasks, "actor_id", "slice"), ["actor_id", "slice"])
                .where("repo_id <> related_repo_id")
                .select("repo_id", "related_repo_id", F.bit_count(F.col("own").bitwiseAND(F.col("other"))).alias("busy")))
    return (pairs.repartition(tasks, "repo_id").groupBy("repo_id", "related_repo_id")
                 .agg((F.count(F.lit(1)) + F.max("busy")).alias("shared")))


def _related_by_mask(masks: DataFrame, k: int) -> DataFrame:
    """For each repository, the nearest ``k`` others by busy stargazers alone."""
    first = F.row_number().over(Window.partitionBy("mask").orderBy("repo_id"))
    smallest = masks.withColumn("place", first).where(F.col("place") <= k + 1).select(F.col("mask").alias("other"), F.col("repo_id").alias("related_repo_id"))
    kinds = materialize(masks.select("mask").distinct())  # at most 2 ** MOST_BUSY
    near = (kinds.join(F.broadcast(materialize(smallest)), F.col("mask").bitwiseAND(F.col("other")) != 0)
                 .withColumn("shared", F.bit_count(F.col("mask").bitwiseAND(F.col("other"))).cast("long")))
    order = Window.partitionBy("mask").orderBy(F.desc("shared"), "related_repo_id")
    nearest = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).select("mask", "related_repo_id", "shared")
    return masks.join(nearest, "mask").where("repo_id <> related_repo_id").select("repo_id", "related_repo_id", "shared")


# Reference SQL (DuckDB, over gh_events): all pairs of repositories with a common stargazer.
RELATED_REPOS_SQL = SILVER_CTE_SQL + """,
stars AS (SELECT DISTINCT repo_id, actor_id FROM silver
          WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL),
pairs AS (SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared
          FROM stars a JOIN stars b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id GROUP BY ALL)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY shared DESC, related_repo_id) AS rank, related_repo_id, shared
FROM pairs QUALIFY rank <= 5
"""
