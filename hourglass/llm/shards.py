"""Balanced shards that keep linked documents together.

Documents that share a link value are neighbours.  Every document starts in a
shard given by its hash.  In each pass a joined count of neighbours per shard
gives every document the shards that have room for its group and hold most of
it, and it moves there as far as the quota of free places allows.  A group that
fits in one shard moves as a whole or not at all; if refused, it aims at another
shard in the next pass.  A large group aims at as many shards as it needs beside
others.  Passes end when they settle no more documents.  Afterwards unlinked
documents fill the free places, so that shard sizes differ by one at most.

All steps are joins and aggregations over narrow rows.  Quotas are granted by
hash buckets, so no task ranks a whole shard, and the only figures that reach
the driver are one count per shard.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.numbering import number_rows
from hourglass.plans.lake import materialize

# Passes in a row that may settle nothing before the search ends.
IDLE_PASSES = 2
QUOTA_BUCKETS = 1024
# How much of a shard one group counts on; its other places are left to other groups.
GROUP_FILL = 0.75


def assign_shards(rows: DataFrame, link_column: str, order_columns: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows with a null link have no neighbours.  Shard sizes differ by at most
    one row, also with repeated rows.  ``order_columns`` tell rows apart; rows
    equal in all of them are interchangeable.
    """
    rows = materialize(rows)
    total = rows.count()
    places = [total // shards + (s < total % shards) for s in range(shards)]
    groups = (rows.where(F.col(link_column).isNotNull()).groupBy(link_column)
                  .agg(F.count("*").alias("__members")).where("__members > 1"))
    marked = rows.join(groups, link_column, "left")
    start = F.pmod(F.xxhash64(*order_columns), F.lit(shards)).cast("int")
    linked = materialize(marked.where("__members > 1").withColumns({"shard": start, "__home": F.lit(False)}))
    members = unsettled = linked.count()
    homes, turn, idle = [0] * shards, 0, 0
    while unsettled and idle < IDLE_PASSES:
        moved = materialize(_move(linked, link_column, order_columns, places, homes, turn))
        now = _homes(moved, shards)
        turn, idle = turn + 1, idle + 1
        if members - sum(now) < unsettled:
            linked, homes, unsettled, idle = moved, now, members - sum(now), 0

    ranked = number_rows(linked, "shard", F.when(F.col("__home"), 0).otherwise(1), [*order_columns, link_column], "slot", total)
    limit = F.element_at(F.array(*map(F.lit, places)), F.col("shard") + 1)
    ranked = materialize(ranked.withColumn("__fits", F.col("slot") < limit).drop("__home", "__members"))
    taken = {r.shard: r.n for r in ranked.where("__fits").groupBy("shard").agg(F.count("*").alias("n")).collect()}
    filled = [taken.get(s, 0) for s in range(shards)]
    starts = [0, *accumulate(p - f for p, f in zip(places, filled))][:shards]

    others = (marked.where("__members IS NULL").drop("__members")
                    .unionByName(ranked.where("NOT __fits").drop("__fits", "shard", "slot")))
    others = number_rows(others.withColumn("__all", F.lit(0)), "__all", F.lit(0), [*order_columns, link_column],
                         "__place", total).drop("__all")
    # the last shard that starts at or before the place, so full shards are passed over
    shard = sum((F.col("__place") >= s).cast("int") for s in starts) - 1
    offset = F.element_at(F.array(*(F.lit(f - s) for f, s in zip(filled, starts))), F.col("shard") + 1)
    others = others.withColumn("shard", shard).withColumn("slot", F.col("__place") + offset).drop("__place")
    return ranked.where("__fits").drop("__fits").unionByName(others)


def _homes(linked: DataFrame, shards: int) -> list[int]:
    """How many rows of each shard are where their group aims."""
    found = {r.shard: r.n for r in linked.where("__home").groupBy("shard").agg(F.count("*").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _aims(linked: DataFrame, link: str, places: list[int], homes: list[int]) -> DataFrame:
    """The shards that each group with rows away from home should move to."""
    held = linked.groupBy(link, "shard").agg(F.count("*").alias("n"), F.count_if("__home").alias("home"), F.first("__members").alias("m"))
    if any(homes):  # before the first pass all shards are free, so a group's own ones do
        away = held.groupBy(link).agg(F.first("m").alias("m"), F.sum("home").alias("home")).where("home < m").select(link, "m")
        every = away.withColumn("shard", F.explode(F.array(*map(F.lit, range(len(places))))))
        held = every.join(held.drop("m"), [link, "shard"], "left").fillna(0, ["n", "home"])
    free = F.element_at(F.array(*(F.lit(max(p - h, 0)) for p, h in zip(places, homes))), F.col("shard") + 1)
    share = F.ceil(F.col("m") / F.ceil(F.col("m") / (GROUP_FILL * max(1, min(places)))))
    best = Window.partitionBy(link).orderBy(F.desc("fit"), F.desc("n"), F.xxhash64(link, "shard"))
    before = F.coalesce(F.sum("fit").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (held.withColumn("fit", F.least(share, free + F.col("home"))).withColumn("before", before)
                .where("fit > 0 AND before < m").groupBy(link).agg(F.sort_array(F.collect_list("shard")).alias("__aims")))


def _move(linked: DataFrame, link: str, order: list[str], places: list[int], homes: list[int], turn: int) -> DataFrame:
    """One pass: each row towards its group's aims, within the quotas."""
    aims = _aims(linked, link, places, homes)
    draw = F.xxhash64(*order, link, F.lit(turn))
    home = F.coalesce(F.array_contains("__aims", F.col("shard")), F.col("__home"))
    together = F.when(F.size("__aims") == 1, F.xxhash64(link, F.lit(turn))).otherwise(draw)
    target = F.when(home | F.col("__aims").isNull(), F.col("shard")).otherwise(F.get("__aims", F.pmod(draw, F.size("__aims")).cast("int")))
    wishes = materialize(linked.join(aims, link, "left").withColumns({
        "__home": home, "__target": target, "__bucket": F.pmod(F.shiftright(together, 20), F.lit(QUOTA_BUCKETS))}).drop("__aims"))
    asked = wishes.groupBy("__target", "__home", "__bucket").agg(F.count("*").alias("n"))
    granted = Window.partitionBy("__target").orderBy(F.desc("__home"), "__bucket")
    room = F.element_at(F.array(*map(F.lit, places)), F.col("__target") + 1)
    quota = (asked.withColumn("upto", F.sum("n").over(granted))
                  .where(~F.col("__home") & (F.col("upto") <= room)).groupBy("__target").agg(F.max("__bucket").alias("last")))
    last = {r["__target"]: r["last"] for r in quota.collect()}
    limit = F.element_at(F.array(*(F.lit(last.get(s, -1)) for s in range(len(places)))), F.col("__target") + 1)
    moves = F.col("__home") | (F.col("__bucket") <= limit)
    return (wishes.withColumns({"shard": F.when(moves, F.col("__target")).otherwise(F.col("shard")), "__home": moves})
                  .drop("__target", "__bucket"))


def document_shards(spark, folder: str, shards: int = 40) -> DataFrame:
    """All documents in shards of equal row counts, equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"))
    return assign_shards(rows, "link", ["doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
