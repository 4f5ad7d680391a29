"""Delete all events of accounts that asked for erasure, in every layer of a lake.

Raw lines decide: an event may name its account in a form that silver does not
read, and a broken line may still hold an account's number.  An erased copy of
an event can have been the best one, so another account's copy may take its
place in silver.

The archives' remaining lines are written beside bronze first; silver, gold and
the quarantines follow from them, and bronze changes last.  A run that stops
half-way therefore finds the same lines when it is started again.  Intermediate
results are removed at the end, as they hold erased rows too.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.jsontext import strip_space
from hourglass.operators.silver import quarantine_bad_events
from hourglass.plans.compact import finish_compaction
from hourglass.plans.gold_refresh import start_gold
from hourglass.plans.lake import Lake, is_stored, materialize, temporary_checkpoints, temporary_folder
from hourglass.plans.partitions import replace_partitions
from hourglass.plans.refetch import event_copies, settle_events
from hourglass.sources.archives import read_bronze_lines
from hourglass.sources.lines import bad_lines_of, classify_lines, events_of, parse_lines_once

BROADCAST_ROWS = 1_000_000


def _stored(keys: DataFrame) -> DataFrame:
    """``keys`` computed once, and sent to all tasks unless there are many, so that lines need not move."""
    keys = materialize(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def lines_of_accounts(lines: DataFrame, actor_ids: DataFrame) -> DataFrame:
    """The lines about any account in ``actor_ids`` (column ``actor_id``), with ``valid``.

    An event is about the account in ``actor.id``, a number or a text of the same
    digits.  A line that is no event is about every number written in it.
    """
    actor = F.from_json(strip_space("line"), "actor struct<id: string>")["actor"]["id"]
    numbers = F.when(F.col("valid"), F.array(actor)).otherwise(F.array_distinct(F.regexp_extract_all("line", F.lit(r"(\d+)"))))
    wanted = _stored(actor_ids.select(F.col("actor_id").cast("string").alias("number")).distinct())
    return (classify_lines(lines).withColumn("number", F.explode(numbers)).join(wanted, "number", "left_semi")
            .drop("number").dropDuplicates(["source_file", "line_no"]))


def _land(lines: DataFrame, path: str, archives: DataFrame) -> None:
    """Store the lines of these archives as text, in order; an archive without lines becomes empty."""
    ordered = lines.repartitionByRange("source_file", "line_no").sortWithinPartitions("source_file", "line_no")
    replace_partitions(ordered.select("line", "source_file"), path, "source_file", archives, "text")


def erase_accounts(spark: SparkSession, actor_ids: DataFrame, lake: Lake) -> None:
    """Erase these accounts (column ``actor_id``) from bronze, the quarantines, silver and gold.

    All layers then equal those built from the lines left in bronze.  A second
    run changes nothing.
    """
    with temporary_checkpoints(spark), temporary_folder(spark) as left:
        finish_compaction(spark, lake)
        erased = materialize(lines_of_accounts(read_bronze_lines(spark, lake.bronze), actor_ids))
        archives = materialize(erased.select("source_file").distinct())
        names = [row.source_file for row in archives.collect()]
        if not names:
            return
        changed, place = read_bronze_lines(spark, lake.bronze, names), ["source_file", "line_no"]
        _land(materialize(changed.join(_stored(erased.select(place)), place, "left_anti")), left, archives)

        # whole events are parsed only where they are copies of an erased one
        staying = read_bronze_lines(spark, left).unionByName(read_bronze_lines(spark, lake.bronze, names, others=True))
        seen = materialize(parse_lines_once(staying, ["id", "created_at"]))
        ids = _stored(events_of(parse_lines_once(erased, ["id"])).select(F.col("id").alias("event_id")).distinct())
        same = _stored(events_of(seen).join(ids, F.col("id").eqNullSafe(F.col("event_id")), "left_semi").select(place))
        copies = materialize(parse_lines_once(staying.join(same, place, "left_semi")))
        settle_events(spark, event_copies(events_of(copies)), ids, lake)
        parsed = seen.where(F.col("source_file").isin(names))
        if is_stored(spark, lake.gold("fact_events")):
            start_gold(spark, lake)
        if is_stored(spark, lake.copies):
            whole = materialize(parse_lines_once(read_bronze_lines(spark, left)))
            replace_partitions(event_copies(events_of(whole)), lake.copies, "source_file", archives)
        replace_partitions(bad_lines_of(parsed), lake.quarantine_lines, "source_file", erased.where("NOT valid"))
        if is_stored(spark, lake.quarantine_events):
            timeless = spark.read.parquet(lake.quarantine_events).where(~F.col("source_file").isin(names)).unionByName(quarantine_bad_events(events_of(parsed)))
            materialize(timeless).write.mode("overwrite").parquet(lake.quarantine_events)
        _land(read_bronze_lines(spark, left), lake.bronze, archives)
