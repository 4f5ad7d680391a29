"""Upsert batches of events into stored silver.

New ids are appended.  Only the ``event_date`` partitions that hold a copy to be
replaced are rewritten (dynamic partition overwrite).  A batch row replaces the
stored row of its id only when it comes strictly earlier, so applying the same
batch twice changes nothing the second time.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.plans.lake import Lake, materialize
from hourglass.plans.partitions import replace_partitions
from hourglass.plans.silver_build import (SILVER_BUILD_FROM_EVENTS_SQL, SILVER_BUILD_FROM_LINES_SQL, read_silver,
                                          silver_from_parsed_events)
from hourglass.sources.lines import bad_lines_of, events_of, parse_lines_once

BROADCAST_IDS = 1_000_000


def read_stored_events(spark: SparkSession, path: str, schema) -> DataFrame:
    """The events stored at ``path``; none before the first batch has been written."""
    try:
        return read_silver(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Changes:
    """Rows a job added to a stored table, and those it removed."""

    added: DataFrame
    removed: DataFrame


def with_ids(events: DataFrame, ids: DataFrame) -> DataFrame:
    """The events whose id is in ``ids`` (NULL counts as an id).

    The range of the ids lets the scan skip most stored files.
    """
    low, high = ids.agg(F.min("event_id"), F.max("event_id")).first()
    null = F.col("event_id").isNull()
    in_range = events.where(null if low is None else null | F.col("event_id").between(low, high))
    return in_range.join(ids.select(F.col("event_id").alias("_id")), F.col("event_id").eqNullSafe(F.col("_id")), "left_semi")


def change_events(stored: DataFrame, path: str, replaced: DataFrame | None, rows: DataFrame) -> Changes:
    """Remove the stored events with the ids in ``replaced``, then add ``rows``.

    Only days that lose an event are rewritten.  Between the two steps the
    removed events are missing, so a job that stops there adds them when run again.
    """
    removed = materialize(with_ids(stored, replaced)) if replaced is not None else stored.where("false")
    if replaced is not None and not removed.isEmpty():
        days = removed.select("event_date").distinct()
        gone = removed.select(F.col("event_id").alias("_id")).distinct()
        kept = (stored.join(days, "event_date", "left_semi")
                      .join(gone, F.col("event_id").eqNullSafe(F.col("_id")), "left_anti").select(*stored.columns))
        replace_partitions(materialize(kept).repartitionByRange("event_date", "event_id"), path, "event_date", days)
    (rows.select(*stored.columns).repartitionByRange("event_date", "event_id")
         .write.mode("append").partitionBy("event_date").parquet(path))
    return Changes(rows.select(*stored.columns), removed)


def upsert_events(batch: DataFrame, path: str, order: list[str]) -> Changes:
    """Bring the events stored at ``path`` up to date with a batch.

    The batch has each id once (NULL counts as an id), an ``event_date`` and
    the columns ``order``, by which copies of one id are compared: the first
    stays, and on a tie the stored one.
    """
    spark, batch = batch.sparkSession, materialize(batch)
    stored = read_stored_events(spark, path, batch.schema)
    current = with_ids(stored, batch.select("event_id")).select(F.col("event_id").alias("_id"), F.struct(*order).alias("_old"))
    # only ids and order columns are compared, so whole events do not move for it
    known = materialize(batch.select("event_id", F.struct(*order).alias("_new")).join(current, F.col("event_id").eqNullSafe(F.col("_id")))
                             .select("_id", (F.col("_new") < F.col("_old")).alias("better")))
    stale = known.where(~F.col("better")).select("_id")
    stale = F.broadcast(stale) if known.count() <= BROADCAST_IDS else stale
    better = known.where("better").select(F.col("_id").alias("event_id"))
    rows = batch.join(stale, F.col("event_id").eqNullSafe(F.col("_id")), "left_anti")
    return change_events(stored, path, None if better.isEmpty() else better, rows)


def merge_lines(spark: SparkSession, lines: DataFrame, lake: Lake) -> Changes:
    """Merge the batch's valid events into ``lake.silver``; return what changed there."""
    parsed = materialize(parse_lines_once(lines))
    # keyed by archive: landing the same batch again replaces its own rows
    (bad_lines_of(parsed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file").parquet(lake.quarantine_lines))
    return upsert_events(silver_from_parsed_events(events_of(parsed)), lake.silver, ["event_time"])


def merge_lines_into_silver(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Merge the batch's valid events into ``lake.silver``; return the merged table."""
    merge_lines(spark, lines, lake)
    return read_silver(spark, lake.silver)


# Reference SQL (DuckDB, over gh_events and archive_lines): the merged table
# equals cleaning both inputs together, earliest time first, stored copy first.
SILVER_INCREMENTAL_MERGE_SQL = f"""
WITH a AS (SELECT *, 0 AS pri FROM ({SILVER_BUILD_FROM_EVENTS_SQL})),
b AS (SELECT *, 1 AS pri FROM ({SILVER_BUILD_FROM_LINES_SQL}))
SELECT * EXCLUDE (pri, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time, pri) AS rn
  FROM (SELECT * FROM a UNION ALL SELECT * FROM b))
WHERE rn = 1
"""
