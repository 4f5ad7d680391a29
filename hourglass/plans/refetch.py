"""Fetch chosen archives again and bring bronze, quarantine and silver up to date.

An event may be delivered in several archives, and silver holds the best copy.
When an archive is republished without an event, the next best copy must take
its place.  So all parsed copies are kept, partitioned by archive.  A refetch
replaces the chosen archives there, and for every event that they held or hold
now it compares the best remaining copy with the stored row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.silver import drop_null_time, flatten_events_typed, keep_first_per_key, normalize_names
from hourglass.plans.bronze import manifest_for_days
from hourglass.plans.ingest import fetch_and_land
from hourglass.plans.lake import Lake, materialize
from hourglass.plans.merge import change_events, with_ids
from hourglass.plans.partitions import replace_partitions
from hourglass.plans.silver_build import read_silver, with_event_date, write_silver
from hourglass.schemas import EVENT_COPY, SILVER_BY_DATE
from hourglass.sources.archives import read_bronze_lines
from hourglass.sources.lines import bad_lines_of, events_of, parse_lines_once


def event_copies(events: DataFrame) -> DataFrame:
    """Every event with a valid time as a silver row, with its archive and line."""
    return (flatten_events_typed(events, keep=("source_file", "line_no")).transform(drop_null_time)
            .transform(normalize_names).transform(with_event_date).select(*EVENT_COPY.fieldNames()))


def best_copies(copies: DataFrame) -> DataFrame:
    """One silver row per event id: the earliest, then the first by archive and line."""
    order = [F.col(c).asc() for c in ("event_time", "source_file", "line_no")]
    return keep_first_per_key(copies, "event_id", order).select(*SILVER_BY_DATE.fieldNames())


def _store_parsed(parsed: DataFrame, archives: DataFrame, lake: Lake) -> None:
    """Store the copies and bad lines of these archives in place of earlier ones."""
    copies = event_copies(events_of(parsed)).repartitionByRange("source_file", "event_id")
    replace_partitions(copies, lake.copies, "source_file", archives)
    replace_partitions(bad_lines_of(parsed), lake.quarantine_lines, "source_file", archives)


def start_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build silver from all of bronze, with the copies that later refetches need."""
    parsed = materialize(parse_lines_once(read_bronze_lines(spark, lake.bronze)))
    _store_parsed(parsed, parsed.select("source_file").where("false"), lake)
    write_silver(best_copies(spark.read.schema(EVENT_COPY).parquet(lake.copies)), lake.silver)
    return read_silver(spark, lake.silver)


def refetch_archives(spark: SparkSession, urls: DataFrame, lake: Lake) -> DataFrame:
    """Fetch these archives again; return one status row for each.

    Archives that cannot be fetched are reported and stay as they were.  Silver
    then equals one built from all lines in bronze, and a second run changes no
    stored event.  The old copies are replaced last, so a run that stops at any
    point finds the same events to compare when it is started again.
    """
    status = fetch_and_land(spark, urls, lake)
    fetched = status.where("ok").select(F.col("file_name").alias("source_file"))
    archives = [row.source_file for row in fetched.collect()]
    if archives:
        parsed = materialize(parse_lines_once(read_bronze_lines(spark, lake.bronze, archives)))
        stored, chosen = spark.read.schema(EVENT_COPY).parquet(lake.copies), F.col("source_file").isin(archives)
        new = materialize(event_copies(events_of(parsed)))
        ids = stored.where(chosen).select("event_id").union(new.select("event_id")).distinct()
        settle_events(spark, stored.where(~chosen).unionByName(new), ids, lake)
        _store_parsed(parsed, fetched, lake)
    return status


def settle_events(spark: SparkSession, copies: DataFrame, ids: DataFrame, lake: Lake) -> None:
    """Give the events with these ids their best copy in silver, or none."""
    ids, stored = materialize(ids), read_silver(spark, lake.silver)
    row = F.struct(*SILVER_BY_DATE.fieldNames())
    best = best_copies(with_ids(copies, ids)).select(F.col("event_id").alias("id"), row.alias("best"))
    old = with_ids(stored, ids).select("event_id", row.alias("old"))
    changed = materialize(old.join(best, F.col("event_id").eqNullSafe(F.col("id")), "full").where(~F.col("old").eqNullSafe(F.col("best"))))
    gone = changed.where("old IS NOT NULL").select("event_id")
    change_events(stored, lake.silver, None if gone.isEmpty() else gone, changed.where("best IS NOT NULL").select("best.*"))


def refetch_hours(spark: SparkSession, base_url: str, days: list[str], hours: list[int], lake: Lake) -> DataFrame:
    """Refetch the hourly archives of these days (``yyyy-MM-dd``) and UTC hours."""
    dates = spark.createDataFrame([(day,) for day in days], "day string").select(F.to_date("day").alias("day"))
    return refetch_archives(spark, manifest_for_days(dates, base_url, hours).select("url"), lake)
