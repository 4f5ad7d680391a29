"""Hourly event counts with a 6-hour watermark, late rows, and hourly top repos.

Archives arrive in hour order.  The watermark while an archive is read is
the greatest valid event time of all earlier archives minus the delay; a row
whose own time is below it is late.  Spark's built-in watermark drops late
rows by window end rather than by the row's time and gives no side output of
what it dropped, so this job tracks the watermark itself in ``foreachBatch``:

* each micro-batch may hold several archives; their per-archive maxima (one
  row per file of the batch) are walked in hour order on the driver, so each
  archive gets the running maximum of the archives before it;
* on-time rows update per-hour counts (one row per hour) and per-(hour, repo)
  counts for windows still open; a window whose end is at or below the next
  watermark can no longer change, so its top repos are written out and its
  counts leave the state;
* late rows go to their own output.

State and outputs are written per batch id (see ``hourglass.streaming.state``),
which makes a replayed batch idempotent.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.times import MICROS_PER_HOUR, archive_hour_index, parse_event_time, utc_hour_start
from hourglass.operators.gold import top_k_per_group
from hourglass.schemas import LANDED_EVENT
from hourglass.streaming.state import batch_dir, is_dir, latest_done, mark_done, read_number, write_number

HOUR_COUNTS = "window_start timestamp, events long"
REPO_COUNTS = "window_start timestamp, repo_name string, events long"
LATE_ROWS = "event_id string, source_file string, event_time timestamp"
TOP_REPOS = "window_start timestamp, rank long, repo_name string, events long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def mark_late(valid: DataFrame, prev_max: int | None, delay: int):
    """A batch's rows with valid times and their watermark ``_wm``, whether a row is late, and the new maximum time.

    One row per archive of the batch (at most the files per trigger) is small
    enough to bring to the driver and walk in hour order.
    """
    per_archive = (valid.groupBy("source_file", "archive_hour").agg(F.max(F.unix_micros("event_time")).alias("amax"))
                        .orderBy("archive_hour", "source_file").collect())
    running, marks = prev_max, []
    for r in per_archive:
        marks.append((r.source_file, None if running is None else running - delay))
        running = r.amax if running is None else max(running, r.amax)
    wm = valid.sparkSession.createDataFrame(marks, "source_file string, _wm_micros long")
    tagged = valid.join(F.broadcast(wm), "source_file").withColumn("_wm", F.timestamp_micros("_wm_micros"))
    return tagged, F.col("_wm").isNotNull() & (F.col("event_time") < F.col("_wm")), running


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str,
                  delay_hours: int = 6, k: int = 3) -> None:
    state = f"{out}/state"
    prev = latest_done(state, before=batch_id)
    prev_max = read_number(f"{batch_dir(state, prev)}/max_micros") if prev is not None else None
    delay = delay_hours * MICROS_PER_HOUR

    rows = batch.select(F.col("id").alias("event_id"), "source_file",
                        parse_event_time(F.col("created_at")).alias("event_time"),
                        F.lower("repo.name").alias("repo_name"),
                        archive_hour_index("source_file").alias("archive_hour"))
    valid = rows.where(F.col("event_time").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged, is_late, new_max = mark_late(valid, prev_max, delay)
        tagged.where(is_late).select("event_id", "source_file", "event_time") \
              .write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")

        ontime = tagged.where(~is_late).withColumn("window_start", utc_hour_start("event_time"))
        hours = ontime.groupBy("window_start").agg(F.count(F.lit(1)).alias("events"))
        repos = ontime.groupBy("window_start", "repo_name").agg(F.count(F.lit(1)).alias("events"))
        if prev is not None:
            hours = hours.unionByName(_read(spark, f"{batch_dir(state, prev)}/hours", HOUR_COUNTS))
            repos = repos.unionByName(_read(spark, f"{batch_dir(state, prev)}/open_repos", REPO_COUNTS))
        hours = hours.groupBy("window_start").agg(F.sum("events").cast("long").alias("events"))
        repos = repos.groupBy("window_start", "repo_name").agg(F.sum("events").cast("long").alias("events"))

        here = batch_dir(state, batch_id)
        write_number(f"{here}/max_micros", new_max)
        hours.write.mode("overwrite").parquet(f"{here}/hours")

        if new_max is not None:
            closes = (F.unix_micros("window_start") + MICROS_PER_HOUR) <= F.lit(new_max - delay)
        else:
            closes = F.lit(False)
        repos = repos.withColumn("_closed", closes).persist(StorageLevel.MEMORY_AND_DISK)
        top_k_per_group(repos.where("_closed"), ["window_start"], "repo_name", "events", k) \
            .select("window_start", "rank", "repo_name", "events") \
            .write.mode("overwrite").parquet(f"{out}/top/batch={batch_id}")
        repos.where(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(f"{here}/open_repos")
        repos.unpersist()
        mark_done(state, batch_id)
    finally:
        valid.unpersist()


def run_hourly_stream(spark: SparkSession, incoming: str, out: str, checkpoint: str,
                      files_per_batch: int = 24, delay_hours: int = 6, k: int = 3) -> None:
    """Process every landed archive in ``incoming`` (oldest first) and stop."""
    stream = (spark.readStream.schema(LANDED_EVENT).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(incoming))
    query = (stream.writeStream
                   .foreachBatch(lambda df, bid: process_batch(spark, df, bid, out, delay_hours, k))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    last = latest_done(f"{out}/state")
    if last is None:
        return spark.createDataFrame([], HOUR_COUNTS)
    return _read(spark, f"{batch_dir(out + '/state', last)}/hours", HOUR_COUNTS)


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    last = latest_done(f"{out}/state")
    if last is None:
        return spark.createDataFrame([], LATE_ROWS)
    paths = [f"{out}/late/batch={b}" for b in range(last + 1)]
    return spark.read.schema(LATE_ROWS).parquet(*[p for p in paths if _exists(p)])


def top_repos_hourly(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    last = latest_done(f"{out}/state")
    if last is None:
        return spark.createDataFrame([], TOP_REPOS)
    closed = spark.read.schema(TOP_REPOS).parquet(*[p for p in (f"{out}/top/batch={b}" for b in range(last + 1)) if _exists(p)])
    still_open = _read(spark, f"{batch_dir(out + '/state', last)}/open_repos", REPO_COUNTS)
    tail = top_k_per_group(still_open, ["window_start"], "repo_name", "events", k).select(
        "window_start", "rank", "repo_name", "events")
    return closed.unionByName(tail)


def _exists(path: str) -> bool:
    return is_dir(path)
