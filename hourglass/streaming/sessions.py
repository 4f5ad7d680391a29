"""Accounts' working sessions, each written once when it can no longer grow.

Late rows are told by the same watermark as in the hourly counts (see
``hourglass.streaming.hourly``).  A session is closed when the watermark has passed
its last event by more than the gap, since no row on time can join it then.  The
state holds only the rows of open sessions.  Outputs and state are written per
batch id, so a batch that is replayed writes the same folders again, and how
archives fall into batches does not matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.times import MICROS_PER_HOUR, archive_hour_index, parse_event_time
from hourglass.operators.sequence import session_rows
from hourglass.plans.lake import materialize
from hourglass.schemas import LANDED_EVENT
from hourglass.streaming.hourly import mark_late
from hourglass.streaming.state import batch_dir, latest_done, mark_done, read_number, write_number

OPEN_ROWS = "actor_id long, event_time timestamp, event_id string"
SESSIONS = "actor_id long, session_start timestamp, session_end timestamp, events long"


def _summaries(rows: DataFrame) -> DataFrame:
    """One row per session; repeated deliveries of an event count once and events without id do not."""
    return rows.groupBy("actor_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count_distinct("event_id").alias("events"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, gap_seconds: int = 1800,
                  delay_hours: int = 6) -> None:
    state, delay = f"{out}/state", delay_hours * MICROS_PER_HOUR
    before, here = latest_done(state, before=batch_id), batch_dir(state, batch_id)
    prev_max = read_number(f"{batch_dir(state, before)}/max_micros") if before is not None else None
    valid = materialize(batch.select(F.col("actor.id").alias("actor_id"), parse_event_time("created_at").alias("event_time"),
                                     F.col("id").alias("event_id"), "source_file", archive_hour_index("source_file").alias("archive_hour"))
                             .where("event_time IS NOT NULL"))
    tagged, is_late, new_max = mark_late(valid, prev_max, delay)
    rows = tagged.where(~is_late & F.col("actor_id").isNotNull()).select("actor_id", "event_time", "event_id")
    if before is not None:
        rows = rows.unionByName(spark.read.schema(OPEN_ROWS).parquet(f"{batch_dir(state, before)}/open"))
    placed = materialize(session_rows(rows.distinct(), "actor_id", "event_time", gap_seconds))
    found = _summaries(placed)
    # without a valid time so far there are no rows either
    ended = F.unix_micros("session_end") < F.lit((new_max or 0) - delay - gap_seconds * 1_000_000)
    closed = materialize(found.where(ended))
    closed.write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")
    (placed.join(closed, ["actor_id", "session_start"], "left_anti").select("actor_id", "event_time", "event_id")
           .write.mode("overwrite").parquet(f"{here}/open"))
    write_number(f"{here}/max_micros", new_max)
    mark_done(state, batch_id)


def run_session_stream(spark: SparkSession, incoming: str, out: str, checkpoint: str, files_per_batch: int = 24,
                       gap_seconds: int = 1800, delay_hours: int = 6) -> None:
    """Process every landed archive in ``incoming`` that is new (oldest first) and stop."""
    (spark.readStream.schema(LANDED_EVENT).option("maxFilesPerTrigger", files_per_batch).parquet(incoming).writeStream
          .foreachBatch(lambda batch, n: process_batch(spark, batch, n, out, gap_seconds, delay_hours))
          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions written so far."""
    last = latest_done(f"{out}/state")
    if last is None:
        return spark.createDataFrame([], SESSIONS)
    # a batch that stopped before its end has written a folder that does not count yet
    return spark.read.schema(SESSIONS + ", batch long").parquet(f"{out}/closed").where(F.col("batch") <= last).drop("batch")


def all_sessions(spark: SparkSession, out: str, gap_seconds: int = 1800) -> DataFrame:
    """The sessions written so far and those still open, as if the stream ended here."""
    last = latest_done(f"{out}/state")
    if last is None:
        return closed_sessions(spark, out)
    rows = spark.read.schema(OPEN_ROWS).parquet(f"{batch_dir(out + '/state', last)}/open")
    still_open = _summaries(session_rows(rows, "actor_id", "event_time", gap_seconds))
    return closed_sessions(spark, out).unionByName(still_open.select(*closed_sessions(spark, out).columns))
