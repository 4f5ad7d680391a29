"""Streaming silver: events deduplicated by id as archives land, exactly once.

Each micro-batch is reduced to the first copy of every id and merged into the
stored table, which serves as the memory of ids seen: an id that is stored
already is not written again, unless a later archive brings a copy that the
batch build would prefer, which then replaces it.  So the table does not depend
on how archives fall into batches.  Spark's checkpoint keeps the archives read;
a batch replayed after a failure finds its rows stored and changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.times import archive_hour_index, utc_date
from hourglass.operators.silver import drop_null_time, flatten_events_typed, keep_first_per_key, normalize_names
from hourglass.plans.lake import materialize
from hourglass.plans.merge import read_stored_events, upsert_events
from hourglass.schemas import ARCHIVE_LINE, FLAT_COLUMNS, LANDED_EVENT, SILVER_BY_DATE
from hourglass.sources.lines import bad_lines_of, events_of, parse_lines_once


def _first_copies(raw: DataFrame, order: list[str]) -> DataFrame:
    """Cleaned events, one per id: the first in ``order``, whose columns are kept."""
    rows = (flatten_events_typed(raw, keep=tuple(c for c in order if c in raw.columns))
            .transform(drop_null_time).transform(normalize_names).withColumn("event_date", utc_date("event_time")))
    if "archive_hour" in order:
        rows = rows.withColumn("archive_hour", archive_hour_index("source_file"))
    return keep_first_per_key(rows, "event_id", [F.col(c).asc() for c in order])


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start().awaitTermination())


def run_silver_ingest(spark: SparkSession, incoming: str, out: str, checkpoint: str,
                      files_per_batch: int = 24) -> None:
    """Take every landed line archive not yet processed into silver, then stop.

    ``incoming`` holds archive-line files (source_file, line_no, line); files
    are taken oldest first.  Rerunning with the same checkpoint resumes where
    the last run stopped.  Bad lines go to ``<out>/quarantine_lines``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_lines_once(batch))
        bad_lines_of(parsed).write.mode("overwrite").parquet(f"{out}/quarantine_lines/batch={batch_id}")
        order = ["event_time", "source_file", "line_no"]
        upsert_events(_first_copies(events_of(parsed), order), f"{out}/events", order)

    _run(spark.readStream.schema(ARCHIVE_LINE).option("maxFilesPerTrigger", files_per_batch).parquet(incoming),
         process, checkpoint)


def run_event_dedup(spark: SparkSession, incoming: str, out: str, checkpoint: str,
                    files_per_batch: int = 96) -> None:
    """Deduplicate landed nested events by id, then stop.

    The copy from the earliest archive stays; within it, that of the earliest time.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        order = ["archive_hour", "event_time", "source_file"]
        upsert_events(_first_copies(batch, order), f"{out}/events", order)

    _run(spark.readStream.schema(LANDED_EVENT).option("maxFilesPerTrigger", files_per_batch).parquet(incoming),
         process, checkpoint)


def read_streamed_silver(spark: SparkSession, out: str, with_date: bool = True) -> DataFrame:
    """The events stored so far, each id once."""
    columns = SILVER_BY_DATE.fieldNames() if with_date else FLAT_COLUMNS
    return read_stored_events(spark, f"{out}/events", SILVER_BY_DATE).select(*columns)
