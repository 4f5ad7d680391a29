"""Merging a batch of events into a stored table."""

import os

from pyspark.sql import functions as F

from hourglass.plans.lake import temporary_checkpoints
from hourglass.plans.merge import upsert_events


def events(spark, ids, time):
    """Made-up events with long texts that do not compress."""
    text = F.concat(*(F.sha2(F.concat("event_id", F.lit(f" {n}")), 512) for n in range(100)))
    return (spark.createDataFrame([(str(i),) for i in ids], "event_id string")
                 .select("event_id", F.lit(time).cast("timestamp").alias("event_time"), text.alias("text"), F.lit(time).cast("date").alias("event_date")))


def test_whole_events_are_copied_once_before_they_are_stored(spark, tmp_path):
    path, size = str(tmp_path / "events"), 300 * 100 * 128
    upsert_events(events(spark, range(200), "2025-02-03 10:00:00"), path, ["event_time"])
    with temporary_checkpoints(spark):
        upsert_events(events(spark, range(150, 450), "2025-02-03 11:00:00"), path, ["event_time"])
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        copied = sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)
    assert 0.5 * size < copied < 1.5 * size
    upsert_events(events(spark, range(440, 460), "2025-02-02 11:00:00"), path, ["event_time"])
    found = {int(r.event_id): r.event_time.day * 100 + r.event_time.hour for r in spark.read.parquet(path).collect()}
    assert found == {i: 310 if i < 200 else 311 if i < 440 else 211 for i in range(460)}
