"""Streaming view of the download log: per run, successes, failures, interruptions.

Repeated log rows share an attempt id; ``dropDuplicates("attempt_id")`` keeps
seen ids in the state store so a copy is counted once however late it comes.
The per-run counts are a streaming aggregation in update mode; each batch
merges the changed runs into a small result table (one row per run).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.streaming.state import batch_dir, latest_done, mark_done

FETCH_LOG = ("attempt_id long, run_id string, url string, started_at timestamp, finished_at timestamp, "
             "outcome string, http_status int, bytes_fetched long, bytes_written long")
RUN_COUNTS = "run_id string, succeeded long, failed long, interrupted long, total long"


def run_fetch_monitor(spark: SparkSession, incoming: str, out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    log = spark.readStream.schema(FETCH_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(incoming)
    counts = (log.dropDuplicates(["attempt_id"]).groupBy("run_id").agg(
        F.count_if(F.col("outcome") == "ok").alias("succeeded"),
        F.count_if(F.col("outcome").isNotNull() & (F.col("outcome") != "ok")).alias("failed"),
        F.count_if(F.col("outcome").isNull()).alias("interrupted"),
        F.count(F.lit(1)).alias("total")))

    def merge(changed: DataFrame, batch_id: int) -> None:
        prev = latest_done(out, before=batch_id)
        current = changed.select(*[F.col(c) for c in ("run_id", "succeeded", "failed", "interrupted", "total")])
        if prev is not None:
            earlier = spark.read.schema(RUN_COUNTS).parquet(f"{batch_dir(out, prev)}/runs")
            current = current.unionByName(earlier.join(changed.select("run_id"), "run_id", "left_anti"))
        current.write.mode("overwrite").parquet(f"{batch_dir(out, batch_id)}/runs")
        mark_done(out, batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(merge)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_counts(spark: SparkSession, out: str) -> DataFrame:
    last = latest_done(out)
    if last is None:
        return spark.createDataFrame([], RUN_COUNTS)
    return spark.read.schema(RUN_COUNTS).parquet(f"{batch_dir(out, last)}/runs")
