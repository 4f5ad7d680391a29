"""Weekly and monthly active accounts from stored daily summaries.

Accounts cannot be added up over days, since one account may be active on
several.  Each day is stored as a sketch of its accounts, a few kilobytes that
estimate how many they are.  Sketches of several days merge into that of their
union, so a new day needs the stored summaries and its own events only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.times import utc_date

# 2^14 cells: a standard error under 1 %.
SKETCH_SIZE = 14
DAILY_ACTORS = "actors binary, event_date date"
WINDOWS = {"actors_7d": 7, "actors_28d": 28}


def store_daily_actors(silver: DataFrame, path: str) -> None:
    """Summarise the days that ``silver`` holds, in place of earlier summaries of those days.

    To add a day, pass that day's events; other stored days stay.
    """
    dated = silver if "event_date" in silver.columns else silver.withColumn("event_date", utc_date("event_time"))
    (dated.groupBy("event_date").agg(F.hll_sketch_agg("actor_id", SKETCH_SIZE).alias("actors"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def rolling_active_actors(spark: SparkSession, path: str) -> DataFrame:
    """Per summarised day: estimates of the accounts active in the 7 and 28 days up to it."""
    days = spark.read.schema(DAILY_ACTORS).parquet(path)
    ahead = days.select("actors", F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS.values()) - 1))).alias("ahead"), "event_date")
    reached = ahead.select("actors", "ahead", F.date_add("event_date", F.col("ahead")).alias("event_date"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < length, F.col("actors")))).alias(name) for name, length in WINDOWS.items()]
    return reached.join(days.select("event_date"), "event_date", "left_semi").groupBy("event_date").agg(*merged)
