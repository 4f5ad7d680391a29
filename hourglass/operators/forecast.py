"""Hourly volume forecast: learn the daily and weekly rhythm, forecast the next
day, and flag hours far from what the rhythm predicts.

Model (all Spark aggregations over hour-sized tables):

* hourly counts of silver, with hours that have no events filled in as 0;
* expected(h) = mean count at h's hour of day x (mean count on h's weekday /
  overall mean), so both the daily and the weekly cycle shape the forecast;
* the spread is the standard deviation of (count - expected) per hour of day;
  bands are expected +- z x spread, and an hour of history outside its band
  is flagged.

The fitted tables have 24 and 7 rows, whatever the data size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.times import MICROS_PER_HOUR, archive_hour_index, hour_index, iso_weekday, utc_hour_of_day
from hourglass.plans.lake import materialize

FORECAST_COLUMNS = ["hour_start", "kind", "events", "expected", "lower", "upper", "is_anomaly"]


def hourly_series(silver: DataFrame, archives: DataFrame) -> DataFrame:
    """Events per UTC hour over the span of the archives, empty hours as 0.

    ``archives`` holds the names of the landed archives in ``source_file``.
    Their first and last hour bound the series, so an outage of any length
    keeps the history before it, and stray times far outside the archives do
    not stretch it.
    """
    counts = silver.groupBy(hour_index("event_time").alias("h")).agg(F.count(F.lit(1)).alias("events"))
    hour = archive_hour_index("source_file")
    span = archives.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi")).where("lo IS NOT NULL")
    hours = span.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    return (hours.join(counts, "h", "left")
                 .select(F.timestamp_micros(F.col("h") * MICROS_PER_HOUR).alias("hour_start"),
                         F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def _calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"hod": utc_hour_of_day("hour_start"), "dow": iso_weekday("hour_start")})


def fit_profile(series: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hour-of-day profile, weekday factors, per-hour spread) from a series."""
    cal = _calendar(series)
    overall = cal.select(F.avg("events")).scalar()
    by_hod = cal.groupBy("hod").agg(F.avg("events").alias("hod_mean"))
    by_dow = cal.groupBy("dow").agg((F.avg("events") / F.greatest(overall, F.lit(1e-9))).alias("dow_factor"))
    fitted = _expected(cal, by_hod, by_dow)
    spread = fitted.groupBy("hod").agg(F.coalesce(F.stddev_samp(F.col("events") - F.col("expected")),
                                                  F.lit(0.0)).alias("spread"))
    return by_hod, by_dow, spread


def _expected(cal: DataFrame, by_hod: DataFrame, by_dow: DataFrame) -> DataFrame:
    # 24- and 7-row tables: broadcasting them is bounded whatever the data size
    return (cal.join(F.broadcast(by_hod), "hod", "left").join(F.broadcast(by_dow), "dow", "left")
               .withColumn("expected", F.coalesce("hod_mean", F.lit(0.0)) * F.coalesce("dow_factor", F.lit(1.0))))


def forecast_next_day(series: DataFrame, horizon_hours: int = 24, z: float = 3.0) -> DataFrame:
    """History with expected values and flags, plus ``horizon_hours`` forecast hours."""
    by_hod, by_dow, spread = fit_profile(series)
    last = series.agg(F.max(F.unix_micros("hour_start")).alias("last"))
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"), "last").select(
        F.timestamp_micros(F.col("last") + F.col("step") * MICROS_PER_HOUR).alias("hour_start"),
        F.lit(None).cast("long").alias("events"))
    rows = (series.withColumn("kind", F.lit("history"))
                  .unionByName(future.withColumn("kind", F.lit("forecast"))))
    scored = _expected(_calendar(rows), by_hod, by_dow).join(F.broadcast(spread), "hod", "left")
    band = F.lit(z) * F.coalesce("spread", F.lit(0.0))
    return (scored.withColumns({"lower": F.greatest(F.col("expected") - band, F.lit(0.0)),
                                "upper": F.col("expected") + band})
                  .withColumn("is_anomaly", F.when(F.col("kind") == "history",
                                                   (F.col("events") < F.col("lower")) | (F.col("events") > F.col("upper")))
                                             .otherwise(F.lit(False)))
                  .select(*FORECAST_COLUMNS))


def hourly_volume_forecast(silver: DataFrame, archives: DataFrame, horizon_hours: int = 24, z: float = 3.0) -> DataFrame:
    """Silver is aggregated once into the hour series, which the fit reads several times."""
    return forecast_next_day(materialize(hourly_series(silver, archives)), horizon_hours, z)

