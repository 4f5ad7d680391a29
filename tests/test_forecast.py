"""The hourly forecast beats a flat mean on a held-out day, and flags are sane."""

from pyspark.sql import functions as F

from hourglass import jobs
from hourglass.operators import forecast, silver
from hourglass.sources.tables import read_raw_events
from tests.conftest import data_dir


def test_held_out_day_beats_flat_mean(spark):
    raw = read_raw_events(spark, data_dir("sf0.1"))
    series = forecast.hourly_series(silver.clean_events(raw), raw).cache()
    last = series.agg(F.max("hour_start")).first()[0]
    cut = series.where(F.col("hour_start") <= F.lit(last) - F.expr("INTERVAL 24 HOURS"))
    held = {r.hour_start: r.events for r in series.where(F.col("hour_start") > F.lit(last) - F.expr("INTERVAL 24 HOURS")).collect()}
    pred = {r.hour_start: r.expected for r in forecast.forecast_next_day(cut).where("kind = 'forecast'").collect()}
    assert set(pred) == set(held)
    mean = cut.agg(F.avg("events")).first()[0]
    err_model = sum(abs(pred[h] - held[h]) for h in held)
    err_flat = sum(abs(mean - held[h]) for h in held)
    assert err_model < err_flat


def test_forecast_shape(spark):
    out = jobs.hourly_volume_forecast(spark, data_dir())
    rows = out.collect()
    fc = [r for r in rows if r.kind == "forecast"]
    hist = [r for r in rows if r.kind == "history"]
    assert len(fc) == 24 and all(r.events is None and r.lower <= r.expected <= r.upper for r in fc)
    total = silver.clean_events(read_raw_events(spark, data_dir())).where("event_time >= '2025-01-01'").count()
    assert sum(r.events for r in hist) == total
    assert sum(r.is_anomaly for r in hist) < 0.05 * len(hist)


def test_outage_and_stray_times_keep_all_history(spark):
    # made up: two hours, an outage of four days, one more hour, and one event far in the future
    archives = spark.createDataFrame([("2025-02-03-0.json",), ("2025-02-03-1.json",), ("2025-02-07-5.json",)], "source_file string")
    times = ["2025-02-03 00:10:00", "2025-02-03 01:10:00", "2025-02-07 05:10:00", "2031-01-01 00:00:00"]
    events = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("CAST(t AS TIMESTAMP) AS event_time")
    rows = forecast.hourly_series(events, archives).collect()
    assert len(rows) == 4 * 24 + 6 and sum(r.events for r in rows) == 3
