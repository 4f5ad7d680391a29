"""Ties, emptied days and far dates that small tables rarely hold."""

import datetime as dt

from hourglass.functions.times import utc_date
from hourglass.operators.activity import new_repos_per_day
from hourglass.plans.lake import Lake
from hourglass.plans.merge import merge_lines_into_silver
from hourglass.plans.silver_build import read_silver
from hourglass.schemas import SILVER_BY_DATE


def test_far_dates_do_not_shift(spark):
    row = spark.sql("SELECT TIMESTAMP '9999-12-30 23:59:59.999999' AS t, TIMESTAMP '1969-12-31 23:00:00' AS u")
    assert tuple(row.select(utc_date("t"), utc_date("u")).first()) == (dt.date(9999, 12, 30), dt.date(1969, 12, 31))


def test_day_whose_only_creation_lacks_an_id_counts_zero(spark):
    created = spark.sql("""SELECT 'CreateEvent' AS type, named_struct('ref_type', 'repository') AS payload,
                           named_struct('id', CAST(NULL AS BIGINT)) AS repo, TIMESTAMP '2025-02-03 00:00:00' AS event_time""")
    assert [tuple(r) for r in new_repos_per_day(created).collect()] == [(dt.date(2025, 2, 3), 0)]


def test_earlier_copy_that_empties_a_day_leaves_one_row(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    values = {"event_id": "1", "event_type": "WatchEvent", "event_time": dt.datetime(2025, 2, 4, 1), "event_date": dt.date(2025, 2, 4)}
    spark.createDataFrame([tuple(values.get(f.name) for f in SILVER_BY_DATE)], SILVER_BY_DATE).write.partitionBy("event_date").parquet(lake.silver)
    # made up: the same event, a day earlier
    batch = spark.createDataFrame([("2025-02-04-2.json", 1, '{"id":"1","type":"WatchEvent","created_at":"2025-02-03T23:00:00Z"}')],
                                  "source_file string, line_no long, line string")
    for _ in range(2):
        merge_lines_into_silver(spark, batch, lake)
        assert [(r.event_id, r.event_date) for r in read_silver(spark, lake.silver).collect()] == [("1", dt.date(2025, 2, 3))]
