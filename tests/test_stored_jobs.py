"""Jobs that store layers: results, reruns, partitioning and round trips."""

import glob
import os


from hourglass import jobs
from hourglass.operators import gold, silver
from hourglass.plans import gold_build, merge, silver_build, storage
from hourglass.plans.lake import Lake, new_run_root
from hourglass.sources.tables import read_archive_lines, read_raw_events
from tests.conftest import assert_same_rows, data_dir


def test_silver_from_events_matches_sql_and_rerun_replaces(spark, duck):
    lake = Lake(new_run_root(spark, "t-silver"))
    raw = read_raw_events(spark, data_dir())
    first = silver_build.build_silver_from_events(spark, raw, lake)
    assert_same_rows(first, duck, silver_build.SILVER_BUILD_FROM_EVENTS_SQL)
    n = first.count()
    days = first.select("event_date").distinct().count()
    again = silver_build.build_silver_from_events(spark, raw, lake)
    assert again.count() == n
    folders = [os.path.basename(p) for p in glob.glob(lake.silver.replace("file:", "") + "/event_date=*")]
    assert len(folders) == days
    quarantined = spark.read.parquet(lake.quarantine_events).count()
    flat_valid = jobs.drop_null_time(spark, data_dir()).count()
    assert quarantined + flat_valid == raw.count()


def test_silver_from_lines_matches_sql(spark, duck):
    assert_same_rows(jobs.silver_build_from_lines(spark, data_dir()), duck, silver_build.SILVER_BUILD_FROM_LINES_SQL)


def test_gold_build_counts_match_queries_and_rerun(spark):
    lake = Lake(new_run_root(spark, "t-gold"))
    stored = silver_build.build_silver_from_events(spark, read_raw_events(spark, data_dir()), lake)
    first = {r.table_name: r.row_count for r in gold_build.build_gold(spark, stored, lake).collect()}
    assert list(first) == gold.GOLD_TABLES
    s = silver.clean_events(read_raw_events(spark, data_dir()))
    expected = {name: df.count() for name, df in gold.gold_tables(s).items()}
    assert first == expected
    again = {r.table_name: r.row_count for r in gold_build.build_gold(spark, stored, lake).collect()}
    assert again == first


def test_merge_equals_cleaning_the_union_and_is_idempotent(spark, duck):
    lake = Lake(new_run_root(spark, "t-merge"))
    raw = read_raw_events(spark, data_dir())
    lines = read_archive_lines(spark, data_dir())
    silver_build.build_silver_from_events(spark, raw, lake)
    merged = merge.merge_lines_into_silver(spark, lines, lake)
    assert_same_rows(merged, duck, merge.SILVER_INCREMENTAL_MERGE_SQL)
    files_before = sorted(glob.glob(lake.silver.replace("file:", "") + "/*/*.parquet"))
    quarantined = spark.read.parquet(lake.quarantine_lines).count()
    again = merge.merge_lines_into_silver(spark, lines, lake)
    assert again.count() == merged.count()
    assert sorted(glob.glob(lake.silver.replace("file:", "") + "/*/*.parquet")) == files_before
    assert spark.read.parquet(lake.quarantine_lines).count() == quarantined


def test_json_export_round_trip_single_file(spark):
    s = silver.clean_events(read_raw_events(spark, data_dir()))
    out = new_run_root(spark, "t-json")
    storage.export_json(s, out, single_file=True)
    storage.export_json(s, out, single_file=True)
    parts = [p for p in os.listdir(out.replace("file:", "")) if p.startswith("part-")]
    assert len(parts) == 1
    back = storage.read_json_lines(spark, out)
    assert back.exceptAll(s).isEmpty() and s.exceptAll(back).isEmpty()


def test_parquet_round_trip_overwrites(spark):
    s = silver.clean_events(read_raw_events(spark, data_dir()))
    out = new_run_root(spark, "t-parquet")
    storage.parquet_round_trip(spark, s, out, {"compression": "zstd"})
    back = storage.parquet_round_trip(spark, s, out, {"compression": "zstd"})
    assert back.count() == s.count()
    assert back.exceptAll(s).isEmpty() and s.exceptAll(back).isEmpty()


def test_export_refuses_a_folder_inside_its_input(spark, tmp_path):
    src = str(tmp_path / "in")
    spark.range(3).write.parquet(src)
    df = spark.read.parquet(src)
    try:
        storage.export_json(df, src + "/export")
        raise AssertionError("expected ValueError")
    except ValueError:
        pass
