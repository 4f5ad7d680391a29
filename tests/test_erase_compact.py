"""Erased accounts leave every layer as if built without them; compaction changes files only."""

import json
import os

import pytest

from hourglass.operators.gold import GOLD_TABLES
from hourglass.plans.bronze import land_bronze
from hourglass.plans.erase import erase_accounts
from hourglass.plans.gold_build import build_gold, read_gold
from hourglass.plans.lake import Lake
from hourglass.plans.refetch import start_silver
from hourglass.plans.silver_build import build_silver_from_events, build_silver_from_lines, read_silver
from hourglass.schemas import EVENT_COPY
from hourglass.sources.archives import read_bronze_lines
from hourglass.sources.tables import read_raw_events
from tests.conftest import data_dir, rows_of_spark


def event(number, actor, time="03T00:01:00Z", **more):
    """A made-up event."""
    return json.dumps({"id": number, "type": "WatchEvent", "actor": {"id": actor, "login": f"user{actor}"},
                       "repo": {"id": 2, "name": "o/r"}, "created_at": f"2025-02-{time}"} | more)


LINES = {
    "2025-02-03-0.json": [
        event("1", 10), event("2", 11), "", " " + event("3", "10"), event("4", 110), event(None, 10, "02T00:00:00Z"),
        '{"id": "5", "actor": {"id": 10, "log', "seen 10,11", "seen 110 and 010", event("6", 10, "no time"), event("7", 12, "no time")],
    "2025-02-03-1.json": [event("1", 12, "03T01:00:00Z"), event(None, 12, "05T00:00:00Z"), event("8", 12, note=10)],
    "2025-02-03-2.json": [event("9", 10, "09T00:00:00Z")],
}


def layers(spark, lake):
    texts = {name: rows_of_spark(spark.read.schema("source_file string, line_no long, line string").parquet(path))
             for name, path in [("bad", lake.quarantine_lines)]}
    timeless = {"timeless": rows_of_spark(spark.read.parquet(lake.quarantine_events)), "silver": rows_of_spark(read_silver(spark, lake.silver))}
    return texts | timeless | {name: rows_of_spark(read_gold(spark, lake, name)) for name in GOLD_TABLES}


def stored_bytes(root):
    return b"".join(open(os.path.join(at, f), "rb").read() for at, _, files in os.walk(root) for f in files)


def built(spark, lake):
    build_gold(spark, build_silver_from_lines(spark, read_bronze_lines(spark, lake.bronze), lake), lake)


def test_erasure_equals_a_rebuild_from_the_lines_left(spark, tmp_path):
    lake, again = Lake(str(tmp_path / "lake")), Lake(str(tmp_path / "again"))
    rows = [(archive, n, line) for archive, lines in LINES.items() for n, line in enumerate(lines, 1)]
    land_bronze(spark.createDataFrame(rows, "source_file string, line_no long, line string"), lake.bronze)
    built(spark, lake)
    gone = {("2025-02-03-0.json", n) for n in (1, 4, 6, 7, 8, 10)} | {("2025-02-03-2.json", 1)}
    left = [(archive, line) for archive, n, line in rows if (archive, n) not in gone]
    for accounts in ([10, 999], [10]):
        erase_accounts(spark, spark.createDataFrame([(a,) for a in accounts], "actor_id long"), lake)
        found = read_bronze_lines(spark, lake.bronze).orderBy("source_file", "line_no").collect()
        assert [(r.source_file, r.line) for r in found] == left
        land_bronze(read_bronze_lines(spark, lake.bronze), again.bronze)
        built(spark, again)
        assert layers(spark, lake) == layers(spark, again)
    assert {r.event_id: r.actor_id for r in read_silver(spark, lake.silver).collect()} == {"1": 12, "2": 11, "4": 110, None: 12, "8": 12}
    assert b"user10\"" not in stored_bytes(lake.root)


def test_erasure_reaches_the_copies_kept_for_later_refetches(spark, tmp_path):
    lake, again = Lake(str(tmp_path / "lake")), Lake(str(tmp_path / "again"))
    rows = [(archive, n, line) for archive, lines in LINES.items() for n, line in enumerate(lines, 1)]
    land_bronze(spark.createDataFrame(rows, "source_file string, line_no long, line string"), lake.bronze)
    start_silver(spark, lake)
    erase_accounts(spark, spark.createDataFrame([(10,)], "actor_id long"), lake)
    land_bronze(read_bronze_lines(spark, lake.bronze), again.bronze)
    start_silver(spark, again)
    copies = [rows_of_spark(spark.read.schema(EVENT_COPY).parquet(at.copies)) for at in (lake, again)]
    assert copies[0] == copies[1] and len(copies[0]) == 5


@pytest.fixture
def scattered(spark, tmp_path):
    """Silver in which every day has many small files."""
    lake = Lake(str(tmp_path / "lake"))
    silver = build_silver_from_events(spark, read_raw_events(spark, data_dir("sf0.001")), Lake(str(tmp_path / "source")))
    silver.repartition(6).write.partitionBy("event_date").parquet(lake.silver)
    return lake


def data_files_of(lake):
    return sorted(os.path.join(at, f) for at, _, files in os.walk(lake.silver) for f in files if f.endswith(".parquet"))
