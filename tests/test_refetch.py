"""Refetched archives against silver built anew from the lines that bronze holds."""

import gzip
import json

import pytest

from hourglass.plans import ingest, refetch
from hourglass.plans.lake import Lake
from hourglass.plans.silver_build import build_silver_from_lines, read_silver
from hourglass.sources.archives import read_bronze_lines
from tests.conftest import rows_of_spark


def publish(folder, archive, events):
    with gzip.open(folder / f"{archive}.json.gz", "wt") as file:
        file.writelines(json.dumps(e) + "\n" if isinstance(e, dict) else e + "\n" for e in events)


def event(number, time, login="a"):
    """A made-up event."""
    return {"id": str(number), "type": "WatchEvent", "actor": {"id": 1, "login": login}, "repo": {"id": 2, "name": "o/r"},
            "created_at": f"2025-02-{time}:00Z"}


@pytest.fixture
def published(tmp_path):
    folder = tmp_path / "published"
    folder.mkdir()
    publish(folder, "2025-02-03-0", [event(1, "03T00:01"), event(2, "03T00:02"), event(3, "03T00:03"), "broken"])
    publish(folder, "2025-02-03-1", [event(1, "03T01:01", "later"), event(4, "04T01:02"), event(2, "03T00:02", "tie")])
    publish(folder, "2025-02-03-2", [event(5, "03T02:00"), "<html>"])
    return folder


def test_refetched_silver_equals_a_rebuild(spark, published, tmp_path):
    lake, base = Lake(str(tmp_path / "lake")), f"file://{published}"
    urls = spark.createDataFrame([(f"{base}/2025-02-03-{h}.json.gz",) for h in range(3)], "url string")
    ingest.fetch_and_land(spark, urls, lake)
    refetch.start_silver(spark, lake)

    def check():
        again = Lake(str(tmp_path / "again"))
        want = build_silver_from_lines(spark, read_bronze_lines(spark, lake.bronze), again)
        assert rows_of_spark(read_silver(spark, lake.silver)) == rows_of_spark(want)
        bad = lambda l: rows_of_spark(spark.read.schema("source_file string, line string").parquet(l.quarantine_lines))
        assert bad(lake) == bad(again)
        return {r.event_id: r.actor_login for r in want.collect()}

    assert check() == {"1": "a", "2": "a", "3": "a", "4": "a", "5": "a"}
    # hour 0 loses all its events but one, hour 2 becomes empty, hour 7 does not exist
    publish(published, "2025-02-03-0", [event(3, "03T00:03", "new")])
    publish(published, "2025-02-03-2", [])
    for _ in range(2):
        status = refetch.refetch_hours(spark, base, ["2025-02-03"], [0, 2, 7], lake)
        assert {r.file_name: r.ok for r in status.collect()} == {"2025-02-03-0.json": True, "2025-02-03-2.json": True, "2025-02-03-7.json": False}
        assert check() == {"1": "later", "2": "tie", "3": "new", "4": "a"}
    publish(published, "2025-02-03-1", [event(6, "09T01:00")])
    refetch.refetch_hours(spark, base, ["2025-02-03"], [1], lake)
    assert check() == {"3": "new", "6": "a"}
