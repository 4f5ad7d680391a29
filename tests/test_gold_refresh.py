"""Refreshed gold equals gold built anew, after batches that add, replace and move events."""

import datetime as dt
import json

import pytest

from hourglass.functions.times import utc_date
from hourglass.operators.gold import GOLD_TABLES
from hourglass.plans import gold_refresh
from hourglass.plans.gold_build import build_gold, read_gold
from hourglass.plans.lake import Lake
from hourglass.plans.silver_build import build_silver_from_events, read_silver
from hourglass.sources.tables import read_archive_lines, read_raw_events
from tests.conftest import data_dir, rows_of_spark


def gold_of(spark, lake):
    return {name: rows_of_spark(read_gold(spark, lake, name)) for name in GOLD_TABLES}


def rebuilt(spark, lake, path):
    build_gold(spark, read_silver(spark, lake.silver), Lake(str(path)))
    return gold_of(spark, Lake(str(path)))


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    build_silver_from_events(spark, read_raw_events(spark, data_dir("sf0.001")), lake)
    gold_refresh.start_gold(spark, lake)
    return lake


def earlier_copies(spark, lake):
    """Made-up copies of stored events, a day or an hour earlier and under other names."""
    silver = read_silver(spark, lake.silver)
    last_day = silver.where("event_id IS NOT NULL").orderBy("event_time", ascending=False).limit(3).collect()
    latest = silver.where("event_id IS NOT NULL AND actor_id IS NOT NULL").orderBy("event_id").limit(40).collect()
    first = min(r.event_date for r in latest)
    # every event of the first day moves to the day before, which empties it
    moved = silver.where(silver.event_date == first).where("event_id IS NOT NULL").collect()
    lines = []
    for k, row in enumerate({r.event_id: r for r in last_day + latest + moved}.values()):
        time = row.event_time - dt.timedelta(days=1, seconds=k)
        lines.append(("2025-02-18-1.json", k, json.dumps({
            "id": row.event_id, "type": row.event_type, "actor": {"id": row.actor_id, "login": f"Renamed{k}"},
            "repo": {"id": row.repo_id, "name": row.repo_name}, "payload": {}, "public": k % 2 == 0,
            "created_at": time.strftime("%Y-%m-%dT%H:%M:%SZ")})))
    return spark.createDataFrame(lines, "source_file string, line_no long, line string")


def test_refresh_equals_a_rebuild_and_a_rerun_changes_nothing(spark, lake, tmp_path):
    for n, batch in enumerate([read_archive_lines(spark, data_dir("sf0.001")), earlier_copies(spark, lake)]):
        gold_refresh.merge_and_refresh(spark, batch, lake)
        found = gold_of(spark, lake)
        assert found == rebuilt(spark, lake, tmp_path / f"again{n}")
        gold_refresh.merge_and_refresh(spark, batch, lake)
        assert gold_of(spark, lake) == found
    silver = read_silver(spark, lake.silver)
    assert silver.where(utc_date("event_time") != silver.event_date).isEmpty()
    assert silver.where("event_time IS NULL").isEmpty()


def test_refresh_recovers_from_an_interrupted_one(spark, lake, tmp_path, monkeypatch):
    batch = read_archive_lines(spark, data_dir("sf0.001"))

    def stop(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(gold_refresh, "refresh_gold", stop)
        with pytest.raises(RuntimeError):
            gold_refresh.merge_and_refresh(spark, batch, lake)
    gold_refresh.merge_and_refresh(spark, batch, lake)
    assert gold_of(spark, lake) == rebuilt(spark, lake, tmp_path / "again")
    assert gold_refresh._interrupted(spark, lake) == []
