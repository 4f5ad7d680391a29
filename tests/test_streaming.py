"""Watermarked hourly counts on hand-made archives, one or many per batch.

The archives and events are made up for the test.  Each archive is one
Parquet file whose modification time follows its hour, as files arrive in a
landing folder.
"""

import datetime as dt
import os
import time

import pytest

from hourglass.plans.lake import new_run_root
from hourglass.schemas import LANDED_EVENT
from hourglass.streaming import hourly

ARCHIVES = {
    "2025-02-03-0.json": ["2025-02-03T00:10:00Z", "2025-02-03T00:50:00Z"],
    "2025-02-03-7.json": ["2025-02-03T07:10:00Z", "junk"],
    # watermark here: 07:10 - 6h = 01:10; 01:10 is on time, 01:09 and 00:20 are late
    "2025-02-03-8.json": ["2025-02-03T01:10:00Z", "2025-02-03T01:09:59Z", "2025-02-03T00:20:00Z",
                          "2025-02-03T08:05:00+01:00"],
    # watermark here: 07:10 - 6h = 01:10 still (08:05+01:00 is 07:05)
    "2025-02-03-9.json": ["2025-02-03T01:30:00Z", "2025-02-03T09:00:00Z"],
}


def stage(spark, folder):
    os.makedirs(folder)
    base = time.time() - 100
    for i, (name, times) in enumerate(ARCHIVES.items()):
        rows = [(f"{name}-{j}", "WatchEvent", (1, "a", "a", None), (7, "Org/Repo", None),
                 (None,) * 8 + (None,), True, t, None, name) for j, t in enumerate(times)]
        path = os.path.join(folder, f"{i:02d}.parquet")
        spark.createDataFrame(rows, LANDED_EVENT).coalesce(1).write.parquet(path + ".d")
        part = [f for f in os.listdir(path + ".d") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + ".d", part), path)
        os.utime(path, (base + i, base + i))


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_watermark_rule(spark, tmp_path, files_per_batch):
    landing = str(tmp_path / "landing")
    stage(spark, landing)
    out, ckpt = new_run_root(spark, "t-hourly"), new_run_root(spark, "t-hourly-ckpt")
    hourly.run_hourly_stream(spark, landing, out, ckpt, files_per_batch=files_per_batch)
    utc = dt.timezone.utc
    late = sorted(r.event_time.replace(tzinfo=utc) for r in hourly.late_rows(spark, out).collect())
    assert late == [dt.datetime(2025, 2, 3, 0, 20, tzinfo=utc), dt.datetime(2025, 2, 3, 1, 9, 59, tzinfo=utc)]
    counts = {r.window_start.replace(tzinfo=utc).hour: r.events for r in hourly.hourly_counts(spark, out).collect()}
    assert counts == {0: 2, 1: 2, 7: 2, 9: 1}
    top = [(r.window_start.replace(tzinfo=utc).hour, r.rank, r.repo_name, r.events)
           for r in hourly.top_repos_hourly(spark, out).collect()]
    assert sorted(top) == [(0, 1, "org/repo", 2), (1, 1, "org/repo", 2), (7, 1, "org/repo", 2), (9, 1, "org/repo", 1)]
