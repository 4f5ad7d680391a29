"""Streaming silver ingest on made-up archives, stopped and restarted.

The archives and events are made up for the test: a copy of an event in a
later archive, events without an id in two archives, bad lines and an event
whose time is junk.  The streamed silver must equal the batch build.
"""

import json
import os
import time

import pytest

from hourglass.plans.lake import new_run_root
from hourglass.plans.silver_build import silver_from_lines
from hourglass.streaming.ingest import read_streamed_silver, run_silver_ingest


def ev(i, t, login="Ana"):
    return json.dumps({"id": i, "type": "WatchEvent", "actor": {"id": 1, "login": login},
                       "repo": {"id": 7, "name": "Org/Repo"}, "public": True, "created_at": t})


ARCHIVES = [
    ("2025-02-03-0.json", [ev("1", "2025-02-03T00:05:00Z"), ev(None, "2025-02-03T00:30:00Z", "Late"),
                           "<html>oops</html>", ""]),
    ("2025-02-03-1.json", [ev("1", "2025-02-03T00:05:00Z"), ev("2", "junk"), ev(None, "2025-02-03T00:10:00Z", "Early"),
                           '{"id":"3","type":']),
    ("2025-02-03-2.json", [ev("2", "2025-02-03T02:00:00Z"), ev("4", "2025-02-03T02:01:00Z", "ANA"),
                           ev("5", "2025-02-03T02:05:00Z", "second"), ev("5", "2025-02-03T02:01:00Z", "first")]),
    # copies that differ from those before them: the first in time stays, across a day's end as well
    ("2025-02-03-3.json", [ev("4", "2025-02-02T23:59:00Z", "Earlier"), ev("5", "2025-02-03T02:03:00Z", "third")]),
]


def land(spark, folder, archives, start):
    os.makedirs(folder, exist_ok=True)
    for k, (name, lines) in enumerate(archives):
        rows = [(name, n + 1, line) for n, line in enumerate(lines)]
        tmp = os.path.join(folder, "_" + name)
        spark.createDataFrame(rows, "source_file string, line_no long, line string").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(folder, name + ".parquet")
        os.rename(os.path.join(tmp, part), target)
        os.utime(target, (start + k, start + k))


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_restarted_stream_equals_batch_build(spark, tmp_path, files_per_batch):
    incoming = str(tmp_path / "incoming")
    out, ckpt = new_run_root(spark, "t-ingest"), new_run_root(spark, "t-ingest-ckpt")
    start = time.time() - 100
    land(spark, incoming, ARCHIVES[:1], start)
    run_silver_ingest(spark, incoming, out, ckpt, files_per_batch=files_per_batch)
    land(spark, incoming, ARCHIVES[1:], start + 10)
    run_silver_ingest(spark, incoming, out, ckpt, files_per_batch=files_per_batch)
    streamed = read_streamed_silver(spark, out)

    rows = [(name, n + 1, line) for name, lines in ARCHIVES for n, line in enumerate(lines)]
    batch = silver_from_lines(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
    got = {r.event_id: r.actor_login for r in streamed.collect()}
    assert got == {"1": "ana", "2": "ana", "4": "earlier", "5": "first", None: "early"}
    quarantined = spark.read.parquet(f"{out}/quarantine_lines").count()
    assert quarantined == 2
