"""Streamed sessions on made-up archives: other batches, restarts and repeated deliveries change nothing."""

import datetime as dt
import os
import random

from hourglass.schemas import LANDED_EVENT
from hourglass.streaming.sessions import all_sessions, closed_sessions, run_session_stream

START = dt.datetime(2025, 2, 3)


def archives():
    """Twenty hourly archives, with late, repeated and unusable rows."""
    rng, found, sent = random.Random(6), [], []
    for hour in range(20):
        rows = []
        for n in range(25):
            time = START + dt.timedelta(hours=hour, minutes=rng.randrange(60)) - dt.timedelta(hours=rng.choice([0, 0, 0, 1, 5, 9]))
            rows.append((f"{hour}-{n}" if n else None, rng.choice([1, 1, 1, 2, 3, None]), None if n == 5 else time))
        sent += rows
        found.append(rows + rng.choices(sent, k=5))
    return found


def by_hand(found, gap=dt.timedelta(minutes=30)):
    latest, kept = None, set()
    for rows in found:
        kept |= {(a, t, i) for i, a, t in rows if a and t and (latest is None or t >= latest - dt.timedelta(hours=6))}
        latest = max(t for _, _, t in [*rows, (0, 0, latest)] if t)
    sessions = []
    for actor, time, number in sorted(kept, key=lambda r: (r[0], r[1], r[2] or "")):
        if not sessions or sessions[-1][0] != actor or time - sessions[-1][2] > gap:
            sessions.append([actor, time, time, set()])
        sessions[-1][2] = time
        sessions[-1][3] |= {number} - {None}
    return sorted((a, s, e, len(ids)) for a, s, e, ids in sessions)


def test_sessions_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    found, incoming, out = archives(), tmp_path / "incoming", str(tmp_path / "out")
    incoming.mkdir()
    for part, files_per_batch in ((range(7), 3), (range(7, 20), 5)):
        for hour in part:
            rows = [(i, "PushEvent", (a, None, None, None), (1, None, None), None, True, t and t.strftime("%Y-%m-%dT%H:%M:%SZ"), None, f"2025-02-03-{hour}.json")
                    for i, a, t in found[hour]]
            staged = str(tmp_path / f"hour{hour}")
            spark.createDataFrame(rows, LANDED_EVENT).coalesce(1).write.parquet(staged)
            file = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
            os.rename(f"{staged}/{file}", incoming / f"{hour}.parquet")
            os.utime(incoming / f"{hour}.parquet", (1_700_000_000 + hour,) * 2)
        run_session_stream(spark, str(incoming), out, str(tmp_path / "checkpoint"), files_per_batch)
        rows = lambda df: sorted(map(tuple, df.collect()))
        closed, want = rows(closed_sessions(spark, out)), by_hand(found[:part[-1] + 1])
        assert rows(all_sessions(spark, out)) == want
        assert closed and set(closed) < set(want)
