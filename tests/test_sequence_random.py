"""Bucketed per-key scans equal a plain per-key walk on random rows.

Buckets are ten minutes wide here, so sessions and name runs cross many
bucket edges, including buckets with no session start at all.
"""

import datetime as dt
import random


from hourglass.operators.sequence import sessions, value_history

BUCKET = 600_000_000  # ten minutes in microseconds


def random_rows(seed, n=400):
    rng = random.Random(seed)
    base = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        actor = rng.choice([1, 2, 3, 4, None])
        # bursts and long pauses, and some equal times
        minute = rng.choice([rng.randint(0, 240), rng.randint(0, 20) * 45, 100])
        ts = base + dt.timedelta(minutes=minute, seconds=rng.choice([0, 0, 30]))
        name = rng.choice(["a", "b", None, "a"])
        rows.append((f"e{i:04d}", actor, ts, name))
    return rows


def brute_sessions(rows, gap):
    out = {}
    by = {}
    for _, a, ts, _ in rows:
        if a is not None:
            by.setdefault(a, []).append(ts)
    for a, times in by.items():
        times.sort()
        start = prev = times[0]
        count = 0
        for t in times:
            if (t - prev).total_seconds() > gap:
                out[(a, start)] = (prev, count)
                start, count = t, 0
            prev = t
            count += 1
        out[(a, start)] = (prev, count)
    return out


def brute_history(rows):
    by = {}
    for eid, a, ts, name in rows:
        if a is not None:
            by.setdefault(a, []).append((ts, eid, name))
    out = []
    for a, items in by.items():
        items.sort()
        versions = []
        for i, (ts, eid, name) in enumerate(items):
            if i == 0 or items[i - 1][2] != name:
                versions.append((name, ts))
        for j, (name, start) in enumerate(versions):
            end = versions[j + 1][1] if j + 1 < len(versions) else None
            out.append((a, name, start, end, end is None))
    return sorted(out, key=repr)


def to_utc(t):
    return None if t is None else t.replace(tzinfo=dt.timezone.utc)


def test_sessions_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, "event_id string, actor_id long, event_time timestamp, actor_login string")
        got = {(r.actor_id, to_utc(r.session_start)): (to_utc(r.session_end), r.events)
               for r in sessions(df, "actor_id", "event_time", 1800, BUCKET).collect()}
        assert got == brute_sessions(rows, 1800)


def test_history_matches_brute_force(spark):
    for seed in (4, 5, 6):
        rows = random_rows(seed)
        df = spark.createDataFrame(rows, "event_id string, actor_id long, event_time timestamp, actor_login string")
        got = sorted(((r.actor_id, r.actor_login, to_utc(r.valid_from), to_utc(r.valid_to), r.is_current)
                      for r in value_history(df, "actor_id", "actor_login", "event_time", "event_id", BUCKET).collect()),
                     key=repr)
        assert got == brute_history(rows)
