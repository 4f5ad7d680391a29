"""Cleaning random raw rows equals a plain Python reading of the rule:
valid time first, then one row per id (earliest time, then smallest archive),
names lower-cased.  Rows are made up for the test."""

import random

from hourglass.operators.silver import clean_events
from hourglass.schemas import LANDED_EVENT
from tests.test_time_rule_property import reference

TIMES = ["2025-02-03T10:00:00Z", "2025-02-03T09:59:59Z", "2025-02-03T11:00:00+01:00", "junk", None, "",
         "2025-02-03 10:00:00", "2025-02-03T10:00:00.5Z", " 2025-02-03T10:00:00Z"]


def random_raw(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        i = rng.choice([None, "1", "2", "3", "4", "5", "10", "2 "])
        login = rng.choice(["Ana", "ANA", "bo", None, "Ünal"])
        rows.append((i, rng.choice(["PushEvent", "WatchEvent", None]), (7, login, login, None),
                     (9, rng.choice(["Org/X", "org/x", None]), None), (None,) * 9,
                     rng.choice([True, False, None]), rng.choice(TIMES), None,
                     rng.choice(["2025-02-03-10.json", "2025-02-03-11.json", "2025-02-03-9.json"])))
    return rows


def brute(rows):
    best = {}
    for r in rows:
        t = reference(r[6])
        if t is None:
            continue
        key = (t, r[8])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    out = {}
    for i, (key, r) in best.items():
        login = r[2][1]
        name = r[3][1]
        out[i] = (key[0], login.lower() if login else None, name.lower() if name else None, r[5])
    return out


def test_cleaning_matches_brute_force(spark):
    from pyspark.sql import functions as F
    for seed in (11, 12, 13):
        rows = random_raw(seed)
        got = {r.event_id: (r.m, r.actor_login, r.repo_name, r.is_public) for r in
               clean_events(spark.createDataFrame(rows, LANDED_EVENT))
               .select("event_id", F.unix_micros("event_time").alias("m"), "actor_login", "repo_name", "is_public")
               .collect()}
        want = brute(rows)
        assert set(got) == set(want)
        # rows tied on (time, archive) may differ in other fields; compare the time always
        for i in want:
            assert got[i][0] == want[i][0]
        ties = {i for i in want if sum(1 for r in rows if r[0] == i and reference(r[6]) == want[i][0]
                                       and r[8] == min(x[8] for x in rows if x[0] == i and reference(x[6]) == want[i][0])) > 1}
        for i in set(want) - ties:
            assert got[i] == want[i], i


def test_duplicate_report_matches_brute_force(spark):
    from hourglass.operators.quality import duplicate_event_report
    for seed in (21, 22):
        rows = random_raw(seed, 200)
        got = {r.event_id: (r.copies, r.versions, r.archives) for r in
               duplicate_event_report(spark.createDataFrame(rows, LANDED_EVENT)).collect()}
        groups = {}
        for r in rows:
            if r[0] is not None:
                groups.setdefault(r[0], []).append(r)
        want = {i: (len(g), len({tuple(x[1:8]) for x in g}), len({x[8] for x in g}))
                for i, g in groups.items() if len(g) > 1}
        assert got == want
