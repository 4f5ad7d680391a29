"""Related repositories, lookalike names, core numbers, values as of a time and rolling counts on random rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourglass.operators.as_of import value_as_of
from hourglass.operators.cores import repo_core_numbers
from hourglass.operators.lookalikes import one_edit_apart
from hourglass.operators.related import _shared_stargazers, related_repos
from hourglass.plans.rolling import rolling_active_actors, store_daily_actors


def stars_table(spark, stars):
    return spark.createDataFrame([(a, r, "WatchEvent") for a, r in stars] + [(1, 999, "PushEvent"), (None, 1, "WatchEvent"), (2, None, "WatchEvent")],
                                 "actor_id long, repo_id long, event_type string")


@pytest.mark.parametrize("busy_stars", [1000, 10, 2])
def test_related_repos_equal_brute_force_with_busy_accounts(spark, busy_stars):
    rng = random.Random(busy_stars)
    stars = [(rng.randint(0, 60), rng.randint(0, 150)) for _ in range(500)]
    stars += [(1000 + n, r) for n in range(3) for r in range(n, 150, n + 1)] + stars[:20]  # three accounts hold a third of all stars
    gazers = defaultdict(set)
    for actor, repo in stars:
        gazers[repo].add(actor)
    want = []
    for repo, own in gazers.items():
        shared = sorted((-len(own & others), other) for other, others in gazers.items() if other != repo and own & others)
        want += [(repo, place + 1, other, -n) for place, (n, other) in enumerate(shared[:5])]
    assert sorted(map(tuple, related_repos(stars_table(spark, stars), busy_stars=busy_stars).collect())) == sorted(want)


def test_pairs_of_one_busy_account_spread_over_many_tasks(spark):
    stars = [(1, r, 200, r % 2) for r in range(200)] + [(2, r, 100, r % 2) for r in range(100)]
    shared = _shared_stargazers(spark.createDataFrame(stars, "actor_id long, repo_id long, stars long, mask int"), slice_pairs=500)
    rows = shared.withColumn("task", F.spark_partition_id()).collect()
    assert {(r.repo_id, r.related_repo_id): r.shared for r in rows} == {
        (a, b): 1 + (a < 100 and b < 100) + (a % 2 and b % 2) for a in range(200) for b in range(200) if a != b}
    assert max(Counter(r.task for r in rows).values()) < len(rows) / 5


def test_names_one_edit_apart_equal_brute_force(spark):
    rng = random.Random(1)
    names = {"".join(rng.choices("ab/é\U0001f600", k=rng.randint(0, 5))) for _ in range(150)}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    pairs = [tuple(r) for r in one_edit_apart(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(pairs) == len(set(pairs))
    assert {frozenset(p) for p in pairs} == {frozenset((a, b)) for a in names for b in names if a < b and near(a, b)}


def test_core_numbers_equal_peeling(spark):
    rng = random.Random(2)
    edges = {(rng.randint(0, 40), rng.randint(0, 40)) for _ in range(260)} | {(50, r) for r in range(41)}
    links = defaultdict(set)
    for actor, repo in edges:
        links["a", actor].add(("r", repo))
        links["r", repo].add(("a", actor))
    actors, core, k = {n: len(v) for n, v in links.items()}, {}, 0
    while links:
        node = min(links, key=lambda n: len(links[n]))
        k = core[node] = max(k, len(links[node]))
        for other in links.pop(node):
            links[other].discard(node)
    silver = spark.createDataFrame([*edges, *list(edges)[:30], (None, 1), (1, None)], "actor_id long, repo_id long")
    assert {r.repo_id: (r.actors, r.core) for r in repo_core_numbers(silver).collect()} == {
        n: (actors["r", n], core["r", n]) for kind, n in core if kind == "r"}


def test_core_numbers_of_a_long_chain(spark):
    """A chain is peeled from its ends, so its middle is settled only after many passes."""
    chain = [(n, n + side) for n in range(32) for side in (0, 1)]
    found = repo_core_numbers(spark.createDataFrame(chain, "actor_id long, repo_id long")).collect()
    assert {r.repo_id: (r.actors, r.core) for r in found} == {n: (1 if n in (0, 32) else 2, 1) for n in range(33)}


def test_values_as_of_equal_brute_force(spark):
    rng = random.Random(3)
    time = lambda minutes: dt.datetime(2025, 2, 3) + dt.timedelta(minutes=minutes)
    history = []
    for key in range(12):
        starts = sorted(rng.choices(range(0, 2000, 5), k=rng.randint(1, 12)))
        history += [(key, rng.choice(["x", "y", None, f"v{i}"]), time(s), time(e) if e is not None else None)
                    for i, (s, e) in enumerate(zip(starts, [*starts[1:], None]))]
    rows = [(i, rng.choice([*range(14), None]), time(rng.randrange(0, 2500, 5))) for i in range(800)]
    want = {i: next((v for k, v, s, e in history if k == key and s <= t and (e is None or t < e)), None) for i, key, t in rows}
    got = value_as_of(spark.createDataFrame(rows, "event_id long, actor_id long, event_time timestamp"),
                      spark.createDataFrame(history, "actor_id long, actor_login string, valid_from timestamp, valid_to timestamp"),
                      "actor_id", "actor_login").collect()
    assert len(got) == len(rows) and {r.event_id: r.actor_login for r in got} == want


def test_rolling_counts_are_close_and_new_days_need_no_old_events(spark, tmp_path):
    rng = random.Random(4)
    days = [d for d in range(45) if d not in (3, 4, 5, 20)]
    active = {d: {rng.randint(0, 9000) for _ in range(1500)} for d in days} | {30: set()}
    date = lambda d: dt.date(1970, 1, 1) + dt.timedelta(days=d)
    table = lambda some: spark.createDataFrame([(a, date(d)) for d in some for a in [*active[d], None]], "actor_id long, event_date date")
    store_daily_actors(table(days[:-1]), str(tmp_path))
    store_daily_actors(table(days[-1:]), str(tmp_path))
    found = {r.event_date: r for r in rolling_active_actors(spark, str(tmp_path)).collect()}
    assert set(found) == {date(d) for d in days}
    for d in days:
        for name, length in (("actors_7d", 7), ("actors_28d", 28)):
            exact = len(set().union(*(active.get(e, ()) for e in range(d - length + 1, d + 1))))
            assert abs(found[date(d)][name] - exact) <= 0.05 * exact
