"""Connected components equal a brute-force union-find over the same edges."""

from hourglass import jobs
from hourglass.operators.graph import actor_repo_components, connected_components
from hourglass.operators.silver import SILVER_CTE_SQL
from tests.conftest import data_dir


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, r in edges:
        ra, rr = find(("a", a)), find(("r", r))
        if ra != rr:
            parent[ra] = rr
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("a", a)), set()).add(a)
    return {a: min(members) for members in groups.values() for a in members}


def test_components_match_union_find(spark, duck):
    edges = duck.execute(SILVER_CTE_SQL + """
        SELECT DISTINCT actor_id, repo_id FROM silver WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL""").fetchall()
    want = union_find_components(edges)
    got = {r.actor_id: r.component for r in jobs.actor_repo_components(spark, data_dir()).collect()}
    assert got == want


def test_ids_of_actors_and_repos_are_kept_apart(spark):
    # actor 1 and repository 1 share a number but are different nodes
    rows = [("e1", 1, 10), ("e2", 2, 1), ("e3", 3, 20), ("e4", 4, 20), ("e5", None, 20)]
    silver = spark.createDataFrame(rows, "event_id string, actor_id long, repo_id long")
    got = {r.actor_id: r.component for r in actor_repo_components(silver).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 3}


def test_long_chain_converges_to_its_smallest_actor(spark):
    # a made-up path through actors 1, 150, 149, ... 2, each pair sharing one repository
    path = [1, *range(150, 1, -1)]
    rows = [(f"e{i}{side}", actor, i) for i, pair in enumerate(zip(path, path[1:])) for side, actor in enumerate(pair)]
    silver = spark.createDataFrame(rows, "event_id string, actor_id long, repo_id long")
    got = {r.actor_id: r.component for r in actor_repo_components(silver).collect()}
    assert got == {a: 1 for a in path}


def test_components_of_text_nodes_ignore_null_and_self_links(spark):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("a", "b"), ("d", "d"), (None, "a"), ("y", "z")], "l string, r string")
    got = sorted(map(tuple, connected_components(links, "l", "r").collect()))
    assert got == [("a", "a"), ("b", "a"), ("c", "a"), ("y", "y"), ("z", "y")]
