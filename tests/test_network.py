import numpy as np
import pytest

from plover.operators.network import connected_parts, mean_distances
from plover.plans.friends import friendship_edges, parse_friend_lists


def modularity(edges, community):
    """Share of edges inside communities, minus what chance would put there."""
    degree = {}
    for a, b in edges:
        for c in (community[a], community[b]):
            degree[c] = degree.get(c, 0) + 1
    inside = sum(community[a] == community[b] for a, b in edges) / len(edges)
    return inside - sum((d / (2 * len(edges))) ** 2 for d in degree.values())


def exact_influence(lists):
    """The scores by solving the equations directly; ``lists`` holds each user's friends with lists."""
    users = sorted(lists)
    place = {u: i for i, u in enumerate(users)}
    flow = np.zeros((len(users), len(users)))
    for u, friends in lists.items():
        for f in friends or users:
            flow[place[f], place[u]] += 1 / len(friends or users)
    return dict(zip(users, np.linalg.solve(np.eye(len(users)) - 0.85 * flow, np.full(len(users), 0.15))))


def distances_by_search(edges):
    """(others reached, mean steps) of every node, by one search per node."""
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    found = {}
    for start in near:
        steps, edge = {start: 0}, [start]
        while edge:
            fresh = []
            for node in edge:
                for other in near[node]:
                    if other not in steps:
                        steps[other] = steps[node] + 1
                        fresh.append(other)
            edge = fresh
        found[start] = len(steps) - 1, sum(steps.values()) / (len(steps) - 1)
    return found


def test_parts_and_distances_of_chains(spark):
    """A chain of 40, a pair, and a star of 300 that has more nodes than one word has bits."""
    edges = [(i, i + 1) for i in range(39)] + [(50, 51)] + [(100, i) for i in range(101, 400)]
    table = spark.createDataFrame(edges, "user_a bigint, user_b bigint")
    parts = {}
    for r in connected_parts(table).collect():
        parts.setdefault(r.part, set()).add(r.node)
    assert sorted(map(min, parts.values())) == [0, 50, 100] and sorted(map(len, parts.values())) == [2, 40, 300]
    want = distances_by_search(edges)
    found = {r.node: (r.n_reachable, r.mean_steps) for r in mean_distances(table, words=1).collect()}
    assert found.keys() == want.keys()
    for node, (reached, steps) in want.items():
        assert found[node] == (reached, pytest.approx(steps, rel=1e-9 if node < 100 else 0.05))
    assert mean_distances(table.limit(0)).count() == 0
