"""Communities of the friend graph, against trying every grouping and against moving one user at a time."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from agora.plans import friends
from agora.sources import lines as src
from tests.conftest import data_dir, line_tables


def _links(lines):
    links, users = set(), set()
    for line in lines:
        uid, _, listed = line.partition("\t")
        if line.count("\t") == 1:
            for friend in filter(None, listed.split(",")):
                users |= {uid, friend}
                links |= {(min(uid, friend), max(uid, friend))} if uid != friend else set()
    return users, links


def _modularity(links, group):
    inside, ends = 0, Counter()
    for a, b in links:
        inside += group[a] == group[b]
        ends[group[a]] += 1
        ends[group[b]] += 1
    return inside / len(links) - sum((d / 2 / len(links)) ** 2 for d in ends.values())


def _check_laws(rows, users, links):
    """Every user once, named after the smallest of the community, whose links join all of it."""
    group = {r.uid: r.community for r in rows}
    assert len(rows) == len(group) and group.keys() == users
    near, sizes = defaultdict(set), Counter(group.values())
    for a, b in links:
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    for community, size in sizes.items():
        seen, todo = {community}, [community]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert len(seen) == size and min(seen) == community
    assert all(r.size == sizes[r.community] for r in rows)
    return group


def _groupings(users):
    if not users:
        yield {}
        return
    for rest in _groupings(users[1:]):
        for g in [*set(rest.values()), users[0]]:
            yield rest | {users[0]: g}


@pytest.mark.parametrize("seed", range(2))
def test_close_to_the_best_of_all_groupings(spark, seed):
    draw = random.Random(seed)
    lines = [f"{a}\t" + ",".join(str(b) for b in range(8) if draw.random() < (0.8 if a // 4 == b // 4 else 0.05)) for a in range(8)]
    users, links = _links(lines)
    group = _check_laws(friends.friend_communities(spark, line_tables({"adjacency": lines, "circles": []})).collect(), users, links)
    assert _modularity(links, group) >= 0.9 * max(_modularity(links, g) for g in _groupings(sorted(users)))


def _one_at_a_time(links):
    """Move single users to the group of a friend as long as that gains, in levels."""
    weights = Counter()
    for a, b in links:
        weights[a, b] += 1
        weights[b, a] += 1
    ends, found = 2 * len(links), {u: u for link in links for u in link}
    while True:
        near, degree = defaultdict(dict), Counter()
        for (a, b), w in weights.items():
            near[a][b] = w
            degree[a] += w
        group, total, moved, changed = {u: u for u in near}, Counter(degree), True, False
        while moved:
            moved = False
            for u in sorted(near):
                to = Counter({group[u]: 0})
                for v, w in near[u].items():
                    to[group[v]] += w * (v != u)
                total[group[u]] -= degree[u]
                gain = {g: w - degree[u] * total[g] / ends for g, w in to.items()}
                best = max(sorted(gain), key=gain.get)
                if gain[best] > gain[group[u]] + 1e-9:
                    group[u], moved, changed = best, True, True
                total[group[u]] += degree[u]
        if not changed:
            return found
        found = {u: group[g] for u, g in found.items()}
        joined = Counter()
        for (a, b), w in weights.items():
            joined[group[a], group[b]] += w
        weights = joined


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_close_to_moving_one_user_at_a_time(spark, folder):
    lines = [r.line for t in ["adjacency", "circles"] for r in src.load(spark, data_dir(folder), t).collect()]
    users, links = _links(lines)
    group = _check_laws(friends.friend_communities(spark, data_dir(folder)).collect(), users, links)
    assert _modularity(links, group) >= 0.97 * _modularity(links, _one_at_a_time(links))


def test_users_without_links_stay_alone(spark):
    folder = line_tables({"adjacency": ["4\t4", "5\t", "6 7"], "circles": ["9\t9,9"]})
    assert sorted(map(tuple, friends.friend_communities(spark, folder).collect())) == [("4", "4", 1), ("9", "9", 1)]
    assert friends.friend_communities(spark, line_tables({"adjacency": [], "circles": []})).collect() == []
