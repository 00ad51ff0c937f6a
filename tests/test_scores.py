"""Scores that depend on each other, against solving their equations directly."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from agora.operators import graph, rounds
from agora.operators import reviews as review_ops
from agora.plans import friends, reviews
from agora.sources import lines as src
from tests.conftest import data_dir, line_tables


def _influence(lines):
    points = {}
    for line in lines:
        uid, tab, listed = line.partition("\t")
        if tab and "\t" not in listed:
            points.setdefault(uid, set()).update(f for f in listed.split(",") if f)
    points = {u: fs for u, fs in points.items() if fs}
    users = sorted(set(points).union(*points.values()))
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    shares = np.zeros((n, n))
    for u in users:
        listed = points.get(u, set()) - {u}
        shares[[at[f] for f in listed] if listed else slice(None), at[u]] = 1 / (len(listed) or n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15))
    heard = Counter(f for u, fs in points.items() for f in fs - {u})
    return {u: (heard[u], scores[at[u]]) for u in users}


@pytest.mark.parametrize("lines", [None, ["1\t2,3", "2\t3", "3\t3", "4\t1,1", "5\t", "6 7"], []])
def test_influential_users(spark, lines):
    folder = data_dir("odd") if lines is None else line_tables({"adjacency": lines})
    lines = [r.line for r in src.load(spark, folder, "adjacency").collect()]
    want = _influence(lines) if lines else {}
    got = {r.uid: (r.listed_by, r.score) for r in friends.influential_users(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[u][0] == want[u][0] and math.isclose(got[u][1], want[u][1], rel_tol=1e-3) for u in want)


def test_fair_business_ratings(spark):
    folder = data_dir("odd")
    records = {tuple(r.line.split("::")) for r in src.load(spark, folder, "reviews").collect()}
    records = [r for r in records if len(r) == 4 and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", r[3])]
    names = sorted({("u", r[1]) for r in records} | {("b", r[2]) for r in records})
    at = {name: i for i, name in enumerate(names)}
    stars = np.array([float(r[3]) for r in records])
    rows = np.zeros((len(records), len(names)))
    for i, r in enumerate(records):
        rows[i, at["u", r[1]]] = rows[i, at["b", r[2]]] = 1
    offsets = np.linalg.solve(rows.T @ rows + 5 * np.eye(len(names)), rows.T @ (stars - stars.mean()))
    got = {r.business_id: r for r in reviews.fair_business_ratings(spark, folder).collect()}
    assert {("b", b) for b in got} == {name for name in names if name[0] == "b"}
    for b, r in got.items():
        own = [float(x[3]) for x in records if x[2] == b]
        assert r.n_reviews == len(own) and math.isclose(r.mean_stars, sum(own) / len(own))
        assert math.isclose(r.fair_stars, stars.mean() + offsets[at["b", b]], rel_tol=1e-3)


def test_no_reviews_have_no_fair_ratings(spark):
    assert reviews.fair_business_ratings(spark, line_tables({"reviews": ["a::b::c::n/a"]})).collect() == []


def test_a_source_of_many_links_is_dealt_out(spark):
    pairs = [(1, 10_000, i % 500, 2) for i in range(10_000)] + [(2, 1, 7, 3)]
    links = rounds.settled_links(spark.createDataFrame(pairs, "source long, links long, target long, weight long"))
    values = spark.createDataFrame([(1, 10_000, 0.5), (2, 1, 4.0), (3, 2, 1.0)], "source long, links long, value double")
    assert {tuple(r) for r in rounds.passed_on(links, values).collect()} == {(i, 20.0 + 12.0 * (i == 7)) for i in range(500)}
    assert links.where("source = 1").count() == 3
    links.unpersist()


@pytest.mark.parametrize("operators,job,tables", [
    (graph, friends.influential_users, {"adjacency": ["1\t2,3", "2\t3", "3\t1"]}),
    (review_ops, reviews.fair_business_ratings, {"reviews": ["a::u::b::4", "b::u::c::2", "c::v::b::1"]}),
])
def test_rounds_move_no_links(spark, monkeypatch, capsys, operators, job, tables):
    """Only the values are dealt out to where the links lie."""
    made = []
    monkeypatch.setattr(operators, "passed_on", lambda *a: made.append(rounds.passed_on(*a)) or made[-1])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job(spark, line_tables(tables)).collect()
        capsys.readouterr()
        made[0].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"hashpartitioning\(source#\d+L, row#\d+, \d+\), ENSURE_REQUIREMENTS", capsys.readouterr().out)) == 1
