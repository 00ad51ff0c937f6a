"""Top lists of unrated movies against scoring every pair of user and movie."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from agora.operators import ratings as ops
from agora.plans import movies
from tests.conftest import data_dir, line_tables, rows_of


def made_up():
    """Sixty users and forty movies; user 1 rated all movies but three, user 2 all, and movie 1 is everybody's."""
    chosen = random.Random(3)
    pairs = {(u, m) for u in range(3, 61) for m in {1, *chosen.sample(range(2, 41), chosen.choice([1, 4, 15]))}}
    pairs |= {(1, m) for m in range(1, 38)} | {(2, m) for m in range(1, 41)}
    return [(u, m, float(chosen.randrange(1, 6)), 100 + m) for u, m in sorted(pairs)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


def ranked(rows, score, k):
    rated, all_movies = {(u, m) for u, m, *_ in rows}, sorted({m for _, m, *_ in rows})
    found = {}
    for user in sorted({u for u, *_ in rows}):
        left = sorted((m for m in all_movies if (user, m) not in rated), key=lambda m: (-score(user, m), m))
        found |= {(user, i): m for i, m in enumerate(left[:k], 1)}
    return found


def test_lists_equal_brute_force(spark, rows):
    ratings = spark.createDataFrame(rows + rows[:9], "user_id int, movie_id int, rating double, ts bigint")
    model = ops.fit_recommender(ratings)
    users, items = ({r.id: np.array(r.features, np.float32) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    found = ops.top_predicted(model, ratings, 5).collect()
    expected = ranked(rows, lambda u, m: float(users[u] @ items[m]), 5)
    assert {(r.user_id, r.position) for r in found} == set(expected) and (2, 1) not in expected and (1, 3) in expected
    for r in found:
        assert math.isclose(r.score, float(users[r.user_id] @ items[expected[r.user_id, r.position]]), abs_tol=1e-4)
    counts = Counter(m for _, m, *_ in rows + rows[:9])
    popular = {(r.user_id, r.position): r.movie_id for r in ops.top_popular(ratings, 5).collect()}
    assert popular == ranked(rows, lambda u, m: counts[m], 5)
    assert ops.top_popular(ratings.limit(0)).collect() == []


def test_list_quality_by_hand(spark):
    """User 1 likes two of the movies still open to them, one of them listed second; user 2 likes none, user 3 is new."""
    schema = "user_id int, movie_id int, rating double"
    train = spark.createDataFrame([(1, 1, 5.0), (2, 2, 3.0), (2, 3, 3.0), (2, 4, 1.0)], schema)
    test = spark.createDataFrame([(1, 2, 4.0), (1, 3, 5.0), (1, 1, 5.0), (1, 9, 5.0), (2, 1, 3.0), (3, 1, 5.0)], schema)
    listed = spark.createDataFrame([(1, 1, 4), (1, 2, 3), (2, 1, 1)], "user_id int, position int, movie_id int")
    gain = 1 / math.log2(3)
    assert rows_of(ops.list_quality(listed, train, test, k=2)) == [(1, 0.5, 0.5, round(gain / (1 + gain), 9))]


def test_recommend_top_movies_keeps_its_laws(spark):
    found = movies.recommend_top_movies(spark, data_dir("sf0.01")).collect()
    rated = {(r.user_id, r.movie_id) for r in movies._ratings(spark, data_dir("sf0.01")).collect()}
    pairs = [(r.user_id, r.movie_id) for r in found]
    assert len(set(pairs)) == len(pairs) and not rated & set(pairs)
    scores = {(r.user_id, r.position): r.score for r in found}
    assert all(math.isfinite(s) and s <= scores.get((u, p - 1), math.inf) for (u, p), s in scores.items())
    assert {u for u, _ in rated if len({m for v, m in rated if v == u}) < 30} <= {u for u, _ in pairs}


def test_recommendation_quality(spark, rows):
    lines = [f"{u}::{m}::{r}::{t}" for u, m, r, t in rows]
    model, popular = sorted(movies.recommendation_quality(spark, line_tables({"ratings": lines})).collect())
    assert (model.method, popular.method) == ("model", "popular") and model.users == popular.users > 0
    assert all(0 <= v <= 1 for row in (model, popular) for v in row[2:])
