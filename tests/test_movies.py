"""Rating and clustering jobs: DuckDB statements where results are fixed, laws where they are not."""

from __future__ import annotations

import math

import numpy as np
import pytest

from agora.operators import ratings as ops
from agora.plans import movies
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

CASES = [
    ("latest_ratings", movies.LATEST_RATINGS_DUCKDB),
    ("movie_rating_stats", movies.MOVIE_RATING_STATS_DUCKDB),
    ("duplicate_ratings", movies.DUPLICATE_RATINGS_DUCKDB),
    ("vectors_without_metadata", movies.VECTORS_WITHOUT_METADATA_DUCKDB),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(rows_of(getattr(movies, name)(spark, d)), duck_rows(duck(d), sql))


def test_split_is_reproducible_and_balanced(spark):
    d = data_dir("sf0.1")
    a = movies.ratings_split(spark, d)
    rows = a.collect()
    n = len(rows)
    train = [r.rating for r in rows if r.side == "train"]
    test = [r.rating for r in rows if r.side == "test"]
    assert len(train) + len(test) == n
    assert abs(len(train) / n - 0.6) <= 0.02
    overall = sum(r.rating for r in rows) / n
    assert abs(sum(train) / len(train) - overall) <= 0.05
    assert abs(sum(test) / len(test) - overall) <= 0.05
    again = sorted(rows_of(movies.ratings_split(spark, d)))
    assert again == sorted(rows_of(a))


def test_recommender_beats_the_mean(spark):
    d = data_dir("sf0.1")
    row = movies.recommender_mse(spark, d).first()
    split = movies.ratings_split(spark, d)
    train = [r.rating for r in split.where("side = 'train'").collect()]
    mean = sum(train) / len(train)
    preds = movies.rating_predictions(spark, d).collect()
    assert preds and all(math.isfinite(p.prediction) for p in preds)
    baseline = sum((p.rating - mean) ** 2 for p in preds) / len(preds)
    mse = sum((p.rating - p.prediction) ** 2 for p in preds) / len(preds)
    assert mse < 0.8 * baseline
    assert row.n_train + row.n_test == split.count()
    assert abs(row.mse - mse) < 1e-6 and row.n_scored == len(preds)


def _lloyd(x: np.ndarray, k: int, seed: int, iters: int = 300) -> float:
    rng = np.random.default_rng(seed)
    c = x[rng.choice(len(x), k, replace=False)]
    for _ in range(iters):
        d = ((x[:, None, :] - c[None]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return float(((x - c[lab]) ** 2).sum())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_cluster_assignments_laws(spark, folder):
    d = data_dir(folder)
    assign = {r.movie_id: r.cluster for r in movies.movie_cluster_assignments(spark, d).collect()}
    from agora.operators.clusters import one_vector_per_movie
    from agora.sources import lines as src

    vecs = {r.movie_id: r.features for r in one_vector_per_movie(src.item_vectors(src.load(spark, d, "item_vectors"))).collect()}
    assert set(assign) == set(vecs) and len(set(assign.values())) <= 10
    ids = sorted(vecs)
    x = np.array([vecs[i] for i in ids])
    lab = np.array([assign[i] for i in ids])
    labels = sorted(set(lab))
    means = np.array([x[lab == j].mean(0) for j in labels])
    dist = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = dist[np.arange(len(ids)), [labels.index(v) for v in lab]]
    assert (own <= dist.min(1) + 1e-9).mean() >= 0.99
    sse = float(own.sum())
    best = min(_lloyd(x, 10, s) for s in range(10))
    assert sse <= 1.5 * best
    same = {}
    for i in ids:
        same.setdefault(tuple(vecs[i]), set()).add(assign[i])
    assert all(len(v) == 1 for v in same.values())


def test_movie_clusters_report(spark):
    rows = movies.movie_clusters(spark, data_dir("sf0.01")).collect()
    per = {}
    for r in rows:
        per.setdefault(r.cluster, []).append(r.movie_id)
    assert all(len(v) <= 5 and v == sorted(v) for v in per.values())


def test_split_ignores_the_rating(spark):
    ratings = movies._ratings(spark, data_dir("sf0.01"))
    other = ratings.withColumn("rating", 6 - ratings.rating)
    sides = [sorted(rows_of(ops.hash_split(r).drop("rating"))) for r in (ratings, other)]
    assert sides[0] == sides[1]


def test_tuning_marks_the_lowest_error(spark):
    rows = movies.tune_recommender(spark, data_dir("sf0.01"), ranks=(5, 10), regs=(0.06, 0.2)).collect()
    assert len(rows) == 4 and [r.mse for r in rows if r.best] == [min(r.mse for r in rows)]
