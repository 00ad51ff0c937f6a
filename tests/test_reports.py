"""Report folders read back equal the returned rows; model outputs are complete."""

from __future__ import annotations

import os

import numpy as np

from agora.plans import friends, movies, reviews
from tests.conftest import data_dir


def _lines(spark, folder):
    return [r.value for r in spark.read.text(os.path.join(folder, "report")).collect()]


def test_mutual_friends_report_round_trip(spark, out_dir):
    rows = friends.mutual_friends(spark, data_dir("sf0.01"), out_dir).collect()
    assert _lines(spark, out_dir) == [f"({r.friend1},{r.friend2})\t{r.mutual_count}" for r in rows]


def test_ranked_report_round_trip(spark, out_dir):
    rows = friends.mutual_friends_ranked(spark, data_dir("sf0.01"), out_dir).collect()
    lines = _lines(spark, out_dir)
    assert lines == [f"{r.friend1},{r.friend2}\t{r.mutual_count}" for r in rows]
    counts = [int(x.rsplit("\t", 1)[1]) for x in lines]
    assert counts == sorted(counts, reverse=True)


def test_top_reviewed_report_round_trip(spark, out_dir):
    rows = reviews.top_reviewed_businesses(spark, data_dir("sf0.01"), out_dir).collect()
    want = [f"({r.business_id},{r.full_address},{r.categories},{r.number_rated})" for r in rows]
    assert _lines(spark, out_dir) == want


def test_fractional_report_round_trip(spark, out_dir):
    rows = reviews.top_reviewed_businesses_sql(spark, data_dir("sf0.01"), out_dir).collect()
    back = [line.split("\t") for line in _lines(spark, out_dir)]
    assert [(b[0], b[1], b[2], float(b[3])) for b in back] == [tuple(r) for r in rows]


def test_city_reports_round_trip(spark, out_dir):
    rows = reviews.city_user_ratings(spark, data_dir("sf0.01"), out_dir).collect()
    back = [line[1:-1].split("\t,") for line in _lines(spark, out_dir)]
    assert [(u, float(a)) for u, a in back] == [tuple(r) for r in rows]
    rows2 = reviews.city_user_ratings_sql(spark, data_dir("sf0.01"), out_dir + "-sql").collect()
    back2 = [line.split("\t") for line in _lines(spark, out_dir + "-sql")]
    assert [(u, float(a)) for u, a in back2] == [tuple(r) for r in rows2]


def test_mse_report(spark, out_dir):
    row = movies.recommender_mse(spark, data_dir("sf0.01"), out_dir).first()
    (line,) = _lines(spark, out_dir)
    assert line.startswith("Mean Squared Error = ") and float(line.split("= ")[1]) == row.mse


def test_movie_clusters_report_lists_members(spark, out_dir):
    rows = movies.movie_clusters(spark, data_dir("sf0.01"), out_dir).collect()
    lines = _lines(spark, out_dir)
    clusters = sorted({r.cluster for r in rows})
    assert [int(x.rsplit("\t", 1)[1]) for x in lines] == clusters
    for line in lines:
        members = line.rsplit("\t", 1)[0].split(", ")
        assert 1 <= len(members) <= 5


def test_recommender_factors_cover_training(spark, out_dir):
    d = data_dir("sf0.01")
    factors = movies.recommender_fit(spark, d, out_dir).collect()
    train = spark.read.parquet(os.path.join(out_dir, "split")).where("side = 'train'")
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    items = {r.movie_id for r in train.select("movie_id").distinct().collect()}
    assert {r.id for r in factors if r.factor_of == "user"} == users
    assert {r.id for r in factors if r.factor_of == "movie"} == items
    assert all(len(r.features) == 10 for r in factors)
    assert os.path.isdir(os.path.join(out_dir, "model"))


def test_cluster_centres_are_member_means(spark, out_dir):
    d = data_dir("sf0.1")
    centres = movies.cluster_centres(spark, d, out_dir).collect()
    assert len(centres) == 10 and all(len(c.centre) == 100 for c in centres)
    vectors = spark.read.parquet(os.path.join(out_dir, "vectors")).collect()
    assert sum(c.size for c in centres) == len(vectors)
    x = np.array([v.features for v in vectors])
    c = np.array([r.centre for r in centres])
    nearest = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    for j, r in enumerate(centres):
        if (nearest == j).any():
            assert np.abs(x[nearest == j].mean(0) - c[j]).max() < 0.05
