"""The command-line registry finds every job and runs one."""

from __future__ import annotations

import os

from agora import cli
from tests.conftest import data_dir


def test_registry_lists_the_jobs():
    names = set(cli.jobs())
    for name in ["mutual_friends", "top_friend_pairs", "top_reviewed_businesses", "city_user_ratings_sql",
                 "recommender_mse", "movie_clusters", "post_sentiment_stream", "read_reviews", "input_line_quality"]:
        assert name in names
    assert len(names) >= 60


def test_runs_a_job_into_an_output_folder(spark, out_dir):
    assert cli.main(["city_businesses", data_dir("sf0.001"), "--out", out_dir]) == 0
    assert spark.read.parquet(os.path.join(out_dir, "result")).count() > 0
