"""Keyed tables: merging batches in any order, or twice, gives the same table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from agora.operators import store
from agora.plans import movies, reviews
from agora.sources import lines as src
from tests.conftest import data_dir, rows_of


def _batches(records, n):
    return [records.where(F.pmod(F.xxhash64("line"), F.lit(n)) == b) for b in range(n)]


def test_review_merges_are_order_free_and_idempotent(spark, out_dir):
    records = src.well_formed(
        src.check_reviews(src.load(spark, data_dir("odd"), "reviews")), "line", "review_id", "user_id", "bid", "stars"
    )
    parts = _batches(records, 3)
    forward = os.path.join(out_dir, "forward")
    for b in parts:
        reviews.merge_reviews(spark, forward, b)
    first = sorted(rows_of(reviews.stored_reviews(spark, forward)))
    reviews.merge_reviews(spark, forward, parts[1])
    backward = os.path.join(out_dir, "backward")
    for b in reversed(parts):
        reviews.merge_reviews(spark, backward, b)
    assert first == sorted(rows_of(reviews.stored_reviews(spark, forward))) == sorted(rows_of(reviews.stored_reviews(spark, backward)))
    assert len(first) == len({review_id for review_id, *_ in first}) == records.select("review_id").distinct().count()


def test_rating_merges_replace_older_ratings_and_ignore_reruns(spark, out_dir):
    # Made-up ratings: the same pair rated twice in two batches, the later one newer.
    older = spark.createDataFrame([(1, 2, 3.0, 100), (1, 3, 4.0, 100)], "user_id int, movie_id int, rating double, ts bigint")
    newer = spark.createDataFrame([(1, 2, 5.0, 200), (1, 2, 1.0, 50)], "user_id int, movie_id int, rating double, ts bigint")
    table = os.path.join(out_dir, "latest")
    for batch, name in [(older, "a"), (newer, "b"), (newer, "b"), (older, "a")]:
        movies.merge_ratings(spark, table, batch, name)
    assert sorted(rows_of(movies.current_ratings(spark, table))) == [(1, 2, 5.0, 200, 3), (1, 3, 4.0, 100, 1)]


def _sums(path):
    return store.KeyedTable(path, "k bigint, n bigint, day int", ("k",), lambda: [F.sum("n").alias("n")], ("day",))


def _batch(spark, keys):
    return spark.createDataFrame([(k, 1, k % 3) for k in keys], "k bigint, n bigint, day int")


def test_merges_write_only_their_batch_and_keep_few_runs(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "FANOUT", 3)
    monkeypatch.setattr(store, "PART", 12)
    table, most = _sums(out_dir), 0
    for i in range(26):
        table.merge(_batch(spark, [0, i]), f"b{i}")
        if i % 5 == 4:
            table.merge(_batch(spark, [0, i]), f"b{i}")
        most = max(most, len(table._current(spark)))
    assert most <= 6
    got = {r.k: r.n for r in table.rows(spark).collect()}
    assert got == {0: 27, **{i: 1 for i in range(1, 26)}}
    single = next(run for run in table._runs(spark) if run.name == "b25")
    assert spark.read.parquet(single.path).count() == 2


def test_failed_merge_leaves_the_table_as_it_was(spark, out_dir):
    table = _sums(out_dir)
    table.merge(_batch(spark, [1, 2]), "a")
    broken = _batch(spark, [3]).withColumn("n", F.raise_error(F.lit("lost")).cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        table.merge(broken, "b")
    assert sorted(rows_of(table.rows(spark).select("k", "n"))) == [(1, 1), (2, 1)]
    table.merge(_batch(spark, [3]), "b")
    assert sorted(rows_of(table.rows(spark).select("k", "n"))) == [(1, 1), (2, 1), (3, 1)]


def test_new_rows_are_found_in_their_folders_only(spark, out_dir):
    table = _sums(out_dir)
    table.merge(_batch(spark, range(9)), "a")
    assert sorted(r.k for r in table.add_new(_batch(spark, [3, 3, 6, 9, 9]), "b").collect()) == [9]
    assert sorted(r.k for r in table.add_new(_batch(spark, [9]), "b").collect()) == [9]
    scan = table.scan(spark).where(F.col("day").isin([0]))
    assert all("/day=0/" in r.f for r in scan.select(F.input_file_name().alias("f")).collect())
    assert table.add_new(_batch(spark, []), "c").collect() == []


def test_latest_ratings_independent_of_batch_count(spark):
    d = data_dir("odd")
    one = sorted(rows_of(movies.latest_ratings(spark, d, batches=1)))
    four = sorted(rows_of(movies.latest_ratings(spark, d, batches=4)))
    assert one == four
