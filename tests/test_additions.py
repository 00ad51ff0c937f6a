"""Friend suggestions checked by brute force; genre ratings against DuckDB."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from agora.plans import friends, movies
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, line_tables, rows_of


def _brute_recommendations(lines: list[str], k: int) -> list[tuple]:
    nb = defaultdict(set)
    for line in lines:
        parts = line.split("\t")
        if len(parts) != 2:
            continue
        u = parts[0]
        for f in parts[1].split(","):
            if f and f != u:
                nb[u].add(f)
                nb[f].add(u)
    out = []
    for u in nb:
        scores = {}
        for x in nb[u]:
            for v in nb[x]:
                if v != u and v not in nb[u]:
                    scores[v] = scores.get(v, 0) + 1
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out += [(u, v, c, i + 1) for i, (v, c) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_friend_recommendations_brute_force(spark, folder):
    d = data_dir(folder)
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM read_parquet('{d}/adjacency.parquet')").fetchall()]
    assert_same_rows(rows_of(friends.friend_recommendations(spark, d, k=3)), _brute_recommendations(lines, 3))


def test_friend_recommendations_by_hand(spark):
    # Made-up graph: 1-2, 1-3, 2-4, 3-4, 4-5; user 1 should be offered 4 (two common friends).
    lines = ["1\t2,3", "2\t1,4", "3\t1,4", "4\t2,3,5", "5\t4", "6\t"]
    got = rows_of(friends.friend_recommendations(spark, line_tables({"adjacency": lines}), k=1))
    assert ("1", "4", 2, 1) in got and ("4", "1", 2, 1) in got
    assert all(u != "6" for u, *_ in got)
    assert sorted(got) == sorted(_brute_recommendations(lines, 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movie_genre_ratings(spark, folder):
    d = data_dir(folder)
    assert_same_rows(rows_of(movies.movie_genre_ratings(spark, d)), duck_rows(duck(d), movies.MOVIE_GENRE_RATINGS_DUCKDB))
