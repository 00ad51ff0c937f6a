"""Friend-graph jobs against their DuckDB statements on the shared test tables."""

from __future__ import annotations

import pytest

from agora.plans import friends
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

CASES = [
    ("mutual_friends", friends.MUTUAL_FRIENDS_DUCKDB, True),
    ("mutual_friends_ranked", friends.MUTUAL_FRIENDS_RANKED_DUCKDB, True),
    ("mutual_friend_lists", friends.MUTUAL_FRIEND_LISTS_DUCKDB, False),
    ("undirected_edges", friends.UNDIRECTED_EDGES_DUCKDB, False),
    ("one_sided_friendships", friends.ONE_SIDED_FRIENDSHIPS_DUCKDB, False),
    ("user_friend_counts", friends.USER_FRIEND_COUNTS_DUCKDB, False),
    ("symmetric_adjacency", friends.SYMMETRIC_ADJACENCY_DUCKDB, False),
    ("triangle_count", friends.TRIANGLE_COUNT_DUCKDB, False),
    ("common_friends_any_pair", friends.COMMON_FRIENDS_ANY_PAIR_DUCKDB, False),
    ("friends_without_profile", friends.FRIENDS_WITHOUT_PROFILE_DUCKDB, False),
    ("duplicate_profiles", friends.DUPLICATE_PROFILES_DUCKDB, False),
    ("top_friend_pairs", friends.TOP_FRIEND_PAIRS_DUCKDB, False),
    ("top_friend_pairs_sql", friends.TOP_FRIEND_PAIRS_DUCKDB, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql, ordered):
    d = data_dir(folder)
    job = getattr(friends, name)
    assert_same_rows(rows_of(job(spark, d)), duck_rows(duck(d), sql), ordered=ordered)
