"""The sets that share most members, against counting all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from agora.operators import overlaps
from agora.plans import reviews
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, line_tables, rows_of


def brute(sets, k, excluded=()):
    members = {}
    for item, member in sets:
        members.setdefault(member, set()).add(item)
    shared = Counter(pair for items in members.values() for pair in permutations(items, 2))
    found = []
    for item in {i for i, _ in shared}:
        others = sorted(((-n, o) for (i, o), n in shared.items() if i == item and (i, o) not in excluded))[:k]
        found += [(item, p, o, -n) for p, (n, o) in enumerate(others, 1)]
    return found


def skewed(seed):
    """Made-up reviews: b0 has a tenth of them, u0 reviewed nearly everything, u1 to u4 much."""
    chosen = random.Random(seed)
    rows = [("b0", f"u{chosen.randrange(300)}") for _ in range(120)]
    rows += [(f"b{min(chosen.randrange(200), chosen.randrange(200))}", f"u{chosen.randrange(300)}") for _ in range(900)]
    rows += [(f"b{i}", "u0") for i in range(1, 190)]
    return rows + [(f"b{chosen.randrange(200)}", f"u{i % 4 + 1}") for i in range(240)] + rows[:50]


@pytest.mark.parametrize("k,light", [(1, 8), (3, 8), (10, 8), (3, 0), (3, 1000)])
def test_most_shared_equals_brute_force(spark, k, light):
    rows = skewed(k + light)
    excluded = {(f"b{i}", f"b{j}") for i in range(40) for j in range(40) if i != j and (i + j) % 3 == 0}
    sets = spark.createDataFrame(rows, "item string, member string")
    assert_same_rows(rows_of(overlaps.most_shared(sets, k, light=light)), brute(rows, k))
    left_out = spark.createDataFrame(sorted(excluded), "item string, other string")
    assert_same_rows(rows_of(overlaps.most_shared(sets, k, left_out, light)), brute(rows, k, excluded))


def test_fewer_pairs_than_all(spark, monkeypatch):
    """Every business has well-known neighbours through light reviewers, so the one who reviewed all of them adds no pairs."""
    rows = [(f"b{i}", f"u{i // 4}-{j}") for i in range(400) for j in range(3)] + [(f"b{i}", "everybody") for i in range(400)]
    made = []
    for step in ("light_pairs", "lifted_pairs", "new_pairs"):
        monkeypatch.setattr(overlaps, step, lambda *a, f=getattr(overlaps, step): made.append(f(*a)) or made[-1])
    found = overlaps.most_shared(spark.createDataFrame(rows, "item string, member string"), k=3)
    assert_same_rows(rows_of(found), brute(rows, 3))
    assert sum(df.count() for df in made) <= 1200 < 400 * 399


def test_pairs_hold_no_names(spark, monkeypatch):
    """Names may be long, and there are many more pairs than names."""
    made = []
    monkeypatch.setattr(overlaps, "light_pairs", lambda rows, f=overlaps.light_pairs: made.append(f(rows)) or made[-1])
    sets = spark.createDataFrame([("b", "u"), ("a", "u"), ("c", "u")], "item string, member string")
    assert_same_rows(rows_of(overlaps.most_shared(sets, 1)), [("a", 1, "b", 1), ("b", 1, "a", 1), ("c", 1, "a", 1)])
    assert {kind for _, kind in made[0].dtypes} == {"bigint"}


def test_more_pairs_are_dealt_to_more_tasks(spark, monkeypatch):
    """Few rows make many pairs, which must not all go to the few tasks that the rows fit into."""
    monkeypatch.setattr(overlaps, "PAIRS", 50)
    rows = spark.createDataFrame([(i, u, False) for i in range(60) for u in range(3)], "item long, member long, heavy boolean")
    pairs = overlaps.light_pairs(rows)
    assert pairs.rdd.getNumPartitions() > 3 * 60 * 59 / 2 / 50
    assert_same_rows(rows_of(pairs), [(i, j, 3) for i in range(60) for j in range(i + 1, 60)])


def test_pairs_that_cannot_get_in_are_left_alone(spark):
    """With their one heavy member all three pairs come to what the last neighbour has, but only set 4 comes before it."""
    pairs = spark.createDataFrame([(1, 4, 1), (1, 8, 1), (1, 9, 1)], "item long, other long, shared long")
    heavy = spark.createDataFrame([(i, 0) for i in (1, 4, 8, 9)], "item long, member long")
    needs = spark.createDataFrame([(1, 1, 2, 5), (4, 1, 3, 2), (8, 1, 3, 2), (9, 1, 3, 2)], "item long, heavies long, least long, last long")
    assert rows_of(overlaps.lifted_pairs(pairs, heavy, needs)) == [(1, 4, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_also_reviewed_businesses(spark, folder):
    d = data_dir(folder)
    assert_same_rows(rows_of(reviews.also_reviewed_businesses(spark, d)), duck_rows(duck(d), reviews.ALSO_REVIEWED_BUSINESSES_DUCKDB))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_category_ratings(spark, folder):
    d = data_dir(folder)
    assert_same_rows(rows_of(reviews.city_category_ratings(spark, d)), duck_rows(duck(d), reviews.CITY_CATEGORY_RATINGS_DUCKDB))


def test_city_category_ratings_by_hand(spark):
    """Made-up businesses: nested parentheses, two cities for one, several categories, none, no reviews, no listing."""
    folder = line_tables({
        "locations": ["a|1 Oak St| Paris |75|1|2", "a|1 Oak St|ROME", "b|x|paris|1|1|1", "b|x|paris|1|1|1", "c|x||1", "d|x|Rome", "e|x|Oslo"],
        "business": ["a::x::List(American (New), Bars)", "a::x::List(American (New), Bars)", "b::y::List(Bars)", "c::z::List(Bars)", "d::z::List()"],
        "reviews": ["r1::u::a::4.0", "r1::u::a::4.0", "r2::u::a::1", "r3::v::b::3", "r4::v::b::n/a", "r5::v::c::5", "r6::v::e::5"],
    })
    assert_same_rows(rows_of(reviews.city_category_ratings(spark, folder)), [
        ("paris", "American (New)", 1, 2, 2.5), ("paris", "Bars", 2, 3, round(8 / 3, 9)), ("paris", None, 2, 3, round(8 / 3, 9)),
        ("rome", "American (New)", 1, 2, 2.5), ("rome", "Bars", 1, 2, 2.5), ("rome", None, 2, 2, 2.5),
    ])
