"""The nearest places that share a category, against comparing all pairs."""

from __future__ import annotations

import math
import random

import pytest

from agora.operators.places import nearest_alike
from agora.plans import reviews
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, line_tables, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_statement(spark, folder):
    want = duck_rows(duck(data_dir(folder)), reviews.NEARBY_ALTERNATIVES_DUCKDB)
    assert want
    assert_same_rows(rows_of(reviews.nearby_alternatives(spark, data_dir(folder))), want)


def test_rows_by_hand(spark):
    folder = line_tables({
        "locations": ["a|||1|0|0", "a|||1|0|0", "b|||1|0|0.001", "b|||1|0|50", "c|||1|0|0.001", "d|||1|0|n/a", "e|||1|0|0", "f|||1|0|180|x", "g|||1|0"],
        "business": ["a::x::List(Bars, Food)", "b::x::List(Food)", "c::x::List(Bars)", "d::x::List(Bars)", "e::x::List()", "f::x::List(Bars)", "f::x", "g::x::List(Bars)"],
    })
    # A thousandth of a degree is 111 m; the other side of the earth is 20,015 km away.
    assert sorted(rows_of(reviews.nearby_alternatives(spark, folder))) == [
        ("a", 1, "b", 111), ("a", 2, "c", 111), ("a", 3, "f", 20015087), ("b", 1, "a", 111),
        ("c", 1, "a", 111), ("c", 2, "f", 20014976), ("f", 1, "c", 20014976), ("f", 2, "a", 20015087),
    ]


def _metres(p, q):
    (a, b), (c, d) = [tuple(map(math.radians, x)) for x in (p, q)]
    return round(2 * 6371000 * math.asin(min(1, math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2))))


def test_crowds_poles_and_the_date_line(spark):
    draw = random.Random(7)
    spots = [(0.0, 0.0)] * 60 + [(draw.uniform(89.99, 90), draw.uniform(-180, 180)) for _ in range(30)]
    spots += [(10 + draw.gauss(0, 0.01), draw.choice([-180, 180]) + draw.gauss(0, 0.01)) for _ in range(60)]
    places = [(f"{i:03}", *spot) for i, spot in enumerate(spots)] + [("000", 10.0, 179.99), ("x", None, 1.0)]
    kinds = [(f"{i:03}", c) for i in range(len(spots)) for c in draw.sample("abcd", draw.randint(1, 2))]
    want = []
    own = {b: ([p[1:] for p in places if p[0] == b], {c for x, c in kinds if x == b}) for b in {p[0] for p in places[:-1]}}
    for b, (ps, cs) in own.items():
        others = [(min(_metres(p, q) for p in ps for q in qs), o) for o, (qs, ds) in own.items() if o != b and cs & ds]
        want += [(b, i, o, d) for i, (d, o) in enumerate(sorted(others)[:4], 1)]
    frames = spark.createDataFrame(places, "bid string, latitude double, longitude double"), spark.createDataFrame(kinds, "bid string, category string")
    assert_same_rows(rows_of(nearest_alike(*frames, k=4, reach=500.0)), want)


def test_no_places(spark):
    assert reviews.nearby_alternatives(spark, line_tables({"locations": [], "business": ["a::x::List(Bars)"]})).collect() == []
