"""Review jobs: DuckDB statements on the shared tables, hand-made edge cases and sketch bounds."""

from __future__ import annotations

import pytest

from agora.operators import reviews as ops
from agora.plans import reviews
from agora.sources import lines as src
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, line_tables, rows_of

CASES = [
    ("top_reviewed_businesses", reviews.TOP_REVIEWED_BUSINESSES_DUCKDB, True),
    ("top_reviewed_businesses_sql", reviews.TOP_REVIEWED_BUSINESSES_SQL_DUCKDB, True),
    ("business_distinct_reviewers", reviews.BUSINESS_DISTINCT_REVIEWERS_DUCKDB, True),
    ("business_rating_stats", reviews.BUSINESS_RATING_STATS_DUCKDB, False),
    ("user_mean_rating", reviews.USER_MEAN_RATING_DUCKDB, False),
    ("city_businesses", reviews.CITY_BUSINESSES_DUCKDB, False),
    ("city_review_ratings", reviews.CITY_REVIEW_RATINGS_DUCKDB, False),
    ("reviews_unknown_business", reviews.REVIEWS_UNKNOWN_BUSINESS_DUCKDB, False),
    ("business_listing_conflicts", reviews.BUSINESS_LISTING_CONFLICTS_DUCKDB, False),
    ("business_review_counts", reviews.BUSINESS_REVIEW_COUNTS_DUCKDB, False),
    ("city_user_ratings", reviews.CITY_USER_RATINGS_DUCKDB, True),
    ("city_user_ratings_sql", reviews.CITY_USER_RATINGS_SQL_DUCKDB, True),
    ("review_store_merge", reviews.REVIEW_STORE_MERGE_DUCKDB, False),
    ("reviewer_rating_bias", reviews.REVIEWER_RATING_BIAS_DUCKDB, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql, ordered):
    d = data_dir(folder)
    got = rows_of(getattr(reviews, name)(spark, d))
    assert_same_rows(got, duck_rows(duck(d), sql), ordered=ordered)


# Hand-made listings and reviews: a repeated listing, a lower-case city, nested
# parentheses, a two-field listing, and a review of an unlisted business.
HAND = {
    "business": [
        "b1::1 Oak StPalo Alto, CA 94301::List(Food, Bakeries)",
        "b1::1 Oak StPalo Alto, CA 94301::List(Food, Bakeries)",
        "b2::2 Elm StEast Palo Alto, CA 94303::List(American (New))",
        "b3::3 Ash Stpalo alto, CA 94301::List()",
        "b3::3 Ash Stpalo alto, CA 94301::List()",
        "b4::4 Fir St::",
        "b5::5 Bay Rd",
    ],
    "reviews": [
        "r1::u1::b1::5.0",
        "r2::u1::b1::4.0",
        "r3::u2::b1::2.0",
        "r4::u1::b2::3",
        "r5::u3::b3::1.0",
        "r6::u2::b3::4.0",
        "r7::u3::b9::5.0",
        "r8::u3::b1",
        "r9::u4::b2::n/a",
    ],
}


def test_hand_made_counts(spark):
    d = line_tables(HAND)
    top = {r.business_id: r.number_rated for r in reviews.top_reviewed_businesses(spark, d).collect()}
    assert top == {"b1": 3, "b3": 2, "b2": 1}
    frac = {r.business_id: r.number_rated for r in reviews.top_reviewed_businesses_sql(spark, d).collect()}
    assert frac == {"b1": 3.0, "b3": 2.0, "b2": 0.5}
    city = [(r.user_id, r.avg_rating) for r in reviews.city_user_ratings(spark, d).collect()]
    assert city == [("u1", 4.0), ("u2", 2.0)]
    city_all = [(r.user_id, round(r.avg_rating, 9)) for r in reviews.city_user_ratings_sql(spark, d).collect()]
    assert city_all == [("u1", 4.2), ("u2", 2.0)]
    unknown = rows_of(reviews.reviews_unknown_business(spark, d))
    assert unknown == [("b9", 1)]


def test_approx_distinct_reviewers_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = dict(duck_rows(duck(d), reviews._CTES + " SELECT bid, count(DISTINCT user_id) FROM rev_any GROUP BY bid"))
    approx = dict(rows_of(reviews.approx_distinct_reviewers(spark, d)))
    assert set(approx) == set(exact)
    errs = [abs(approx[b] - exact[b]) <= 0.15 * exact[b] + 1 for b in exact]
    assert all(errs)
    close = sum(abs(approx[b] - exact[b]) <= 0.10 * exact[b] + 1 for b in exact)
    assert close >= 0.95 * len(exact)


def _check_frequent(exact: dict, got: list[tuple]) -> None:
    n = sum(exact.values())
    found = dict(got)
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(found)
    assert all(exact[b] >= 0.005 * n and abs(c - exact[b]) <= 0.001 * n for b, c in found.items())
    assert [c for _, c in got] == sorted((c for _, c in got), reverse=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_businesses(spark, folder):
    d = data_dir(folder)
    exact = dict(duck_rows(duck(d), reviews._CTES + " SELECT bid, count(*) FROM rev_any GROUP BY bid"))
    _check_frequent(exact, rows_of(reviews.approx_top_reviewed_businesses(spark, d)))


def test_frequent_businesses_among_more_ids_than_are_tracked(spark):
    rows = spark.range(200_000).selectExpr("CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' ELSE string(id % 60000) END AS bid")
    exact = {r.bid: r["count"] for r in rows.groupBy("bid").count().collect()}
    _check_frequent(exact, rows_of(ops.frequent_bids(rows)))


def test_hot_business_is_split_when_nothing_is_broadcast(spark):
    d = data_dir("sf0.1")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.files.maxPartitionBytes": "1m",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    business = reviews._business(spark, d)
    found = src.reviews(src.load(spark, d, "reviews").repartition(16))
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        # Every address contains the empty text, so the hot business takes part.
        for result in (ops.city_user_ratings(business, found, ""), ops.city_review_ratings(business, found, ""), ops.reviewer_bias(found)):
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_top_reviewed_by_city_by_hand(spark):
    lines = {
        "locations": ["b1|1 A St| Ames |1|0|0", "b2|2 B St|AMES|1|0|0", "b3|3 C St||1|0|0", "b2|x|Bonn|1|0|0|more", "b9|x|Ames|1|0|0"],
        "business": ["b1::1 A St::List()", "b1::9 Z St::List()", "b1::1 A St::List()", "b2::2 B St::List()", "b3::3 C St::List()"],
        "reviews": ["r1::u::b1::5", "r1::u::b1::5", "r2::u::b2::4", "r3::u::b2::x", "r4::u::b9::1", "r5::u::b3::1"],
    }
    assert sorted(rows_of(reviews.top_reviewed_businesses_by_city(spark, line_tables(lines)))) == [
        ("ames", 1, "b2", "2 B St", "List()", 2), ("ames", 2, "b1", "1 A St", "List()", 1),
        ("ames", 2, "b1", "9 Z St", "List()", 1), ("bonn", 1, "b2", "2 B St", "List()", 2),
    ]
