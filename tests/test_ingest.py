"""Line parsers and the line-quality profile against DuckDB, and quarantine contents."""

from __future__ import annotations

import os

import pytest

from agora.plans import ingest
from agora.sources import lines as src
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, line_tables, rows_of

CASES = [
    ("read_adjacency", ingest.READ_ADJACENCY_DUCKDB),
    ("read_users", ingest.READ_USERS_DUCKDB),
    ("read_business", ingest.READ_BUSINESS_DUCKDB),
    ("read_reviews", ingest.READ_REVIEWS_DUCKDB),
    ("read_ratings", ingest.READ_RATINGS_DUCKDB),
    ("read_item_vectors", ingest.READ_ITEM_VECTORS_DUCKDB),
    ("read_movies", ingest.READ_MOVIES_DUCKDB),
    ("input_line_quality", ingest.INPUT_LINE_QUALITY_DUCKDB),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(rows_of(getattr(ingest, name)(spark, d)), duck_rows(duck(d), sql))


def test_quarantine_keeps_reasons(spark, out_dir):
    d = line_tables({
        "ratings": ["1::2::4::1700000000", "1::2::NA::1700000000", "1::2::4", "99999999999::2::4::1", "1::2::4.5::x"],
    })
    parsed = rows_of(ingest.read_ratings(spark, d, out_dir))
    assert parsed == [(1, 2, 4.0, 1700000000)]
    bad = {r.line: r.reason for r in spark.read.parquet(os.path.join(out_dir, "quarantine")).collect()}
    assert bad == {
        "1::2::NA::1700000000": "rating is not a number",
        "1::2::4": "expected 4 fields, found 3",
        "99999999999::2::4::1": "user_id is not a 32-bit integer",
        "1::2::4.5::x": "timestamp is not an integer",
    }


def test_adjacency_edge_lines(spark):
    # Made-up friend lists: space instead of TAB, trailing comma, empty list, two TABs.
    d = line_tables({"adjacency": ["1\t2,3,", "2 1,3", "3\t", "4\t1\t2", "5\t1,,1"]})
    got = sorted(rows_of(ingest.read_adjacency(spark, d)))
    assert got == [("1", ("2", "3")), ("5", ("1", "1"))]


def test_malformed_policies(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    d = line_tables({"business": ["b1::1 Oak St::List(Food)", "b4::4 Fir St"]})
    path = os.path.join(d, "business.parquet")
    assert [r.bid for r in src.read_table(spark, path, "business", "drop").collect()] == ["b1"]
    kept = src.read_table(spark, path, "business", "keep").collect()
    assert {(r.bid, r.reason) for r in kept} == {(None, "expected 3 fields, found 2"), ("b1", None)}
    with pytest.raises((PySparkException, CapturedException, Exception)) as err:
        src.read_table(spark, path, "business", "fail").collect()
    assert "malformed line" in str(err.value)
    with pytest.raises(ValueError):
        src.read_table(spark, path, "business", "ignore")


def test_any_schema_separator_and_width(spark):
    path = os.path.join(line_tables({"places": ["a|1|2.5", "b|x|1", "c||1", "d|4", "e|5|6|more", "|7|8"]}), "places.parquet")
    schema = "name string, n int, x double"
    rows = lambda **how: rows_of(src.read_delimited(spark, path, "|", schema, **how))
    assert rows() == [("a", 1, 2.5), ("", 7, 8.0)]
    assert rows(exact=False) == [("a", 1, 2.5), ("e", 5, 6.0), ("", 7, 8.0)]
    assert [r[-1] for r in rows(on_malformed="keep")] == [
        None, "n is not a number", "n is not a number", "expected 3 fields, found 2", "expected 3 fields, found 4", None
    ]


def test_fail_policy_fires_whatever_is_read(spark):
    path = os.path.join(line_tables({"places": ["a|1", "b"]}), "places.parquet")
    df = src.read_delimited(spark, path, "|", "name string, n int", on_malformed="fail")
    for read in (df.count, df.select("n").collect, df.collect):
        with pytest.raises(Exception, match="malformed line"):
            read()


def test_locations_by_hand(spark):
    lines = ["b1|1 A St| Ames |501|1.5|-2", "b2|x|y|1|n/a|2", "b3|x|y|1|1|2|more", "b4|x|y|1"]
    assert sorted(rows_of(ingest.read_locations(spark, line_tables({"locations": lines})))) == [
        ("b1", "1 A St", " Ames ", "501", 1.5, -2.0, True), ("b3", "x", "y", "1", 1.0, 2.0, False)
    ]
