"""Ingest jobs: parse each raw line table into a typed table plus a quarantine table.

Each ``read_*`` job writes the well-formed rows to ``<out>/<table>`` and the
rejected lines with their reason to ``<out>/quarantine`` and returns the
parsed table. ``input_line_quality`` profiles all raw tables in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.session import new_output_dir
from agora.sources import lines as src
from agora.sources.sinks import write_table

LOCATION = "bid string, street string, city string, postal_code string, latitude double, longitude double"
LINE_TABLES = ["adjacency", "users", "business", "reviews", "ratings", "item_vectors", "movies"]


def _read_job(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out = out_dir or new_output_dir(spark, f"read_{name}")
    check, cols = src.CHECKS[name]
    checked = check(src.load(spark, data_dir, name))
    write_table(src.quarantined(checked), f"{out}/quarantine")
    parsed = src.well_formed(checked, *cols)
    if name == "adjacency":
        parsed = parsed.where(F.size("friends") > 0)
    return write_table(parsed, f"{out}/{name}")


def read_locations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where businesses are, with ``exact_width`` false for lines that have further fields; malformed lines are set aside."""
    out = out_dir or new_output_dir(spark, "read_locations")
    checked = src.check_delimited(src.load(spark, data_dir, "locations"), "|", LOCATION, exact=False)
    write_table(src.quarantined(checked), f"{out}/quarantine")
    names = src.StructType.fromDDL(LOCATION).names
    return write_table(src.well_formed(checked, *names, "exact_width"), f"{out}/locations")


def read_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Friend lists as (uid, friends); lines without exactly one TAB are quarantined."""
    return _read_job(spark, data_dir, "adjacency", out_dir)


def read_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles as ten text columns; lines with fewer than ten fields are quarantined."""
    return _read_job(spark, data_dir, "users", out_dir)


def read_business(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listings as (bid, full_address, categories); other widths are quarantined."""
    return _read_job(spark, data_dir, "business", out_dir)


def read_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews with numeric stars; other widths and non-numeric stars are quarantined."""
    return _read_job(spark, data_dir, "reviews", out_dir)


def read_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings as (user_id int, movie_id int, rating double, ts bigint); malformed lines quarantined."""
    return _read_job(spark, data_dir, "ratings", out_dir)


def read_item_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movie vectors of exactly 100 numeric values; others quarantined."""
    return _read_job(spark, data_dir, "item_vectors", out_dir)


def read_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movies as (movie_id, title, genres) from the first three fields; shorter lines quarantined."""
    return _read_job(spark, data_dir, "movies", out_dir)


def line_quality(name: str, lines: DataFrame) -> DataFrame:
    """One row of line counts for one raw table, from a single aggregation over distinct lines."""
    check, _ = src.CHECKS[name]
    per_line = check(lines).groupBy("line").agg(
        F.count("*").alias("c"), F.max(F.col("reason").isNotNull()).alias("bad")
    )
    return per_line.agg(
        F.sum("c").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("c"))), F.lit(0)).alias("malformed"),
        F.count("*").alias("distinct_lines"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        (F.coalesce("lines", F.lit(0)) - F.col("malformed")).cast("bigint").alias("well_formed"),
        F.col("malformed").cast("bigint").alias("malformed"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
    )


def input_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: lines, well-formed and malformed lines, and distinct line texts."""
    parts = [line_quality(name, src.load(spark, data_dir, name)) for name in LINE_TABLES]
    return reduce(DataFrame.unionByName, parts)


# --- the same results in plain DuckDB SQL over the raw line tables ---------------------

_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_INT = r"'[+-]?[0-9]+'"

READ_ADJACENCY_DUCKDB = """
SELECT p[1] AS uid, list_filter(string_split(p[2], ','), lambda x: x <> '') AS friends
FROM (SELECT string_split(line, chr(9)) AS p FROM adjacency)
WHERE len(p) = 2 AND len(list_filter(string_split(p[2], ','), lambda x: x <> '')) > 0"""

READ_USERS_DUCKDB = """
SELECT f[1] AS uid, f[2] AS fname, f[3] AS lname, f[4] AS addr, f[5] AS city, f[6] AS state,
       f[7] AS zip, f[8] AS country, f[9] AS uname, f[10] AS dob
FROM (SELECT string_split(line, ',') AS f FROM users) WHERE len(f) >= 10"""

READ_BUSINESS_DUCKDB = """
SELECT f[1] AS bid, f[2] AS full_address, f[3] AS categories
FROM (SELECT string_split(line, '::') AS f FROM business) WHERE len(f) = 3"""

READ_REVIEWS_DUCKDB = f"""
SELECT f[1] AS review_id, f[2] AS user_id, f[3] AS bid, CAST(f[4] AS DOUBLE) AS stars
FROM (SELECT string_split(line, '::') AS f FROM reviews)
WHERE len(f) = 4 AND regexp_full_match(f[4], {_NUM})"""

READ_RATINGS_DUCKDB = f"""
SELECT CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
       CAST(f[4] AS BIGINT) AS ts
FROM (SELECT string_split(line, '::') AS f FROM ratings)
WHERE len(f) = 4 AND regexp_full_match(f[1], {_INT}) AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], {_INT}) AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], {_NUM}) AND regexp_full_match(f[4], {_INT}) AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL"""

READ_ITEM_VECTORS_DUCKDB = f"""
SELECT f[1] AS movie_id, list_transform(f[2:], lambda v: CAST(v AS DOUBLE)) AS features
FROM (SELECT string_split(line, ' ') AS f FROM item_vectors)
WHERE len(f) = 101 AND list_bool_and(list_transform(f[2:], lambda v: regexp_full_match(v, {_NUM})))"""

READ_MOVIES_DUCKDB = """
SELECT f[1] AS movie_id, f[2] AS title, f[3] AS genres
FROM (SELECT string_split(line, '::') AS f FROM movies) WHERE len(f) >= 3"""


def _quality_sql(table: str, malformed: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS lines, count(*) - count(*) FILTER (WHERE {malformed}) AS well_formed,
       count(*) FILTER (WHERE {malformed}) AS malformed, count(DISTINCT line) AS distinct_lines FROM {table}"""


INPUT_LINE_QUALITY_DUCKDB = "\nUNION ALL\n".join(
    [
        _quality_sql("adjacency", "len(string_split(line, chr(9))) <> 2"),
        _quality_sql("users", "len(string_split(line, ',')) < 10"),
        _quality_sql("business", "len(string_split(line, '::')) <> 3"),
        _quality_sql(
            "reviews",
            f"NOT (len(string_split(line, '::')) = 4 AND regexp_full_match(string_split(line, '::')[4], {_NUM}))",
        ),
        _quality_sql("ratings", "NOT (" + " AND ".join([
            "len(string_split(line, '::')) = 4",
            f"regexp_full_match(string_split(line, '::')[1], {_INT})",
            "TRY_CAST(string_split(line, '::')[1] AS INTEGER) IS NOT NULL",
            f"regexp_full_match(string_split(line, '::')[2], {_INT})",
            "TRY_CAST(string_split(line, '::')[2] AS INTEGER) IS NOT NULL",
            f"regexp_full_match(string_split(line, '::')[3], {_NUM})",
            f"regexp_full_match(string_split(line, '::')[4], {_INT})",
            "TRY_CAST(string_split(line, '::')[4] AS BIGINT) IS NOT NULL",
        ]) + ")"),
        _quality_sql(
            "item_vectors",
            f"NOT (len(string_split(line, ' ')) = 101 AND "
            f"list_bool_and(list_transform(string_split(line, ' ')[2:], lambda v: regexp_full_match(v, {_NUM}))))",
        ),
        _quality_sql("movies", "len(string_split(line, '::')) < 3"),
    ]
)
