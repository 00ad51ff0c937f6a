"""Batch jobs over business listings (``business``) and reviews (``reviews``).

Two parsing policies exist: the DataFrame jobs
keep only lines of the exact width, while the SQL jobs accept wider lines and
use their first fields. Jobs returning a report write a table and its lines
under their output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import store
from agora.operators import reviews as ops
from agora.operators.places import nearest_alike
from agora.session import new_output_dir
from agora.sources import lines as src
from agora.sources.sinks import text, write_report, write_table

CITY = "Palo Alto"
LISTING_OUT = ["business_id", "full_address", "categories"]


def _business(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    return src.business(src.load(spark, data_dir, "business"), exact=exact)


def _reviews(spark: SparkSession, data_dir: str, exact: bool = True, numeric_stars: bool = True) -> DataFrame:
    return src.reviews(src.load(spark, data_dir, "reviews"), exact=exact, numeric_stars=numeric_stars)


def _distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed review records with numeric stars, each distinct line once."""
    return _reviews(spark, data_dir).dropDuplicates(["review_id", "user_id", "bid", "stars_text"])


def top_reviewed_businesses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, divisor: int = 2
) -> DataFrame:
    """The k listings with the most listing-review pairs per bid, integer-divided by ``divisor``.

    Writes the table and report lines ``(bid,address,categories,count)``.
    """
    out = out_dir or new_output_dir(spark, "top_reviewed_businesses")
    top = ops.top_reviewed(_business(spark, data_dir), _reviews(spark, data_dir, numeric_stars=False), k, divisor)
    table = write_table(top, f"{out}/table")
    ordered = table.orderBy(F.desc("number_rated"), *LISTING_OUT)
    line = F.concat(
        F.lit("("), F.concat_ws(",", *[text(c) for c in LISTING_OUT], text("number_rated")), F.lit(")")
    )
    write_report(ordered, line, f"{out}/report")
    return ordered


# Most-reviewed listings as SQL over the named views business_records and review_records.
TOP_REVIEWED_BUSINESSES_SQL = """
WITH listing AS (
  SELECT bid, full_address, categories, count(*) AS listings
  FROM business_records GROUP BY bid, full_address, categories
), reviewed AS (
  SELECT bid, count(stars) AS reviews FROM review_records GROUP BY bid
)
SELECT l.bid AS business_id, l.full_address, l.categories,
       CAST(l.listings * r.reviews AS DOUBLE) / {divisor} AS number_rated
FROM listing l JOIN reviewed r ON l.bid = r.bid
ORDER BY number_rated DESC, business_id, full_address, categories
LIMIT {k}
"""


def top_reviewed_businesses_sql(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, divisor: int = 2
) -> DataFrame:
    """The k most-reviewed distinct listings by pair count divided by ``divisor`` as a fraction.

    Registers ``business_records`` and ``review_records`` as views and writes
    report lines ``bid<TAB>address<TAB>categories<TAB>count``. Pairs are
    counted per key on each side and multiplied, never materialised.
    """
    out = out_dir or new_output_dir(spark, "top_reviewed_businesses_sql")
    _business(spark, data_dir, exact=False).createOrReplaceTempView("business_records")
    _reviews(spark, data_dir, exact=False).createOrReplaceTempView("review_records")
    rows = spark.sql(TOP_REVIEWED_BUSINESSES_SQL.format(k=int(k), divisor=int(divisor)))
    table = write_table(rows, f"{out}/table")
    ordered = table.orderBy(F.desc("number_rated"), *LISTING_OUT)
    write_report(ordered, F.concat_ws("\t", *[text(c) for c in [*LISTING_OUT, "number_rated"]]), f"{out}/report")
    return ordered


def business_distinct_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k listed businesses with the most distinct reviewers, with their listings."""
    return ops.top_distinct_reviewers(_business(spark, data_dir), _reviews(spark, data_dir, numeric_stars=False), k)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reviewers per bid from a HyperLogLog++ sketch."""
    return ops.approx_distinct_reviewers(_reviews(spark, data_dir, numeric_stars=False), rsd)


def approx_top_reviewed_businesses(
    spark: SparkSession, data_dir: str, share: float = 0.01, tracked: int = 10_000
) -> DataFrame:
    """Bids holding at least ``share`` of all review records, with approximate counts.

    One pass with a sketch of at most ``tracked`` bids per task; estimates are within about 2.6 / ``tracked`` of all
    records. Bids below half the share never appear.
    """
    return ops.frequent_bids(_reviews(spark, data_dir, numeric_stars=False), share, tracked)


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed bid: review count, mean/min/max stars, and whether it is listed."""
    return ops.rating_stats(_distinct_reviews(spark, data_dir), _business(spark, data_dir))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: review count and mean stars."""
    return ops.user_mean_rating(_distinct_reviews(spark, data_dir))


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: mean stars against the mean stars of the businesses they review."""
    return ops.reviewer_bias(_distinct_reviews(spark, data_dir))


def city_businesses(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Distinct listings whose address names ``city``."""
    return ops.city_businesses(_business(spark, data_dir), city)


def city_review_ratings(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Every distinct review of a business located in ``city``: review_id, user_id, bid, stars."""
    return ops.city_review_ratings(_business(spark, data_dir), _reviews(spark, data_dir), city)


def reviews_unknown_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids named by reviews but by no listing, with their review line counts."""
    return ops.unknown_business(_reviews(spark, data_dir, numeric_stars=False), _business(spark, data_dir))


def business_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids listed with more than one distinct address or category text."""
    return ops.listing_conflicts(_business(spark, data_dir))


def business_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed bid: review lines, distinct review ids, and whether it is listed."""
    return ops.review_counts(_reviews(spark, data_dir, numeric_stars=False), _business(spark, data_dir))


def city_user_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None, city: str = CITY) -> DataFrame:
    """Each user's mean stars over distinct (city listing, review) pairs, highest first.

    Writes the table and report lines ``(user_id<TAB>,avg)``.
    """
    out = out_dir or new_output_dir(spark, "city_user_ratings")
    res = ops.city_user_ratings(_business(spark, data_dir), _reviews(spark, data_dir), city, dedupe=True)
    table = write_table(res, f"{out}/table")
    ordered = table.orderBy(F.desc("avg_rating"), "user_id")
    write_report(ordered, F.concat(F.lit("("), text("user_id"), F.lit("\t,"), text("avg_rating"), F.lit(")")), f"{out}/report")
    return ordered


# Mean stars per user over every (city listing, review) pair, as SQL over the named views.
CITY_USER_RATINGS_SQL = """
SELECT r.user_id, sum(r.stars * c.w) / sum(c.w) AS avg_rating
FROM review_records r JOIN city_listings c ON r.bid = c.bid
GROUP BY r.user_id
ORDER BY avg_rating DESC, user_id
"""


def city_user_ratings_sql(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, city: str = CITY
) -> DataFrame:
    """Each user's mean stars over all (city listing, review) pairs, repeats counted, highest first.

    Registers ``city_listings`` (listings per business of the city) and ``review_records`` as views and writes
    report lines ``user_id<TAB>avg``.
    """
    out = out_dir or new_output_dir(spark, "city_user_ratings_sql")
    ops.city_listings(_business(spark, data_dir, exact=False), city, dedupe=False).createOrReplaceTempView("city_listings")
    _reviews(spark, data_dir, exact=False).createOrReplaceTempView("review_records")
    res = spark.sql(CITY_USER_RATINGS_SQL)
    table = write_table(res, f"{out}/table")
    ordered = table.orderBy(F.desc("avg_rating"), "user_id")
    write_report(ordered, F.concat(text("user_id"), F.lit("\t"), text("avg_rating")), f"{out}/report")
    return ordered


def top_reviewed_businesses_by_city(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most-reviewed businesses of every city that the locations table names, with their listings."""
    parts = src.fields("|")
    places = src.load(spark, data_dir, "locations").select(F.get(parts, 0).alias("bid"), F.get(parts, 2).alias("city"))
    reviews = _reviews(spark, data_dir, numeric_stars=False)
    return ops.top_reviewed_by_city(places, _business(spark, data_dir), reviews, k)


def fair_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business's stars with its reviewers' harshness or generosity taken out."""
    return ops.fair_ratings(_distinct_reviews(spark, data_dir))


def also_reviewed_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every reviewed business the k others that most of its reviewers also reviewed."""
    return ops.also_reviewed(_reviews(spark, data_dir, numeric_stars=False), k)


def city_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviews and mean stars per city and category, with a total (null category) for every city."""
    parts = src.fields("|")
    places = src.load(spark, data_dir, "locations").select(F.get(parts, 0).alias("bid"), F.lower(F.trim(F.get(parts, 2))).alias("city"))
    return ops.city_category_ratings(places.where("city <> ''"), categories(_business(spark, data_dir)), _distinct_reviews(spark, data_dir))


def nearby_alternatives(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every business the k nearest others that share a category with it, to offer when it is full or closed."""
    parts = src.fields("|")
    degrees = [src.decimal_or_null(F.get(parts, i)).alias(name) for i, name in [(4, "latitude"), (5, "longitude")]]
    places = src.load(spark, data_dir, "locations").select(F.get(parts, 0).alias("bid"), *degrees)
    return nearest_alike(places, categories(_business(spark, data_dir)), k).withColumnRenamed("bid", "business_id")


def categories(business: DataFrame) -> DataFrame:
    """``(bid, category)`` of every listing, written ``List(a, b)``; a listing without any gives a null."""
    inside = F.regexp_extract("categories", r"(?s)^List\((.*)\)$", 1)
    return business.select("bid", F.explode_outer(F.filter(F.split(inside, ", ", -1), lambda c: c != "")).alias("category"))


def review_store_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2) -> DataFrame:
    """Load review lines into a table keyed by review_id, merging batches as upserts.

    The input is cut into ``batches`` batches by a hash of the line; each is
    merged in turn. For a review_id with differing records the greatest by
    (user_id, bid, stars) is kept, so merge order and re-runs do not matter.
    Malformed lines go to a quarantine table. Returns the final table.
    """
    out = out_dir or new_output_dir(spark, "review_store_merge")
    checked = src.check_reviews(src.load(spark, data_dir, "reviews"))
    write_table(src.quarantined(checked), f"{out}/quarantine")
    records = src.well_formed(checked, "line", "review_id", "user_id", "bid", "stars")
    table = f"{out}/reviews"
    for b in range(batches):
        merge_reviews(spark, table, records.where(F.pmod(F.xxhash64("line"), F.lit(batches)) == b), f"batch-{b}")
    return stored_reviews(spark, table)


def _review_table(table: str) -> store.KeyedTable:
    best = "struct<user_id:string,bid:string,stars:double>"
    return store.KeyedTable(table, f"review_id string, best {best}", ("review_id",), lambda: [F.max("best").alias("best")])


def merge_reviews(spark: SparkSession, table: str, batch: DataFrame, batch_name: str | None = None) -> None:
    """Upsert review records ``(review_id, user_id, bid, stars)`` into the keyed table at ``table``."""
    _review_table(table).merge(batch.select("review_id", F.struct("user_id", "bid", "stars").alias("best")), batch_name)


def stored_reviews(spark: SparkSession, table: str) -> DataFrame:
    """``(review_id, user_id, bid, stars)`` of the keyed table at ``table``."""
    return _review_table(table).rows(spark).select("review_id", "best.*")


# --- the same results in plain DuckDB SQL over the raw line tables ---------------------

_BIZ_CTES = """
biz AS (SELECT f[1] AS bid, f[2] AS full_address, f[3] AS categories
        FROM (SELECT string_split(line, '::') AS f FROM business) WHERE len(f) = 3),
biz_wide AS (SELECT f[1] AS bid, f[2] AS full_address, f[3] AS categories
             FROM (SELECT string_split(line, '::') AS f FROM business) WHERE len(f) >= 3)"""

_STARS = r"CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END"

_REV_CTES = f"""
rev_any AS (SELECT f[1] AS review_id, f[2] AS user_id, f[3] AS bid, f[4] AS stars_text, {_STARS} AS stars
            FROM (SELECT string_split(line, '::') AS f FROM reviews) WHERE len(f) = 4),
rev AS (SELECT * FROM rev_any WHERE stars IS NOT NULL),
rev_distinct AS (SELECT DISTINCT * FROM rev),
rev_wide AS (SELECT * FROM (SELECT f[1] AS review_id, f[2] AS user_id, f[3] AS bid, {_STARS} AS stars
             FROM (SELECT string_split(line, '::') AS f FROM reviews) WHERE len(f) >= 4) WHERE stars IS NOT NULL)"""

_CTES = "WITH" + _BIZ_CTES + "," + _REV_CTES

ALSO_REVIEWED_BUSINESSES_DUCKDB = _CTES + """,
r AS (SELECT DISTINCT bid, user_id FROM rev_any),
p AS (SELECT x.bid AS business_id, y.bid AS also_reviewed, count(*) AS shared_reviewers
      FROM r x JOIN r y ON x.user_id = y.user_id AND x.bid <> y.bid GROUP BY ALL)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY shared_reviewers DESC, also_reviewed) AS position,
       also_reviewed, shared_reviewers
FROM p QUALIFY position <= 10"""

CITY_CATEGORY_RATINGS_DUCKDB = _CTES + r""",
place AS (SELECT DISTINCT f[1] AS bid, lower(trim(f[3], ' ')) AS city FROM (SELECT string_split(line, '|') AS f FROM locations)
          WHERE trim(f[3], ' ') <> ''),
cat AS (SELECT DISTINCT bid, unnest(string_split(regexp_extract(categories, '^List\((.*)\)$', 1, 's'), ', ')) AS category FROM biz),
grp AS (SELECT bid, category FROM cat WHERE category <> '' UNION ALL SELECT DISTINCT bid, NULL FROM biz),
s AS (SELECT bid, count(*) AS n, sum(stars) AS stars FROM rev_distinct GROUP BY bid)
SELECT city, category, count(*) AS businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews, sum(stars) / sum(n) AS mean_stars
FROM place JOIN grp USING (bid) LEFT JOIN s USING (bid) GROUP BY ALL"""

NEARBY_ALTERNATIVES_DUCKDB = "WITH" + _BIZ_CTES + r""",
cat AS (SELECT bid, list_distinct(list_filter(flatten(list(string_split(regexp_extract(categories, '^List\((.*)\)$', 1, 's'), ', '))),
        lambda c: c <> '')) AS cats FROM biz GROUP BY bid),
spot AS (SELECT DISTINCT bid, radians(lat) AS lat, radians(lon) AS lon FROM (
    SELECT f[1] AS bid, TRY_CAST(f[5] AS DOUBLE) AS lat, TRY_CAST(f[6] AS DOUBLE) AS lon
    FROM (SELECT string_split(line, '|') AS f FROM locations)) WHERE lat IS NOT NULL AND lon IS NOT NULL),
place AS (SELECT * FROM spot JOIN cat USING (bid)),
pair AS (SELECT a.bid AS business_id, b.bid AS alternative, CAST(round(min(
    2 * 6371000 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))) AS BIGINT) AS distance_m
    FROM place a JOIN place b ON a.bid <> b.bid AND list_has_any(a.cats, b.cats) GROUP BY ALL)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY distance_m, alternative) AS position, alternative, distance_m
FROM pair QUALIFY position <= 10"""

TOP_REVIEWED_BUSINESSES_DUCKDB = _CTES + """
SELECT b.bid AS business_id, b.full_address, b.categories, CAST(count(*) // 2 AS BIGINT) AS number_rated
FROM (SELECT DISTINCT * FROM biz) b
JOIN (SELECT b.bid FROM biz b JOIN rev_any r ON b.bid = r.bid) p ON p.bid = b.bid
GROUP BY ALL
ORDER BY number_rated DESC, business_id, full_address, categories LIMIT 10"""

TOP_REVIEWED_BUSINESSES_SQL_DUCKDB = _CTES + """
SELECT b.bid AS business_id, b.full_address, b.categories, count(r.stars) / 2 AS number_rated
FROM biz_wide b JOIN rev_wide r ON b.bid = r.bid
GROUP BY ALL
ORDER BY number_rated DESC, business_id, full_address, categories LIMIT 10"""

BUSINESS_DISTINCT_REVIEWERS_DUCKDB = _CTES + """,
ranked AS (SELECT b.bid, count(DISTINCT r.user_id) AS reviewers
           FROM (SELECT DISTINCT bid FROM biz) b LEFT JOIN rev_any r ON r.bid = b.bid GROUP BY b.bid),
top AS (SELECT * FROM ranked ORDER BY reviewers DESC, bid LIMIT 10)
SELECT DISTINCT b.bid AS business_id, b.full_address, b.categories, t.reviewers
FROM top t JOIN biz b ON b.bid = t.bid
ORDER BY reviewers DESC, business_id, full_address, categories"""

BUSINESS_RATING_STATS_DUCKDB = _CTES + """
SELECT r.bid, count(*) AS n_reviews, avg(r.stars) AS mean_stars, min(r.stars) AS min_stars, max(r.stars) AS max_stars,
       r.bid IN (SELECT bid FROM biz) AS listed
FROM rev_distinct r GROUP BY r.bid"""

USER_MEAN_RATING_DUCKDB = _CTES + """
SELECT user_id, count(*) AS n_reviews, avg(stars) AS mean_stars FROM rev_distinct GROUP BY user_id"""

REVIEWER_RATING_BIAS_DUCKDB = _CTES + """,
m AS (SELECT bid, avg(stars) AS business_mean FROM rev_distinct GROUP BY bid)
SELECT r.user_id, count(*) AS n_reviews, avg(r.stars) AS mean_stars, avg(m.business_mean) AS mean_business_stars,
       avg(r.stars - m.business_mean) AS bias
FROM rev_distinct r JOIN m USING (bid) GROUP BY r.user_id"""

CITY_BUSINESSES_DUCKDB = _CTES + """
SELECT DISTINCT bid, full_address, categories FROM biz WHERE contains(full_address, 'Palo Alto')"""

CITY_REVIEW_RATINGS_DUCKDB = _CTES + """
SELECT review_id, user_id, bid, stars FROM rev_distinct
WHERE bid IN (SELECT bid FROM biz WHERE contains(full_address, 'Palo Alto'))"""

REVIEWS_UNKNOWN_BUSINESS_DUCKDB = _CTES + """
SELECT bid, count(*) AS review_lines FROM rev_any WHERE bid NOT IN (SELECT bid FROM biz) GROUP BY bid"""

BUSINESS_LISTING_CONFLICTS_DUCKDB = _CTES + """
SELECT bid, count(*) AS listing_lines, CAST(count(DISTINCT [full_address, categories]) AS INTEGER) AS versions
FROM biz GROUP BY bid HAVING count(DISTINCT [full_address, categories]) >= 2"""

BUSINESS_REVIEW_COUNTS_DUCKDB = _CTES + """
SELECT bid, count(*) AS review_lines, count(DISTINCT review_id) AS review_count,
       bid IN (SELECT bid FROM biz) AS listed
FROM rev_any GROUP BY bid"""

CITY_USER_RATINGS_DUCKDB = _CTES + """
SELECT user_id, avg(stars) AS avg_rating FROM (
  SELECT DISTINCT b.bid, b.full_address, b.categories, r.review_id, r.user_id, r.stars_text, r.stars
  FROM biz b JOIN rev r ON b.bid = r.bid WHERE contains(b.full_address, 'Palo Alto'))
GROUP BY user_id ORDER BY avg_rating DESC, user_id"""

CITY_USER_RATINGS_SQL_DUCKDB = _CTES + """
SELECT r.user_id, avg(r.stars) AS avg_rating
FROM biz_wide b JOIN rev_wide r ON b.bid = r.bid WHERE contains(b.full_address, 'Palo Alto')
GROUP BY r.user_id ORDER BY avg_rating DESC, user_id"""

REVIEW_STORE_MERGE_DUCKDB = _CTES + """
SELECT review_id, user_id, bid, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY user_id DESC, bid DESC, stars DESC) AS rn FROM rev)
WHERE rn = 1"""
