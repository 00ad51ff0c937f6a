"""Operators over business listings and reviews.

Inputs are parsed records: business ``(bid, full_address, categories)`` and
reviews ``(review_id, user_id, bid, stars_text, stars)``. Reviews are the large,
skewed side (one business may hold a tenth of them), so every job aggregates
reviews per key before joining them to listings: a hot business then costs one
partial row per task instead of a skewed join partition, and the listing-review
pair counts the queries ask for are formed by multiplying per-key counts
instead of materialising the pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.overlaps import most_shared
from agora.operators.rounds import passed_on, settled_links
from agora.session import new_output_dir
from agora.sources.sinks import write_table

LISTING = ["bid", "full_address", "categories"]
REVIEW = ["review_id", "user_id", "bid", "stars_text"]
OUT_LISTING = ["business_id", "full_address", "categories"]


def _as_output(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("bid", "business_id")


def listing_counts(business: DataFrame) -> DataFrame:
    """``(bid, full_address, categories, listings)``: each distinct listing and its line count."""
    return business.groupBy(*LISTING).agg(F.count("*").alias("listings"))


def reviews_per_bid(reviews: DataFrame) -> DataFrame:
    """``(bid, reviews)``: review records per bid, repeats included (map-side combined)."""
    return reviews.groupBy("bid").agg(F.count("*").alias("reviews"))


def top_reviewed(business: DataFrame, reviews: DataFrame, k: int = 10, divisor: int = 2) -> DataFrame:
    """The k distinct listings whose bid has the most listing-review pairs, integer-divided.

    Pairs per bid = (listing lines of bid) × (review records of bid); every
    distinct listing of a counted bid carries that bid's ``number_rated``.
    Ties by business_id, full_address, categories.
    """
    listings = listing_counts(business)
    per_bid = listings.groupBy("bid").agg(F.sum("listings").alias("lines"))
    counted = per_bid.join(reviews_per_bid(reviews), "bid").select(
        "bid", F.expr(f"(lines * reviews) div {int(divisor)}").cast("bigint").alias("number_rated")
    )
    rows = _as_output(listings.join(counted, "bid").select(*LISTING, "number_rated"))
    return rows.orderBy(F.desc("number_rated"), *OUT_LISTING).limit(k)


def top_distinct_reviewers(business: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k listed bids with the most distinct reviewers, one row per distinct listing.

    Distinct (bid, user_id) pairs are formed first, so a hot business is spread
    over its reviewers before the per-bid count.
    """
    reviewers = (
        reviews.select("bid", "user_id").distinct().groupBy("bid").agg(F.count("*").alias("reviewers"))
    )
    listed = business.select("bid").distinct()
    ranked = listed.join(reviewers, "bid", "left").select(
        "bid", F.coalesce("reviewers", F.lit(0)).cast("bigint").alias("reviewers")
    )
    top = ranked.orderBy(F.desc("reviewers"), "bid").limit(k)
    rows = F.broadcast(top).join(business.select(*LISTING).distinct(), "bid")
    return _as_output(rows.select(*LISTING, "reviewers")).orderBy(F.desc("reviewers"), *OUT_LISTING)


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``(bid, approx_reviewers)`` from a HyperLogLog++ sketch per bid (relative error ``rsd``)."""
    return reviews.groupBy("bid").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_reviewers"))


def rating_stats(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Per bid: reviews, mean/min/max stars, and whether some listing has the bid.

    ``reviews`` should already hold each distinct line once.
    """
    stats = reviews.groupBy("bid").agg(
        F.count("*").alias("n_reviews"),
        F.avg("stars").alias("mean_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
    )
    listed = business.select("bid").distinct().withColumn("listed", F.lit(True))
    return stats.join(listed, "bid", "left").select(
        "bid", "n_reviews", "mean_stars", "min_stars", "max_stars", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def frequent_bids(reviews: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """``(bid, approx_reviews)`` of the bids that hold at least ``share`` of the reviews, by a frequent-items sketch."""
    k = min(tracked, math.ceil(2 / share))
    found = reviews.agg(F.expr(f"approx_top_k(bid, {k}, {tracked})").alias("top"), F.count("*").alias("n"))
    found = found.select(F.explode("top").alias("t"), "n").where(F.col("t.count") >= 0.75 * share * F.col("n"))
    return found.select(F.col("t.item").alias("bid"), F.col("t.count").alias("approx_reviews")).orderBy(F.desc("approx_reviews"), "bid")


def user_mean_rating(reviews: DataFrame) -> DataFrame:
    """``(user_id, n_reviews, mean_stars)`` over a user's review records."""
    return reviews.groupBy("user_id").agg(F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_stars"))


def in_city(business: DataFrame, city: str) -> DataFrame:
    """Listings whose address contains ``city`` anywhere, case-sensitively."""
    return business.where(F.col("full_address").contains(city))


def city_businesses(business: DataFrame, city: str) -> DataFrame:
    return in_city(business, city).select(*LISTING).distinct()


def _stored(per_bid: DataFrame, name: str) -> DataFrame:
    """A small table with a row per business, written before it is joined to the reviews.

    The planner then knows its size, and either broadcasts it or splits the business that holds many of the reviews.
    """
    return write_table(per_bid, new_output_dir(per_bid.sparkSession, name))


def _distinct(reviews: DataFrame) -> DataFrame:
    """Each review record once. They are dealt by review first, which leaves a join below free to split a business."""
    return reviews.repartition("review_id").dropDuplicates(REVIEW)


def city_review_ratings(business: DataFrame, reviews: DataFrame, city: str) -> DataFrame:
    """The distinct reviews of bids that have a listing in ``city``; only these are shuffled to find repeats."""
    bids = _stored(in_city(business, city).select("bid").distinct(), "city-businesses")
    return _distinct(reviews.join(bids, "bid", "left_semi")).select("review_id", "user_id", "bid", "stars")


def city_listings(business: DataFrame, city: str, dedupe: bool) -> DataFrame:
    """``(bid, w)``: how many listings each business has in ``city``, identical ones once with ``dedupe``; stored."""
    listings = in_city(business, city)
    if dedupe:
        listings = listings.select(*LISTING).distinct()
    return _stored(listings.groupBy("bid").agg(F.count("*").alias("w")), "city-listings")


def city_user_ratings(business: DataFrame, reviews: DataFrame, city: str, dedupe: bool = True) -> DataFrame:
    """Each user's mean stars over (city listing, review) pairs of the same bid.

    With ``dedupe`` identical listings and identical review records count once
    (the pairs are then distinct); otherwise every line counts. The pairs are
    never formed: per bid the number of city listings is joined onto the
    reviews, which then weigh their stars by it. Repeated reviews are removed
    after that join, so only reviews of city businesses are shuffled for it.
    """
    weighted = reviews.join(city_listings(business, city, dedupe), "bid")
    if dedupe:
        weighted = _distinct(weighted)
    return (
        weighted.groupBy("user_id")
        .agg((F.sum(F.col("stars") * F.col("w")) / F.sum("w")).alias("avg_rating"))
        .orderBy(F.desc("avg_rating"), "user_id")
    )


def unknown_business(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """``(bid, review_lines)`` for bids that reviews name and no listing has."""
    return reviews.groupBy("bid").agg(F.count("*").alias("review_lines")).join(
        business.select("bid"), "bid", "left_anti"
    )


def review_counts(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Per reviewed bid: review lines, distinct review ids, and whether it is listed."""
    per_id = reviews.groupBy("bid", "review_id").agg(F.count("*").alias("c"))
    per_bid = per_id.groupBy("bid").agg(
        F.sum("c").cast("bigint").alias("review_lines"), F.count("*").alias("review_count")
    )
    listed = business.select("bid").distinct().withColumn("listed", F.lit(True))
    return per_bid.join(listed, "bid", "left").select(
        "bid", "review_lines", "review_count", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def listing_conflicts(business: DataFrame) -> DataFrame:
    """``(bid, listing_lines, versions)`` for bids with two or more distinct listings."""
    return (
        listing_counts(business)
        .groupBy("bid")
        .agg(F.sum("listings").cast("bigint").alias("listing_lines"), F.count("*").cast("int").alias("versions"))
        .where(F.col("versions") >= 2)
    )


def reviewer_bias(reviews: DataFrame) -> DataFrame:
    """``(user_id, n_reviews, mean_stars, mean_business_stars, bias)`` per reviewer.

    ``bias`` is the reviewer's mean of (stars − the reviewed business's mean
    stars): negative for harsh reviewers, positive for generous ones.
    """
    means = _stored(reviews.groupBy("bid").agg(F.avg("stars").alias("business_mean")), "business-means")
    return (
        reviews.join(means, "bid")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("stars").alias("mean_stars"),
            F.avg("business_mean").alias("mean_business_stars"),
            F.avg(F.col("stars") - F.col("business_mean")).alias("bias"),
        )
    )


def top_reviewed_by_city(locations: DataFrame, business: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed listed businesses of every city, one row per distinct listing.

    ``(city, city_rank, business_id, full_address, categories, review_count)``; ``locations`` is ``(bid, city)``.
    Cities compare without case and surrounding spaces. Reviews are counted per business before anything is joined.
    """
    places = locations.select("bid", F.lower(F.trim("city")).alias("city")).where("city <> ''").distinct()
    counts = reviews.select("bid", "review_id").distinct().groupBy("bid").agg(F.count("*").alias("review_count"))
    listings = business.select(*LISTING).distinct()
    ranked = places.join(counts, "bid").join(listings.select("bid").distinct(), "bid", "left_semi")
    order = Window.partitionBy("city").orderBy(F.desc("review_count"), "bid")
    best = ranked.withColumn("city_rank", F.row_number().over(order)).where(F.col("city_rank") <= k)
    return _as_output(best.join(listings, "bid")).select("city", "city_rank", *OUT_LISTING, "review_count")


def also_reviewed(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``(business_id, position, also_reviewed, shared_reviewers)``: the ``k`` others that most reviewers of a business also reviewed.

    A reviewer counts once for a business; ties go to the smaller id.
    """
    found = most_shared(reviews.select(F.col("bid").alias("item"), F.col("user_id").alias("member")), k)
    return found.toDF("business_id", "position", "also_reviewed", "shared_reviewers")


def city_category_ratings(places: DataFrame, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(city, category, businesses, reviews, mean_stars)`` per city and category, and per city with a null category.

    ``places`` is ``(bid, city)``, ``listings`` ``(bid, category)`` with a null category for a business without any, and
    ``reviews`` holds each review once. Reviews are summed per business before anything is joined. A business is dealt to all
    its categories and once to its city's total, so one with several categories counts once there.
    """
    sums = reviews.groupBy("bid").agg(F.count("*").alias("reviews"), F.sum("stars").alias("stars"))
    # The total is a category of its own that every listed business has.
    dealt = F.explode(F.array(F.struct(F.lit(False).alias("total"), "category"), F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("category"))))
    groups = listings.select("bid", dealt.alias("group")).select("bid", "group.*").where("total or category is not null").distinct()
    rows = places.distinct().join(groups, "bid").join(_stored(sums, "review-sums"), "bid", "left")
    return rows.groupBy("city", "total", "category").agg(
        F.count("*").alias("businesses"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("reviews")).alias("mean_stars"),
    ).drop("total")


def fair_ratings(reviews: DataFrame, pull: float = 5.0, accuracy: float = 1e-5) -> DataFrame:
    """``(business_id, n_reviews, mean_stars, fair_stars)``: a business's stars without its reviewers' harshness or generosity.

    Stars are taken as the overall mean plus an offset of the user and one of the business. The offsets fit the reviews best
    in least squares, ``pull`` times each one's square counted in, so few reviews move an offset little. Users' and
    businesses' offsets are found in turn from each other until none changes by more than ``accuracy``. ``reviews`` should hold
    each review once; they are summed per user and business first. The sums are dealt out once by user and once by business,
    with numbers for ids, and a round moves only offsets.
    """
    out = new_output_dir(reviews.sparkSession, "fair-ratings")
    sums = write_table(reviews.groupBy("user_id", "bid").agg(F.count("*").alias("n"), F.sum("stars").alias("stars")), f"{out}/sums")
    mean = sums.agg(F.try_divide(F.sum("stars"), F.sum("n"))).first()[0] or 0.0

    def side(of: str) -> DataFrame:
        """Every user or business with a number, its reviews and how many ``links`` to the other side they make."""
        rows = sums.groupBy(of).agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"), F.count("*").alias("links"))
        return write_table(rows.withColumn("number", F.monotonically_increasing_id()), f"{out}/{of}")

    users, businesses = side("user_id"), side("bid")
    pairs = sums.select("user_id", "bid", F.col("n").alias("weight"))
    for of, name, rows in [("user_id", "user", users), ("bid", "business", businesses)]:
        pairs = pairs.join(rows.select(of, F.col("number").alias(name), F.col("links").alias(f"{name}_links")), of).drop(of)
    pairs = write_table(pairs, f"{out}/pairs")
    by_user = settled_links(pairs.select(F.col("user").alias("source"), F.col("user_links").alias("links"), F.col("business").alias("target"), "weight"))
    by_business = settled_links(pairs.select(F.col("business").alias("source"), F.col("business_links").alias("links"), F.col("user").alias("target"), "weight"))

    def offsets(explained: Column) -> Column:
        """What the reviews of each row leave unexplained by the other side's offsets, pulled towards 0."""
        return ((F.col("stars") - F.col("n") * mean - explained) / (F.col("n") + pull)).alias("value")

    def found(of: DataFrame, links: DataFrame, others: DataFrame, path: str) -> DataFrame:
        given = passed_on(links, others).withColumnRenamed("target", "number")
        rows = of.join(given, "number").select(F.col("number").alias("source"), "links", offsets(F.col("given")))
        return write_table(rows, path)

    offset, step = write_table(businesses.select(F.col("number").alias("source"), "links", offsets(F.lit(0.0))), f"{out}/0"), 0
    while True:
        step += 1
        new = found(businesses, by_user, found(users, by_business, offset, f"{out}/{step}-users"), f"{out}/{step}")
        change = new.join(offset.withColumnRenamed("value", "old"), "source").agg(F.max(F.abs(F.col("value") - F.col("old")))).first()[0]
        offset = new
        if change is None or change <= accuracy:
            break
    by_user.unpersist()
    by_business.unpersist()
    rated = businesses.join(offset.select(F.col("source").alias("number"), "value"), "number")
    return rated.select(
        F.col("bid").alias("business_id"), F.col("n").alias("n_reviews"), (F.col("stars") / F.col("n")).alias("mean_stars"), (F.col("value") + mean).alias("fair_stars")
    )
