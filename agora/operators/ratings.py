"""Movie-rating operators: reproducible split, ALS factorisation, error, per-key summaries."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import new_output_dir
from agora.sources.sinks import write_table

KEY = ["user_id", "movie_id"]
SPLIT_HASH_RANGE = 1 << 30
#: Blocks of users and of movies in a fit.
BLOCKS = 10


def hash_split(ratings: DataFrame, weights: tuple[float, float] = (6, 4), seed: int = 24) -> DataFrame:
    """Adds ``side`` ('train' or 'test') from a seeded hash of who rated what and when.

    Unlike ``randomSplit`` the side of a row does not depend on partitioning or
    row order, so re-runs and recomputation after a lost executor agree, and no
    extra pass or sort is needed. It does not depend on the rating's value either.
    """
    cut = float(weights[0]) / float(sum(weights))
    h = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in ratings.columns if c != "rating"]), F.lit(SPLIT_HASH_RANGE))
    return ratings.withColumn("side", F.when(h < F.lit(int(cut * SPLIT_HASH_RANGE)), "train").otherwise("test"))


def fit_recommender(
    train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.06, seed: int = 24, blocks: int = BLOCKS
) -> ALSModel:
    """Explicit-feedback ALS on ``(user_id, movie_id, rating)``.

    ``blocks`` is how many user blocks and item blocks ALS spreads its factor updates over. The fitted
    model depends on it, so it does not follow the cluster's size: raise it for large inputs, and keep it to
    reproduce a model.
    """
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=False,
        userCol="user_id", itemCol="movie_id", ratingCol="rating",
        coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks,
    )
    return als.fit(train.select(*KEY, "rating"))


def factors(model: ALSModel) -> DataFrame:
    """``(factor_of, id, features)``: the fitted user and movie factor vectors."""
    users = model.userFactors.select(F.lit("user").alias("factor_of"), "id", "features")
    items = model.itemFactors.select(F.lit("movie").alias("factor_of"), "id", "features")
    return users.unionByName(items)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with a double ``prediction``; pairs with an unseen user or movie are dropped."""
    model.setColdStartStrategy("drop")
    return model.transform(pairs).withColumn("prediction", F.col("prediction").cast("double"))


def held_out_error(model: ALSModel, split: DataFrame) -> DataFrame:
    """One row ``(mse, n_train, n_test, n_scored)`` from one pass over a split table."""
    model.setColdStartStrategy("nan")
    test = model.transform(split.where(F.col("side") == "test").select(*KEY, "rating")).select(
        F.lit("test").alias("side"), "rating", F.col("prediction").cast("double").alias("prediction")
    )
    train = split.where(F.col("side") == "train").select(
        F.lit("train").alias("side"), "rating", F.lit(None).cast("double").alias("prediction")
    )
    model.setColdStartStrategy("drop")
    scored = (F.col("side") == "test") & ~F.isnan("prediction")
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return test.unionByName(train).agg(
        F.avg(F.when(scored, err)).alias("mse"),
        F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("side") == "test", 1)).alias("n_test"),
        F.count(F.when(scored, 1)).alias("n_scored"),
    )


def latest_per_key(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, ts, n_lines)``: newest rating per pair, highest on a tie."""
    return ratings.groupBy(*KEY).agg(
        F.max(F.struct("ts", "rating")).alias("best"), F.count("*").cast("int").alias("n_lines")
    ).select(*KEY, "best.rating", "best.ts", "n_lines")


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: ratings, distinct raters, mean rating and its (smallest) title."""
    per_user = ratings.groupBy("movie_id", "user_id").agg(F.count("*").alias("c"), F.sum("rating").alias("s"))
    stats = per_user.groupBy("movie_id").agg(
        F.sum("c").alias("n_ratings"), F.count("*").alias("n_users"), (F.sum("s") / F.sum("c")).alias("mean_rating")
    )
    titles = movies.groupBy(F.col("movie_id").alias("movie_key")).agg(F.min("title").alias("title"))
    return stats.join(titles, F.col("movie_id").cast("string") == F.col("movie_key"), "left").select(
        "movie_id", F.col("n_ratings").cast("bigint").alias("n_ratings"), "n_users", "mean_rating", "title"
    )


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated on two or more lines, with distinct ratings and first/last time."""
    return (
        ratings.groupBy(*KEY)
        .agg(
            F.count("*").cast("int").alias("n_lines"),
            F.count_distinct("rating").cast("int").alias("distinct_ratings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n_lines") >= 2)
    )


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(genre, n_movies, n_ratings, mean_rating)`` over the rated movies of each genre.

    Ratings are summed per movie first (map-side combined, so a hugely
    popular movie is one row per task), then spread over the movie's
    '|'-separated genres; '(no genres listed)' names no genre. A movie listed
    on several metadata lines counts once per genre.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    genres = movies.select(
        F.col("movie_id").alias("movie_key"), F.explode(F.split("genres", r"\|")).alias("genre")
    ).where((F.col("genre") != "") & (F.col("genre") != "(no genres listed)")).distinct()
    joined = per_movie.join(genres, F.col("movie_id").cast("string") == F.col("movie_key"))
    return joined.groupBy("genre").agg(
        F.count("*").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def _best_unrated(ratings: DataFrame, k: int, best: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``(user_id, position, movie_id, score)``: the ``k`` movies with the highest score that each user hasn't rated.

    ``best(users, n)`` lists the n best movies for each user. Who rated r movies has ``k`` others among the r + k best.
    Users are served in groups by r, each at most four times the one before, so all lists together grow with the
    ratings, also if some rated nearly everything. Ties go to the smaller id.
    """
    rated = ratings.select(*KEY).distinct().groupBy("user_id").agg(F.count("*").alias("rated"))
    rated = write_table(rated, new_output_dir(ratings.sparkSession, "rated-counts"))
    most = rated.agg(F.max("rated")).first()[0] or 0
    low, high, lists = 0, k, []
    while not lists or low < most:
        users = rated.where((F.col("rated") > low) & (F.col("rated") <= high)).select("user_id")
        lists.append(best(users, k + min(high, most)))
        low, high = high, 4 * high
    unrated = reduce(DataFrame.unionByName, lists).join(ratings.select(*KEY), KEY, "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id"))
    return unrated.withColumn("position", place).where(F.col("position") <= k).select("user_id", "position", "movie_id", "score")


def top_predicted(model: ALSModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` unrated movies with the highest predicted rating for each user of ``ratings``.

    Spark's search over blocks of factors can't leave movies out itself. Users and movies that the model doesn't know are left out.
    """

    def best(users: DataFrame, n: int) -> DataFrame:
        found = model.recommendForUserSubset(users, n).select("user_id", F.explode("recommendations").alias("r"))
        return found.select("user_id", "r.movie_id", F.col("r.rating").cast("double").alias("score"))

    return _best_unrated(ratings, k, best)


def top_popular(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies that each user of ``ratings`` hasn't rated; ``score`` is the number of ratings."""
    counts = ratings.groupBy("movie_id").agg(F.count("*").cast("double").alias("score"))
    counts = write_table(counts, new_output_dir(ratings.sparkSession, "movie-counts"))
    return _best_unrated(ratings, k, lambda users, n: users.crossJoin(counts.orderBy(F.desc("score"), "movie_id").limit(n)))


def list_quality(listed: DataFrame, train: DataFrame, test: DataFrame, k: int = 10, liked: float = 4.0) -> DataFrame:
    """One row ``(users, precision, recall, ndcg)``: how well each user's list holds what they came to like.

    Liked are the movies of ``train`` that a user of ``train`` first rates in ``test``, with ``liked`` or more.
    """
    seen = train.select("user_id").distinct()
    good = test.where(F.col("rating") >= liked).select(*KEY).distinct()
    good = good.join(train.select(*KEY), KEY, "left_anti").join(train.select("movie_id").distinct(), "movie_id", "left_semi").join(seen, "user_id", "left_semi")
    gain = 1 / F.log2(F.col("position") + 1)
    hits = good.join(listed.select(*KEY, "position"), KEY, "left")
    users = hits.groupBy("user_id").agg(F.count("*").alias("liked"), F.count("position").alias("hits"), F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain"))
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("liked").cast("int"))), F.lit(0.0), lambda total, i: total + 1 / F.log2(i + 1))
    return users.agg(
        F.count("*").alias("users"), F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("liked")).alias("recall"), F.avg(F.col("gain") / best).alias("ndcg"),
    )
