"""Batch jobs over movie ratings (``ratings``), metadata (``movies``) and feature rows (``item_vectors``).

Model jobs fit with Spark ML (ALS, k-means); fitting is the only eager step. ``blocks`` is how many blocks of
users and of movies ALS spreads its work over; raise it for large inputs.
Split and training tables are written before fitting so that every model pass
re-reads stored rows instead of re-parsing the raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import clusters, store
from agora.operators import ratings as ops
from agora.session import new_output_dir
from agora.sources import lines as src
from agora.sources.sinks import text, write_report, write_table

SEED = 24


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.ratings(src.load(spark, data_dir, "ratings"))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.movies(src.load(spark, data_dir, "movies"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.one_vector_per_movie(src.item_vectors(src.load(spark, data_dir, "item_vectors")))


def _split(spark: SparkSession, data_dir: str, out: str, seed: int = SEED) -> DataFrame:
    split = ops.hash_split(_ratings(spark, data_dir), (6, 4), seed)
    return write_table(split, f"{out}/split")


# --- ratings ---------------------------------------------------------------------------

def ratings_split(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Every parsed rating with its side, about 60% 'train' and 40% 'test', fixed by ``seed``.

    Writes the training and test sets as two tables.
    """
    out = out_dir or new_output_dir(spark, "ratings_split")
    split = ops.hash_split(_ratings(spark, data_dir), (6, 4), seed)
    train = write_table(split.where(F.col("side") == "train"), f"{out}/train")
    test = write_table(split.where(F.col("side") == "test"), f"{out}/test")
    return train.unionByName(test)


def recommender_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED, blocks: int = ops.BLOCKS
) -> DataFrame:
    """User and movie factors of ALS (rank 10, 10 iterations, λ 0.06) fitted on the training side.

    Saves the model and the factor table.
    """
    out = out_dir or new_output_dir(spark, "recommender_fit")
    split = _split(spark, data_dir, out, seed)
    model = ops.fit_recommender(split.where(F.col("side") == "train"), seed=seed, blocks=blocks)
    model.write().save(f"{out}/model")
    return write_table(ops.factors(model), f"{out}/factors")


def rating_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED, blocks: int = ops.BLOCKS
) -> DataFrame:
    """Predicted rating of every test rating whose user and movie were seen in training."""
    out = out_dir or new_output_dir(spark, "rating_predictions")
    split = _split(spark, data_dir, out, seed)
    model = ops.fit_recommender(split.where(F.col("side") == "train"), seed=seed, blocks=blocks)
    test = split.where(F.col("side") == "test").select("user_id", "movie_id", "rating")
    return write_table(ops.predict(model, test).select("user_id", "movie_id", "rating", "prediction"), f"{out}/predictions")


def recommender_mse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED, blocks: int = ops.BLOCKS
) -> DataFrame:
    """Held-out mean squared error of ALS, with train, test and scored counts.

    Writes the one-row table and the report line ``Mean Squared Error = value``.
    """
    out = out_dir or new_output_dir(spark, "recommender_mse")
    split = _split(spark, data_dir, out, seed)
    model = ops.fit_recommender(split.where(F.col("side") == "train"), seed=seed, blocks=blocks)
    table = write_table(ops.held_out_error(model, split), f"{out}/table")
    write_report(table, F.concat(F.lit("Mean Squared Error = "), text("mse")), f"{out}/report")
    return table


def tune_recommender(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = (5, 10, 20), regs: Sequence[float] = (0.02, 0.06, 0.2), seed: int = SEED,
    blocks: int = ops.BLOCKS,
) -> DataFrame:
    """``(factors, regularisation, mse, best)``: the held-out error of every setting, the lowest marked."""
    split = _split(spark, data_dir, new_output_dir(spark, "tune_recommender"), seed)
    train = split.where(F.col("side") == "train")
    errors = {
        (rank, reg): ops.held_out_error(ops.fit_recommender(train, rank=rank, reg=reg, seed=seed, blocks=blocks), split).first().mse
        for rank in sorted(ranks) for reg in sorted(regs)
    }
    best = min(errors, key=lambda setting: (errors[setting] is None, errors[setting] or 0.0, setting))
    rows = [(rank, float(reg), mse, (rank, reg) == best) for (rank, reg), mse in errors.items()]
    return spark.createDataFrame(rows, "factors int, regularisation double, mse double, best boolean")


def recommend_top_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, seed: int = SEED, blocks: int = ops.BLOCKS
) -> DataFrame:
    """For every user the ``k`` movies they haven't rated that ALS, fitted on all ratings, scores highest."""
    out = out_dir or new_output_dir(spark, "recommend_top_movies")
    ratings = write_table(_ratings(spark, data_dir), f"{out}/ratings")
    model = ops.fit_recommender(ratings, seed=seed, blocks=blocks)
    return write_table(ops.top_predicted(model, ratings, k), f"{out}/lists")


def recommendation_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, seed: int = SEED, blocks: int = ops.BLOCKS
) -> DataFrame:
    """``(method, users, precision, recall, ndcg)``: how well the model's lists, and lists of the most-rated movies, hold what users like.

    Lists are made from the training side of the ratings and judged by the other one.
    """
    out = out_dir or new_output_dir(spark, "recommendation_quality")
    split = _split(spark, data_dir, out, seed)
    train, test = (split.where(F.col("side") == side) for side in ("train", "test"))
    model = ops.fit_recommender(train, seed=seed, blocks=blocks)
    lists = {"model": ops.top_predicted(model, train, k), "popular": ops.top_popular(train, k)}
    rows = [ops.list_quality(found, train, test, k).select(F.lit(name).alias("method"), "*") for name, found in lists.items()]
    return write_table(rows[0].unionByName(rows[1]), f"{out}/quality")


def latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2) -> DataFrame:
    """The current rating per (user, movie) and its number of lines, merged batch by batch into a keyed table.

    The ratings are cut into ``batches`` batches by a hash of the line. The newest rating (highest on equal times)
    replaces an older one, and re-running a batch leaves the table unchanged.
    """
    out = out_dir or new_output_dir(spark, "latest_ratings")
    checked = src.check_ratings(src.load(spark, data_dir, "ratings"))
    records = src.well_formed(checked, "line", "user_id", "movie_id", "rating", "ts")
    for b in range(batches):
        merge_ratings(spark, f"{out}/latest", records.where(F.pmod(F.xxhash64("line"), F.lit(batches)) == b), f"batch-{b}")
    return current_ratings(spark, f"{out}/latest")


def _latest(table: str) -> store.KeyedTable:
    return store.KeyedTable(
        table, "user_id int, movie_id int, latest struct<ts:bigint,rating:double>, n_lines bigint", ("user_id", "movie_id"),
        lambda: [F.max("latest").alias("latest"), F.sum("n_lines").alias("n_lines")],
    )


def merge_ratings(spark: SparkSession, table: str, batch: DataFrame, batch_name: str) -> None:
    """Upsert one named batch of ratings into the keyed table at ``table``."""
    rows = batch.select("user_id", "movie_id", F.struct("ts", "rating").alias("latest"), F.lit(1).cast("bigint").alias("n_lines"))
    _latest(table).merge(rows, batch_name)


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """``(user_id, movie_id, rating, ts, n_lines)`` of the keyed table at ``table``."""
    rows = _latest(table).rows(spark)
    return rows.select("user_id", "movie_id", "latest.rating", "latest.ts", F.col("n_lines").cast("int").alias("n_lines"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: ratings, distinct raters, mean rating and title."""
    return ops.movie_stats(_ratings(spark, data_dir), _movies(spark, data_dir))


def movie_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated movies, ratings and mean rating."""
    return ops.genre_ratings(_ratings(spark, data_dir), _movies(spark, data_dir))


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-movie pairs rated on several lines."""
    return ops.duplicate_pairs(_ratings(spark, data_dir))


# --- clusters --------------------------------------------------------------------------

def movie_cluster_assignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, seed: int = SEED
) -> DataFrame:
    """The k-means cluster (k = 10, at most 30 iterations) of every movie vector; centres kept beside it."""
    out = out_dir or new_output_dir(spark, "movie_cluster_assignments")
    vectors = write_table(_vectors(spark, data_dir), f"{out}/vectors")
    model = clusters.fit_clusters(vectors, k=k, seed=seed)
    write_table(clusters.centres(spark, model), f"{out}/centres")
    return write_table(clusters.assign_clusters(model, vectors), f"{out}/assignments")


def cluster_centres(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, seed: int = SEED) -> DataFrame:
    """The fitted k-means centres with their sizes; the model is saved too."""
    out = out_dir or new_output_dir(spark, "cluster_centres")
    vectors = write_table(_vectors(spark, data_dir), f"{out}/vectors")
    model = clusters.fit_clusters(vectors, k=k, seed=seed)
    model.write().save(f"{out}/model")
    return write_table(clusters.centres(spark, model), f"{out}/centres")


def movie_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10, n: int = 5, seed: int = SEED
) -> DataFrame:
    """Up to ``n`` titled movies of each of ``k`` clusters, lowest movie ids first.

    Writes the rows and one report line per cluster: its members as
    ``id<TAB>title<TAB>genres`` joined by ', ', then a TAB and the cluster.
    """
    out = out_dir or new_output_dir(spark, "movie_clusters")
    vectors = write_table(_vectors(spark, data_dir), f"{out}/vectors")
    model = clusters.fit_clusters(vectors, k=k, seed=seed)
    rows = write_table(clusters.first_members(clusters.assign_clusters(model, vectors), _movies(spark, data_dir), n), f"{out}/table")
    member = F.concat_ws("\t", text("movie_id"), text("title"), text("genres"))
    report = rows.groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("movie_id", member.alias("m")))).alias("ms")
    ).orderBy("cluster")
    write_report(report, F.concat(F.array_join(F.transform("ms", lambda e: e["m"]), ", "), F.lit("\t"), text("cluster")), f"{out}/report")
    return rows.orderBy("cluster", "movie_id")


def vectors_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector movie ids with no metadata line, and whether their vector is all zeros."""
    vectors = src.item_vectors(src.load(spark, data_dir, "item_vectors"))
    return clusters.without_metadata(vectors, _movies(spark, data_dir))


# --- the same results in plain DuckDB SQL over the raw line tables ---------------------

_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_INT = r"'[+-]?[0-9]+'"

_RATINGS_CTE = f"""
WITH r AS (
  SELECT CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
         CAST(f[4] AS BIGINT) AS ts
  FROM (SELECT string_split(line, '::') AS f FROM ratings)
  WHERE len(f) = 4 AND regexp_full_match(f[1], {_INT}) AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], {_INT}) AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], {_NUM}) AND regexp_full_match(f[4], {_INT}) AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL),
m AS (SELECT f[1] AS movie_id, f[2] AS title FROM (SELECT string_split(line, '::') AS f FROM movies) WHERE len(f) >= 3),
v AS (SELECT f[1] AS movie_id, list_transform(f[2:], lambda x: CAST(x AS DOUBLE)) AS features
      FROM (SELECT string_split(line, ' ') AS f FROM item_vectors)
      WHERE len(f) = 101 AND list_bool_and(list_transform(f[2:], lambda x: regexp_full_match(x, {_NUM}))))"""

LATEST_RATINGS_DUCKDB = _RATINGS_CTE + """
SELECT user_id, movie_id, arg_max(rating, [ts, rating]) AS rating, max(ts) AS ts, CAST(count(*) AS INTEGER) AS n_lines
FROM r GROUP BY user_id, movie_id"""

MOVIE_RATING_STATS_DUCKDB = _RATINGS_CTE + """
SELECT r.movie_id, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating,
       (SELECT min(title) FROM m WHERE m.movie_id = CAST(r.movie_id AS VARCHAR)) AS title
FROM r GROUP BY r.movie_id"""

DUPLICATE_RATINGS_DUCKDB = _RATINGS_CTE + """
SELECT user_id, movie_id, CAST(count(*) AS INTEGER) AS n_lines, CAST(count(DISTINCT rating) AS INTEGER) AS distinct_ratings,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY user_id, movie_id HAVING count(*) >= 2"""

MOVIE_GENRE_RATINGS_DUCKDB = _RATINGS_CTE + """,
g AS (SELECT DISTINCT movie_id, unnest(string_split(f[3], '|')) AS genre
      FROM (SELECT f[1] AS movie_id, f FROM (SELECT string_split(line, '::') AS f FROM movies) WHERE len(f) >= 3))
SELECT g.genre, count(DISTINCT r.movie_id) AS n_movies, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM r JOIN g ON g.movie_id = CAST(r.movie_id AS VARCHAR)
WHERE g.genre NOT IN ('', '(no genres listed)')
GROUP BY g.genre"""

VECTORS_WITHOUT_METADATA_DUCKDB = _RATINGS_CTE + """
SELECT movie_id, bool_and(list_bool_and(list_transform(features, lambda x: x = 0))) AS all_zero
FROM v WHERE movie_id NOT IN (SELECT movie_id FROM m) GROUP BY movie_id"""
