"""k-means clustering of movie feature vectors and the cluster report."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def one_vector_per_movie(vectors: DataFrame) -> DataFrame:
    """``(movie_id, features)`` once per movie id (repeated lines collapse)."""
    return vectors.groupBy("movie_id").agg(F.min("features").alias("features"))


def fit_clusters(vectors: DataFrame, k: int = 10, max_iter: int = 30, seed: int = 24) -> KMeansModel:
    """Euclidean k-means (k-means|| start) on the unscaled vectors."""
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec", predictionCol="cluster", distanceMeasure="euclidean")
    return km.fit(vectors.select(array_to_vector("features").alias("vec")))


def assign_clusters(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """``(movie_id, cluster)``: the nearest centre of each vector."""
    return model.transform(vectors.select("movie_id", array_to_vector("features").alias("vec"))).select(
        "movie_id", F.col("cluster").cast("int").alias("cluster")
    )


def centres(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """``(cluster, centre, size)`` of a fitted model (k rows)."""
    sizes = model.summary.clusterSizes if model.hasSummary else [None] * len(model.clusterCenters())
    rows = [(i, [float(x) for x in c], int(s) if s is not None else None)
            for i, (c, s) in enumerate(zip(model.clusterCenters(), sizes))]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, size bigint")


def first_members(assignments: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """``(cluster, movie_id, title, genres)``: up to ``n`` titled movies per cluster, lowest ids first.

    Movies without metadata drop out in the join; the per-group limit runs as
    a window group limit, so no cluster is gathered whole.
    """
    titled = assignments.join(movies.select("movie_id", "title", "genres").distinct(), "movie_id")
    w = Window.partitionBy("cluster").orderBy("movie_id", "title", "genres")
    return (
        titled.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cluster", "movie_id", "title", "genres")
    )


def without_metadata(vectors: DataFrame, movies: DataFrame) -> DataFrame:
    """``(movie_id, all_zero)`` for vector ids that no movie line has."""
    return (
        vectors.join(movies.select("movie_id"), "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(F.bool_and(F.forall("features", lambda x: x == 0.0)).alias("all_zero"))
    )

