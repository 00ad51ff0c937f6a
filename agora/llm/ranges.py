"""Put rows in the order of an id without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered_ranges(df: DataFrame, id_col: str, count: int) -> DataFrame:
    """``df`` with ``part``: the number, below ``count``, of the range of ids that a row falls in.

    The ranges are in ascending order and hold about as many rows each. Only the ids are read to find them.
    """
    cuts = df.approxQuantile(id_col, [i / count for i in range(1, count)], 1 / (8 * count)) if count > 1 else []
    bounds = F.array(*[F.lit(int(c)).cast("long") for c in sorted(set(cuts))]).cast("array<long>")
    return df.withColumn("part", F.aggregate(bounds, F.lit(0), lambda n, cut: n + (F.col(id_col) > cut).cast("int")))
