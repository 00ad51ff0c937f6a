"""The nearest places of a shared category.

Places are searched in passes. A pass lays a grid of cubes over the globe, twice as wide as its reach, so that all
that lies within reach of a place is in the eight cubes nearest to it. Who has found enough within reach is done; the
others go on with four times the reach. Somebody is only left where few places of the same category are near, so a
cube never holds many of those who still search: the pairs of a pass grow with the number of places, also in a city
whose restaurants are a third of everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import new_output_dir
from agora.sources.sinks import write_table

EARTH = 6_371_000.0
AXES = ["x", "y", "z"]


def _positions(latitude: Column, longitude: Column) -> list[Column]:
    """Metres from the middle of the earth along three axes."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [EARTH * F.cos(lat) * F.cos(lon), EARTH * F.cos(lat) * F.sin(lon), EARTH * F.sin(lat)]


def _metres() -> Column:
    """Whole metres over ground between ``x, y, z`` and ``to_x, to_y, to_z``."""
    straight = F.sqrt(sum((F.col(a) - F.col(f"to_{a}")) ** 2 for a in AXES))
    return F.round(2 * EARTH * F.asin(F.least(straight / (2 * EARTH), F.lit(1.0)))).cast("long")


def _cube(axis: str, width: float) -> Column:
    return F.floor(F.col(axis) / width)


def nearest_alike(places: DataFrame, categories: DataFrame, k: int = 10, reach: float = 100.0) -> DataFrame:
    """``(bid, position, alternative, distance_m)``: the ``k`` nearest others that share a category with each ``bid``.

    ``places`` is ``(bid, latitude, longitude)`` in degrees, ``categories`` ``(bid, category)``; a bid may have several of
    both, and its nearest place counts. Ties go to the smaller bid. Who has no place or no category is left out, as are
    nulls. ``reach`` is that of the first pass, in metres: it changes the work, never the result.
    """
    out = new_output_dir(places.sparkSession, "places")
    x, y, z = _positions(F.col("latitude"), F.col("longitude"))
    spots = places.dropna().select("bid", x.alias("x"), y.alias("y"), z.alias("z")).distinct()
    spots = write_table(spots.join(categories.dropna().distinct(), "bid"), f"{out}/places")
    # Of those at one spot, only the first by name can be among the nearest of anybody.
    first = F.row_number().over(Window.partitionBy("category", *AXES).orderBy("bid"))
    others = spots.withColumn("place", first).where(F.col("place") <= k + 1)
    others = write_table(others.select("category", F.col("bid").alias("alternative"), *[F.col(a).alias(f"to_{a}") for a in AXES]), f"{out}/others")
    spread = spots.agg(*[F.max(a) - F.min(a) for a in AXES]).first()
    widest = 2 * sum(s or 0.0 for s in spread)  # more than any two places are apart over ground

    by_distance = Window.partitionBy("bid").orderBy("distance_m", "alternative")
    step, done = 0, []
    while True:
        width, last = 2 * reach, reach > widest
        corners = F.explode(F.array(*[F.struct(*[F.lit(n >> i & 1).alias(a) for i, a in enumerate(AXES)]) for n in range(8)]))
        near = spots.select("*", corners.alias("corner")).select(
            "bid", "category", *AXES, *[(F.floor((F.col(a) - reach) / width) + F.col(f"corner.{a}")).alias(f"cube_{a}") for a in AXES]
        )
        cubes = others.select("*", *[_cube(f"to_{a}", width).alias(f"cube_{a}") for a in AXES])
        pairs = near.join(cubes, ["category", *[f"cube_{a}" for a in AXES]]).where("bid <> alternative")
        pairs = pairs.select("bid", "alternative", _metres().alias("distance_m"))
        if not last:
            pairs = pairs.where(F.col("distance_m") < int(reach))
        pairs = pairs.groupBy("bid", "alternative").agg(F.min("distance_m").alias("distance_m"))
        ranked = pairs.withColumn("position", F.row_number().over(by_distance)).where(F.col("position") <= k)
        found = write_table(ranked.select("bid", "position", "alternative", "distance_m"), f"{out}/{step}-found")
        full = found.where(F.col("position") == k).select("bid")
        done.append(found if last else found.join(full, "bid", "left_semi"))
        if last:
            break
        spots = write_table(spots.join(full, "bid", "left_anti"), f"{out}/{step}-left")
        if spots.isEmpty():
            break
        reach, step = 4 * reach, step + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
