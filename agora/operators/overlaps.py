"""For every set, the sets that have most members in common with it, without forming all pairs.

A member of d sets makes d² pairs, so members of many sets (a reviewer of thousands, a celebrity in everybody's friend
list) would cost more than all others together. Pairs are formed through the other, light members first. That gives every
set k neighbours and what it takes to be among them. Two sets share at most as many heavy members as
the one with fewer of them has, so most sets need no further neighbours, and of the pairs already found only those are
looked at again that heavy members can still lift. Pairs are many more than the rows they come from, so they hold numbers
instead of names, are dealt out to as many tasks as their number asks for, and only the k best of a set are kept once
they are ranked.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import new_output_dir
from agora.sources.sinks import write_table

#: Sets that a light member is in, at most.
LIGHT = 64
#: Pairs that a task counts and ranks, about: so many fit into its memory.
PAIRS = 1_000_000


def _ranked(pairs: DataFrame) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("shared"), "other")
    return pairs.withColumn("position", F.row_number().over(order))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("item", "other", "shared").unionByName(
        pairs.select(F.col("other").alias("item"), F.col("item").alias("other"), "shared")
    )


def light_pairs(rows: DataFrame) -> DataFrame:
    """``(item, other, shared)``, item < other: the light members that two sets share."""
    light = rows.where(~F.col("heavy")).groupBy("member").agg(F.sort_array(F.collect_list("item")).alias("items"))
    n = F.size("items").cast("long")
    made = light.agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0)).cast("long")).first()[0]
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), made // PAIRS + 1)
    found = light.select("items", F.posexplode("items").alias("place", "item"))
    found = found.select("item", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("other"))
    return found.repartition(tasks, "item", "other").groupBy("item", "other").agg(F.count("*").alias("shared"))


def lifted_pairs(pairs: DataFrame, heavy: DataFrame, needs: DataFrame) -> DataFrame:
    """``pairs`` that heavy members can lift to what one of the two needs, with these members counted in."""
    own, others = needs, needs.toDF("other", "other_heavies", "other_least", "other_last")
    most = F.least("heavies", "other_heavies") + F.col("shared")
    # With just as many members as the last neighbour has, only a set that comes before it gets in.
    lifts = (most > F.col("least")) | ((most == F.col("least")) & (F.col("other") <= F.col("last")))
    lifts_other = (most > F.col("other_least")) | ((most == F.col("other_least")) & (F.col("item") <= F.col("other_last")))
    open_ = pairs.join(own, "item").join(others, "other").where(lifts | lifts_other)
    # The members of the set that has fewer are looked up in the other.
    fewer = F.col("heavies") <= F.col("other_heavies")
    open_ = open_.select(
        "item", "other", "shared", F.when(fewer, F.col("item")).otherwise(F.col("other")).alias("small"),
        F.when(fewer, F.col("other")).otherwise(F.col("item")).alias("large"),
    )
    walked = open_.join(heavy.withColumnRenamed("item", "small"), "small")
    met = walked.join(heavy.withColumnRenamed("item", "large"), ["large", "member"], "left_semi")
    return met.groupBy("item", "other").agg((F.first("shared") + F.count("*")).alias("shared"))


def new_pairs(heavy: DataFrame, needs: DataFrame) -> DataFrame:
    """``(item, other, shared)`` through heavy members alone, for sets that have enough of them to need new neighbours.

    A set with just as many heavy members as it takes can only gain neighbours that come before its last one.
    """
    wanting = needs.where("heavies >= least").withColumn("limit", F.when(F.col("heavies") == F.col("least"), F.col("last")))
    own = heavy.join(wanting.select("item", "limit", "least"), "item")
    others = heavy.join(needs.select("item", "heavies"), "item").withColumnRenamed("item", "other")
    before = F.col("limit").isNull() | (F.col("other") < F.col("limit"))
    found = own.join(others, "member").where((F.col("item") != F.col("other")) & (F.col("heavies") >= F.col("least")) & before)
    return found.groupBy("item", "other").agg(F.count("*").alias("shared"))


def _numbered(rows: DataFrame, names: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the number of each name in ``columns``."""
    for column in columns:
        rows = rows.join(names.toDF(column, "number"), column).drop(column).withColumnRenamed("number", column)
    return rows


def most_shared(sets: DataFrame, k: int = 10, excluded: DataFrame | None = None, light: int = LIGHT) -> DataFrame:
    """``(item, position, other, shared)``: the ``k`` sets that share most members with each set, ties by smaller name.

    ``sets`` has a row ``(item, member)`` for every member of a set; repeats count once. A set that shares no member has no
    row. Pairs ``(item, other)`` in ``excluded``, which lists them both ways, are left out.
    """
    out = new_output_dir(sets.sparkSession, "overlaps")
    sets = write_table(sets.select("item", "member").distinct(), f"{out}/sets")
    # Numbers follow the order of the names, so ties are settled in the same way.
    names = write_table(sets.select("item").distinct().orderBy("item").withColumn("number", F.monotonically_increasing_id()), f"{out}/names")
    sizes = sets.groupBy("member").agg((F.count("*") > light).alias("heavy")).withColumn("number", F.monotonically_increasing_id())
    rows = sets.join(write_table(sizes, f"{out}/sizes"), "member").select("item", F.col("number").alias("member"), "heavy")
    rows = write_table(_numbered(rows, names, ["item"]), f"{out}/members")
    if excluded is not None:
        excluded = write_table(_numbered(excluded.select("item", "other"), names, ["item", "other"]), f"{out}/excluded")

    def allowed(pairs: DataFrame) -> DataFrame:
        return pairs if excluded is None else pairs.join(excluded, ["item", "other"], "left_anti")

    # Kept on the executors' disks as they were dealt out; files would be read by fewer tasks.
    pairs = allowed(light_pairs(rows)).persist(StorageLevel.DISK_ONLY)
    heavy = write_table(rows.where("heavy").select("item", "member"), f"{out}/heavy")
    counts = heavy.groupBy("item").agg(F.count("*").alias("heavies"))
    near = write_table(_ranked(_both_ways(pairs)).where(F.col("position") <= k), f"{out}/near")
    # The last of k neighbours found so far is what others have to beat.
    lasts = near.where(F.col("position") == k).select("item", F.col("shared").alias("least"), F.col("other").alias("last"))
    needs = counts.join(lasts, "item", "left").select("item", "heavies", F.coalesce("least", F.lit(0)).alias("least"), "last")
    needs = write_table(needs, f"{out}/needs")
    lifted = write_table(lifted_pairs(pairs, heavy, needs), f"{out}/lifted")
    pairs.unpersist()
    found = near.drop("position").unionByName(_both_ways(lifted)).unionByName(allowed(new_pairs(heavy, needs)))
    # A pair may be found in several ways; only the full count is the greatest.
    best = found.groupBy("item", "other").agg(F.max("shared").alias("shared"))
    best = _ranked(best).where(F.col("position") <= k)
    for column in ["item", "other"]:
        best = best.join(names.toDF("name", column), column).drop(column).withColumnRenamed("name", column)
    return best.select("item", "position", "other", "shared")
