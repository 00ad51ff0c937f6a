"""Pass values along links again and again without moving the links.

Scores that depend on each other are found in rounds, and each round takes every link once. The links are dealt out by their
source a single time and stay there, so that a round moves only the values and what has been summed for each target.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Links in a row, about; a source with more of them has several rows, which go to different tasks.
ROW = 4096


def _rows(links: str) -> Column:
    return F.ceil(F.col(links) / ROW).cast("int")


def settled_links(links: DataFrame) -> DataFrame:
    """``links`` ``(source, links, target, weight)``, where ``links`` counts those of the source, kept for :func:`passed_on`.

    They lie on the executors' disks until the caller unpersists them.
    """
    rows = links.select("source", F.pmod(F.xxhash64("target"), _rows("links")).cast("int").alias("row"), F.struct("target", "weight").alias("to"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "source", "row").groupBy("source", "row").agg(F.collect_list("to").alias("targets"))
    return rows.persist(StorageLevel.DISK_ONLY)


def passed_on(settled: DataFrame, values: DataFrame) -> DataFrame:
    """``(target, given)``: the sum of ``weight`` times ``value`` over a target's links, from ``values`` ``(source, links, value)``."""
    dealt = values.select("source", F.explode(F.sequence(F.lit(0), _rows("links") - 1)).alias("row"), "value")
    met = settled.join(dealt, ["source", "row"]).select(F.explode("targets").alias("to"), "value")
    return met.groupBy("to.target").agg(F.sum(F.col("to.weight") * F.col("value")).alias("given"))
