"""Connected components of a graph given as an edge table.

Stars are rewired in rounds: every node hangs its larger neighbours, and then its
smaller ones, on the smallest node it knows. The number of rounds grows with the
logarithm of the longest path, not with its length. Each round writes its tables
to the session's shared folder, so a lost executor re-reads files, and the planner
knows the sizes it joins: it broadcasts a small side or splits a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import new_output_dir
from agora.sources.sinks import write_table


def _hang(edges: DataFrame, by: str, path: str) -> DataFrame:
    """``(node, root)``: the smallest neighbour known to each node of column ``by``."""
    other = "lo" if by == "hi" else "hi"
    return write_table(edges.groupBy(F.col(by).alias("node")).agg(F.min(other).alias("root")), path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: the smallest node reachable from every node that ``edges`` joins.

    Direction, repeats, self-links and rows with a null end do not matter; a node
    without any link to another node is not in the result.
    """
    out = new_output_dir(edges.sparkSession, "components")
    x, y = F.col(a), F.col(b)
    pairs = edges.where(x != y).select(F.least(x, y).alias("lo"), F.greatest(x, y).alias("hi")).distinct()
    pairs = write_table(pairs, f"{out}/0")
    state, step = None, 0
    while True:
        new = pairs.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state, step = new, step + 1
        # Each node with a smaller neighbour passes it on to its larger neighbours ...
        small = _hang(pairs, "hi", f"{out}/{step}-large")
        wide = pairs.join(small, pairs.lo == small.node, "left").select(F.coalesce("root", "lo").alias("lo"), "hi")
        wide = write_table(wide.distinct(), f"{out}/{step}-wide")
        # ... and then joins its smaller neighbours to the smallest of them.
        small = _hang(wide, "hi", f"{out}/{step}-small")
        near = wide.join(small, wide.hi == small.node).select(F.col("root").alias("lo"), F.col("lo").alias("hi"))
        near = near.where("lo <> hi").union(small.select(F.col("root").alias("lo"), F.col("node").alias("hi")))
        pairs = write_table(near.distinct(), f"{out}/{step}")
    roots = pairs.select(F.col("lo").alias("node")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
