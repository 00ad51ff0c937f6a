"""Near-duplicate documents by SimHash, searched with chains of fingerprint segments.

A fingerprint's bits are cut into ``max_bits + 1`` segments laid out in a ring. If two
fingerprints differ in at most ``max_bits`` bits, then from some segment on, every chain
of consecutive segments stays within its proportional share of that budget: none in the
first, at most one in the first two, and so on round the ring. The first two segments
make the join key (the second one also with one of its set bits cleared, which meets the
fingerprint that lacks that bit); the longer chains prune before the whole distance is
compared. Equal fingerprints are merged first, so copies never meet each other.

A key that more than ``HOT_KEY`` different fingerprints share is not joined, for its pairs
would grow with the square of the group. Those fingerprints are linked through midpoints
instead: two of them are near exactly if some value lies within half the distance of both, where an odd
distance has a smaller and a larger half.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.components import connected_components
from agora.session import new_output_dir
from agora.sources.sinks import write_table

BITS = 64
SEED = 42
#: A fingerprint has about 2,000 midpoints at four bits: beyond that many partners they cost less than pairs.
HOT_KEY = 2048
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text: the majority of each bit over the hashes of its word shingles.

    Words are what ASCII white space leaves, with A-Z lower-cased; a text with fewer words
    than a shingle is one shingle, and one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    n = len(words) - width + 1
    starts, ends = starts[:n], ends[width - 1:] - 1
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, CHUNK):
        spans = zip(starts[i:i + CHUNK].tolist(), ends[i:i + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def _segments(count: int) -> list[list[int]]:
    """The bit numbers of ``count`` segments of nearly equal width."""
    return [part.tolist() for part in np.array_split(np.arange(BITS), count)]


def _signed(bits: list[int]) -> int:
    """The mask of the given bits as a signed 64-bit integer."""
    return int.from_bytes(sum(1 << b for b in bits).to_bytes(8, "big"), "big", signed=True)


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _far(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.col(b))


def _keyed(nodes: DataFrame, segments: list[list[int]]) -> tuple[DataFrame, DataFrame]:
    """The fingerprints by join key: as they are, and with one set bit of the second segment cleared."""
    starts = range(len(segments))
    pairs = [segments[i] + segments[(i + 1) % len(segments)] for i in starts]
    masks = F.array(*[F.struct(F.lit(i).alias("chain"), F.lit(_signed(pairs[i])).alias("mask")) for i in starts])
    flips = F.array(*[
        F.struct(F.lit(i).alias("chain"), F.lit(_signed(pairs[i])).alias("mask"), F.lit(_signed([bit])).alias("bit"))
        for i in starts for bit in segments[(i + 1) % len(segments)]
    ])
    masked = F.col("fp").bitwiseAND(F.col("m.mask"))
    whole = nodes.select("fp", "node", F.explode(masks).alias("m")).select(
        F.col("m.chain").alias("chain"), masked.alias("key"), "fp", "node"
    )
    cleared = nodes.select("fp", "node", F.explode(flips).alias("m")).where(
        F.col("fp").bitwiseAND(F.col("m.bit")) != 0
    ).select(F.col("m.chain").alias("chain"), masked.bitwiseXOR(F.col("m.bit")).alias("key"), "fp", "node")
    return whole, cleared


def _midpoint_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links between near fingerprints of ``nodes``, as many as they have midpoints and not as they have pairs.

    Every value within half the distance gathers the fingerprints around it. Those within the smaller half are
    near all others; each is linked to the smallest of them.
    """
    half = (max_bits + 1) // 2
    offsets = [_signed(list(c)) for r in range(half + 1) for c in combinations(range(BITS), r)]
    spread = nodes.select("fp", "node", F.explode(_longs(offsets)).alias("offset"))
    inner = F.bit_count("offset") <= max_bits // 2
    around = spread.select("fp", "node", _far("fp", "offset").alias("mid"), inner.alias("inner"))
    first = F.min(F.when(F.col("inner"), F.struct("node", "fp"))).over(Window.partitionBy("mid"))
    linked = around.select("fp", F.col("node").alias("b"), first.alias("first")).where(F.col("first.node") != F.col("b"))
    return linked.where(F.bit_count(_far("fp", "first.fp")) <= max_bits).select(F.col("first.node").alias("a"), "b")


def near_links(nodes: DataFrame, max_bits: int = 4, hot_key: int = HOT_KEY) -> DataFrame:
    """``(a, b)`` links that join every two of the distinct fingerprints ``(fp, node)`` at most ``max_bits`` apart.

    Two near fingerprints have a link or a path of links; none joins fingerprints further apart.
    """
    if max_bits < 1:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    segments = _segments(max_bits + 1)
    count = len(segments)
    whole, cleared = _keyed(nodes, segments)
    hot = whole.groupBy("chain", "key").count().where(F.col("count") > hot_key).select("chain", "key")
    hot = write_table(hot, new_output_dir(nodes.sparkSession, "hot-keys"))
    on = ["chain", "key"]
    a = whole.join(hot, on, "left_anti").withColumnsRenamed({"fp": "fp_a", "node": "a"})
    b = whole.withColumn("same", F.lit(True)).union(cleared.withColumn("same", F.lit(False)))
    b = b.withColumnsRenamed({"fp": "fp_b", "node": "b"})
    near = (~F.col("same") | (F.col("a") < F.col("b"))) & (F.col("a") != F.col("b"))
    for length in range(3, count + 1):
        chains = [_signed(sum((segments[(i + k) % count] for k in range(length)), [])) for i in range(count)]
        chain = F.element_at(_longs(chains), F.col("chain") + 1)
        near &= F.bit_count(_far("fp_a", "fp_b").bitwiseAND(chain)) <= length * max_bits // count
    links = a.join(b, on).where(near).select("a", "b")
    if hot.isEmpty():
        return links.distinct()
    crowded = whole.union(cleared).join(hot, on, "left_semi").select("fp", "node").distinct()
    return links.union(_midpoint_links(crowded, max_bits)).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits reach,
    the document's own included. A null text counts as an empty one. A repeated row is returned as
    often as it occurs. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    out = new_output_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("fp"))
    rows = write_table(rows, f"{out}/fingerprints")
    nodes = write_table(rows.groupBy("fp").agg(F.min("id").alias("node")), f"{out}/distinct")
    groups = connected_components(near_links(nodes, max_bits))
    groups = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(groups, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
