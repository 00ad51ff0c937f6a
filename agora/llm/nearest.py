"""Exact nearest neighbours by a block matrix join.

Query vectors and all vectors are packed into blocks of rows, and every pair of blocks makes one
tile. Within a tile the vectors are rounded to 8-bit integers, one scale each, and one matrix
product gives all inner products of the rounded vectors. What rounding can have changed is bounded
by the length of what it took away, so a query only needs the vectors whose least possible distance
does not exceed its k-th smallest greatest possible one. Those few are measured again on the original
vectors, heaps keep each query's best over the tiles of a task, and a last ranking merges the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Vectors in a block: a tile of two full blocks takes about 50 MB.
BLOCK = 1024
#: Queries whose heaps a task keeps at a time.
HEAPS = 100_000
PACKED = "dim int, ids binary, vectors binary"
#: The integer products are summed in 32-bit floats, which is exact up to this many dimensions at a time.
EXACT_DIMS = 1024


def _packed(vectors: DataFrame, block: int) -> DataFrame:
    """``(dim, ids, vectors)``: up to ``block`` vectors of one length in each row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def row(dim: int, n: int) -> pa.RecordBatch:
            ids, rows = (np.concatenate(x) for x in zip(*waiting[dim]))
            waiting[dim] = [(ids[n:], rows[n:])]
            return pa.RecordBatch.from_pylist(
                [{"dim": dim, "ids": ids[:n].tobytes(), "vectors": rows[:n].tobytes()}],
                pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]),
            )

        for batch in batches:
            ids, lists = batch.column("id").to_numpy(), batch.column("vector")
            flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for dim in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == dim)
                rows = flat[starts[at][:, None] + np.arange(dim)]
                waiting.setdefault(dim, []).append((ids[at], rows))
                while sum(len(x) for x, _ in waiting[dim]) >= block:
                    yield row(dim, block)
        for dim in waiting:
            if any(len(x) for x, _ in waiting[dim]):
                yield row(dim, block)

    return vectors.mapInArrow(pack, PACKED)


def _rounded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (as floats, for the fast product), their scale, and the lengths of the rounded and of the rest."""
    scale = np.maximum(np.abs(rows).max(1, keepdims=True) / 127, np.finfo(float).tiny)
    ints = np.rint(rows / scale)
    whole = ints * scale
    return ints.astype(np.float32), scale[:, 0], np.linalg.norm(whole, axis=1), np.linalg.norm(rows - whole, axis=1)


def tile(ids_q: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[int, float, int]]:
    """``(query, distance, vector)``: at least the ``k`` nearest vectors of ``x`` to every row of ``q``, itself left out."""
    a, scale_a, norm_a, rest_a = _rounded(q)
    b, scale_b, norm_b, rest_b = _rounded(x)
    inner = np.zeros((len(q), len(x)))
    for i in range(0, q.shape[1], EXACT_DIMS):
        inner += a[:, i:i + EXACT_DIMS] @ b[:, i:i + EXACT_DIMS].T
    inner *= scale_a[:, None]
    inner *= scale_b
    length = (q * q).sum(1)[:, None] + (x * x).sum(1)
    slack = norm_a[:, None] * rest_b + rest_a[:, None] * (norm_b + rest_b) + 1e-12 * length
    least = length - 2 * inner
    least[ids_q[:, None] == ids] = np.inf
    slack *= 2
    most = least + slack
    least -= slack
    kth = np.partition(most, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
    for i, limit in enumerate(kth):
        near = np.flatnonzero((least[i] <= limit) & np.isfinite(least[i]))
        away = x[near] - q[i]
        for distance, vector in zip(np.sqrt((away * away).sum(1)).tolist(), ids[near].tolist()):
            yield int(ids_q[i]), distance, vector


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    block: int = BLOCK,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors nearest to each query by Euclidean distance.

    The nearest comes first and ties go to the smaller id; a query is no neighbour of itself. Vectors that
    are null, all zero, or hold a null or non-finite component take no part, as query or as neighbour, and
    only vectors of equal length are compared. Repeated rows count as often as they occur.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))

    def merged(best: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
        found = [(query, -v, -d) for query, heap in best.items() for d, v in heap]
        columns = list(zip(*found)) or [[], [], []]
        best.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
            ["query_id", id_col, "score"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                ids_q, ids = np.frombuffer(row["ids_q"], np.int64), np.frombuffer(row["ids"], np.int64)
                q = np.frombuffer(row["q"], np.float64).reshape(len(ids_q), -1)
                x = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
                for query, distance, vector in tile(ids_q, q, ids, x, k):
                    heap = best.setdefault(query, [])
                    if len(heap) < k:
                        heapq.heappush(heap, (-distance, -vector))
                    else:
                        heapq.heappushpop(heap, (-distance, -vector))
                if len(best) > HEAPS:
                    yield merged(best)
        yield merged(best)

    # Every group of vector blocks meets all query blocks; how many groups there are changes only who does the work.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = _packed(usable(queries), block).withColumnsRenamed({"ids": "ids_q", "vectors": "q"})
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = _packed(usable(vectors), block).withColumn("part", F.pmod(F.hash("ids"), F.lit(groups)))
    tiles = left.join(right, ["dim", "part"])
    found = tiles.mapInArrow(search, f"query_id long, {id_col} long, score double")
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score"
    )
