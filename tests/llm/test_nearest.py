import math
import random

from agora.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, id string, score string"


def slow(vectors, queries, k):
    rows = []
    for q in queries:
        near = sorted((math.dist(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
        rows += [(q, n + 1, i, round(d, 9)) for n, (d, i) in enumerate(near)]
    return sorted(rows)


def test_against_brute_force_with_ties_and_odd_vectors(spark):
    draw = random.Random(3)
    vectors = {i: [float(draw.randint(-3, 3)) for _ in range(6)] + [1.0] for i in range(300)}
    odd = {1000: None, 1001: [0.0] * 7, 1002: [None] + [1.0] * 6, 1003: [math.nan] * 7, 1004: [math.inf] * 7}
    rows = spark.createDataFrame([(i, v, "x", "y") for i, v in [*vectors.items(), *odd.items()]], SCHEMA)
    found = nearest.nearest(rows, rows.where("vec_id % 20 = 0"), k=5, block=64).collect()
    assert sorted((q, r, i, round(s, 9)) for q, r, i, s in found) == slow(vectors, range(0, 300, 20), 5)


def test_few_or_no_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0], "", ""), (1, [3.0], "", "")], SCHEMA)
    assert [tuple(r) for r in nearest.nearest(rows, rows.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    assert nearest.nearest(rows.limit(0), rows.limit(0)).collect() == []
