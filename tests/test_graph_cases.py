"""Hand-made friend graphs and graph laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.operators import graph
from agora.plans import friends
from agora.sources import lines as src
from tests.conftest import data_dir, line_tables, rows_of

# A small made-up graph: ids compare as text ("10" < "2"), user 5 lists 1 and 2
# without being listed back, user 4 lists nobody.
SMALL = ["1\t2,3,10", "2\t1,3,10", "3\t1,2", "10\t1,2,9", "9\t10", "4\t", "5\t1,2"]
PROFILES = [
    "1,Ann,Lee,1 A St,Town,State,1000,US,ann,1/2/1990",
    "2,Bob,Ray,2 B St,Town,State,2000,US,bob,3/4/1991",
    "3,Cid,Fox,3 C St,Town,State,3000,US,cid,5/6/1992",
]


def _adj(spark, lines):
    return src.adjacency(src.load(spark, line_tables({"adjacency": lines}), "adjacency"))


def test_mutual_counts_by_hand(spark):
    got = dict(((a, b), c) for a, b, c in rows_of(graph.mutual_friend_counts(_adj(spark, SMALL), keep_zero=True)))
    assert got == {
        ("1", "2"): 2, ("1", "3"): 1, ("1", "10"): 1, ("2", "3"): 1, ("10", "2"): 1,
        ("10", "9"): 0, ("1", "5"): 2, ("2", "5"): 2,
    }
    positive = rows_of(graph.mutual_friend_counts(_adj(spark, SMALL)))
    assert sorted((a, b) for a, b, _ in positive) == sorted(k for k, v in got.items() if v > 0)


def test_mutual_lists_by_hand(spark):
    got = {(a, b): m for a, b, m in rows_of(graph.mutual_friend_lists(_adj(spark, SMALL)))}
    assert got[("1", "2")] == ("10", "3")
    assert got[("10", "9")] == ()
    assert got[("1", "5")] == ("1", "2")


def test_user_without_friends_gives_no_pair(spark):
    rows = rows_of(graph.mutual_friend_counts(_adj(spark, SMALL), keep_zero=True))
    assert all("4" not in (a, b) for a, b, _ in rows)


def test_self_listing_and_repeated_lines(spark):
    # Made-up lines: user 7 lists itself, user 8 has two different lines.
    lines = ["7\t7,8", "8\t7,9", "8\t7", "9\t8"]
    got = {(a, b): m for a, b, m in rows_of(graph.mutual_friend_lists(_adj(spark, lines)))}
    # (7,7) carries 7's own list; (7,8) is listed by both: {7,8} ∩ ({7,9} ∩ {7}) = {7}
    assert got[("7", "7")] == ("7", "8")
    assert got[("7", "8")] == ("7",)
    # (8,9): 8's line listing 9 is {7,9}, 9's line is {8}: empty intersection
    assert got[("8", "9")] == ()


def test_top_pairs_take_k_before_profiles(spark, out_dir):
    d = line_tables({"adjacency": SMALL, "users": PROFILES})
    rows = friends.top_friend_pairs(spark, d, out_dir, k=3).collect()
    # top three are (1,2), (1,5), (2,5); only (1,2) has both profiles
    assert [(r.friend1, r.friend2, r.mutual_count, r.fname, r.fname2) for r in rows] == [("1", "2", 2, "Ann", "Bob")]
    same = friends.top_friend_pairs_sql(spark, d, out_dir + "-sql", k=3).collect()
    assert [tuple(r) for r in same] == [tuple(r) for r in rows]
    report = spark.read.text(out_dir + "/report").collect()
    assert report[0].value.split("\t")[:2] == ["2", "Ann"] and len(report[0].value.split("\t")) == 19


def test_mutual_report_layout(spark, out_dir):
    d = line_tables({"adjacency": SMALL})
    friends.mutual_friends(spark, d, out_dir)
    lines = [r.value for r in spark.read.text(out_dir + "/report").collect()]
    assert lines[0] == "(1,10)\t1" and "(10,9)\t0" not in lines


def test_triangle_law_on_symmetric_graph(spark):
    adj = graph.symmetric_adjacency(src.adjacency(src.load(spark, data_dir("sf0.01"), "adjacency")))
    sym = adj.select("uid", "friends")
    tri = graph.triangle_count(sym).first()
    total = graph.mutual_friend_counts(sym, keep_zero=True).agg(F.sum("mutual_count")).first()[0]
    assert total == 3 * tri.triangles
    assert tri.edges == graph.mutual_friend_counts(sym, keep_zero=True).count()


def test_common_pairs_cover_linked_mutual_counts(spark):
    # On a symmetric graph, a linked pair's common-friend count equals its mutual count.
    adj = graph.symmetric_adjacency(src.adjacency(src.load(spark, data_dir("sf0.01"), "adjacency")))
    sym = adj.select("uid", "friends")
    mutual = {(a, b): c for a, b, c in rows_of(graph.mutual_friend_counts(sym)) if a != b}
    common = {(a, b): c for a, b, c, linked in rows_of(graph.common_friend_pairs(sym, block=7)) if linked}
    assert mutual == common


def test_blocked_pairs_equal_unblocked(spark):
    adj = src.adjacency(src.load(spark, data_dir("sf0.01"), "adjacency"))
    small = sorted(rows_of(graph.common_friend_pairs(adj, block=5)))
    big = sorted(rows_of(graph.common_friend_pairs(adj, block=1 << 20)))
    assert small == big


def test_user_with_two_long_lines(spark):
    """Made-up celebrity: one line lists 0..19999, another 10000..29999; half of its friends list it back."""
    ids = [str(i) for i in range(30_000)]
    lines = ["star\t" + ",".join(ids[:20_000]), "star\t" + ",".join(ids[10_000:])] + [f"{i}\tstar,{i + 1}" for i in range(0, 30_000, 2)]
    got = {(a, b): c for a, b, c in rows_of(graph.mutual_friend_counts(_adj(spark, lines), keep_zero=True))}
    # The star carries its first line towards "0", both lines' common ids towards "10001" and its second towards "29999".
    assert got["1", "star"] == 20_000 and got["10001", "star"] == 10_000 and got["29999", "star"] == 20_000
    assert got["0", "star"] == 1 and got["12000", "star"] == 1 and got["9998", "star"] == 1


def test_components_by_hand(spark):
    lines = ["5\t10", "3\t10,3", "7\t7", "8\t", "x\ty", "y\tz"]
    got = sorted(rows_of(graph.friend_components(_adj(spark, lines))))
    assert got == [("10", "10", 3), ("3", "10", 3), ("5", "10", 3), ("7", "7", 1), ("x", "x", 3), ("y", "x", 3), ("z", "x", 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocked_triangles_equal_unblocked(spark, folder):
    adj = src.adjacency(src.load(spark, data_dir(folder), "adjacency"))
    assert rows_of(graph.triangle_count(adj, block=3)) == rows_of(graph.triangle_count(adj, block=1 << 20))
