"""Friend-graph operators over parsed adjacency lines ``(uid, friends)``.

Ids are strings and compare as strings ("10" < "9"). A user's line lists the
users it calls friends; lists need not agree (an edge may be listed from one
side only), may repeat ids and may list the user itself.

The mutual-friend rule: each line U with friend set L gives, for every F in L,
the pair (least(U, F), greatest(U, F)) carrying L; a pair's mutual set is the
intersection of every set it carries. So a pair listed from both sides gets
L_U ∩ L_F and a pair listed from one side keeps that side's whole list.

Scale notes. Copying a friend list to every pair it forms costs the sum of the
squared degrees, which one high-degree user makes quadratic. Instead every set
is stored once (a "carrier" keyed by its owner) and pairs refer to it:

* a one-sided pair's count is the size of its one carrier, no element work;
* a two-sided pair walks its smaller carrier and probes the larger one by key,
  so its work is min(|L_U|, |L_F|) and the total stays bounded by the graph's
  arboricity times its edge count, whatever the degree skew;
* triangles are counted from edges oriented by (degree, id), so every node
  enumerates pairs of at most sqrt(2m) out-neighbours;
* pairs of users sharing a friend (whose number is itself quadratic in a
  friend's degree) are generated in bounded blocks spread over many tasks.

Intermediates that several steps read (carriers, edge lists) are checkpointed
to the session's checkpoint folder, which cuts their lineage and keeps the
plans from re-deriving them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.communities import communities
from agora.operators.components import connected_components
from agora.operators.overlaps import most_shared
from agora.operators.rounds import passed_on, settled_links
from agora.session import new_output_dir, output_root
from agora.sources.sinks import write_table

PAIR = ["friend1", "friend2"]


# --- carriers ---------------------------------------------------------------------

def owner_sets(adjacency: DataFrame) -> DataFrame:
    """One row per uid with the distinct sorted friend set of each of its lines.

    ``(uid, sets array<array<string>>)``; identical lines collapse (carrying the
    same set twice does not change an intersection). Lines listing nobody are
    skipped.
    """
    return (
        adjacency.where(F.size("friends") > 0)
        .groupBy("uid")
        .agg(F.sort_array(F.collect_set(F.sort_array(F.array_distinct("friends")))).alias("sets"))
    )


def carriers(owners: DataFrame) -> DataFrame:
    """The sets pairs carry: ``(owner, tag, members sorted array, n, friends)``.

    Towards a friend, a user carries the intersection of its lines that list that friend. Friends listed by the
    same lines (their numbers make the ``tag``) share one stored set: a user with one line has one set, and
    one with two different lines at most three. ``friends`` are those that the set is carried towards.
    """
    sets = F.col("sets")
    single = owners.where(F.size(sets) == 1).select(
        F.col("uid").alias("owner"), F.lit("0").alias("tag"), F.get(sets, 0).alias("members"), F.get(sets, 0).alias("friends")
    )
    several = owners.where(F.size(sets) > 1)
    listed = several.select("uid", F.posexplode("sets").alias("line", "listed"))
    listed = listed.select("uid", "line", F.explode("listed").alias("friend"))
    groups = (
        listed.groupBy("uid", "friend").agg(F.sort_array(F.collect_list("line")).alias("lines"))
        .groupBy("uid", "lines").agg(F.collect_list("friend").alias("friends"))
    )
    lines = F.transform("lines", lambda i: F.get(sets, i))
    common = F.aggregate(F.slice(lines, 2, F.size("lines")), F.get(lines, 0), F.array_intersect)
    shared = several.join(groups, "uid").select(
        F.col("uid").alias("owner"), F.array_join(F.col("lines").cast("array<string>"), ",").alias("tag"), common.alias("members"), "friends"
    )
    return single.unionByName(shared).withColumn("n", F.size("members"))


def carried_edges(sets: DataFrame) -> DataFrame:
    """Distinct listed edges with the carrier they bring: ``(owner, friend, tag, n)``."""
    return sets.select("owner", F.explode("friends").alias("friend"), "tag", "n")


def listed_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct ``(uid, friend)``: some line of uid lists friend (self-listings included)."""
    return (
        owner_sets(adjacency)
        .select("uid", F.explode(F.array_distinct(F.flatten("sets"))).alias("friend"))
    )


def linked_pairs(edges: DataFrame, src: str = "uid", dst: str = "friend") -> DataFrame:
    """One row per unordered linked pair ``(friend1 < friend2)`` with which sides list it.

    ``lo_lists``: friend1 lists friend2; ``hi_lists``: friend2 lists friend1.
    Self-listings are dropped.
    """
    s, d = F.col(src), F.col(dst)
    return (
        edges.where(s != d)
        .select(F.least(s, d).alias("friend1"), F.greatest(s, d).alias("friend2"), (s < d).alias("from_lo"))
        .groupBy(*PAIR)
        .agg(F.bool_or("from_lo").alias("lo_lists"), F.bool_or(~F.col("from_lo")).alias("hi_lists"))
    )


# --- mutual friends ---------------------------------------------------------------

def _pair_sides(sets: DataFrame) -> DataFrame:
    """Every pair formed under the mutual-friend rule with the carriers of its sides.

    ``(friend1, friend2, lo_tag, lo_n, hi_tag, hi_n)``: the ``lo_*`` side is
    friend1's carrier when friend1 lists friend2, the ``hi_*`` side friend2's
    when friend2 lists friend1. A self-listing gives the pair (U, U) with only
    its ``lo`` side.
    """
    e = carried_edges(sets)
    lo = F.least("owner", "friend")
    hi = F.greatest("owner", "friend")
    is_lo = F.col("owner") == lo
    return (
        e.select(lo.alias("friend1"), hi.alias("friend2"), "tag", "n", is_lo.alias("is_lo"))
        .groupBy(*PAIR)
        .agg(
            F.max(F.when(F.col("is_lo"), F.col("tag"))).alias("lo_tag"),
            F.max(F.when(F.col("is_lo"), F.col("n"))).alias("lo_n"),
            F.max(F.when(~F.col("is_lo"), F.col("tag"))).alias("hi_tag"),
            F.max(F.when(~F.col("is_lo"), F.col("n"))).alias("hi_n"),
        )
    )


def _both() -> Column:
    return F.col("lo_n").isNotNull() & F.col("hi_n").isNotNull()


def _common_members(sets: DataFrame, sides: DataFrame) -> DataFrame:
    """The ids in both carriers of every two-sided pair: ``(friend1, friend2, x)``.

    Walks the smaller carrier (by size, friend1's on a tie) and probes the
    larger by ``(owner, tag, x)``, so the large set is never copied per pair.
    """
    members = sets.select("owner", "tag", F.explode("members").alias("x"))
    lo_small = F.col("lo_n") <= F.col("hi_n")
    probe = sides.where(_both()).select(
        *PAIR,
        F.when(lo_small, F.col("friend1")).otherwise(F.col("friend2")).alias("s_owner"),
        F.when(lo_small, F.col("lo_tag")).otherwise(F.col("hi_tag")).alias("s_tag"),
        F.when(lo_small, F.col("friend2")).otherwise(F.col("friend1")).alias("b_owner"),
        F.when(lo_small, F.col("hi_tag")).otherwise(F.col("lo_tag")).alias("b_tag"),
    )
    small = sets.select(F.col("owner").alias("s_owner"), F.col("tag").alias("s_tag"), "members")
    walked = probe.join(small, ["s_owner", "s_tag"]).select(*PAIR, "b_owner", "b_tag", F.explode("members").alias("x"))
    return walked.join(
        members.select(F.col("owner").alias("b_owner"), F.col("tag").alias("b_tag"), "x"),
        ["b_owner", "b_tag", "x"],
        "left_semi",
    ).select(*PAIR, "x")


def mutual_friend_counts(adjacency: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(friend1, friend2, mutual_count int)`` for every pair under the mutual-friend rule.

    ``keep_zero`` keeps pairs whose mutual set is empty. The carriers are read
    by several steps, so they are checkpointed (eagerly) to the session's
    checkpoint folder first.
    """
    output_root(adjacency.sparkSession)
    sets = carriers(owner_sets(adjacency)).checkpoint()
    sides = _pair_sides(sets)
    one = sides.where(~_both()).select(*PAIR, F.coalesce("lo_n", "hi_n").cast("int").alias("mutual_count"))
    both = _common_members(sets, sides).groupBy(*PAIR).agg(F.count("*").cast("int").alias("mutual_count"))
    if keep_zero:
        both = sides.where(_both()).select(*PAIR).join(both, PAIR, "left")
        return one.unionByName(both.select(*PAIR, F.coalesce("mutual_count", F.lit(0)).alias("mutual_count")))
    return one.where(F.col("mutual_count") > 0).unionByName(both)


def mutual_friend_lists(adjacency: DataFrame) -> DataFrame:
    """``(friend1, friend2, mutual array<string>)`` for every pair, empty sets included.

    One-sided pairs take their carrier's stored (sorted) set; two-sided pairs
    intersect their carriers.
    """
    output_root(adjacency.sparkSession)
    sets = carriers(owner_sets(adjacency)).checkpoint()
    sides = _pair_sides(sets)
    one = (
        sides.where(~_both())
        .select(
            *PAIR,
            F.when(F.col("lo_n").isNotNull(), F.col("friend1")).otherwise(F.col("friend2")).alias("owner"),
            F.coalesce("lo_tag", "hi_tag").alias("tag"),
        )
        .join(sets.select("owner", "tag", "members"), ["owner", "tag"])
        .select(*PAIR, F.col("members").alias("mutual"))
    )
    hits = _common_members(sets, sides).groupBy(*PAIR).agg(F.sort_array(F.collect_list("x")).alias("mutual"))
    both = sides.where(_both()).select(*PAIR).join(hits, PAIR, "left").select(
        *PAIR, F.coalesce("mutual", F.array().cast("array<string>")).alias("mutual")
    )
    return one.unionByName(both)


# --- graph structure ---------------------------------------------------------------

def undirected_edges(adjacency: DataFrame) -> DataFrame:
    """``(friend1, friend2, listed_by_both)``: one row per linked pair, friend1 < friend2."""
    return linked_pairs(listed_edges(adjacency)).select(
        *PAIR, (F.col("lo_lists") & F.col("hi_lists")).alias("listed_by_both")
    )


def one_sided_friendships(adjacency: DataFrame) -> DataFrame:
    """``(lister, listed)``: lister lists listed but listed lists no one of them back."""
    pairs = linked_pairs(listed_edges(adjacency)).where(F.col("lo_lists") != F.col("hi_lists"))
    lo_lists = F.col("lo_lists")
    return pairs.select(
        F.when(lo_lists, F.col("friend1")).otherwise(F.col("friend2")).alias("lister"),
        F.when(lo_lists, F.col("friend2")).otherwise(F.col("friend1")).alias("listed"),
    )


def user_friend_counts(adjacency: DataFrame) -> DataFrame:
    """``(uid, friend_count, listed_by)`` for every id that lists someone or is listed.

    friend_count: distinct ids on its own lines (itself included if listed);
    listed_by: distinct other users whose lines list it. Both are map-side
    combined counts, so a user listed by millions costs one partial row per task.
    """
    e = listed_edges(adjacency)
    out = e.groupBy("uid").agg(F.count("*").cast("int").alias("friend_count"))
    inn = (
        e.where(F.col("uid") != F.col("friend"))
        .groupBy(F.col("friend").alias("uid"))
        .agg(F.count("*").cast("int").alias("listed_by"))
    )
    return out.join(inn, "uid", "full").select(
        "uid",
        F.coalesce("friend_count", F.lit(0)).alias("friend_count"),
        F.coalesce("listed_by", F.lit(0)).alias("listed_by"),
    )


def _user_groups(adjacency: DataFrame, column: str, find: Callable[[DataFrame, str, str], DataFrame]) -> DataFrame:
    """``(uid, <column>, size)`` of every id that lists someone or is listed, in the groups that ``find`` makes of the links."""
    edges, out = listed_edges(adjacency), new_output_dir(adjacency.sparkSession, f"friend-{column}")
    users = edges.select(F.explode(F.array("uid", "friend")).alias("uid")).distinct()
    groups = find(edges, "uid", "friend").toDF("uid", column)
    found = write_table(users.join(groups, "uid", "left").select("uid", F.coalesce(column, "uid").alias(column)), f"{out}/users")
    sizes = write_table(found.groupBy(column).agg(F.count("*").alias("size")), f"{out}/sizes")
    return found.join(sizes, column).select("uid", column, "size")


def friend_components(adjacency: DataFrame) -> DataFrame:
    """``(uid, component, size)`` of every id that lists someone or is listed; component is its group's smallest id."""
    return _user_groups(adjacency, "component", connected_components)


def friend_communities(adjacency: DataFrame) -> DataFrame:
    """``(uid, community, size)`` of every id that lists someone or is listed; community is its circle's smallest id."""
    return _user_groups(adjacency, "community", communities)


def neighbours(adjacency: DataFrame) -> DataFrame:
    """Both directions of every undirected link: ``(uid, friend)``, no self-links."""
    pairs = linked_pairs(listed_edges(adjacency)).select(*PAIR)
    return pairs.select(F.col("friend1").alias("uid"), F.col("friend2").alias("friend")).unionByName(
        pairs.select(F.col("friend2").alias("uid"), F.col("friend1").alias("friend"))
    )


def symmetric_adjacency(adjacency: DataFrame) -> DataFrame:
    """``(uid, friends sorted, friend_count)``: clean lists where every link appears on both sides."""
    return (
        neighbours(adjacency)
        .groupBy("uid")
        .agg(F.sort_array(F.collect_list("friend")).alias("friends"))
        .withColumn("friend_count", F.size("friends"))
    )


def triangle_count(adjacency: DataFrame, block: int = 2048) -> DataFrame:
    """One row ``(edges, triangles)`` of the undirected friend graph.

    Edges are oriented from the lower to the higher (degree, id) end; each
    triangle is then found exactly once, from its lowest node, by pairing two
    of that node's out-neighbours and probing the edge between them. Out-degrees
    are at most sqrt(2m), so no node's pairing step is quadratic in its degree,
    and the pairing itself runs in bounded blocks (:func:`pairs_within`).

    The edge list and its oriented form are each used several times, so both
    are checkpointed to the session's checkpoint folder (eagerly): later steps
    read them back instead of re-deriving them, and their lineage is cut.
    """
    output_root(adjacency.sparkSession)
    pairs = linked_pairs(listed_edges(adjacency)).select(*PAIR).checkpoint()
    both = pairs.select(F.col("friend1").alias("v"), F.col("friend2").alias("w")).unionByName(
        pairs.select(F.col("friend2").alias("v"), F.col("friend1").alias("w"))
    )
    deg = both.groupBy("v").agg(F.count("*").alias("d"))
    ranked = (
        pairs.join(deg.select(F.col("v").alias("friend1"), F.col("d").alias("d1")), "friend1")
        .join(deg.select(F.col("v").alias("friend2"), F.col("d").alias("d2")), "friend2")
    )
    first_low = F.struct("d1", "friend1") < F.struct("d2", "friend2")
    oriented = ranked.select(
        F.when(first_low, F.col("friend1")).otherwise(F.col("friend2")).alias("u"),
        F.when(first_low, F.col("friend2")).otherwise(F.col("friend1")).alias("v"),
        F.when(first_low, F.col("d2")).otherwise(F.col("d1")).alias("dv"),
    ).checkpoint()
    wedges = pairs_within(oriented, "u", "v", ["dv"], block)
    a_low = F.struct(F.col("a.dv"), F.col("a.v")) < F.struct(F.col("b.dv"), F.col("b.v"))
    probes = wedges.select(
        F.when(a_low, F.col("a.v")).otherwise(F.col("b.v")).alias("a"),
        F.when(a_low, F.col("b.v")).otherwise(F.col("a.v")).alias("b"),
    )
    closed = probes.join(oriented.select(F.col("u").alias("a"), F.col("v").alias("b")), ["a", "b"], "left_semi")
    tagged = pairs.select(F.lit(1).alias("e"), F.lit(0).alias("t")).unionByName(
        closed.select(F.lit(0).alias("e"), F.lit(1).alias("t"))
    )
    return tagged.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("triangles"),
    )


def pairs_within(df: DataFrame, group: str, item: str, carry: list[str] | None = None, block: int = 2048) -> DataFrame:
    """Every unordered pair of distinct ``item`` values sharing a ``group``: ``(group, a, b)``.

    ``a`` and ``b`` are structs of ``item`` and the ``carry`` columns. A group
    of d items makes d²/2 pairs, so the items of each group are hashed into
    ceil(d / block) blocks and every pair of blocks becomes its own join key:
    no task pairs more than block² rows however large one group grows, and a
    group of at most ``block`` items is a plain self-join on its key.
    """
    cols = [item, *(carry or [])]
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("_nblk"))
    blocked = df.join(sizes, group).withColumn("_blk", F.pmod(F.xxhash64(item), F.col("_nblk")).cast("int"))
    left = blocked.select(
        group, F.struct(*cols).alias("a"), F.col("_blk").alias("_bi"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nblk") - 1)).alias("_bj"),
    )
    right = blocked.select(
        group, F.struct(*cols).alias("b"), F.col("_blk").alias("_bj"),
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bi"),
    )
    return (
        left.join(right, [group, "_bi", "_bj"])
        .where((F.col("_bi") < F.col("_bj")) | (F.col(f"a.{item}") < F.col(f"b.{item}")))
        .select(group, "a", "b")
    )


def common_friend_pairs(adjacency: DataFrame, block: int = 2048) -> DataFrame:
    """``(user1, user2, common_count, linked)`` for every pair sharing at least one friend.

    The pairs around one user x are all pairs of x's neighbours, generated in
    bounded blocks by :func:`pairs_within`. The links are stored once and counted
    along with the pairs, as pairs without a common friend: there are far more pairs
    than links, and joining the two would sort every pair.
    """
    linked = linked_pairs(listed_edges(adjacency)).select(*PAIR)
    linked = write_table(linked, new_output_dir(adjacency.sparkSession, "linked-pairs"))
    nb = linked.select(F.col("friend1").alias("x"), F.col("friend2").alias("v")).unionByName(
        linked.select(F.col("friend2").alias("x"), F.col("friend1").alias("v"))
    )
    a, b = F.col("a.v"), F.col("b.v")
    pairs = pairs_within(nb, "x", "v", block=block).select(
        F.least(a, b).alias("user1"), F.greatest(a, b).alias("user2"), F.lit(1).alias("common"), F.lit(False).alias("linked")
    )
    links = linked.select(F.col("friend1").alias("user1"), F.col("friend2").alias("user2"), F.lit(0).alias("common"), F.lit(True).alias("linked"))
    return (
        pairs.unionByName(links)
        .groupBy("user1", "user2")
        .agg(F.sum("common").cast("int").alias("common_count"), F.max("linked").alias("linked"))
        .where("common_count > 0")
    )


def graph_ids(adjacency_all: DataFrame) -> DataFrame:
    """Distinct ids that own a well-formed line (even an empty one) or are listed."""
    owners = adjacency_all.select("uid")
    listed = adjacency_all.select(F.explode("friends").alias("uid"))
    return owners.unionByName(listed).distinct()


def times_listed(adjacency: DataFrame) -> DataFrame:
    """``(uid, times_listed)``: distinct other users whose lines list uid."""
    e = listed_edges(adjacency)
    return (
        e.where(F.col("uid") != F.col("friend"))
        .groupBy(F.col("friend").alias("uid"))
        .agg(F.count("*").cast("int").alias("times_listed"))
    )


def friends_without_profile(adjacency_all: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(uid, times_listed)`` for graph ids that match no profile uid exactly."""
    ids = graph_ids(adjacency_all).join(profiles.select("uid"), "uid", "left_anti")
    return ids.join(times_listed(adjacency_all), "uid", "left").select(
        "uid", F.coalesce("times_listed", F.lit(0)).alias("times_listed")
    )


def duplicate_profiles(profiles: DataFrame, cols: list[str]) -> DataFrame:
    """``(uid, profile_lines, versions)`` for uids with two or more profile lines."""
    per_version = profiles.groupBy(*cols).agg(F.count("*").alias("c"))
    return (
        per_version.groupBy("uid")
        .agg(F.sum("c").cast("int").alias("profile_lines"), F.count("*").cast("int").alias("versions"))
        .where(F.col("profile_lines") >= 2)
    )


def friend_recommendations(adjacency: DataFrame, k: int = 10) -> DataFrame:
    """``(uid, candidate, common_count, rank)``: each user's k best non-friends by common friends.

    Candidates share at least one friend with the user and are not linked to
    it; ties go to the smaller candidate id.
    """
    links = write_table(neighbours(adjacency), new_output_dir(adjacency.sparkSession, "neighbours"))
    sets, linked = links.select(F.col("uid").alias("item"), F.col("friend").alias("member")), links.toDF("item", "other")
    found = most_shared(sets, k, linked)
    return found.select(
        F.col("item").alias("uid"), F.col("other").alias("candidate"),
        F.col("shared").cast("int").alias("common_count"), F.col("position").alias("rank"),
    )


def influence(adjacency: DataFrame, damping: float = 0.85, accuracy: float = 1e-5) -> DataFrame:
    """``(uid, listed_by, score)``: how much each user counts when being listed by users who count is worth more.

    Every user shares the ``damping`` part of their score among those they list; who lists nobody shares it among all. The mean
    score is 1. Rounds go on until no score changes by more than ``accuracy`` of itself. The lists are dealt out once, with
    numbers for ids, and a round moves only scores. Each one writes its scores to the session's shared folder.
    """
    out = new_output_dir(adjacency.sparkSession, "influence")
    listed = write_table(listed_edges(adjacency), f"{out}/listed")
    links = listed.where("uid <> friend")
    lists = links.groupBy("uid").agg(F.count("*").alias("lists"))
    heard = links.groupBy(F.col("friend").alias("uid")).agg(F.count("*").alias("listed_by"))
    users = listed.select(F.explode(F.array("uid", "friend")).alias("uid")).distinct().join(lists, "uid", "left").join(heard, "uid", "left")
    users = users.na.fill(0, ["lists", "listed_by"]).withColumn("user", F.monotonically_increasing_id())
    users = write_table(users, f"{out}/users")
    links = links.join(users.select("uid", F.col("user").alias("source"), F.col("lists").alias("links")), "uid")
    links = links.join(users.select(F.col("uid").alias("friend"), F.col("user").alias("target")), "friend")
    links = settled_links(links.withColumn("weight", F.lit(1)))
    scores, step = write_table(users.select("user", "lists", F.lit(1.0).alias("score"), F.lit(1.0).alias("change")), f"{out}/0"), 0
    while True:
        n, idle, change = scores.agg(
            F.count("*"), F.coalesce(F.sum(F.when(F.col("lists") == 0, F.col("score"))), F.lit(0.0)), F.max("change")
        ).first()
        if not n or change <= accuracy:
            links.unpersist()
            return users.join(scores.select("user", "score"), "user").select("uid", "listed_by", "score")
        step += 1
        shares = scores.where("lists > 0").select(F.col("user").alias("source"), F.col("lists").alias("links"), (F.col("score") / F.col("lists")).alias("value"))
        given = passed_on(links, shares).withColumnRenamed("target", "user")
        new = (1 - damping) + damping * (idle / n + F.coalesce("given", F.lit(0.0)))
        scores = scores.withColumnRenamed("score", "old").join(given, "user", "left").select("user", "lists", "old", new.alias("score"))
        scores = write_table(scores.select("user", "lists", "score", F.abs(1 - F.col("old") / F.col("score")).alias("change")), f"{out}/{step}")
