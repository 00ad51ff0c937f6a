"""Batch jobs over the friend graph (``adjacency``) and user profiles (``users``).

Each job takes the session, the folder holding the tables, and optionally an
output folder (default: a fresh folder under the session's checkpoint folder),
and returns its result as a DataFrame. Jobs that publish a table or report
write it first and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import graph
from agora.session import new_output_dir
from agora.sources import lines as src
from agora.sources.sinks import text, write_report, write_table

PAIR = ["friend1", "friend2"]
PROFILE = src.USER_FIELDS[1:]


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.adjacency(src.load(spark, data_dir, "adjacency"))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.users(src.load(spark, data_dir, "users"))


def mutual_friends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mutual-friend count of every linked pair with at least one, ordered by pair.

    Writes the counts table and report lines ``(friend1,friend2)<TAB>count``.
    """
    out = out_dir or new_output_dir(spark, "mutual_friends")
    table = write_table(graph.mutual_friend_counts(_adjacency(spark, data_dir)), f"{out}/table")
    ordered = table.orderBy(*PAIR)
    line = F.concat(F.lit("("), F.col("friend1"), F.lit(","), F.col("friend2"), F.lit(")\t"), text("mutual_count"))
    write_report(ordered, line, f"{out}/report")
    return ordered


def mutual_friends_ranked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mutual-friend count of every linked pair, zeros kept, highest count first.

    Writes the counts table and report lines ``friend1,friend2<TAB>count``.
    """
    out = out_dir or new_output_dir(spark, "mutual_friends_ranked")
    counts = graph.mutual_friend_counts(_adjacency(spark, data_dir), keep_zero=True)
    table = write_table(counts, f"{out}/table")
    ordered = table.orderBy(F.desc("mutual_count"), *PAIR)
    line = F.concat(F.col("friend1"), F.lit(","), F.col("friend2"), F.lit("\t"), text("mutual_count"))
    write_report(ordered, line, f"{out}/report")
    return ordered


def mutual_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted mutual-friend list of every pair, empty lists included."""
    return graph.mutual_friend_lists(_adjacency(spark, data_dir))


def undirected_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per unordered friendship, flagged when both users list each other; written as a table."""
    out = out_dir or new_output_dir(spark, "undirected_edges")
    return write_table(graph.undirected_edges(_adjacency(spark, data_dir)), f"{out}/edges")


def one_sided_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lister, listed) friendships that only the lister records."""
    return graph.one_sided_friendships(_adjacency(spark, data_dir))


def user_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: distinct ids it lists and distinct others listing it."""
    return graph.user_friend_counts(_adjacency(spark, data_dir))


def symmetric_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean symmetric friend lists, written as a table."""
    out = out_dir or new_output_dir(spark, "symmetric_adjacency")
    return write_table(graph.symmetric_adjacency(_adjacency(spark, data_dir)), f"{out}/adjacency")


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge and triangle counts of the undirected friend graph."""
    return graph.triangle_count(_adjacency(spark, data_dir))


def common_friends_any_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-friend count of every pair of users sharing a friend, linked or not."""
    return graph.common_friend_pairs(_adjacency(spark, data_dir))


def friend_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's k unlinked users with the most common friends."""
    return graph.friend_recommendations(_adjacency(spark, data_dir), k)


def influential_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's influence: being listed by influential users counts for more."""
    return graph.influence(_adjacency(spark, data_dir))


def _all_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The friend lists of both ``adjacency`` and ``circles``."""
    return src.adjacency(src.load(spark, data_dir, "adjacency").unionByName(src.load(spark, data_dir, "circles")))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(uid, component, size)``: the smallest id that any chain of friendships reaches from each user."""
    return graph.friend_components(_all_lists(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(uid, community, size)``: each user's circle of friends, a group with far more links inside than chance would give."""
    return graph.friend_communities(_all_lists(spark, data_dir))


def friends_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph ids with no profile line, and how many others list them."""
    every_line = src.adjacency_lines(src.load(spark, data_dir, "adjacency"))
    return graph.friends_without_profile(every_line, _profiles(spark, data_dir))


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids with more than one profile line and how many distinct versions they have."""
    return graph.duplicate_profiles(_profiles(spark, data_dir), src.USER_FIELDS)


# --- top pairs with profiles ---------------------------------------------------------

def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs with the highest count, ties by friend1 then friend2."""
    return counts.orderBy(F.desc("mutual_count"), *PAIR).limit(k)


def attach_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join every profile of friend1 and of friend2 onto a small set of pairs.

    ``pairs`` is a top-k, so it and its ids are broadcast: the profiles are first cut down to those ids, and no
    other profile is shuffled.
    """
    ids = pairs.select(F.explode(F.array("friend1", "friend2")).alias("uid"))
    profiles = profiles.join(F.broadcast(ids), "uid", "left_semi")
    first = profiles.select(F.col("uid").alias("friend1"), *PROFILE)
    second = profiles.select(F.col("uid").alias("friend2"), *[F.col(c).alias(c + "2") for c in PROFILE])
    joined = F.broadcast(pairs).join(first, "friend1").join(second, "friend2")
    return joined.select(*PAIR, "mutual_count", *PROFILE, *[c + "2" for c in PROFILE])


def _profile_report_line() -> F.Column:
    return F.concat_ws("\t", text("mutual_count"), *[text(c) for c in PROFILE], *[text(c + "2") for c in PROFILE])


def top_friend_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The k linked pairs with most mutual friends, with both users' profiles.

    The top k is chosen before profiles are attached, so a missing profile
    drops a pair and a repeated one repeats it. Writes the rows as a table and
    19-field TAB-separated report lines (count, then both profiles).
    """
    out = out_dir or new_output_dir(spark, "top_friend_pairs")
    counts = graph.mutual_friend_counts(_adjacency(spark, data_dir))
    rows = attach_profiles(top_pairs(counts, k), _profiles(spark, data_dir))
    table = write_table(rows, f"{out}/table")
    ordered = table.orderBy(F.desc("mutual_count"), *PAIR)
    write_report(ordered, _profile_report_line(), f"{out}/report")
    return ordered


# Top pairs with profiles as SQL over the named views friend_pair_counts and profiles.
TOP_FRIEND_PAIRS_SQL = """
WITH top_pairs AS (
  SELECT friend1, friend2, mutual_count
  FROM friend_pair_counts
  ORDER BY mutual_count DESC, friend1, friend2
  LIMIT {k}
), wanted AS (
  SELECT /*+ BROADCAST(ids) */ profiles.*
  FROM profiles LEFT SEMI JOIN (SELECT explode(array(friend1, friend2)) AS uid FROM top_pairs) ids ON profiles.uid = ids.uid
)
SELECT /*+ BROADCAST(t) */
  t.friend1, t.friend2, t.mutual_count,
  a.fname, a.lname, a.addr, a.city, a.state, a.zip, a.country, a.uname, a.dob,
  b.fname AS fname2, b.lname AS lname2, b.addr AS addr2, b.city AS city2, b.state AS state2,
  b.zip AS zip2, b.country AS country2, b.uname AS uname2, b.dob AS dob2
FROM top_pairs t
JOIN wanted a ON a.uid = t.friend1
JOIN wanted b ON b.uid = t.friend2
"""


def top_friend_pairs_sql(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The same rows as :func:`top_friend_pairs`, with the joins written as SQL over named views.

    Registers ``friend_pair_counts``, ``profiles`` and ``top_friend_pairs`` as
    temporary views and writes the 19-field report lines.
    """
    out = out_dir or new_output_dir(spark, "top_friend_pairs_sql")
    graph.mutual_friend_counts(_adjacency(spark, data_dir)).createOrReplaceTempView("friend_pair_counts")
    _profiles(spark, data_dir).createOrReplaceTempView("profiles")
    rows = spark.sql(TOP_FRIEND_PAIRS_SQL.format(k=int(k)))
    table = write_table(rows, f"{out}/table")
    table.createOrReplaceTempView("top_friend_pairs")
    ordered = spark.sql("SELECT * FROM top_friend_pairs ORDER BY mutual_count DESC, friend1, friend2")
    write_report(ordered, _profile_report_line(), f"{out}/report")
    return ordered


# --- the same results in plain DuckDB SQL over the raw line tables ---------------------
# Straightforward (not scale-minded) statements of what each job returns, used by
# the tests as an independent check. Tables are views named after the raw tables.

_ADJ_CTES = """
adj_all AS (
  SELECT p[1] AS uid, list_filter(string_split(p[2], ','), lambda x: x <> '') AS friends
  FROM (SELECT string_split(line, chr(9)) AS p FROM adjacency) WHERE len(p) = 2),
adj AS (SELECT uid, friends FROM adj_all WHERE len(friends) > 0),
edges AS (SELECT DISTINCT uid, friend FROM (SELECT uid, unnest(friends) AS friend FROM adj)),
links AS (SELECT DISTINCT least(uid, friend) AS a, greatest(uid, friend) AS b FROM edges WHERE uid <> friend),
nb AS (SELECT a AS uid, b AS friend FROM links UNION ALL SELECT b, a FROM links)"""

_MUTUAL_CTES = _ADJ_CTES + """,
line_sets AS (SELECT uid, list_distinct(friends) AS fset FROM adj),
carried AS (SELECT least(uid, f) AS friend1, greatest(uid, f) AS friend2, fset
            FROM (SELECT uid, fset, unnest(fset) AS f FROM line_sets)),
pair_n AS (SELECT friend1, friend2, count(*) AS n FROM carried GROUP BY ALL),
elems AS (SELECT friend1, friend2, x, count(*) AS c
          FROM (SELECT friend1, friend2, unnest(fset) AS x FROM carried) GROUP BY ALL),
mutual AS (SELECT e.friend1, e.friend2, count(*) AS k, list_sort(list(e.x)) AS xs
           FROM elems e JOIN pair_n p USING (friend1, friend2) WHERE e.c = p.n GROUP BY ALL),
counts AS (SELECT p.friend1, p.friend2, CAST(coalesce(m.k, 0) AS INTEGER) AS mutual_count,
                  coalesce(m.xs, CAST([] AS VARCHAR[])) AS mutual
           FROM pair_n p LEFT JOIN mutual m USING (friend1, friend2))"""

_PROFILE_CTE = """
prof AS (SELECT f[1] AS uid, f[2] AS fname, f[3] AS lname, f[4] AS addr, f[5] AS city, f[6] AS state,
                f[7] AS zip, f[8] AS country, f[9] AS uname, f[10] AS dob
         FROM (SELECT string_split(line, ',') AS f FROM users) WHERE len(f) >= 10)"""

MUTUAL_FRIENDS_DUCKDB = "WITH" + _MUTUAL_CTES + """
SELECT friend1, friend2, mutual_count FROM counts WHERE mutual_count > 0 ORDER BY friend1, friend2"""

MUTUAL_FRIENDS_RANKED_DUCKDB = "WITH" + _MUTUAL_CTES + """
SELECT friend1, friend2, mutual_count FROM counts ORDER BY mutual_count DESC, friend1, friend2"""

MUTUAL_FRIEND_LISTS_DUCKDB = "WITH" + _MUTUAL_CTES + """
SELECT friend1, friend2, mutual FROM counts"""

UNDIRECTED_EDGES_DUCKDB = "WITH" + _ADJ_CTES + """
SELECT least(uid, friend) AS friend1, greatest(uid, friend) AS friend2, count(*) = 2 AS listed_by_both
FROM edges WHERE uid <> friend GROUP BY ALL"""

ONE_SIDED_FRIENDSHIPS_DUCKDB = "WITH" + _ADJ_CTES + """
SELECT e.uid AS lister, e.friend AS listed FROM edges e
WHERE e.uid <> e.friend AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.uid = e.friend AND r.friend = e.uid)"""

USER_FRIEND_COUNTS_DUCKDB = "WITH" + _ADJ_CTES + """
SELECT coalesce(o.uid, i.uid) AS uid, CAST(coalesce(o.n, 0) AS INTEGER) AS friend_count,
       CAST(coalesce(i.n, 0) AS INTEGER) AS listed_by
FROM (SELECT uid, count(*) AS n FROM edges GROUP BY uid) o
FULL JOIN (SELECT friend AS uid, count(*) AS n FROM edges WHERE uid <> friend GROUP BY friend) i ON o.uid = i.uid"""

SYMMETRIC_ADJACENCY_DUCKDB = "WITH" + _ADJ_CTES + """
SELECT uid, list_sort(list(friend)) AS friends, CAST(count(*) AS INTEGER) AS friend_count FROM nb GROUP BY uid"""

TRIANGLE_COUNT_DUCKDB = "WITH" + _ADJ_CTES + """
SELECT (SELECT count(*) FROM links) AS edges,
       (SELECT count(*) FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b) AS triangles"""

COMMON_FRIENDS_ANY_PAIR_DUCKDB = "WITH" + _ADJ_CTES + """,
common AS (SELECT n1.friend AS user1, n2.friend AS user2, count(*) AS c
           FROM nb n1 JOIN nb n2 ON n1.uid = n2.uid AND n1.friend < n2.friend GROUP BY ALL)
SELECT c.user1, c.user2, CAST(c.c AS INTEGER) AS common_count, l.a IS NOT NULL AS linked
FROM common c LEFT JOIN links l ON l.a = c.user1 AND l.b = c.user2"""

FRIENDS_WITHOUT_PROFILE_DUCKDB = "WITH" + _ADJ_CTES + "," + _PROFILE_CTE + """,
ids AS (SELECT uid FROM adj_all UNION SELECT unnest(friends) FROM adj_all),
tl AS (SELECT friend AS uid, count(*) AS n FROM edges WHERE uid <> friend GROUP BY friend)
SELECT i.uid, CAST(coalesce(tl.n, 0) AS INTEGER) AS times_listed FROM ids i LEFT JOIN tl USING (uid)
WHERE NOT EXISTS (SELECT 1 FROM prof p WHERE p.uid = i.uid)"""

DUPLICATE_PROFILES_DUCKDB = "WITH" + _PROFILE_CTE + """
SELECT uid, CAST(count(*) AS INTEGER) AS profile_lines,
       CAST(count(DISTINCT [fname, lname, addr, city, state, zip, country, uname, dob]) AS INTEGER) AS versions
FROM prof GROUP BY uid HAVING count(*) >= 2"""

TOP_FRIEND_PAIRS_DUCKDB = "WITH" + _MUTUAL_CTES + "," + _PROFILE_CTE + """,
top AS (SELECT friend1, friend2, mutual_count FROM counts WHERE mutual_count > 0
        ORDER BY mutual_count DESC, friend1, friend2 LIMIT 10)
SELECT t.friend1, t.friend2, t.mutual_count,
       a.fname, a.lname, a.addr, a.city, a.state, a.zip, a.country, a.uname, a.dob,
       b.fname AS fname2, b.lname AS lname2, b.addr AS addr2, b.city AS city2, b.state AS state2,
       b.zip AS zip2, b.country AS country2, b.uname AS uname2, b.dob AS dob2
FROM top t JOIN prof a ON a.uid = t.friend1 JOIN prof b ON b.uid = t.friend2
ORDER BY t.mutual_count DESC, t.friend1, t.friend2"""
