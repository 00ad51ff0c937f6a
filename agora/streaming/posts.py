"""Structured Streaming jobs over the post stream.

Every job reads post files as they arrive with the declared schema and keeps a
checkpoint beside its sink, so a stopped query restarts where it left off:

* ``start_post_sentiment_stream`` labels located posts naming tracked
  keywords; stateless, appended to a Parquet file sink (exactly once through
  the sink's commit log), one micro-batch every two seconds by default.
* ``start_post_archive`` appends each post once: every micro-batch leaves out the
  posts that the archive already has, so no state is kept and no late post is lost.
* ``start_keyword_hourly_counts`` counts distinct posts per keyword and UTC hour, and
  ``start_hashtag_hourly_counts`` per hashtag and hour, however late posts arrive; the hashtags
  that rise most are read from the counts.
* ``start_current_posts`` follows posts and their changes, and keeps the posts as they are now.

The last four write keyed tables (:mod:`agora.operators.store`): a micro-batch writes only its own rows,
and one that is replayed after a failure counts once.

Each ``start_*`` function returns the running ``StreamingQuery``. The batch-style
wrappers (``post_sentiment_stream`` etc.) run the stream over everything
available, stop, and return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from agora.functions.posts import TRACKED_KEYWORDS, matched_keywords
from agora.operators import posts as ops
from agora.operators.store import KeyedTable
from agora.session import new_output_dir
from agora.sources.lines import table_path
from agora.sources.posts import CHANGES_SCHEMA, POST_COLUMNS, POSTS_SCHEMA, read_file_stream, read_post_stream

TRIGGER_INTERVAL = "2 seconds"
#: For streams that merge into keyed tables.
TABLE_INTERVAL = "1 minute"


def _trigger(writer, interval: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or TRIGGER_INTERVAL)


def start_post_sentiment_stream(
    spark: SparkSession,
    source: str,
    out: str,
    keywords: list[str] | None = None,
    interval: str | None = TRIGGER_INTERVAL,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append (post_id, hashtags, sentiment, score, text, place_name) of tracked located posts to ``out/posts``."""
    posts = read_post_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = ops.enrich(ops.tracked_located(posts, keywords or TRACKED_KEYWORDS))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out}/posts")
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    return _trigger(writer, interval, available_now).start()


#: Places of a post or change in a table of known ids: its day, and one of so many parts of the day.
BUCKETS = 8
PLACE = [StructField("day", DateType()), StructField("bucket", IntegerType())]


def _placed(rows: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Copies of a row share their id and time, so they are looked for in one place only."""
    day = F.coalesce(F.to_date(time_col), F.lit("1970-01-01").cast("date"))
    return rows.withColumn("day", day).withColumn("bucket", F.pmod(F.xxhash64(id_col), F.lit(BUCKETS)).cast("int"))


def _once(path: str, schema: StructType, id_col: str) -> KeyedTable:
    """A table that holds every row of ``schema`` once, by ``id_col``; rows equal in it are copies."""
    others = [c for c in schema.names if c != id_col]
    every = StructType([*schema, *PLACE])
    return KeyedTable(path, every, (id_col,), lambda: [F.any_value(c).alias(c) for c in others], ("day", "bucket"))


def start_post_archive(
    spark: SparkSession,
    source: str,
    out: str,
    interval: str | None = TABLE_INTERVAL,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every post once to the archive under ``out/archive``, however late it arrives.

    Read the archive with :func:`read_archive`.
    """
    posts = read_post_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    archive = _once(f"{out}/archive", POSTS_SCHEMA, "post_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        archive.add_new(_placed(batch, "post_id", "ts"), f"batch-{batch_id}")

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
    return _trigger(writer, interval, available_now).start()


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The posts that an archive stream has written under ``out``."""
    return _once(f"{out}/archive", POSTS_SCHEMA, "post_id").scan(spark).select(*POST_COLUMNS)


NAMED_SCHEMA = StructType(
    [StructField("post_id", LongType()), StructField("ts", TimestampType()), StructField("named", ArrayType(StringType()))]
)


def _counts(out: str) -> KeyedTable:
    schema = "name string, window_start timestamp, posts bigint"
    return KeyedTable(f"{out}/counts", schema, ("name", "window_start"), lambda: [F.sum("posts").alias("posts")])


def _start_hourly_counts(posts: DataFrame, names: Column, out: str, interval: str | None, available_now: bool) -> StreamingQuery:
    """Count the posts of every UTC hour for each of their ``names``, an array without repeats.

    Posts that name something are kept by id, so that a copy is not counted again, whenever it comes.
    """
    named = posts.select("post_id", "ts", names.alias("named")).where(F.size("named") > 0)
    known, counts = _once(f"{out}/known", NAMED_SCHEMA, "post_id"), _counts(out)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = known.add_new(_placed(batch, "post_id", "ts"), f"batch-{batch_id}")
        rows = new.select(F.explode("named").alias("name"), hour.alias("window_start"), F.lit(1).cast("bigint").alias("posts"))
        counts.merge(rows, f"batch-{batch_id}")

    writer = named.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
    return _trigger(writer, interval, available_now).start()


def start_keyword_hourly_counts(
    spark: SparkSession,
    source: str,
    out: str,
    keywords: list[str] | None = None,
    interval: str | None = TABLE_INTERVAL,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain distinct-post counts per (keyword, hour) under ``out``; read them with :func:`hourly_counts`."""
    posts = read_post_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    names = F.coalesce(matched_keywords(F.col("text"), keywords or TRACKED_KEYWORDS), F.array().cast("array<string>"))
    return _start_hourly_counts(posts, names, out, interval, available_now)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(keyword, window_start, posts)``: the count of every window written under ``out``."""
    return _counts(out).rows(spark).withColumnRenamed("name", "keyword")


def start_hashtag_hourly_counts(
    spark: SparkSession,
    source: str,
    out: str,
    interval: str | None = TABLE_INTERVAL,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain distinct-post counts per (lower-case hashtag, hour) under ``out``; see :func:`rising_hashtags`."""
    posts = read_post_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    tags = F.array_distinct(F.transform(F.array_compact("hashtags"), F.lower))
    return _start_hourly_counts(posts, tags, out, interval, available_now)


def rising_hashtags(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """``(window_start, position, tag, posts, rise)``: per hour the ``k`` tags with most posts more than the hour before.

    A late post changes the rise in its own hour and in the next. Each count is dealt to both hours, so no join is needed.
    """
    later = F.col("window_start") + F.expr("interval 1 hour")
    dealt = F.array(
        F.struct(F.col("window_start"), F.col("posts"), F.col("posts").alias("rise")),
        F.struct(later.alias("window_start"), F.lit(0).cast("bigint").alias("posts"), (-F.col("posts")).alias("rise")),
    )
    hours = _counts(out).rows(spark).select(F.col("name").alias("tag"), F.explode(dealt).alias("h")).select("tag", "h.*")
    rises = hours.groupBy("window_start", "tag").agg(F.sum("posts").alias("posts"), F.sum("rise").alias("rise")).where("rise > 0")
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("rise"), "tag"))
    return rises.withColumn("position", place).where(F.col("position") <= k).select("window_start", "position", "tag", "posts", "rise")


def _current(out: str) -> KeyedTable:
    posted = StructType([f for f in POSTS_SCHEMA if f.name != "post_id"]).simpleString()
    edit = "struct<change_id:bigint,changed_at:timestamp,text:string,hashtags:array<string>>"
    return KeyedTable(
        f"{out}/current", f"post_id bigint, posted {posted}, edit {edit}, edits bigint, deleted boolean", ("post_id",),
        lambda: [F.max("posted").alias("posted"), F.max("edit").alias("edit"), F.sum("edits").alias("edits"), F.max("deleted").alias("deleted")],
    )


def start_current_posts(
    spark: SparkSession,
    posts: str,
    changes: str,
    out: str,
    interval: str | None = TABLE_INTERVAL,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the streams of posts and of changes, and keep the posts as they are now under ``out``.

    The table has a row for every post that either stream named: the post, its latest edit, how many edits there were
    and whether it was deleted. A change may come before its post. Changes are kept by id, so that a copy does not count
    again. Read the posts with :func:`read_current_posts`.
    """
    created = read_post_stream(spark, posts, max_files_per_trigger=max_files_per_trigger)
    changed = read_file_stream(spark, changes, CHANGES_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    changed = changed.where(F.col("kind").isin("edit", "delete"))
    posted = F.struct(*[c for c in POST_COLUMNS if c != "post_id"]).alias("posted")
    rows = created.select("post_id", posted).unionByName(
        changed.select("post_id", F.struct(*[c for c in CHANGES_SCHEMA.names if c != "post_id"]).alias("change")), allowMissingColumns=True
    )
    known, current = _once(f"{out}/changes", CHANGES_SCHEMA, "change_id"), _current(out)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where("change is not null").select("post_id", "change.*")
        new = known.add_new(_placed(changes, "change_id", "changed_at"), f"batch-{batch_id}")
        edited = F.col("kind") == "edit"
        new = new.select(
            "post_id", F.when(edited, F.struct("change_id", "changed_at", "text", "hashtags")).alias("edit"),
            edited.cast("bigint").alias("edits"), (~edited).alias("deleted"),
        )
        created = batch.where("posted is not null").select(
            "post_id", "posted", F.lit(0).cast("bigint").alias("edits"), F.lit(False).alias("deleted")
        )
        current.merge(created.unionByName(new, allowMissingColumns=True), f"batch-{batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
    return _trigger(writer, interval, available_now).start()


def read_current_posts(spark: SparkSession, out: str) -> DataFrame:
    """Every post that has come and was not deleted, with the text and hashtags of its latest edit."""
    rows = _current(out).rows(spark).where("posted is not null and not deleted")
    edited = F.col("edits") > 0
    columns = {c: F.col(f"posted.{c}") for c in POST_COLUMNS if c != "post_id"}
    columns |= {c: F.when(edited, F.col(f"edit.{c}")).otherwise(columns[c]) for c in ("text", "hashtags")}
    return rows.select("post_id", *[c.alias(name) for name, c in columns.items()], "edits", F.col("edit.changed_at").alias("edited_at"))


# --- run-to-completion wrappers ------------------------------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def post_sentiment_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keywords: list[str] | None = None
) -> DataFrame:
    """Run the sentiment stream over the posts table and return the sink's rows."""
    out = out_dir or new_output_dir(spark, "post_sentiment_stream")
    _run(start_post_sentiment_stream(spark, table_path(data_dir, "posts"), out, keywords, available_now=True))
    return spark.read.parquet(f"{out}/posts")


def post_stream_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the archive stream over the posts table and return the archive's contents."""
    out = out_dir or new_output_dir(spark, "post_stream_archive")
    _run(start_post_archive(spark, table_path(data_dir, "posts"), out, available_now=True))
    return read_archive(spark, out)


def keyword_hourly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keywords: list[str] | None = None
) -> DataFrame:
    """Run the hourly keyword counts over the posts table and return the final counts."""
    out = out_dir or new_output_dir(spark, "keyword_hourly_counts")
    _run(start_keyword_hourly_counts(spark, table_path(data_dir, "posts"), out, keywords, available_now=True))
    return hourly_counts(spark, out)


def trending_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Count hashtags by hour from the posts table as a stream; returns the ``k`` that rose most in every hour."""
    out = out_dir or new_output_dir(spark, "trending_hashtags")
    _run(start_hashtag_hourly_counts(spark, table_path(data_dir, "posts"), out, available_now=True))
    return rising_hashtags(spark, out, k)


def current_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the posts and post_changes tables as streams and return the posts as they are after all changes."""
    out = out_dir or new_output_dir(spark, "current_posts")
    tables = [table_path(data_dir, name) for name in ("posts", "post_changes")]
    _run(start_current_posts(spark, *tables, out, available_now=True))
    return read_current_posts(spark, out)


def read_posts_stream_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the posts table as a stream into a Parquet sink and return every delivered row."""
    out = out_dir or new_output_dir(spark, "read_posts")
    posts = read_post_stream(spark, table_path(data_dir, "posts"))
    query = (
        posts.writeStream.format("parquet")
        .option("path", f"{out}/posts")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{out}/posts")


# --- the same results in plain DuckDB SQL over the posts table -----------------------

POST_SENTIMENT_STREAM_DUCKDB_FILTER = r"""
place IS NOT NULL AND text IS NOT NULL AND text <> ''
AND (regexp_matches(text, '(?i)(^|[^\p{L}\p{Nd}])velkor([^\p{L}\p{Nd}]|$)')
     OR regexp_matches(text, '(?i)(^|[^\p{L}\p{Nd}])brenmoor([^\p{L}\p{Nd}]|$)'))"""

POST_STREAM_ARCHIVE_DUCKDB = """
SELECT DISTINCT ON (post_id) post_id, timezone('UTC', ts) AS ts, user_handle, lang, text, hashtags, place FROM posts"""

CURRENT_POSTS_DUCKDB = """
WITH p AS (SELECT DISTINCT ON (post_id) * FROM posts), c AS (SELECT DISTINCT ON (change_id) * FROM post_changes),
e AS (SELECT post_id, count(*) AS edits, max(change_id) AS latest FROM c WHERE kind = 'edit' GROUP BY post_id)
SELECT p.post_id, timezone('UTC', p.ts) AS ts, p.user_handle, p.lang,
       CASE WHEN e.edits > 0 THEN c.text ELSE p.text END AS text, CASE WHEN e.edits > 0 THEN c.hashtags ELSE p.hashtags END AS hashtags,
       p.place, coalesce(e.edits, 0) AS edits, timezone('UTC', c.changed_at) AS edited_at
FROM p LEFT JOIN e USING (post_id) LEFT JOIN c ON c.change_id = e.latest
WHERE p.post_id NOT IN (SELECT post_id FROM c WHERE kind = 'delete')"""

TRENDING_HASHTAGS_DUCKDB = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, date_trunc('hour', timezone('UTC', ts)) AS h, hashtags FROM posts),
t AS (SELECT DISTINCT post_id, h, lower(tag) AS tag FROM (SELECT post_id, h, unnest(hashtags) AS tag FROM p) WHERE tag IS NOT NULL),
n AS (SELECT h, tag, count(*) AS posts FROM t GROUP BY ALL),
r AS (SELECT n.h, n.tag, n.posts, n.posts - coalesce(b.posts, 0) AS rise
      FROM n LEFT JOIN n b ON b.tag = n.tag AND b.h = n.h - INTERVAL 1 HOUR)
SELECT h AS window_start, row_number() OVER (PARTITION BY h ORDER BY rise DESC, tag) AS position, tag, posts, rise
FROM r WHERE rise > 0 QUALIFY position <= 10"""

KEYWORD_HOURLY_COUNTS_DUCKDB = r"""
WITH u AS (SELECT DISTINCT ON (post_id) * FROM posts WHERE text IS NOT NULL),
k AS (SELECT post_id, ts, unnest(list_filter(['Brenmoor', 'Velkor'], lambda w:
        regexp_matches(text, '(?i)(^|[^\p{L}\p{Nd}])' || w || '([^\p{L}\p{Nd}]|$)'))) AS keyword FROM u)
SELECT keyword, date_trunc('hour', timezone('UTC', ts)) AS window_start, count(DISTINCT post_id) AS posts FROM k GROUP BY ALL"""


def _sentiment_stream_duckdb() -> str:
    from agora.plans.posts import _SENT_CTES

    return _SENT_CTES + f"""
SELECT p.post_id, coalesce(array_to_string(list_transform(p.hashtags, lambda t: '#' || t || chr(9)), ''), '') AS hashtags,
       l.sentiment, l.score, p.text, p.place.name AS place_name
FROM posts p JOIN labelled l USING (post_id)
WHERE {POST_SENTIMENT_STREAM_DUCKDB_FILTER.replace('place', 'p.place').replace('text', 'p.text')}"""


POST_SENTIMENT_STREAM_DUCKDB = _sentiment_stream_duckdb()
