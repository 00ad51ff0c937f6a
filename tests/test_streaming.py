"""Streaming jobs: the stream's final result equals the batch statement, across restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from agora.sources.posts import CHANGES_SCHEMA, POSTS_SCHEMA
from agora.streaming import posts as streams
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, rows_of

CASES = [
    ("post_sentiment_stream", streams.POST_SENTIMENT_STREAM_DUCKDB),
    ("post_stream_archive", streams.POST_STREAM_ARCHIVE_DUCKDB),
    ("keyword_hourly_counts", streams.KEYWORD_HOURLY_COUNTS_DUCKDB),
    ("trending_hashtags", streams.TRENDING_HASHTAGS_DUCKDB),
    ("current_posts", streams.CURRENT_POSTS_DUCKDB),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_duckdb(spark, folder, name, sql):
    d = data_dir(folder)
    assert_same_rows(rows_of(getattr(streams, name)(spark, d)), duck_rows(duck(d), sql))


def _chunks(src: str, n: int) -> list[str]:
    """Cut the posts table into n files in arrival order, in a fresh folder of staged files."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="agora-chunks-")
    step = (table.num_rows + n - 1) // n
    paths = []
    for i in range(n):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("job", ["archive", "counts", "sentiment"])
def test_restart_neither_loses_nor_repeats(spark, job):
    d = data_dir("sf0.01")
    staged = _chunks(os.path.join(d, "posts.parquet"), 6)
    source = tempfile.mkdtemp(prefix="agora-source-")
    out = os.path.join(tempfile.mkdtemp(prefix="agora-stream-"), "job")
    start = {
        "archive": streams.start_post_archive,
        "counts": streams.start_keyword_hourly_counts,
        "sentiment": streams.start_post_sentiment_stream,
    }[job]
    for phase in (staged[:3], staged[3:]):
        for p in phase:
            os.link(p, os.path.join(source, os.path.basename(p)))
        q = start(spark, source, out, available_now=True, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None
    if job == "archive":
        got = rows_of(streams.read_archive(spark, out))
        want = duck_rows(duck(d), streams.POST_STREAM_ARCHIVE_DUCKDB)
    elif job == "counts":
        got = rows_of(streams.hourly_counts(spark, out))
        want = duck_rows(duck(d), streams.KEYWORD_HOURLY_COUNTS_DUCKDB)
    else:
        got = rows_of(spark.read.parquet(os.path.join(out, "posts")))
        want = duck_rows(duck(d), streams.POST_SENTIMENT_STREAM_DUCKDB)
    assert_same_rows(got, want)


def test_sentiment_stream_on_its_two_second_trigger(spark):
    d = data_dir("odd")
    staged = _chunks(os.path.join(d, "posts.parquet"), 2)
    source = tempfile.mkdtemp(prefix="agora-source-")
    out = os.path.join(tempfile.mkdtemp(prefix="agora-stream-"), "job")
    for p in staged:
        os.link(p, os.path.join(source, os.path.basename(p)))
    q = streams.start_post_sentiment_stream(spark, source, out)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert q.lastProgress is not None
    got = rows_of(spark.read.parquet(os.path.join(out, "posts")))
    assert_same_rows(got, duck_rows(duck(d), streams.POST_SENTIMENT_STREAM_DUCKDB))


def test_archive_keeps_posts_that_arrive_newest_first(spark):
    """Six batches in reverse order of time, each also repeating some posts of the one before, with a restart."""
    posts = pq.read_table(os.path.join(data_dir("sf0.01"), "posts.parquet")).sort_by([("ts", "descending")])
    source = tempfile.mkdtemp(prefix="agora-source-")
    out = os.path.join(tempfile.mkdtemp(prefix="agora-stream-"), "job")
    step = posts.num_rows // 6 + 1
    for i in range(6):
        pq.write_table(posts.slice(max(0, i * step - 20), step + 20), os.path.join(source, f"part-{i}.parquet"))
        if i in (2, 5):
            streams.start_post_archive(spark, source, out, available_now=True, max_files_per_trigger=1).awaitTermination()
    ids = sorted(r.post_id for r in streams.read_archive(spark, out).collect())
    assert ids == sorted(set(posts["post_id"].to_pylist()))


def _shuffled_batches(name: str, batches: int, order: str, folder: str) -> list[str]:
    """The table in ``batches`` files, newest rows first, each file also repeating rows of the one before."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet")).sort_by([(order, "descending")])
    step, paths = table.num_rows // batches + 1, []
    for i in range(batches):
        paths.append(os.path.join(folder, f"{name}-{i}.parquet"))
        pq.write_table(table.slice(max(0, i * step - 15), step + 15), paths[-1])
    return paths


def test_current_posts_in_any_order(spark):
    """Changes come before their posts, batches repeat rows, and the stream restarts between them."""
    staged = tempfile.mkdtemp(prefix="agora-staged-")
    posts, changes = _shuffled_batches("posts", 4, "ts", staged), _shuffled_batches("post_changes", 4, "change_id", staged)
    sources = [tempfile.mkdtemp(prefix="agora-source-") for _ in range(2)]
    out = os.path.join(tempfile.mkdtemp(prefix="agora-stream-"), "job")
    for arriving in (changes[2:] + posts[3:], changes[:1] + posts[:1], posts[1:3] + changes[1:2]):
        for path in arriving:
            os.link(path, os.path.join(sources["changes" in os.path.basename(path)], os.path.basename(path)))
        streams.start_current_posts(spark, *sources, out, available_now=True, max_files_per_trigger=1).awaitTermination()
    want = duck_rows(duck(data_dir("sf0.01")), streams.CURRENT_POSTS_DUCKDB)
    assert_same_rows(rows_of(streams.read_current_posts(spark, out)), want)


def test_current_posts_by_hand(spark, out_dir):
    """Made-up posts: one edited twice, one emptied, one deleted before an edit, one deleted before it came, and a foreign kind."""
    day = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    posts = [(i, day, "u", "en", f"text {i}", ["a"], None) for i in (1, 2, 3, 4, 5, 1)]
    changes = [
        (12, 1, day, "edit", "second", ["b"]), (11, 1, day, "edit", "first", None), (13, 2, day, "edit", None, None),
        (14, 3, day, "delete", None, None), (15, 3, day, "edit", "late", []), (16, 9, day, "edit", "nowhere", []),
        (17, 4, day, "hide", "x", []), (12, 1, day, "edit", "second", ["b"]),
    ]
    spark.createDataFrame(posts, POSTS_SCHEMA).write.parquet(f"{out_dir}/posts.parquet")
    spark.createDataFrame(changes, CHANGES_SCHEMA).write.parquet(f"{out_dir}/post_changes.parquet")
    got = {r.post_id: (r.text, r.hashtags, r.edits, r.edited_at is None) for r in streams.current_posts(spark, out_dir).collect()}
    assert got == {
        1: ("second", ["b"], 2, False), 2: (None, None, 1, False), 4: ("text 4", ["a"], 0, True), 5: ("text 5", ["a"], 0, True)
    }


def test_late_posts_revise_their_hour_and_the_next(spark):
    """Files are fed newest first, with a restart."""
    staged = _shuffled_batches("posts", 5, "ts", tempfile.mkdtemp(prefix="agora-staged-"))
    source = tempfile.mkdtemp(prefix="agora-source-")
    out = os.path.join(tempfile.mkdtemp(prefix="agora-stream-"), "job")
    for arriving in (staged[:3], staged[3:]):
        for path in arriving:
            os.link(path, os.path.join(source, os.path.basename(path)))
        streams.start_hashtag_hourly_counts(spark, source, out, available_now=True, max_files_per_trigger=1).awaitTermination()
    want = duck_rows(duck(data_dir("sf0.01")), streams.TRENDING_HASHTAGS_DUCKDB)
    assert_same_rows(rows_of(streams.rising_hashtags(spark, out)), want)
