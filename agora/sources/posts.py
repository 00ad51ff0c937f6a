"""The post stream's objects: declared schema, batch and streaming readers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PLACE_SCHEMA = StructType([StructField("name", StringType()), StructField("country_code", StringType())])

POSTS_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("user_handle", StringType()),
        StructField("lang", StringType()),
        StructField("text", StringType()),
        StructField("hashtags", ArrayType(StringType())),
        StructField("place", PLACE_SCHEMA),
    ]
)

CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("post_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("kind", StringType()),
        StructField("text", StringType()),
        StructField("hashtags", ArrayType(StringType())),
    ]
)

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]


def _format(path: str) -> str:
    return "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"


def read_posts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Every delivered post row, unchanged, with the declared schema (no inference)."""
    return spark.read.schema(POSTS_SCHEMA).format(fmt or _format(path)).load(path).select(*POST_COLUMNS)


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The rows under ``path`` as a stream of new files, with the declared schema.

    ``path`` is a folder that receives files, or one file (the stream
    then watches its folder for that file name only).
    """
    reader = spark.readStream.schema(schema).format(fmt or _format(path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    target = path.rstrip("/")
    if _is_file(spark, target):
        reader = reader.option("pathGlobFilter", posixpath.basename(target))
        target = posixpath.dirname(target)
    return reader.load(target)


def read_post_stream(
    spark: SparkSession, path: str, fmt: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The posts under ``path`` as a stream (see :func:`read_file_stream`)."""
    return read_file_stream(spark, path, POSTS_SCHEMA, fmt, max_files_per_trigger).select(*POST_COLUMNS)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
