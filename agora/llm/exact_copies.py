"""Exact deduplication as a stream that remembers every text it has seen.

Texts are equal when they are the same without white space. The stream's state, which is on disk and never
expires, has for each digest of such a text the document that stays, where its content lies, and how many documents
have the digest. A digest alone proves nothing: before copies are reported, the full bytes of all texts that share one
are compared, and texts that differ after all are told apart by their bytes. All of it runs inside Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agora.operators.store import KeyedTable
from agora.session import new_output_dir
from agora.sources.posts import read_file_stream
from agora.sources.sinks import write_table

#: How much of a text's SHA-256 the state keeps.
DIGEST_BYTES = 16
WHITE_SPACE = " \t\n\v\f\r"
#: The state lies on disk. Most of its partitions may be small, so none takes disk space before it needs it.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _rows(docs: DataFrame, id_col: str, text_col: str, digest_bytes: int) -> DataFrame:
    """A row for each document; ``at`` locates its content, by file and row."""
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    content = normalised(F.col(text_col))
    whole = F.coalesce(F.sha2(content, 256), F.lit(""))
    digest = F.coalesce(F.unhex(F.substring(whole, 1, 2 * digest_bytes)), F.lit(b""))
    size = F.coalesce(F.length(text_col), F.lit(0))
    return docs.select(
        digest.alias("digest"), F.col(id_col).alias("id"), size.alias("size"), at.alias("at"), content.alias("content"),
        whole.alias("text_sha256"),
    )


def _first() -> Column:
    """The row that stays: the longest text, then the smallest id, then the first place."""
    return F.min(F.struct((-F.col("size")).alias("less"), "id", "at"))


def _groups(out: str, id_type: str) -> KeyedTable:
    """What the state held for each digest when it last changed; the number of copies only grows."""
    schema = f"digest binary, state struct<copies:bigint,less:int,id:{id_type},at:struct<file:string,row:bigint>>"
    return KeyedTable(f"{out}/groups", schema, ("digest",), lambda: [F.max("state").alias("state")])


def start(
    spark: SparkSession, source: str, out: str, id_col: str = "doc_id", text_col: str = "text",
    digest_bytes: int = DIGEST_BYTES, interval: str = "1 minute", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the Parquet documents under ``source``, and write to ``out`` what changes for each digest.

    Of equal texts the one with the most code points stays, then the one with the smallest id, then the first by file and
    row. A restart goes on from the checkpoint under ``out``. Read the result with :func:`copies`.
    """
    schema = spark.read.parquet(source).schema
    docs = read_file_stream(spark, source, schema, "parquet", max_files_per_trigger)
    rows = _rows(docs, id_col, text_col, digest_bytes)
    state = rows.groupBy("digest").agg(F.count("*").alias("copies"), _first().alias("kept"))
    groups = _groups(out, schema[id_col].dataType.simpleString())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        groups.merge(batch.select("digest", F.struct("copies", "kept.*").alias("state")), f"batch-{batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    before = {name: spark.conf.get(name, None) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def copies(
    spark: SparkSession, source: str, out: str, id_col: str = "doc_id", text_col: str = "text",
    digest_bytes: int = DIGEST_BYTES,
) -> DataFrame:
    """``(id, keep_id, copies, kept, text_sha256)`` of every document under ``source`` that the stream has taken.

    ``keep_id`` is the document that stays of its group and ``copies`` the size of the group. A null text counts as
    empty. Rows are told apart by where they lie, so of rows that repeat an id only one stays.
    """
    docs = spark.read.parquet(source)
    rows = _rows(docs, id_col, text_col, digest_bytes)
    groups = write_table(
        _groups(out, docs.schema[id_col].dataType.simpleString()).rows(spark).select("digest", "state.*"),
        new_output_dir(spark, "text-groups"),
    )
    # Every text that shares a digest, byte by byte: the least and the greatest are the same only if all are.
    shared = rows.join(groups.where("copies > 1").select("digest"), "digest", "left_semi")
    spans = shared.groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("greatest"))
    mixed = write_table(spans.where("least <> greatest").select("digest"), new_output_dir(spark, "mixed-digests"))
    named = groups.select("digest", "copies", F.col("id").alias("keep_id"), F.col("at").alias("keep_at"))
    found = rows.select("digest", "id", "at", "text_sha256").join(named, "digest")
    kept = F.col("at") == F.col("keep_at")
    columns = [F.col("id").alias(id_col), "keep_id", "copies", kept.alias("kept"), "text_sha256"]
    if mixed.isEmpty():
        return found.select(*columns)
    apart = rows.join(mixed, "digest", "left_semi")
    named = apart.groupBy("content").agg(F.count("*").alias("copies"), _first().alias("first"))
    named = named.select("content", "copies", F.col("first.id").alias("keep_id"), F.col("first.at").alias("keep_at"))
    return found.join(mixed, "digest", "left_anti").select(*columns).unionByName(apart.join(named, "content").select(*columns))
