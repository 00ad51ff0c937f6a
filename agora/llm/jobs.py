"""Jobs over a folder of tables: each applies one operator to a whole table with its production settings.

Every job takes the session and the folder that holds the ``<name>.parquet`` tables, and returns its
result. Tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names unless the caller names one.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import byte_bpe, exact_copies, languages, mixing, nearest, page_text, pseudonyms, simhash, token_files, url_rules
from agora.llm.url_rules import ALLOW, BLOCK, Rule
from agora.session import new_output_dir
from agora.sources.lines import table_path

URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]
#: Documents whose id has this remainder are kept from the language model, to measure it on.
HELD_OUT = 2


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None) -> str:
    return f"file://{os.path.join(os.path.abspath(folder or os.environ['TOKENIZER_DIR']), name)}"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract(_read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the listed hosts and paths allow or block each page, and by which rule."""
    return url_rules.judge(_read(spark, data_dir, "pages"), URL_RULES)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "agora") -> DataFrame:
    """All documents with the personal data in their text replaced; give ``key`` a secret of your own."""
    docs = _read(spark, data_dir, "documents").withColumn("text", pseudonyms.pseudonymised(F.col("text"), key))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT
    model = languages.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_file_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and sum up each document's ids."""
    path = new_output_dir(spark, "tokens")
    tokenizer = token_files.read_tokenizer(spark, tokenizer_file("word_bpe_49k.json", tokenizers))
    token_files.write(_read(spark, data_dir, "documents"), tokenizer, path)

    @F.arrow_udf("long")
    def checksum(tokens: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(t.as_buffer()) for t in tokens], pa.int64())

    read = token_files.read(spark, path)
    return read.select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        checksum("tokens").alias("ids_crc32"),
    )


def byte_encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document, and sum up its ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def summed(lists: pa.Array) -> pa.Array:
        rows = [x.values.to_numpy() for x in lists]
        return pa.StructArray.from_arrays([
            pa.array(map(len, rows), pa.int64()),
            pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in rows], pa.string()),
            pa.array([hashlib.sha256(byte_bpe.decode(x, ranks.value)).hexdigest() for x in rows], pa.string()),
        ], ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _read(spark, data_dir, "documents")
    return docs.select("doc_id", summed(byte_bpe.encoded(F.col("text"), ranks)).alias("sums")).select("doc_id", "sums.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    mixed = mixing.mix(_read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of those with the same text apart from white space."""
    source, out = table_path(data_dir, "documents"), new_output_dir(spark, "exact-copies")
    query = exact_copies.start(spark, source, out, available_now=True)
    query.awaitTermination()
    return exact_copies.copies(spark, source, out).withColumnRenamed("copies", "group_size")
