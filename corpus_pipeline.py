"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes what the one before kept and returns the columns of ``documents``, the last one the ids. A
stage's result is written and read again before the next begins, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import byte_bpe, languages, mixing, pseudonyms, simhash
from agora.llm.jobs import tokenizer_file
from agora.session import new_output_dir
from agora.sources.lines import table_path
from agora.sources.sinks import write_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label every document with its language; those without a letter of any language go.

    If no document has a language to learn from, all stay as they are.
    """
    model = languages.learn(docs)
    if model is None:
        return docs
    found = docs.withColumn("lang", languages.language_column(F.col("text"), model)["lang"])
    return found.where(F.col("lang") != languages.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Ids are taken to be unique: rows that repeat one stay or go together.
    """
    groups = simhash.near_duplicates(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms of the same format; a null text stays null.

    The session's setting ``agora.pseudonym.key`` is the key. Set it to a secret: whoever knows it can undo the pseudonyms.
    """
    text = pseudonyms.pseudonymised(F.col("text"), spark.conf.get("agora.pseudonym.key", "agora"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words.

    A null source is a source of its own, and a null text has no words. Rows that repeat an id are taken equally often.
    """
    copies = mixing.mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies")))).alias("taken")
    return docs.alias("docs").join(copies, F.col("docs.doc_id") == F.col("taken.doc_id")).select("docs.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, repeated rows included; a null text has none."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", None))
    return byte_bpe.encode_documents(docs, ranks).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("languages", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    out = new_output_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{out}/{i}")
    return docs
