import os
import random

import pytest
from pyspark.sql import functions as F

from agora.llm import byte_bpe
from tests.llm.rows import TEXTS, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS) as file:
        return file.read()


def test_documents_round_trip(spark, ranks):
    shared = byte_bpe.read_ranks(spark, f"file://{RANKS}")
    ids = byte_bpe.encode_documents(documents(spark), shared)
    rows = ids.withColumn("raw", byte_bpe.decoded(F.col("ids"), shared)).orderBy("doc_id").collect()
    plain = byte_bpe.encoding(ranks)
    assert [r.ids for r in rows] == [plain.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.raw).decode() for r in rows] == [t or "" for t in TEXTS]
    assert byte_bpe.encode_documents(documents(spark, []), shared).collect() == []


def test_stitched_chunks_give_the_ids_of_the_whole(ranks):
    draw = random.Random(4)
    plain = byte_bpe.encoding(ranks)
    for _ in range(300):
        text = "".join(draw.choices(["a", "word", " ", "  ", "\n", "12", "'s", "'", "…", "é", "!", "\u3000", "x" * 40], k=200))
        assert byte_bpe.encode(text, ranks, draw.randint(5, 60), draw.randint(4, 20)).tolist() == plain.encode_ordinary(text)
