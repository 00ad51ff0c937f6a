import json
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import token_files
from tests.llm.rows import TEXTS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_ids_of_odd_documents(spark, out_dir):
    plain = Tokenizer.from_file(TOKENIZER)
    texts = TEXTS + ["<|endoftext|> is text", "x1y2 don't__stop a_b 3rd", "Ünïcödé—dash…\u00a0wide"]
    texts += ["DON'T Stop... x,y;Z İ. İstanbul, ΣΑΣ. ²,. e\u0301! ×, ǅ. K,", "日本語、テスト,ok. हिन्दी, ไทย."]
    token_files.write(documents(spark, texts), token_files.read_tokenizer(spark, f"file://{TOKENIZER}"), out_dir, shard=5_000)
    rows = token_files.read(spark, out_dir).orderBy("id").collect()
    start = 0
    plain.encode_special_tokens = True
    for row, text in zip(rows, texts, strict=True):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [token_files.END]
        assert np.frombuffer(row.tokens, "<u4").tolist() == expected and row.start == start
        start += len(expected)


def test_rows_that_repeat_an_id_across_shards(spark, out_dir):
    docs = documents(spark, ["one two three four five six seven"] * 6 + ["end"]).withColumn("doc_id", F.least("doc_id", F.lit(5)))
    token_files.write(docs, token_files.read_tokenizer(spark, f"file://{TOKENIZER}"), out_dir, shard=10)
    rows = sorted((r.start, r.id, len(r.tokens) // 4) for r in token_files.read(spark, out_dir).collect())
    assert [r[1] for r in rows] == [0, 1, 2, 3, 4, 5, 5] and sorted(r[2] for r in rows) == [2] + [8] * 6
    assert [r[0] for r in rows] == np.cumsum([0, *(r[2] for r in rows[:-1])]).tolist()


@pytest.mark.parametrize("changes", [False, True])
def test_words_of_a_to_z_skip_only_rules_that_leave_them_alone(changes):
    definition = json.loads(open(TOKENIZER).read())
    if changes:
        definition["normalizer"]["normalizers"].append({"type": "Replace", "pattern": {"String": "e"}, "content": "o"})
    definition = json.dumps(definition)
    (whole, quick), *_ = token_files._tokenizer(definition)
    assert (quick is whole) == changes
    found = token_files.encode(pa.array(["The same three naïve words, the END"]), definition)[0].tolist()
    assert found == Tokenizer.from_str(definition).encode("The same three naïve words, the END").ids + [token_files.END]


def test_no_documents(spark, out_dir):
    token_files.write(documents(spark, []), token_files.read_tokenizer(spark, f"file://{TOKENIZER}"), out_dir)
    assert token_files.read(spark, out_dir).collect() == []


@pytest.mark.parametrize("ids", [[], [5], [7] * 1000, [1, 2, 3] * 500 + [9], np.random.default_rng(2).integers(0, 40, 5000).tolist()])
def test_grammar_round_trip_and_random_access(ids):
    packed = token_files.compress(np.array(ids, np.uint32))
    assert token_files.expand(*packed).tolist() == ids
    for a, b in [(0, 1), (3, 700), (len(ids) // 2, len(ids))]:
        assert token_files.expand(*packed, a, min(b, len(ids))).tolist() == ids[a:b]
    assert len(ids) < 100 or len(packed[3]) < len(ids)


def test_every_pair_that_saves_space_gets_a_rule():
    """Also one seen only four times, and one in a small part of the ids."""
    ids = np.arange(10, 5010, dtype=np.uint32)
    ids[[100, 200, 300, 400]], ids[[101, 201, 301, 401]] = 1, 2
    base, rules, lengths, symbols = token_files.compress(ids)
    assert rules.tolist() == [[1, 2]] and len(symbols) == len(ids) - 4
    assert token_files.expand(base, rules, lengths, symbols).tolist() == ids.tolist()
