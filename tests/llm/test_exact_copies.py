"""Copies that a stream finds against a plain dictionary of whole texts."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from agora.llm import exact_copies
from tests.llm.rows import TEXTS, documents

MORE = ["a b", "ab", "a\tb\n", " \t\n", "a b", "ab ", "One two three four five.", "x" * 300, "x" * 300 + "\v"] + [f"t{i % 40}" for i in range(80)]


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r.text or "").translate(dict.fromkeys(b" \t\n\v\f\r")), []).append(r)
    found = set()
    for text, same in groups.items():
        keep = min(same, key=lambda r: (-len(r.text or ""), r.doc_id))
        found |= {(r.doc_id, keep.doc_id, len(same), r is keep, hashlib.sha256(text.encode()).hexdigest()) for r in same}
    return found


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_copies_in_batches_with_a_restart(spark, out_dir, digest_bytes):
    """With one byte of digest, different texts share one and have to be told apart by their bytes."""
    docs = documents(spark, [*TEXTS, *MORE]).cache()
    source = os.path.join(out_dir, "documents")
    for part in range(2):
        docs.where(F.col("doc_id") % 2 == part).repartition(2).write.mode("append").parquet(source)
        exact_copies.start(spark, source, out_dir, digest_bytes=digest_bytes, available_now=True, max_files_per_trigger=1).awaitTermination()
    found = exact_copies.copies(spark, source, out_dir, digest_bytes=digest_bytes).collect()
    assert len(found) == docs.count() and {tuple(r) for r in found} == expected(docs.collect())


def test_repeated_ids_and_no_rows(spark, out_dir):
    """Of rows that repeat an id and a text, one stays."""
    for name, texts in [("twice", ["a", "a ", "b"]), ("none", [])]:
        source, out = os.path.join(out_dir, name), os.path.join(out_dir, f"{name}-out")
        documents(spark, texts).withColumn("doc_id", F.lit(7).cast("long")).coalesce(1).write.parquet(source)
        exact_copies.start(spark, source, out, available_now=True).awaitTermination()
        found = exact_copies.copies(spark, source, out)
        assert sorted(tuple(r)[:4] for r in found.collect()) == [(7, 7, 1, True), (7, 7, 2, False), (7, 7, 2, True)][:len(texts)]


def test_no_python_in_the_plan(spark, out_dir):
    source = os.path.join(out_dir, "documents")
    documents(spark).write.parquet(source)
    exact_copies.start(spark, source, out_dir, available_now=True).awaitTermination()
    plan = exact_copies.copies(spark, source, out_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
