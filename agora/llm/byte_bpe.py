"""Byte-level BPE of whole texts, by the merge ranks of a ``.tiktoken`` file.

A long text is cut into chunks that overlap, and each chunk is split into pre-tokens on its own,
starting wherever it was cut. As soon as a chunk has a boundary in common with the one before, all
its further ones are right, so the text can be parted there. The parts then encode independently
and give the same ids as the whole. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Code points in a chunk, and in what it shares with the next.
CHUNK = 1 << 16
OVERLAP = 1 << 10


def read_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file's lines, read by Spark and sent to every executor (a vocabulary has a fixed size)."""
    lines = [row.value for row in spark.read.text(path).collect()]
    return spark.sparkContext.broadcast("\n".join(lines))


@cache
def encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def _ends(split: regex.Pattern, text: str, start: int, width: int) -> list[int]:
    """Where the pre-tokens from ``start`` on end; at least one, unless the text ends."""
    while True:
        stop = start + width
        ends = [found.end() for found in split.finditer(text, start, stop)]
        if stop >= len(text):
            return ends
        # The last one may go on behind the chunk, and an apostrophe before its end may begin a contraction.
        ends = [end for end in ends[:-1] if end <= stop - 3]
        if ends:
            return ends
        width *= 2


def parts(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """``text`` in parts of about ``chunk`` code points that split into the same pre-tokens as the whole."""
    if len(text) <= chunk + overlap:
        return [text]
    split = regex.compile(PATTERN)
    cuts, sure = [0], _ends(split, text, 0, chunk + overlap)
    for start in range(chunk, len(text), chunk):
        own = _ends(split, text, start, chunk + overlap)
        known = set(own)
        # White space before a cut would be split by what follows it, which the part no longer shows.
        met = next((end for end in sure if end > max(start, cuts[-1]) and end in known and not text[end - 1].isspace()), None)
        if met is not None:
            cuts.append(met)
            sure = own
        elif sure and sure[-1] < start + chunk + overlap:
            sure = _ends(split, text, sure[-1], start + chunk + overlap - sure[-1])
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)]) if a < b]


def encode(text: str | None, ranks: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The ids of a whole text, without special tokens; none for a null or empty one."""
    known = encoding(ranks)
    return np.concatenate([np.array(known.encode_ordinary(part), np.int32) for part in parts(text or "", chunk, overlap)])


def decode(ids: np.ndarray, ranks: str) -> bytes:
    """The bytes that the ids stand for."""
    return encoding(ranks).decode_bytes(ids.tolist())


def encoded(text: Column, ranks: Broadcast) -> Column:
    """The ids of ``text`` as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        rows = [encode(t.as_py(), ranks.value) for t in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else [], pa.int32()))

    return ids(text)


def decoded(ids: Column, ranks: Broadcast) -> Column:
    """The bytes of ``ids``; null for null."""

    @F.arrow_udf("binary")
    def raw(lists: pa.Array) -> pa.Array:
        return pa.array([decode(x.values.to_numpy(), ranks.value) if x.is_valid else None for x in lists], pa.binary())

    return raw(ids)


def encode_documents(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)`` of every document."""
    return docs.select(id_col, encoded(F.col(text_col), ranks).alias("ids"))
