"""Document fingerprints that are Merkle trees over sections and paragraphs.

A paragraph is a line; a section ends at an empty line. Paragraphs are cut into pieces of some words where
their own letters say so, which makes an insertion move no later cut. A piece's hash is a leaf, and the hash of
a paragraph, a section and the whole text is that of the hashes below it. The fingerprint is the root, which
tells whether texts are equal, followed by the branches with a short form of their leaves, which tell where and
how much two texts differ.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.ranges import numbered_ranges

SECTION, PARAGRAPH = ";", ","
#: A word ends a piece once in so many times.
PIECE = 6
#: Characters of the fingerprint for each leaf.
LEAF = 4


def _cuts(line: bytes) -> list[int]:
    """Where the pieces of a line end: behind white space, or before a letter of three bytes or more, which need none."""
    if len(line) < 8:
        return [len(line)]
    data = np.frombuffer(line, np.uint8)
    ends = np.flatnonzero((data[6:] == 32) | (data[6:] >= 0xE3)) + 6
    mixed = np.zeros(len(ends), np.uint32)
    for back in range(1, 7):
        mixed = (mixed ^ data[ends - back]) * np.uint32(0x9E3779B1)
    return [*ends[(mixed >> np.uint32(16)) % PIECE == 0].tolist(), len(line)]


def fingerprint(text: str | None) -> str:
    """The tree of ``text``: 32 hexadecimal digits of its root, a colon, and its branches. Null counts as empty."""
    digest = xxhash.xxh3_128_digest
    sections, branches, paragraphs, leaves = [], [], [], []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        start, hashes = 0, []
        for end in _cuts(line):
            hashes.append(digest(line[start:end]))
            start = end
        paragraphs.append(digest(b"".join(hashes)))
        if line:
            leaves.append(base64.urlsafe_b64encode(b"".join(h[:3] for h in hashes)).decode())
        else:
            sections.append(digest(b"".join(paragraphs)))
            branches.append(PARAGRAPH.join(leaves))
            paragraphs, leaves = [], []
    sections.append(digest(b"".join(paragraphs)))
    branches.append(PARAGRAPH.join(leaves))
    return f"{digest(b''.join(sections)).hex()}:{SECTION.join(branches)}"


def _leaves(fingerprint: str) -> Counter[bytes]:
    packed = base64.urlsafe_b64decode(fingerprint.partition(":")[2].replace(SECTION, "").replace(PARAGRAPH, ""))
    return Counter(np.frombuffer(packed, "S3").tolist())


def likeness(a: str, b: str) -> float:
    """How much of two texts is the same, from 0 to 1, by their fingerprints alone: 1 if and only if the roots are equal."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = _leaves(a), _leaves(b)
    total = left.total() + right.total()
    return min(2 * (left & right).total() / total, 1 - 1e-6) if total else 0.0


def changed(a: str, b: str) -> list[tuple[int, int]]:
    """``(section, paragraph)`` numbers in ``b``, from 0, of the branches that ``a`` does not have."""
    if a[:32] == b[:32]:
        return []
    old, new = (x.partition(":")[2].split(SECTION) for x in (a, b))
    sections, known = set(old), {p for section in old for p in section.split(PARAGRAPH)}
    return [
        (i, j) for i, section in enumerate(new) if section not in sections
        for j, paragraph in enumerate(section.split(PARAGRAPH)) if paragraph not in known
    ]


COMPARED = (
    "{id} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def compare_with_edits(
    docs: DataFrame, edit: Callable[[str, str], str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint every document and an edit of it, and compare it with the edit and with the next document.

    The next document is the one with the next smaller id; after the last comes the first. ``edit(text, next_text)`` gives the
    other version of a text. A null text counts as empty, and a single document is its own next. Rows that repeat an id
    follow each other in no certain order. Returns the id, the length in code points, the edit's SHA-256, both
    fingerprints and the two likenesses.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered_ranges(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", count)
    # The last of a range is followed by the first of the range below it, of which that range gets a copy.
    tops = sorted(rows.groupBy("part").agg(F.max("id").alias("id")).collect())
    above = [(top["id"], tops[(i + 1) % len(tops)]["part"]) for i, top in enumerate(tops)]
    copies = spark.createDataFrame(above, "top long, other int") if above else spark.createDataFrame([], "top long, other int")
    rows = rows.join(F.broadcast(copies), F.col("id") == F.col("top"), "left")
    places = F.array_compact(F.array(
        F.struct(F.col("part").alias("part"), F.lit(False).alias("copy")),
        F.when(F.col("other").isNotNull(), F.struct(F.col("other").alias("part"), F.lit(True).alias("copy"))),
    ))
    rows = rows.select("id", "text", F.explode(places).alias("at")).select("id", "text", "at.part", "at.copy")
    rows = rows.repartitionById(count, F.col("part")).sortWithinPartitions("part", "copy", F.desc("id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for id_, text, part, copy in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                own = fingerprint(text)
                if last and last[0] == part:
                    edited = edit(last[2], text)
                    tree = fingerprint(edited)
                    found.append((
                        last[1], len(last[2]), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                        last[3], tree, likeness(last[3], tree), likeness(last[3], own),
                    ))
                last = None if copy else (part, id_, text, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * len(kinds), kinds)], names
            )

    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return rows.mapInArrow(compare, COMPARED.format(id=id_col))
