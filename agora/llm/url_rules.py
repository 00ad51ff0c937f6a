"""Judge urls by listed hosts and paths, through a cascade of Bloom filters.

Every url stands under a few keys: its host and the host's parent domains, each with the starts of its
path, as long as the rules have them. A rule fits the url exactly if it is one of these keys. The keys of
all urls are the universe. The first filter holds the rules; the second holds those keys of the universe
that pass the first by mistake; the third the rules that pass the second by mistake; and so on, until a
level makes none. Within its universe the cascade then answers exactly, and every url is judged where it
lies, without a join.

A second cascade, whose universe is the rules, tells which of them block.

Every executor gets both cascades. They take some twenty bytes for each rule, less than the list of rules that the
caller already holds, and only the logarithm of the number of urls adds to that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block the paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


class Bloom:
    """A Bloom filter of 64-bit hashes; each ``level`` places them differently."""

    def __init__(self, hashes: np.ndarray, level: int, error: float) -> None:
        self.salt = np.uint64((level * 2 + 1) * 0x9E3779B97F4A7C15 % 2**64)
        self.probes = max(1, round(-np.log2(error)))
        self.size = max(64, int(-1.4427 * np.log2(error) * len(hashes)))
        self.bytes = np.zeros(self.size // 8 + 1, np.uint8)
        for places in self._places(hashes):
            np.bitwise_or.at(self.bytes, places >> 3, (1 << (places & 7)).astype(np.uint8))

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ self.salt) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        first, step = mixed >> np.uint64(32), mixed | np.uint64(1)
        return ((first + np.arange(self.probes, dtype=np.uint64)[:, None] * step) % np.uint64(self.size)).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        return (self.bytes[places >> 3] >> (places & 7) & 1).all(0)


class Cascade:
    """Exact membership in ``listed`` for everything in the universe that the filters were built for."""

    def __init__(self, listed: np.ndarray, universe: int) -> None:
        """The first level, with about as many mistakes in a universe of that size as there are listed keys."""
        self.listed = np.unique(listed)
        self.levels = [Bloom(self.listed, 0, min(0.5, max(1, len(self.listed)) / max(2, universe)))]

    def correct(self, passed: np.ndarray) -> Cascade:
        """Add levels until none errs. ``passed``: every hash of the universe that passes the first level."""
        inside, outside = self.listed, np.setdiff1d(passed, self.listed)
        while len(outside):
            self.levels.append(Bloom(outside, len(self.levels), 0.5))
            inside, outside = outside, inside[self.levels[-1].has(inside)]
        return self

    def has(self, hashes: np.ndarray) -> np.ndarray:
        result, open_ = np.zeros(len(hashes), bool), np.arange(len(hashes))
        for i, level in enumerate(self.levels):
            passes = level.has(hashes[open_])
            result[open_[~passes]] = i % 2 == 1
            open_ = open_[passes]
        result[open_] = len(self.levels) % 2 == 1
        return result


def _hashes(keys: list[str]) -> np.ndarray:
    """The same hashes that Spark's ``xxhash64`` gives."""
    return np.array([xxhash.xxh64_intdigest(k, 42) for k in keys], np.uint64)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(rules: list[Rule]) -> Column:
    """The keys that a url (``host``, ``path``) stands under and some rule could have, longest first."""
    depths = F.array(*[F.lit(n) for n in sorted({r.host.count(".") + 1 for r in rules})])
    lengths = F.array(*[F.lit(n) for n in sorted({len(r.path) for r in rules})])
    domains = F.transform(depths, lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    starts = F.transform(F.filter(lengths, lambda n: F.length("path") >= n), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("short"), k.alias("key"))))
    return F.transform(ranked, lambda x: x["key"])


def judge(
    pages: DataFrame, rules: list[Rule], default: str = ALLOW, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every page; the rule whose host and path are longest together wins.

    ``rule`` is the winning rule's host and path, null if none fits; the verdict is then ``default``. A null url,
    or one without ``://``, has an empty host and path, which no rule fits.
    """
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    urls = urls.withColumn("keys", _keys(rules))
    hashed = urls.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("hash"))
    universe = hashed.agg(F.approx_count_distinct("hash")).first()[0]
    listed = Cascade(_hashes([r.key for r in rules]), universe)
    first = listed.levels[0]

    @F.arrow_udf("boolean")
    def may_be_listed(hashes: pa.Array) -> pa.Array:
        return pa.array(first.has(hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    passed = hashed.where(may_be_listed("hash")).distinct().toPandas()["hash"].to_numpy(np.int64)
    listed.correct(passed.view(np.uint64))
    blocking = _hashes([r.key for r in rules if r.verdict == BLOCK])
    blocked = Cascade(blocking, len(rules))
    blocked.correct(listed.listed[blocked.levels[0].has(listed.listed)])

    @F.arrow_udf("int")
    def winner(hashes: pa.Array) -> pa.Array:
        """The place of the first listed hash of each row, from 1: negative if it blocks, 0 if there is none."""
        sizes = hashes.value_lengths().to_numpy()
        flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        rows, places = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hits = np.flatnonzero(listed.has(flat))
        found, at = np.unique(rows[hits], return_index=True)
        result = np.zeros(len(sizes), np.int32)
        result[found] = (places[hits[at]] + 1) * np.where(blocked.has(flat[hits[at]]), -1, 1)
        return pa.array(result)

    judged = urls.withColumn("won", winner(F.transform("keys", lambda k: F.xxhash64(k))))
    won = F.col("won")
    return judged.select(
        id_col, "host", "path",
        F.when(won != 0, F.get("keys", F.abs(won) - 1)).alias("rule"),
        F.when(won > 0, ALLOW).when(won < 0, BLOCK).otherwise(default).alias("verdict"),
    )
