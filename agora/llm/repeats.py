"""Find stretches of a text that repeat themselves over and over, such as stuck generators or menus leave.

A run is a stretch of words in which words one period apart are the same, four periods long or more. Short
sequences of words are the seeds: one and its next occurrence in the same text lie on a diagonal, the lag between
them, along which both are extended as far as they agree. The length of the seeds grows with the lag: it is less than what a run
of that lag must share with itself, and no less than the lag, so that the next occurrence is one period on and
pairs further apart need not be looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words in the seeds of the shortest lags: what six words with a period of one share with themselves.
SEED = LEAST_WORDS - 1
#: Bytes of text that a task looks at together, unless one text has more.
SLICE = 4 << 20

FOUND = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash for each pair; equal pairs have equal hashes."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x632BE59BD9B4E019))
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _seeds(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, places, lags)`` of the seeds that come again in the same text; ``ends`` has the end of each word's text."""
    total, size = len(words), SEED
    if total < size + 1:
        return
    names = _mixed(words[:-4].astype(np.uint64), words[1:-3].astype(np.uint64))
    names = _mixed(_mixed(names, _mixed(words[2:-2].astype(np.uint64), words[3:-1].astype(np.uint64))), words[4:].astype(np.uint64))
    # Texts do not share seeds.
    names = _mixed(names, ends[:len(names)].astype(np.uint64))
    places = np.flatnonzero(np.arange(len(names)) + size <= ends[:len(names)])
    names = names[places]
    least = 1
    while len(places):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        lags = places[order[1:]] - places[order[:-1]]
        fit = same & (lags >= least) & (lags <= size)
        yield size, places[order[:-1][fit]], lags[fit]
        # Only what comes again can be part of something longer that does.
        again = np.zeros(len(places), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        places, names = places[again], names[again]
        next_ = np.searchsorted(places, places + size)
        whole = next_ < len(places)
        whole[whole] = places[next_[whole]] == places[whole] + size
        names, places = _mixed(names[whole], names[next_[whole]]), places[whole]
        least, size = size + 1, 2 * size


def _agree(words: np.ndarray, place: int, lag: int, stop: int, step: int) -> int:
    """How far from ``place`` on, up to ``stop``, words and those one lag further agree; ``step`` is 1 or -1."""
    width = 64
    while place != stop:
        width = min(width, abs(stop - place))
        low = place if step > 0 else place - width
        differs = np.flatnonzero(words[low:low + width] != words[low + lag:low + lag + width])
        if len(differs):
            return low + int(differs[0]) if step > 0 else low + int(differs[-1]) + 1
        place += step * width
        width *= 2
    return place


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order; text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``."""
    sizes = np.diff(bounds)
    starts, ends = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    runs = []
    for size, places, lags in _seeds(words, ends):
        # Diagonal after diagonal. What an extension has covered is passed over.
        diagonal = np.sort(lags * len(words) + places)
        next_ = 0
        while next_ < len(diagonal):
            lag, place = divmod(int(diagonal[next_]), len(words))
            start = _agree(words, place, lag, int(starts[place]), -1)
            covered = _agree(words, place + size, lag, int(ends[place]) - lag, 1)
            if covered - start + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, covered - start + lag, lag))
            next_ = int(np.searchsorted(diagonal, lag * len(words) + covered))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _runs_of_texts(texts: pa.Array) -> pa.StructArray:
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat, bounds = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # a text without words has an empty one
    bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
    flat = flat.filter(pa.array(real))
    words = flat.dictionary_encode().indices.to_numpy()
    runs = find_runs(words, bounds)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept))), " ")
    table = np.array(runs, np.int64).reshape(-1, 3)
    at = np.searchsorted(bounds, table[:, 0], "right") - 1
    table[:, 0] -= bounds[at]
    spans = pa.StructArray.from_arrays([pa.array(column) for column in table.T], ["start", "length", "period"])
    cuts = np.searchsorted(at, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(cuts), spans), collapsed], ["runs", "collapsed"])


def runs_of_texts(texts: pa.Array, limit: int = SLICE) -> pa.Array:
    """The runs and the collapsed form of each text, of about ``limit`` bytes together at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    parts, start = [], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + limit, "right")))
        parts.append(_runs_of_texts(texts.slice(start, stop - start)))
        start = stop
    return pa.concat_arrays(parts) if parts else _runs_of_texts(texts)


def runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` of every document.

    Words are what ASCII white space leaves, numbered from 0. ``runs`` has the ``start``, ``length`` and smallest
    ``period`` of every run, in words, by start and then period; runs may overlap. ``collapsed`` is the text with only the first period
    of each run, its words joined by one space. A null text or one without words has no runs and an empty ``collapsed``. Every row is looked at on its own, so repeated rows
    give equal results.
    """
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return runs_of_texts(texts)

    return docs.select(F.col(id_col), found(text_col).alias("found")).select(id_col, "found.runs", "found.collapsed")
