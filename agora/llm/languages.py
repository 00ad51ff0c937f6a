"""Languages of texts that may switch between several.

Every word gets a score in each language: the log-likelihood of its letter pairs and triples. The
script a word is written in narrows the languages it can belong to. The Viterbi path through the
words, which pays a penalty for each switch, labels the spans; a text's language is the one that
most of its letters are in.

All words of a batch are scored together in numpy. One language throughout is the best path of most
texts. It surely is when no stretch of words gains more than half the penalty in another, as a switch
has a stretch on either side; only the other texts are walked word by word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Code point ranges of scripts, first to last; what is in none of them counts as one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF)],
    "han": [(0x2E80, 0x2FDF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3134F)],
}
#: Letter pairs and triples are counted in so many cells.
CELL_BITS = 17
CELLS = 1 << CELL_BITS
#: About how many different texts of a language teach the model, at most.
SAMPLE = 2000
#: What a switch of language costs, as a log-likelihood: a few words have to speak for it.
SWITCH = 20.0
#: Letters scored at a time.
PART = 1 << 20


#: Added to the script of a combining mark.
MARK = 1 << 7


@cache
def _letters() -> np.ndarray:
    """For every code point: 0 if it is no letter or mark, else 1 + the number of its script, and ``MARK`` for a mark."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x41, 0x32000):
        if unicodedata.category(chr(point))[0] in "LM":
            table[point] = len(SCRIPTS) + 1
    for i, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            table[first:last + 1][table[first:last + 1] > 0] = i + 1
    for point in np.flatnonzero(table).tolist():
        if unicodedata.category(chr(point))[0] == "M":
            table[point] |= MARK
    return table


def _scripts_of(points: np.ndarray) -> np.ndarray:
    """The script of each letter, and of the marks behind letters; 0 for all else, such as the marks of an emoji."""
    letters = _letters()[points]
    marks = letters >= MARK
    if marks.any():
        places = np.arange(len(points))
        letter = np.maximum.accumulate(np.where((letters > 0) & ~marks, places, -1))
        other = np.maximum.accumulate(np.where(letters == 0, places, -1))
        letters[marks & (letter <= other)] = 0
        letters &= MARK - 1
    return letters


def _cells(points: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of the pair that ends and the triple that is centred at each code point; others than letters are alike."""
    p = points * (letters > 0)
    pair, triple = p * np.uint32(0x85EBCA77), p * np.uint32(0x27D4EB2F)
    pair[1:] ^= p[:-1] * np.uint32(0x9E3779B1)
    triple[:-1] = triple[1:]
    triple[-1:] = 0
    triple ^= pair * np.uint32(0xC2B2AE3D)
    return pair >> np.uint32(32 - CELL_BITS), triple >> np.uint32(32 - CELL_BITS)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


@dataclass(frozen=True)
class Model:
    """Log-likelihoods by cell and language, and which scripts each language is written in."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray
    switch: float = SWITCH

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word in the lower-cased text, and its scores by language."""
        points = _points(text)
        letters = _scripts_of(points)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], letters > 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        scores = np.zeros((len(starts), len(self.languages)), np.float32)
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + PART)))
            a, b = starts[first], ends[last - 1]
            kept = letters[a:b] > 0
            pairs, triples = _cells(points[a:b], letters[a:b])
            each = self.table[pairs[kept]] + self.table[triples[kept]]
            at = np.concatenate([[0], np.cumsum(kept)])[starts[first:last] - a]
            scores[first:last] = np.add.reduceat(each, at)
            first = last
        allowed = self.scripts[letters[starts]]
        # A word in a script that no language uses says nothing about any of them.
        scores = np.where(allowed.any(1, keepdims=True), np.where(allowed, scores, scores - 1e3), 0)
        return starts, ends, scores

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the best path."""
        totals = scores.sum(0, dtype=np.float64)
        best = int(totals.argmax())
        gains = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
        lowest = np.minimum.accumulate(np.vstack([np.zeros(gains.shape[1]), gains[:-1]]), axis=0)
        if (gains - lowest).max() <= self.switch / 2:
            return np.full(len(scores), best)
        came, now, stay = [], [0.0] * len(self.languages), range(len(self.languages))
        for row in scores.tolist():
            top = max(now)
            floor, at = top - self.switch, now.index(top)
            came.append([at if floor > now[k] else k for k in stay])
            now = [max(floor, now[k]) + row[k] for k in stay]
        path = np.empty(len(scores), np.int64)
        at = now.index(max(now))
        for i in range(len(scores) - 1, -1, -1):
            path[i] = at
            at = came[i][at]
        return path

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """``(start, end, language)`` of every stretch of words in one language, as places in the lower-cased text."""
        starts, ends, scores = self.words(text or "")
        if not len(starts):
            return []
        path = self.path(scores)
        cuts = np.flatnonzero(np.diff(path)) + 1
        return [
            (int(starts[a]), int(ends[b - 1]), self.languages[path[a]])
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(path)])
        ]

    def language(self, text: str | None) -> tuple[str, float]:
        """The language that most letters of the text are in, and their share; ``und`` and 0 without a letter."""
        starts, ends, scores = self.words(text or "")
        if not len(starts):
            return UNKNOWN, 0.0
        letters = np.bincount(self.path(scores), ends - starts, len(self.languages))
        return self.languages[int(letters.argmax())], float(letters.max() / letters.sum())


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model | None:
    """A model of the languages in ``lang_col``, from about ``sample`` whole texts of each at most; None without any.

    Which texts are taken depends on their content only, and copies of a text count once. Rows with a null text or language teach nothing.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    hashed = F.xxhash64("text")
    sizes = dict(rows.select("lang", hashed).distinct().groupBy("lang").count().collect())
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, sample / sizes[k]))) for k in languages])
    # By the whole hash: its last bits alone would take too many texts of a language with billions.
    rows = rows.where(hashed / 2.0**64 + 0.5 <= share).distinct()
    number = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((len(languages), CELLS), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPTS) + 2), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                points = _points(text.as_py())
                letters = _scripts_of(points)
                scripts[number[lang]] += np.bincount(letters, minlength=scripts.shape[1])
                for found in _cells(points, letters):
                    cells[number[lang]] += np.bincount(found[letters > 0], minlength=CELLS)
        both = np.hstack([cells, scripts])
        lang, cell = np.nonzero(both)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(cell), pa.array(both[lang, cell])], ["lang", "cell", "n"]
        )

    counts = rows.mapInArrow(count, "lang long, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros((len(languages), CELLS + len(SCRIPTS) + 2))
    both[counts["lang"], counts["cell"]] = counts["n"]
    cells, scripts = both[:, :CELLS] + 0.1, both[:, CELLS:]
    scripts[:, 0] = 0
    table = np.log(cells / cells.sum(1, keepdims=True)).astype(np.float32).T
    used = scripts >= 0.01 * np.maximum(1, scripts.sum(1, keepdims=True))
    return Model(languages, np.ascontiguousarray(table), np.ascontiguousarray(used.T) & (scripts.sum(1) > 0))


def language_column(text: Column, model: Model | None) -> Column:
    """``struct(lang, score)`` of each text; without a model every text is ``und``.

    A filter on the result does not score the texts a second time.
    """
    shared = _broadcast(model)

    @F.arrow_udf("lang string, score double")
    def labelled(texts: pa.Array) -> pa.Array:
        known = shared.value if shared else None
        found = [known.language(t.as_py()) if known else (UNKNOWN, 0.0) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return labelled.asNondeterministic()(text)


def spans_column(text: Column, model: Model) -> Column:
    """The spans of each text by language, in order: ``array<struct(start, end, lang)>``."""
    shared = _broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    @F.arrow_udf("array<struct<start:int,end:int,lang:string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "lang"), s)) for s in shared.value.spans(t.as_py())] for t in texts], kind)

    return labelled(text)


def _broadcast(model: Model | None):
    """The model, of fixed size for each language, once for every executor."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model) if model else None
