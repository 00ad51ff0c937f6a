"""Runs of words against a plain search over every period."""

import random

import numpy as np
import pyarrow as pa

from agora.llm import repeats
from tests.llm.rows import TEXTS, documents


def every_run(words):
    """``(start, length, period)`` by the definition, trying all periods, the smallest first."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            # A stretch with a smaller period is listed under that one.
            if length >= max(6, 4 * period) and not any(s <= start and start + length <= s + n for s, n, p in runs if p < period):
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts_with_runs():
    chosen = random.Random(5)
    found = []
    for letters in ["a", "ab", "ab", "abc", "abcdefgh"]:
        for _ in range(60):
            words = []
            while len(words) < chosen.choice([5, 30, 200]):
                part = [chosen.choice(letters) for _ in range(chosen.choice([1, 1, 2, 3, 5, 6, 7, 11, 20, 24]))]
                words += (part * chosen.choice([1, 2, 3, 4, 5, 9]))[:chosen.choice([7, 40, 200])]
            found.append(words)
    return found


def test_all_runs_are_found_in_many_texts_at_once():
    texts = texts_with_runs()
    names = sorted({w for words in texts for w in words})
    flat = np.array([names.index(w) for words in texts for w in words], np.int32)
    bounds = np.cumsum([0, *map(len, texts)])
    expected = [(start + at, n, p) for words, at in zip(texts, bounds.tolist()) for start, n, p in every_run(words)]
    assert len(expected) > 250 and repeats.find_runs(flat, bounds) == expected


def test_documents(spark):
    texts = [*TEXTS, " ".join(["stop"] * 6), "\t so\x0bon\fso on so\r\non  so on so on ", "a " * 100_000, *map(" ".join, texts_with_runs()[::7])]
    rows = {r.doc_id: r for r in repeats.runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 5000 else [tuple(run) for run in rows[i].runs]
        assert [tuple(run) for run in rows[i].runs] == runs and rows[i].collapsed == collapsed(words, runs), i
    assert [tuple(run) for run in rows[texts.index("a " * 100_000)].runs] == [(0, 100_000, 1)]
    assert repeats.runs(documents(spark, [])).collect() == []
    assert repeats.runs_of_texts(pa.array(texts), 50) == repeats.runs_of_texts(pa.array(texts))
