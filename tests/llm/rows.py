"""Rows that the tests of the training-data operators share; all texts are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LONG = " ".join(f"word{i % 977} and number{i % 31}" for i in range(20_000))
#: Odd texts: none, nothing, only white space, one word, controls, emoji, a very long one, and repeats.
TEXTS = [
    None, "", " \t\n", "a", "a", "One two three four five.", "ONE two  three\nfour five.", "nul\x00 and \x85 next \u2028 line",
    "😀 naïve café — ﬁn", LONG, LONG + " more", None, "It's 12345 o'clock,   isn't it?  \n\n  Yes!",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, part int, size string, copies int"


def documents(spark: SparkSession, texts: list[str | None] = TEXTS) -> DataFrame:
    """Documents with the given texts, and further columns named like those that operators make."""
    rows = [
        (i, t, [None, "en", "de"][i % 3], [None, "b", "a", "b"][i % 4], len(t or ""), 7, None, "x", 5) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)
