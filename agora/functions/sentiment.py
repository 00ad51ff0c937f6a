"""Lexicon sentiment: sentence classes, the length-weighted score and its label.

A sentence's class is 2 plus the summed polarity of its words, clamped to
0..4 (0 very negative, 2 neutral, 4 very positive). A text's score is the mean
class of its sentences weighted by sentence length in characters, and the
label follows fixed thresholds on that score. The lexicon is a plan constant
(``isin`` sets), evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agora.functions.text import sentences, words

# Word polarities of the lexicon, strongest negative to strongest positive.
LEXICON = {
    -2: ["awful", "terrible", "horrible", "worst", "hate"],
    -1: ["bad", "sad", "poor", "angry", "boring"],
    1: ["good", "nice", "fine", "happy", "great"],
    2: ["excellent", "wonderful", "amazing", "best", "love"],
}

# Score thresholds: score <= 0 is not understood, < 1.6 negative, <= 2.0 neutral, < 5 positive.
NOT_UNDERSTOOD, NEGATIVE, NEUTRAL, POSITIVE = "NOT_UNDERSTOOD", "NEGATIVE", "NEUTRAL", "POSITIVE"


def polarity(word: Column, lexicon: dict[int, list[str]] | None = None) -> Column:
    """int polarity of one lower-case word (0 when not in the lexicon)."""
    lex = LEXICON if lexicon is None else lexicon
    expr = None
    for value, members in sorted(lex.items()):
        cond = word.isin(*members)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def sentence_class(tokens: Column, lexicon: dict[int, list[str]] | None = None) -> Column:
    """int class 0..4 of a sentence from its word tokens."""
    total = F.aggregate(tokens, F.lit(0), lambda acc, w: acc + polarity(w, lexicon))
    return F.least(F.greatest(total + 2, F.lit(0)), F.lit(4))


def scored_sentences(text: Column, lexicon: dict[int, list[str]] | None = None) -> Column:
    """array<struct<sentence, cls int, len int>> for every sentence of ``text``."""
    return F.transform(
        sentences(text),
        lambda s: F.struct(
            s.alias("sentence"),
            sentence_class(words(s), lexicon).alias("cls"),
            F.length(s).alias("len"),
        ),
    )


def weighted_score(scored: Column) -> Column:
    """double Σ(cls × len) / Σ len over scored sentences; null when there are none."""
    num = F.aggregate(scored, F.lit(0).cast("bigint"), lambda acc, e: acc + e["cls"] * e["len"])
    den = F.aggregate(scored, F.lit(0).cast("bigint"), lambda acc, e: acc + e["len"])
    return F.try_divide(num.cast("double"), den.cast("double"))


def sentiment_label(score: Column) -> Column:
    """The label of a score."""
    return (
        F.when(score.isNull() | (score <= 0.0), F.lit(NOT_UNDERSTOOD))
        .when(score < 1.6, F.lit(NEGATIVE))
        .when(score <= 2.0, F.lit(NEUTRAL))
        .when(score < 5.0, F.lit(POSITIVE))
        .otherwise(F.lit(NOT_UNDERSTOOD))
    )


def main_sentence(scored: Column) -> Column:
    """struct<cls, len> of the longest sentence, the earliest on a tie; (0, 0) when none."""
    start = F.struct(F.lit(0).alias("cls"), F.lit(0).alias("len"))
    return F.aggregate(
        scored,
        start,
        lambda acc, e: F.when(e["len"] > acc["len"], F.struct(e["cls"].alias("cls"), e["len"].alias("len")))
        .otherwise(acc),
    )
