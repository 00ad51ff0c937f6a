import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from agora.llm import languages

# Made-up prose from common words.
WORDS = {
    "en": "the of and that with this from have which their would there could people about other after through house river".split(),
    "de": "der die und nicht mit auch sich eine über werden können zwischen straße schön größe haus fluss immer wieder durch".split(),
    "el": "και του της από για που στην με είναι δεν ένα μια αυτό όπως σπίτι ποτάμι πάντα άλλο μετά πριν".split(),
}


def text(lang, seed, words=30):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=words))


def learned(spark):
    rows = [(text(lang, i), lang, "x") for lang in WORDS for i in range(40)] + [(None, "en", "x"), ("text", None, "x")]
    return languages.learn(spark.createDataFrame(rows, "text string, lang string, cell string"))


def test_held_out_and_odd_texts(spark):
    model = learned(spark)
    texts = [(text(lang, i, 12), lang) for lang in WORDS for i in range(100, 130)]
    odd = [(None, "und"), ("", "und"), ("123 -- !?", "und"), ("\u2764\ufe0f \u0301 1\u0301", "und"), ("\u2764\ufe0fthe river", "en"), (text("de", 1, 100_000), "de")]
    docs = spark.createDataFrame(texts + odd, "text string, expected string")
    found = docs.select("expected", languages.language_column(F.col("text"), model).alias("f")).select("expected", "f.*").collect()
    assert all(r.lang == r.expected and 0 <= r.score <= 1 for r in found)


def test_spans_of_mixed_text(spark):
    parts = [text("en", 500), text("de", 501), text("el", 502)]
    whole = ". ".join(parts)
    spans = learned(spark).spans(whole)
    assert [s[2] for s in spans] == ["en", "de", "el"]
    assert [whole.lower()[a:b] for a, b, _ in spans] == parts


def test_quick_path_equals_viterbi(spark):
    """The path found without walking the words is the best one of a plain dynamic programme."""
    model = learned(spark)
    for seed in range(20):
        mixed = " ".join(text(random.Random(seed + i).choice(["en", "de"]), seed, 1 + seed % 7) for i in range(8))
        scores = model.words(mixed)[2].astype(float)
        best = scores[0].copy()
        for row in scores[1:]:
            best = [max(max(best) - model.switch, b) + s for b, s in zip(best, row)]
        path = model.path(model.words(mixed)[2])
        value = sum(scores[i, k] for i, k in enumerate(path)) - model.switch * sum(a != b for a, b in zip(path, path[1:]))
        assert abs(value - max(best)) < 1e-3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("text", None)], "text string, lang string")
    assert languages.learn(docs) is None
    assert docs.select(languages.language_column(F.col("text"), None)["lang"]).first()[0] == "und"


def test_copies_of_a_text_teach_once(spark):
    """A text with many copies neither keeps the others from the sample nor counts more than they do."""
    different = [(text(lang, i), lang) for lang in ("en", "de") for i in range(50)]
    docs = spark.createDataFrame(different + different[:1] * 5000, "text string, lang string")
    expected = languages.learn(spark.createDataFrame(different, docs.schema), sample=40)
    found = languages.learn(docs, sample=40)
    assert (found.table == expected.table).all() and (found.scripts == expected.scripts).all()


def test_two_languages_other_than_the_best_single_one():
    """One switch is paid once, but both of its sides gain."""
    model = languages.Model(["de", "en", "es"], np.zeros((0, 3)), np.zeros((0, 3)))
    assert model.path(np.array([[-5, -20, -60], [-60, -20, -5]], np.float32)).tolist() == [0, 2]
    draw = np.random.default_rng(1)
    for _ in range(200):
        scores = -draw.integers(0, 30, (5, 3)).astype(np.float32)

        def value(path):
            return sum(scores[i, k] for i, k in enumerate(path)) - model.switch * sum(a != b for a, b in zip(path, path[1:]))

        assert value(model.path(scores)) == max(map(value, product(range(3), repeat=5)))
