"""Post jobs against their DuckDB statements, plus hand-made sentiment cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.functions import sentiment as sent
from tests.conftest import assert_same_rows, data_dir, rows_of


@pytest.mark.parametrize(
    "sentences,score,label,main",
    [
        ([(0, 10)], 0.0, "NOT_UNDERSTOOD", 0),
        ([(0, 10), (1, 10)], 0.5, "NEGATIVE", 0),
        ([(1, 4), (2, 6)], 1.6, "NEUTRAL", 2),
        ([(2, 7)], 2.0, "NEUTRAL", 2),
        ([(1, 10), (3, 30)], 2.5, "POSITIVE", 3),
        ([], None, "NOT_UNDERSTOOD", 0),
    ],
)
def test_roll_up_of_given_classes(spark, sentences, score, label, main):
    arr = F.array(*[F.struct(F.lit(c).alias("cls"), F.lit(n).alias("len")) for c, n in sentences]) if sentences else (
        F.array().cast("array<struct<cls:int,len:int>>")
    )
    row = spark.range(1).select(
        sent.weighted_score(arr).alias("score"), sent.main_sentence(arr)["cls"].alias("main")
    ).withColumn("label", sent.sentiment_label(F.col("score"))).first()
    assert (None if row.score is None else round(row.score, 9)) == score
    assert row.label == label and row.main == main


def test_json_lines_round_trip(spark):
    import tempfile

    from agora.sources.posts import read_posts

    d = data_dir("odd")
    parquet = read_posts(spark, f"{d}/posts.parquet")
    folder = tempfile.mkdtemp(prefix="agora-json-") + "/posts"
    parquet.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    back = read_posts(spark, folder, fmt="json")
    assert back.schema == parquet.schema
    assert_same_rows(rows_of(back), rows_of(parquet))
