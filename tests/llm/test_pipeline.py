import corpus_pipeline
from tests.llm.rows import TEXTS, documents


def test_odd_documents_pass_every_stage(spark):
    for texts in (TEXTS, [], [None, ""]):
        docs = documents(spark, texts)
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns, name
            docs = spark.createDataFrame(docs.collect(), docs.schema)
        ids = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
        assert all(r.n_tokens == len(r.ids) for r in ids)


def test_copies_and_unreadable_texts_go(spark):
    # Made-up texts: two are near copies, one has no letters.
    text = " ".join(f"the house number {i} by the river" for i in range(60))
    docs = documents(spark, [text, text + " end", "12 34", "quite another text about people who live there"])
    docs = corpus_pipeline.identify_languages(spark, docs, "")
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 3]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 3]
