import hashlib

from agora.llm import merkle
from tests.llm.rows import TEXTS, documents


def test_odd_documents_and_their_edits(spark):
    def end_replaced(text, following):
        third = len(text) // 3
        return text[:len(text) - third] + following[:third]

    rows = {r.doc_id: r for r in merkle.compare_with_edits(documents(spark), end_replaced).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        following = texts[i - 1]
        edit = end_replaced(text, following)
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edit.encode()).hexdigest()
        assert rows[i].fingerprint == merkle.fingerprint(text)
        assert (rows[i].near_edited == 1) == (edit == text) and (rows[i].near_next == 1) == (following == text)
        assert 0 <= rows[i].near_next <= 1
    assert len(rows) == len(texts)


def test_few_documents(spark):
    assert merkle.compare_with_edits(documents(spark, []), lambda text, _: text).collect() == []
    assert merkle.compare_with_edits(documents(spark, ["only one here"]), lambda text, _: text).first().near_next == 1


def test_differing_branches_locate_an_edit():
    old = "\n".join(["Title", "", "First paragraph of some words.", "Second one stays.", "", "Last section here."])
    new = old.replace("some words", "other words")
    a, b = merkle.fingerprint(old), merkle.fingerprint(new)
    assert merkle.changed(a, b) == [(1, 0)] and merkle.changed(a, a) == []
    assert 0.3 < merkle.likeness(a, b) < 1 == merkle.likeness(a, a)
