"""The pipeline's removal of exact copies, on rows without ids or texts and with a clashing column name."""

from __future__ import annotations

from corpus_pipeline import remove_copies


def test_one_document_of_each_text_stays(spark):
    docs = [(1, "a", "x"), (2, "a", "y"), (None, "a", "z"), (None, "b", "u"), (None, "b", "u"), (3, None, "w"), (3, None, "w"), (4, "c", "q")]
    left = remove_copies(spark, spark.createDataFrame(docs, "doc_id long, text string, _row string"), "")
    assert left.columns == ["doc_id", "text", "_row"]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        [(2, "a", "y"), (None, "b", "u"), (3, None, "w"), (4, "c", "q")], key=str)
