"""The corpus pipeline: its stages take effect and survive odd and missing rows."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")
def test_stages_on_made_up_documents(spark, scratch):
    words = lambda start: " ".join(f"{w}{i}" for i in range(start, start + 30) for w in ("some", "plain"))
    item = "which of these seven words is the right answer here"  # made up for the test, as are the documents
    rows = [(1, words(0), "en"), (2, words(0).upper(), "en"), (3, words(50) + " " + item, "en"), (4, words(90) + " write a@b.cd", None), (5, None, "en"), (6, "12 34", "de"), (6, "ja und nein", "de")]
    documents = [(i, t, lang, "s", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(documents, COLUMNS).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()) == [1, 4, 6]
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
        assert stage(spark, docs.limit(0), scratch).count() == 0
    masked = {r["text"]: r["n_chars"] for r in dict(corpus_pipeline.STAGES)["personal_data"](spark, docs, scratch).collect()}
    assert masked[words(90) + " write <email>"] == len(words(90) + " write <email>")
