import corpus_pipeline
from corpora import DOCUMENTS

from recordflow.sources.scratch import materialize


def test_stages_hand_on_documents(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs.count(), materialize(stage(spark, docs, ""), name)
            if name != corpus_pipeline.STAGES[-1][0]:
                assert tuple(docs.columns) == corpus_pipeline.COLUMNS
                assert docs.schema.simpleString() == spark.createDataFrame([], DOCUMENTS).schema.simpleString()
            if name in ("language_id", "near_dedup"):
                assert docs.count() <= before
            if name == "personal_data":
                assert docs.count() == before
        assert docs.isEmpty() == (before == 0)
