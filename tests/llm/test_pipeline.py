"""The corpus pipeline from documents to token ids."""

import os

import corpus_pipeline
from churnlab.llm import decontaminate, near_dedup
from churnlab.sources.tables import read_table


def test_stages_pass_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    start, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns, name
    assert 0 < docs.count() < start
    assert near_dedup.near_copies(docs).where("not kept").count() == 0
    assert decontaminate.contaminated(docs, read_table(spark, folder, "benchmark")).count() == 0
    ids = corpus_pipeline.encode(spark, docs, folder)
    assert ids.where("round_trip").count() == docs.count()


def test_texts_are_decoded_in_tasks_of_their_own(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    corpus_pipeline.encode(spark, read_table(spark, folder, "documents").limit(5), folder).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
