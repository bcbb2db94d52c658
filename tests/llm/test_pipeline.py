"""The stages from raw documents to tokens, one after the other over a small table, and what each may change."""

from __future__ import annotations

import corpus_pipeline
from lakeprofile.llm.near_duplicates import near_duplicates
from lakeprofile.llm.tables import corpus_table, saved


def test_stages(spark, small):
    docs = corpus_table(spark, small, "documents")
    labels = {r.doc_id: r.toxic for r in corpus_table(spark, small, "labels").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = saved(stage(spark, docs, small), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "tokens":
            assert docs.schema.names == before.schema.names

    everything = {r.doc_id for r in corpus_table(spark, small, "documents").collect()}
    toxic = {doc for doc, label in labels.items() if label == 1} & everything
    gone = everything - kept["toxicity"]
    # With a handful of toxic examples at this scale, only most of them are found.
    assert len(toxic & gone) > 0.5 * len(toxic) and len(gone - toxic) <= 0.03 * len(everything)
    assert kept["line dedup"] == kept["toxicity"]
    assert kept["near duplicates"] < kept["line dedup"]
    assert kept["tokens"] == kept["mixing"] == kept["near duplicates"]  # mixing repeats documents and drops none
    assert docs.where("NOT exact").isEmpty()
    copies = near_duplicates(before.dropDuplicates(["doc_id"]), shingle_words=5, percent=80)
    assert copies.where("NOT kept").isEmpty()


def test_stages_take_odd_rows(spark, odd):
    docs = corpus_table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, odd), "stage")
    assert docs.schema.names == corpus_table(spark, odd, "documents").schema.names and not docs.isEmpty()


def test_no_documents(spark, small):
    nothing = corpus_table(spark, small, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, small).isEmpty()
