"""The corpus pipeline over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from docmart.tables import read_table


def test_stages_keep_columns_and_apply_their_decisions(spark, data_root, odd_docs):
    folder = f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents")
    docs = docs.unionByName(odd_docs.select(docs.columns).where("doc_id <> 7").selectExpr("doc_id + 1000000 as doc_id", *docs.columns[1:]))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.schema.names == docs.schema.names, name
        counts.append(out.count())
        docs = out
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == counts[4]
