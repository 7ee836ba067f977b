"""The corpus pipeline end to end."""

from __future__ import annotations

import pytest

import corpus_pipeline
from parlor.llm.documents import read_documents


def test_stages_fit_together(spark, tables):
    docs = read_documents(spark, tables)
    columns, before = docs.columns, docs.count()
    assert corpus_pipeline.run(spark, tables).where("n_tokens > 0").count() > before / 3
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables).columns == columns


def test_stages_are_not_repeated(spark, data_root, scratch, monkeypatch):
    tables, ran = f"{data_root}/sf0.001", []

    def stage(name, fails=False):
        def body(spark, docs, tables_dir):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id % {len(name)} = 0")

        return name, body

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("ab"), stage("abc", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, scratch)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("ab"), stage("abc")])
    found = corpus_pipeline.run(spark, tables, scratch)
    assert ran == ["ab", "abc", "abc"]
    assert {r.doc_id for r in found.collect()} == {r.doc_id for r in read_documents(spark, tables).where("doc_id % 6 = 0").collect()}


def test_mixed_documents_are_whole(spark, tables):
    texts = {r.text for r in read_documents(spark, tables).collect()}
    assert {r.text for r in corpus_pipeline.mix_sources(spark, read_documents(spark, tables), tables).collect()} <= texts
