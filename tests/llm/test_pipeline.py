"""Test that each pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from stridewind.storage import save
from tests.llm.corpus import DOCS


def test_each_stage_drops_only_expected_documents(spark, corpus_dir, docs, tmp_path):
    dropped_per_stage, df, before = [], docs, Counter(doc.doc_id for doc in DOCS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = save(stage(spark, df, corpus_dir), str(tmp_path / name))
        assert df.schema == docs.schema
        after = Counter(row.doc_id for row in df.select("doc_id").collect())
        dropped_per_stage.append(dict(before - after))
        before = after
    short_or_repetitive = dict.fromkeys(
        [100, 101, 102, 103, 104, 106, 107, 108, None], 1
    )
    assert dropped_per_stage == [
        short_or_repetitive,
        {1: 1, 112: 2, 113: 1, 114: 1},
        {110: 1},
        {},
    ]
    redacted = df.filter("doc_id = 111").first()
    assert " [EMAIL] " in redacted.text and redacted.n_chars == len(redacted.text)
    mixed = corpus_pipeline.STAGES[-1][1](spark, df, corpus_dir).collect()
    assert {row.doc_id for row in mixed} <= set(before) and max(
        Counter(row.doc_id for row in mixed).values()
    ) == 3
    assert all(row.n_chars == len(row.text) for row in mixed)


def test_empty_corpus_passes_through_all_stages(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
