"""Test source mixing against iteratively redistributed targets and check that sources are evenly interleaved."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle

from stridewind.llm import queries
from stridewind.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.comparing import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import DOCS, tokenize


def _source_sizes() -> Counter:
    sizes = Counter()
    for doc in set(DOCS):
        sizes[doc.source] += len(tokenize(doc.text))
    return sizes


def _expected_targets(weights: dict, total: float) -> dict:
    sizes, capped = _source_sizes(), {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (total - sum(capped.values())) / sum(uncapped.values())
        shares = {
            source: words_per_weight * weight for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_meets_target_in_evenly_interleaved_equal_blocks(
    spark, docs, corpus_dir
):
    sizes = _source_sizes()
    plan = plan_mix(docs.repartition(3), queries.SOURCE_RECIPE)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = _expected_targets(
        dict(zip(sorted_sources, cycle([5, 2, 1]))), sizes.total()
    )
    usage_df = queries.source_mix(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(usage_df)
    )
    rows = collect_rows(usage_df)
    expected = [
        (doc.doc_id, len(tokenize(doc.text)), sizes[doc.source], targets[doc.source])
        for doc in set(DOCS)
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert all(n_sampled <= 3 * size for _, size, _, _, n_sampled, *_ in rows)
    for source, target in targets.items():
        assert abs(sum(row[4] for row in rows if row[5] == source) - target) <= 0.5

    segments = collect_rows(
        plan.pieces.select("slot", "source", "n_words", "key.doc_id")
    )
    block_sizes, words_by_doc = Counter(), Counter()
    for slot, source, size, doc_id in segments:
        block_sizes[slot, source] += size
        words_by_doc[doc_id] += size
    assert all(
        words_by_doc[doc_id] == sum(row[4] for row in rows if row[0] == doc_id)
        for doc_id in words_by_doc
    )
    assert sum(
        size != max(block_sizes.values()) for size in block_sizes.values()
    ) <= len(targets)
    schedule = [source for _, source in sorted(block_sizes)]
    for source, n_blocks in Counter(schedule).items():
        assert all(
            abs(schedule[:end].count(source) - end * n_blocks / len(schedule)) < 6
            for end in (50, 333, 2_000)
        )


def test_mixed_texts_match_sampled_word_counts(docs):
    weights = {"news": 3, "web": 1}
    mixed_df = mix_documents(docs, MixConfig(weights, volume=0.1))
    rows = collect_rows(
        mixed_df.select("source", "text", "taken", "slot", "slot_offset")
    )
    assert all(len(tokenize(text)) == n_sampled for _, text, n_sampled, *_ in rows)
    assert len({row[3:] for row in rows}) == len(rows) and {
        row[0] for row in rows
    } == set(weights)
    for source, target in _expected_targets(
        weights, 0.1 * _source_sizes().total()
    ).items():
        assert abs(sum(row[2] for row in rows if row[0] == source) - target) <= 0.5


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert queries.source_mix(spark, empty_dir).collect() == []
