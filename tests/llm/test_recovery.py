"""Test that operators with shuffles return the same rows after repeated loss of shuffle output."""

from __future__ import annotations

import pytest

from stridewind.llm import queries
from tests.comparing import assert_rows, collect_rows
from tests.outages import run_with_shuffle_loss

SHUFFLE_QUERIES = [
    queries.line_deduplication,
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.source_mix,
    queries.suffix_tree_scores,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_shuffle_loss(spark, corpus_dir, query):
    def run_query() -> list[tuple]:
        return collect_rows(query(spark, corpus_dir))

    expected = run_query()
    assert_rows(run_with_shuffle_loss(spark, run_query), expected)
