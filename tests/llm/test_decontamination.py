"""Test benchmark contamination detection against brute-force n-gram matching."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa

from stridewind.llm import decontamination, queries, words
from stridewind.llm.decontamination import (
    remove_contaminated_passages,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpus import BENCHMARK, DOCS, tokenize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _expected_overlap(text: str | None) -> tuple[int, int, set[int]]:
    tokens = tokenize(text, True, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_tokens = tokenize(item_text, True, WORD_PATTERN)
        width = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
        } - {()}
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            item_ids.add(item_id)
    return len(tokens), len(hit_positions), item_ids - {None}


def test_overlap_matches_brute_force(spark, corpus_dir):
    def expected_row(n_words: int, n_hit: int, ids: set[int]) -> tuple:
        return (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )

    actual = queries.benchmark_overlap(spark, corpus_dir)
    assert "Exchange" not in physical_plan(actual)
    assert_rows(
        actual.drop("spans"),
        [(doc.doc_id, *expected_row(*_expected_overlap(doc.text))) for doc in DOCS],
    )


def test_splitting_benchmark_across_broadcasts_preserves_results(
    spark, corpus_dir, docs
):
    actual = find_contamination(
        docs, queries.read_corpus_table(spark, corpus_dir, "benchmark"), part_bytes=130
    )
    expected = [
        (doc.doc_id, n_words, n_hit, sorted(ids))
        for doc in DOCS
        for n_words, n_hit, ids in [_expected_overlap(doc.text)]
    ]
    assert_rows(actual.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_removes_contaminated_passages_or_documents(spark, corpus_dir, docs):
    benchmark = queries.read_corpus_table(spark, corpus_dir, "benchmark")
    cleaned_df = remove_contaminated_passages(docs, benchmark)
    filtered_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == filtered_df.columns == docs.columns
    assert_rows(
        cleaned_df.filter("doc_id = 107").select("text"),
        [("\ufeff😀 É\u00a0é \x00 İ  école,  a@b.example 😀\ufeff ",)],
    )
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [doc[:2] for doc in DOCS if doc.doc_id not in (107, 110)],
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        words, "_hashes", lambda data, starts, ends: (ends - starts).astype("uint64")
    )
    index = decontamination._build_index(
        pa.table({"item_id": [1, 2], "text": ["ab cd", "ef gh"]}), 10
    )
    matches = decontamination._scan(*index, pa.array(["ab gh", "xy ef gh"]))
    assert matches.field("item_ids").to_pylist() == [[], [2]]


def test_handles_empty_corpus_or_benchmark(spark, empty_dir, docs):
    assert queries.benchmark_overlap(spark, empty_dir).collect() == []
    assert drop_contaminated(
        docs, queries.read_corpus_table(spark, empty_dir, "benchmark")
    ).count() == len(DOCS)
