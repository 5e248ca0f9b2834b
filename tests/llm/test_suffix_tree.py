"""Test suffix tree scoring against reference counts, probability invariants and held-out text."""

from __future__ import annotations

import random
from collections import Counter
from math import log10
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stridewind import storage
from stridewind.llm import buckets, queries
from stridewind.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import DOCS, tokenize
from tests.usage import recorded_stages

TEXT_SCHEMA = "doc_id long, text string"


def test_base_scores_match_unigram_reference(spark, corpus_dir):
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2,
            [*tokenize(text, True), " "],
        )
        for doc_id, text, *_ in DOCS
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()

    def expected_metrics(tokens: list[str]) -> tuple:
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, base_score

    rows = collect_rows(queries.suffix_tree_scores(spark, corpus_dir))
    expected = [
        (doc_id, held_out, *expected_metrics(tokens))
        for doc_id, held_out, tokens in tokenized_docs
    ]
    assert_rows([row[:-1] for row in rows], expected)
    assert all(row[-1] < 0 for row in rows)


def test_prunes_uninformative_contexts_and_predicts_from_longest_match(spark):
    """In the training data, the word after "x" repeats the word before it. Other words are sampled independently."""
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a x a", "b x b", "c", "d", "e"], k=200))
        for _ in range(60)
    ]
    model = fit_suffix_tree(spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA))
    root, states, successors = (
        df.toArrow().to_pandas() for df in (model.root, model.states, model.successors)
    )
    assert states["depth"].max() >= 2 and len(states) < 40

    distributions = {0: root.set_index("symbol")["probability"]}
    for state in states.sort_values("depth").itertuples():
        successor_probs = successors[successors["context"] == state.context].set_index(
            "symbol"
        )["probability"]
        distributions[state.context] = state.backoff * distributions[state.suffix]
        distributions[state.context].loc[successor_probs.index] = successor_probs
    assert [
        distribution.sum() for distribution in distributions.values()
    ] == pytest.approx([1.0] * len(distributions))

    test_df = spark.createDataFrame(
        list(enumerate(["c a x a c", "c a x b c", "c a x new c"])), TEXT_SCHEMA
    )
    scores = dict(collect_rows(score_texts(test_df, model).select("doc_id", "score")))
    assert scores[0] > scores[1] + 2 and scores[1] > scores[2] > -30


def test_rare_context_remains_predictive_in_large_corpus(spark):
    texts = ["filler " * 10_000] * 100 + ["a x a", "b x b"] * 12
    model = fit_suffix_tree(spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA))
    test_df = spark.createDataFrame(list(enumerate(["a x a", "a x b"])), TEXT_SCHEMA)
    scores = dict(collect_rows(score_texts(test_df, model).select("doc_id", "score")))
    assert scores[0] > scores[1] + 1


def test_joined_and_broadcast_states_produce_same_scores(docs):
    broadcast_model = fit_suffix_tree(docs)
    split_model = fit_suffix_tree(docs, TreeSettings(head_rows=10))
    assert (
        broadcast_model.tree.tail.isEmpty()
        and len(split_model.tree.head.value[0]) <= 10 < split_model.states.count()
    )
    assert_rows(
        score_texts(docs, split_model), collect_rows(score_texts(docs, broadcast_model))
    )


def test_multi_pass_scoring_beyond_broadcast_limit_preserves_scores_with_bounded_shuffle(
    spark, monkeypatch
):
    # Synthetic texts sampled from a fixed set of phrases.
    rng = random.Random(0)
    phrases = [
        " ".join(f"w{rng.randrange(200)}" for _ in range(4)) for _ in range(1000)
    ]
    texts = spark.createDataFrame(
        [(i, " ".join(rng.choices(phrases, k=1000))) for i in range(100)], TEXT_SCHEMA
    )
    single_pass_rows = collect_rows(score_texts(texts, fit_suffix_tree(texts)))
    monkeypatch.setattr(buckets, "PASS_BYTES", 1_000_000)
    with recorded_stages(spark) as stages:
        assert_rows(
            score_texts(texts, fit_suffix_tree(texts, TreeSettings(head_rows=300))),
            single_pass_rows,
        )
    assert 0 < max(stage.shuffleWriteBytes() for stage in stages) < 8 * 400_000


def test_fit_leaves_only_pruned_tree_successors_on_disk(
    spark, docs, tmp_path, monkeypatch
):
    storage.shared_folder(spark)
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    model = fit_suffix_tree(docs, TreeSettings(depth=2))
    remaining_files = {
        path.name
        for path in tmp_path.rglob("*.parquet")
        if "symbol" in pq.read_schema(path).names
    }
    assert remaining_files and remaining_files == {
        path.rpartition("/")[2] for path in model.successors.inputFiles()
    }


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, recorded_dir):
    held_out_df = queries.suffix_tree_scores(spark, recorded_dir).where("held_out")
    assert (
        held_out_df.agg(
            F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.05
    )


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(
    spark, empty_dir, docs
):
    empty_df = queries.read_corpus_table(spark, empty_dir, "documents")
    model = fit_suffix_tree(empty_df)
    assert_rows(
        score_texts(docs.where("doc_id = 103"), model), [(103, 3, 0, 0, 0.0, 0.0)]
    )
    assert score_texts(empty_df, model).isEmpty()
