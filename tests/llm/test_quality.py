"""Test quality statistics and Kneser-Ney perplexity against Python references, and filter decisions against labels."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from stridewind.llm import buckets, kneser_ney, queries
from stridewind.llm.kneser_ney import FIRST_WORD_ID, discounts, fit_kneser_ney
from stridewind.llm.quality import QualityRules, evaluate_quality, perplexity_bands
from stridewind.llm.split_tables import HEAD_ROWS
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import DOCS, Doc, generate_prose, tokenize, write_corpus
from tests.usage import recorded_stages, list_shuffle_files

TEXT_SCHEMA = "doc_id long, text string, lang string"


def _expected_statistics(text: str) -> tuple:
    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference_and_perplexity_outliers_are_rejected(
    spark, docs, tmp_path
):
    # Two kinds of synthetic low-quality text.
    rng = random.Random(0)
    garbled = " ".join("".join(rng.choices("aZ9.,!(#é", k=5)) for _ in range(80))
    unpunctuated = " ".join(f"k{i}w" for i in range(300))
    input_docs = [*DOCS, Doc(200, garbled), Doc(201, unpunctuated)]
    df = queries.read_corpus_table(
        spark, write_corpus(tmp_path, input_docs), "documents"
    )
    rows = evaluate_quality(df, fit_kneser_ney(docs)).collect()
    assert_rows(
        [row[:7] for row in rows],
        [(doc.doc_id, *_expected_statistics(doc.text or "")) for doc in input_docs],
    )
    assert all(
        row.kept is (not row.base_failed and row.doc_id not in (200, 201))
        for row in rows
    )
    high, low = sorted(row for row in rows if row.doc_id in (200, 201))
    assert (
        high.perplexity > high.highest_perplexity
        and low.perplexity < low.lowest_perplexity
    )


def _trigrams(text: str) -> list[tuple]:
    tokens = ["<s>", "<s>", *text.split(), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


@pytest.mark.parametrize("head_rows", [HEAD_ROWS, 20])
def test_perplexity_matches_reference_kneser_ney(spark, head_rows):
    texts = [generate_prose(seed, 60) for seed in range(30)]
    corpus = spark.createDataFrame([(text,) for text in texts], "text string")
    model = fit_kneser_ney(corpus, word_count=1, head_rows=head_rows)
    vocab_size = (
        FIRST_WORD_ID - 1 + len({word for text in texts for word in text.split()})
    )
    counts = {3: Counter(ngram for text in texts for ngram in _trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    successor_counts = defaultdict(list)
    order_discounts = {}
    for order, ngram_counts in counts.items():
        order_discounts[order] = [
            0,
            *discounts(
                *(list(ngram_counts.values()).count(freq) for freq in (1, 2, 3, 4))
            ),
        ]
        for ngram, count in ngram_counts.items():
            successor_counts[ngram[:-1]].append(count)

    def probability(ngram: tuple) -> float:
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / vocab_size
        freqs = successor_counts[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discount = order_discounts[len(ngram)]
        backoff_mass = sum(discount[min(freq, 3)] for freq in freqs)
        return (
            (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(freqs)
            if freqs
            else backoff_prob
        )

    test_texts = [texts[0], " ".join(reversed(texts[1].split())), ""]
    expected = [
        math.exp(-np.mean([math.log(probability(ngram)) for ngram in _trigrams(text)]))
        for text in test_texts
    ]
    actual = model.measure(
        spark.createDataFrame(list(enumerate(test_texts)), "doc_id long, text string")
    )
    assert_rows(actual, enumerate(expected))
    assert discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])


def test_multi_pass_perplexity_matches_single_pass(docs, monkeypatch):
    texts = docs.select("doc_id", "lang", "text")
    single_pass_rows = collect_rows(fit_kneser_ney(texts).measure(texts))
    monkeypatch.setattr(buckets, "PASS_BYTES", 1000)
    model = fit_kneser_ney(texts, head_rows=500)
    assert model.tables.layout.shares > 1
    assert_rows(model.measure(texts), single_pass_rows)


def test_each_quality_filter_shuffle_is_smaller_than_input(spark, monkeypatch):
    # Use random synthetic words so that nearly every trigram is unique.
    rng = random.Random(0)
    words = [f"word{i}" for i in range(2000)]
    rows = [(i, " ".join(rng.choices(words, k=5000)), "en") for i in range(100)]
    monkeypatch.setattr(buckets, "PASS_BYTES", 1_000_000)
    with recorded_stages(spark) as stages:
        texts = spark.createDataFrame(rows, TEXT_SCHEMA)
        assert (
            evaluate_quality(texts, fit_kneser_ney(texts, head_rows=5000))
            .filter("kept")
            .count()
            == 100
        )
    assert (
        0
        < max(stage.shuffleWriteBytes() for stage in stages)
        < sum(len(text) for _, text, _ in rows)
    )


def _random_texts(spark):
    # Use random synthetic words so that nearly every trigram is unique.
    rng = random.Random(0)
    words = [f"word{i}" for i in range(2000)]
    return spark.createDataFrame(
        [(i, " ".join(rng.choices(words, k=5000)), "en") for i in range(40)],
        TEXT_SCHEMA,
    )


def test_intermediate_tokens_use_under_three_bytes_each_on_disk(spark):
    texts = _random_texts(spark).coalesce(2)
    model = fit_kneser_ney(texts, head_rows=5000)
    with recorded_stages(spark) as stages:
        assert model.measure(texts).count() == 40
    assert 0 < max(stage.outputBytes() for stage in stages) < 3 * 40 * 5000


def test_multi_pass_fit_scans_input_at_most_five_times(spark, tmp_path, monkeypatch):
    rows = [(i, generate_prose(i, 60), "en") for i in range(37)]
    path = str(tmp_path / "texts")
    spark.createDataFrame(rows, TEXT_SCHEMA).coalesce(1).write.parquet(path)
    monkeypatch.setattr(buckets, "PASS_BYTES", 1000)
    with recorded_stages(spark) as stages:
        assert (
            fit_kneser_ney(spark.read.parquet(path), word_count=1).tables.layout.shares
            > 1
        )
    assert 0 < sum(stage.inputRecords() == len(rows) for stage in stages) <= 5


def test_word_count_does_not_shuffle_one_row_per_word(spark):
    rows = [
        (i, " ".join(f"w{i}x{position}" for position in range(20_000)), "en")
        for i in range(5)
    ]
    with recorded_stages(spark) as stages:
        assert fit_kneser_ney(
            spark.createDataFrame(rows, TEXT_SCHEMA), order=1
        ).words.isEmpty()
    assert 0 < max(stage.shuffleWriteRecords() for stage in stages) < 5000


@pytest.mark.parametrize("context", [(0, 0), (7, 0), (7, 7)])
def test_frequent_trigram_passages_are_spread_across_all_buckets(context):
    layout = buckets.BucketLayout.of(10**8, np.array([7]), np.array([10**7]))
    passages = np.arange(10_000)
    ngrams = [np.full_like(passages, value) for value in (-5, *context, 9)]
    bucket_ids = kneser_ney._assign_dedup_buckets(
        layout, ngrams, layout.bucket(*ngrams[1:3]), passages
    )
    assert len(set(bucket_ids)) == layout.buckets


@pytest.mark.parametrize("order", [1, 2, 4])
def test_perplexity_is_independent_of_broadcast_size(docs, order):
    texts = docs.select("doc_id", "lang", "text")
    expected, actual = (
        fit_kneser_ney(texts, order, head_rows=limit).measure(texts)
        for limit in (HEAD_ROWS, 60)
    )
    assert_rows(actual, collect_rows(expected))


def test_compressed_counts_are_written_without_parquet_compression(docs):
    model = fit_kneser_ney(docs, order=2)
    footers = [pq.read_metadata(path) for path in model.tables.counts[-1].inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert {
        group.column(group.num_columns - 1).compression for group in row_groups
    } == {"UNCOMPRESSED"}


def test_evaluate_quality_cleans_up_shuffle_files(spark, docs):
    existing_files = list_shuffle_files(spark)
    quality_df = evaluate_quality(docs)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert quality_df.count() == len(DOCS)


def test_broadcast_size_is_bounded_and_probabilities_sum_to_one(spark, docs):
    model = fit_kneser_ney(docs, head_rows=100)
    broadcast_tables = (model.head.value, model.vocabulary.head.value)
    assert all(
        0 < len(hashes) <= 100 and (hashes[1:] > hashes[:-1]).all()
        for hashes, _ in broadcast_tables
    )
    words = model.words.filter(col("language") == xxhash64(lit("en"))).collect()
    symbols = [*range(1, FIRST_WORD_ID), *(word.value for word in words)]
    contexts = ((0, 0), (2, 2), (5, 2), (7, 70))
    rows = [
        (words[0].language, *context, symbol)
        for context in contexts
        for symbol in symbols
    ]
    ngrams = model.with_probabilities(
        spark.createDataFrame(rows, "language long, s2 long, s1 long, s0 long")
    )
    assert_rows(
        ngrams.groupBy("s2", "s1").sum("probability"),
        [(*context, 1.0) for context in contexts],
    )


def test_low_resource_language_has_own_vocabulary_and_rejects_gibberish(spark):
    # A synthetic 30-word language, plus one of its texts with every word corrupted.
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(30)}t" for _ in range(100)) for _ in range(30)]
    corrupted = re.sub(
        r"\S+", lambda _: "".join(rng.choices("abcdefghij", k=6)), texts[0]
    )
    rows = [(i, text, "de") for i, text in enumerate([corrupted, *texts])]
    rows += [(100 + i, generate_prose(i, 10_000), "en") for i in range(20)]
    quality_df = evaluate_quality(spark.createDataFrame(rows, TEXT_SCHEMA)).filter(
        "lang = 'de'"
    )
    assert_rows(
        quality_df.select("doc_id", "base_failed", "kept"),
        [(i, False, i > 0) for i in range(31)],
    )


def test_perplexity_bands_are_computed_per_language(spark):
    rows = [
        (lang, math.exp(log_ppl))
        for lang, log_ppls in (("en", (1, 1, 1)), (None, (2, 3, 4)))
        for log_ppl in log_ppls
    ]
    scored_df = spark.createDataFrame(rows, "lang string, perplexity double")
    bands = perplexity_bands(scored_df, QualityRules(band_spreads=1))
    assert_rows(
        bands, [("en", math.e / 2, math.e * 2), (None, math.exp(2), math.exp(4))]
    )


@pytest.mark.parametrize("lang", ["en", "de"])
def test_exact_and_near_duplicates_do_not_shift_perplexity_bands(spark, lang):
    originals = [
        (i, generate_prose(i, 150), "de" if i < 12 else "en") for i in range(80)
    ]
    text = next(text for _, text, language in originals if language == lang)
    copies = [(100 + i, text + f" w{i}" * (i % 2), lang) for i in range(36)]
    copies += [row for row in originals if row[1] == text] * 4
    before, after = (
        evaluate_quality(spark.createDataFrame(rows, TEXT_SCHEMA))
        for rows in (originals, originals + copies)
    )
    columns = ["doc_id", "kept", "lowest_perplexity", "highest_perplexity"]
    assert_rows(
        after.filter("doc_id < 100").select(columns).distinct(),
        collect_rows(before.select(columns)),
    )
    assert after.count() == 120 and after.filter("doc_id >= 100 AND kept").count() == 36


def test_filter_decisions_match_held_out_labels(spark, recorded_dir):
    labels = spark.read.parquet(f"{recorded_dir}/labels.parquet")
    labelled = queries.quality_verdicts(spark, recorded_dir).join(labels, "doc_id")
    pass_rates = dict(
        collect_rows(
            labelled.filter("NOT base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert queries.quality_verdicts(spark, empty_dir).collect() == []
