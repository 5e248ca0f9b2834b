"""Test near-duplicate clusters against an all-pairs SQL reference query."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from stridewind.llm import lsh_forest, minhash, near_duplicates, queries, sql
from stridewind.llm.prefix_filter import pairs_across_components
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import DOCS, Doc, generate_prose, tokenize, write_corpus


def _generate_edge_cases() -> list[str]:
    rng = random.Random(0)
    base_tokens = tokenize(generate_prose(300, 200))
    passage = generate_prose(301, 100)
    words = [f"w{i}" for i in range(700)]

    def make_variant(n_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(base_tokens)), n_edits))
        return " ".join(
            f"x{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_tokens)
        )

    variants = [make_variant(n_edits) for n_edits in [0, *[1, 3, 5, 6, 7, 9] * 50]]
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 400, 10)
    ]
    threshold_cases = [
        " ".join(words[slice(*span)])
        for span in ((500, 584), (500, 564), (600, 684), (600, 663))
    ]
    shared_passage_cases = [
        f"{passage} {generate_prose(400 + size, 10 + size)}" for size in range(60)
    ]
    return variants + sliding_windows + threshold_cases + shared_passage_cases


def test_clusters_match_all_pairs_reference(spark, tmp_path):
    texts = _generate_edge_cases()
    random.Random(1).shuffle(texts)
    data_dir = write_corpus(
        tmp_path, DOCS + [Doc(1000 + i, text) for i, text in enumerate(texts)]
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(
            queries.near_duplicates(spark, data_dir),
            connection.sql(sql.NEAR_DUPLICATES).fetchall(),
        )


def test_minhash_agreement_approximates_jaccard_similarity():
    texts = [" ".join(map(str, range(start, start + 704))) for start in (0, 100)]
    signatures = minhash._compute_minhashes(
        *minhash._shingle_sets(pa.array(texts), 5), 4_000
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.75, abs=0.03)


def test_lsh_forest_searches_dense_regions_deeper_than_sparse_regions(spark):
    regions = {
        0: [0x01000000, 0x02000000],
        1: [0x01010000, 0x01010100, 0x01020000, 0x02000000, 0x02010000],
    }
    rows = [
        (10 * head + i, 9, 0, head, tail, len(tails))
        for head, tails in regions.items()
        for i, tail in enumerate(tails)
    ]
    entries = spark.createDataFrame(
        rows,
        "doc_id long, n_shingles long, tree int, head long, tail int, members long",
    )
    assert_rows(
        lsh_forest.neighbour_pairs(entries, leaf_size=2, percent=75),
        [(0, 1), (10, 11), (13, 14)],
    )


@pytest.mark.parametrize("tile_sets", [16, 1024])
def test_prefix_filter_finds_all_similar_variants_with_few_false_positives(
    spark, tile_sets
):
    rng = random.Random(2)

    def make_variant(doc_id: int) -> set[int]:
        n_edits = rng.randint(12, 26)
        return {
            *rng.sample(range(200), 200 - n_edits),
            *range(-100 * doc_id - n_edits, -100 * doc_id),
        }

    threshold_cases = [set(range(1000, 1080)), set(range(1000, 1060))]
    sets = [*map(make_variant, range(300)), *threshold_cases]
    components = [0 if i < 50 else i for i in range(len(sets))]
    similar_pairs = {
        (low, high)
        for low, high in combinations(range(len(sets)), 2)
        if components[low] != components[high]
        and 4 * len(sets[low] & sets[high]) >= 3 * len(sets[low] | sets[high])
    }
    rows = [(i, i, components[i], sorted(shingles)) for i, shingles in enumerate(sets)]
    df = spark.createDataFrame(
        rows, "row long, doc_id long, component long, shingles array<long>"
    )
    candidates = set(collect_rows(pairs_across_components(df, 75, tile_sets)))
    assert (
        (300, 301) in similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < 2 * len(similar_pairs)
    )


@pytest.mark.parametrize("hub", [0, 20_000])
def test_pair_verification_spreads_skewed_document_across_tasks(spark, hub):
    n_pairs, session = 20_000, spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sets = session.range(n_pairs + 1).selectExpr(
        "id AS doc_id", "array(id) AS shingles"
    )
    pairs = sets.filter(f"doc_id <> {hub}").selectExpr(
        f"least(doc_id, {hub}) low", f"greatest(doc_id, {hub}) high"
    )
    joined_df = near_duplicates._with_shingle_sets(pairs, sets).filter(
        "low_set[0] = low AND high_set[0] = high"
    )
    partition_sizes = dict(
        collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == n_pairs and max(partition_sizes) < n_pairs / 2
