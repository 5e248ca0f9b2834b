"""Tests for block encoding round trips and skew handling in bucket assignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pytest

from stridewind.llm.arrays import Columns
from stridewind.llm.buckets import (
    BucketLayout,
    block_output,
    row_output,
    flat_map_blocks,
    flat_map_rows,
    rebatch,
    last_column_histogram,
    sum_logs_by_row,
)
from tests.comparing import assert_rows
from tests.usage import measure_peak_bytes, recorded_stages


@pytest.mark.parametrize("hints", [{}, {"grouped": 1}, {"ordered": 3}])
def test_blocks_round_trip_unsorted_rows(spark, hints):
    values = [-(2**63), -1, 0, 1, 300, 2**40, 2**63 - 1]
    rows = [
        (i % 3, *row)
        for i, row in enumerate(
            np.random.default_rng(0).choice(values, (500, 3)).tolist()
        )
    ]
    blocks = flat_map_rows(
        spark.createDataFrame(rows, "bucket long, a long, b long, c long"),
        list,
        block_output(**hints),
    )
    assert_rows(
        flat_map_blocks(
            blocks, list, row_output(bucket="long", a="long", b="long", c="long")
        ),
        rows,
    )


@pytest.mark.parametrize("hints", [{}, {"grouped": 2}, {"ordered": 3}])
def test_blocks_round_trip_long_runs_of_repeated_values(spark, hints):
    values = [-(2**63), 2**63 - 1, 0, -1, 2**40]
    rows = [
        (i % 2, values[i // 1000], values[i // 700 % 5], i * 7919 % 2**33)
        for i in range(5000)
    ]
    df = spark.createDataFrame(rows, "bucket long, a long, b long, c long").coalesce(1)
    blocks = flat_map_rows(df, list, block_output(**hints))
    assert_rows(
        flat_map_blocks(
            blocks, list, row_output(bucket="long", a="long", b="long", c="long")
        ),
        rows,
    )


@pytest.mark.parametrize("hashed", [False, True])
def test_blocks_round_trip_all_byte_widths_and_support_last_column_histogram(
    spark, hashed
):
    max_values = [(256**width - 1) // 2 for width in range(9)]
    rows = [
        (i % 3, *(max_value // (i + 1) for max_value in max_values), -(i % 2))
        for i in range(200)
    ]
    types = {f"c{i}": "long" for i in range(len(rows[0]))}
    blocks = flat_map_rows(
        spark.createDataFrame(rows, list(types)).coalesce(1),
        list,
        block_output(hashed=hashed),
    )
    assert_rows(flat_map_blocks(blocks, list, row_output(**types)), rows)
    assert_rows(last_column_histogram(blocks), [(0, 100), (-1, 100)])


def test_bucket_results_are_preaggregated_before_shuffle(spark):
    def lookup(batches: Iterator[Columns]) -> Iterator[Columns]:
        for bucket, _ in batches:
            noise = np.random.default_rng(bucket[0] // 2).random(2000)
            yield [np.arange(2000), 1 + noise * (-1) ** (bucket[0] % 2)]

    n_buckets = 32 * spark.sparkContext.defaultParallelism
    requests = flat_map_rows(
        spark.range(0, n_buckets, 1, 1).selectExpr("id", "id AS asked"),
        list,
        block_output(),
    )
    with recorded_stages(spark) as stages:
        log_sums = sum_logs_by_row(
            [],
            requests.where,
            lookup,
            BucketLayout.of(1000, np.array([7]), np.array([1])),
        )
    assert_rows(log_sums, [(row_id, float(n_buckets)) for row_id in range(2000)])
    assert 0 < max(stage.shuffleWriteBytes() for stage in stages) < 2 * 2000 * n_buckets


def test_frequent_word_contexts_are_spread_across_buckets():
    layout = BucketLayout.of(10**10, np.array([7, 8]), np.array([10**9, 100]))
    prev_symbols = np.arange(100_000)
    frequent, rare = (
        set(layout.bucket(np.full_like(prev_symbols, symbol), prev_symbols))
        for symbol in (7, 8)
    )
    assert len(frequent) >= layout.buckets / 10 and len(rare) == 1


def test_block_encoding_holds_one_copy_of_rows_in_memory():
    def generate_batches() -> Iterator[Columns]:
        return ([np.arange(100_000) % 251 for _ in range(8)] for _ in range(15))

    max_batch_bytes = max(
        sum(column.nbytes for column in batch) for batch in rebatch(generate_batches())
    )
    assert (
        measure_peak_bytes(lambda: list(block_output().batches(generate_batches())))
        < 1.75 * max_batch_bytes
    )
