"""Tests for the generic operators against plain Python, with small thresholds to exercise all split and merge paths."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, lit

from stridewind.functions.signal import pooled_stddev
from stridewind.operators import joins
from stridewind.operators.components import connected_components
from stridewind.operators.medians import grouped_median
from stridewind.operators.nearest import nearest_neighbours
from stridewind.operators.running import number_rows, running_maximum, running_sums
from stridewind.operators.series import (
    block_window,
    assign_blocks,
    find_runs,
    with_neighbours,
)
from stridewind.operators.spacing import spaced_dense_events, spaced_events
from stridewind.operators.two_way import fit_unit_offsets
from tests.comparing import (
    assert_rows,
    least_squares_offsets,
    physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, str | None]]]:
    """Generate positions clustered around block and higher-level block boundaries, with labels that rarely change."""
    rng = random.Random(3)
    series_by_key = {"single": [(5, "a")]}
    for key in ("one", "two"):
        centres = (-(2**63) + 60, -(2**33), 0, 2**33, 2**50, 2**63 - 61)
        positions = sorted(
            {centre + rng.randint(-60, 60) for centre in centres for _ in range(70)}
        )
        labels = accumulate(
            positions,
            lambda prev, _: rng.choice([prev] * 9 + ["a", "b", None]),
            initial="a",
        )
        series_by_key[key] = list(zip(positions, labels))
    return series_by_key


@pytest.fixture(scope="module")
def series_rows(spark, series):
    rows = [(key, *item) for key, items in series.items() for item in items]
    return spark.createDataFrame(
        random.Random(4).sample(rows, len(rows)), "key string, at bigint, label string"
    )


def test_block_overlap_includes_all_rows_in_window_range(series, series_rows):
    window_count = count("*").over(block_window(["key"]).rangeBetween(-8, 3))
    df = (
        assign_blocks(series_rows, "at", before=8, after=3, block_bits=3)
        .withColumn("nearby", window_count)
        .filter("own")
    )
    expected = [
        (key, ts, sum(-8 <= other - ts <= 3 for other, _ in items))
        for key, items in series.items()
        for ts, _ in items
    ]
    assert_rows(df.select("key", "at", "nearby"), expected)


def test_rejects_overlap_larger_than_block(series_rows):
    with pytest.raises(ValueError):
        assign_blocks(series_rows, "at", after=9, block_bits=3)


def test_neighbours_are_found_at_any_distance(series, series_rows):
    result_df = with_neighbours(
        assign_blocks(series_rows, "at", block_bits=3),
        ["key"],
        "at",
        "at",
        block_bits=3,
    )
    expected = []
    for key, items in series.items():
        padded = [None, *(ts for ts, _ in items), None]
        expected += [(key, *triple) for triple in zip(padded, padded[1:], padded[2:])]
    assert_rows(result_df.select("key", "previous", "at", "following"), expected)


@pytest.mark.parametrize(("max_gap", "min_length"), [(None, 1), (4, 1), (None, 6)])
def test_runs_are_merged_across_blocks(series, series_rows, max_gap, min_length):
    expected = []
    for key, items in series.items():
        for ts, label in items:
            last_run = expected[-1] if expected else None
            if (
                last_run
                and last_run[:2] == (key, label)
                and (max_gap is None or ts - last_run[3] <= max_gap)
            ):
                expected[-1] = (*last_run[:3], ts, last_run[4] + 1, last_run[5] + 2)
            else:
                expected.append((key, label, ts, ts, 1, 2))
    blocks_df = assign_blocks(series_rows.withColumn("two", lit(2)), "at", block_bits=3)
    runs_df = find_runs(
        blocks_df, ["key"], "at", ["label"], ["two"], max_gap, min_length, block_bits=3
    )
    assert_rows(runs_df, [run for run in expected if run[4] >= min_length])


def test_event_spacing_matches_sequential_reference(spark, series):
    # With evenly spaced events, the candidate paths through a block never converge, so all blocks depend on the first.
    events = {key: [ts for ts, _ in items] for key, items in series.items()} | {
        "even": list(range(-41, 300, 2))
    }
    expected = []
    for key, timestamps in events.items():
        last_selected = None
        for ts in timestamps:
            last_selected = (
                ts
                if last_selected is None or ts - last_selected >= 5
                else last_selected
            )
            expected.append((key, ts, last_selected == ts))
    events_df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, at bigint"
    )
    assert_rows(
        spaced_events(events_df, ["key"], "at", spacing=5, block_bits=4), expected
    )
    assert_rows(spaced_dense_events(events_df, ["key"], "at", spacing=5), expected)


def test_row_numbers_and_running_aggregates_span_partitions(spark):
    rng = random.Random(5)
    groups = {
        key: [rng.randint(-5, 9) for _ in range(size)]
        for key, size in {"hot": 900, None: 70, "": 1}.items()
    }
    rows = [
        (key, 3 * i, amount)
        for key, amounts in groups.items()
        for i, amount in enumerate(amounts)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at bigint, amount int"
    )
    assert_rows(
        number_rows(df, ["key"], ["at"], "place"),
        [(*row, row[1] // 3 + 1) for row in rows],
    )
    totals = [total for amounts in groups.values() for total in accumulate(amounts)]
    running_sum_df = running_sums(df, ["key"], ["at"], total=col("amount"))
    assert_rows(running_sum_df, [(*row, total) for row, total in zip(rows, totals)])
    maxima = [
        maximum for amounts in groups.values() for maximum in accumulate(amounts, max)
    ]
    running_max_df = running_maximum(df, ["key"], ["at"], "amount", "record")
    assert_rows(running_max_df, [(*row, maximum) for row, maximum in zip(rows, maxima)])


@pytest.mark.parametrize("sortable_rows", [3, 50_000])
def test_medians_are_exact(spark, sortable_rows):
    rng = random.Random(6)
    groups = {
        "even": [(rng.gauss(9.8, 1e-9), 1) for _ in range(398)]
        + [(-1e12, 1), (1e300, 1)],
        "weighted": [(rng.expovariate(1), rng.randint(1, 9)) for _ in range(301)],
        "two camps": [(0.0, 1)] * 50 + [(7.0, 1)] * 50,
        "flat": [(2.5, 1)] * 40,
        None: [(1.0, 1), (None, 5)],
    }
    expected = []
    for key, items in groups.items():
        values = [
            value for value, weight in items if value is not None for _ in range(weight)
        ]
        medians = (
            statistics.median_low(values),
            statistics.median_high(values),
            statistics.median(values),
        )
        expected.append((key, *medians, len(values)))
    rows = [(key, *item) for key, items in groups.items() for item in items]
    df = spark.createDataFrame(rows, "key string, value double, weight bigint")
    assert set(
        collect_rows(grouped_median(df, ["key"], "value", "weight", sortable_rows))
    ) == set(expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(7).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        (7, 7),
        (9, 8),
        (8, 9),
    ]
    expected = (
        [(node, 100) for node in range(101, 160)]
        + [(node, 400) for node in [*range(401, 480), 500]]
        + [(9, 8)]
    )
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        expected,
    )


def test_nearest_neighbours_are_exact_across_cells(spark):
    rng = random.Random(8)
    groups = {
        "cloud": [(rng.gauss(0, 1), rng.gauss(0, 3)) for _ in range(60)]
        + [(500.0, 0.0)],
        "copies": [(1.0, 1.0)] * 30 + [(1.0, float(step)) for step in range(12)],
        "pair": [(0.0, 0.0), (3.0, 4.0)],
        "alone": [(0.0, 0.0)],
    }
    rows = [
        (key, point_id, *point)
        for key, points in groups.items()
        for point_id, point in enumerate(points)
    ]
    points_df = spark.createDataFrame(rows, "key string, name int, a double, b double")
    neighbours = defaultdict(dict)
    for row in (
        nearest_neighbours(points_df, ["key"], "name", ["a", "b"], 3, cell_points=10)
        .orderBy("place")
        .collect()
    ):
        assert row.distance == pytest.approx(
            math.dist(groups[row.key][row.name], groups[row.key][row.neighbour])
        )
        neighbours[row.key, row.name][row.neighbour] = row.distance
    for key, point_id, *point in rows:
        distances = sorted(
            math.dist(point, other)
            for index, other in enumerate(groups[key])
            if index != point_id
        )
        assert list(neighbours[key, point_id].values()) == pytest.approx(distances[:3])
        assert point_id not in neighbours[key, point_id]


@pytest.mark.parametrize("task_rows", [10, 1_000])
def test_unit_offsets_match_least_squares_fit(spark, task_rows):
    rng = random.Random(9)
    spans = {
        "a": range(10),
        "b": range(9, 15),
        "c": range(14, 30),
        "d": range(50, 55),
        "e": range(52, 60),
        "f": [99],
    }
    rows = [
        ("large", unit, day, rng.gauss(day, 3))
        for unit, days in spans.items()
        for day in days
    ]
    rows += [("small", "a", 1, 4.0), ("small", "b", 1, 6.0)]
    df = spark.createDataFrame(rows, "area string, unit string, day int, value double")
    actual = collect_rows(
        fit_unit_offsets(df, "area", "unit", "day", "value", task_rows)
    )
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        least_squares_offsets(rows), abs=1e-5
    )


def test_pooled_stddev_is_numerically_stable_with_large_offset(spark):
    groups = [
        1e9 + np.array(values) for values in ([0.0, 0.5], [0.25], [1.0, 0.75, 0.5])
    ]
    moments = [
        (len(group), float(group.mean()), float(group.var())) for group in groups
    ] + [(0, None, None)]
    moments_df = spark.createDataFrame(moments, "n bigint, mean double, var double")
    pooled_df = moments_df.agg(pooled_stddev("n", "mean", "var"))
    assert pooled_df.first()[0] == pytest.approx(np.concatenate(groups).std(), rel=1e-5)


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    df = spark.range(1_000)
    assert "BroadcastHashJoin" in physical_plan(df.join(joins.prepare_lookup(df), "id"))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert "BroadcastHashJoin" not in physical_plan(
        df.join(joins.prepare_lookup(df), "id")
    )


def test_hot_key_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sin(id) AS value"
    )
    means_df = joins.prepare_lookup(
        skewed_df.groupBy("key").agg(avg("value").alias("mean"))
    )
    above_mean_df = (
        joins.null_safe_join(skewed_df, means_df, ["key"])
        .filter("value > mean")
        .groupBy("key")
        .count()
    )
    assert len(above_mean_df.collect()) == 1
    assert "SortMergeJoin(skew=true)" in physical_plan(above_mean_df)
