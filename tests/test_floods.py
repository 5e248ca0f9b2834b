"""Tests for skewed recordings where one block is too large for a single task. The skewed data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from stridewind.plans.monitoring import impacts, sql
from stridewind.plans.monitoring.impacts import ImpactMonitor
from stridewind.plans.motion import exertion, frames, recordings, samples, signals
from stridewind.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows, collect_rows

ANALYSES = [
    exertion.time_by_intensity,
    frames.dominant_frequencies,
    recordings.bouts,
    recordings.frozen_stretches,
    recordings.sampling_report,
    recordings.transitions,
    signals.resampled,
    signals.six_axis_readings,
    signals.steps,
]


@pytest.mark.parametrize("analysis", ANALYSES)
def test_skew_plan_matches_default_plan(spark, awkward_dir, monkeypatch, analysis):
    samples_df = read_table(spark, awkward_dir, "motion_samples")
    expected = collect_rows(analysis(samples_df))
    monkeypatch.setattr(samples, "_has_flooded_block", lambda _: True)
    assert expected
    assert_rows(analysis(samples_df), expected)


@pytest.mark.parametrize("interval", [1, 100_000])
def test_distinct_timestamps_in_one_block_are_spread_across_partitions(spark, interval):
    count, session = 200_000, spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    columns = (
        "id AS msg_id",
        "'phone_accel' AS sensor",
        "1L AS usid",
        f"id * {interval} AS ts",
    )
    dense_df = samples.select_keyed_samples(
        session.range(count).selectExpr(*columns, "0D AS x", "0D AS y", "1D AS z")
    )
    df = samples.with_adjacent_samples(
        dense_df, before=samples.SECOND, after=samples.SECOND
    )
    n_linked = expr(
        f"count_if(ts - previous.ts = {interval} AND following.ts - ts = {interval})"
    )
    task_stats = collect_rows(
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), n_linked)
    )
    assert (
        sum(row[1] for row in task_stats) == count
        and sum(row[2] for row in task_stats) == count - 2
    )
    assert max(row[1] for row in task_stats) < count / 2


def test_dense_impacts_are_classified_without_pairwise_join(spark, tmp_path):
    """Every sample is an impact. At 50 kHz, the post-impact window spans the samples 25,001 to 100,000 rows later."""
    count = 250_000
    spike_index = 220_000
    interval = 20_000
    columns = (
        "id AS msg_id",
        "'watch_accel' AS sensor",
        "1L AS usid",
        f"id * {interval} AS ts",
        "0D AS x",
        "0D AS y",
    )
    monitor = ImpactMonitor(spark, str(tmp_path))
    monitor.write(
        spark.range(count).selectExpr(
            *columns, f"if(id = {spike_index}, 50D, 40D) AS z"
        ),
        0,
    )
    index = col("ts") / interval
    post_impact_count = greatest(
        least(index + 100_000, lit(count - 1)) - index - 25_000, lit(0)
    )
    is_still = (post_impact_count >= 5) & ~lit(spike_index).between(
        index + 25_001, index + 100_000
    )
    is_correct = (col("after_samples") == post_impact_count) & (
        col("possible_fall") == is_still
    )
    assert_rows(
        monitor.alerts.read().agg(F.count("*"), count_if(is_correct)), [(count, count)]
    )


def test_post_impact_stats_for_one_block_are_spread_across_partitions(spark):
    count, session = 100_000, spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    block_keys = "'watch_accel' AS sensor", "1L AS usid", "0L AS block"
    df = session.range(count).selectExpr(
        *block_keys, "id AS ts", "id AS offset", "40D AS magnitude", "true AS is_hit"
    )
    partition_sizes = dict(
        collect_rows(
            impacts._with_post_impact_stats(df)
            .groupBy(spark_partition_id())
            .agg(F.count("after_samples"))
        )
    )
    assert (
        sum(partition_sizes.values()) == count
        and max(partition_sizes.values()) < count / 2
    )


def test_impact_skew_plan_matches_reference_sql(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(impacts, "_FLOODED_SAMPLES", 0)
    monitor = ImpactMonitor(spark, str(tmp_path))
    monitor.write(read_table(spark, data_dir, "motion_samples"), 0)
    assert not monitor.alerts.read().isEmpty()
    assert_matches_sql(monitor.alerts.read(), sql.IMPACT_ALERTS, data_dir)
