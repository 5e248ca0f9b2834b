"""Test that task count, not task size, grows with the input, however low spark.sql.shuffle.partitions is set."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from stridewind.catalog import all_queries
from stridewind.operators import sizing
from tests.comparing import assert_rows, collect_rows
from tests.usage import recorded_stages

SAMPLE_COUNT = 6000


@pytest.fixture
def tasks_of(spark, tmp_path, monkeypatch) -> Callable[[str, int], list[int]]:
    """Return a function that runs a query with a rows-per-task limit and counts tasks per large shuffle-read stage."""
    spark.range(SAMPLE_COUNT).selectExpr(
        "id AS msg_id",
        "'phone_accel' AS sensor",
        "id DIV 20 AS usid",
        "'A' AS action",
        "id % 20 * 50000000 AS ts",
        *(f"double(id DIV 10 % 7) AS {axis}" for axis in "xyz"),
        "timestamp_seconds(id) AS arrival_ts",
    ).write.parquet(str(tmp_path / "motion_samples.parquet"))

    def get_task_counts(query_name: str, rows_per_task: int) -> list[int]:
        query = all_queries()[query_name]
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        expected = collect_rows(query(spark, str(tmp_path)))
        monkeypatch.setattr(sizing, "TASK_ROWS", rows_per_task)
        with recorded_stages(spark) as stages:
            assert_rows(query(spark, str(tmp_path)), expected)
        assert (
            expected
            and spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
        )
        return [
            stage.numTasks()
            for stage in stages
            if stage.shuffleReadRecords() >= SAMPLE_COUNT // 2
        ]

    return get_task_counts


def test_gravity_removal_task_count_scales_with_sorted_rows(tasks_of):
    assert min(tasks_of("gravity_removal", 1000)) >= 36


def test_stuck_sensor_runs_task_count_scales_with_sample_count(tasks_of):
    assert min(tasks_of("stuck_sensor_runs", 200)) >= 30


def test_dedup_stream_task_count_scales_with_batch_size(tasks_of):
    assert min(tasks_of("motion_dedup_stream", 200)) >= 15


def test_label_stream_task_count_scales_with_batch_size(tasks_of):
    assert min(tasks_of("activity_label_stream", 200)) >= 15
