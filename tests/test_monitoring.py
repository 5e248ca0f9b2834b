"""Tests that order-sensitive streaming jobs produce the same results after a crash or a redelivered batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stridewind.plans.monitoring import resends, sql, stations
from stridewind.plans.monitoring.lateness import GracePeriodCounter
from stridewind.sinks.tables import AppendTable
from stridewind.sources.tables import TABLE_SCHEMAS, read_table
from stridewind.sources.topics import FolderTopic
from stridewind.streaming.jobs import Job, JobGroup
from stridewind.streaming.replay import Replay
from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.crashing import remove_last_commit


def _create_topic(replay: Replay, work_dir: Path) -> FolderTopic:
    return FolderTopic(
        replay.spark, str(work_dir / "topic"), TABLE_SCHEMAS[replay.table]
    )


def _replay_with_crash(
    replay: Replay, jobs: list[Job], work_dir: Path, redeliver: bool = False
) -> None:
    topic = _create_topic(replay, work_dir)
    batches = list(replay)
    for batch in batches:
        if redeliver and batch.number:
            topic.append(batches[batch.number - 1].rows())
        topic.append(batch.rows())
        JobGroup(jobs).drain()
        if batch.number == 1:
            remove_last_commit(work_dir)


@pytest.mark.parametrize("as_folder", [False, True])
def test_replay_delivers_each_batch_in_separate_run(
    spark, awkward_dir, tmp_path, as_folder
):
    data_dir = str(tmp_path / "tables [1]") if as_folder else awkward_dir
    if as_folder:
        read_table(spark, awkward_dir, "motion_messages").repartition(3).write.parquet(
            f"{data_dir}/motion_messages.parquet"
        )
    replay = Replay(spark, data_dir, "motion_messages", waves=3)
    table = AppendTable(spark, str(tmp_path / "copy"), TABLE_SCHEMAS[replay.table])
    for batch in replay:
        batch.run([Job("copy", batch.stream(), table, str(tmp_path))])
        assert not batch.rows().isEmpty()
        assert_rows(table.read_batch(batch.number), collect_rows(batch.rows()))
    assert_rows(table.read(), collect_rows(replay.rows))


def test_motion_jobs_recover_from_a_crash(spark, awkward_dir, tmp_path):
    samples_df = read_table(spark, awkward_dir, "motion_samples")
    replay = Replay(spark, awkward_dir, "motion_samples", waves=3)
    topic = _create_topic(replay, tmp_path)
    dedup_job, dedup_table = resends.dedup_job(topic.stream(), str(tmp_path))
    counter = GracePeriodCounter(spark, str(tmp_path))
    _replay_with_crash(
        replay,
        [dedup_job, Job("grace", topic.stream(), counter, str(tmp_path))],
        tmp_path,
    )
    assert_matches_sql(dedup_table.read(), sql.MOTION_DEDUP_STREAM, awkward_dir)
    assert_matches_sql(counter.counts.read(), sql.ACTIVITY_COUNT_LATE_ROWS, awkward_dir)
    late_df = counter.late_rows.read()
    assert (
        late_df.count() == counter.counts.read().agg(F.sum("late_cnt")).first()[0] > 0
    )
    assert late_df.exceptAll(samples_df).isEmpty()


def test_weather_jobs_recover_from_a_crash_and_ignore_redeliveries(
    spark, awkward_dir, tmp_path
):
    replay = Replay(spark, awkward_dir, "weather_readings", waves=3)
    topic = _create_topic(replay, tmp_path)
    job, totals_table = stations.running_rain_job(topic.stream(), str(tmp_path))
    monitor = stations.GustMonitor(spark, str(tmp_path))
    _replay_with_crash(
        replay,
        [job, Job("gusts", topic.stream(), monitor, str(tmp_path))],
        tmp_path,
        redeliver=True,
    )
    assert_matches_sql(totals_table.read(), sql.PROVINCE_RUNNING_RAIN, awkward_dir)
    assert_matches_sql(monitor.alerts.read(), sql.GUST_ALERTS, awkward_dir)
