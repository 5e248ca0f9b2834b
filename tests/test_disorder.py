"""Test that stateful sinks match a clean run despite out-of-order batches and a failure injected at each write."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from stridewind.plans.monitoring import sql, stations
from stridewind.plans.monitoring.impacts import ImpactMonitor
from stridewind.plans.monitoring.lateness import GracePeriodCounter
from stridewind.plans.monitoring.records import RecordMonitor
from stridewind.plans.weather.queries import read_station_days
from stridewind.sources.tables import TABLE_SCHEMAS, read_table
from stridewind.sources.topics import FolderTopic
from stridewind.streaming.jobs import Job, JobGroup
from stridewind.streaming.replay import Replay
from tests.comparing import assert_matches_sql
from tests.crashing import write_with_injected_failures


def _build_rain_sink(spark, data_dir, folder):
    job, totals = stations.running_rain_job(
        read_table(spark, data_dir, "weather_readings"), folder
    )
    return job.sink, totals


def _gusts(spark, data_dir, folder):
    return (monitor := stations.GustMonitor(spark, folder)), monitor.alerts


def _records(spark, data_dir, folder):
    return (
        monitor := RecordMonitor(read_station_days(spark, data_dir), folder)
    ), monitor.alerts


def _build_impact_sink(spark, data_dir, folder):
    return (monitor := ImpactMonitor(spark, folder)), monitor.alerts


@pytest.mark.parametrize(
    ("build", "table", "statement", "writes"),
    [
        (_build_rain_sink, "weather_readings", sql.PROVINCE_RUNNING_RAIN, 3),
        (_gusts, "weather_readings", sql.GUST_ALERTS, 4),
        (_records, "weather_readings", sql.WEATHER_RECORD_ALERTS, 1),
        (_build_impact_sink, "motion_samples", sql.IMPACT_ALERTS, 3),
    ],
    ids=["rain", "gusts", "records", "impacts"],
)
def test_interleaved_batches_recover_from_failure_at_every_write(
    spark, recorded_dir, tmp_path, build, table, statement, writes
):
    sink, output_table = build(spark, recorded_dir, str(tmp_path))
    input_df = read_table(spark, recorded_dir, table)
    bucket = pmod(xxhash64("msg_id"), lit(3))
    sink.write(input_df.filter(bucket < 2), 0)
    assert (
        write_with_injected_failures(sink, input_df.filter(bucket > 0), 1, tmp_path)
        == writes
    )
    assert_matches_sql(output_table.read(), statement, recorded_dir)


def test_grace_period_counter_recovers_from_failures_and_rejects_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    counter = GracePeriodCounter(spark, str(tmp_path))
    first_df, second_df = (
        batch.rows() for batch in Replay(spark, awkward_dir, "motion_samples")
    )
    counter.write(first_df, 0)
    assert write_with_injected_failures(counter, second_df, 1, tmp_path) == 3
    with pytest.raises(ValueError, match="out of order"):
        counter.write(first_df, 2)
    assert_matches_sql(counter.counts.read(), sql.ACTIVITY_COUNT_LATE_ROWS, awkward_dir)


def test_rate_limited_stream_processes_all_readings_from_multi_file_append(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(
        spark, str(tmp_path / "topic"), TABLE_SCHEMAS["weather_readings"], batch_bytes=1
    )
    topic.append(read_table(spark, awkward_dir, "weather_readings").repartition(3))
    rain_job, totals = stations.running_rain_job(topic.stream(), str(tmp_path))
    monitor = stations.GustMonitor(spark, str(tmp_path))
    JobGroup([rain_job, Job("gusts", topic.stream(), monitor, str(tmp_path))]).drain()
    assert_matches_sql(totals.read(), sql.PROVINCE_RUNNING_RAIN, awkward_dir)
    assert_matches_sql(monitor.alerts.read(), sql.GUST_ALERTS, awkward_dir)
