"""Test the streaming jobs against simulated restarts, crashes, late rows and malformed messages."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from statistics import pstdev

import pytest

from stridewind import schemas
from stridewind.plans.core import archive, windows
from stridewind.plans.core.backfill import backfill_signal_stats
from stridewind.plans.core.consumers import Consumers, Options
from stridewind.plans.core.erasure import ErasureReport, erase_wearers
from stridewind.plans.core.queries import live_clock_windows
from stridewind.plans.core.sql import JUDGED_MESSAGES
from stridewind.sinks.tables import KeyedTable
from stridewind.sources.feeds import MOTION_FEED, WEATHER_FEED
from stridewind.sources.topics import FolderTopic
from stridewind.streaming.closing import WALL_CLOCK, Clock
from stridewind.streaming.jobs import JobFailed, JobGroup
from stridewind.streaming.patterns import build_closed_window_job
from tests.comparing import assert_rows, open_tables, physical_plan
from tests.crashing import remove_last_commit

MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)
ONE_MINUTE_PAST_MIDNIGHT = MIDNIGHT + timedelta(minutes=1)
ZERO_LATENESS_OPTIONS = Options(Clock(lateness=timedelta(0)), final_only=True)


def _sample(usid, x, y, z):
    return {
        "sensor": "phone_accel",
        "action": "A",
        "usid": usid,
        "x": x,
        "y": y,
        "z": z,
    }


# Messages keyed by arrival time, in seconds after midnight.
MOTION = {
    0: _sample(1600, 3, 4, 0),
    10: {"sensor": "watch_gyro"},
    30: _sample(1600, -1, 2, 2),
    45: _sample(None, None, 3, 0),
    59.999: _sample(1601, 2, 3, 6),
    60: _sample(1600, 0, 0, -3),
}
AXIS_STDDEVS = pstdev([3, -1, 2]), pstdev([4, 2, 3, 3]), pstdev([0, 2, 0, 6])
SIGNAL_STATS = [
    ("phone_accel", "A", 5.0, 23 / 9, *AXIS_STDDEVS, 4.0, 2.0, 6.0, 2, 4, MIDNIGHT),
    ("watch_gyro", *[None] * 9, 0, 1, MIDNIGHT),
    ("phone_accel", "A", 3.0, 1.0, *[0.0] * 6, 1, 1, ONE_MINUTE_PAST_MIDNIGHT),
]
ACTIVITY_COUNTS = [row[:2] + row[-2:] for row in SIGNAL_STATS]

WEATHER = {
    5: {"provincia": "MADRID", "tmed": 10, "prec": 1.5, "racha": 8},
    20: {"provincia": "MADRID", "racha": 12.5},
    30: {"provincia": "A CORUÑA"},
    40: {"tmed": 5, "prec": 2, "racha": 1},
    59.999: {"provincia": "MADRID", "tmed": 14, "prec": 0.5},
    60: {"provincia": "MADRID", "tmed": -2, "prec": 0, "racha": 3},
}
PROVINCE_STATS = [
    ("MADRID", "2024-01-01T00:01:00.000Z", 3, 12.0, 2.0, 12.5),
    ("A CORUÑA", "2024-01-01T00:01:00.000Z", 1, None, 0.0, None),
    (None, "2024-01-01T00:01:00.000Z", 1, 5.0, 2.0, 1.0),
    ("MADRID", "2024-01-01T00:02:00.000Z", 1, -2.0, 0.0, 3.0),
]


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


def _send(topic: FolderTopic, records: dict, *seconds: float) -> None:
    rows = [
        (int(ts * 1000), MIDNIGHT + timedelta(seconds=ts), json.dumps(records[ts]))
        for ts in seconds or records
    ]
    topic.append(topic.spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1))


def test_upserts_handle_restarts_crashes_and_late_rows(spark, tmp_path, topic):
    for seconds in ([0, 10, 60], [30], [45, 59.999]):
        _send(topic, MOTION, *seconds)
        consumers = Consumers(spark, str(tmp_path))
        JobGroup(consumers.motion_jobs(topic)).drain()
        remove_last_commit(tmp_path)
    assert_rows(consumers.read("signal_stats"), SIGNAL_STATS)
    assert_rows(consumers.read("activity_count"), ACTIVITY_COUNTS)
    assert (
        consumers.read("motion_raw").count()
        == consumers.read("motion_archive").count()
        == len(MOTION)
    )


def test_final_only_emits_windows_on_close(spark, tmp_path, topic):
    consumers = Consumers(spark, str(tmp_path), ZERO_LATENESS_OPTIONS)
    jobs = JobGroup([consumers.signal_stats(topic), consumers.activity_count(topic)])
    _send(topic, MOTION)
    jobs.drain()
    assert_rows(consumers.read("signal_stats"), SIGNAL_STATS[:2])
    jobs.finish()
    assert_rows(consumers.read("signal_stats"), SIGNAL_STATS)
    assert_rows(consumers.read("activity_count"), ACTIVITY_COUNTS)


def test_province_windows_are_appended_once_and_finished_job_cannot_restart(
    spark, tmp_path, topic
):
    consumers = Consumers(spark, str(tmp_path), ZERO_LATENESS_OPTIONS)
    jobs = JobGroup([consumers.province_stats(topic)])
    _send(topic, WEATHER, 5, 20, 30)
    jobs.drain()
    assert consumers.read("province_stats").isEmpty()
    _send(topic, WEATHER, 40, 59.999, 60)
    jobs.drain()
    assert_rows(consumers.read("province_stats"), PROVINCE_STATS[:3])
    remove_last_commit(tmp_path)
    jobs.finish()
    assert_rows(consumers.read("province_stats"), PROVINCE_STATS)
    with pytest.raises(JobFailed, match="has ended"):
        jobs.drain()


def test_row_beyond_allowed_lateness_updates_closed_window(spark, tmp_path, topic):
    consumers = Consumers(spark, str(tmp_path), ZERO_LATENESS_OPTIONS)
    jobs = JobGroup([consumers.province_stats(topic)])
    _send(topic, WEATHER, 5, 30, 59.999, 60)
    jobs.drain()
    _send(topic, WEATHER, 20, 40)
    jobs.drain()
    assert_rows(
        consumers.tables["province_stats"].read_batch(1),
        [PROVINCE_STATS[0], PROVINCE_STATS[2]],
    )
    jobs.finish(in_one_batch=True)
    assert_rows(consumers.read("province_stats"), PROVINCE_STATS)
    assert_rows(
        consumers.late_rows("province_stats").read().select("msg_id"),
        [(20_000,), (40_000,)],
    )


def test_batch_without_decodable_messages_closes_no_windows(spark, tmp_path, topic):
    consumers = Consumers(spark, str(tmp_path), ZERO_LATENESS_OPTIONS)
    _send(topic, {5: "no object"})
    JobGroup([consumers.province_stats(topic)]).finish()
    assert consumers.read("province_stats").isEmpty()


def test_unbounded_lateness_closes_windows_at_end_of_stream(spark, tmp_path, topic):
    consumers = Consumers(spark, str(tmp_path), Options(final_only=True))
    _send(topic, MOTION)
    JobGroup([consumers.signal_stats(topic)]).finish(in_one_batch=True)
    assert_rows(consumers.read("signal_stats"), SIGNAL_STATS)


def test_reports_row_dropped_by_watermark_in_first_of_many_batches(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), batch_bytes=1)
    retention_conf = {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    readings_df = WEATHER_FEED.decode(topic.stream())
    job, _ = build_closed_window_job(
        "stats",
        windows.province_stats,
        readings_df,
        str(tmp_path),
        ZERO_LATENESS_OPTIONS.clock,
        retention_conf,
    )
    jobs = JobGroup([job])
    _send(topic, WEATHER, 5, 60)
    jobs.drain()
    for second in (20, 61, 62, 63):
        _send(topic, {second: WEATHER[20]})
    with pytest.raises(JobFailed, match="lateness"):
        jobs.start(timedelta(0))
        jobs.queries["stats"].processAllAvailable()
        jobs.stop()


def test_raw_job_quarantines_invalid_messages_in_single_scan(spark, tmp_path, topic):
    _send(topic, {1: {"usid": 4}, 2: {"usid": 5, "x": "text"}})
    consumers = Consumers(spark, str(tmp_path))
    jobs = JobGroup([consumers.motion_raw(topic)])
    jobs.drain()
    assert [
        progress.numInputRows for progress in jobs.queries["motion_raw"].recentProgress
    ] == [2]
    assert_rows(consumers.read("motion_raw").select("usid"), [(4,)])
    quarantine_df = consumers.read("motion_quarantine")
    assert_rows(
        quarantine_df.select("topic", "msg_id", "reason"),
        [("motion", 2000, "bad_field")],
    )
    assert len(consumers.all_jobs(topic, topic)) == 6


def test_stream_resumes_after_table_backfill(spark, tmp_path, topic):
    consumers = Consumers(spark, str(tmp_path))
    _send(topic, MOTION, 0, 10)
    JobGroup([consumers.signal_stats(topic)]).drain()
    backfill_signal_stats(
        MOTION_FEED.decode(topic.read()), consumers.tables["signal_stats"], MIDNIGHT
    )
    _send(topic, MOTION, 30, 45, 59.999, 60)
    JobGroup([Consumers(spark, str(tmp_path)).signal_stats(topic)]).drain()
    assert_rows(consumers.read("signal_stats"), SIGNAL_STATS)


def test_erasure_permanently_removes_wearer_from_tables_and_state(
    spark, tmp_path, topic
):
    extra_messages = {
        1: _sample(7, 9, 9, 9),
        2: {"usid": 7, "x": "text"},
        3: "no object",
        200: _sample(7, 1, 1, 1),
    }
    consumers = Consumers(spark, str(tmp_path), Options(erasable=True))
    jobs = JobGroup(
        [*consumers.motion_jobs(topic), consumers.quarantine(MOTION_FEED, topic)]
    )
    _send(topic, MOTION | extra_messages, 0, 10, *extra_messages)
    jobs.drain()
    report = erase_wearers(consumers, lambda usid: usid == 7)
    removed = {
        "motion_raw": 2,
        "motion_archive": 3,
        "motion_quarantine": 1,
        "activity_count": 1,
        "signal_stats": 1,
    }
    assert report == ErasureReport(removed, unattributable=1, leftovers=[])
    files = [
        str(file)
        for subdir in ("tables", "state")
        for file in (tmp_path / subdir).rglob("*.parquet")
    ]
    stored_df = spark.read.schema("usid bigint, payload string").parquet(*files)
    assert stored_df.filter("""usid = 7 OR contains(payload, '"usid": 7')""").isEmpty()
    _send(topic, MOTION, 30, 45, 59.999, 60)
    jobs.drain()
    reloaded_consumers = Consumers.found_in(spark, str(tmp_path))
    assert_rows(reloaded_consumers.read("signal_stats"), SIGNAL_STATS)
    assert_rows(reloaded_consumers.read("activity_count"), ACTIVITY_COUNTS)
    assert reloaded_consumers.read("motion_raw").count() == len(MOTION)


def test_invalid_message_fails_strict_job_and_is_quarantined_by_lenient_job(
    spark, tmp_path, topic
):
    _send(topic, {1: {}, 2: {"x": "text"}, 3: {}})
    with pytest.raises(JobFailed, match="undecodable motion message 2000") as exc_info:
        JobGroup(
            [
                Consumers(
                    spark, str(tmp_path / "strict"), Options(strict=True)
                ).motion_raw(topic)
            ]
        ).drain()
    assert exc_info.value.job == "motion_raw"
    lenient = Consumers(spark, str(tmp_path / "lenient"))
    JobGroup(
        [lenient.motion_raw(topic), lenient.quarantine(MOTION_FEED, topic)]
    ).drain()
    assert lenient.read("motion_raw").count() == 2
    assert_rows(
        lenient.read("motion_quarantine").select("payload", "reason"),
        [('{"x": "text"}', "bad_field")],
    )


def test_wall_clock_timestamps_readings_with_processing_time(spark, tmp_path, topic):
    _send(topic, WEATHER, 5)
    consumers = Consumers(spark, str(tmp_path), Options(WALL_CLOCK))
    start_time = datetime.now(UTC)
    JobGroup([consumers.weather_raw(topic)]).drain()
    assert (
        start_time
        <= datetime.fromisoformat(consumers.read("weather_raw").first().ts)
        <= datetime.now(UTC)
    )


def test_heartbeats_close_windows_for_idle_feeds(spark, awkward_dir):
    valid_counts_sql = f"SELECT topic, count(*) FROM ({JUDGED_MESSAGES}) WHERE reason IS NULL GROUP BY 1"
    expected = open_tables(awkward_dir).sql(valid_counts_sql)
    closed_windows_df = live_clock_windows(
        spark, awkward_dir, window=timedelta(seconds=3)
    )
    assert_rows(closed_windows_df.groupBy("topic").sum("messages"), expected.fetchall())


def test_archive_preserves_unknown_fields_and_prunes_date_partitions(
    spark, tmp_path, topic
):
    _send(
        topic,
        {
            -1: _sample(1, 0, 0, 0),
            1: {**_sample(2, 0, 0, 0), "meta": {"link": {"rssi": -61}}},
        },
    )
    consumers = Consumers(spark, str(tmp_path))
    JobGroup([consumers.motion_archive(topic)]).drain()
    archive_df = consumers.read("motion_archive")
    assert_rows(
        archive_df.selectExpr("variant_get(document, '$.meta.link.rssi', 'int')"),
        [(None,), (-61,)],
    )
    counts_df = archive.hourly_counts(archive_df, first_date=date(2024, 1, 1))
    assert_rows(counts_df, [("phone_accel", "A", MIDNIGHT, 1, 1)])
    assert "PartitionFilters: [isnotnull(arrival_date" in physical_plan(counts_df)


def test_backfill_recomputes_later_windows_and_preserves_earlier_ones(
    spark, tmp_path, topic
):
    _send(topic, MOTION)
    table = KeyedTable(
        spark, str(tmp_path / "stats"), windows.SIGNAL_STATS_SCHEMA, windows.WINDOW_KEYS
    )
    stale_rows = [(*row[:-2], 99, row[-1]) for row in SIGNAL_STATS]
    table.write(spark.createDataFrame(stale_rows, windows.SIGNAL_STATS_SCHEMA))
    for _ in range(2):
        merged_df = backfill_signal_stats(
            MOTION_FEED.decode(topic.read()),
            table,
            ONE_MINUTE_PAST_MIDNIGHT + timedelta(seconds=15),
        )
        assert_rows(merged_df, stale_rows[:2] + SIGNAL_STATS[2:])


def test_starting_job_preserves_session_conf(spark, tmp_path, topic):
    original_conf = spark.conf.getAll
    JobGroup([Consumers(spark, str(tmp_path)).activity_count(topic)]).drain()
    assert spark.conf.getAll == original_conf
