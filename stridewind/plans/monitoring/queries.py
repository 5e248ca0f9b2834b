"""Queries that run the monitoring jobs on a directory of recorded tables.

Each streaming query replays its input table, stopping and restarting partway through, and returns the job's
output table. Results do not depend on batch boundaries or on when the restart happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridewind import storage
from stridewind.operators.joins import union_by_name
from stridewind.plans.monitoring import resends, sliding, stations, topics, wearers
from stridewind.plans.monitoring.impacts import ImpactMonitor
from stridewind.plans.monitoring.lateness import GracePeriodCounter
from stridewind.plans.monitoring.records import RecordMonitor
from stridewind.plans.weather.days import station_days
from stridewind.sources.feeds import FEEDS
from stridewind.sources.tables import read_for_parsing, read_table
from stridewind.streaming.jobs import Job
from stridewind.streaming.replay import Replay


def motion_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message from each device, for a live view of the devices each wearer uses.

    Returns the full message with the highest ``msg_id`` per sensor and wearer, including null keys.
    The table is compacted at the end to remove superseded rows.
    """
    run_dir = storage.new_run_path(spark, "motion_latest_upsert")
    table = wearers.latest_sample_table(spark, run_dir)
    for wave in Replay(spark, data_dir, "motion_samples", waves=3):
        wave.run([wearers.latest_sample_job(wave.stream(), table, run_dir)])
    table.compact()
    return table.read()


def motion_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered samples in the motion stream.

    Samples are keyed by sensor, wearer and device time, and the first message per key is kept unchanged.
    Rows with a null in any key column are all kept.
    """
    run_dir = storage.new_run_path(spark, "motion_dedup_stream")
    replay = Replay(spark, data_dir, "motion_samples")
    for wave in replay:
        job, table = resends.dedup_job(wave.stream(), run_dir, replay.largest_wave)
        wave.run([job])
    return table.read()


def signal_stats_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed signal statistics over five-minute windows that slide every minute.

    Returns the message count, exact distinct wearer count and magnitude statistics per sensor, activity and window.
    """
    run_dir = storage.new_run_path(spark, "signal_stats_sliding")
    for wave in Replay(spark, data_dir, "motion_samples"):
        job, table = sliding.sliding_stats_job(wave.stream(), run_dir)
        wave.run([job])
    return table.read()


def activity_count_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late samples per minute, with on-time counts final after a two-minute grace period.

    Returns one row per sensor, activity and minute. Late rows are also written in full to a side table.
    """
    run_dir = storage.new_run_path(spark, "activity_count_late_rows")
    counter = GracePeriodCounter(spark, run_dir)
    for wave in Replay(spark, data_dir, "motion_samples"):
        wave.run([Job("grace_counts", wave.stream(), counter, run_dir)])
    return counter.counts.read()


def wear_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each wearer's messages, starting a new session after a gap of more than 30 seconds.

    Returns each session's first and last arrival times, message count, and distinct sensors and labels.
    """
    run_dir = storage.new_run_path(spark, "wear_sessions")
    for wave in Replay(spark, data_dir, "motion_samples"):
        job, table = wearers.session_job(wave.stream(), run_dir)
        wave.run([job])
    return table.read()


def phone_watch_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each wearer's phone and watch are both reporting and agree on the activity.

    Returns one row per wearer and minute, with each accelerometer's row count and most frequent label.
    ``agree`` is null if either device has no label.
    """
    run_dir = storage.new_run_path(spark, "phone_watch_agreement")
    for wave in Replay(spark, data_dir, "motion_samples"):
        samples = wave.stream()
        phone = samples.filter("sensor = 'phone_accel'")
        watch = samples.filter("sensor = 'watch_accel'")
        job, table = wearers.agreement_job(phone, watch, run_dir)
        wave.run([job])
    return table.read()


def impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each acceleration above 30 m/s^2, flagging a possible fall if the wearer then stays still.

    Alerts are raised immediately and updated as samples from the following two seconds arrive.
    """
    run_dir = storage.new_run_path(spark, "impact_alerts")
    monitor = ImpactMonitor(spark, run_dir)
    for wave in Replay(spark, data_dir, "motion_samples"):
        wave.run(
            [
                Job(
                    "impact_alerts",
                    wave.stream().drop("action", "arrival_ts"),
                    monitor,
                    run_dir,
                )
            ]
        )
    return monitor.alerts.read()


def station_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station with the latest reported value of each measure.

    A station is flagged ``silent`` if it lags the most recently updated station by more than ten minutes.
    """
    run_dir = storage.new_run_path(spark, "station_current_conditions")
    for wave in Replay(spark, data_dir, "weather_readings"):
        job, table = stations.conditions_job(wave.stream(), run_dir)
        wave.run([job])
    return stations.flag_stale_stations(table.read())


def province_running_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative rainfall since midnight UTC per province and minute.

    Redelivered messages are counted once. A late message updates its minute and all later totals for that day.
    """
    run_dir = storage.new_run_path(spark, "province_running_rain")
    for wave in Replay(spark, data_dir, "weather_readings"):
        job, table = stations.running_rain_job(wave.stream(), run_dir)
        wave.run([job])
    return table.read()


def gust_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise gust alerts with hysteresis to avoid flapping: open at 15 m/s and close only below 10 m/s.

    Returns one row per alert, with its opening and closing readings, length and peak gust.
    """
    run_dir = storage.new_run_path(spark, "gust_alerts")
    monitor = stations.GustMonitor(spark, run_dir)
    for wave in Replay(spark, data_dir, "weather_readings"):
        gusts = wave.stream().select("indicativo", "msg_id", "arrival_ts", "racha")
        wave.run([Job("gust_alerts", gusts, monitor, run_dir)])
    return monitor.alerts.read()


def weather_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that break a station's warmest, coldest, wettest or windiest record, with the previous record.

    Records are seeded from the daily export for stations with at least 30 days of data for the measure.
    """
    run_dir = storage.new_run_path(spark, "weather_record_alerts")
    monitor = RecordMonitor(
        station_days(read_for_parsing(spark, data_dir, "weather_daily_cells")), run_dir
    )
    for wave in Replay(spark, data_dir, "weather_readings"):
        readings = wave.stream().select(
            "indicativo", "msg_id", "arrival_ts", "tmed", "prec", "racha"
        )
        wave.run([Job("record_alerts", readings, monitor, run_dir)])
    return monitor.alerts.read()


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and byte counts per topic and minute. Outages appear as zeros and backlogs as spikes.

    Every minute from a topic's first message to its last has a row, with the running total of messages.
    """
    run_dir = storage.new_run_path(spark, "feed_throughput")
    for motion, weather in zip(
        *(Replay(spark, data_dir, feed.table) for feed in FEEDS)
    ):
        job, table = topics.throughput_job(
            {"motion": motion.stream(), "weather": weather.stream()}, run_dir
        )
        motion.run([job])
    return topics.fill_missing_minutes(table.read())


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of message lateness per topic, for tuning a deployment's ``--lateness``.

    There is one row per topic and delay in whole minutes, with the share of messages that arrive within that delay.
    """
    return topics.lateness_profile(
        {feed.name: read_table(spark, data_dir, feed.table) for feed in FEEDS}
    )


def topic_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``--strict`` to check whether each topic decodes fully and, if not, where a job would fail.

    Returns each topic's malformed message count, the first malformed ID and the number of messages before it.
    """
    return union_by_name(
        topics.summarise_strict_check(feed, read_table(spark, data_dir, feed.table))
        for feed in FEEDS
    )
