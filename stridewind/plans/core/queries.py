"""Queries that run the streaming jobs against a directory of recorded tables.

A query named after a consumer replays the recorded messages through that consumer, restarts it
halfway, and returns its output table. Messages that fail to decode go to a separate quarantine table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridewind import storage
from stridewind.functions.clock import HOUR, MINUTE, format_iso_timestamp
from stridewind.operators.joins import union_by_name
from stridewind.plans.core import archive, erasure, reconcile, search
from stridewind.plans.core.connections import Connections
from stridewind.plans.core.consumers import Consumers, Options
from stridewind.plans.core.deployment import Deployment
from stridewind.plans.ingest.queries import (
    publish_recorded_exports,
    publish_recorded_logs,
)
from stridewind.session import run_concurrently
from stridewind.sinks.connectors import FolderStore
from stridewind.sinks.tables import AppendTable
from stridewind.sources.feeds import FEEDS, MOTION_FEED, WEATHER_FEED, Feed
from stridewind.sources.tables import read_for_parsing, read_table
from stridewind.sources.topics import MessageSource
from stridewind.sources.unpack import split_files_into_batches, unpack_lines
from stridewind.streaming.closing import WALL_CLOCK, Clock, has_closed_first_window
from stridewind.streaming.jobs import Job, JobGroup
from stridewind.streaming.replay import Replay

# Number of heartbeats per wall-clock window.
_HEARTBEATS_PER_WINDOW = 30


def _consume_recording(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    build_job: Callable[[Consumers, MessageSource], Job],
    options: Options = Options(),
) -> DataFrame:
    """Replay a feed through one consumer. Add a quarantine job unless it is a raw job, which handles that itself."""
    output_name = build_job.__name__
    consumers = Consumers(spark, storage.new_run_path(spark, output_name), options)
    for batch in Replay(spark, data_dir, feed.table, spread=True):
        quarantine_jobs = (
            [] if output_name.endswith("_raw") else [consumers.quarantine(feed, batch)]
        )
        batch.run([build_job(consumers, batch), *quarantine_jobs])
    return consumers.read(output_name)


def _archive_recording(
    spark: SparkSession, data_dir: str, run_dir: str, waves: int
) -> DataFrame:
    consumers = Consumers(spark, run_dir)
    for batch in Replay(spark, data_dir, MOTION_FEED.table, waves, spread=True):
        batch.run([consumers.motion_archive(batch)])
    return consumers.read("motion_archive")


def _send_recordings(
    spark: SparkSession, data_dir: str, *publishers: Callable[[DataFrame], int]
) -> None:
    """Send the recorded motion messages to the first publisher and the weather messages to the second."""
    recordings = (read_for_parsing(spark, data_dir, feed.table) for feed in FEEDS)
    run_concurrently(
        spark,
        *(
            partial(publish, messages)
            for publish, messages in zip(publishers, recordings)
        ),
    )


def motion_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the motion topic into a table with seven typed fields and one row per valid message."""
    return _consume_recording(spark, data_dir, MOTION_FEED, Consumers.motion_raw)


def activity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per sensor, activity and arrival minute.

    Counts are upserted incrementally, so a late message is still counted in its own window.
    """
    return _consume_recording(spark, data_dir, MOTION_FEED, Consumers.activity_count)


def signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal statistics per sensor, activity and arrival minute, upserting them as messages arrive.

    Each row has the mean magnitude, signal magnitude area, per-axis standard deviation and range, exact
    distinct wearer count and message count.
    """
    return _consume_recording(spark, data_dir, MOTION_FEED, Consumers.signal_stats)


def weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the weather topic into one typed row per valid message, with its arrival time as an ISO string in ``ts``."""
    return _consume_recording(spark, data_dir, WEATHER_FEED, Consumers.weather_raw)


def province_stats(
    spark: SparkSession, data_dir: str, lateness: timedelta = HOUR
) -> DataFrame:
    """Compute the reading count, mean temperature, total precipitation and maximum gust per province and minute.

    Each row is labelled by its window end and written once, after the allowed ``lateness`` has elapsed.
    Later messages are recorded in a side table and update their window, so none are dropped.
    """
    options = Options(Clock(lateness=lateness))
    return _consume_recording(
        spark, data_dir, WEATHER_FEED, Consumers.province_stats, options
    )


def motion_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the motion topic to a permanent, schemaless archive and return one inventory row per message.

    JSON objects are stored as queryable documents. The raw text of every payload is also retained.
    """
    return archive.build_inventory(
        _archive_recording(
            spark, data_dir, storage.new_run_path(spark, "motion_archive"), waves=2
        )
    )


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute message and distinct wearer counts per sensor, activity and hour from the archive alone.

    This supports backfills after the topic's retention has expired. The result overwrites any previous one.
    """
    run_dir = storage.new_run_path(spark, "archive_replay")
    counts_table = AppendTable(
        spark, f"{run_dir}/tables/hourly_counts", archive.HOURLY_COUNTS_SCHEMA
    )
    counts_table.replace(
        archive.hourly_counts(_archive_recording(spark, data_dir, run_dir, waves=1))
    )
    return counts_table.read()


def archive_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile motion payloads: message count and first and last arrival per top-level field and JSON type.

    A field that is not ``declared``, or a declared field with a new type, indicates schema drift in a producer.
    """
    return archive.profile_fields(
        archive.as_archived(read_for_parsing(spark, data_dir, MOTION_FEED.table))
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected message unchanged, with its rejection reason: empty, not_object or bad_field."""
    consumers = Consumers(spark, storage.new_run_path(spark, "message_quarantine"))
    for motion_batch, weather_batch in zip(
        *(Replay(spark, data_dir, feed.table) for feed in FEEDS)
    ):
        motion_batch.run(
            [
                consumers.quarantine(MOTION_FEED, motion_batch),
                consumers.quarantine(WEATHER_FEED, weather_batch),
            ]
        )
    return consumers.read("motion_quarantine").unionByName(
        consumers.read("weather_quarantine")
    )


def motion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the motion pipeline from the log files on wall-clock time and reconcile its outputs to detect data loss.

    Returns one row per sensor and activity. The message counts of all four outputs should match.
    """
    run_dir = storage.new_run_path(spark, "motion_end_to_end")
    consumers = Consumers(spark, run_dir, Options(WALL_CLOCK))
    JobGroup(
        consumers.motion_jobs(publish_recorded_logs(spark, data_dir, run_dir))
    ).finish(in_one_batch=True)
    return reconcile.reconcile_motion_outputs(consumers)


def weather_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather pipeline from the CSV files on wall-clock time and reconcile its outputs to detect data loss.

    Returns one row per province with both outputs' counts, and total precipitation and maximum gust over all windows.
    """
    run_dir = storage.new_run_path(spark, "weather_end_to_end")
    consumers = Consumers(spark, run_dir, Options(WALL_CLOCK))
    JobGroup(
        consumers.weather_jobs(publish_recorded_exports(spark, data_dir, run_dir))
    ).finish(in_one_batch=True)
    return reconcile.reconcile_weather_outputs(consumers)


def launch_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full deployment on a backlog, stopping after half the files have landed and restarting for the rest.

    Returns one row per consumer, with the number of messages represented in its output.
    """
    run_dir = storage.new_run_path(spark, "launch_all")
    logs_dir = f"{run_dir}/logs"
    exports_dir = f"{run_dir}/exports"
    log_batches = split_files_into_batches(
        read_table(spark, data_dir, "motion_log_lines")
    )
    export_batches = split_files_into_batches(
        read_table(spark, data_dir, "weather_csv_lines")
    )

    def write_input_files(batch_index: int) -> None:
        run_concurrently(
            spark,
            lambda: unpack_lines(log_batches[batch_index], logs_dir),
            lambda: unpack_lines(
                export_batches[batch_index], exports_dir, headers=True
            ),
        )

    write_input_files(0)
    deployment = Deployment(
        spark, logs_dir, exports_dir, run_dir, connections=Connections({})
    )
    _send_recordings(
        spark,
        data_dir,
        deployment.motion_topic.publish,
        deployment.weather_topic.publish,
    )
    deployment.start(interval=timedelta(hours=1))
    deployment.stop()
    write_input_files(1)
    deployment.finish()
    return reconcile.count_messages_per_job(deployment.consumers)


def live_clock_windows(
    spark: SparkSession, data_dir: str, window: timedelta = MINUTE
) -> DataFrame:
    """Window both feeds by wall-clock time, using heartbeats to close the windows once the feeds are idle.

    Blocks until the first window has closed. Returns the finalized rows of the activity counts and
    province statistics.
    """
    run_dir = storage.new_run_path(spark, "live_clock_windows")
    [motion_batch], [weather_batch] = (
        Replay(spark, data_dir, feed.table, waves=1, spread=True) for feed in FEEDS
    )
    consumers = Consumers(spark, run_dir, Options(WALL_CLOCK, window, final_only=True))
    jobs = JobGroup(
        [
            consumers.activity_count(motion_batch),
            consumers.province_stats(weather_batch),
        ]
    )
    jobs.start(interval=window / _HEARTBEATS_PER_WINDOW)
    try:
        jobs.wait(until=lambda query: has_closed_first_window(query, window))
    finally:
        jobs.stop()
    counts = consumers.read("activity_count").withColumn(
        "window_end", format_iso_timestamp(col("window_start") + window)
    )
    weather_stats = consumers.read("province_stats").withColumnRenamed(
        "num_lecturas", "messages"
    )
    return union_by_name(
        [
            counts.selectExpr(
                "'motion' AS topic", "window_end", "cnt AS messages", "sensor", "action"
            ),
            weather_stats.withColumn("topic", lit("weather")),
        ]
    )


def external_store_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send both feeds through the configured broker to the search indexes and the document store.

    A system with no address in the session config is dry-run against a directory, which holds its topic or its
    documents keyed by id. Returns the ``connector`` used and the number of documents read back for each output.
    """
    run_dir = storage.new_run_path(spark, "external_store_delivery")
    connections = Connections.from_session(spark)
    motion_topic, weather_topic = (
        connections.topic(spark, feed.name, run_dir) for feed in FEEDS
    )
    _send_recordings(spark, data_dir, motion_topic.append, weather_topic.append)
    sinks = connections.sinks(
        stand_in=lambda output_name: FolderStore(
            spark, f"{run_dir}/documents/{output_name}"
        )
    )
    consumers = Consumers(spark, run_dir, elsewhere=sinks)
    JobGroup(consumers.all_jobs(motion_topic, weather_topic)).finish(
        in_one_batch=not connections.has_broker()
    )
    stores = ((output_name, sink.target) for output_name, sink in sinks.items())
    return union_by_name(
        store.read(spark).selectExpr(
            f"'{output_name}' AS job",
            f"'{store.format}' AS connector",
            "count(*) AS documents",
        )
        for output_name, store in stores
    )


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a schemaless collection of motion messages by declared and undeclared fields.

    Returns one row per search and matching document. The searches cover the watch accelerometer, a missing
    label, a weak link signal, a low battery and the lab tag.
    """
    run_dir = storage.new_run_path(spark, "document_search")
    for batch in Replay(spark, data_dir, MOTION_FEED.table, spread=True):
        job, collection = search.collection_job(batch.stream(), run_dir)
        batch.run([job])
    predicates = {
        "watch": search.field_equals_text("sensor", "watch_accel"),
        "unlabelled": search.is_missing("action"),
        "weak_link": search.is_below("meta.link.rssi", -60),
        "low_battery": search.is_below("battery", 0.5),
        "lab": search.has_element("tags", "lab"),
    }
    return search.search(collection.read(), predicates)


def _every_seventh(usid: Column) -> Column:
    return usid % 7 == 0


def wearer_erasure(
    spark: SparkSession,
    data_dir: str,
    predicate: erasure.WearerPredicate = _every_seventh,
) -> DataFrame:
    """Erase the wearers matching ``predicate`` from all motion outputs and return the updated signal statistics.

    Each row also has its window's stored count and archived message count. Both should equal ``sample_cnt``.
    """
    consumers = Consumers(
        spark, storage.new_run_path(spark, "wearer_erasure"), Options(erasable=True)
    )
    [batch] = Replay(spark, data_dir, MOTION_FEED.table, waves=1, spread=True)
    batch.run([*consumers.motion_jobs(batch), consumers.quarantine(MOTION_FEED, batch)])
    erasure.erase_wearers(consumers, predicate)
    return erasure.read_stats_with_audit_counts(consumers)
