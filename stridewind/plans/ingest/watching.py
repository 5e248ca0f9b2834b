"""Streaming jobs that ingest files as they arrive, reading each file only once.

Files must be created atomically, for example by renaming them into place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from stridewind.plans.ingest.motion_logs import (
    accepted_samples,
    serialise_samples,
    parse_scanned_samples,
)
from stridewind.plans.ingest.weather_exports import (
    DEFAULT_FORMAT,
    ExportFormat,
    serialise_readings,
    parse_scanned_readings,
)
from stridewind.schemas import SENSOR_FOLDERS
from stridewind.sinks.base import BatchSink, Sink
from stridewind.sinks.tables import AppendTable
from stridewind.sources.text_files import HiddenFileMonitor, stream_lines
from stridewind.sources.topics import Topic
from stridewind.streaming.jobs import Job


@dataclass(frozen=True)
class FeedOptions:
    """Feed settings. ``row_cap`` limits the total rows across all runs; ``batch_bytes`` rate-limits a backlog."""

    row_cap: int | None = None
    batch_bytes: int | None = None
    export_format: ExportFormat = DEFAULT_FORMAT


@dataclass(frozen=True)
class _Publisher(BatchSink):
    """Sink that publishes ``to_payloads(lines, cap)`` for each micro-batch, tagged by batch ID for idempotency."""

    to_payloads: Callable[[DataFrame, int | None], DataFrame]
    topic: Topic
    row_cap: int | None
    ledger_path: str
    hidden: HiddenFileMonitor

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hidden.warn()
        self.topic.publish(
            self.to_payloads(batch_df, self._allowance(batch_df, batch_id)),
            f"feed{batch_id}",
        )

    def _allowance(self, lines: DataFrame, batch_id: int) -> int | None:
        """Return the row quota remaining after earlier batches. A retried batch gets the same value."""
        if self.row_cap is None:
            return None
        batch_counts = AppendTable(
            lines.sparkSession, self.ledger_path, "offered bigint"
        )
        batch_counts.write(
            self.to_payloads(lines, None).agg(count("*").alias("offered")), batch_id
        )
        prior_row_count = (
            batch_counts.read_before(batch_id).agg(F.sum("offered")).first()[0]
        )
        return max(self.row_cap - (prior_row_count or 0), 0)


def motion_feed_job(
    spark: SparkSession,
    root: str,
    topic: Topic,
    folder: str,
    options: FeedOptions = FeedOptions(),
) -> Job:
    """Build a job that publishes the accepted lines from the sensor folders under ``root``."""

    def to_payloads(lines: DataFrame, cap: int | None) -> DataFrame:
        return serialise_samples(parse_scanned_samples(lines, cap))

    lines = stream_lines(spark, root, SENSOR_FOLDERS, batch_bytes=options.batch_bytes)
    hidden_file_monitor = HiddenFileMonitor(spark, root, SENSOR_FOLDERS)
    publisher = _Publisher(
        to_payloads,
        topic,
        options.row_cap,
        f"{folder}/state/motion_feed",
        hidden_file_monitor,
    )
    return Job("motion_feed", lines, publisher, folder)


def weather_feed_job(
    spark: SparkSession,
    root: str,
    topic: Topic,
    folder: str,
    options: FeedOptions = FeedOptions(),
) -> Job:
    """Build a job that publishes the readings from the exports under ``root``."""

    def to_payloads(lines: DataFrame, cap: int | None) -> DataFrame:
        return serialise_readings(
            parse_scanned_readings(lines, cap, options.export_format)
        )

    lines = stream_lines(
        spark, root, scan=options.export_format.scan, batch_bytes=options.batch_bytes
    )
    hidden_file_monitor = HiddenFileMonitor(spark, root)
    publisher = _Publisher(
        to_payloads,
        topic,
        options.row_cap,
        f"{folder}/state/weather_feed",
        hidden_file_monitor,
    )
    return Job("weather_feed", lines, publisher, folder)


def motion_load_job(spark: SparkSession, root: str, table: Sink, folder: str) -> Job:
    """Build a job that appends accepted sensor log lines to a table and counts them for :func:`rows_per_batch`."""
    samples = accepted_samples(stream_lines(spark, root, SENSOR_FOLDERS))
    return Job(
        "motion_load",
        samples.observe("ingested", count("*").alias("rows")),
        table,
        folder,
    )


def rows_per_batch(query: StreamingQuery) -> dict[int, int]:
    """Return the number of rows ingested by each recent batch of a :func:`motion_load_job`."""
    reports = (
        progress
        for progress in query.recentProgress
        if "ingested" in progress.observedMetrics
    )
    return {
        progress.batchId: progress.observedMetrics["ingested"]["rows"]
        for progress in reports
    }
