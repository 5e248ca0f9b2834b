"""Manage the lifecycle of both feeds and all their consumers as a single deployment."""

from __future__ import annotations

import math
import time
import uuid
from datetime import timedelta

from pyspark.sql import SparkSession

from stridewind import storage
from stridewind.plans.core.connections import Connections
from stridewind.plans.core.consumers import Consumers, Options
from stridewind.plans.ingest.watching import (
    FeedOptions,
    motion_feed_job,
    weather_feed_job,
)
from stridewind.sources.feeds import MOTION_FEED, WEATHER_FEED
from stridewind.sources.text_files import require_input
from stridewind.streaming.closing import WALL_CLOCK
from stridewind.streaming.jobs import DEFAULT_TIMEOUT, JobGroup


class Deployment:
    """Watches the motion log and weather export folders and keeps the six outputs up to date.

    Topics, tables and checkpoints are stored under ``folder``, unless the session configures external systems.
    A new deployment on the same folder resumes where the previous one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        motion_logs: str,
        weather_exports: str,
        folder: str,
        options: Options = Options(WALL_CLOCK),
        feed_options: FeedOptions = FeedOptions(),
        connections: Connections | None = None,
    ):
        require_input(spark, motion_logs)
        require_input(spark, weather_exports)
        connections = connections or Connections.from_session(spark)
        self.motion_topic = connections.topic(
            spark, MOTION_FEED.name, folder, feed_options.batch_bytes
        )
        self.weather_topic = connections.topic(
            spark, WEATHER_FEED.name, folder, feed_options.batch_bytes
        )
        self.consumers = Consumers(spark, folder, options, connections.sinks())
        self._feeds = [
            motion_feed_job(
                spark, motion_logs, self.motion_topic, folder, feed_options
            ),
            weather_feed_job(
                spark, weather_exports, self.weather_topic, folder, feed_options
            ),
        ]
        self._readers = self.consumers.all_jobs(self.motion_topic, self.weather_topic)
        self.jobs = JobGroup([*self._feeds, *self._readers])
        self._is_paced = (
            feed_options.batch_bytes is not None or connections.has_broker()
        )
        self._earlier_requests: set[str] = set()

    def start(self, interval: timedelta = timedelta(seconds=5)) -> None:
        """Run all jobs in the background."""
        self._earlier_requests = self._stop_requests()
        self.jobs.start(interval)

    def wait(self, timeout: timedelta | None = None) -> None:
        """Block until a stop request or ``timeout``. If a job fails, stop the others and raise ``JobFailed``."""
        deadline = time.monotonic() + (
            math.inf if timeout is None else timeout.total_seconds()
        )
        while self.jobs.is_running() and time.monotonic() < deadline:
            if self._stop_requests() - self._earlier_requests:
                break
            self.jobs.wait(timedelta(seconds=1))
        self.jobs.check()

    @staticmethod
    def request_stop(spark: SparkSession, folder: str) -> None:
        """Signal the deployment running on ``folder`` to return from :meth:`wait`. Works from any process."""
        storage.make_folder(spark, f"{folder}/stop_requests/{uuid.uuid4().hex}")

    def stop(self, patience: timedelta = DEFAULT_TIMEOUT) -> None:
        """Stop all jobs gracefully between batches, or mid-batch once the ``patience`` timeout expires.

        Open windows are preserved in their checkpoints.
        """
        self.jobs.stop(patience)

    def catch_up(self) -> None:
        """Process all available files and return. Intended for scheduled runs."""
        self.stop()
        JobGroup(self._feeds).drain()
        JobGroup(self._readers).drain()

    def finish(self) -> None:
        """Process the remaining files and flush all open windows. The deployment cannot be resumed afterwards."""
        self.stop()
        JobGroup(self._feeds).drain()
        JobGroup(self._readers).finish(in_one_batch=not self._is_paced)

    def _stop_requests(self) -> set[str]:
        return set(
            storage.list_folder(
                self.consumers.spark, f"{self.consumers.folder}/stop_requests"
            )
        )
