"""Start, stop and restart streaming jobs, each with its own checkpoint."""

from __future__ import annotations

import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from stridewind import storage
from stridewind.functions.clock import format_duration
from stridewind.operators.sizing import estimate_task_count
from stridewind.sinks.base import Sink
from stridewind.streaming.closing import Heartbeats

log = logging.getLogger(__name__)

# How long a graceful stop waits for in-flight batches.
DEFAULT_TIMEOUT = timedelta(minutes=30)
_FINAL_PROGRESS_TIMEOUT_SECONDS = 60

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Defaults that the session config can override: RocksDB state with changelog checkpointing,
# a timestamp type that supports Parquet statistics, and no variant shredding.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.inferShreddingSchema": "false",
}

# Hadoop's local file system already writes checksums, and its default rename spawns a process on every call.
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_MANAGER,
}

_settings_lock = threading.Lock()


class JobFailed(RuntimeError):
    """Raised when a streaming job fails or its watermark drops late rows."""

    def __init__(self, job: str, reason: object):
        super().__init__(f"job {job} failed: {reason}")
        self.job = job


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set any unset config keys. A query copies the config on start, so they can then be unset again."""
    with _settings_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


@contextmanager
def _scale_shuffle_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase the session's shuffle partitions if there are too few for the given row count."""
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(int(original_partitions), estimate_task_count(rows)),
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


@dataclass(frozen=True)
class Job:
    """A streaming DataFrame, its sink, and the base directory for its checkpoint.

    For a job with a backlog, set ``batch_rows`` to the estimated number of rows shuffled per batch, so that a new
    checkpoint is created with enough shuffle partitions.
    """

    name: str
    rows: DataFrame
    sink: Sink
    folder: str
    mode: str = "append"
    ticks: Heartbeats | None = None
    settings: dict[str, str] | None = None
    batch_rows: int = 0

    def has_watermark(self) -> bool:
        """Return whether the query has an event-time watermark, which lets Spark drop late rows."""
        return (
            "EventTimeWatermark" in self.rows._jdf.queryExecution().logical().toString()
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. Accepts the arguments of ``DataStreamWriter.trigger``."""
        spark = self.rows.sparkSession
        settings = {
            _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
            **_STREAM_DEFAULTS,
        }
        if storage.uri(spark, self.folder).startswith("file:"):
            settings |= _LOCAL_DISK_DEFAULTS
        writer = self.sink.attach(self.rows).outputMode(self.mode).trigger(**trigger)
        with _temporary_defaults(
            spark, settings | (self.settings or {})
        ), _scale_shuffle_partitions(spark, self.batch_rows):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoints/{self.name}"
            ).start()


class _DroppedRowsListener(StreamingQueryListener):
    """Counts rows dropped by the watermark per query run, since a query only retains its recent progress."""

    def __init__(self, spark: SparkSession):
        self.by_run: Counter[str] = Counter()
        self._spark = spark
        self._ended: set[str] = set()
        self._changed = threading.Condition()
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        dropped_count = sum(
            state.numRowsDroppedByWatermark for state in event.progress.stateOperators
        )
        self.by_run[str(event.progress.runId)] += dropped_count

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def close(self, run_ids: Iterable[str]) -> None:
        """Wait for the final events of the given terminated runs, then remove the listener."""
        with self._changed:
            self._changed.wait_for(
                partial(self._ended.issuperset, list(run_ids)),
                _FINAL_PROGRESS_TIMEOUT_SECONDS,
            )
        self._spark.streams.removeListener(self)


class JobGroup:
    """Runs jobs concurrently. If one fails, all are stopped and :class:`JobFailed` is raised."""

    def __init__(self, jobs: Iterable[Job]):
        self.jobs = list(jobs)
        self.queries: dict[str, StreamingQuery] = {}
        self._interrupted: set[str] = set()
        self._listener: _DroppedRowsListener | None = None
        self._dropped: Counter[str] = Counter()

    def start(self, interval: timedelta = timedelta(seconds=5)) -> None:
        """Run the jobs in the background, triggering a batch every ``interval``, until :meth:`stop` is called."""
        self._refuse_after_end()
        self._start(processingTime=format_duration(interval))

    def drain(self) -> None:
        """Process all available input, then stop."""
        self._refuse_after_end()
        self._run_available()

    def finish(self, in_one_batch: bool = False) -> None:
        """Process the remaining input and flush any open windows.

        The end-of-input marker must not be processed ahead of any message, so it needs a separate run.
        Set ``in_one_batch`` to skip that run if the sources are known to deliver all their data in one batch.
        """
        heartbeat_group = JobGroup(job for job in self.jobs if job.ticks)
        if not in_one_batch:
            self._run_available()
        for job in heartbeat_group.jobs:
            job.ticks.end_input()
        (self if in_one_batch else heartbeat_group)._run_available()

    def wait(
        self,
        timeout: timedelta | None = None,
        until: Callable[[StreamingQuery], bool] | None = None,
    ) -> None:
        """Block until every query has stopped or satisfies ``until``, or the timeout expires."""
        deadline = time.monotonic() + (
            float("inf") if timeout is None else timeout.total_seconds()
        )
        while time.monotonic() < deadline:
            pending = [
                query
                for query in self.queries.values()
                if query.isActive and not (until and until(query))
            ]
            if not pending:
                break
            try:
                pending[0].awaitTermination(0.2)
            except StreamingQueryException:
                break
            self.check()
        self.check()

    def is_running(self) -> bool:
        """Return whether any job is active."""
        return any(query.isActive for query in self.queries.values())

    def check(self) -> None:
        """Raise :class:`JobFailed` if a job has failed or its watermark has dropped late rows."""
        self._raise_errors()
        if not self.is_running():
            self._halt()
        for name, query in self.queries.items():
            if dropped_count := self._dropped[query.runId]:
                self._halt()
                raise JobFailed(
                    name,
                    f"{dropped_count} groups of rows came after their window had closed; allow more lateness",
                )

    def stop(self, patience: timedelta = DEFAULT_TIMEOUT) -> None:
        """Stop all jobs gracefully, waiting up to ``patience`` for in-flight batches to complete."""
        deadline = time.monotonic() + patience.total_seconds()
        last_batch_ids = {
            name: self._last_batch(query) for name, query in self.queries.items()
        }
        while time.monotonic() < deadline and self.is_running():
            for name, query in self.queries.items():
                is_idle = (
                    not query.status["isTriggerActive"]
                    and last_batch_ids[name] is not None
                )
                if is_idle or self._last_batch(query) != last_batch_ids[name]:
                    self._interrupt(name)
            self._raise_errors()
            time.sleep(0.05)
        self._halt()
        self.check()

    @staticmethod
    def _last_batch(query: StreamingQuery) -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    def _run_available(self) -> None:
        self._start(availableNow=True)
        try:
            self.wait()
        finally:
            self._halt()

    def _start(self, **trigger) -> None:
        if self.is_running():
            raise RuntimeError("the jobs are running already")
        self._halt()
        self.queries, self._interrupted = {}, set()
        if any(job.has_watermark() for job in self.jobs):
            self._listener = _DroppedRowsListener(self.jobs[0].rows.sparkSession)
            self._dropped = self._listener.by_run
        for job in self.jobs:
            try:
                self.queries[job.name] = job.start(**trigger)
            except Exception as error:
                self._halt()
                raise JobFailed(job.name, error) from error
            log.info("started %s", job.name)

    def _refuse_after_end(self) -> None:
        for job in self.jobs:
            if job.ticks and job.ticks.input_has_ended():
                raise JobFailed(
                    job.name, "its input has ended, so it can only be finished"
                )

    def _raise_errors(self) -> None:
        for name, query in self.queries.items():
            if name not in self._interrupted and (error := query.exception()):
                self._halt()
                raise JobFailed(name, error) from error

    def _interrupt(self, name: str) -> None:
        """Stop a job immediately. An interrupted batch is not treated as a failure, as it is retried on restart."""
        if self.queries[name].isActive:
            self._interrupted.add(name)
            self.queries[name].stop()

    def _halt(self) -> None:
        for name, query in self.queries.items():
            self._interrupt(name)
            # If the query has just terminated on its own, this blocks until it releases its checkpoint.
            query.stop()
        if self._listener:
            self._listener.close(query.runId for query in self.queries.values())
            self._listener = None
