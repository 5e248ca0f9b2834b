"""The six consumers of the motion and weather topics, with their quarantine jobs and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from stridewind import schemas, storage
from stridewind.functions.clock import MINUTE, format_iso_timestamp
from stridewind.plans.core import archive, windows
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import AppendTable, FileTable, KeyedTable
from stridewind.sources.feeds import MOTION_FEED, QUARANTINE, WEATHER_FEED, Feed
from stridewind.sources.topics import MessageSource
from stridewind.streaming.closing import RECORDED_CLOCK, Clock, Heartbeats
from stridewind.streaming.jobs import Job
from stridewind.streaming.rollup import WATERMARK_SCHEMA, ClosedWindowRollup, Rollup

OUTPUT_SCHEMAS = {
    "motion_raw": schemas.MOTION_SCHEMA,
    "activity_count": windows.ACTIVITY_COUNT_SCHEMA,
    "signal_stats": windows.SIGNAL_STATS_SCHEMA,
    "motion_archive": archive.ARCHIVE_SCHEMA,
    "weather_raw": f"{schemas.WEATHER}, ts string",
    "province_stats": windows.PROVINCE_STATS_SCHEMA,
    "motion_quarantine": QUARANTINE,
    "weather_quarantine": QUARANTINE,
}

# SQL expression for the number of source messages represented by one row of each output.
MESSAGES_PER_ROW = {
    "motion_raw": "1",
    "activity_count": "cnt",
    "signal_stats": "sample_cnt",
    "motion_archive": "1",
    "weather_raw": "1",
    "province_stats": "num_lecturas",
}

_KEYS = {
    "activity_count": windows.WINDOW_KEYS,
    "signal_stats": windows.WINDOW_KEYS,
    "province_stats": ["provincia", "window_end"],
}

# Maximum time a query may spend reading a keyed table during concurrent writes.
_MAX_READ_DURATION = timedelta(minutes=10)
# Maximum tolerated backward adjustment of the wall clock.
_MAX_CLOCK_SKEW = timedelta(hours=1)


@dataclass(frozen=True)
class Options:
    """Consumer options for time semantics and malformed message handling.

    With ``final_only``, motion windows are written once, when they close; otherwise they are upserted
    as data arrives. With ``strict``, an undecodable message fails the job instead of being skipped.
    With ``erasable``, all outputs and state are stored in tables that support deleting a wearer's data.
    """

    clock: Clock = RECORDED_CLOCK
    window: timedelta = MINUTE
    final_only: bool = False
    strict: bool = False
    erasable: bool = False


class Consumers:
    """Builds the consumer jobs, with their checkpoints and tables under ``folder``.

    ``elsewhere`` maps output names to sinks that override the default tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: Options = Options(),
        elsewhere: Mapping[str, BatchSink] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.options = options
        self.tables = {name: self._table(name) for name in OUTPUT_SCHEMAS}
        self.summaries = {
            agg.name: AppendTable(
                spark,
                f"{folder}/state/{agg.name}_summaries",
                agg.layout,
                cluster_by=agg.keys,
            )
            for agg in (windows.COUNTS, windows.SIGNALS, windows.PROVINCES)
        }
        self._sinks = {**self.tables, **(elsewhere or {})}

    @classmethod
    def found_in(cls, spark: SparkSession, folder: str) -> Consumers:
        """Open an existing deployment's outputs in ``folder``, detecting whether they are erasable."""
        raw_path = f"{folder}/tables/motion_raw"
        erasable = storage.exists(spark, raw_path) and not storage.exists(
            spark, f"{raw_path}/_spark_metadata"
        )
        return cls(spark, folder, Options(erasable=erasable))

    def motion_jobs(self, topic: MessageSource) -> list[Job]:
        """Build the four consumer jobs for the motion topic."""
        builders = (
            self.motion_raw,
            self.activity_count,
            self.signal_stats,
            self.motion_archive,
        )
        return [build(topic) for build in builders]

    def weather_jobs(self, topic: MessageSource) -> list[Job]:
        """Build the two consumer jobs for the weather topic."""
        return [self.weather_raw(topic), self.province_stats(topic)]

    def all_jobs(self, motion: MessageSource, weather: MessageSource) -> list[Job]:
        """Build all six consumer jobs, plus a quarantine job for each topic whose raw job does not store rejects."""
        topics = ((MOTION_FEED, motion), (WEATHER_FEED, weather))
        quarantine_jobs = (
            self.quarantine(feed, topic)
            for feed, topic in topics
            if not self._raw_keeps_rejects(feed)
        )
        return [
            *self.motion_jobs(motion),
            *self.weather_jobs(weather),
            *quarantine_jobs,
        ]

    def quarantine(self, feed: Feed, topic: MessageSource) -> Job:
        """Quarantine the messages that the other jobs skip. One such job serves all consumers of a topic."""
        return self._job(f"{feed.name}_quarantine", feed.rejects(topic.stream()))

    def motion_raw(self, topic: MessageSource) -> Job:
        """Append every decoded sample, writing undecodable messages to a quarantine partition in the same pass."""
        return self._job("motion_raw", self._raw(MOTION_FEED, topic))

    def motion_archive(self, topic: MessageSource) -> Job:
        """Append every message, decodable or not, partitioned by arrival date."""
        return self._job(
            "motion_archive",
            archive.as_archived(self.options.clock.stamp(topic.stream())),
        )

    def activity_count(self, topic: MessageSource) -> Job:
        """Maintain message counts per sensor, activity and window."""
        options = self.options
        samples_df = self._decoded(MOTION_FEED, topic).select(
            "msg_id", "sensor", "action", "usid", "arrival_ts"
        )
        if options.final_only:
            return self._closing_job(windows.COUNTS, samples_df)
        if options.clock.can_be_late or options.erasable:
            return self._rollup_job(windows.COUNTS, samples_df)
        counts_df = windows.activity_counts(
            options.clock.watermark(samples_df), options.window
        )
        return self._job("activity_count", counts_df, mode="update")

    def signal_stats(self, topic: MessageSource) -> Job:
        """Maintain signal statistics per sensor, activity and window."""
        build = self._closing_job if self.options.final_only else self._rollup_job
        return build(windows.SIGNALS, self._decoded(MOTION_FEED, topic))

    def weather_raw(self, topic: MessageSource) -> Job:
        """Append weather readings like :meth:`motion_raw`, adding the clock's timestamp as an ISO string."""
        timestamp = (
            current_timestamp() if self.options.clock.live else col("arrival_ts")
        )
        return self._job(
            "weather_raw",
            self._raw(WEATHER_FEED, topic).withColumn(
                "ts", format_iso_timestamp(timestamp)
            ),
        )

    def province_stats(self, topic: MessageSource) -> Job:
        """Write per-province statistics for each window once it has closed."""
        return self._closing_job(windows.PROVINCES, self._decoded(WEATHER_FEED, topic))

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named output."""
        table = self.tables[name]
        is_quarantine = name.endswith("_quarantine")
        if (
            is_quarantine
            and isinstance(table, FileTable)
            and not storage.exists(self.spark, table.path)
        ):
            table = self.tables[name.replace("_quarantine", "_raw")]
        df = table.read()
        if "quarantined" in df.columns:
            df = df.filter(col("quarantined") == is_quarantine)
        return df.select(*StructType.fromDDL(OUTPUT_SCHEMAS[name]).names)

    def late_rows(self, name: str) -> AppendTable:
        """Return the table of late-arriving messages that caused an output to rewrite a window."""
        return AppendTable(
            self.spark,
            f"{self.folder}/tables/{name}_late",
            "msg_id bigint, arrival_ts timestamp",
        )

    def create_views(self) -> None:
        """Register each output's current contents as a Spark SQL temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)
        for name in self.summaries:
            self.late_rows(name).read().createOrReplaceTempView(f"{name}_late")

    def _table(self, name: str) -> FileTable | AppendTable:
        path = f"{self.folder}/tables/{name}"
        schema = OUTPUT_SCHEMAS[name]
        partition_cols = ["arrival_date"] if name == "motion_archive" else []
        if name in _KEYS:
            return KeyedTable(
                self.spark, path, schema, _KEYS[name], retention=_MAX_READ_DURATION
            )
        if self.options.erasable:
            return AppendTable(self.spark, path, schema, retention=_MAX_READ_DURATION)
        if name.endswith("_raw"):
            return FileTable(
                self.spark,
                path,
                f"{schema}, {QUARANTINE}, quarantined boolean",
                ["quarantined"],
            )
        return FileTable(self.spark, path, schema, partition_cols)

    def _raw_keeps_rejects(self, feed: Feed) -> bool:
        return isinstance(self._sinks[f"{feed.name}_raw"], FileTable)

    def _raw(self, feed: Feed, topic: MessageSource) -> DataFrame:
        decode = feed.decode_or_reject if self._raw_keeps_rejects(feed) else feed.decode
        return decode(topic.stream(), self.options.strict)

    def _decoded(self, feed: Feed, topic: MessageSource) -> DataFrame:
        return feed.decode(
            self.options.clock.stamp(topic.stream()), self.options.strict
        ).drop("payload")

    def _job(self, name: str, df: DataFrame, **job_kwargs) -> Job:
        return Job(name, df, self._sinks[name], self.folder, **job_kwargs)

    def _steps(self, agg: windows.Aggregate) -> tuple:
        summarise = partial(agg.summarise, length=self.options.window)
        return summarise, self.summaries[agg.name], agg.pool, self._sinks[agg.name]

    def _rollup_job(self, agg: windows.Aggregate, df: DataFrame) -> Job:
        horizon = (
            _MAX_CLOCK_SKEW
            if self.options.clock.live and not self.options.erasable
            else None
        )
        rollup = Rollup(
            *self._steps(agg),
            needs=lambda updates_df: updates_df.select(*agg.keys),
            horizon=horizon,
        )
        return Job(agg.name, df, rollup, self.folder)

    def _closing_job(self, agg: windows.Aggregate, df: DataFrame) -> Job:
        """Build a job that emits closed windows, using Spark's watermark unless it could drop late rows."""
        clock = self.options.clock
        window = self.options.window
        state_prefix = f"{self.folder}/state/{agg.name}"
        heartbeats = Heartbeats(self.spark, f"{state_prefix}_end", clock)
        if not clock.can_be_late:
            return self._job(
                agg.name,
                agg.direct(heartbeats.mixed_into(df), window),
                ticks=heartbeats,
            )
        watermark_table = AppendTable(
            self.spark, f"{state_prefix}_closed", WATERMARK_SCHEMA
        )
        late_rows_table = self.late_rows(agg.name)
        rollup = ClosedWindowRollup(
            *self._steps(agg),
            agg.keys,
            window,
            clock.lateness,
            watermark_table,
            late_rows_table,
        )
        return Job(
            agg.name, heartbeats.beside(df), rollup, self.folder, ticks=heartbeats
        )
