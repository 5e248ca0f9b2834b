"""Advance the watermark to close windows when a stream is idle or has ended.

Spark emits a window's final row once the watermark passes its end, but the watermark only advances when
rows arrive. Ticks (timestamp-only rows) are therefore unioned into the stream: heartbeats while the
feed is idle, and a final end-of-input marker.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from stridewind.functions.clock import format_duration
from stridewind.sinks.tables import AppendTable


@dataclass(frozen=True)
class Clock:
    """The source of ``arrival_ts``: processing time if ``live``, otherwise the timestamp recorded on the topic.

    Recorded timestamps can be out of order. ``lateness`` is the watermark delay before a window closes;
    if it is ``None``, windows stay open until the input ends.
    """

    live: bool = False
    lateness: timedelta | None = None

    @property
    def can_be_late(self) -> bool:
        """Whether a message can arrive after its window has closed."""
        return not self.live and self.lateness is not None

    def stamp(self, messages: DataFrame) -> DataFrame:
        return (
            messages.withColumn("arrival_ts", current_timestamp())
            if self.live
            else messages
        )

    def watermark(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.lateness is None
            else df.withWatermark("arrival_ts", format_duration(self.lateness))
        )


RECORDED_CLOCK = Clock()
WALL_CLOCK = Clock(live=True, lateness=timedelta(0))

_MAX_TIMESTAMP_SQL = "TIMESTAMP '9999-12-31 00:00:00Z'"
_UNBOUNDED_DELAY = timedelta(days=365_000)


def message_count(df: DataFrame) -> Column:
    """Return an aggregate that counts rows, excluding ticks. Callers should drop groups with a zero count."""
    return count("*") - count("_tick") if "_tick" in df.columns else count("*")


def has_closed_first_window(query: StreamingQuery, length: timedelta) -> bool:
    """Return whether a running query has emitted the window containing its first batch."""
    stats = [
        progress.eventTime
        for progress in query.recentProgress
        if "max" in progress.eventTime
    ]
    if not stats:
        return False
    first_ts, watermark = (
        datetime.fromisoformat(ts).timestamp()
        for ts in (stats[0]["max"], stats[-1]["watermark"])
    )
    return watermark // length.total_seconds() > first_ts // length.total_seconds()


class Heartbeats:
    """Generates the ticks for one job and persists its end-of-input marker at ``path``."""

    def __init__(self, spark: SparkSession, path: str, clock: Clock):
        self.spark = spark
        self.clock = clock
        self._end = AppendTable(spark, path, "arrival_ts timestamp", max_layers=None)

    def beside(self, df: DataFrame) -> DataFrame:
        """Union the stream with its ticks."""
        ticks = self._end.stream()
        if self.clock.live:
            rate_df = (
                self.spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
            ticks = ticks.unionByName(self.clock.stamp(rate_df).select("arrival_ts"))
        return df.unionByName(
            ticks.withColumn("_tick", lit(True)), allowMissingColumns=True
        )

    def mixed_into(self, df: DataFrame) -> DataFrame:
        """Add ticks and a watermark to the stream, preparing it for a windowed aggregation in append mode."""
        lateness = (
            _UNBOUNDED_DELAY if self.clock.lateness is None else self.clock.lateness
        )
        return self.beside(df).withWatermark("arrival_ts", format_duration(lateness))

    def end_input(self) -> None:
        """Write the end-of-input marker, so that the next batch closes every window."""
        self._end.write(self.spark.sql(f"SELECT {_MAX_TIMESTAMP_SQL} AS arrival_ts"), 0)

    def input_has_ended(self) -> bool:
        return not self._end.is_new()
