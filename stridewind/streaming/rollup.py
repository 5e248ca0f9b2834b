"""Incremental two-stage aggregation that stays correct with arbitrarily late data.

Exact distinct counts and running totals need two chained aggregations, which Spark does not support in
update mode, and watermarks drop late rows. Instead, each batch is stored as small partial aggregates
(summaries), and only the affected results are recomputed from the stored summaries and upserted.

Every step reads from persisted data, so a batch that fails between two writes can safely be retried.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from stridewind import storage
from stridewind.functions.clock import to_microseconds
from stridewind.operators.joins import null_safe_join, prepare_lookup_with_metrics
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import AppendTable

log = logging.getLogger(__name__)

WATERMARK_SCHEMA = "closed_up_to bigint"
_MAX_PUSHDOWN_RANGES = 16


def _timestamp_literal(since_epoch: int) -> Column:
    return timestamp_micros(lit(since_epoch))


def _build_range_filter(window_starts: Iterable[int]) -> Column:
    """Build a pushdown filter that covers the window starts with a few ranges, skipping the largest gaps."""
    window_starts = sorted(window_starts)
    gaps = sorted(
        sorted(pairwise(window_starts), key=lambda gap: gap[0] - gap[1])[
            : _MAX_PUSHDOWN_RANGES - 1
        ]
    )
    bounds = [
        window_starts[0],
        *(bound for gap in gaps for bound in gap),
        window_starts[-1],
    ]
    predicates = (
        col("window_start").between(*map(_timestamp_literal, interval))
        for interval in zip(bounds[::2], bounds[1::2])
    )
    return reduce(operator.or_, predicates)


def get_matching_summaries(summaries_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join the stored summaries on all columns of ``keys_df``, which must include ``window_start``."""
    lookup_df, metrics = prepare_lookup_with_metrics(
        keys_df.distinct(), starts=collect_set(unix_micros("window_start"))
    )
    if not metrics["count"]:
        return summaries_df.limit(0)
    return null_safe_join(
        summaries_df.filter(_build_range_filter(metrics["starts"])),
        lookup_df,
        keys_df.columns,
        "semi",
    )


@dataclass(frozen=True)
class Rollup(BatchSink):
    """Stores each batch's summaries and upserts the aggregates they affect.

    ``summarise(df)`` returns summaries by ``window_start``, and ``refresh(stored_df)`` returns the rows to upsert.
    ``stored_df`` contains the current batch's summaries, flagged ``fresh``, plus earlier ones matching the keys from
    ``needs(current_df)``. Set ``horizon`` to expire older summaries, but only if no batch can contain data more
    than ``horizon`` older than the previous batch.
    """

    summarise: Callable[[DataFrame], DataFrame]
    summaries: AppendTable
    refresh: Callable[[DataFrame], DataFrame]
    target: BatchSink
    needs: Callable[[DataFrame], DataFrame] = lambda current_df: current_df.select(
        "window_start"
    )
    horizon: timedelta | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        summaries_df, metrics = storage.observe_metrics(
            self.summarise(df), first=F.min(unix_micros("window_start"))
        )
        self.summaries.write(summaries_df, batch_id)
        current_df = self.summaries.read_batch(batch_id)
        stored_df = current_df.withColumn("fresh", lit(True))
        if not self.summaries.starts_with(batch_id):
            previous_df = get_matching_summaries(
                self.summaries.read_before(batch_id), self.needs(current_df)
            )
            stored_df = stored_df.unionByName(
                previous_df.withColumn("fresh", lit(False))
            )
        self.target.write(self.refresh(stored_df), batch_id)
        if self.horizon is not None and metrics.get["first"] is not None:
            self.summaries.keep_only(
                col("window_start")
                >= _timestamp_literal(
                    metrics.get["first"] - to_microseconds(self.horizon)
                )
            )


@dataclass(frozen=True)
class ClosedWindowRollup(BatchSink):
    """Writes each window once the watermark (the latest ``arrival_ts`` minus ``lateness``) reaches its end.

    Summaries must include ``last_arrival``, and ``pool`` merges them into one row per combination of ``keys``.
    Rows for an already closed window are not dropped: they are recorded in ``late_rows`` and the window is rewritten.
    """

    summarise: Callable[[DataFrame], DataFrame]
    summaries: AppendTable
    pool: Callable[[DataFrame], DataFrame]
    target: BatchSink
    keys: Sequence[str]
    window: timedelta
    lateness: timedelta
    closing_times: AppendTable
    late_rows: AppendTable

    def write(self, df: DataFrame, batch_id: int) -> None:
        arrival_micros = unix_micros("last_arrival")
        window_start = col("window_start")
        summaries_df, metrics = storage.observe_metrics(
            self.summarise(df),
            oldest=F.min(arrival_micros),
            newest=F.max(arrival_micros),
        )
        self.summaries.write(summaries_df, batch_id)
        if not metrics.get["count"]:
            return
        previous_watermark = self._closed_before(batch_id)
        stored_df = self.summaries.read()
        watermark = (
            (metrics.get["newest"] - to_microseconds(self.lateness))
            // to_microseconds(self.window)
            * to_microseconds(self.window)
        )
        closed_df = stored_df.filter(window_start < _timestamp_literal(watermark))
        if previous_watermark is not None:
            closed_df = closed_df.filter(
                window_start >= _timestamp_literal(previous_watermark)
            )
            if metrics.get["oldest"] < previous_watermark:
                self._set_aside(
                    df.filter(
                        col("arrival_ts") < _timestamp_literal(previous_watermark)
                    ),
                    batch_id,
                )
                reopened_df = self.summaries.read_batch(batch_id).filter(
                    window_start < _timestamp_literal(previous_watermark)
                )
                closed_df = closed_df.unionByName(
                    get_matching_summaries(stored_df, reopened_df.select(*self.keys))
                )
        self.target.write(self.pool(closed_df), batch_id)
        if previous_watermark is None or watermark > previous_watermark:
            self.closing_times.write(
                df.sparkSession.sql(f"SELECT {watermark}L AS closed_up_to"), batch_id
            )

    def _closed_before(self, batch_id: int) -> int | None:
        if self.closing_times.starts_with(batch_id):
            return None
        return (
            self.closing_times.read_before(batch_id)
            .agg(F.max("closed_up_to"))
            .first()[0]
        )

    def _set_aside(self, late_df: DataFrame, batch_id: int) -> None:
        late_df, metrics = storage.observe_metrics(late_df)
        self.late_rows.write(late_df, batch_id)
        log.warning(
            "%d rows revised windows that had closed; they are in %s",
            metrics.get["count"],
            self.late_rows.path,
        )
