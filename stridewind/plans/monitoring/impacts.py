"""Fall detection based on high-magnitude impacts followed by inactivity.

A late sample can be an impact or fall in an earlier impact's post-impact window, so samples are retained in a
Parquet table sorted by recording rather than in streaming state. Each batch re-evaluates only the impacts in
the blocks it affects, and skips the table scan if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, struct

from stridewind.operators.joins import prepare_lookup, prepare_lookup_with_metrics
from stridewind.operators.running import running_extent
from stridewind.operators.series import assign_blocks
from stridewind.operators.winners import lowest_per_key
from stridewind.plans.motion.samples import (
    SAMPLE,
    SECOND,
    SERIES,
    filter_accelerometers,
    filter_complete_samples,
    drop_nulls,
)
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import AlertTable, AppendTable
from stridewind.storage import materialize

_SAMPLE_KEY = "sensor string, usid bigint, ts bigint"
IMPACT_ALERTS = (
    f"{_SAMPLE_KEY}, magnitude double, after_samples bigint, possible_fall boolean"
)

# Bounds of the post-impact window. The start is delayed to give the wearer time to settle.
SETTLE, WATCH = SECOND // 2, 2 * SECOND
# Blocks span about four seconds, which limits the samples read outside the post-impact window.
_BLOCK_BITS = 32
_BLOCK = [*SERIES, "block"]
# Skew threshold: larger blocks are split across tasks. A typical block has about 130 samples, including overlap.
_FLOODED_SAMPLES = 30_000


def _running_extent_in_task(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Compute :func:`running_extent` with a plain window, for groups that each fit in a single task."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregates = (
        call_function(name, col(value)).over(running_window).alias(name)
        for name in ("count", "min", "max")
    )
    return rows.withColumn(value, struct(*aggregates))


def _with_post_impact_stats(samples: DataFrame) -> DataFrame:
    """Return the ``is_hit`` rows with their post-impact sample count (``after_samples``) and magnitude range (``span``).

    Time is bucketed into cells as long as the post-impact window, so each window covers the tail of one cell and
    the head of the next. Two running aggregates compute those parts, avoiding a range join of impacts to samples.
    If any block is skewed, the aggregates are distributed across the cluster, with the same result.
    """
    window_length = WATCH - SETTLE
    stack_expr = f"""stack(3,
        offset, false, magnitude, NULL,
        offset - {window_length}, false, NULL, magnitude,
        offset + {SETTLE + 1}, true, NULL, NULL) AS (place, asks, tail, head)"""
    rows = samples.selectExpr("*", stack_expr).filter(
        "place >= 0 AND (is_hit OR NOT asks)"
    )
    rows = rows.selectExpr(
        "*",
        f"place div {window_length} AS cell",
        "-place AS backwards",
        "NOT asks AS answers",
    )
    skewed_blocks = (
        samples.groupBy(*_BLOCK).count().filter(col("count") > _FLOODED_SAMPLES)
    )
    extent_fn = _running_extent_in_task if skewed_blocks.isEmpty() else running_extent
    for value_col, order in (
        ("head", ["place", "answers"]),
        ("tail", ["backwards", "asks"]),
    ):
        rows = extent_fn(rows, [*_BLOCK, "cell"], order, value_col)
    span_expr = "greatest(head.max, tail.max) - least(head.min, tail.min) AS span"
    return rows.filter("asks").selectExpr(
        *samples.columns, "head.count + tail.count AS after_samples", span_expr
    )


class ImpactMonitor(BatchSink):
    """Sink that maintains one row in ``alerts`` per accelerometer sample with a magnitude above ``threshold``.

    An impact is a possible fall if at least ``still_samples`` samples follow with a magnitude range below ``still_range``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = 30.0,
        still_range: float = 1.0,
        still_samples: int = 5,
    ):
        self.threshold = threshold
        self.still_range = still_range
        self.still_samples = still_samples
        self.alerts = AlertTable(
            spark, f"{folder}/tables/impact_alerts", IMPACT_ALERTS, SAMPLE
        )
        schema = f"{_SAMPLE_KEY}, msg_id bigint, magnitude double"
        self._samples = AppendTable(
            spark,
            f"{folder}/tables/magnitudes",
            schema,
            cluster_by=["usid", "sensor", "ts"],
        )
        self._hits = AppendTable(spark, f"{folder}/state/hits", _SAMPLE_KEY)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        readings = drop_nulls(
            filter_complete_samples(filter_accelerometers(rows)), *SAMPLE
        ).select(*self._samples.columns)
        self._samples.write(lowest_per_key(readings, SAMPLE, "msg_id"), batch_id)
        new_samples = self._samples.read_batch(batch_id)
        self._hits.write(
            new_samples.filter(col("magnitude") > self.threshold), batch_id
        )
        affected_blocks = (
            assign_blocks(new_samples, "ts", after=WATCH, block_bits=_BLOCK_BITS)
            .select(*_BLOCK)
            .distinct()
        )
        impacts = assign_blocks(self._hits.read(), "ts", block_bits=_BLOCK_BITS).join(
            prepare_lookup(affected_blocks), _BLOCK, "semi"
        )
        self.alerts.write(self._judged(materialize(impacts.distinct())), batch_id)

    def _samples_near(self, impacts: DataFrame) -> DataFrame:
        """Return the samples in or shortly after each block of ``impacts``, deduplicated per block."""
        blocks, usid_range = prepare_lookup_with_metrics(
            impacts.select(*_BLOCK).distinct(), first=F.min("usid"), last=F.max("usid")
        )
        stored_samples = self._samples.read().filter(
            col("usid").between(usid_range["first"], usid_range["last"])
        )
        block_samples = assign_blocks(
            stored_samples, "ts", after=WATCH, block_bits=_BLOCK_BITS
        ).join(blocks, _BLOCK, "semi")
        return lowest_per_key(
            block_samples.select(*_BLOCK, "ts", "offset", "msg_id", "magnitude"),
            [*_BLOCK, "ts"],
            "msg_id",
        )

    def _judged(self, impacts: DataFrame) -> DataFrame:
        """Classify impacts, withdrawing any whose lowest-ID duplicate (which may arrive later) is not an impact."""
        flagged = self._samples_near(impacts).join(
            impacts.withColumn("is_hit", lit(True)), [*_BLOCK, "ts"], "left"
        )
        is_still = (col("after_samples") >= self.still_samples) & (
            col("span") < self.still_range
        )
        status_cols = is_still.alias("possible_fall"), (
            col("magnitude") <= self.threshold
        ).alias("withdrawn")
        return _with_post_impact_stats(materialize(flagged)).select(
            *SAMPLE, "magnitude", "after_samples", *status_cols
        )
