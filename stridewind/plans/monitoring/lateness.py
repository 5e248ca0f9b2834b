"""Per-minute activity counts with a grace period and a side table for late rows.

A watermark would drop late rows and make lateness depend on batch boundaries. Instead, each minute closes at the
first message, in topic order, that arrived at least ``grace`` minutes after the minute ended. That message can be
found from the first message ID of each minute, so the rows themselves never need sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, unix_micros

from stridewind import schemas, storage
from stridewind.functions.clock import MINUTE, arrival_minute, to_microseconds
from stridewind.functions.numbers import floor_divide
from stridewind.operators.joins import prepare_lookup
from stridewind.plans.core.windows import WINDOW_KEYS
from stridewind.session import run_concurrently
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import AppendTable, TotalsTable

LATE_COUNTS_SCHEMA = (
    "sensor string, action string, window_start timestamp, cnt bigint, late_cnt bigint"
)


class GracePeriodCounter(BatchSink):
    """Sink that aggregates motion samples into the keyed ``counts`` table and appends late ones to ``late_rows``.

    Lateness is defined by topic order, so a batch whose IDs overlap or precede an earlier batch's raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str, grace: int = 2):
        self.grace = grace
        self.counts = TotalsTable(
            spark, f"{folder}/tables/counts", LATE_COUNTS_SCHEMA, WINDOW_KEYS
        )
        self.late_rows = AppendTable(
            spark, f"{folder}/tables/late_rows", schemas.MOTION_SAMPLES
        )
        schema = "minute bigint, first_id bigint, last_id bigint"
        self._first_ids = AppendTable(spark, f"{folder}/state/first_ids", schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn(
            "minute", floor_divide(unix_micros("arrival_ts"), to_microseconds(MINUTE))
        )
        id_ranges = rows.groupBy("minute").agg(
            F.min("msg_id").alias("first_id"), F.max("msg_id").alias("last_id")
        )
        id_ranges, observation = storage.observe_metrics(
            id_ranges, first=F.min("first_id")
        )
        self._first_ids.write(id_ranges, batch_id)
        if (
            not self._first_ids.read_before(batch_id)
            .filter(col("last_id") >= observation.get["first"])
            .isEmpty()
        ):
            raise ValueError(
                f"message {observation.get['first']} came out of order; is the topic paced or partitioned?"
            )
        is_late = coalesce(col("msg_id") > col("closing_id"), lit(False))
        joined = rows.join(
            prepare_lookup(self._closing_ids(batch_id)), "minute", "left"
        )
        count_cols = count_if(~is_late).alias("cnt"), count_if(is_late).alias(
            "late_cnt"
        )
        run_concurrently(
            rows.sparkSession,
            lambda: self.late_rows.write(joined.filter(is_late), batch_id),
            lambda: self.counts.write(
                joined.groupBy("sensor", "action", arrival_minute()).agg(*count_cols),
                batch_id,
            ),
        )

    def _closing_ids(self, batch_id: int) -> DataFrame:
        """Return the ID of the message that closes each minute, from the batch's earliest minute onwards.

        The unpartitioned window holds only one row per minute, or 1,440 a day regardless of data volume.
        """
        earliest_minute = (
            self._first_ids.read_batch(batch_id).agg(F.min("minute")).scalar()
        )
        by_minute = (
            self._first_ids.read()
            .filter(col("minute") >= earliest_minute)
            .groupBy("minute")
        )
        after_grace_window = Window.orderBy(desc("minute")).rangeBetween(
            Window.unboundedPreceding, -self.grace - 1
        )
        return by_minute.agg(
            F.min(F.min("first_id")).over(after_grace_window).alias("closing_id")
        )
