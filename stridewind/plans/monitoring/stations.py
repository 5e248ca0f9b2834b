"""Weather stream monitoring: current conditions, cumulative rainfall and gust alerts.

Delivery is at-least-once, and a rate-limited or partitioned topic does not preserve ``msg_id`` order. All results
here are unaffected by duplicate or out-of-order messages.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from stridewind.functions.clock import (
    DAY,
    MINUTE,
    arrival_minute,
    to_microseconds,
    period_start,
    utc_date,
)
from stridewind.operators.joins import prepare_lookup, union_by_name
from stridewind.operators.running import running_sums
from stridewind.operators.winners import highest_per_key
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import AlertTable, AppendTable, KeyedTable
from stridewind.storage import materialize, materialize_with_metrics
from stridewind.streaming.jobs import Job
from stridewind.streaming.patterns import build_upsert_job
from stridewind.streaming.redelivery import DeduplicatingSink, SeenIds
from stridewind.streaming.rollup import Rollup

CONDITIONS = ("provincia", "tmed", "prec", "racha", "hrmedia")
RAIN_MINUTES_SCHEMA = "provincia string, window_start timestamp, prec double"
RUNNING_RAIN_SCHEMA = (
    "provincia string, window_start timestamp, prec_minute double, prec_today double"
)
GUSTS_SCHEMA = "indicativo string, msg_id bigint, arrival_ts timestamp, racha double"
GUST_ALERTS_SCHEMA = (
    "indicativo string, opened_id bigint, opened_at timestamp, closed_id bigint, closed_at timestamp, "
    "readings bigint, peak_racha double"
)


def get_latest_conditions(readings: DataFrame) -> DataFrame:
    """Return the latest non-null value of each measure per station, ordered by ``arrival_ts``, then ``msg_id``."""
    sort_key = struct("arrival_ts", "msg_id")
    latest_values = (
        max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name in CONDITIONS
    )
    last_seen = F.max("arrival_ts").alias("last_seen")
    return (
        readings.filter("indicativo IS NOT NULL")
        .groupBy("indicativo")
        .agg(*latest_values, last_seen)
    )


def conditions_job(readings: DataFrame, folder: str) -> tuple[Job, KeyedTable]:
    """Build a job that upserts the output of :func:`get_latest_conditions` into a table keyed by station."""
    return build_upsert_job(
        "current_conditions", get_latest_conditions(readings), ["indicativo"], folder
    )


def flag_stale_stations(
    conditions: DataFrame, stale_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Flag stations last seen more than ``stale_after`` before the latest reading from any station.

    The flag is computed at read time because it can change without a new reading from the station.
    """
    max_last_seen = conditions.agg(F.max("last_seen")).scalar()
    return conditions.withColumn(
        "silent", col("last_seen") + stale_after < max_last_seen
    )


def _recompute_running_totals(stored: DataFrame) -> DataFrame:
    """Recompute running totals per province and date, returning rows from the first ``fresh`` minute onward.

    Each window partition holds at most 1,440 rows, one per minute of the day.
    """
    daily_window = Window.partitionBy("provincia", utc_date("window_start")).orderBy(
        "window_start"
    )
    return (
        stored.groupBy("provincia", "window_start")
        .agg(F.sum("prec").alias("prec_minute"), bool_or("fresh").alias("fresh"))
        .withColumns(
            {
                "prec_today": F.sum("prec_minute").over(daily_window),
                "revised": bool_or("fresh").over(daily_window),
            }
        )
        .filter("revised")
    )


def _sum_rain_per_minute(readings: DataFrame) -> DataFrame:
    return readings.groupBy("provincia", arrival_minute()).agg(
        F.sum(coalesce("prec", lit(0.0))).alias("prec")
    )


def _expand_to_full_days(fresh: DataFrame) -> DataFrame:
    days = fresh.select(
        "provincia", period_start("window_start", DAY).alias("midnight")
    ).distinct()
    start_us = unix_micros("midnight")
    minutes = days.select(
        "provincia",
        explode(
            sequence(
                start_us,
                start_us + to_microseconds(DAY) - 1,
                lit(to_microseconds(MINUTE)),
            )
        ),
    )
    return minutes.select("provincia", timestamp_micros("col").alias("window_start"))


def running_rain_job(readings: DataFrame, folder: str) -> tuple[Job, KeyedTable]:
    """Build a job that maintains per-minute and day-to-date rainfall by province, updating totals for late data."""
    spark = readings.sparkSession
    minutes_table = AppendTable(
        spark,
        f"{folder}/state/rain_minutes",
        RAIN_MINUTES_SCHEMA,
        cluster_by=["window_start"],
    )
    totals_table = KeyedTable(
        spark,
        f"{folder}/tables/running_rain",
        RUNNING_RAIN_SCHEMA,
        ["provincia", "window_start"],
    )
    rollup = Rollup(
        _sum_rain_per_minute,
        minutes_table,
        _recompute_running_totals,
        totals_table,
        needs=_expand_to_full_days,
    )
    sink = DeduplicatingSink(SeenIds(spark, f"{folder}/state/rain_ids"), rollup)
    return (
        Job(
            "running_rain",
            readings.select("msg_id", "provincia", "prec", "arrival_ts"),
            sink,
            folder,
        ),
        totals_table,
    )


def find_gust_episodes(
    readings: DataFrame, open_threshold: float, close_threshold: float
) -> DataFrame:
    """Group each station's readings into episodes, each ending at a reading below ``close_threshold``.

    An episode with a non-null ``opened_id`` is an alert. Each input row represents ``weight`` readings, so an
    open alert can be passed in as a single row.
    """
    is_strong = col("racha") >= open_threshold
    is_calm = col("racha") < close_threshold
    end_flag = is_calm.cast("int")

    def first_matching(condition: Column, column: str) -> Column:
        return min_by(column, when(condition, col("msg_id")))

    count_before_open = F.min(when(is_strong, col("position") - col("weight")))
    return (
        running_sums(
            readings, ["indicativo"], ["msg_id"], position=col("weight"), calms=end_flag
        )
        .groupBy("indicativo", (col("calms") - end_flag).alias("episode"))
        .agg(
            first_matching(is_strong, "msg_id").alias("opened_id"),
            first_matching(is_strong, "arrival_ts").alias("opened_at"),
            first_matching(is_calm, "msg_id").alias("closed_id"),
            first_matching(is_calm, "arrival_ts").alias("closed_at"),
            (F.max(col("position") - end_flag) - count_before_open).alias("readings"),
            F.max("racha").alias("peak_racha"),
            F.max("msg_id").alias("last_id"),
        )
    )


class GustMonitor(BatchSink):
    """Sink that opens an alert in the ``alerts`` table on a strong gust and closes it on the next calm reading.

    A batch usually extends each station's latest episode incrementally. If it contains an out-of-order reading,
    that station's alerts are recomputed from its stored gust history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        opens_at: float = 15.0,
        closes_below: float = 10.0,
    ):
        self.opens_at = opens_at
        self.closes_below = closes_below
        self.alerts = AlertTable(
            spark,
            f"{folder}/tables/gust_alerts",
            GUST_ALERTS_SCHEMA,
            ["indicativo", "opened_id"],
        )
        self._seen = SeenIds(spark, f"{folder}/state/gust_ids")
        self._gusts = AppendTable(
            spark,
            f"{folder}/state/gusts",
            GUSTS_SCHEMA,
            cluster_by=["indicativo", "msg_id"],
        )
        self._last_episodes = KeyedTable(
            spark,
            f"{folder}/state/last_episodes",
            f"{GUST_ALERTS_SCHEMA}, last_id bigint",
            ["indicativo"],
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_readings = batch_df.filter(
            "indicativo IS NOT NULL AND racha IS NOT NULL"
        ).select(*self._gusts.columns)
        self._gusts.write(
            self._seen.first_deliveries(valid_readings, batch_id), batch_id
        )
        readings, alerts_to_recheck = (
            self._gusts.read_batch(batch_id).withColumn("weight", lit(1)),
            [],
        )
        if not self._last_episodes.starts_with(batch_id):
            readings, alerts_to_recheck = self._with_history(readings, batch_id)
        episodes = materialize(
            find_gust_episodes(readings, self.opens_at, self.closes_below)
        )
        alerts = episodes.filter("opened_id IS NOT NULL").withColumn(
            "withdrawn", lit(False)
        )
        retractions = (
            df.join(alerts, self.alerts.keys, "anti").withColumn("withdrawn", lit(True))
            for df in alerts_to_recheck
        )
        self.alerts.write(union_by_name([alerts, *retractions]), batch_id)
        self._last_episodes.write(
            highest_per_key(episodes, ["indicativo"], "last_id"), batch_id
        )

    def _with_history(
        self, fresh: DataFrame, batch_id: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the batch's readings unioned with the required history, and any alerts they may invalidate."""
        first_ids = fresh.groupBy("indicativo").agg(F.min("msg_id").alias("first_id"))
        is_in_order = col("first_id") > col("last_id")
        last_episodes = self._last_episodes.read_before(batch_id).join(
            first_ids, "indicativo"
        )
        last_episodes, metrics = materialize_with_metrics(
            last_episodes, overtaken=count_if(~is_in_order)
        )
        open_alerts = last_episodes.filter(is_in_order).filter(
            "opened_id IS NOT NULL AND closed_id IS NULL"
        )
        readings = fresh.union(
            open_alerts.select(
                "indicativo", "opened_id", "opened_at", "peak_racha", "readings"
            )
        )
        if not metrics["overtaken"]:
            return readings, []
        replay_stations = prepare_lookup(
            last_episodes.filter(~is_in_order).select("indicativo")
        )
        history = (
            self._gusts.read_before(batch_id)
            .join(replay_stations, "indicativo", "semi")
            .withColumn("weight", lit(1))
        )
        return readings.union(history), [
            self.alerts.read_before(batch_id).join(
                replay_stations, "indicativo", "semi"
            )
        ]
