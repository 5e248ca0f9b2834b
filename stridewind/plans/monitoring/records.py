"""Alerts for readings that break a station's temperature, rainfall or wind records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, map_from_arrays, when

from stridewind.operators.joins import prepare_lookup
from stridewind.operators.running import running_maximum
from stridewind.plans.weather.days import PLAUSIBLE_TMED
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import AlertTable
from stridewind.storage import materialize


class RecordKind(NamedTuple):
    """A type of weather record, defined as the maximum ``measure * sign`` over values in the ``plausible`` range."""

    measure: str
    sign: int
    plausible: tuple[float, float]


KINDS = {
    "warmest": RecordKind("tmed", 1, PLAUSIBLE_TMED),
    "coldest": RecordKind("tmed", -1, PLAUSIBLE_TMED),
    "wettest": RecordKind("prec", 1, (0, 900)),
    "windiest": RecordKind("racha", 1, (0, 120)),
}
RECORD_ALERTS_SCHEMA = "msg_id bigint, kind string, indicativo string, arrival_ts timestamp, new_record double, previous_record double"

_RECORD_KEYS = ["indicativo", "kind"]


def _apply_sign(value_col: str) -> Column:
    """Convert a measure to a score (higher is more extreme), or a score back to a measure."""
    signs = map_from_arrays(
        lit(list(KINDS)), lit([kind.sign for kind in KINDS.values()])
    )
    return signs[col("kind")] * col(value_col) + 0.0


def _unpivot_scores(df: DataFrame, *id_cols: str) -> DataFrame:
    def null_if_implausible(kind: RecordKind) -> Column:
        return when(col(kind.measure).between(*kind.plausible), col(kind.measure))

    value_cols = {name: null_if_implausible(kind) for name, kind in KINDS.items()}
    unpivoted = df.withColumns(value_cols).unpivot(
        ["indicativo", *id_cols], list(KINDS), "kind", "score"
    )
    return unpivoted.filter("score IS NOT NULL").withColumn(
        "score", _apply_sign("score")
    )


def station_records(days: DataFrame, min_days: int = 30) -> DataFrame:
    """Return the record score (``standing``) for each station and kind with at least ``min_days`` valid values."""
    records = (
        _unpivot_scores(days)
        .groupBy(*_RECORD_KEYS)
        .agg(F.max("score").alias("standing"), count("*").alias("days"))
    )
    return records.filter(col("days") >= min_days).drop("days")


class RecordMonitor(BatchSink):
    """Sink that maintains ``alerts`` for readings that beat their station's historical record and all its lower-ID readings.

    The alerts are the only state, since a reading that was not a record on arrival can never become one. Batches
    can therefore be replayed or arrive out of order, and only new or changed rows are written.
    """

    def __init__(self, days: DataFrame, folder: str):
        self.alerts = AlertTable(
            days.sparkSession,
            f"{folder}/tables/record_alerts",
            RECORD_ALERTS_SCHEMA,
            ["msg_id", "kind"],
        )
        self._records = prepare_lookup(station_records(days))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        above_record = (
            _unpivot_scores(rows, "msg_id", "arrival_ts")
            .join(self._records, _RECORD_KEYS)
            .filter("score > standing")
        )
        candidates = materialize(above_record.distinct())
        affected_records = prepare_lookup(
            candidates.select(*_RECORD_KEYS, "standing").distinct()
        )
        existing_alerts = self.alerts.read_before(batch_id).join(
            affected_records, _RECORD_KEYS
        )
        combined = candidates.unionByName(
            existing_alerts.withColumn("score", _apply_sign("new_record")),
            allowMissingColumns=True,
        )
        combined = combined.groupBy(*candidates.columns).agg(
            F.max("previous_record").alias("stored")
        )
        recomputed_alerts = (
            running_maximum(
                combined, _RECORD_KEYS, ["msg_id"], "score", "to_beat", inclusive=False
            )
            .withColumn("to_beat", greatest("to_beat", "standing"))
            .withColumns(
                {
                    "new_record": _apply_sign("score"),
                    "previous_record": _apply_sign("to_beat"),
                }
            )
            .withColumn("withdrawn", col("score") <= col("to_beat"))
        )
        self.alerts.write(
            recomputed_alerts.filter(
                "if(withdrawn, stored IS NOT NULL, NOT stored <=> previous_record)"
            ),
            batch_id,
        )
