"""Clean and deduplicate the daily exports into station days: one record per station and date.

Exports contain duplicates and corrections of earlier rows; the row with the highest ``row_no`` is kept
in full, without merging columns. After deduplication a station has at most one row per calendar day,
which bounds every per-station window in this package: a century of data is 36,525 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from stridewind import schemas
from stridewind.functions.cells import parse_cell
from stridewind.operators.projection import with_columns_no_pushdown
from stridewind.operators.winners import highest_per_key
from stridewind.plans.ingest.weather_exports import clean_cells
from stridewind.schemas import WEATHER_FIELDS
from stridewind.session import run_concurrently
from stridewind.sinks.tables import KeyedTable, LatestRecordTable

STATION_DAY_KEYS = ["indicativo", "fecha"]

# Mean and extreme temperatures outside these ranges, in degrees Celsius, are data entry errors or sensor faults.
PLAUSIBLE_TMED = (-50, 60)
PLAUSIBLE_EXTREMES = (-60, 60)
# A day with at least this much precipitation, in millimetres, is a rain day.
RAIN_DAY_THRESHOLD = 1.0


def _cleaned_keys() -> dict[str, Column]:
    return {
        "indicativo": parse_cell("indicativo", "string"),
        "fecha": parse_cell("fecha", "date"),
    }


def get_invalid_key_rows(raw_rows: DataFrame) -> DataFrame:
    """Return the raw rows that lack a station code or a valid date, adding a rejection ``reason``."""
    keys = _cleaned_keys()
    reason = when(keys["indicativo"].isNull(), "station").when(
        keys["fecha"].isNull(), "date"
    )
    return raw_rows.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_valid_key_readings(raw_rows: DataFrame, *extra_measures: str) -> DataFrame:
    """Return cleaned rows that have a station code and a valid date, including duplicates and corrections."""
    fields = {**WEATHER_FIELDS, **dict.fromkeys(extra_measures, "double")}
    del fields["indicativo"]
    keyed = with_columns_no_pushdown(raw_rows, **_cleaned_keys()).dropna(
        subset=STATION_DAY_KEYS
    )
    return clean_cells(keyed.select("fecha", "indicativo", *fields, "row_no"), fields)


def station_days(raw_rows: DataFrame, *extra_measures: str) -> DataFrame:
    """Return the latest row per station and date. Only columns used downstream are read and cleaned."""
    return highest_per_key(
        get_valid_key_readings(raw_rows, *extra_measures), STATION_DAY_KEYS, "row_no"
    )


class StationDayTable:
    """Incrementally updated station-day table. Loads may arrive in any order; rows with invalid keys are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        days_schema = f"fecha date, {schemas.WEATHER}, row_no bigint"
        self.days = LatestRecordTable(
            spark,
            f"{folder}/station_days",
            days_schema,
            STATION_DAY_KEYS,
            rank="row_no",
        )
        quarantine_schema = f"{schemas.WEATHER_CELLS}, reason string"
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", quarantine_schema, ["row_no"]
        )

    def merge(self, raw_rows: DataFrame, load_no: int | None = None) -> None:
        """Upsert new and corrected station days. Replaying a load is idempotent."""
        run_concurrently(
            raw_rows.sparkSession,
            lambda: self.quarantine.write(get_invalid_key_rows(raw_rows), load_no),
            lambda: self.days.write(get_valid_key_readings(raw_rows), load_no),
        )
