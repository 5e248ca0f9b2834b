"""Daily temperature analyses: gap interpolation, outlier detection, anomalies, heat waves and lapse rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_diff,
    explode,
    expr,
    lead,
    lit,
    month,
    rank,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    unix_date,
    when,
)

from stridewind.operators.joins import prepare_lookup
from stridewind.operators.medians import grouped_median
from stridewind.plans.weather.days import (
    PLAUSIBLE_EXTREMES,
    PLAUSIBLE_TMED,
    STATION_DAY_KEYS,
)
from stridewind.storage import materialize

# Lapse rate of the standard atmosphere, in degrees per metre of altitude.
STANDARD_LAPSE = 0.0065
# Altitudes outside this range, in metres, are data entry errors.
PLAUSIBLE_ALTITUDE = (-500, 9_000)


def interpolate_gaps(days: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Return all observed temperatures, linearly interpolating gaps of up to ``max_gap_days`` days."""
    date_window = Window.partitionBy("indicativo").orderBy("fecha")
    span, day_offset = col("span"), col("ahead")
    interpolated = col("tmed") + (col("next_tmed") - col("tmed")) * day_offset / span
    return (
        days.filter("tmed IS NOT NULL")
        .withColumn("span", date_diff(lead("fecha").over(date_window), "fecha"))
        .withColumn("next_tmed", lead("tmed").over(date_window))
        .withColumn(
            "ahead",
            explode(
                sequence(lit(0), when(span - 1 <= max_gap_days, span - 1).otherwise(0))
            ),
        )
        .select(
            "indicativo",
            date_add("fecha", day_offset).alias("fecha"),
            when(day_offset > 0, interpolated).otherwise(col("tmed")).alias("tmed"),
            (day_offset > 0).alias("filled"),
        )
    )


def find_suspect_readings(
    days: DataFrame, tolerance: float = 6.0, min_stations: int = 3
) -> DataFrame:
    """Return readings more than ``tolerance`` degrees from their province's daily median, adjusted to sea level."""
    group_keys = ["provincia", "fecha"]
    sea_level_tmed = col("tmed") + STANDARD_LAPSE * col("altitud")
    valid_days = days.dropna(subset=["provincia", "tmed", "altitud"])
    readings = materialize(
        valid_days.select(
            *STATION_DAY_KEYS, "provincia", "tmed", sea_level_tmed.alias("sea_level")
        )
    )
    medians = grouped_median(readings, group_keys, "sea_level").filter(
        col("size") >= min_stations
    )
    return (
        readings.join(prepare_lookup(medians), group_keys)
        .withColumn("deviation", col("sea_level") - col("median"))
        .filter(F.round(F.abs("deviation"), 6) > tolerance)
        .selectExpr(
            *STATION_DAY_KEYS,
            "provincia",
            "tmed",
            "size AS stations",
            "median AS province_median",
            "deviation",
        )
    )


def anomalies(days: DataFrame, min_days: int = 10) -> DataFrame:
    """Compare each day's temperature with the station's baseline for that calendar month across all years."""
    rank_window = Window.partitionBy("indicativo", month("fecha")).orderBy("tmed")
    baseline_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    baseline_count = count("*").over(baseline_window)
    baseline_mean = when(baseline_count >= min_days, avg("tmed").over(baseline_window))
    return days.filter("tmed IS NOT NULL").select(
        *STATION_DAY_KEYS,
        "tmed",
        baseline_mean.alias("tmed_normal"),
        (col("tmed") - baseline_mean).alias("anomaly"),
        when(
            baseline_count >= min_days, (rank().over(rank_window) - 1) / baseline_count
        ).alias("colder_share"),
    )


def hot_spells(days: DataFrame, percentile: int = 90, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days whose ``tmax`` exceeds that of ``percentile`` percent of the station's days."""
    rank_window = Window.partitionBy("indicativo").orderBy("tmax")
    reading_count = count("*").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    date_window = Window.partitionBy("indicativo").orderBy("fecha")
    return (
        days.filter(col("tmax").between(*PLAUSIBLE_EXTREMES))
        .withColumn(
            "is_hot", 100 * (rank().over(rank_window) - 1) >= percentile * reading_count
        )
        .filter("is_hot")
        .withColumn("spell", unix_date("fecha") - row_number().over(date_window))
        .groupBy("indicativo", "spell")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").alias("day_count"),
            F.max("tmax").alias("peak_tmax"),
        )
        .filter(col("day_count") >= min_days)
        .drop("spell")
    )


def fit_lapse_rates(days: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a least-squares regression of temperature on altitude for each province and calendar month."""
    is_plausible = col("tmed").between(*PLAUSIBLE_TMED) & col("altitud").between(
        *PLAUSIBLE_ALTITUDE
    )
    return (
        days.filter(col("provincia").isNotNull() & is_plausible)
        .groupBy("provincia", month("fecha").alias("month_no"))
        .agg(
            count("*").alias("day_count"),
            regr_intercept("tmed", "altitud").alias("sea_level_tmed"),
            (regr_slope("tmed", "altitud") * 1000).alias("lapse_per_km"),
            expr(
                "try_divide(pow(covar_pop(tmed, altitud), 2), var_pop(tmed) * var_pop(altitud)) AS r_squared"
            ),
        )
        .filter((col("day_count") >= min_days) & col("lapse_per_km").isNotNull())
    )
