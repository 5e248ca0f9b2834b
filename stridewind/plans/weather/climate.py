"""Climate summaries: daily province and monthly station aggregates, rainfall over time, and wind statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    get,
    lead,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
    year,
)

from stridewind.plans.core.windows import province_measures
from stridewind.plans.weather.days import RAIN_DAY_THRESHOLD, STATION_DAY_KEYS

# Base temperature for heating degree days, in degrees Celsius.
HEATING_BASE = 18.0
# Direction code for variable wind. Other directions are in tens of degrees, 1 to 36.
VARIABLE_WIND = 99
COMPASS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def aggregate_province_days(days: DataFrame) -> DataFrame:
    """Aggregate daily station records by province and observation date."""
    return days.groupBy("provincia", "fecha").agg(
        count("*").alias("num_lecturas"), *province_measures()
    )


def aggregate_station_months(days: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity, wind, rain, sunshine and heating degree days per station and calendar month."""
    degree_days = when(col("tmed") >= HEATING_BASE, 0.0).otherwise(
        HEATING_BASE - col("tmed")
    )
    return days.groupBy("indicativo", trunc("fecha", "month").alias("month_start")).agg(
        count("*").alias("day_count"),
        *(
            avg(measure).alias(f"{measure}_mean")
            for measure in ("tmed", "hrmedia", "velmedia")
        ),
        *(F.sum(measure).alias(f"{measure}_total") for measure in ("prec", "sol")),
        F.max("racha").alias("racha_max"),
        F.sum(degree_days).alias("heating_degree_days"),
        count_if(col("prec") >= RAIN_DAY_THRESHOLD).alias("rain_days"),
    )


def long_dry_spells(days: DataFrame, min_days: int = 10) -> DataFrame:
    """Find runs of consecutive dry days. A missing measurement ends a spell without setting ``ended_by_rain``."""
    date_window = Window.partitionBy("indicativo").orderBy("fecha")
    has_next_day = lead("fecha").over(date_window) == date_add("fecha", 1)
    return (
        days.withColumn(
            "rain_follows",
            has_next_day & (lead("prec").over(date_window) >= RAIN_DAY_THRESHOLD),
        )
        .filter(col("prec") < RAIN_DAY_THRESHOLD)
        .withColumn("spell", unix_date("fecha") - row_number().over(date_window))
        .groupBy("indicativo", "spell")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").alias("day_count"),
            (count_if("rain_follows") > 0).alias("ended_by_rain"),
        )
        .filter(col("day_count") >= min_days)
        .drop("spell")
    )


def rainfall_to_date(days: DataFrame) -> DataFrame:
    """Compute each station's rolling 7- and 30-calendar-day rainfall and its year-to-date total."""
    epoch_day = unix_date("fecha")
    date_window = Window.partitionBy("indicativo").orderBy(epoch_day)
    window_7d = date_window.rangeBetween(-6, 0)
    window_30d = date_window.rangeBetween(-29, 0)
    window_ytd = Window.partitionBy("indicativo", year("fecha")).orderBy(epoch_day)
    rain_sum = F.sum(coalesce("prec", lit(0.0)))
    rolling_totals = days.withColumns(
        {
            "prec_7d": rain_sum.over(window_7d),
            "prec_30d": rain_sum.over(window_30d),
            "measured_30d": count("prec").over(window_30d),
        }
    )
    return rolling_totals.select(
        *STATION_DAY_KEYS,
        "prec_7d",
        "prec_30d",
        rain_sum.over(window_ytd).alias("prec_year"),
        "measured_30d",
    )


def strongest_gusts(days: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` gusts per province and year. Each task keeps only its local top ``k`` before the shuffle."""
    rank_window = Window.partitionBy("provincia", "obs_year").orderBy(
        desc("racha"), "fecha", "indicativo"
    )
    return (
        days.filter("racha IS NOT NULL")
        .withColumn("obs_year", year("fecha"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select(
            "provincia", "obs_year", "place", "indicativo", "nombre", "fecha", "racha"
        )
    )


def wind_sectors(readings: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per station and compass sector, deduplicating redelivered messages."""
    direction = col("dir")
    compass_index = (F.round(direction * 10 / 45) % len(COMPASS)).cast("int")
    sector = when(direction == VARIABLE_WIND, "VAR").otherwise(
        get(lit(COMPASS), compass_index)
    )
    return (
        readings.filter(
            col("indicativo").isNotNull()
            & (direction.between(1, 36) | (direction == VARIABLE_WIND))
        )
        .select("msg_id", "indicativo", "dir", "velmedia", "racha")
        .distinct()
        .groupBy("indicativo", sector.alias("sector"))
        .agg(
            count("*").alias("readings"),
            (
                count("*") / F.sum(count("*")).over(Window.partitionBy("indicativo"))
            ).alias("share"),
            avg("velmedia").alias("velmedia_mean"),
            F.max("racha").alias("racha_max"),
        )
    )
