"""Data quality checks that need no reference station: inconsistent measures and misspelled provinces."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collate,
    desc,
    explode,
    expr,
    first,
    when,
)

from stridewind.plans.ingest.weather_exports import clean_cells
from stridewind.plans.weather.days import STATION_DAY_KEYS

# Export columns that the rules below require in addition to the feed's measures.
CHECKED_MEASURES = ("tmin", "tmax", "presmin", "presmax")

# SQL predicates matching physically impossible values, keyed by rule name. A null measure violates no rule.
VIOLATION_RULES = {
    "minimum_above_maximum": "tmin > tmax",
    "mean_outside_extremes": "tmed < tmin OR tmed > tmax",
    "pressure_reversed": "presmin > presmax",
    "wind_above_gust": "velmedia > racha",
    "negative_rain": "prec < 0",
    "humidity_out_of_range": "hrmedia NOT BETWEEN 0 AND 100",
    "sunshine_out_of_range": "sol NOT BETWEEN 0 AND 24",
}


def find_rule_violations(
    days: DataFrame, rules: Mapping[str, str] = VIOLATION_RULES
) -> DataFrame:
    """Return one row per station day and violated ``rule``, with the ``row_no`` to correct in the export."""
    violated_rules = array_compact(
        array(*(when(expr(condition), name) for name, condition in rules.items()))
    )
    has_violation = " OR ".join(f"({condition})" for condition in rules.values())
    return days.filter(has_violation).select(
        *STATION_DAY_KEYS, "row_no", explode(violated_rules).alias("rule")
    )


def map_canonical_spellings(raw_df: DataFrame) -> DataFrame:
    """Map each province spelling to its most frequent variant, ignoring case and accents.

    Rows are aggregated before cleaning, so later steps process only distinct spellings.
    """
    raw_counts = raw_df.groupBy("provincia").count()
    window = Window.partitionBy(collate("provincia", "UNICODE_CI_AI")).orderBy(
        desc("row_count"), "provincia"
    )
    return (
        clean_cells(raw_counts, {"provincia": "string"})
        .groupBy("provincia")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("usual_spelling", first("provincia").over(window))
        .filter("usual_spelling IS NOT NULL")
    )
