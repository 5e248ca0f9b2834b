"""Station-level analyses: metadata history, completeness, code lineage and temperature offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from stridewind.operators.components import connected_components
from stridewind.operators.joins import prepare_lookup
from stridewind.operators.two_way import fit_unit_offsets
from stridewind.plans.ingest.weather_exports import clean_cells
from stridewind.plans.weather.days import PLAUSIBLE_TMED
from stridewind.storage import materialize

_METADATA_COLUMNS = ["nombre", "provincia", "altitud"]


def versions(days: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of name, province and altitude. ``valid_to`` is exclusive, or null if current."""
    date_window = Window.partitionBy("indicativo").orderBy("fecha")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metadata = struct(*_METADATA_COLUMNS)
    tracking_columns = {
        "changed": ~metadata.eqNullSafe(lag(metadata).over(date_window)),
        "days_left": count("*").over(unbounded_window)
        - row_number().over(date_window)
        + 1,
    }
    return (
        days.dropna(subset=_METADATA_COLUMNS)
        .withColumns(tracking_columns)
        .filter("changed")
        .select(
            "indicativo",
            col("fecha").alias("valid_from"),
            lead("fecha").over(date_window).alias("valid_to"),
            *_METADATA_COLUMNS,
            (col("days_left") - lead("days_left", default=0).over(date_window)).alias(
                "day_count"
            ),
        )
    )


def completeness(days: DataFrame) -> DataFrame:
    """Compute each station's reported and missing days, longest gap, and non-null counts of the main measures."""
    previous_day = lag("fecha").over(Window.partitionBy("indicativo").orderBy("fecha"))
    gap_days = date_diff("fecha", "gap_start")
    gap_sort_key = struct((-gap_days).alias("shortness"), "gap_start")
    return (
        days.withColumn("gap_start", date_add(previous_day, 1))
        .groupBy("indicativo")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").alias("reported_days"),
            coalesce(F.sum(gap_days), lit(0)).alias("missing_days"),
            coalesce(F.max(gap_days), lit(0)).cast("bigint").alias("longest_gap"),
            F.min(when(gap_days > 0, gap_sort_key))["gap_start"].alias("gap_start"),
            *(
                count(measure).alias(f"{measure}_days")
                for measure in ("tmed", "prec", "racha")
            ),
        )
    )


def resolve_sites(raw_df: DataFrame) -> DataFrame:
    """Group station codes that ever shared a name and province, directly or transitively, into sites.

    Each code is linked only to the lowest code with the same name, which avoids an all-pairs join on common names.
    """
    match_keys = ["nombre", "provincia"]
    column_types = dict.fromkeys(["indicativo", *match_keys], "string")
    raw_names = raw_df.select(*column_types).distinct()
    names = materialize(clean_cells(raw_names, column_types)).filter(
        "indicativo IS NOT NULL"
    )
    edges = names.join(
        prepare_lookup(
            names.groupBy(*match_keys).agg(F.min("indicativo").alias("lowest"))
        ),
        match_keys,
    )
    components = connected_components(edges, "indicativo", "lowest").withColumnRenamed(
        "node", "indicativo"
    )
    alias_counts = components.groupBy(col("root").alias("site_id")).agg(
        count("*").alias("others")
    )
    return (
        names.select("indicativo")
        .distinct()
        .join(components, "indicativo", "left")
        .withColumn("site_id", coalesce("root", "indicativo"))
        .join(prepare_lookup(alias_counts), "site_id", "left")
        .selectExpr("indicativo", "site_id", "coalesce(others, 0) + 1 AS site_codes")
    )


def temperature_offsets(days: DataFrame, min_days: int = 20) -> DataFrame:
    """Estimate each station's temperature offset from its province, with a fixed effect for each date.

    A simple mean would be biased upwards for a station that reported only in summer.
    """
    eligible_days = (
        days.filter(col("provincia").isNotNull() & col("tmed").between(*PLAUSIBLE_TMED))
        .withColumn(
            "reported", count("*").over(Window.partitionBy("provincia", "indicativo"))
        )
        .filter(col("reported") >= min_days)
    )
    offsets = fit_unit_offsets(
        eligible_days,
        group="provincia",
        unit="indicativo",
        period="fecha",
        value="tmed",
    )
    return offsets.withColumnsRenamed({"size": "day_count", "offset": "station_offset"})
