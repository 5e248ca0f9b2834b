"""Weather queries over a directory of recorded tables.

Most start from station days: the daily export, cleaned and deduplicated to the latest row per station and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from stridewind import storage
from stridewind.plans.weather import climate, neighbours, quality, stations, temperature
from stridewind.plans.weather.days import StationDayTable, station_days
from stridewind.sources.tables import read_for_parsing, read_table


def read_station_days(
    spark: SparkSession, data_dir: str, *extra_measures: str
) -> DataFrame:
    """Read station days from the recorded export, parsing any ``extra_measures`` as numeric columns."""
    return station_days(
        read_for_parsing(spark, data_dir, "weather_daily_cells"), *extra_measures
    )


def weather_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station-day table by upserting the export in two batches, simulating a nightly merge.

    A later row fully replaces an earlier one. Rows without a station code or a valid date are quarantined.
    """
    raw_df = read_for_parsing(spark, data_dir, "weather_daily_cells")
    row_numbers = read_table(spark, data_dir, "weather_daily_cells").select("row_no")
    median_row_no = row_numbers.agg(percentile_approx("row_no", 0.5, 100)).first()[0]
    in_first_batch = col("row_no") <= (median_row_no or 0)
    table = StationDayTable(spark, storage.new_run_path(spark, "weather_daily_merge"))
    table.merge(raw_df.filter(in_first_batch))
    table.merge(raw_df.filter(~in_first_batch))
    return table.days.read()


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station dimension for point-in-time joins with historical readings.

    Each row covers a period with unchanged name, province and altitude. The result is also written to storage.
    """
    path = f"{storage.new_run_path(spark, 'station_history')}/stations"
    return storage.save(stations.versions(read_station_days(spark, data_dir)), path)


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness per station: reported days, missing days and the longest gap."""
    return stations.completeness(read_station_days(spark, data_dir))


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station code to a site, to track a station across code or name changes.

    Codes that ever shared a name and province, directly or transitively, form a site identified by its lowest code.
    """
    return stations.resolve_sites(read_table(spark, data_dir, "weather_daily_cells"))


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset from its province by least squares with date fixed effects.

    Only stations with at least twenty days of plausible readings are included.
    """
    return stations.temperature_offsets(read_station_days(spark, data_dir))


def weather_consistency_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station days with impossible values, such as a mean above the maximum, and the rule each violates."""
    return quality.find_rule_violations(
        read_station_days(spark, data_dir, *quality.CHECKED_MEASURES)
    )


def province_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each province spelling to its canonical form, so case and accent variants can be aggregated together."""
    return quality.map_canonical_spellings(
        read_table(spark, data_dir, "weather_daily_cells")
    )


def reference_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's top five reference stations for validation and imputation.

    The data has no coordinates, so stations in the same province are ranked by correlation of daily temperature changes.
    """
    return neighbours.find_most_correlated_stations(read_station_days(spark, data_dir))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean temperatures, with gaps of up to five days linearly interpolated and flagged ``filled``."""
    return temperature.interpolate_gaps(read_station_days(spark, data_dir))


def temperature_buddy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings more than six degrees from their province's daily median, adjusted to sea level."""
    return temperature.find_suspect_readings(read_station_days(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's anomaly for its station and calendar month, in degrees and as the fraction of colder days.

    The metrics are null when the baseline has fewer than ten days.
    """
    return temperature.anomalies(read_station_days(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days with a maximum temperature in the station's top decile."""
    return temperature.hot_spells(read_station_days(spark, data_dir, "tmax"))


def lapse_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lapse rate per kilometre by province and calendar month, for estimates at unmeasured locations.

    The regression requires at least thirty plausible station days across two or more altitudes.
    """
    return temperature.fit_lapse_rates(read_station_days(spark, data_dir))


def province_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reading count, mean temperature, rainfall and maximum gust by province and observation date."""
    return climate.aggregate_province_days(read_station_days(spark, data_dir))


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly climate per station: means, totals, maximum gust, rain days and heating degree days."""
    return climate.aggregate_station_months(read_station_days(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive days with under 1 mm of rain each, and flag those ended by rain."""
    return climate.long_dry_spells(read_station_days(spark, data_dir))


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day, 30-day and year-to-date rainfall totals for each station day."""
    return climate.rainfall_to_date(read_station_days(spark, data_dir))


def province_gust_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gusts per province and year, with their station and date."""
    return climate.strongest_gusts(read_station_days(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency, mean speed and maximum gust for eight directions and variable wind."""
    return climate.wind_sectors(read_table(spark, data_dir, "weather_readings"))
