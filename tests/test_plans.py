"""Physical plan tests: shuffle counts, column pruning, predicate pushdown and absence of Python UDFs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, rand

from stridewind.plans.core import archive, windows
from stridewind.plans.ingest import motion_logs, weather_exports
from stridewind.plans.monitoring import resends
from stridewind.plans.motion import frames, recordings, signals, sketches
from stridewind.plans.weather import climate, stations, temperature
from stridewind.plans.weather.days import station_days
from stridewind.sources.feeds import MOTION_FEED
from stridewind.sources.tables import read_table
from tests.comparing import assert_rows, physical_plan, collect_rows

EXPECTED_SHUFFLES = [
    ("motion_log_lines", motion_logs.accepted_samples, 0),
    ("weather_daily_cells", weather_exports.clean_cells, 0),
    ("motion_messages", MOTION_FEED.decode, 0),
    ("motion_messages", archive.as_archived, 0),
    ("motion_samples", windows.activity_counts, 1),
    ("motion_samples", windows.signal_stats, 2),
    ("motion_samples", frames.frame_stats, 1),
    ("motion_samples", frames.downsampled, 1),
    ("motion_samples", frames.dominant_frequencies, 1),
    ("motion_samples", signals.six_axis_readings, 1),
    ("motion_samples", signals.resampled, 1),
    ("motion_samples", signals.body_acceleration, 1),
    ("motion_samples", sketches.heavy_wearers, 1),
    ("motion_samples", recordings.bouts, 3),
    ("motion_samples", recordings.frozen_stretches, 3),
]
STATION_WINDOWS = [
    climate.long_dry_spells,
    climate.rainfall_to_date,
    stations.versions,
    stations.completeness,
    temperature.anomalies,
    temperature.hot_spells,
]


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(("table", "transform", "shuffles"), EXPECTED_SHUFFLES)
def test_plans_have_expected_shuffle_count(
    spark, recorded_dir, table, transform, shuffles
):
    plan = physical_plan(transform(read_table(spark, recorded_dir, table)))
    assert _count_shuffles(plan) == shuffles
    assert not re.search("Python|InPandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("transform", STATION_WINDOWS)
def test_station_windows_share_one_shuffle(spark, recorded_dir, transform):
    days = station_days(read_table(spark, recorded_dir, "weather_daily_cells"), "tmax")
    assert _count_shuffles(physical_plan(transform(days))) == 2


def test_unused_columns_are_pruned(spark, recorded_dir):
    plan = physical_plan(
        climate.long_dry_spells(
            station_days(read_table(spark, recorded_dir, "weather_daily_cells"))
        )
    )
    assert (
        "ReadSchema: struct<row_no:bigint,fecha:string,indicativo:string,prec:string>"
        in plan
    )


def test_sample_filters_are_pushed_down(spark, recorded_dir):
    plan = physical_plan(
        signals.body_acceleration(read_table(spark, recorded_dir, "motion_samples"))
    )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert (
        "In(sensor, [phone_accel,watch_accel])" in pushed_filters
        and "IsNotNull(x)" in pushed_filters
    )


def test_payloads_and_lines_are_parsed_once(spark, recorded_dir):
    decoded = MOTION_FEED.decode(
        read_table(spark, recorded_dir, "motion_messages")
    ).where("x > 0")
    assert physical_plan(decoded).count("from_json(") == 1
    accepted = motion_logs.accepted_samples(
        read_table(spark, recorded_dir, "motion_log_lines")
    ).where("x > 0")
    assert physical_plan(accepted).count("split(") == 1


@pytest.mark.parametrize(
    ("transform", "map_side_step"),
    [
        (recordings.frozen_stretches, "partial_min_by"),
        (frames.frame_stats, "row_number(), 1, Partial"),
    ],
)
def test_skewed_key_is_deduplicated_before_shuffle(
    spark, awkward_dir, transform, map_side_step
):
    samples = read_table(spark, awkward_dir, "motion_samples")
    original = samples.dropna().first().asDict()
    columns = {name: lit(value) for name, value in original.items()} | {
        "msg_id": col("id") + 2**62,
        "x": rand(1),
    }
    result = transform(
        samples.unionByName(spark.range(200_000).withColumns(columns).drop("id"))
    )
    assert map_side_step in physical_plan(result)
    assert_rows(result, collect_rows(transform(samples)))


def test_corrections_and_resends_are_deduplicated_before_shuffle(spark, recorded_dir):
    days = station_days(read_table(spark, recorded_dir, "weather_daily_cells"))
    first_occurrences = resends.first_occurrences(
        read_table(spark, recorded_dir, "motion_samples")
    )
    for plan in map(physical_plan, (days, first_occurrences)):
        assert "row_number(), 1, Partial" in plan and _count_shuffles(plan) == 1
