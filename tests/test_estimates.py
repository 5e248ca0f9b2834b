"""Test that the sketches and the iterative fit match exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from stridewind.plans.motion import queries, sketches
from stridewind.plans.weather.queries import station_offsets
from stridewind.plans.weather.sql import WEATHER_DAILY_MERGE
from stridewind.sources.tables import read_table
from tests.awkward_tables import START
from tests.comparing import least_squares_offsets, open_tables, collect_rows


@pytest.fixture
def samples(spark, data_dir) -> list[tuple]:
    return collect_rows(read_table(spark, data_dir, "motion_samples"))


@pytest.fixture(scope="module")
def crowd(spark):
    """Build samples with far more wearers than any sketch can hold, and heavy hitters at 33.3%, 3% and 2.4% of rows."""
    usid = "CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 363 THEN -2 WHEN id % 1000 < 387 THEN -3 ELSE id END"
    columns = (
        "'phone_accel' AS sensor",
        "'A' AS action",
        f"{usid} AS usid",
        "double(id) AS x",
        "0D AS y",
        "0D AS z",
    )
    return (
        spark.range(300_000).selectExpr(*columns).withColumn("arrival_ts", lit(START))
    )


def test_distinct_wearer_estimates_are_within_tolerance_for_every_period(
    spark, data_dir, samples
):
    wearers = defaultdict(list)
    for _, sensor, usid, action, *_, arrival_ts in samples:
        minute = arrival_ts.replace(second=0, microsecond=0)
        for level, start in {
            "minute": minute,
            "hour": minute.replace(minute=0),
            "all": None,
        }.items():
            wearers[level, sensor, action, start].append(usid)
    actual = collect_rows(queries.unique_users_approx(spark, data_dir))
    assert {row[:4]: row[4] for row in actual} == {
        key: len(usids) for key, usids in wearers.items()
    }
    for row in actual:
        exact_count = len(set(wearers[row[:4]]) - {None})
        assert abs(row[5] - exact_count) <= (
            max(1, 0.05 * exact_count) if exact_count else 0
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, samples):
    groups = defaultdict(list)
    for _, sensor, _, action, _, x, y, z, arrival_ts in samples:
        if None not in (x, y, z):
            hour = arrival_ts.replace(minute=0, second=0, microsecond=0)
            groups[sensor, action, hour].append(math.sqrt(x * x + y * y + z * z))
    actual = collect_rows(queries.magnitude_quantiles_approx(spark, data_dir))
    assert {row[:3]: (row[3], row[7]) for row in actual} == {
        key: (len(m), max(m)) for key, m in groups.items()
    }
    for row in actual:
        sorted_magnitudes = sorted(groups[row[:3]])
        size = row[3]
        for q, estimate in zip((0.5, 0.95, 0.99), row[4:7]):
            low = max(math.floor((q - 0.005) * size), 1)
            high = min(math.ceil((q + 0.005) * size) + 1, size)
            assert sorted_magnitudes[low - 1] <= estimate <= sorted_magnitudes[high - 1]


def test_detects_all_heavy_hitters(spark, data_dir, samples):
    counts = Counter(row[1:3] for row in samples if None not in row[1:3])
    totals = Counter(sensor for sensor, _ in counts.elements())
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.heavy_wearers_approx(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.03 * totals[key[0]]
    } <= set(actual)
    for key, (messages, sensor_rows) in actual.items():
        assert sensor_rows == totals[key[0]] and counts[key] >= 0.025 * sensor_rows
        assert abs(messages - counts[key]) <= 0.005 * sensor_rows


def test_error_bounds_hold_beyond_sketch_capacity(crowd):
    heavy_hitters = dict(
        collect_rows(sketches.heavy_wearers(crowd).select("usid", "messages"))
    )
    assert heavy_hitters == pytest.approx({-1: 99_900, -2: 9_000}, abs=1_500)
    distinct_count = (
        sketches.estimate_distinct_wearers(sketches.build_wearer_sketches(crowd))
        .first()
        .unique_users
    )
    assert distinct_count == pytest.approx(183_903, rel=0.05)
    quantiles = sketches.magnitude_quantiles(crowd).select("p50", "p95", "p99").first()
    assert list(quantiles) == pytest.approx([150_000, 285_000, 297_000], abs=1_500)


def test_station_offsets_match_dense_least_squares_solution(spark, data_dir):
    station_days = open_tables(data_dir).sql(
        f"""SELECT provincia, indicativo, fecha, tmed FROM ({WEATHER_DAILY_MERGE})
            WHERE provincia IS NOT NULL AND tmed BETWEEN -50 AND 60
            QUALIFY count(*) OVER (PARTITION BY provincia, indicativo) >= 20"""
    )
    valid_rows = station_days.fetchall()
    actual = collect_rows(station_offsets(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == Counter(row[:2] for row in valid_rows)
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        least_squares_offsets(valid_rows), abs=1e-4
    )
