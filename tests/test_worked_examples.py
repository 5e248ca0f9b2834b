"""Tests for small hand-computed examples and edge-case inputs, using synthetic data."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from stridewind import schemas
from stridewind.plans.ingest import accounting, motion_logs, weather_exports
from stridewind.plans.ingest import sql as ingest_sql
from stridewind.plans.ingest.queries import publish_progress
from stridewind.plans.learning import clusters
from stridewind.plans.learning.activity import ActivityModel
from stridewind.plans.monitoring.topics import lateness_profile
from stridewind.plans.motion import exertion, signals
from stridewind.plans.motion.exertion import GRAVITY
from stridewind.plans.motion.frames import MEAN_STD_FEATURES
from tests.awkward_tables import START, write_files
from tests.comparing import assert_rows, open_tables, physical_plan, collect_rows

MILLISECOND_NS = 1_000_000


def _samples(spark, readings: dict[int, float]):
    """Build one user's watch accelerometer samples from z-axis readings keyed by time in milliseconds."""
    rows = [
        (ms, "watch_accel", 1, "A", ms * MILLISECOND_NS, 0.0, 0.0, z, START)
        for ms, z in readings.items()
    ]
    return spark.createDataFrame(rows, schemas.MOTION_SAMPLES)


def test_duplicate_detection_considers_only_ingested_files(spark):
    files = {
        "old/a.txt": "12",
        "raw/phone/accel/a.txt": "12",
        "raw/phone/accel/backup/a.txt": "12",
        "raw/phone/accel/b.txt": "34",
        "raw/phone/accel/c.txt": "34",
        "raw/phone/accel/d.txt": "43",
    }
    lines = [
        (path, line_no, line)
        for path, text in files.items()
        for line_no, line in enumerate(text, 1)
    ]
    duplicates = accounting.find_duplicate_files(
        spark.createDataFrame(lines, schemas.LINES)
    )
    assert_rows(duplicates, [("raw/phone/accel/c.txt", "raw/phone/accel/b.txt", 2)])


def test_time_by_intensity_excludes_sampling_gaps(spark):
    half_second_at_rest = dict.fromkeys(range(0, 500, 50), GRAVITY)
    vigorous_samples = dict.fromkeys((4_000, 4_100, 4_200), 2 * GRAVITY)
    isolated_sample = {9_000: 1.2 * GRAVITY}
    result = exertion.time_by_intensity(
        _samples(spark, half_second_at_rest | vigorous_samples | isolated_sample)
    )
    assert_rows(
        result.drop("sensor", "usid"), [("sedentary", 0.5, 0.0), ("vigorous", 0.3, 1.0)]
    )


def test_gain_error_uses_only_stationary_frames(spark):
    def make_frame(start_ms: int, mean: float, amplitude: float) -> dict[int, float]:
        return {
            start_ms + 100 * step: mean + amplitude * (-1) ** step for step in range(20)
        }

    still = make_frame(0, 1.05 * GRAVITY, 0.1)
    moving = make_frame(2_000, 15.0, 3.0)
    stuck = make_frame(4_000, 3.0, 0.0)
    result = exertion.gain_errors(_samples(spark, still | moving | stuck))
    assert_rows(result.drop("sensor", "usid"), [(1, 1.05 * GRAVITY, 0.05)])


def test_lateness_is_measured_against_max_preceding_timestamp(spark):
    rows = [
        (msg_id, START + timedelta(minutes=minute), "{}")
        for msg_id, minute in enumerate([0, 5, 3, 6])
    ]
    profile = lateness_profile(
        {"motion": spark.createDataFrame(rows, schemas.MESSAGES)}
    )
    assert_rows(profile, [("motion", 0, 3, 0.75), ("motion", 2, 1, 1.0)])


@pytest.mark.parametrize("count", [8_000, 200_000])
def test_gravity_is_removed_at_any_sample_rate(spark, count):
    """Use a four-second linear ramp, where each window's mean is the average of its endpoints."""
    columns = (
        "id AS msg_id",
        "'phone_accel' AS sensor",
        "1L AS usid",
        f"id * {4_000_000_000 // count} AS ts",
    )
    ramp = (
        spark.range(count)
        .selectExpr(*columns)
        .selectExpr("*", "ts / 1e9 AS x", "1D AS y", "-2D AS z")
    )
    seconds = col("ts") / 1e9
    expected = (
        seconds
        - (greatest(seconds - 1, lit(0)) + least(seconds + 1, lit(4 - 4 / count))) / 2
    )
    error = F.abs(col("body_x") - expected) + F.abs("body_y") + F.abs("body_z")
    row_count, max_error = (
        signals.body_acceleration(ramp.union(ramp))
        .agg(F.count("*"), F.max(error))
        .first()
    )
    assert row_count == count and max_error < 1e-9


def test_models_are_applied_without_shuffling_frames(spark, tmp_path):
    feature_exprs = (
        f"abs(sin(id * {index})) AS {name}"
        for index, name in enumerate(MEAN_STD_FEATURES, 1)
    )
    frames = spark.range(60).selectExpr(
        "'phone_accel' AS sensor", "string(id % 3) AS action", *feature_exprs
    )
    plan = physical_plan(
        ActivityModel.fit(frames, str(tmp_path / "model")).predict(frames)
    )
    assert ") Exchange" not in plan and "Sort" not in plan
    plan = physical_plan(
        clusters.summarise_clusters(frames, {"phone_accel": [[0.0] * 6, [1.0] * 6]})
    )
    assert (
        plan.count(") Exchange") == 1
        and "partial_avg" in plan
        and "SinglePartition" not in plan
    )


def test_large_multi_line_export_is_read_completely(spark, tmp_path):
    padding = ",".join(f"c{index}" for index in range(198))
    records = "".join(
        f'{padding},"Ñ\n""{n}""",{n}\r\n' + "\r\n" * (n % 7 == 0) for n in range(2_500)
    )
    write_files(
        tmp_path,
        {
            "wide.csv": f"{padding},nombre,tmed\r\n{records}".encode(),
            "one.csv": b'nombre\n"a,\nb"\n',
        },
    )
    readings = weather_exports.read_readings(
        spark, str(tmp_path), form=weather_exports.ExportFormat(multi_line=True)
    )
    expected = [
        ("a,\nb", None),
        *((f'Ñ\n"{index}"', float(index)) for index in range(2_500)),
    ]
    assert_rows(readings.select("nombre", "tmed"), expected)


def test_exports_are_scanned_once_after_reading_headers(spark, tmp_path):
    write_files(tmp_path, {"a.csv": b"nombre,tmed\nA,1\nnombre,tmed\nnombre,tmed\n"})
    readings = weather_exports.read_readings(spark, str(tmp_path))
    assert physical_plan(readings).count(") Scan text") == 1
    assert_rows(readings.select("nombre"), [("A",), ("nombre",), ("nombre",)])


def test_warns_about_hidden_files_skipped_by_spark(spark, tmp_path, caplog):
    write_files(
        tmp_path,
        {
            f"raw/phone/accel/{name}": b"1,A,1,1,2,3;\n"
            for name in ("a.txt", "_b.txt", ".c.txt")
        },
    )
    assert motion_logs.read_samples(spark, str(tmp_path)).count() == 1
    assert (
        "accel/_b.txt" in caplog.text
        and "accel/.c.txt" in caplog.text
        and "a.txt" not in caplog.text
    )


def test_progress_is_reported_during_load(spark, recorded_dir):
    reports = collect_rows(publish_progress(spark, recorded_dir))
    db = open_tables(recorded_dir)
    for feed, statement in (
        ("motion", ingest_sql.MOTION_INGEST),
        ("weather", ingest_sql.WEATHER_INGEST),
    ):
        total, progress = len(db.sql(statement)), sorted(
            report[1:] for report in reports if report[0] == feed
        )
        expected_interim = [(count, False) for count in range(1000, total + 1, 1000)]
        assert [report[:2] for report in progress] == [*expected_interim, (total, True)]
        assert all(
            published <= topic_count <= total for published, _, topic_count in progress
        )
        assert progress == sorted(progress, key=lambda r: r[2]) and progress[0][2] < (
            total if total > 5000 else math.inf
        )
