"""Motion queries over the ``motion_samples`` table in a directory of recorded tables.

Feed-level reports count every message and use arrival time. Analyses of a recording (one sensor of one
wearer) deduplicate samples and use device time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridewind import storage
from stridewind.plans.motion import (
    baselines,
    exertion,
    frames,
    recordings,
    signals,
    similarity,
    sketches,
    summaries,
)
from stridewind.plans.motion.clocks import synchronise_clocks
from stridewind.sources.tables import read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "motion_samples")


def signal_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up message counts, distinct wearers and magnitudes at four levels for dashboard drill-down.

    ``level`` is total, sensor, action or hour. Each wearer is counted once per row, including subtotals.
    """
    return summaries.signal_rollup(_samples(spark, data_dir))


def activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each activity's share of a sensor's messages per minute.

    Returns one row per sensor, activity and minute, with its count, share, rank and change from the previous minute.
    """
    return summaries.activity_shares(_samples(spark, data_dir))


def wearer_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sensors used, minutes recorded and movement intensity per wearer and activity."""
    return summaries.wearer_profiles(_samples(spark, data_dir))


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count magnitudes in bins of 0.5 per sensor and activity, with cumulative shares for choosing thresholds."""
    return summaries.magnitude_bins(_samples(spark, data_dir))


def magnitude_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shocks and glitches: messages with an absolute modified z-score over 3.5 for their sensor and activity.

    The score uses the exact median and median absolute deviation, which are robust to outliers.
    """
    return baselines.find_outliers(_samples(spark, data_dir))


def magnitude_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of magnitude per sensor and activity.

    Samples beyond three standard deviations are dropped until convergence, for at most ten iterations.
    """
    return baselines.clipped_baselines(_samples(spark, data_dir))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery quality per recording: median sampling interval, duplicates, pauses and missing samples.

    An interval over five seconds is a pause. A shorter one over 1.5 times the median indicates missing samples.
    """
    return recordings.sampling_report(_samples(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors, returning one row per run of five or more consecutive samples with identical values."""
    return recordings.frozen_stretches(_samples(spark, data_dir))


def activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per activity bout in each recording, splitting on label changes and gaps over five seconds."""
    return recordings.bouts(_samples(spark, data_dir))


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's transition matrix: counts and probabilities of transitions between activity labels."""
    return recordings.transitions(_samples(spark, data_dir))


def accel_gyro_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accelerometer sample to its device's nearest gyroscope sample in time, for six-axis sensor fusion.

    The gyroscope columns are null if there is no match within 0.1 seconds.
    """
    return signals.six_axis_readings(_samples(spark, data_dir))


def device_clock_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sample timestamps to wall-clock time so that a wearer's phone and watch can be compared.

    Device time is shifted by the recording's median offset from arrival time, which is robust to transport jitter.
    """
    return synchronise_clocks(_samples(spark, data_dir))


def motion_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each recording to exactly 10 Hz, as required for filtering and cross-device comparison.

    Values are linearly interpolated. Gaps longer than 0.5 seconds are not filled.
    """
    return signals.resampled(_samples(spark, data_dir))


def gravity_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute body acceleration by subtracting a centred two-second moving average from each accelerometer sample."""
    return signals.body_acceleration(_samples(spark, data_dir))


def step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples, peaks and steps per accelerometer, wearer and activity.

    A step is a peak above 11 m/s^2 that occurs at least 0.3 seconds after the previous step.
    """
    return signals.steps(_samples(spark, data_dir))


def activity_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wearer's time at sedentary, light, moderate and vigorous intensity, ignoring activity labels."""
    return exertion.time_by_intensity(_samples(spark, data_dir))


def accelerometer_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each accelerometer's resting magnitude with standard gravity to show which need calibration."""
    return exertion.gain_errors(_samples(spark, data_dir))


def signal_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample recordings for plotting, keeping the first, last, minimum and maximum magnitude per second."""
    return frames.downsampled(_samples(spark, data_dir))


def motion_frame_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features: means, standard deviations and ranges per two-second frame of a recording.

    Each frame covers a single activity and must have at least ten samples.
    """
    return frames.frame_stats(_samples(spark, data_dir))


def dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cadence as the dominant frequency (0.25 to 4.75 Hz) per four-second frame, with its power share."""
    return frames.dominant_frequencies(_samples(spark, data_dir))


def unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wearers per sensor and activity, by minute, by hour and overall.

    A small sketch is stored per minute, and all three levels are computed from those sketches alone.
    """
    path = f"{storage.new_run_path(spark, 'unique_users_approx')}/sketches"
    return sketches.estimate_distinct_wearers(
        storage.save(sketches.build_wearer_sketches(_samples(spark, data_dir)), path)
    )


def magnitude_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of magnitude per sensor, activity and hour in one pass."""
    return sketches.magnitude_quantiles(_samples(spark, data_dir))


def heavy_wearers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: wearers who send about 3% or more of a sensor's messages.

    These may indicate shared accounts or malfunctioning devices.
    """
    return sketches.heavy_wearers(_samples(spark, data_dir))


def similar_wearers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each wearer's five nearest neighbours per accelerometer and activity.

    Distance is based on the per-axis means and standard deviations. The search is exact, although an
    approximate result would be acceptable.
    """
    return similarity.find_similar_wearers(_samples(spark, data_dir))
