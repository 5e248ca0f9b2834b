"""Tests for the ML models: prediction coverage, performance on held-out data and target leakage."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from stridewind.plans.learning import activity, clusters, queries, weather
from stridewind.plans.motion.frames import FRAME_KEYS, MEAN_STD_FEATURES, frame_stats
from stridewind.plans.motion.sql import (
    ACCELEROMETER,
    DISTINCT_COMPLETE,
    MOTION_FRAME_STATS,
)
from stridewind.plans.weather.sql import WEATHER_DAILY_MERGE
from stridewind.sources.tables import read_table
from tests.comparing import assert_rows, open_tables, collect_rows

FRAME_SCHEMA = (
    "sensor string, usid bigint, action string, frame_no bigint, "
    + ", ".join(f"{name} double" for name in MEAN_STD_FEATURES)
)
DAY_PAIRS_SQL = f"""
    SELECT a.*, b.prec AS previous_prec, b.tmed AS previous_tmed, a.fecha >= DATE '2023-11-01' AS is_case
    FROM ({WEATHER_DAILY_MERGE}) a JOIN ({WEATHER_DAILY_MERGE}) b
      ON a.indicativo = b.indicativo AND a.fecha = b.fecha + 1
"""


@pytest.fixture
def fetch(data_dir):
    connection = open_tables(data_dir)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.fixture
def has_signal(data_dir, recorded_dir) -> bool:
    """Return True for the recorded dataset. The edge-case tables are noise, so they cannot measure model quality."""
    return data_dir == recorded_dir


def test_activity_classifier_generalises_to_unseen_wearers(
    spark, data_dir, fetch, has_signal
):
    results = collect_rows(queries.activity_classifier(spark, data_dir))
    frames = fetch(
        f"SELECT sensor, usid, action, frame_no FROM ({MOTION_FRAME_STATS}) WHERE action <> ''"
    )
    assert_rows(
        [row[:4] for row in results], [frame for frame in frames if frame[1] % 5 == 0]
    )
    assert {row[4] for row in results} <= {frame[2] for frame in frames if frame[1] % 5}
    assert not has_signal or np.mean([row[2] == row[4] for row in results]) >= 0.85


def test_streaming_predictions_match_batch_predictions(
    spark, data_dir, fetch, tmp_path
):
    actual = collect_rows(queries.activity_label_stream(spark, data_dir))
    counts_sql = f"""
        SELECT sensor, usid, ts // 2000000000 - (ts % 2000000000 < 0)::INT,
               count(*), count(*) - count(nullif(action, ''))
        FROM {DISTINCT_COMPLETE} GROUP BY ALL HAVING count(*) >= 10"""
    assert_rows([row[:5] for row in actual], fetch(counts_sql))
    samples_df = read_table(spark, data_dir, "motion_samples")
    train_df = frame_stats(samples_df).where("action <> '' AND usid % 5 <> 0")
    model = activity.ActivityModel.fit(train_df, str(tmp_path / "model"))
    batch_df = model.predict(
        frame_stats(samples_df.withColumn("action", lit("hidden")))
    )
    assert_rows(
        batch_df.select("sensor", "usid", "frame_no", "predicted_action"),
        [r[:3] + r[5:] for r in actual],
    )


def test_predicts_known_action_for_unseen_sensor_and_null_without_training_data(
    spark, tmp_path
):
    frames_df = spark.createDataFrame(
        [(sensor, 1, "A", 0, *[1.0] * 6) for sensor in ("known", "new")], FRAME_SCHEMA
    )
    trained = activity.ActivityModel.fit(
        frames_df.where("sensor = 'known'"), str(tmp_path / "one")
    )
    assert_rows(trained.predict(frames_df).select("predicted_action"), [("A",), ("A",)])
    untrained = activity.ActivityModel.fit(
        frames_df.where("false"), str(tmp_path / "none")
    )
    assert_rows(
        untrained.predict(frames_df).select("predicted_action"), [(None,), (None,)]
    )


def test_activity_model_supports_high_cardinality_labels(spark, tmp_path):
    rows = [("s", 1, f"label {i}", i, *[float(i)] * 6) for i in range(200)]
    frames_df = spark.createDataFrame(rows, FRAME_SCHEMA)
    predictions_df = activity.ActivityModel.fit(
        frames_df, str(tmp_path / "model")
    ).predict(frames_df)
    assert predictions_df.where("predicted_action = action").count() == len(rows)


def test_unseen_movement_ranks_as_most_anomalous(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        ("s", 1, "AB"[n % 2], n, *(rng.gauss(1 + 8 * (n % 2), 0.1) for _ in range(6)))
        for n in range(80)
    ]
    rows += [
        ("s", 1, None, 100, *[5.0] * 6),
        ("never labelled", 1, "", 101, *[50.0] * 6),
    ]
    ranked_df = activity.rank_anomalous_frames(
        spark.createDataFrame(rows, FRAME_SCHEMA), str(tmp_path / "model")
    )
    ranked_df = ranked_df.toPandas().sort_values("novelty_rank")
    assert (
        list(ranked_df.novelty_rank) == list(range(1, 83))
        and ranked_df.novelty.is_monotonic_decreasing
    )
    assert ranked_df.frame_no.iloc[0] == 100


def test_every_frame_gets_a_novelty_score(spark, awkward_dir):
    actual = collect_rows(
        queries.motion_novelty_scores(spark, awkward_dir)
        .where("novelty >= 0")
        .select(*FRAME_KEYS)
    )
    assert_rows(
        actual,
        open_tables(awkward_dir).sql(MOTION_FRAME_STATS).select(*FRAME_KEYS).fetchall(),
    )


def test_clustering_converges_and_is_deterministic(spark, data_dir, has_signal):
    results = collect_rows(queries.motion_frame_clusters(spark, data_dir))
    frames = (
        open_tables(data_dir)
        .sql(f"SELECT * FROM ({MOTION_FRAME_STATS}) WHERE {ACCELEROMETER}")
        .df()
    )
    assignments = pd.DataFrame(
        results, columns=[*FRAME_KEYS, "cluster_id", "distance"]
    ).merge(frames, on=FRAME_KEYS)
    assert len(assignments) == len(frames) == len(results)
    for _, group in assignments.groupby("sensor"):
        vectors = group[MEAN_STD_FEATURES].to_numpy()
        centroids = group.groupby("cluster_id")[MEAN_STD_FEATURES].mean()
        squared_distances = ((vectors[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
        assert list(centroids.index) == list(range(8))
        assert np.allclose(
            group.distance**2,
            squared_distances[np.arange(len(group)), group.cluster_id],
        )
        assert squared_distances.min(axis=1).sum() >= 0.99 * (group.distance**2).sum()
        assert (group.distance**2).sum() <= 0.4 * len(group) * vectors.var(axis=0).sum()
    if has_signal:
        assert_rows(queries.motion_frame_clusters(spark, data_dir), results)


def test_cluster_count_is_limited_to_distinct_feature_vectors(spark, tmp_path):
    rows = [("watch_accel", 1, None, i, *[0.1 * min(i, 2)] * 6) for i in range(40)]
    result_df = clusters.cluster_movement_patterns(
        spark.createDataFrame(rows, FRAME_SCHEMA), str(tmp_path / "centres")
    )
    assert_rows(
        result_df.groupBy("cluster_id").max("distance"), [(0, 0.0), (1, 0.0), (2, 0.0)]
    )
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 3


def test_wearer_verification_scores_genuine_above_impostor(
    spark, data_dir, fetch, has_signal
):
    probes_sql = f"""
        WITH frames AS (
            SELECT *, row_number() OVER (wearer ORDER BY frame_no) AS place, count(*) OVER wearer AS size
            FROM ({MOTION_FRAME_STATS}) WHERE {ACCELEROMETER} AND action <> ''
            WINDOW wearer AS (PARTITION BY sensor, action, usid)),
        ring AS (
            SELECT sensor, action, usid, coalesce(lead(usid) OVER peers, min(usid) OVER peers) AS other
            FROM frames WHERE place = 2 WINDOW peers AS (PARTITION BY sensor, action ORDER BY usid))
        SELECT sensor, usid, action, frame_no, other FROM frames JOIN ring USING (sensor, action, usid)
        WHERE place > ceil(size / 2) AND other <> usid"""
    results = collect_rows(queries.wearer_verification(spark, data_dir))
    assert_rows([row[:5] for row in results], fetch(probes_sql))
    assert np.isfinite([row[5:] for row in results]).all()
    assert not has_signal or np.mean([row[5] > row[6] for row in results]) >= 0.85


def test_rain_forecast_beats_base_rate_baseline(spark, data_dir, fetch, has_signal):
    results = collect_rows(queries.rain_tomorrow(spark, data_dir))
    non_null_pairs_sql = f"({DAY_PAIRS_SQL}) WHERE prec + previous_prec NOT NULL"
    examples = fetch(
        f"SELECT indicativo, fecha, prec >= 1, is_case FROM {non_null_pairs_sql}"
    )
    assert_rows(
        [row[:3] for row in results],
        [example[:3] for example in examples if example[3]],
    )
    labels, probabilities = np.array([row[2:] for row in results], dtype=float).T
    base_rate = np.mean([example[2] for example in examples if not example[3]])
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert not has_signal or np.mean((probabilities - labels) ** 2) < np.mean(
        (base_rate - labels) ** 2
    )


def test_temperature_forecast_beats_persistence_baseline(
    spark, data_dir, fetch, has_signal
):
    results = collect_rows(queries.temperature_forecast(spark, data_dir))
    holdout_sql = f"""SELECT indicativo, fecha, tmed, previous_tmed FROM ({DAY_PAIRS_SQL})
                WHERE is_case AND tmed BETWEEN -50 AND 60 AND previous_tmed BETWEEN -50 AND 60"""
    assert_rows([row[:4] for row in results], fetch(holdout_sql))
    actual, previous, forecast = np.array([row[2:] for row in results], dtype=float).T
    assert np.isfinite(forecast).all()
    assert (
        not has_signal
        or np.abs(forecast - actual).mean() < np.abs(previous - actual).mean()
    )


def test_sunshine_imputation_halves_mean_baseline_error(
    spark, data_dir, fetch, has_signal
):
    results = collect_rows(queries.sunshine_imputation(spark, data_dir))
    days = fetch(
        f"SELECT indicativo, fecha, CASE WHEN sol BETWEEN 0 AND 24 THEN sol END FROM ({WEATHER_DAILY_MERGE})"
    )
    assert_rows(
        [row[:3] for row in results],
        [day for day in days if day[2] is None or day[1].day % 5 == 0],
    )
    assert all(0 <= row[3] <= 24 for row in results)
    actual, estimate = np.array([row[2:] for row in results if row[2] is not None]).T
    train_mean = np.mean(
        [day[2] for day in days if day[2] is not None and day[1].day % 5]
    )
    assert (
        not has_signal
        or np.abs(estimate - actual).mean() <= 0.5 * np.abs(train_mean - actual).mean()
    )


def test_weather_models_have_no_target_leakage(spark, tmp_path):
    rng = random.Random(2)
    last_date = date(2023, 11, 5)
    measure_cols = ["tmed", "tmin", "tmax", "prec", "hrmedia", "sol"]
    rows = [
        (
            station,
            last_date - timedelta(days=days_ago),
            "P",
            *(rng.uniform(0, 3) for _ in measure_cols),
        )
        for station in "ab"
        for days_ago in range(60)
    ]
    df = spark.createDataFrame(
        rows, ["indicativo", "fecha", "provincia", *measure_cols]
    ).coalesce(1)
    is_last_date = col("fecha") == last_date
    cases = [
        (weather.forecast_rain, last_date, measure_cols),
        (weather.forecast_temperature, last_date, measure_cols),
        (weather.estimate_sunshine, is_last_date, ["sol"]),
    ]
    for predict, split, held_out_cols in cases:
        altered_df = df.withColumns(
            {
                name: when(is_last_date, 20.0).otherwise(col(name))
                for name in held_out_cols
            }
        )
        output_dir = tmp_path / predict.__name__
        dfs = [
            predict(df, split, str(output_dir / "true")),
            predict(altered_df, split, str(output_dir / "altered")),
        ]
        assert_rows(
            *(
                [(row[0], row[-1]) for row in collect_rows(predictions_df)]
                for predictions_df in dfs
            )
        )
        assert (output_dir / "true" / "model").exists() and (
            output_dir / "true" / "errors"
        ).exists()
