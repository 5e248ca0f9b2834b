"""Activity recognition on two-second frames, with one Gaussian naive Bayes model per sensor.

Training is a single aggregation regardless of the number of frames. The model is a table with one row per
sensor and activity, and is applied without shuffling the frames.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from stridewind import storage
from stridewind.functions.numbers import floor_divide
from stridewind.operators.joins import BROADCAST_BYTES, null_safe_join, prepare_lookup
from stridewind.operators.running import number_rows
from stridewind.plans.motion.frames import (
    FRAME_KEYS,
    FRAME_LENGTH,
    FRAME_SAMPLES,
    MEAN_STD_FEATURES,
    frame_measures,
)
from stridewind.plans.motion.samples import ACTIVITY, SERIES
from stridewind.schemas import AXES
from stridewind.sinks.base import TransformingSink
from stridewind.sinks.tables import KeyedTable
from stridewind.streaming.jobs import Job

log = logging.getLogger(__name__)

FEATURES = [f"{measure}_{axis}" for measure in ("mean", "log_std") for axis in AXES]
MODEL_SCHEMA = "sensor string, action string, frames bigint, " + ", ".join(
    f"centre_{name} double, var_{name} double" for name in FEATURES
)
FRAME_LABELS_SCHEMA = "sensor string, usid bigint, frame_no bigint, samples bigint, unlabelled bigint, predicted_action string"

# Approximate broadcast size of one class, excluding its label.
_CLASS_BYTES = 320

# Approximate noise level of a sensor at rest. Keeps logarithm arguments and variances above zero.
_NOISE_FLOOR = 0.01


def with_features(frames: DataFrame) -> DataFrame:
    """Add the log standard deviation of each axis, which puts resting and running on a comparable scale."""
    return frames.withColumns(
        {f"log_std_{axis}": F.log(col(f"std_{axis}") + _NOISE_FLOOR) for axis in AXES}
    )


def squared_distance(prefix: str = "") -> str:
    """Build SQL for the sum of a frame's squared z-scores, using the mean and variance columns with this prefix."""
    return " + ".join(
        f"pow({name} - {prefix}centre_{name}, 2) / {prefix}var_{name}"
        for name in FEATURES
    )


def is_labelled() -> Column:
    """Return a predicate that is true when ``action`` is neither null nor empty."""
    return coalesce(col("action") != "", lit(False))


class ActivityModel:
    """Gaussian naive Bayes model loaded from ``path``, with each feature's mean and variance per sensor and activity.

    The methods expect distinct frames with a ``sensor`` column and the mean and standard deviation of each axis.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.classes = spark.read.schema(MODEL_SCHEMA).parquet(path)

    @classmethod
    def fit(cls, frames: DataFrame, path: str) -> ActivityModel:
        """Fit the model on frame statistics with ``action`` as the label, and save it to ``path``."""
        means = (avg(name).alias(f"centre_{name}") for name in FEATURES)
        variances = (
            (var_pop(name) + _NOISE_FLOOR / 10).alias(f"var_{name}")
            for name in FEATURES
        )
        class_stats = (
            with_features(frames)
            .groupBy(*ACTIVITY)
            .agg(count("*").alias("frames"), *means, *variances)
        )
        class_stats.write.parquet(path)
        return cls(frames.sparkSession, path)

    def predict(self, frames: DataFrame) -> DataFrame:
        """Add the most likely class as ``predicted_action``, or the most frequent class for an unseen sensor."""
        log_var_sql = " + ".join(f"ln(class.var_{name})" for name in FEATURES)
        scored = self._best_class(
            frames,
            f"{squared_distance('class.')} + {log_var_sql} - 2 * ln(class.frames)",
        )
        return scored.select(
            *frames.columns,
            coalesce("best.label", lit(self._commonest)).alias("predicted_action"),
        )

    def novelty(self, frames: DataFrame) -> DataFrame:
        """Add ``nearest_action`` and a ``novelty`` score, the root mean square of the z-scores against that class."""
        scored = self._best_class(
            frames, f"sqrt(({squared_distance('class.')}) / {len(FEATURES)})"
        )
        return scored.selectExpr(
            *frames.columns, "best.label AS nearest_action", "best.cost AS novelty"
        )

    @cached_property
    def _commonest(self) -> str | None:
        majority_class = self.classes.orderBy(desc("frames"), "action").first()
        return majority_class.action if majority_class else None

    @cached_property
    def _parts(self) -> list[DataFrame]:
        """The model split into lookup tables small enough to broadcast, each with one ``classes`` array per sensor."""
        size_bytes = (
            self.classes.agg(
                F.sum(zeroifnull(octet_length("action")) + _CLASS_BYTES)
            ).first()[0]
            or 0
        )
        num_shards = 2 * size_bytes // BROADCAST_BYTES + 1
        shards = (
            self.classes.filter(pmod(xxhash64(*ACTIVITY), lit(num_shards)) == i)
            for i in range(num_shards)
        )
        return [
            prepare_lookup(
                shard.groupBy("sensor").agg(collect_list(struct("*")).alias("classes"))
            )
            for shard in shards
        ]

    def _best_class(self, frames: DataFrame, cost_sql: str) -> DataFrame:
        """Add the lowest cost and its label as ``best``. ``cost_sql`` refers to the features and a ``class`` struct."""
        min_cost_class = expr(
            f"array_min(transform(classes, class -> struct({cost_sql} AS cost, class.action AS label)))"
        )
        scored = with_features(frames).withColumn("best", lit(None))
        for shard in self._parts:
            joined = null_safe_join(scored, shard, ["sensor"], "left")
            scored = joined.withColumn("best", least("best", min_cost_class)).drop(
                "classes"
            )
        return scored


def evaluate(predictions: DataFrame, path: str) -> float | None:
    """Write the confusion matrix counts to ``path`` and return the accuracy."""
    confusion = predictions.groupBy("action", "predicted_action").agg(
        count("*").alias("frames")
    )
    correct = when(col("action") == col("predicted_action"), col("frames")).otherwise(0)
    confusion, observation = storage.observe_metrics(
        confusion, accuracy=try_divide(F.sum(correct), F.sum("frames"))
    )
    confusion.write.parquet(path)
    log.info(
        "accuracy on held-out wearers: %s; confusion counts in %s",
        observation.get["accuracy"],
        path,
    )
    return observation.get["accuracy"]


def label_job(
    samples: DataFrame, model: ActivityModel, folder: str, batch_rows: int = 0
) -> tuple[Job, KeyedTable]:
    """Build a job that upserts a frame's predicted label whenever the frame receives a new sample.

    ``samples`` must be a deduplicated stream with the axis columns and a ``labelled`` flag. The state holds each
    frame's statistical moments, not its samples. The partition count is sized for the frames in ``batch_rows`` samples.
    """
    keys = [*SERIES, "frame_no"]
    frames = (
        samples.groupBy(*SERIES, floor_divide("ts", FRAME_LENGTH).alias("frame_no"))
        .agg(*frame_measures(), count_if(~col("labelled")).alias("unlabelled"))
        .filter(col("samples") >= FRAME_SAMPLES)
        .select(*keys, "samples", "unlabelled", *MEAN_STD_FEATURES)
    )
    table = KeyedTable(
        samples.sparkSession, f"{folder}/tables/frame_labels", FRAME_LABELS_SCHEMA, keys
    )
    sink = TransformingSink(model.predict, table)
    return (
        Job(
            "frame_labels",
            frames,
            sink,
            folder,
            mode="update",
            batch_rows=batch_rows // FRAME_SAMPLES,
        ),
        table,
    )


def rank_anomalous_frames(frames: DataFrame, model_path: str) -> DataFrame:
    """Rank all frames by distance to their sensor's nearest known activity, with rank 1 the most anomalous.

    The model is fitted on labelled frames only, so a new, unlabelled activity gets a high novelty score.
    A sensor with no labels uses all of its own frames as the baseline.
    """
    labelled = frames.filter(is_labelled())
    unlabelled_sensor_frames = frames.join(
        prepare_lookup(labelled.select("sensor").distinct()), "sensor", "anti"
    )
    model = ActivityModel.fit(
        labelled.unionByName(unlabelled_sensor_frames), model_path
    )
    scores = model.novelty(frames).selectExpr(
        *FRAME_KEYS, "nearest_action", "novelty", "-novelty AS normality"
    )
    return number_rows(scores, [], ["normality", *FRAME_KEYS], "novelty_rank").drop(
        "normality"
    )
