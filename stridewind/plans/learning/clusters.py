"""Grouping frames into movement patterns without their labels, by k-means for each accelerometer.

Every pass is one aggregation over the frames of all sensors, and only its few rows per sensor are collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    row_number,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from stridewind import storage
from stridewind.plans.motion.frames import FRAME, POSTURE_AND_SPREAD
from stridewind.plans.motion.samples import accelerometers

Centres = list[list[float]]

# How many of a sensor's frames, chosen by a hash of their key, the first centres are found among.
SEED_FRAMES = 1_000
_SEED_PASSES = 20
# A division is settled when reassigning its frames would lower the squared distances by less than this share.
_SETTLED = 0.005


class _Division(NamedTuple):
    """Every frame belongs to its nearest anchor; ``means`` are the centres of the clusters so formed."""

    anchors: Centres
    means: Centres
    scatter: float


def _squared_distances(centres: Mapping[str, Centres]) -> Column:
    """From a frame to each centre of its sensor."""

    def to_centre(centre: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {at!r}D, 2)" for name, at in zip(POSTURE_AND_SPREAD, centre)
        )

    arrays = {
        sensor: expr(f"array({', '.join(map(to_centre, own))})")
        for sensor, own in centres.items()
    }
    return coalesce(
        *(when(col("sensor") == sensor, array) for sensor, array in arrays.items()),
        lit([0.0]),
    )


def _assigned(frames: DataFrame, anchors: Mapping[str, Centres]) -> DataFrame:
    nearest = {
        "cost": array_min("costs"),
        "cluster_id": expr("int(array_position(costs, array_min(costs)) - 1)"),
    }
    return (
        frames.withColumn("costs", _squared_distances(anchors))
        .withColumns(nearest)
        .drop("costs")
    )


def _rough_centres(points: np.ndarray, count: int) -> Centres:
    """Seeded k-means++ on a small sample, which spares most of the passes over all frames."""
    random, centres = np.random.default_rng(1), points[:1]

    def costs() -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    while len(centres) < count and (weights := costs().min(axis=1)).any():
        centres = np.vstack(
            [centres, points[np.argmax(weights / random.exponential(size=len(points)))]]
        )
    for _ in range(_SEED_PASSES):
        nearest = costs().argmin(axis=1)
        centres = np.array(
            [points[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centres.tolist()


def _seeds(frames: DataFrame, count: int) -> dict[str, Centres]:
    place = row_number().over(
        Window.partitionBy("sensor").orderBy(xxhash64(*FRAME), *FRAME)
    )
    drawn = frames.select("sensor", *POSTURE_AND_SPREAD, place.alias("place")).where(
        col("place") <= SEED_FRAMES
    )
    samples = drawn.toArrow().to_pandas().sort_values("place").groupby("sensor")
    return {
        sensor: _rough_centres(sample[POSTURE_AND_SPREAD].to_numpy(), count)
        for sensor, sample in samples
    }


def cluster_summaries(frames: DataFrame, anchors: Mapping[str, Centres]) -> DataFrame:
    """One pass: the mean, scatter, cost and farthest member of the frames that are nearest to each anchor."""
    return (
        _assigned(frames.where(col("sensor").isin(*anchors)), anchors)
        .groupBy("sensor", "cluster_id")
        .agg(
            F.array(*map(avg, POSTURE_AND_SPREAD)).alias("mean"),
            (F.count("*") * sum(map(var_pop, POSTURE_AND_SPREAD))).alias("scatter"),
            F.sum("cost").alias("cost"),
            F.max(struct("cost", F.array(*POSTURE_AND_SPREAD).alias("vector"))).alias(
                "farthest"
            ),
        )
    )


def _improved(
    clusters: list[Row], anchors: Centres, count: int
) -> tuple[Centres, _Division | None]:
    """The next anchors, and the division that they are the means of unless an empty cluster had to be refilled."""
    used = [anchors[cluster.cluster_id] for cluster in clusters]
    farthest = max(cluster.farthest for cluster in clusters)
    if len(clusters) < count and farthest.cost > 0:
        return [*used, farthest.vector], None
    means = [cluster.mean for cluster in clusters]
    return means, _Division(used, means, sum(cluster.scatter for cluster in clusters))


def _settled(frames: DataFrame, count: int) -> dict[str, _Division]:
    """Go on until no cluster is empty and every sensor's division is settled."""
    anchors, divisions = _seeds(frames, count), {}
    while anchors:
        summaries = sorted(cluster_summaries(frames, anchors).collect())
        for sensor in list(anchors):
            clusters, previous = [
                row for row in summaries if row.sensor == sensor
            ], divisions.get(sensor)
            if (
                previous
                and sum(cluster.cost for cluster in clusters)
                >= (1 - _SETTLED) * previous.scatter
            ):
                del anchors[sensor]
            else:
                anchors[sensor], divisions[sensor] = _improved(
                    clusters, anchors[sensor], count
                )
    return divisions


def movement_patterns(
    frames: DataFrame, centres_path: str, count: int = 8
) -> DataFrame:
    """Each accelerometer frame's cluster and its distance from that cluster's centre. Saves the centres."""
    frames = storage.materialize(
        accelerometers(frames).select(*FRAME, *POSTURE_AND_SPREAD)
    )
    divisions = _settled(frames, count)
    means = {sensor: division.means for sensor, division in divisions.items()}
    centres = [
        (sensor, index, *mean)
        for sensor, own in means.items()
        for index, mean in enumerate(own)
    ]
    layout = "sensor string, cluster_id int, " + ", ".join(
        f"{name} double" for name in POSTURE_AND_SPREAD
    )
    frames.sparkSession.createDataFrame(centres, layout).write.parquet(centres_path)
    members = _assigned(
        frames, {sensor: division.anchors for sensor, division in divisions.items()}
    )
    distance = sqrt(get(_squared_distances(means), "cluster_id"))
    return members.select(*FRAME, "cluster_id", distance.alias("distance"))
