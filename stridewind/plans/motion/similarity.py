"""Nearest-neighbour search for wearers with similar motion profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridewind.operators.nearest import nearest_neighbours
from stridewind.plans.motion.frames import MEAN_STD_FEATURES, frame_measures
from stridewind.plans.motion.samples import ACTIVITY, filter_accelerometers, drop_nulls
from stridewind.schemas import AXES


def find_similar_wearers(
    samples: DataFrame, k: int = 5, min_samples: int = 20
) -> DataFrame:
    """Find each wearer's ``k`` nearest neighbours per accelerometer and activity, by axis mean and standard deviation."""
    profiles = (
        drop_nulls(filter_accelerometers(samples), "usid", "action", *AXES)
        .groupBy(*ACTIVITY, "usid")
        .agg(*frame_measures())
        .filter(col("samples") >= min_samples)
    )
    neighbours = nearest_neighbours(profiles, ACTIVITY, "usid", MEAN_STD_FEATURES, k)
    return neighbours.selectExpr(
        *ACTIVITY, "usid", "place", "neighbour AS neighbour_usid", "distance"
    )
