"""Find neighbouring stations by correlating daily temperature changes, as the data has no coordinates.

Each pair is correlated over its overlapping dates only, so candidates cannot be pruned with an index. The
all-pairs comparison is split into tiles of a fixed number of stations. Each task compares one pair of tiles
and emits only the top matches for each station.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from stridewind.operators.joins import prepare_lookup
from stridewind.plans.weather.days import PLAUSIBLE_TMED
from stridewind.storage import materialize

TILE_STATIONS = 128

_SERIES_KEYS = ["provincia", "indicativo"]
_MATCHES_SCHEMA = "provincia string, indicativo string, reference_code string, shared_days bigint, correlation double"
# A series with a range of at most _FLAT is constant up to rounding error. Ranking rounds correlations to _DECIMALS.
_FLAT, _DECIMALS = 1e-6, 9


def _daily_changes(days: DataFrame) -> DataFrame:
    """Return one row per province and station, with sorted ``days`` and their day-over-day temperature ``changes``."""
    date_window = Window.partitionBy(*_SERIES_KEYS).orderBy("day")
    valid_days = days.where(
        col("provincia").isNotNull() & col("tmed").between(*PLAUSIBLE_TMED)
    )
    change = when(
        lag("day").over(date_window) == col("day") - 1,
        col("tmed") - lag("tmed").over(date_window),
    )
    changes = (
        valid_days.withColumn("day", unix_date("fecha"))
        .withColumn("change", change)
        .where("change IS NOT NULL")
    )
    series = changes.groupBy(*_SERIES_KEYS).agg(
        sort_array(collect_list(struct("day", "change"))).alias("series")
    )
    return series.selectExpr(
        *_SERIES_KEYS, "series.day AS days", "series.change AS changes"
    )


def _make_tile_matcher(
    top_k: int, min_days: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the ``applyInPandas`` function. Closures are pickled by value, so executors do not need this package."""

    def find_top_matches(pdf: pd.DataFrame) -> pd.DataFrame:
        candidates = pdf[~pdf["asks"]]
        date_index = np.unique(np.concatenate(pdf["days"].tolist()))
        codes = candidates["indicativo"].to_numpy()
        matrix = np.full((len(candidates), len(date_index)), np.nan)
        for row, candidate in zip(matrix, candidates.itertuples()):
            row[np.searchsorted(date_index, candidate.days)] = candidate.changes
        matches = []
        for station in pdf[pdf["asks"]].itertuples():
            candidate_changes = matrix[:, np.searchsorted(date_index, station.days)]
            shared_days = np.isfinite(candidate_changes).sum(axis=1)
            eligible = np.flatnonzero(
                (shared_days >= min_days) & (codes != station.indicativo)
            )
            pairs = np.stack(
                [
                    candidate_changes[eligible],
                    candidate_changes[eligible] * 0 + station.changes,
                ]
            )
            has_variance = (
                np.nanmax(pairs, axis=2) - np.nanmin(pairs, axis=2) > _FLAT
            ).all(axis=0)
            eligible = eligible[has_variance]
            pairs = pairs[:, has_variance]
            pairs = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
            correlations = pairs.prod(axis=0).sum(axis=1) / np.sqrt(
                (pairs**2).sum(axis=2).prod(axis=0)
            )
            scored_matches = zip(codes[eligible], shared_days[eligible], correlations)
            top_matches = sorted(
                scored_matches,
                key=lambda match: (-round(match[2], _DECIMALS), match[0]),
            )[:top_k]
            matches += [
                (station.provincia, station.indicativo, *match) for match in top_matches
            ]
        return pd.DataFrame(matches)

    return find_top_matches


def find_most_correlated_stations(
    days: DataFrame, top_k: int = 5, min_days: int = 30, tile_size: int = TILE_STATIONS
) -> DataFrame:
    """Return each station's ``top_k`` most correlated peers in its province, sharing at least ``min_days`` changes."""
    series = materialize(_daily_changes(days).where(size("days") >= min_days))
    tile_counts = series.groupBy("provincia").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiled = series.join(prepare_lookup(tile_counts), "provincia")
    tile = pmod(xxhash64("indicativo"), col("tiles"))
    other_tile = col("other")
    replicated = tiled.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    replicated = replicated.withColumn("asks", explode(lit([True, False])))
    pair_id = when(col("asks"), tile * col("tiles") + other_tile).otherwise(
        other_tile * col("tiles") + tile
    )
    tile_pairs = replicated.withColumn("pair", pair_id).groupBy("provincia", "pair")
    matches = tile_pairs.applyInPandas(
        _make_tile_matcher(top_k, min_days), _MATCHES_SCHEMA
    )
    rank_window = Window.partitionBy(*_SERIES_KEYS).orderBy(
        F.round("correlation", _DECIMALS).desc(), "reference_code"
    )
    ranked = matches.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_k
    )
    return ranked.select(
        *_SERIES_KEYS, "place", "reference_code", "shared_days", "correlation"
    )
