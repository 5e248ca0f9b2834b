"""Exact k-nearest neighbours within groups of low-dimensional points, without comparing all pairs.

A k-d tree, built one level per pass, splits each group into cells of bounded size. A point's neighbours
in its own cell give an upper bound on the distance to its true neighbours, so only the other cells
within that radius need to be searched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from stridewind.operators.joins import prepare_lookup_with_metrics
from stridewind.storage import LoopState, materialize

MAX_POINTS_PER_CELL = 128


def _find_splits(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str], cell_points: int
) -> DataFrame:
    """Find each oversized cell's highest-variance axis and a near-median split that leaves points on both sides."""
    candidates = []
    for index, axis in enumerate(axes):
        low, high, median = F.min(axis), F.max(axis), percentile_approx(axis, 0.5, 100)
        split_value = coalesce(
            *(when(x.between(low, high) & (x < high), x) for x in (median, avg(axis))),
            low,
        )
        spread = when(low < high, stddev_pop(axis)).otherwise(-1.0)
        candidates.append(
            struct(
                spread.alias("spread"),
                lit(index).alias("_axis"),
                split_value.alias("_cut"),
            )
        )
    cells = points.groupBy(*keys, "_cell").agg(
        count("*").alias("size"), array_max(array(*candidates)).alias("best")
    )
    return cells.filter(col("size") > cell_points).select(
        *keys, "_cell", "best._axis", "best._cut"
    )


def _signed_distance_to_split(axes: Sequence[str]) -> Column:
    return get(array(*axes), col("_axis")) - col("_cut")


def _child_cell_id(is_upper: Column) -> Column:
    """Return the child cell's id, a bit string encoding its path from the root. Unsplit cells keep their id."""
    return concat("_cell", when(is_upper, "1").when(~is_upper, "0").otherwise(""))


def _assign_child_cells(
    points: DataFrame, splits: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    joined = points.join(splits, [*keys, "_cell"], "left")
    return joined.withColumn(
        "_cell", _child_cell_id(_signed_distance_to_split(axes) > 0)
    ).drop("_axis", "_cut")


def _expand_search_cells(
    queries: DataFrame, splits: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Route each query point to the near child cell, and also to the far one if it is closer than ``_radius``."""
    split_distance = _signed_distance_to_split(axes)
    is_far = col("_across")
    gaps = transform(
        "_gaps",
        lambda gap, index: when(
            is_far & (index == col("_axis")), split_distance
        ).otherwise(gap),
    )
    cell_distance = sqrt(aggregate("_gaps", lit(0.0), lambda acc, gap: acc + gap * gap))
    return (
        queries.join(splits, [*keys, "_cell"], "left")
        .withColumn(
            "_across",
            explode(expr("if(_cut IS NULL, array(false), array(false, true))")),
        )
        .withColumns(
            {"_cell": _child_cell_id((split_distance > 0) != is_far), "_gaps": gaps}
        )
        .filter(cell_distance < col("_radius"))
        .drop("_axis", "_cut", "_across")
    )


def _top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], n: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def _build_kd_tree(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str], cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points assigned to leaf cells of at most ``cell_points``, and the splits at each tree level."""
    levels, state = [], LoopState()
    while True:
        points = state.advance(points)
        splits, metrics = prepare_lookup_with_metrics(
            _find_splits(points, keys, axes, cell_points)
        )
        if not metrics["count"]:
            return points, levels
        levels.append(splits)
        points = _assign_child_cells(points, splits, keys, axes)


def nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    id_col: str,
    axes: Sequence[str],
    k: int,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in its group by Euclidean distance, excluding the point itself.

    ``id_col`` identifies a point within its group, and no column may be null. Returns the keys, the
    id column, ``neighbour``, ``distance`` and the 1-based rank ``place``.
    """
    points = materialize(points.select(*keys, id_col, *axes, lit("").alias("_cell")))
    # Of points with identical coordinates, only k + 1 can be among any point's nearest neighbours.
    candidates = _top_n_per_group(points, [*keys, *axes], [id_col], k + 1).drop("place")
    candidates, levels = _build_kd_tree(candidates, keys, axes, max(cell_points, k + 1))
    candidates = candidates.withColumnsRenamed(
        {id_col: "neighbour", **{axis: f"_other_{axis}" for axis in axes}}
    )
    squared_distance = " + ".join(
        f"({axis} - _other_{axis}) * ({axis} - _other_{axis})" for axis in axes
    )

    def join_candidates(queries: DataFrame) -> DataFrame:
        pairs = queries.join(candidates, [*keys, "_cell"]).filter(
            col(id_col) != col("neighbour")
        )
        return pairs.withColumn("distance", expr(f"sqrt({squared_distance})"))

    def select_nearest(pairs: DataFrame) -> DataFrame:
        distances = pairs.select(*keys, id_col, "neighbour", "distance")
        return _top_n_per_group(
            distances, [*keys, id_col], ["distance", "neighbour"], k
        )

    if not levels:
        return select_nearest(join_candidates(points))
    for splits in levels:
        points = _assign_child_cells(points, splits, keys, axes)
    same_cell_pairs = materialize(select_nearest(join_candidates(points)))
    radii = same_cell_pairs.filter(col("place") == k).select(
        *keys, id_col, col("distance").alias("_radius")
    )
    queries = (
        points.join(radii, [*keys, id_col], "left")
        .fillna({"_radius": float("inf")})
        .withColumnRenamed("_cell", "_own_cell")
        .withColumns({"_cell": lit(""), "_gaps": array_repeat(lit(0.0), len(axes))})
    )
    for splits in levels:
        queries = _expand_search_cells(queries, splits, keys, axes)
    cross_cell_pairs = join_candidates(queries.filter("_cell <> _own_cell")).filter(
        "distance < _radius"
    )
    return select_nearest(
        same_cell_pairs.unionByName(cross_cell_pairs, allowMissingColumns=True)
    )
