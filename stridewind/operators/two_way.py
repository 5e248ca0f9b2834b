"""Two-way fixed effects: a least-squares fit of ``value = period level + unit offset`` per group.

Eliminating the levels leaves a sparse system ``A offset = b``. Multiplying a vector by ``A`` amounts to
joining each row to its unit's entry, subtracting the period mean and summing per unit, so the conjugate
gradient method solves the system without building unit pairs. In standard notation, ``direction`` is p
and ``response`` is Ap.

The iteration starts at zero and is preconditioned by each unit's row count, which keeps the weighted sum
of offsets at zero in every connected component (units linked by shared periods). This is the required
normalisation, so the components never need to be computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from stridewind.operators.joins import prepare_lookup, prepare_lookup_with_metrics
from stridewind.storage import LoopState, materialize

TASK_ROWS = 500_000
_TOLERANCE = 1e-12
_MAX_STEPS = 100_000
_UNIT = ["group", "unit"]
_PERIOD = ["group", "period"]


def _solve_in_tasks(panel_df: DataFrame) -> DataFrame:
    """Solve each group in a single task. The caller must check that the groups are small enough."""

    def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
        unit, unit_labels = pd.factorize(pdf["unit"])
        period, _ = pd.factorize(pdf["period"])
        unit_size = np.bincount(unit)
        period_size = np.bincount(period)

        def sum_demeaned_by_unit(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                unit, values - (np.bincount(period, values) / period_size)[period]
            )

        offset = np.zeros(len(unit_labels))
        residual = sum_demeaned_by_unit(pdf["value"].to_numpy())
        direction = residual / unit_size
        for _ in range(_MAX_STEPS):
            error = residual @ (residual / unit_size)
            if error <= _TOLERANCE:
                return pd.DataFrame(
                    {
                        "group": pdf["group"].iloc[0],
                        "unit": unit_labels,
                        "size": unit_size,
                        "offset": offset,
                    }
                )
            response = sum_demeaned_by_unit(direction[unit])
            alpha = error / (direction @ response)
            offset = offset + alpha * direction
            residual = residual - alpha * response
            beta = residual @ (residual / unit_size) / error
            direction = residual / unit_size + beta * direction
        raise ArithmeticError("the offsets did not converge")

    output_schema = panel_df.selectExpr(
        "group", "unit", "bigint(NULL) AS size", "double(NULL) AS offset"
    ).schema
    return panel_df.groupBy("group").applyInPandas(solve_group, output_schema)


def _aggregate_per_unit(
    panel_df: DataFrame, values_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Join the period means of ``values_df`` to each row as ``level``, then aggregate per unit."""
    levels_df = values_df.groupBy(*_PERIOD).agg(avg("value").alias("level"))
    return (
        panel_df.join(prepare_lookup(levels_df), _PERIOD)
        .groupBy(*_UNIT)
        .agg(*agg_exprs)
    )


def _with_matrix_product(state_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``direction`` vector."""
    directions_df = prepare_lookup(
        state_df.select(*_UNIT, col("direction").alias("value"))
    )
    levels_df = _aggregate_per_unit(
        panel_df,
        panel_df.drop("value").join(directions_df, _UNIT),
        F.sum("level").alias("levels"),
    )
    return (
        state_df.join(levels_df, _UNIT)
        .withColumn("response", expr("size * direction - levels"))
        .drop("levels")
    )


def _compute_step_sizes(state_df: DataFrame) -> DataFrame:
    """Compute ``alpha`` and ``beta`` for each group that has not converged.

    The next iteration's error is expanded algebraically to avoid another pass over the data.
    """
    return (
        state_df.groupBy("group")
        .agg(
            expr("sum(residual * residual / size) AS error"),
            expr("sum(direction * response) AS curvature"),
            expr("sum(residual * response / size) AS linear"),
            expr("sum(response * response / size) AS quadratic"),
        )
        .where(col("error") > _TOLERANCE)
        .withColumn("alpha", expr("error / curvature"))
        .withColumn(
            "beta",
            expr("greatest(1 + alpha * (alpha * quadratic - 2 * linear) / error, 0)"),
        )
        .select("group", "alpha", "beta")
    )


def _solve_distributed(panel_df: DataFrame) -> DataFrame:
    """Run the conjugate gradient iteration as joins and aggregations, for groups of any size."""
    state_df = _aggregate_per_unit(
        panel_df,
        panel_df,
        count("*").alias("size"),
        expr("sum(value - level) AS residual"),
    )
    loop_state = LoopState()
    state_df = loop_state.advance(
        state_df.withColumns({"offset": lit(0.0), "direction": expr("residual / size")})
    )
    for _ in range(_MAX_STEPS):
        state_df = loop_state.advance(_with_matrix_product(state_df, panel_df))
        step_sizes_df, metrics = prepare_lookup_with_metrics(
            _compute_step_sizes(state_df)
        )
        if not metrics["count"]:
            return state_df.select(*_UNIT, "size", "offset")
        state_df = (
            state_df.join(step_sizes_df, "group", "left")
            .fillna(0.0, ["alpha", "beta"])
            .withColumn("offset", expr("offset + alpha * direction"))
            .withColumn("residual", expr("residual - alpha * response"))
            .withColumn("direction", expr("residual / size + beta * direction"))
            .drop("alpha", "beta", "response")
        )
    raise ArithmeticError("the offsets did not converge")


def fit_unit_offsets(
    df: DataFrame,
    group: str,
    unit: str,
    period: str,
    value: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return each unit's row count (``size``) and fitted ``offset``. Input columns must not contain nulls.

    Groups of up to ``task_rows`` rows are solved in a single task; larger ones use the distributed solver.
    """
    panel_df = materialize(
        df.select(group, unit, period, value).toDF("group", "unit", "period", "value")
    )
    large_groups_df, metrics = prepare_lookup_with_metrics(
        panel_df.groupBy("group")
        .count()
        .where(col("count") > task_rows)
        .select("group")
    )
    if metrics["count"]:
        small_group_offsets_df = _solve_in_tasks(
            panel_df.join(large_groups_df, "group", "anti")
        )
        offsets_df = small_group_offsets_df.unionByName(
            _solve_distributed(
                materialize(panel_df.join(large_groups_df, "group", "semi"))
            )
        )
    else:
        offsets_df = _solve_in_tasks(panel_df)
    return offsets_df.toDF(group, unit, "size", "offset")
