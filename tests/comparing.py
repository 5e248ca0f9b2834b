"""Helpers for comparing Spark results with expected rows, ignoring row order and allowing a float tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stridewind.sources.tables import TABLE_SCHEMAS


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact_values,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected


def assert_rows(result: DataFrame | list[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(result if isinstance(result, list) else collect_rows(result))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def least_squares_offsets(rows: list[tuple]) -> dict[tuple, float]:
    """Fit ``value = level + offset`` by dense least squares to ``(group, unit, period, value)`` rows."""
    offsets = {}
    for group, group_df in pd.DataFrame(
        rows, columns=["group", "unit", "period", "value"]
    ).groupby("group"):
        unit_dummies = pd.get_dummies(group_df["unit"], dtype=float)
        weights = np.sqrt(unit_dummies.sum())
        design_matrix = (
            unit_dummies - unit_dummies.groupby(group_df["period"]).transform("mean")
        ) / weights
        target = group_df["value"] - group_df.groupby("period")["value"].transform(
            "mean"
        )
        # The minimum weighted-norm solution has a weighted sum of zero in each connected component.
        solution = np.linalg.lstsq(design_matrix, target, rcond=1e-9)[0] / weights
        offsets |= {(group, unit): offset for unit, offset in solution.items()}
    return offsets
