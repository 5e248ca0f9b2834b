"""Projection helpers for finding variable-width columns and avoiding re-evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct", "variant")


def variable_width_columns(rows: DataFrame) -> list[str]:
    """Return the names of the columns with variable-width types."""
    return [name for name, dtype in rows.dtypes if dtype.startswith(_VARIABLE_WIDTH)]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so later filters do not re-evaluate the expressions.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would
    parse every line or payload several times. It does not push such filters through a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )
