"""Helpers for combining DataFrames: unions by name, null-safe joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit

from stridewind.operators.projection import variable_width_columns
from stridewind.storage import materialize_with_metrics

BROADCAST_BYTES = 32 * 2**20


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), tables
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The output key columns come from ``rows``."""
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def prepare_lookup_with_metrics(
    lookup: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`prepare_lookup`, but also return the table's row ``count`` and the given aggregates."""
    widths = (
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name in variable_width_columns(lookup)
    )
    row_bytes = expr(" + ".join([str(32 + 8 * len(lookup.columns)), *widths]))
    table, metrics = materialize_with_metrics(
        lookup, bytes=coalesce(F.sum(row_bytes), lit(0)), **aggregates
    )
    return (
        broadcast(table) if metrics["bytes"] <= BROADCAST_BYTES else table.hint("merge")
    ), metrics


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table for joining, and broadcast it only if its measured size allows.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions. It cannot
    do that when an aggregate is joined directly, because that side has no shuffle of its own.
    """
    return prepare_lookup_with_metrics(lookup)[0]
