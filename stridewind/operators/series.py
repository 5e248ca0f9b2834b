"""Window operators over ordered series of any length.

A series is a set of rows with the same keys, ordered by an integer position that is unique within it.
A window over a whole series would shuffle all of its rows to one task. Instead, positions are bucketed into
blocks of ``2 ** block_bits`` and windows run per block. Dependencies across block boundaries are handled in
one of two ways:

* if only rows within a known distance matter, they are replicated into the adjacent block;
* otherwise each block passes its first and last item to a parent scope, and so on up to the whole series.
  None of these windows holds more than 32,768 rows.

All block windows share the same partitioning, so chaining them costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

# Blocks span about 69 seconds when positions are in nanoseconds.
BLOCK_BITS = 36
# A block of this width holds at most 32,768 positions, however dense the series is.
NARROW_BLOCK_BITS = 15
# Each scope spans 16,384 child scopes.
_SCOPE_BITS = 14
# Offset added to parent scope ids so they do not collide with block ids.
_SCOPE_ID_OFFSET = 2**62


def assign_blocks(
    rows: DataFrame,
    position: str,
    before: int = 0,
    after: int = 0,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add each row's ``block`` id, and replicate rows within a block's ``before`` and ``after`` margins into it.

    If either margin is set, also add ``offset``, relative to the block's start, and ``own``, which is
    false for replicated rows. Apply :func:`block_window` and then filter on ``own``.
    """
    width = 1 << block_bits
    if max(before, after) > width:
        raise ValueError(f"a margin cannot be wider than a block ({width})")
    if not before and not after:
        return rows.withColumn("block", shiftright(position, block_bits))
    offset = f"({position} & {width - 1}L)"
    block_deltas = expr(
        f"explode(sequence(if({offset} < {after}, -1, 0), if({offset} >= {width - before}, 1, 0)))"
    )
    return rows.withColumn("_move", block_deltas).selectExpr(
        *rows.columns,
        f"shiftright({position}, {block_bits}) + _move AS block",
        f"{offset} - _move * {width}L AS offset",
        "_move = 0 AS own",
    )


def block_window(keys: Sequence[str]) -> WindowSpec:
    """Return an ordered window over one block of a series, including its margins."""
    return Window.partitionBy("block", *keys).orderBy("offset")


def _parent_scope_ids(position: str, block_bits: int) -> list[Column]:
    bit_widths = range(block_bits + _SCOPE_BITS, 64, _SCOPE_BITS)
    return [
        *(shiftright(position, bits) + _SCOPE_ID_OFFSET for bits in bit_widths),
        lit(_SCOPE_ID_OFFSET),
    ]


def _fill_neighbours_in_scope(
    rows: DataFrame, scope: Column | str, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Fill null ``previous`` and ``following`` values from adjacent rows in the same scope."""
    window = Window.partitionBy(scope, *keys).orderBy(position)
    return rows.withColumns(
        {
            "previous": coalesce("previous", lag(value).over(window)),
            "following": coalesce("following", lead(value).over(window)),
        }
    )


def at_block_edge() -> Column:
    """Return a predicate for rows that are still missing a neighbour after :func:`neighbours_in_block`."""
    return expr("previous IS NULL OR following IS NULL")


def neighbours_in_block(
    blocks: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Add the lag (``previous``) and lead (``following``) of the non-null column ``value`` within each block.

    Expects the output of :func:`assign_blocks` without margins.
    """
    typed_null = lit(None).cast(blocks.schema[value].dataType)
    return _fill_neighbours_in_scope(
        blocks.withColumns({"previous": typed_null, "following": typed_null}),
        "block",
        keys,
        position,
        value,
    )


def neighbours_across_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Fill the neighbours that :func:`neighbours_in_block` left null, however far apart the blocks are.

    The input is scanned twice. Rows that do not match :func:`at_block_edge` may be filtered out beforehand.
    """
    edge_rows = rows.filter(at_block_edge())
    block_id = shiftright(position, block_bits)
    for scope in _parent_scope_ids(position, block_bits):
        edge_rows = _fill_neighbours_in_scope(
            edge_rows,
            when(at_block_edge(), scope).otherwise(block_id),
            keys,
            position,
            value,
        )
    return rows.filter(~at_block_edge()).unionByName(edge_rows)


def with_neighbours(
    blocks: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the lag (``previous``) and lead (``following``) of the non-null column ``value`` over the whole series."""
    block_neighbours = neighbours_in_block(blocks, keys, position, value).drop("block")
    return neighbours_across_blocks(block_neighbours, keys, position, value, block_bits)


def find_runs(
    blocks: DataFrame,
    keys: Sequence[str],
    position: str,
    constant: Sequence[str],
    totals: Sequence[str] = (),
    max_gap: int | None = None,
    min_length: int = 1,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal values in the ``constant`` columns (gaps and islands).

    Expects the output of :func:`assign_blocks` without margins. A gap of more than ``max_gap`` positions also
    ends a run. Returns the keys, the constant columns, each run's ``start``, ``end`` and ``length``,
    and the sum of each column in ``totals``.

    Every row starts as a run of length one. The same step then merges adjacent runs
    within blocks, within successively wider scopes, and finally within the whole series.
    """
    window = Window.partitionBy("_scope", *keys).orderBy("start")
    merge_conditions = [
        "_first",
        "_previous._last",
        *(f"{name} <=> _previous.{name}" for name in constant),
    ]
    if max_gap is not None:
        merge_conditions.append(f"try_subtract(start, _previous.end) <= {max_gap}")
    run_id = expr(f"sum(if({' AND '.join(merge_conditions)}, 0, 1))").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    neighbour_cols = {
        "_previous": lag(struct("_last", "end", *constant)).over(window),
        "_next": lead("start").over(window),
    }
    # Only a scope's first and last runs can be extended in its parent scope. The rest stay partitioned by block.
    is_boundary_run = "(_first OR _last)"
    aggregates = [
        expr("min(start) AS start"),
        expr("max(end) AS end"),
        *(expr(f"sum({name}) AS {name}") for name in ("length", *totals)),
        expr(f"bool_or({is_boundary_run} AND _previous IS NULL) AS _first"),
        expr(f"bool_or({is_boundary_run} AND _next IS NULL) AS _last"),
    ]

    def merge_runs(runs: DataFrame, scope: Column) -> DataFrame:
        with_run_ids = (
            runs.withColumn("_scope", scope)
            .withColumns(neighbour_cols)
            .withColumn("_run", run_id)
        )
        merged = with_run_ids.groupBy("_scope", *keys, "_run", *constant).agg(
            *aggregates
        )
        return merged.filter(f"{is_boundary_run} OR length >= {min_length}")

    initial_run_exprs = (
        f"{position} AS start",
        f"{position} AS end",
        "1 AS length",
        "true AS _first",
        "true AS _last",
    )
    runs = merge_runs(
        blocks.selectExpr("block", *keys, *constant, *totals, *initial_run_exprs),
        col("block"),
    )
    for scope in _parent_scope_ids("start", block_bits):
        runs = merge_runs(
            runs,
            when(expr(is_boundary_run), scope).otherwise(
                shiftright("start", block_bits)
            ),
        )
    return runs.filter(col("length") >= min_length).select(
        *keys, *constant, "start", "end", "length", *totals
    )
