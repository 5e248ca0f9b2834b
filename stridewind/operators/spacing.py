"""Greedy event throttling: accept an event only if it is a minimum distance after the last accepted one.

The rule is sequential, but earlier blocks only affect which of a block's leading events is accepted
first. Each block therefore precomputes its routes: pairs that map each candidate first event to the
resulting last accepted event. Usually all routes end at the same event, which determines the next
block's initial state. Otherwise, they are composed with the routes of earlier blocks, doubling the
lookback distance on each iteration.

With a spacing of 5, a block with events at 1, 3, 7 and 20 has the routes 1 -> 20, 3 -> 20 and 7 -> 20,
so the next block starts from 20 regardless of earlier blocks. Without the event at 20, the routes are
1 -> 7, 3 -> 3 and 7 -> 7, and the result depends on the previous block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_element_at,
    when,
)

from stridewind.operators.joins import prepare_lookup, union_by_name
from stridewind.operators.running import running_maximum
from stridewind.operators.series import BLOCK_BITS
from stridewind.storage import (
    LoopState,
    materialize_with_metrics,
    materialize_step,
    observe_metrics,
)


def _meets_min_spacing(event: Column, last_accepted: Column, spacing: int) -> Column:
    return coalesce(event - last_accepted >= spacing, lit(True))


def _accepted(events: Column, last_accepted: Column, spacing: int) -> Column:
    """Return the accepted events of a sorted array, given the previously accepted event (null if none)."""

    def append_if_accepted(acc: Column, event: Column) -> Column:
        latest = coalesce(try_element_at(acc, lit(-1)), last_accepted)
        return when(
            _meets_min_spacing(event, latest, spacing), array_append(acc, event)
        ).otherwise(acc)

    return aggregate(events, array().cast("array<bigint>"), append_if_accepted)


def _route_struct(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _build_block_routes(events: Column, spacing: int, block_bits: int) -> Column:
    """Build one route per event the previous block may suppress, plus one for the next event (null if none)."""

    def find_last_accepted(first: Column) -> Column:
        return aggregate(
            events,
            first,
            lambda last, event: when(event - last >= spacing, event).otherwise(last),
        )

    suppressible = F.filter(
        events, lambda event: event.bitwiseAND((1 << block_bits) - 1) < spacing
    )
    first_candidates = array_append(suppressible, get(events, size(suppressible)))
    return transform(
        first_candidates, lambda first: _route_struct(first, find_last_accepted(first))
    )


def _join_earlier_routes(
    blocks_df: DataFrame, routes_df: DataFrame, keys: Sequence[str], lag: int
) -> DataFrame:
    """Join each block to the routes from ``lag`` blocks earlier. An empty block suppresses no events."""
    earlier_df = routes_df.select(
        *keys, (col("block") + lag).alias("block"), col("routes").alias("earlier")
    )
    null_position = lit(None).cast("bigint")
    joined_df = blocks_df.join(earlier_df, [*keys, "block"], "left")
    return joined_df.withColumn(
        "earlier",
        coalesce("earlier", array(_route_struct(null_position, null_position))),
    )


def spaced_events(
    events: DataFrame,
    keys: Sequence[str],
    position: str,
    spacing: int,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add an ``accepted`` flag for events at least ``spacing`` after the last accepted event in their series."""
    if not 0 < spacing <= 1 << block_bits:
        raise ValueError("the spacing must be positive and no wider than a block")
    passthrough_cols = [
        name for name in events.columns if name not in (*keys, position)
    ]
    positions = col(f"events.{position}")
    undecided_count = count_if(size(array_distinct("routes.last")) > 1)

    def extend_route(route: Column) -> Column:
        eligible = F.filter(
            "routes",
            lambda candidate: _meets_min_spacing(
                candidate["first"], route["last"], spacing
            ),
        )
        return _route_struct(route["first"], eligible[0]["last"])

    blocks_df, metrics = materialize_with_metrics(
        events.groupBy(*keys, shiftright(position, block_bits).alias("block"))
        .agg(
            sort_array(collect_list(struct(position, *passthrough_cols))).alias(
                "events"
            )
        )
        .withColumn("routes", _build_block_routes(positions, spacing, block_bits)),
        undecided=undecided_count,
    )
    routes_df = blocks_df.drop("events")
    lag = 1
    loop_state = LoopState()
    while metrics["undecided"]:
        composed_df = _join_earlier_routes(routes_df, routes_df, keys, lag).withColumn(
            "routes", transform("earlier", extend_route)
        )
        composed_df, observation = observe_metrics(
            composed_df.drop("earlier"), undecided=undecided_count
        )
        routes_df = loop_state.advance(composed_df)
        metrics = observation.get
        lag *= 2
    return (
        _join_earlier_routes(blocks_df, routes_df, keys, 1)
        .withColumn("taken", _accepted(positions, col("earlier")[0]["last"], spacing))
        .select(*keys, "taken", inline("events"))
        .select(
            *events.columns, array_contains("taken", col(position)).alias("accepted")
        )
    )


def _find_successors(
    events: DataFrame, keys: Sequence[str], position: str, spacing: int
) -> DataFrame:
    """Find each event's earliest eligible successor, ``_to``, using a running maximum in reverse order."""
    reversed_position = bitwise_not(position)
    candidates_df = events.select(
        *keys,
        reversed_position.alias("_at"),
        reversed_position.alias("_offer"),
        lit(False).alias("_asks"),
    )
    earliest = bitwise_not(try_add(position, lit(spacing))).alias("_at")
    probes_df = events.select(
        *keys, position, earliest, lit(True).alias("_asks")
    ).filter("_at IS NOT NULL")
    matched_df = running_maximum(
        union_by_name([candidates_df, probes_df]),
        keys,
        ["_at", "_asks"],
        "_offer",
        "_to",
    )
    return matched_df.filter("_asks AND _to IS NOT NULL").select(
        *keys, position, bitwise_not("_to").alias("_to")
    )


def spaced_dense_events(
    events: DataFrame, keys: Sequence[str], position: str, spacing: int
) -> DataFrame:
    """Flag events like :func:`spaced_events` when a block may have too many to collect into one row.

    The accepted events form a chain of successors from the first event. Pointer jumping doubles both the
    known part of the chain and the jump length on each iteration, so no events are ever collected.
    """
    if spacing <= 0:
        raise ValueError("the spacing must be positive")
    events = materialize_step(events)
    event_keys = [*keys, position]
    chain_state = LoopState()
    jump_state = LoopState()
    chain_df = events.groupBy(*keys).agg(F.min(position).alias(position))
    jumps_df = jump_state.advance(_find_successors(events, keys, position, spacing))
    while not jumps_df.isEmpty():
        chain_df = chain_state.advance(
            chain_df.union(
                jumps_df.join(chain_df, event_keys, "semi").select(*keys, "_to")
            )
        )
        two_hop_df = jumps_df.join(
            prepare_lookup(jumps_df.toDF(*keys, "_to", "_beyond")), [*keys, "_to"]
        )
        jumps_df = jump_state.advance(
            two_hop_df.select(*event_keys, col("_beyond").alias("_to"))
        )
    flagged_df = events.join(
        chain_df.withColumn("accepted", lit(True)), event_keys, "left"
    )
    return flagged_df.select(*events.columns, isnotnull("accepted").alias("accepted"))
