"""Column expressions for text spans: structs with ``start`` and ``end`` in code points, end exclusive.

They use only built-in functions, and none is quadratic in the text length or the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(bound_values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(bound_values) + 1).cast("int")),
            bound_values,
            scan_step,
        )

    return let(values, scan)


def map_with_previous_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each span and the maximum end of the preceding spans. Spans must be sorted by start."""

    def map_spans(bound_spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(bound_spans["end"], 0), greatest)
        return let(
            max_ends,
            lambda ends: transform(bound_spans, lambda span, i: func(span, ends[i])),
        )

    return let(spans, map_spans)


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda _: lit(""),
) -> Column:
    """Replace spans, which must be sorted by start. Overlapping spans merge and use the first one's replacement."""

    def rebuild_text(utf32: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be located without scanning the preceding text.
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def render_span(span: Column, prev_end: Column) -> Column:
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        trailing_text = slice_text(array_max(spans["end"]), length(text))
        return concat(
            array_join(map_with_previous_max_end(spans, render_span), ""), trailing_text
        )

    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )
