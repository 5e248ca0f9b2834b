"""NumPy helpers for ragged arrays, stored as flat values split into ``n`` segments by ``n + 1`` offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa

# Rows in columnar layout: equal-length arrays of 64-bit numbers.
type Columns = list[np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct values never collide."""
    hashes = (
        values.view(np.uint64)
        if values.dtype == np.int64
        else values.astype(np.uint64, copy=False)
    ) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its position within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, giving 0 for an empty one. Booleans are counted, and hash sums wrap on overflow."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def segment_digests(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-sensitive 128-bit digest of each segment's hashes, as two signed 64-bit halves."""
    positional_hashes = mix64(
        hashes + expand_segments(np.diff(offsets))[1].astype(np.uint64) * GOLDEN_GAMMA
    )
    return segment_sums(positional_hashes, offsets).view(np.int64), segment_sums(
        mix64(positional_hashes), offsets
    ).view(np.int64)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_chunks(chunks: Sequence[Columns]) -> Columns:
    """Concatenate the rows of all chunks. Requires at least one chunk."""
    return (
        chunks[0]
        if len(chunks) == 1
        else [np.concatenate(column) for column in zip(*chunks)]
    )


def run_starts(columns: Columns) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_first)


def duplicated(
    hashes: np.ndarray, keep: Literal["first", False] = "first"
) -> np.ndarray:
    """Return the same mask as pandas' ``duplicated``, calling it only on hashes whose high bits collide."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    packed = hashes.view(np.int64) & ~index_mask
    packed |= np.arange(len(hashes))
    packed.sort()
    collisions = np.flatnonzero(
        (packed[1:] ^ packed[:-1]).view(np.uint64) <= index_mask
    )
    flags = np.zeros(len(hashes), bool)
    flags[packed[collisions] & index_mask] = flags[
        packed[collisions + 1] & index_mask
    ] = True
    candidates = np.flatnonzero(flags)
    flags[candidates] = pd.Index(hashes[candidates]).duplicated(keep)
    return flags


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct key."""
    return np.flatnonzero(~duplicated(keys))


def narrowed(column: np.ndarray) -> np.ndarray:
    """Downcast a 64-bit column to the smallest unsigned dtype that holds its bits, or int64 if none is smaller."""
    dtype = np.min_scalar_type(column.view(np.uint64).max(initial=0))
    return column.view(np.int64).astype(
        dtype if dtype.itemsize < 8 else np.int64, copy=False
    )


def _factorize(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dense rank and the sorted distinct values. Long runs of one value are ranked once."""
    starts = run_starts([column])
    if 4 * len(starts) > len(column):
        return pd.factorize(column, sort=True)
    ranks, distinct = pd.factorize(column[starts], sort=True)
    return np.repeat(narrowed(ranks), np.diff(starts, append=len(column))), distinct


def encode_sort_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode each row as a single integer that preserves row equality and sort order."""
    codes, code_range = None, 1
    for column in columns:
        radix = int(column.view(f"u{column.itemsize}").max(initial=0)) + 1
        if radix > 2**31:
            column, distinct = _factorize(column)
            radix = len(distinct)
        if code_range * radix >= 2**63:
            distinct, codes = np.unique(codes, return_inverse=True)
            code_range = len(distinct)
        if codes is None:
            codes = column.astype(np.int64)
        else:
            codes *= radix
            codes += column
        code_range *= radix
    return codes


def argsort_codes(codes: np.ndarray, exact: bool = True) -> np.ndarray:
    """Return the indices that stably sort codes from :func:`encode_sort_keys`.

    If ``exact`` is false, the low bits of very large codes are ignored. Above 16 bits, packing each index into
    its code's low bits and sorting is several times faster than ``argsort``.
    """
    code_bits = int(codes.max(initial=0)).bit_length()
    index_bits = len(codes).bit_length()
    excess_bits = max(code_bits + index_bits - 63, 0)
    if code_bits <= 16 or (excess_bits and exact):
        return np.argsort(
            codes.astype(np.min_scalar_type(2**code_bits - 1)), kind="stable"
        )
    order = codes >> excess_bits
    order <<= index_bits
    order |= np.arange(len(codes), dtype=np.min_scalar_type(len(codes)))
    order.sort()
    order &= (1 << index_bits) - 1
    return order


def group_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the :func:`argsort_codes` order, and the first index and count of each distinct code."""
    order = argsort_codes(codes)
    starts = run_starts(
        [codes.astype(np.min_scalar_type(codes.max(initial=0))).take(order)]
    )
    return order, order[starts], np.diff(starts, append=len(order))


def summed(columns: Columns, merging: bool = False) -> Columns:
    """Group by all columns but the last and sum the last, returning rows sorted by key.

    ``merging`` uses a stable sort, which is faster when the input consists of a few sorted runs.
    """
    codes = encode_sort_keys(columns[:-1])
    order = np.argsort(codes, kind="stable" if merging else None)
    starts = run_starts([codes[order]])
    key_indices = order[starts]
    sums = np.add.reduceat(columns[-1][order], starts)
    del codes, order, starts
    return [*(column[key_indices] for column in columns[:-1]), sums]


def count_distinct_rows(columns: Columns) -> Columns:
    """Return the sorted distinct rows with their counts.

    The first column should have low cardinality, but its values may be of any size. Rows that fit into one integer
    are bit-packed, sorted and unpacked, which is faster than reordering each column.
    """
    ranks, distinct = _factorize(columns[0])
    bit_widths = [
        int(column.view(np.uint64).max(initial=0)).bit_length()
        for column in columns[1:]
    ]
    if len(distinct).bit_length() + sum(bit_widths) > 63:
        return summed([*columns, np.ones_like(columns[0])])
    codes = ranks.astype(np.int64, copy=False)
    for column, bits in zip(columns[1:], bit_widths):
        codes <<= bits
        codes |= column
    codes.sort()
    starts = run_starts([codes])
    result_columns = [np.diff(starts, append=len(codes))]
    codes = codes.take(starts)
    for bits in reversed(bit_widths):
        result_columns.insert(0, codes & (1 << bits) - 1)
        codes >>= bits
    return [distinct.take(codes), *result_columns]


def summed_by_hash(columns: Columns) -> Columns:
    """Aggregate like :func:`summed`, but unsorted. The first column must be a hash that identifies the group."""
    group_ids, hashes = pd.factorize(columns[0])
    key_indices = np.empty(len(hashes), np.int64)
    sums = np.zeros(len(hashes), columns[-1].dtype)
    if len(columns) > 2:
        key_indices[group_ids] = np.arange(len(group_ids))
    np.add.at(sums, group_ids, columns[-1])
    return [hashes, *(column[key_indices] for column in columns[1:-1]), sums]


def gaps(columns: Iterable[np.ndarray], starts: np.ndarray) -> Iterator[np.ndarray]:
    """Delta-encode each column, restarting at the segment ``starts`` and wherever an earlier column changes."""
    same_prefix = True
    for column in columns:
        previous = np.roll(column, 1)
        previous[starts] = 0
        previous *= same_prefix
        deltas = np.subtract(column, previous, dtype=np.int64)
        same_prefix = same_prefix & (deltas == 0)
        yield deltas


def _segmented_cumsum(deltas: np.ndarray, reset_indices: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum in place, restarting from 0 at each of ``reset_indices``."""
    deltas[reset_indices[1:]] -= np.add.reduceat(deltas, reset_indices)[:-1]
    return np.cumsum(deltas, out=deltas)


def delta_decode(columns: Columns) -> None:
    """Decode a single segment encoded by :func:`gaps`, in place."""
    if not columns:
        return
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for deltas in columns:
        reset_indices = np.flatnonzero(changed)
        changed |= deltas != 0
        if 8 * np.count_nonzero(changed) > len(deltas):
            _segmented_cumsum(deltas, reset_indices)
        else:
            starts = np.flatnonzero(changed)
            values = _segmented_cumsum(
                deltas[starts], np.searchsorted(starts, reset_indices)
            )
            deltas[:] = np.repeat(values, np.diff(starts, append=len(deltas)))
