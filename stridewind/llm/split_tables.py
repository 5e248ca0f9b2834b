"""Lookup tables of any size for NumPy code: frequent keys (the head) are broadcast, and the rest (the tail) joined.

The split point affects only the cost of a lookup, never its result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from stridewind.llm.arrays import run_starts
from stridewind.llm.batches import map_chunks
from stridewind.storage import materialize_step

HEAD_ROWS = 2_000_000
_BLOOM_FILTER_BYTES = 2**23
_DIRECTORY_BITS = 22
_PROBES = 4

type HashArrays = tuple[np.ndarray, np.ndarray]


def build_hash_arrays(keys: np.ndarray, values: np.ndarray) -> HashArrays:
    """Return the sorted distinct keys and their values."""
    hashes, first_indices = np.unique(keys, return_index=True)
    return hashes, values[first_indices]


def look_up(arrays: HashArrays, keys: np.ndarray) -> np.ndarray:
    """Return the value for each key, or 0 if the key is missing."""
    hashes, values = arrays
    if not len(hashes):
        return np.zeros(len(keys), values.dtype)
    # Searching is faster with sorted keys. Packing their indices into the low bits gives a good approximate argsort.
    index_mask = (1 << len(keys).bit_length()) - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    sorted_keys = keys[order]
    result = np.empty(len(keys), values.dtype)
    positions = np.minimum(np.searchsorted(hashes, sorted_keys), len(hashes) - 1)
    result[order] = np.where(hashes[positions] == sorted_keys, values[positions], 0)
    return result


def _highest_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class HashIndex:
    """Index over a broadcast table, several times faster than :func:`look_up` if the keys' high bits are uniform.

    Each task builds a directory of the start offset of every high-bit prefix once, and probes from those offsets.
    """

    table: Broadcast[HashArrays]

    @cached_property
    def _directory(self) -> tuple[np.ndarray, int]:
        hashes = self.table.value[0]
        bits = min(len(hashes).bit_length() + 1, _DIRECTORY_BITS)
        slot_offsets = np.full(
            2**bits, len(hashes) - 1, np.min_scalar_type(len(hashes))
        )
        for start in reversed(range(0, len(hashes), 2**16)):
            slots = _highest_bits(hashes[start : start + 2**16], bits)
            slot_starts = run_starts([slots])
            slot_offsets[slots[slot_starts]] = slot_starts + start
        return slot_offsets, bits

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        hashes, values = self.table.value
        if not len(hashes):
            return np.zeros(len(keys), values.dtype)
        slot_offsets, bits = self._directory
        positions = slot_offsets.take(_highest_bits(keys, bits)).astype(np.int64)
        probed_hashes = hashes.take(positions)
        pending = np.flatnonzero(probed_hashes < keys)
        for _ in range(_PROBES):
            positions[pending] = next_positions = positions[pending] + 1
            probed_hashes[pending] = next_hashes = hashes.take(
                next_positions, mode="clip"
            )
            pending = pending[np.flatnonzero(next_hashes < keys[pending])]
        result = values.take(positions, mode="clip")
        result[np.flatnonzero(probed_hashes != keys)] = 0
        result[pending] = look_up((hashes, values), keys[pending])
        return result


def build_bloom_filter(df: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a fixed-size Bloom filter on ``key``. The false positive rate grows as it fills."""
    bit = col("key").bitwiseAND(8 * _BLOOM_FILTER_BYTES - 1)
    bits_by_word = df.select(bit.alias("bit")).groupBy(
        shiftright("bit", 6).alias("word")
    )
    word_masks = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(_BLOOM_FILTER_BYTES // 8, "<i8")
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def passes(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that the Bloom filter might contain."""
    return (bloom_filter[(keys >> 3) & (len(bloom_filter) - 1)] >> (keys & 7)) & 1 == 1


def head_threshold(histogram: dict[int, int], limit: int) -> int:
    """Return the lowest count that at most ``limit`` rows exceed, given the number of rows per positive count."""
    cumulative_rows = 0
    for n in sorted(histogram, reverse=True):
        cumulative_rows += histogram[n]
        if cumulative_rows > limit:
            return n
    return 0


def most_frequent_filter(df: DataFrame, limit: int) -> tuple[Column, bool]:
    """Return a predicate on ``n`` that matches at most ``limit`` rows, and whether it matches every row."""
    threshold = head_threshold(dict(df.groupBy("n").count().collect()), limit)
    return (col("n") > threshold, False) if threshold else (lit(True), True)


def get_tail_entries(chunk: pa.StructArray) -> HashArrays:
    """Return the tail entries that :meth:`SplitTable.supply` attached to a chunk."""
    entries = chunk.field("entries").flatten()
    return build_hash_arrays(
        entries.field("key").to_numpy(), entries.field("value").to_numpy()
    )


def make_lookup(
    head: HashArrays, chunk: pa.StructArray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side :func:`look_up` over head and tail for a chunk from :meth:`SplitTable.supply`."""
    tail = get_tail_entries(chunk)
    return lambda keys: look_up(head, keys) + look_up(tail, keys)


@dataclass(frozen=True)
class SplitTable:
    """Maps each 64-bit ``key`` to a ``value``. ``sieve`` is the tail's Bloom filter, or None if the tail is empty."""

    head: Broadcast[HashArrays]
    tail: DataFrame
    sieve: Broadcast[np.ndarray] | None

    def supply(
        self,
        docs: DataFrame,
        extract_keys: Callable[[pa.StructArray], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Add an ``entries`` column with the tail entries that each row's ``text`` needs.

        ``extract_keys`` returns parallel arrays of a chunk's row indices and the keys those rows may look up.
        """
        entries = collect_set(struct("key", "value")).alias("entries")
        bloom_filter = self.sieve
        if bloom_filter is None:
            return docs.withColumn(
                "entries", lit(None).cast(self.tail.agg(entries).dtypes[0][1])
            )

        def build_requests(chunk: pa.RecordBatch) -> pa.RecordBatch:
            row_indices, keys = extract_keys(chunk.to_struct_array())
            maybe_in_tail = passes(bloom_filter.value, keys)
            return pa.record_batch(
                {
                    "digest": chunk["digest"].take(row_indices[maybe_in_tail]),
                    "key": keys[maybe_in_tail],
                }
            )

        docs = docs.withColumn("digest", xxhash64("text"))
        requests = map_chunks(docs, build_requests, "digest long, key long")
        entries_by_digest = materialize_step(
            requests.join(self.tail.hint("merge"), "key").groupBy("digest").agg(entries)
        )
        return docs.join(entries_by_digest.hint("merge"), "digest", "left").drop(
            "digest"
        )


def split_table(df: DataFrame, head_rows: int = HEAD_ROWS) -> SplitTable:
    """Split a materialized table of ``key``, ``value`` and frequency ``n``. Values must be non-zero."""
    in_head, fits_in_head = most_frequent_filter(df, head_rows)
    head, tail = (
        df.filter(predicate).select("key", "value") for predicate in (in_head, ~in_head)
    )
    arrays = build_hash_arrays(
        *(column.to_numpy() for column in head.toArrow().columns)
    )
    return SplitTable(
        df.sparkSession.sparkContext.broadcast(arrays),
        tail,
        None if fits_in_head else build_bloom_filter(tail),
    )
