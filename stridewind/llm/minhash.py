"""Word shingle sets, as 64-bit hashes, and the MinHash paths that index each text in an LSH forest."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stridewind.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    mix64,
    records,
    segment_digests,
    segment_sums,
)
from stridewind.llm.batches import map_texts
from stridewind.llm.words import split_words

# A path is a head of four 16-bit labels and a tail of four 8-bit labels, each from one MinHash.
HEAD_LABELS, HEAD_BITS = 4, 16
TAIL_LABELS, TAIL_BITS = 4, 8
_PATHS_TYPE = "array<struct<head long, tail int>>"


def _shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and per-text offsets. A non-empty text under ``shingle_size`` words is one shingle."""
    words = split_words(texts, fold_case=True)
    counts = np.maximum(words.counts - shingle_size + 1, 0)
    is_short = (words.counts > 0) & (counts == 0)
    short_digests = segment_digests(
        words.hashes[is_short[words.owners]], sizes_to_offsets(words.counts[is_short])
    )[0]
    shingles = np.insert(
        words.windows(shingle_size)[1],
        sizes_to_offsets(counts)[:-1][is_short],
        short_digests.view(np.uint64),
    )
    return shingles, sizes_to_offsets(counts + is_short)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_shingles`, but sorted and deduplicated within each text."""
    shingles, offsets = _shingles(texts, shingle_size)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(segment_sums(is_first, offsets))


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute each text's MinHash under each of ``num_perm`` permutations of the shingle hashes."""
    hashes = mix64(shingles).astype(np.uint32)
    non_empty = offsets[:-1] < offsets[1:]
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(hashes)
    minima = np.zeros((len(non_empty), num_perm), np.uint32)
    for i, multiplier in enumerate(mix64(np.arange(num_perm)).astype(np.uint32) | 1):
        minima[non_empty, i] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return mix64(minima)


def _pack_labels(labels: np.ndarray, bits: int) -> np.ndarray:
    shifts = np.arange(labels.shape[1], dtype=np.uint64)[::-1] * np.uint64(bits)
    return ((labels & np.uint64(2**bits - 1)) << shifts).sum(axis=1)


def _paths(shingles: np.ndarray, offsets: np.ndarray, num_trees: int) -> pa.Array:
    labels = _compute_minhashes(
        shingles, offsets, num_trees * (HEAD_LABELS + TAIL_LABELS)
    ).reshape(-1, HEAD_LABELS + TAIL_LABELS)
    heads = _pack_labels(labels[:, :HEAD_LABELS], HEAD_BITS).view(np.int64)
    tails = _pack_labels(labels[:, HEAD_LABELS:], TAIL_BITS).astype(np.int32)
    return to_list_array(
        records(head=heads, tail=tails), np.arange(len(offsets)) * num_trees
    )


def shingle_set(shingle_size: int) -> Column:
    """Return the distinct shingle hashes of ``text``, after lowercasing ASCII letters."""

    def compute_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, shingle_size)
        return to_list_array(shingles.view(np.int64), offsets)

    return map_texts(lambda: compute_sets, "array<long>")


def signature(shingle_size: int, num_trees: int) -> Column:
    """Return the size and 128-bit digest of the shingle set of ``text``, and its path in each tree."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, shingle_size)
        high, low = segment_digests(shingles, offsets)
        paths = _paths(shingles, offsets, num_trees)
        return records(
            n_shingles=np.diff(offsets), digest_high=high, digest_low=low, paths=paths
        )

    return map_texts(
        lambda: compute_signatures,
        f"n_shingles long, digest_high long, digest_low long, paths {_PATHS_TYPE}",
    )


def tree_paths(shingle_size: int, num_trees: int) -> Column:
    """Return only the paths of the :func:`signature`, which avoids sorting the shingles."""
    return map_texts(
        lambda: lambda texts: _paths(*_shingles(texts, shingle_size), num_trees),
        _PATHS_TYPE,
    )
