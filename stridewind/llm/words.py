"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridewind.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_segments,
    mix64,
    segment_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FIRST_BYTES = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    if byte_set == WHITE_SPACE:
        codes = np.frombuffer(data, np.uint8)
        return (codes == ord(" ")) | (codes - ord("\t") <= ord("\r") - ord("\t"))
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts concatenated in ``data``, each followed by a space.

    Text ``i`` starts at byte offset ``text_bounds[i]`` and word index ``bounds[i]``. Word ``j`` is
    ``data[starts[j]:ends[j]]`` and belongs to text ``owners[j]``.
    """

    data: bytes
    text_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every word n-gram that lies within a single text."""
        num_windows = max(len(self.hashes) - ngram_size + 1, 0)
        hashes = self.hashes[:num_windows].copy()
        for offset in range(1, ngram_size):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + num_windows]
        start_indices = np.flatnonzero(
            self.owners[:num_windows] == self.owners[ngram_size - 1 :]
        )
        return start_indices, hashes[start_indices]

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow binary array."""
        sizes = self.ends[indices] - self.starts[indices]
        word_idx, byte_idx = expand_segments(sizes)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(self.codes[self.starts[indices][word_idx] + byte_idx]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    def continuation_bytes(self) -> np.ndarray:
        """Return the offsets of the UTF-8 continuation bytes."""
        return np.flatnonzero(self.codes & 0xC0 == 0x80)

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of their texts."""
        continuations = self.continuation_bytes()
        text_starts = self.text_bounds[text_indices]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


def _hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash whole words of any length in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = mix64(uint64_view[starts] & _FIRST_BYTES.take(sizes, mode="clip"))
    hashes += sizes.view(np.uint64)
    over_8_idx = np.flatnonzero(sizes > 8)
    hashes[over_8_idx] += mix64(
        mix64(
            uint64_view[starts[over_8_idx] + 8]
            & _FIRST_BYTES.take(sizes[over_8_idx] - 8, mode="clip")
        )
    )
    over_16_idx = np.flatnonzero(sizes > 16)
    tail_chunk_counts = (sizes[over_16_idx] - 9) // 8
    word_idx, chunk_idx = expand_segments(tail_chunk_counts)
    chunk_starts = starts[over_16_idx][word_idx] + 8 * (chunk_idx + 2)
    chunks = uint64_view[chunk_starts] & _FIRST_BYTES.take(
        ends[over_16_idx][word_idx] - chunk_starts, mode="clip"
    )
    hashes[over_16_idx] += segment_sums(
        mix64(mix64(chunks) + (chunk_idx + 1).view(np.uint64)),
        sizes_to_offsets(tail_chunk_counts),
    )
    return mix64(hashes)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
) -> TokenizedTexts:
    """Split texts into words on ``separators``, which must include the space character.

    Null texts produce no words. ``fold_case`` lowercases ASCII letters only.
    """
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    text_bounds = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = b"".join([memoryview(padded.buffers()[2])[: text_bounds[-1]], b" " * 8])
    if fold_case:
        data = data.lower()
    word_boundaries = np.flatnonzero(np.diff(byte_mask(data, separators), prepend=True))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        data, text_bounds, bounds, starts, ends, _hashes(data, starts, ends)
    )
