"""Substring deduplication by hashing lines or paragraphs.

Segments are lowercased, whitespace-normalised and compared by 128-bit digest. Hashing whole lines would miss
a passage pasted into the middle of a line, so long lines are first split at content-defined boundaries
(winnowing: Schleimer, Wilkerson and Aiken, 2003). The passage is then segmented the same way wherever it
appears.

Only digests and offsets are shuffled. They are counted and ranked with a map-side combine, so a line that
appears in every document costs one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
)

from stridewind.llm.arrays import sizes_to_offsets, mix64, segment_digests
from stridewind.llm.batches import map_chunks, count_keys
from stridewind.llm.documents import attach, document_key, unique_column_name
from stridewind.llm.spans import replace_spans
from stridewind.llm.words import TokenizedTexts, split_words
from stridewind.storage import materialize_step

LINES, PARAGRAPHS = "\n", "\n\n"

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_POSITION_COLUMNS = ["start", "end", "first_word", "n_words"]


@dataclass(frozen=True)
class SegmentationConfig:
    """Texts are split on ``separator``, then into segments of at most ``wrap_words`` words (0 disables this).

    A run of consecutive duplicate segments is removed only if it totals at least ``min_words`` words, which
    preserves recurring headings and short sentences. At most ``wrap_words`` words are missed at each end of a
    copied passage, so the defaults detect every passage longer than 50 words.
    """

    separator: str = LINES
    wrap_words: int = 15
    min_words: int = 20


def _unit_starts(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Return segment start indices: each line's first word, then the minimum-hash word of each sliding window."""
    is_start = np.diff(words.owners, prepend=-1) != 0
    if 0 < window_size < len(is_start):
        bigram_hashes = (mix64(words.hashes[:-1]) ^ words.hashes[1:]).astype(
            np.uint32
        ) | 1
        in_one_line = words.owners[:-window_size] == words.owners[window_size:]
        minima = (
            sliding_window_view(bigram_hashes, len(in_one_line)).min(axis=0)
            * in_one_line
        )
        is_start[1:] |= bigram_hashes == sliding_window_view(
            np.pad(minima, window_size - 1), len(bigram_hashes)
        ).max(axis=0)
    return np.flatnonzero(is_start)


def _cut(
    texts: pa.Array, config: SegmentationConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each segment's text index, digest and position. A line's last segment includes the separator."""
    split = pc.split_pattern(texts.fill_null(""), config.separator)
    sep_length = len(config.separator)
    lines = split.flatten()
    line_bounds = split.offsets.to_numpy()
    words = split_words(pc.utf8_lower(lines))
    offsets = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + sep_length)
    word_idx = _unit_starts(words, config.wrap_words)
    bounds = np.append(word_idx, len(words.hashes))
    line_idx = words.owners[word_idx]
    text_idx = pc.list_parent_indices(split).to_numpy()[line_idx]
    starts = offsets[line_idx] + np.where(
        word_idx > words.bounds[line_idx],
        words.code_points(words.starts[word_idx], line_idx),
        0,
    )
    ends = np.where(
        bounds[1:] < words.bounds[line_idx + 1],
        np.roll(starts, -1),
        offsets[line_idx + 1],
    )
    text_starts = offsets[line_bounds[text_idx]]
    text_ends = offsets[line_bounds[text_idx + 1]] - sep_length
    first_words = word_idx - words.bounds[line_bounds[text_idx]]
    positions = (
        starts - text_starts,
        np.minimum(ends, text_ends) - text_starts,
        first_words,
        np.diff(bounds),
    )
    return text_idx, dict(
        zip(
            [*_DIGEST_COLUMNS, *_POSITION_COLUMNS],
            [*segment_digests(words.hashes, bounds), *positions],
        )
    )


def _find_candidate_duplicates(
    docs: DataFrame, config: SegmentationConfig, rank: Column
) -> DataFrame:
    """Return all occurrences of segments whose ``digest_high`` (half of the digest) appears more than once."""
    counts = count_keys(
        docs, lambda: lambda texts: _cut(texts, config)[1]["digest_high"]
    )
    duplicate_digests = materialize_step(
        counts.filter("n > 1").select(col("key").alias("digest_high"))
    )
    keyed_docs = docs.select(
        rank.alias("rank"), document_key("text").alias("key"), "text"
    )

    def extract_segments(chunk: pa.RecordBatch) -> pa.RecordBatch:
        text_idx, columns = _cut(chunk["text"], config)
        return pa.record_batch(
            {
                "rank": chunk["rank"].take(text_idx),
                "key": chunk["key"].take(text_idx),
                **columns,
            }
        )

    doc_fields = (
        f"{name} {keyed_docs.schema[name].dataType.simpleString()}"
        for name in ("rank", "key")
    )
    segments = map_chunks(
        keyed_docs,
        extract_segments,
        ", ".join(
            [
                *doc_fields,
                *(f"{name} long" for name in [*_DIGEST_COLUMNS, *_POSITION_COLUMNS]),
            ]
        ),
    )
    return materialize_step(
        segments.join(duplicate_digests, "digest_high", "left_semi")
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest."""
    sort_key = struct(isnull("rank"), "rank", isnull("key.doc_id"), "key", "start")
    first_occurrences = (
        occurrences.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(sort_key).alias("first"))
        .select("first.key", "first.start")
    )
    return (
        occurrences.select("key", *_POSITION_COLUMNS)
        .join(first_occurrences, ["key", "start"], "left_anti")
        .distinct()
    )


def _merge_duplicate_spans(repeats: DataFrame, min_words: int) -> DataFrame:
    """Merge consecutive duplicate segments into per-document ``spans`` of at least ``min_words`` words.

    Each window partition holds only one document's segments.
    """
    cumulative_duplicate_words = F.sum("n_words").over(
        Window.partitionBy("key").orderBy("start")
    )
    unique_words_before = (
        col("first_word") + col("n_words") - cumulative_duplicate_words
    )
    span = struct(
        F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end")
    )
    runs = repeats.withColumn("run", unique_words_before).groupBy("key", "run")
    long_runs = runs.agg(span.alias("span"), F.sum("n_words").alias("words")).filter(
        col("words") >= min_words
    )
    return long_runs.groupBy("key").agg(sort_array(collect_list("span")).alias("spans"))


def remove_repeated_passages(
    docs: DataFrame,
    config: SegmentationConfig = SegmentationConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate passages from ``text``, and record their spans in the original text as ``removed``.

    Occurrences are ordered by ``rank``, then by ``doc_id`` (both nulls last), then by position. The first is
    kept. Blank lines between two duplicates are removed with them.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with the same id and text count as
    one document: all are kept and get the same result. Ties between different texts with the same id are broken
    by text hash. Empty input gives empty output. Other columns are preserved, including nulls, and an existing
    ``removed`` column is overwritten.
    """
    repeats = _find_duplicate_occurrences(
        _find_candidate_duplicates(docs, config, lit(0) if rank is None else rank)
    )
    temp_col = unique_column_name(docs, "repeats")
    docs_with_spans = attach(
        docs,
        document_key("text"),
        _merge_duplicate_spans(repeats, config.min_words),
        temp_col,
    )
    spans = coalesce(col(temp_col)["spans"], array())
    return docs_with_spans.withColumns(
        {"text": replace_spans(col("text"), spans), "removed": spans}
    ).drop(temp_col)
