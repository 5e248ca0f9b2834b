"""Detect benchmark contamination in training texts and remove the affected passages or documents.

Texts are tokenized into words by lowercasing A to Z and splitting on non-alphanumeric ASCII characters.
The benchmark's word windows (n-grams) are broadcast as a hash set. Each training window with a matching hash is
then verified word by word, so hash collisions cannot cause false positives. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from stridewind.llm.arrays import (
    sizes_to_offsets,
    covered,
    expand_segments,
    to_list_array,
    records,
)
from stridewind.llm.batches import map_texts
from stridewind.llm.documents import unique_column_name
from stridewind.llm.spans import let, replace_spans, map_with_previous_max_end
from stridewind.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from stridewind.operators.running import running_sums
from stridewind.storage import materialize_step

WINDOW_WORDS = 10
PART_BYTES = 16 * 2**20

_PASSAGES = "array<struct<start int, end int, first_word int, end_word int>>"


def _split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, NOT_ALPHANUMERIC, fold_case=True)


def _build_window_set(
    items: TokenizedTexts, word_ids: np.ndarray, width: int, whole_items_only: bool
) -> tuple:
    """Index the distinct windows of the given width, sorted by hash.

    Return the hashes, the offsets of each hash's windows, and each window's start position and benchmark items.
    """
    starts, hashes = items.windows(width)
    selected = (
        np.flatnonzero(items.counts[items.owners[starts]] == width)
        if whole_items_only
        else np.arange(len(starts))
    )
    selected = selected[np.argsort(hashes[selected], kind="stable")]
    starts = starts[selected]
    hashes = hashes[selected]
    is_new_window = np.zeros(len(starts), bool)
    for offset in range(width):
        is_new_window |= np.diff(word_ids[starts + offset], prepend=-1) != 0
    item_indices = items.owners[starts]
    is_new_pair = is_new_window | (np.diff(item_indices, prepend=-1) != 0)
    window_items = to_list_array(
        item_indices[is_new_pair].astype(np.int32),
        np.append(np.flatnonzero(is_new_window[is_new_pair]), is_new_pair.sum()),
    )
    unique_hashes, window_counts = np.unique(hashes[is_new_window], return_counts=True)
    return (
        pd.Index(unique_hashes),
        sizes_to_offsets(window_counts).astype(np.int32),
        starts[is_new_window].astype(np.int32),
        window_items,
    )


def _build_index(part: pa.Table, window_words: int) -> tuple:
    """Build the lookup index used by :func:`_scan` for one part of the benchmark."""
    items = _split_normalised_words(part["text"].combine_chunks())
    encoded = items.spellings(np.arange(len(items.hashes))).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    widths = np.unique(
        np.minimum(items.counts[items.counts > 0], window_words)
    ).tolist()
    window_sets = {
        width: _build_window_set(items, word_ids, width, width < window_words)
        for width in widths
    }
    return (
        part["item_id"].combine_chunks(),
        pd.Index(encoded.dictionary.to_pylist()),
        word_ids,
        window_sets,
    )


def _find_verified_hits(
    words: TokenizedTexts,
    vocabulary: pd.Index,
    word_ids: np.ndarray,
    width: int,
    window_set: tuple,
):
    """Return the start position (in words) and benchmark window index of each exact match."""
    benchmark_hashes, hash_offsets, window_starts, _ = window_set
    starts, hashes = words.windows(width)
    slots = benchmark_hashes.get_indexer(hashes)
    starts = starts[slots >= 0]
    slots = slots[slots >= 0]
    hit_indices, slot_positions = expand_segments(
        hash_offsets[slots + 1] - hash_offsets[slots]
    )
    starts = starts[hit_indices]
    window_indices = hash_offsets[slots][hit_indices] + slot_positions
    candidate_positions = np.flatnonzero(
        covered(len(words.hashes), starts, starts + width)
    )
    encoded = words.spellings(candidate_positions).dictionary_encode()
    candidate_word_ids = vocabulary.get_indexer(encoded.dictionary.to_pylist())[
        encoded.indices.to_numpy()
    ]
    candidate_starts = np.searchsorted(candidate_positions, starts)
    benchmark_starts = window_starts[window_indices]
    is_match = np.ones(len(starts), bool)
    for offset in range(width):
        is_match &= (
            candidate_word_ids[candidate_starts + offset]
            == word_ids[benchmark_starts + offset]
        )
    return starts[is_match], window_indices[is_match]


def _merge_hits_into_passages(words: TokenizedTexts, is_hit: np.ndarray) -> pa.Array:
    """Merge consecutive matched words into maximal passages within each text."""
    hits = np.flatnonzero(is_hit)
    gapped_positions = hits + words.owners[hits]
    first = hits[np.diff(gapped_positions, prepend=-2) != 1]
    last = hits[np.diff(gapped_positions, append=-2) != 1]
    text_indices = words.owners[first]
    start, end = words.code_points(
        np.stack([words.starts[first], words.ends[last]]), text_indices
    ).astype(np.int32)
    first_word, end_word = (
        np.stack([first, last + 1]) - words.bounds[text_indices]
    ).astype(np.int32)
    passages = records(start=start, end=end, first_word=first_word, end_word=end_word)
    return to_list_array(passages, np.searchsorted(first, words.bounds))


def _scan(
    item_ids: pa.Array,
    vocabulary: pd.Index,
    word_ids: np.ndarray,
    window_sets: dict,
    texts: pa.Array,
):
    words = _split_normalised_words(texts)
    is_hit = np.zeros(len(words.hashes), bool)
    text_item_pairs = [np.zeros(0, np.int64)]
    for width, window_set in window_sets.items():
        starts, window_indices = _find_verified_hits(
            words, vocabulary, word_ids, width, window_set
        )
        is_hit |= covered(len(is_hit), starts, starts + width)
        text_indices, window_indices = np.divmod(
            np.unique(words.owners[starts] << 32 | window_indices), 2**32
        )
        item_indices = window_set[-1].take(window_indices)
        text_item_pairs.append(
            text_indices[pc.list_parent_indices(item_indices).to_numpy()] << 32
            | item_indices.flatten().to_numpy()
        )
    text_indices, item_indices = np.divmod(
        np.unique(np.concatenate(text_item_pairs)), 2**32
    )
    matched_ids = to_list_array(
        item_ids.take(item_indices),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )
    return records(
        n_words=words.counts,
        passages=_merge_hits_into_passages(words, is_hit),
        item_ids=matched_ids,
    )


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Collect the benchmark in parts that each exceed ``part_bytes`` by at most one item."""
    item_bytes = (
        zeroifnull(octet_length("text"))
        + zeroifnull(octet_length(col("item_id").cast("string")))
        + 1
    )
    items = benchmark.select("item_id", "text")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize_step(
        running_sums(items, [], ["item_id", "text"], upto=item_bytes)
    )
    for start in range(0, total_bytes, part_bytes):
        if (
            part := with_offsets.where(
                col("upto").between(start + 1, start + part_bytes)
            ).toArrow()
        ).num_rows:
            yield part


def _build_scan_column(index: Broadcast, id_type: str) -> Column:
    schema = f"n_words long, passages {_PASSAGES}, item_ids array<{id_type}>"
    return map_texts(lambda: partial(_scan, *index.value), schema)


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, window_words: int, part_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with a findings struct column, and its name. A large benchmark takes one pass per part."""
    column_name = unique_column_name(docs, "found")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    for part_index, part in enumerate(_parts(benchmark, part_bytes)):
        findings = _build_scan_column(
            docs.sparkSession.sparkContext.broadcast(_build_index(part, window_words)),
            id_type,
        )
        if part_index:
            docs = materialize_step(docs)
            prev_findings = col(column_name)
            passages = sort_array(
                concat(prev_findings["passages"], findings["passages"])
            )
            item_ids = concat(prev_findings["item_ids"], findings["item_ids"])
            findings = prev_findings.withField("passages", passages).withField(
                "item_ids", item_ids
            )
        docs = docs.withColumn(column_name, findings)
    return docs, column_name


def _count_passage_words(passages: Column) -> Column:
    word_spans = transform(
        passages,
        lambda passage: struct(
            passage["first_word"].alias("start"), passage["end_word"].alias("end")
        ),
    )
    new_word_counts = map_with_previous_max_end(
        word_spans,
        lambda span, max_end: greatest(span["end"], max_end)
        - greatest(span["start"], max_end),
    )
    return let(
        new_word_counts,
        lambda counts: aggregate(
            counts, lit(0).cast("long"), lambda total, count: total + count
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and ``benchmark`` (columns ``item_id`` and ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``n_words`` is the
    text's word count, and ``n_hit`` counts the words inside matching windows. ``passages`` gives the matches' code
    point and word offsets, and ``item_ids`` lists the matched items in sorted order. At most about ``part_bytes``
    of items are broadcast at once; passages from different parts may overlap.

    Null and empty texts on either side have no words, and long texts are not truncated. An item with a null ID
    still matches but is not listed, and duplicate IDs are listed once. An empty benchmark matches nothing. All rows,
    including duplicates, keep their other columns, including nulls. The four output columns are overwritten if present.
    """
    docs, column_name = _with_findings(docs, benchmark, window_words, part_bytes)
    findings = col(column_name)
    output_columns = {
        "n_words": findings["n_words"],
        "n_hit": _count_passage_words(findings["passages"]),
        "item_ids": sort_array(array_distinct(array_compact(findings["item_ids"]))),
        "passages": findings["passages"],
    }
    return docs.withColumns(output_columns).drop(column_name)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, with all columns unchanged."""
    docs, column_name = _with_findings(docs, benchmark, window_words, part_bytes)
    return docs.where(size(col(column_name)["passages"]) == 0).drop(column_name)


def remove_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the passages detected by :func:`find_contamination` from ``text``, keeping all rows."""
    docs, column_name = _with_findings(docs, benchmark, window_words, part_bytes)
    return docs.withColumn(
        "text", replace_spans(col("text"), col(column_name)["passages"])
    ).drop(column_name)
