"""Test that byte-level word splitting matches a regex tokenizer and that word hashes do not collide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stridewind.llm.batches import CHUNK_BYTES, chunk_slices
from stridewind.llm.words import split_words
from tests.llm.corpus import tokenize


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("aAbbbb\x00é😀\u00a0 \n", max_size=60), max_size=6))
def test_split_words_returns_correct_tokens_offsets_and_hashes(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=True)
    expected = [word for text in texts for word in tokenize(text, lower=True)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert [
        word.decode() for word in words.spellings(np.arange(len(expected))).to_pylist()
    ] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )
    spans = zip(
        words.owners,
        *words.code_points(np.stack([words.starts, words.ends]), words.owners),
    )
    original_words = [word for text in texts for word in tokenize(text)]
    assert [
        texts[text_index][start:end] for text_index, start, end in spans
    ] == original_words
    assert len(words.windows(3)[0]) == sum(max(count - 2, 0) for count in words.counts)


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * (3 * CHUNK_BYTES), None, *["b" * (CHUNK_BYTES // 3)] * 7])
    chunks = [texts[chunk] for chunk in chunk_slices(texts)]
    assert len(chunks) == 3 and pa.concat_arrays(chunks) == texts
