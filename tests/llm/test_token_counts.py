"""Compare token counts with the ``tokenizers`` unigram model using the same vocabulary."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from stridewind.llm import queries
from stridewind.llm.token_counts import DEFAULT_MODEL, UnigramCounter, count_tokens
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpus import DOCS


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def tokenized_length(model):
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(processor.get_piece_size())
    ]
    tokenizer = Unigram(pieces, processor.unk_id(), byte_fallback=True)
    return lambda text: len(tokenizer.tokenize(processor.normalize(text or "")))


def _build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a minimal SentencePiece model containing ``<unk>`` and the given pieces."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


def test_counts_match_reference_tokenizer(docs, tokenized_length):
    counts_df = count_tokens(docs)
    assert counts_df.columns == docs.columns and "Exchange" not in physical_plan(
        counts_df
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc.doc_id, tokenized_length(doc.text)) for doc in DOCS],
    )


def test_handles_repeated_spaces_and_unknown_characters(model, tokenized_length):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaeeinnst     ▁\n\r\t;é梦𐍈", k=rng.randint(0, 60)))
        for _ in range(1_000)
    ]
    assert UnigramCounter(model).count(pa.array(texts)).to_pylist() == list(
        map(tokenized_length, texts)
    )


def test_counts_match_sentencepiece_when_float32_is_exact(model):
    """Patch the model type to unigram and rescore whitespace pieces so they do not cause precision loss in the sums."""
    bpe_marker = b"tok_v0\x18\x02"
    unigram_marker = b"tok_v0\x18\x01"
    model = model.replace(bpe_marker, unigram_marker).replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    texts = [doc.text for doc in DOCS if doc.text and len(doc.text) < 2_000]
    expected = [
        len(pieces)
        for pieces in SentencePieceProcessor(model_proto=model).encode(
            texts, num_threads=1
        )
    ]
    assert UnigramCounter(model).count(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("more", [{"▁": -1}, {"▁": -1, "b▁a": -3}, {}])
def test_tie_breaking_and_fused_unknowns_match_sentencepiece(more):
    """Each piece scores its negative length, so all segmentations tie and only the tie-breaking rule matters."""
    pieces = ("a", "b", "ab", "ba", "aab", "abab", "bbb", "▁a", "cc")
    model = _build_unigram_model({piece: -len(piece) for piece in pieces} | more)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbb cd", k=rng.randint(0, 30))) for _ in range(1_000)
    ]
    expected = [
        len(pieces)
        for pieces in SentencePieceProcessor(model_proto=model).encode(
            texts, num_threads=1
        )
    ]
    assert UnigramCounter(model).count(pa.array(texts)).to_pylist() == expected


def test_handles_empty_corpus_and_null_or_empty_text(spark, empty_dir, model):
    assert queries.token_counts(spark, empty_dir).collect() == []
    assert UnigramCounter(model).count(
        pa.array([None, ""], pa.string())
    ).to_pylist() == [0, 0]
