"""Count tokens under a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces in a text. The Viterbi recursion over those matches tracks
only each position's best score and the number of pieces on that path, so no backtracking is needed.
"""

from __future__ import annotations

import os
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stridewind.llm.arrays import sizes_to_offsets, segment_sums
from stridewind.llm.batches import map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the penalty for an unknown character relative to the lowest-scoring piece.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


class UnigramCounter:
    """Counts tokens by unigram tokenizer rules, using a SentencePiece model's pieces, scores and normaliser.

    - The path with the highest total score, computed in double precision, is selected.
    - Ties at a position go to the path whose last piece starts first.
    - An out-of-vocabulary character is unknown. It counts as one token per UTF-8 byte if the model uses byte
      fallback; otherwise a run of unknown characters counts as one token.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        self.scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._byte_fallback = any(map(processor.is_byte, ids))
        self._unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in self.scores if len(piece) == 1}
        # If no piece crosses a word boundary, every path splits there, so words can be counted independently.
        self._cuts_at_words = SPACE in self.scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in self.scores
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._remembered: dict[str, int] = {}

    def _matches(self, text: str):
        """Return all piece and unknown-character matches, ordered by end position and then longest first."""
        matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_piece = (1, self._unknown_score, True)
        unknown_matches = (
            (i, unknown_piece)
            for i, character in enumerate(text)
            if character not in self._characters
        )
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])

    def _viterbi(self, text: str) -> int:
        # The extra element at index -1 is a sentinel for the empty path before the text.
        best_scores = [-np.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown_pos = None
        for end, (length, score, is_unknown) in self._matches(text):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                n_pieces = 1
                if is_unknown:
                    n_pieces = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(last_unknown_pos != end - 1)
                    )
                    last_unknown_pos = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + n_pieces,
                )
        return counts[len(text) - 1]

    def _count_word(self, word: str) -> int:
        count = self._viterbi(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self._remembered) >= _MAX_CACHED_WORDS:
                self._remembered.clear()
            self._remembered[word] = count
        return count

    def _words(self, normalised: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Split the texts before each run of spaces (zero-copy). Return the words and each text's word offsets."""
        text_bounds = sizes_to_offsets(pc.binary_length(normalised).to_numpy())
        data = normalised.buffers()[2]
        is_boundary = np.zeros(text_bounds[-1] + 1, bool)
        if self._cuts_at_words:
            utf8, (first, second, third) = (
                np.frombuffer(data, np.uint8, text_bounds[-1]),
                SPACE.encode(),
            )
            spaces = np.flatnonzero(
                (utf8[:-2] == first) & (utf8[1:-1] == second) & (utf8[2:] == third)
            )
            is_boundary[spaces] = True
            is_boundary[spaces + 3] = False
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
        )
        return words, np.searchsorted(offsets, text_bounds)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text. Each distinct word is evaluated only once."""
        normalised = [
            self._processor.normalize(text) for text in texts.fill_null("").to_pylist()
        ]
        words, bounds = self._words(pa.array(normalised, pa.large_string()))
        encoded = words.dictionary_encode()
        counts = [
            self._remembered.get(word) or self._count_word(word)
            for word in encoded.dictionary.to_pylist()
        ]
        return pa.array(
            segment_sums(np.array(counts, np.int64)[encoded.indices.to_numpy()], bounds)
        )


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each ``text`` excluding BOS and EOS tokens. Requires no shuffle.

    ``model_path`` is a SentencePiece file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. It is
    always treated as a unigram model, so counts for a BPE model can differ from those its merges would produce.

    Null and empty texts have 0 tokens, and long texts are not truncated. All rows and other columns are preserved,
    including duplicates and nulls. An existing ``n_tokens`` column is overwritten.
    """
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    return docs.withColumn(
        "n_tokens", map_texts(lambda: UnigramCounter(model.value).count, "long")
    )
