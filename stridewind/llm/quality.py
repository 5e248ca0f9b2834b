"""Quality filtering with text heuristics and a band of acceptable n-gram perplexity for each language.

High perplexity indicates garbled text. Low perplexity indicates lists, menus and other machine-generated patterns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, percentile

from stridewind.llm.arrays import GOLDEN_GAMMA, covered, duplicated, segment_sums
from stridewind.llm.documents import document_key, exclude_keys
from stridewind.llm.kneser_ney import KneserNey, fit_kneser_ney
from stridewind.llm.originals import (
    compute_leaves,
    find_canonical_keys,
    select_canonical_docs,
)
from stridewind.llm.words import WHITE_SPACE, TokenizedTexts, byte_mask
from stridewind.operators.joins import null_safe_join, prepare_lookup
from stridewind.storage import short_lived_shuffles

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the heuristic rules, and the width of the perplexity bands.

    A language's band is centred on its median log perplexity. It extends ``band_spreads`` interquartile ranges
    to each side, and at least a factor of ``band_factor``, so nothing is dropped from a uniform corpus.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    band_spreads: float = 2.5
    band_factor: float = 2.0


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim(lines, WHITE_SPACE.decode())).to_numpy() > 0
    )
    is_duplicate = pd.Index(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(text_indices[is_non_blank & is_duplicate], minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts, window_size: int) -> np.ndarray:
    starts, hashes = words.windows(window_size)
    repeated_starts = starts[
        duplicated(
            hashes + words.owners[starts].view(np.uint64) * GOLDEN_GAMMA, keep=False
        )
    ]
    return segment_sums(
        covered(len(words.hashes), repeated_starts, repeated_starts + window_size),
        words.bounds,
    )


def _with_quality_metrics(
    docs: DataFrame, model: KneserNey, rules: QualityRules
) -> DataFrame:
    def compute_statistics(
        texts: pa.Array, words: TokenizedTexts
    ) -> dict[str, np.ndarray]:
        continuation_counts = np.diff(
            np.searchsorted(words.continuation_bytes(), words.text_bounds)
        )
        return {
            "n_words": words.counts,
            "word_chars": segment_sums(words.ends - words.starts, words.bounds)
            - continuation_counts,
            "n_symbols": segment_sums(
                byte_mask(words.data, SYMBOLS), words.text_bounds
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }

    metrics = model.measure(
        docs.select(document_key("lang", "text").alias("key"), "lang", "text"),
        compute_statistics,
        STATISTICS,
    )
    word_count = col("n_words")
    failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return metrics.withColumn("base_failed", failed)


def perplexity_bands(
    scored: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``lowest_perplexity`` and ``highest_perplexity`` accepted for each ``lang``.

    Quartiles are computed from a histogram of all rows with 1% bins, so each language reduces to a few
    hundred counts regardless of its size.
    """
    histogram = scored.groupBy(
        "lang", F.round(log("perplexity"), 2).alias("level")
    ).count()
    quartiles = percentile("level", [0.25, 0.5, 0.75], col("count"))
    half_width = greatest(
        rules.band_spreads * (quartiles[2] - quartiles[0]),
        lit(math.log(rules.band_factor)),
    )
    return histogram.groupBy("lang").agg(
        exp(quartiles[1] - half_width).alias("lowest_perplexity"),
        exp(quartiles[1] + half_width).alias("highest_perplexity"),
    )


def _with_quality_verdicts(
    docs: DataFrame, model: KneserNey | None, rules: QualityRules
) -> DataFrame:
    docs = docs.select("doc_id", "lang", "text")
    key = document_key("lang", "text")
    with short_lived_shuffles(docs.sparkSession):
        leaves = compute_leaves(docs, key)
        scored = _with_quality_metrics(
            docs,
            model or fit_kneser_ney(select_canonical_docs(docs, key, leaves)),
            rules,
        )
        passed = (
            scored.where("NOT base_failed")
            .groupBy("key", "lang")
            .agg(F.min("perplexity").alias("perplexity"))
        )
        deduplicated = passed.join(
            find_canonical_keys(leaves.join(passed, "key", "left_semi")),
            "key",
            "left_semi",
        )
        scored_with_bands = null_safe_join(
            scored,
            prepare_lookup(perplexity_bands(deduplicated, rules)),
            ["lang"],
            "left",
        )
    in_band = col("perplexity").between(
        col("lowest_perplexity"), col("highest_perplexity")
    )
    return scored_with_bands.withColumn("kept", ~col("base_failed") & in_band)


def evaluate_quality(
    docs: DataFrame,
    model: KneserNey | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row of ``doc_id``, ``text`` and ``lang``.

    ``base_failed`` flags texts that are too short or too repetitive. The remaining texts determine their language's
    band and are ``kept`` if their ``perplexity`` is within it (inclusive). If ``model`` is omitted, one is fitted
    on ``docs``. Each group of exact and near duplicates counts once in the model and the band, regardless of size.

    Null and empty texts have no words and fail. Texts are never truncated. A null language gets its own band,
    and a language whose texts all fail has none. Ids may be null, and duplicate texts and rows each produce an
    output row. Empty input gives empty output, and other columns are ignored.
    """
    band_cols = ("lang", "perplexity", "lowest_perplexity", "highest_perplexity")
    return _with_quality_verdicts(docs, model, rules).select(
        "key.doc_id", *STATISTICS, "base_failed", "kept", *band_cols
    )


def drop_low_quality(
    docs: DataFrame,
    model: KneserNey | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, with all columns unchanged."""
    return exclude_keys(
        docs,
        document_key("lang", "text"),
        _with_quality_verdicts(docs, model, rules).where("NOT kept"),
    )
