"""PII detection and redaction: generators produce candidate spans, and boosted trees classify them.

Email addresses, IPv4 addresses, card numbers and international phone numbers that pass format validation
are always accepted. All other candidates are scored on format and context features, and must meet the
probability threshold for their kind. Inference is a single projection of built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    crc32,
    desc,
    exists,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from stridewind.llm.boosting import BoostingParams
from stridewind.llm.documents import unique_column_name
from stridewind.llm.pii_candidates import GENERATORS, find_candidates
from stridewind.llm.pii_examples import generate_synthetic_examples
from stridewind.llm.spans import replace_spans, map_with_previous_max_end
from stridewind.storage import materialize_step

MAX_EXAMPLES = 12_000
_UNCALIBRATED_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees compiled to a SQL expression, with a probability threshold for each PII kind."""

    probability_sql: str
    thresholds: dict[str, float]


def _labelled_candidates(examples: DataFrame) -> DataFrame:
    """Label candidates that exactly match a ground-truth span as positive. A quarter of the texts are held out by hash."""
    span = col("span")

    def is_exact_match(true_span: Column) -> Column:
        return (
            (true_span["start"] == span["start"])
            & (true_span["end"] == span["end"])
            & (true_span["kind"] == span["kind"])
        )

    candidates = examples.withColumn(
        "span", explode(find_candidates(col("text")))
    ).filter("NOT span.certain")
    return candidates.select(
        "span.kind",
        "span.features",
        coalesce(exists("spans", is_exact_match), lit(False)).alias("label"),
        (crc32("text") % 4 == 0).alias("held_out"),
        xxhash64("text", "span").alias("lot"),
    )


def calibrate(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return the ``probability`` threshold per ``kind`` that minimises misclassification cost against ``label``.

    A false negative costs ``miss_cost`` times as much as a false positive. The threshold is the midpoint
    between two adjacent candidate probabilities.
    """
    gain = when(col("label"), miss_cost).otherwise(-1.0)
    gains = scored.groupBy("kind", "probability").agg(F.sum(gain).alias("gain"))
    window = Window.partitionBy("kind").orderBy(desc("probability"))
    cutoffs = gains.select(
        "kind",
        F.sum("gain").over(window).alias("gain"),
        (
            (col("probability") + lead("probability", default=0.0).over(window)) / 2
        ).alias("threshold"),
    )
    best_cutoffs = (
        cutoffs.groupBy("kind")
        .agg(F.max(struct("gain", "threshold")).alias("cut"))
        .collect()
    )
    return {
        kind: cutoff.threshold if cutoff.gain > 0 else 1.0
        for kind, cutoff in best_cutoffs
    }


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
    miss_cost: float = 2.0,
) -> PiiModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

    At most ``max_examples`` candidates are sampled by hash: three quarters to train the trees and the
    rest to calibrate the thresholds.
    """
    labelled = materialize_step(
        _labelled_candidates(examples).orderBy("lot", "label").limit(max_examples)
    )
    training_rows = (
        labelled.filter("NOT held_out").select("features", "label").collect()
    )
    if not training_rows:
        raise ValueError("the examples hold no candidates to learn from")
    probability_sql = boosting.fit(*map(np.array, zip(*training_rows)))
    scored = labelled.filter("held_out").withColumn(
        "probability", expr(probability_sql.format(features="features"))
    )
    default_thresholds = {
        generator.kind: _UNCALIBRATED_THRESHOLD for generator in GENERATORS
    }
    return PiiModel(probability_sql, default_thresholds | calibrate(scored, miss_cost))


@lru_cache(maxsize=1)
def default_pii_model(spark: SparkSession) -> PiiModel:
    """Return a model fitted on the library's synthetic examples, cached for the session."""
    return fit_pii_model(generate_synthetic_examples(spark, MAX_EXAMPLES))


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans nested within another unless they are ``certain``, then re-sort by start and generator."""

    def with_sort_key(span: Column) -> Column:
        rank = struct(-span["end"], ~span["certain"], -span["probability"])
        return struct(
            span["start"].alias("start"),
            rank.alias("rank"),
            span["end"].alias("end"),
            span.alias("span"),
        )

    def null_if_nested(ranked: Column, previous_max_end: Column) -> Column:
        return when(
            ranked["span"]["certain"] | (ranked["end"] > previous_max_end),
            ranked["span"],
        )

    return sort_array(
        array_compact(
            map_with_previous_max_end(
                sort_array(transform(spans, with_sort_key)), null_if_nested
            )
        )
    )


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, output_col: str = "pii"
) -> DataFrame:
    """Add ``output_col`` with the PII spans detected in ``text``, sorted by start offset.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``probability``, and a ``certain``
    flag set by format validation. Ties on start follow generator order. ``certain`` spans may overlap.

    Null and empty texts have no spans, and long texts are not truncated. All rows and other columns are
    preserved, including duplicates and nulls. If ``output_col`` already exists, it is replaced.
    """
    model = model or default_pii_model(docs.sparkSession)
    probability = f"IF(span.certain, 1D, {model.probability_sql.format(features='span.features')})"
    fields = ", ".join(
        f"span.{field} AS {field}"
        for field in ("start", "generator", "end", "kind", "certain")
    )
    scored = expr(
        f"transform(`{output_col}`, span -> struct({fields}, {probability} AS probability))"
    )
    thresholds = map_from_arrays(
        lit(list(model.thresholds)), lit(list(model.thresholds.values()))
    )
    accepted = F.filter(
        scored, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    return docs.withColumn(output_col, find_candidates(col("text"))).withColumn(
        output_col, _drop_nested_spans(accepted)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder such as ``[EMAIL]``."""
    return replace_spans(
        text, spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
    )


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Redact the spans that :func:`find_pii` detects in ``text``, preserving all rows and columns. Null text stays null."""
    spans_col = unique_column_name(docs, "pii")
    return (
        find_pii(docs, model, spans_col)
        .withColumn("text", redact_spans(col("text"), col(spans_col)))
        .drop(spans_col)
    )
