"""Biometric verification of a wearer's claimed identity from motion features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stridewind import storage
from stridewind.operators.joins import prepare_lookup
from stridewind.operators.medians import grouped_median
from stridewind.operators.series import assign_blocks, with_neighbours
from stridewind.plans.learning.activity import FEATURES, squared_distance, with_features
from stridewind.plans.motion.frames import FRAME_KEYS
from stridewind.plans.motion.samples import ACTIVITY

_WEARER = [*ACTIVITY, "usid"]
# Acts as one pseudo-observation with this squared deviation, so the variance is never zero.
_PRIOR_VARIANCE = 0.01
_WEARER_BLOCK_BITS = 20


def enrol(train_frames: DataFrame, path: str) -> DataFrame:
    """Save templates holding each wearer's feature means and the activity's pooled within-wearer variances."""

    def pooled_variance(name: str) -> Column:
        return expr(
            f"(sum(scatter_{name}) + {_PRIOR_VARIANCE}D) / (sum(frames - 1) + 1) AS var_{name}"
        )

    wearer_stats = storage.materialize(
        train_frames.groupBy(*_WEARER).agg(
            count("*").alias("frames"),
            *(expr(f"avg({name}) AS centre_{name}") for name in FEATURES),
            *(
                expr(f"var_pop({name}) * count(*) AS scatter_{name}")
                for name in FEATURES
            ),
        )
    )
    variances = wearer_stats.groupBy(*ACTIVITY).agg(*map(pooled_variance, FEATURES))
    templates = wearer_stats.join(prepare_lookup(variances), ACTIVITY)
    return storage.save(templates.drop(*(f"scatter_{name}" for name in FEATURES)), path)


def score_claims(
    probes: DataFrame, templates: DataFrame, claimed_id_col: str, score_col: str
) -> DataFrame:
    """Add ``score_col``, each frame's negative Mahalanobis distance to the template for ``claimed_id_col``."""
    joined = probes.join(
        templates.withColumnRenamed("usid", claimed_id_col), [*ACTIVITY, claimed_id_col]
    )
    return joined.selectExpr(
        *probes.columns, f"-sqrt({squared_distance()}) AS {score_col}"
    )


def _assign_impostors(templates: DataFrame) -> DataFrame:
    """Pair each enrolled wearer with the next higher ID for the same sensor and activity, wrapping around."""
    wearers = templates.select(*_WEARER)
    min_ids = wearers.groupBy(*ACTIVITY).agg(F.min("usid").alias("lowest"))
    blocks = assign_blocks(wearers, "usid", block_bits=_WEARER_BLOCK_BITS)
    neighbours = with_neighbours(
        blocks, ACTIVITY, "usid", "usid", _WEARER_BLOCK_BITS
    ).join(prepare_lookup(min_ids), ACTIVITY)
    return neighbours.selectExpr(
        *_WEARER, "coalesce(following, lowest) AS other_usid"
    ).filter("other_usid <> usid")


def run_verification_trial(frames: DataFrame, template_path: str) -> DataFrame:
    """Enrol wearers on the first half of their frames and compute genuine and impostor scores for the rest."""
    frames = storage.materialize(with_features(frames).select(*FRAME_KEYS, *FEATURES))
    cutoffs = (
        grouped_median(frames, _WEARER, "frame_no")
        .filter("size >= 2")
        .selectExpr(*_WEARER, "lower AS last_trained")
    )
    frames = frames.join(prepare_lookup(cutoffs), _WEARER)
    templates = enrol(frames.filter("frame_no <= last_trained"), template_path)
    probes = frames.filter("frame_no > last_trained").join(
        _assign_impostors(templates), _WEARER
    )
    scored = score_claims(
        score_claims(probes, templates, "usid", "own_score"),
        templates,
        "other_usid",
        "other_score",
    )
    return scored.select(*FRAME_KEYS, "other_usid", "own_score", "other_score")
