"""URL filtering using explicit rules and a per-host tree of path templates.

Variable path segments, such as numbers and ids, are replaced with placeholders. Then, level by level, branches
whose labels do not differ significantly from their siblings' are merged into one ``*`` branch, along with their
subtrees. A template's purity is its fraction of bad pages, smoothed towards its parent's, and a URL is blocked
if its template's purity is high. The tree is built with aggregations and joins over counts per path shape, so
a host of any size is distributed across the cluster. Paths are never truncated. Levels with no significant
branch are merged in one iteration, so the iteration count depends on the number of forks, not on path length.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from stridewind.llm.words import WORD_PATTERN
from stridewind.operators.joins import prepare_lookup, prepare_lookup_with_metrics
from stridewind.storage import materialize_step_with_metrics, materialize_step

ALLOW, BLOCK = "allow", "block"

# Gambling, adult and pharmacy spam terms. A good page may contain one, but most pages of a good template won't.
SPAM_TERMS = (
    "casino",
    "bets",
    "jackpot",
    "porn",
    "xxx",
    "adult",
    "viagra",
    "pills",
    "spam",
)

_HEX_ID = r"(?<![\w-])(?=[a-fA-F-]*+\d)(?=[\d-]*+[a-fA-F])[\da-fA-F-]{16,}+(?!\w)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for building and scoring path templates.

    A branch is kept separate if it has at least ``min_pages`` labelled pages and an absolute z-score of at
    least ``min_z`` against its siblings. The parent's purity is a prior with a weight of ``prior_pages`` pages.
    Templates with a purity of at least ``block_purity`` are blocked.
    """

    min_pages: int = 5
    min_z: float = 3.0
    prior_pages: float = 2.0
    block_purity: float = 0.6


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path after the first ``://``, excluding the query and fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def is_likely_spam(html: Column, spam_terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Return a weak label: whether the visible text has a spam term or a high symbol-to-word ratio.

    The label is null if ``html`` is null.
    """
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;", " "
    )
    spam_pattern = "|".join(rf"\Q{term}\E" for term in spam_terms)
    symbol_count, word_count = (
        regexp_count(visible_text, lit(pattern))
        for pattern in ("[#*$%|]", WORD_PATTERN)
    )
    return visible_text.rlike(rf"(?i)\b(?:{spam_pattern})\b") | (
        4 * symbol_count > word_count
    )


def _normalise_path(path: Column) -> Column:
    masked_path = regexp_replace(path, _HEX_ID, "{id}")
    return split(regexp_replace(btrim(masked_path, lit("/")), r"\d+", "{n}"), "/")


def _sum_label_counts(shapes: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return shapes.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in ("labelled", "bad"))
    )


def _smoothed_purity(
    bad: Column, labelled: Column, prior: Column, settings: TemplateSettings
) -> Column:
    return (bad + settings.prior_pages * prior) / (labelled + settings.prior_pages)


def _descend(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Update the node counts and ``prior`` of each row that moved to a child ``template``.

    The prior is the purity of the parent's other pages, which avoids counting a page again at every level.
    """
    nodes = prepare_lookup(
        _sum_label_counts(
            shapes.filter("segment IS NOT NULL"), "host", "template", prefix="new_"
        )
    )
    other_counts = (
        col(f"node_{name}") - col(f"new_{name}") for name in ("bad", "labelled")
    )
    updates = {
        f"node_{name}": coalesce(f"new_{name}", f"node_{name}")
        for name in ("bad", "labelled")
    }
    updates["prior"] = coalesce(
        _smoothed_purity(*other_counts, col("prior"), settings), "prior"
    )
    return materialize_step(
        shapes.join(nodes, ["host", "template"], "left")
        .withColumns(updates)
        .select(*shapes.columns)
    )


def _find_significant_segments(
    segments: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each ``segment`` whose bad-page rate differs significantly from its siblings'.

    Siblings are the other segments at the same ``level`` under the same ``template``.
    """
    sibling_keys = ["host", "template", "level"]
    branches = _sum_label_counts(segments, *sibling_keys, "segment")
    with_totals = branches.join(
        prepare_lookup(_sum_label_counts(segments, *sibling_keys, prefix="all_")),
        sibling_keys,
    )
    count_cols = ("labelled", "bad", "all_labelled", "all_bad")
    pages, bad, all_pages, all_bad = (col(name).cast("double") for name in count_cols)
    # The squared two-proportion z-score equals the chi-square statistic of the 2x2 contingency table.
    marginal_product = pages * (all_pages - pages) * all_bad * (all_pages - all_bad)
    chi_square = try_divide(
        all_pages * (bad * all_pages - pages * all_bad) ** 2, marginal_product
    )
    return with_totals.filter(
        (pages >= settings.min_pages) & (chi_square >= settings.min_z**2)
    )


def _find_forks(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Find significant branches at any level below each ``template``, assuming the levels in between are merged."""
    segments = shapes.select("*", posexplode("shape").alias("at", "step")).filter(
        "at >= level AND labelled > 0"
    )
    segments = segments.selectExpr(
        "host", "template", "at AS level", "step AS segment", "labelled", "bad"
    )
    return _find_significant_segments(segments, settings).select(
        "host", "template", "level", "segment", col("segment").alias("literal")
    )


def _merge_until_fork(
    shapes: DataFrame, forks: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Extend each ``template`` with ``*`` up to its first fork or the end of its path.

    Paths that end earlier are subtracted from the node counts and folded into the prior.
    """
    node_keys = ["host", "template"]
    depth = size("shape")
    path_ends = _sum_label_counts(
        shapes.withColumn("size", depth), *node_keys, "size"
    ).groupBy(*node_keys)
    path_ends = path_ends.agg(
        sort_array(collect_list(struct("size", "bad", "labelled"))).alias("ends")
    )
    nodes = prepare_lookup(
        path_ends.join(
            forks.groupBy(*node_keys).agg(F.min("level").alias("fork")),
            node_keys,
            "left",
        )
    )
    level = least("fork", depth)
    shorter_paths = F.filter("ends", lambda x: x["size"] < level)

    def remaining_count(name: str) -> Column:
        return aggregate(
            shorter_paths,
            col(f"node_{name}").cast("long"),
            lambda acc, x: acc - x[name],
        )

    updates = {f"node_{name}": remaining_count(name) for name in ("bad", "labelled")}
    prior = aggregate(
        shorter_paths,
        "prior",
        lambda acc, x: _smoothed_purity(x["bad"], x["labelled"], acc, settings),
    )
    template = concat("template", repeat(lit("/*"), level - col("level")))
    updates |= {"prior": prior, "template": template, "level": level}
    return shapes.join(nodes, node_keys).withColumns(updates).select(*shapes.columns)


def _branch(shapes: DataFrame, forks: DataFrame) -> DataFrame:
    """Extend each ``template`` with its next ``segment``, or with ``*`` if that branch is not significant."""
    shapes = shapes.withColumn("segment", get("shape", col("level")))
    joined = shapes.join(
        forks.withColumnRenamed("template", "origin"),
        ["host", "origin", "level", "segment"],
        "left",
    )
    suffix = when(
        col("segment").isNotNull(),
        coalesce(replace("literal", lit("*"), lit("%2A")), lit("*")),
    )
    updates = {
        "template": concat_ws("/", "template", suffix),
        "level": least(col("level") + 1, size("shape")),
    }
    return joined.withColumns(updates).drop("literal", "origin")


def path_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Compute the ``template`` and ``purity`` per ``host`` and ``shape`` from rows with a nullable ``bad`` label."""
    counts = pages.groupBy("host", "shape").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    counts, metrics = materialize_step_with_metrics(
        counts, labelled=F.sum("labelled"), bad=F.sum("bad")
    )
    root_cols = {
        f"node_{name}": lit(metrics[name] or 0) for name in ("bad", "labelled")
    }
    root_cols |= {
        "prior": lit(0.0),
        "segment": col("host"),
        "template": lit(""),
        "level": lit(0),
    }
    shapes = _descend(counts.withColumns(root_cols), settings)
    while True:
        forks, metrics = prepare_lookup_with_metrics(_find_forks(shapes, settings))
        shapes = _merge_until_fork(
            shapes.withColumn("origin", col("template")), forks, settings
        )
        if not metrics["count"]:
            break
        shapes = _descend(_branch(shapes, forks), settings)
    purity = _smoothed_purity(
        col("node_bad"), col("node_labelled"), col("prior"), settings
    )
    return shapes.select("host", "shape", "template", purity.alias("purity"))


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the name and verdict of the longest matching rule. Ties go to the rule listed first."""
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Assign each row of ``page_id`` and ``url`` a ``verdict`` from its ``rule``, falling back to its ``template``.

    ``is_bad`` is the row's label. Rows with a null label, such as URLs not yet fetched, are classified but do
    not affect the learned templates. If there are no labels at all, only the rules block URLs.

    Null and schemeless URLs get an empty host and path, and are classified as one group. Long URLs are not
    truncated. Ids may be null. Duplicate rows are each counted and returned, empty input gives empty output,
    and other columns are ignored.
    """
    host, path = parse_host_and_path(col("url"))
    parsed = materialize_step(
        pages.select(
            "page_id", host.alias("host"), path.alias("path"), is_bad.alias("bad")
        )
    )
    normalised = parsed.withColumn("shape", _normalise_path(col("path")))
    with_templates = normalised.join(
        prepare_lookup(path_templates(normalised, settings)), ["host", "shape"]
    )
    rule = _match_longest_rule(rules, col("host"), col("path"))
    template_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce(rule[1], template_verdict).alias("verdict")
    return with_templates.select(
        "page_id", "host", "path", rule[0].alias("rule"), verdict, "template", "purity"
    )
