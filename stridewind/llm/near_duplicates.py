"""Near-duplicate document clustering with MinHash and an LSH forest.

1. Documents with identical shingle sets are linked directly, and one representative is indexed in the forest.
2. The forest generates candidate pairs. A subset that spans each cluster is verified on the full shingle sets.
3. The remaining pairs are verified only if their documents are still in different connected components.
4. For regions that exceed the leaf size and still contain multiple components, an exact search recovers the
   pairs that the leaves missed.

A link is therefore missed only if its documents share no region in any tree. With the defaults, the false
negative rate is about 5e-6 at a similarity of exactly 75%, and 5e-8 at 80%.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from stridewind.llm import lsh_forest, minhash
from stridewind.llm.documents import deduplicate_by_key, exclude_keys
from stridewind.llm.prefix_filter import (
    meets_jaccard_threshold,
    pairs_across_components,
)
from stridewind.operators.components import connected_components
from stridewind.operators.joins import prepare_lookup, prepare_lookup_with_metrics
from stridewind.storage import materialize_step

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PAIRS_PER_SALT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    leaf_size: int = 8


def _numbered(df: DataFrame) -> DataFrame:
    return materialize_step(df.withColumn("row", monotonically_increasing_id()))


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative row per distinct shingle set, and the edges linking its duplicates to it."""
    linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    groups = linkable.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(struct("doc_id", "row")).alias("first"), count("*").alias("n")
    )
    joined = linkable.join(
        prepare_lookup(groups.filter("n > 1").drop("n")), _DIGEST_COLUMNS, "left"
    )
    edges = joined.filter("first.doc_id < doc_id").selectExpr(
        "first.doc_id AS low", "doc_id AS high"
    )
    return joined.filter("first IS NULL OR first.row = row"), edges


def _pair_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("low", "high")).alias("doc_id"))


def _filter_by_doc_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(
        prepare_lookup(ids.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _with_shingle_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each pair's shingle sets as ``low_set`` and ``high_set``.

    A document with many variants is paired with each of them, which skews the join. Its pairs are salted,
    and its shingle set is replicated for each salt.
    """
    salt_counts = (
        _pair_doc_ids(pairs)
        .groupBy("doc_id")
        .agg(ceil(count("*") / _PAIRS_PER_SALT).alias("salts"))
    )
    hot_keys = prepare_lookup(salt_counts.filter("salts > 1"))
    salted_sets = sets.join(prepare_lookup(salt_counts), "doc_id").withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    for side, other_side in (("low", "high"), ("high", "low")):
        salt = zeroifnull(pmod(xxhash64(other_side), col("salts")))
        pairs = (
            pairs.join(hot_keys.toDF(side, "salts"), side, "left")
            .withColumn(f"{side}_salt", salt)
            .drop("salts")
        )
    for side in ("low", "high"):
        side_sets = salted_sets.selectExpr(
            f"doc_id AS {side}", f"salt AS {side}_salt", f"shingles AS {side}_set"
        )
        pairs = pairs.join(side_sets, [side, f"{side}_salt"])
    return pairs


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""
    pairs_with_sets = _with_shingle_sets(materialize_step(pairs.distinct()), sets)
    overlap = size(array_intersect("low_set", "high_set"))
    is_similar = meets_jaccard_threshold(
        overlap, size("low_set"), size("high_set"), percent
    )
    return materialize_step(pairs_with_sets.filter(is_similar).select("low", "high"))


def _with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    return df.join(components.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _cross_component_candidates(
    neighbours: DataFrame,
    overflow_entries: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    percent: int,
):
    """Return all candidate pairs that share a region and would merge two of the current components."""
    pair_components = _with_component(
        _with_component(neighbours, components, "low", "one"),
        components,
        "high",
        "other",
    )
    members = _with_component(overflow_entries, components, "doc_id", "component")
    regions = members.groupBy(*lsh_forest.REGION_KEYS).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    pairs = pair_components.filter("one <> other").select("low", "high")
    mixed_regions, metrics = prepare_lookup_with_metrics(regions.filter("mixed"))
    if not metrics["count"]:
        return pairs
    unresolved = overflow_entries.join(
        mixed_regions, lsh_forest.REGION_KEYS, "left_semi"
    )
    search_sets = _with_component(
        _filter_by_doc_ids(sets, unresolved), components, "doc_id", "component"
    )
    return pairs.union(pairs_across_components(search_sets, percent))


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the lowest id in the connected component, and that document is marked as ``kept``.

    A text shorter than one shingle counts as a single shingle. Null texts and texts without words are never
    linked, and long texts are not truncated. The similarity threshold is inclusive. Rows that share an id are
    treated as one document with the links of all their texts, and each produces an output row. A row with a
    null id is never linked, has no component and is kept. Empty input gives empty output, and other columns
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    percent = config.percent
    signature = minhash.signature(config.shingle_words, config.trees)
    signatures = _numbered(
        texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )
    representatives, duplicate_edges = _split_exact_duplicates(signatures)

    entries = lsh_forest.find_shared_regions(representatives)
    overflow_entries = entries.filter(col("members") > config.leaf_size)
    neighbours = materialize_step(
        lsh_forest.neighbour_pairs(entries, config.leaf_size, percent)
    )
    candidate_docs = _filter_by_doc_ids(
        texts, _pair_doc_ids(neighbours).union(overflow_entries.select("doc_id"))
    ).distinct()
    sets = _numbered(
        candidate_docs.select(
            "doc_id", minhash.shingle_set(config.shingle_words).alias("shingles")
        )
    )

    spanning_pairs = neighbours.groupBy("high").agg(F.min("low").alias("low"))
    edges = _verify_pairs(
        lsh_forest.centre_pairs(overflow_entries, percent).unionByName(spanning_pairs),
        sets,
        percent,
    )
    components = connected_components(edges.union(duplicate_edges), "low", "high")
    extra_edges = _verify_pairs(
        _cross_component_candidates(
            neighbours, overflow_entries, sets, prepare_lookup(components), percent
        ),
        sets,
        percent,
    )
    if not extra_edges.isEmpty():
        components = connected_components(extra_edges.union(components), "low", "high")

    clustered = _with_component(
        signatures.select("doc_id", "n_shingles"), components, "doc_id", "component_id"
    )
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all columns unchanged.

    Rows that share a kept id are deduplicated to a single row.
    """
    groups = near_duplicate_groups(docs, config).filter("doc_id IS NOT NULL")
    key_counts = groups.groupBy(col("doc_id").alias("key"), "kept").count()
    affected_keys = materialize_step(key_counts.filter("NOT kept OR count > 1"))
    retained_docs = exclude_keys(docs, col("doc_id"), affected_keys.filter("NOT kept"))
    return deduplicate_by_key(
        retained_docs, col("doc_id"), affected_keys.filter("kept")
    )
