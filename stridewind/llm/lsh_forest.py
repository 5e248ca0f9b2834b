"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is represented by sorting the documents on one MinHash path. Documents with the same path head form a
region. Within a region, each document uses the shortest prefix whose subtree fits in a leaf. Sparse regions
therefore match on a short prefix and dense ones on a long prefix, and the leaf size bounds the number of
candidates per document in each tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    least,
    pmod,
    posexplode,
    reverse,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from stridewind.llm.minhash import TAIL_BITS, TAIL_LABELS
from stridewind.operators.joins import prepare_lookup
from stridewind.storage import materialize_step

REGION_KEYS = ["tree", "head"]
_SLICE_ROWS = 256


def find_shared_regions(signatures: DataFrame) -> DataFrame:
    """Return one row per document and tree for regions with multiple documents, with the region size as ``members``."""
    paths = signatures.select(
        "doc_id", "n_shingles", posexplode("paths").alias("tree", "path")
    )
    entries = paths.select("doc_id", "n_shingles", "tree", "path.*")
    region_sizes = (
        entries.groupBy(*REGION_KEYS)
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    return materialize_step(entries.join(prepare_lookup(region_sizes), REGION_KEYS))


def _common_prefix_length(tail: Column, other_tail: Column) -> Column:
    """Return the number of leading labels that two tails share, or null if ``other_tail`` is null."""
    diff_bits = tail.bitwiseXOR(other_tail)
    return sum(
        (shiftrightunsigned(diff_bits, TAIL_BITS * label) == 0).cast("int")
        for label in range(TAIL_LABELS)
    )


def _size_filtered_pairs(candidates: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs of a document and its ``other`` whose shingle counts allow ``percent`` similarity."""
    id_cols = ("doc_id", "other.doc_id")
    size_cols = ("n_shingles", "other.n_shingles")
    filtered = candidates.filter(
        100 * least(*size_cols) >= percent * greatest(*size_cols)
    )
    return (
        filtered.select(least(*id_cols).alias("low"), greatest(*id_cols).alias("high"))
        .filter("low < high")
        .distinct()
    )


def neighbour_pairs(entries: DataFrame, leaf_size: int, percent: int) -> DataFrame:
    """Return (``low``, ``high``) pairs of documents that share a leaf, or are adjacent and have identical paths.

    Large regions are salted into slices, so that sorting them is spread over many tasks.
    """
    num_slices = ceil(col("members") / max(_SLICE_ROWS, leaf_size))
    salted = entries.withColumn("slice", pmod(xxhash64("doc_id", "tree"), num_slices))
    window = Window.partitionBy(*REGION_KEYS, "slice").orderBy("tail", "doc_id")
    tail = col("tail")
    # A prefix is too common for a leaf if it spans leaf_size + 1 consecutive documents.
    with_prefix = salted.withColumn(
        "too_common", _common_prefix_length(tail, lead("tail", leaf_size).over(window))
    )
    entry = struct("doc_id", "n_shingles", "tail")
    with_depth = with_prefix.select(
        "*",
        zeroifnull(
            F.max("too_common").over(window.rowsBetween(-leaf_size, 0)) + 1
        ).alias("depth"),
        collect_list(entry).over(window.rowsBetween(-leaf_size, -1)).alias("before"),
    )

    def is_neighbour(other: Column, index: Column) -> Column:
        prefix_length = _common_prefix_length(tail, other["tail"])
        return (prefix_length >= col("depth")) | (
            (prefix_length == TAIL_LABELS) & (index == 0)
        )

    return _size_filtered_pairs(
        with_depth.withColumn(
            "other", explode(F.filter(reverse("before"), is_neighbour))
        ),
        percent,
    )


def centre_pairs(dense_entries: DataFrame, percent: int) -> DataFrame:
    """Pair every member of a dense region with its centre, the member that appears in the most dense regions.

    Among many near-duplicates of one text, the centre is the original or close to it. Variants often meet the
    similarity threshold with the centre even when they do not meet it with their neighbours.
    """
    centrality = struct(
        count("*").alias("crowds"), F.sum("members").alias("company")
    ).alias("centrality")
    scored = dense_entries.join(
        dense_entries.groupBy("doc_id").agg(centrality), "doc_id"
    )
    centres = scored.groupBy(*REGION_KEYS).agg(
        F.max(struct("centrality", "doc_id", "n_shingles")).alias("other")
    )
    return _size_filtered_pairs(
        dense_entries.join(prepare_lookup(centres), REGION_KEYS), percent
    )
