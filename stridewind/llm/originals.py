"""Select one canonical text per group of exact and near duplicates, so duplication does not bias statistics.

Texts in the same language match if they share a leaf: a full path of eight MinHashes in one of eight trees. The
match probability is 100% for identical texts, 99% at a Jaccard similarity of 90%, and 3% at a similarity of 50%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, transform, xxhash64

from stridewind.llm.documents import deduplicate_by_key, exclude_keys
from stridewind.llm.minhash import tree_paths
from stridewind.storage import materialize_step

_SHINGLE_WORDS, _TREES = 5, 8


def compute_leaves(docs: DataFrame, key: Column) -> DataFrame:
    """Compute the ``key`` and LSH ``leaves`` for each row of ``lang`` and ``text``."""
    signatures = docs.select(
        key.alias("key"), "lang", tree_paths(_SHINGLE_WORDS, _TREES).alias("paths")
    )
    leaves = transform(
        "paths", lambda path, tree_index: xxhash64("lang", tree_index, path)
    )
    return materialize_step(signatures.select("key", leaves.alias("leaves")))


def find_canonical_keys(leaves: DataFrame) -> DataFrame:
    """Return the distinct keys that are the minimum in all their leaves. Any group shuffles only a few rows per task."""
    min_keys = (
        leaves.select("key", explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .agg(F.min("key").alias("key"))
    )
    return min_keys.groupBy("key").count().filter(col("count") == _TREES).select("key")


def select_canonical_docs(docs: DataFrame, key: Column, leaves: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key from :func:`find_canonical_keys`."""
    canonical_keys = find_canonical_keys(leaves).withColumn("original", lit(True))
    keys = materialize_step(
        leaves.groupBy("key").count().join(canonical_keys, "key", "left")
    )
    return deduplicate_by_key(
        exclude_keys(docs, key, keys.filter("original IS NULL")),
        key,
        keys.filter("original AND count > 1"),
    )
