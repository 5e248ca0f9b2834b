"""Join narrow per-document results back to their source rows, even when IDs are null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, min_by, struct, to_json, xxhash64

from stridewind.operators.joins import prepare_lookup


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(*content_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``content_columns``."""
    null_flags = (isnull(column) for column in content_columns)
    return struct(
        col("doc_id"), xxhash64(*content_columns, *null_flags).alias("content")
    )


def attach(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    column_name: str,
    how: str = "left",
) -> DataFrame:
    """Join ``results`` to the documents on ``key``, adding the matching row as the struct ``column_name``.

    The documents are not shuffled if the measured size of ``results`` is small enough to broadcast.
    """
    lookup = prepare_lookup(results.select(struct(*results.columns).alias(column_name)))
    return docs.join(lookup, key == col(column_name)["key"], how)


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``excluded_keys`` (an anti join)."""
    return attach(
        docs,
        key,
        excluded_keys.select("key").distinct(),
        unique_column_name(docs, "unwanted"),
        "left_anti",
    )


def deduplicate_by_key(
    docs: DataFrame, key: Column, duplicate_keys: DataFrame
) -> DataFrame:
    """Deterministically keep one row per ``key`` in ``duplicate_keys``. Only rows with those keys are shuffled."""
    if duplicate_keys.isEmpty():
        return docs
    duplicates = attach(
        docs,
        key,
        duplicate_keys.select("key"),
        unique_column_name(docs, "repeated"),
        "left_semi",
    )
    keyed_rows = duplicates.select(key.alias("key"), struct("*").alias("row"))
    deduplicated = keyed_rows.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return exclude_keys(docs, key, duplicate_keys).union(deduplicated.select("row.*"))
