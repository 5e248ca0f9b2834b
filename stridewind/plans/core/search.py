"""Store messages in a schemaless document collection and search them by field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    explode,
    try_variant_get,
    when,
)

from stridewind.functions import payloads
from stridewind.operators.projection import with_columns_no_pushdown
from stridewind.sinks.tables import AppendTable
from stridewind.streaming.jobs import Job

COLLECTION_SCHEMA = "msg_id bigint, document variant, source string"


def collection_job(messages: DataFrame, run_dir: str) -> tuple[Job, AppendTable]:
    """Build the job and table that store each JSON object payload, parsed for search and as raw ``source`` for results."""
    parsed = with_columns_no_pushdown(
        messages, document=payloads.document(col("payload"))
    )
    documents = parsed.filter("document IS NOT NULL").selectExpr(
        "msg_id", "document", "payload AS source"
    )
    table = AppendTable(
        messages.sparkSession, f"{run_dir}/tables/documents", COLLECTION_SCHEMA
    )
    return Job("documents", documents, table, run_dir), table


def _at(path: str) -> Column:
    """Extract the variant value at a dotted path. The path traverses objects only."""
    return try_variant_get("document", f"$.{path}", "variant")


def _equals_text(value: Column, text: str) -> Column:
    return (payloads.json_type(value) == "string") & (value.cast("string") == text)


def field_equals_text(path: str, text: str) -> Column:
    return _equals_text(_at(path), text)


def is_missing(path: str) -> Column:
    """Check whether the field is absent or null."""
    return payloads.json_type(_at(path)) == "null"


def is_below(path: str, threshold: float) -> Column:
    """Check whether the field is a number below ``threshold``. Numeric strings never match."""
    return (payloads.json_type(_at(path)) == "number") & (
        _at(path).try_cast("double") < threshold
    )


def has_element(path: str, text: str) -> Column:
    """Check whether the field is an array containing the string ``text``."""
    return exists(
        _at(path).try_cast("array<variant>"),
        lambda element: _equals_text(element, text),
    )


def search(collection: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Return one row per named predicate and matching document, evaluating all predicates in a single scan."""
    matched_names = array_compact(
        array(*(when(predicate, name) for name, predicate in predicates.items()))
    )
    return collection.select(
        explode(matched_names).alias("search"),
        "msg_id",
        col("source").alias("document"),
    )
