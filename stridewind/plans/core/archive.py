"""The schemaless archive of the motion topic, and queries for aggregating and profiling it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    explode,
    json_object_keys,
    when,
)

from stridewind.functions import payloads
from stridewind.functions.clock import HOUR, period_start, utc_date
from stridewind.operators.projection import with_columns_no_pushdown
from stridewind.schemas import MESSAGES, MOTION_FIELDS
from stridewind.sources.feeds import MOTION_FEED

ARCHIVE_SCHEMA = f"{MESSAGES}, document variant, arrival_date date"
HOURLY_COUNTS_SCHEMA = "sensor string, action string, window_start timestamp, cnt bigint, unique_users bigint"


def as_archived(messages: DataFrame) -> DataFrame:
    """Add ``arrival_date`` and, for JSON objects, a queryable ``document``, preserving the raw payload."""
    document = payloads.document(col("payload"))
    return messages.withColumns(
        {"document": document, "arrival_date": utc_date("arrival_ts")}
    )


def build_inventory(archive_df: DataFrame) -> DataFrame:
    """Return each archived message with an ``is_document`` flag and its top-level field count."""
    is_document = col("document").isNotNull()
    field_count = when(is_document, array_size(json_object_keys("payload")))
    inventory_df = archive_df.withColumns(
        {"is_document": is_document, "field_count": field_count}
    )
    return inventory_df.select(
        "msg_id", "arrival_ts", "payload", "is_document", "field_count"
    )


def hourly_counts(
    archive_df: DataFrame, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Count messages and distinct wearers per sensor, activity and hour. A date range enables partition pruning."""
    if first_date:
        archive_df = archive_df.filter(col("arrival_date") >= first_date)
    if last_date:
        archive_df = archive_df.filter(col("arrival_date") <= last_date)
    return (
        MOTION_FEED.decode(archive_df.select("arrival_ts", "payload"))
        .groupBy(
            "sensor", "action", period_start("arrival_ts", HOUR).alias("window_start")
        )
        .agg(count("*").alias("cnt"), count_distinct("usid").alias("unique_users"))
    )


def profile_fields(archive_df: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per top-level field and JSON type, flagging declared fields."""
    return (
        with_columns_no_pushdown(
            archive_df, fields=payloads.document_fields("document")
        )
        .select("arrival_ts", explode("fields").alias("field", "value"))
        .groupBy("field", payloads.json_type("value").alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*MOTION_FIELDS))
    )
