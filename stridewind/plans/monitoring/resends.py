"""Deduplication of re-sent samples in the motion stream.

``dropDuplicates`` would shuffle every duplicate in a batch and keep an arbitrary one. Instead, duplicates are
aggregated map-side into one small state entry per sample. Each batch is unioned with one state marker row per
sample, which ranks ahead of every duplicate except the first occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    isnull,
    row_number,
    when,
)

from stridewind.plans.motion.samples import SAMPLE, SERIES, drop_nulls
from stridewind.sinks.base import TransformingSink
from stridewind.sinks.tables import AppendTable
from stridewind.streaming.jobs import Job

# Limit memory use: each state partition has an off-heap write buffer, and an executor may hold many partitions.
# Input splits are kept small because a scan task sorts and groups every row in its split.
_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def track_first_occurrences(samples: DataFrame) -> DataFrame:
    """Emit a state marker per sample in each batch, with the message to keep as ``new_id``. Requires update mode.

    ``new_id`` is the sample's lowest message ID, so duplicates are dropped regardless of the clock. It is null if the
    sample has appeared in batches with different timestamps, which also drops redeliveries and out-of-order duplicates.
    State is never evicted, because a duplicate can arrive arbitrarily late.
    """
    timestamped = drop_nulls(samples, *SAMPLE).withColumn(
        "batch_time", current_timestamp()
    )
    in_one_batch = F.min("batch_time") == F.max("batch_time")
    return timestamped.groupBy(*SAMPLE).agg(
        when(in_one_batch, F.min("msg_id")).alias("new_id")
    )


def first_occurrences(batch: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``msg_id`` per sample, unless a state marker (null ``msg_id``) ranks ahead of it.

    Rows with a null key column count as distinct samples. Each task deduplicates locally before the shuffle.
    """
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in SAMPLE))
    sample_window = Window.partitionBy("ts", *SERIES, when(has_null_key, col("msg_id")))
    sort_key = coalesce(
        *(name for name in ("msg_id", "new_id") if name in batch.columns)
    )
    row_num = row_number().over(
        sample_window.orderBy(sort_key.asc_nulls_first(), isnull("msg_id"))
    )
    return (
        batch.withColumn("place", row_num)
        .filter("place = 1 AND msg_id IS NOT NULL")
        .drop("place", "new_id")
    )


def dedup_job(
    samples: DataFrame, folder: str, batch_rows: int = 0
) -> tuple[Job, AppendTable]:
    """Build a job that appends deduplicated samples to a table that downstream jobs can read as a stream.

    The job's partition count is sized for batches of ``batch_rows`` samples.
    """
    path = f"{folder}/tables/first_occurrences"
    table = AppendTable(
        samples.sparkSession, path, samples.schema.toDDL(), max_layers=None
    )
    rows = samples.unionByName(
        track_first_occurrences(samples), allowMissingColumns=True
    )
    sink = TransformingSink(first_occurrences, table)
    return (
        Job(
            "first_occurrences",
            rows,
            sink,
            folder,
            mode="update",
            settings=_SETTINGS,
            batch_rows=batch_rows,
        ),
        table,
    )
