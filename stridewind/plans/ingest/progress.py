"""Publish a load in batches so that callers can track progress and consumers can start before it completes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from stridewind import storage
from stridewind.operators.joins import union_by_name
from stridewind.sources.topics import Topic

REPORT_EVERY = 1_000
MIN_BATCHES = 4


def estimate_batch_count(
    spark: SparkSession, source_path: str, batch_bytes: int | None
) -> int:
    """Estimate the number of batches needed for each to cover about ``batch_bytes`` of the source files."""
    return (
        math.ceil(storage.size_in_bytes(spark, source_path) / batch_bytes)
        if batch_bytes
        else MIN_BATCHES
    )


def publish_in_batches(
    payloads: DataFrame, topic: Topic, num_batches: int = MIN_BATCHES
) -> Iterator[int]:
    """Publish every payload once, yielding the cumulative message count after each batch.

    The input is parsed once and staged, partitioned by batch. Each task assigns its rows round-robin to a few
    adjacent batches, which splits even a single input file and keeps the file count low when there are many batches.
    """
    spark = payloads.sparkSession
    salted_partition_id = (
        spark_partition_id() + monotonically_increasing_id() % MIN_BATCHES
    )
    staging = storage.StagedFolder(spark, storage.new_run_path(spark, "portions"))
    try:
        batched_payloads = payloads.withColumn(
            "portion", salted_partition_id % max(num_batches, MIN_BATCHES)
        )
        batched_payloads.write.parquet(staging.path, partitionBy="portion")
        published_count = 0
        for batch_dir in storage.list_folder(spark, staging.path):
            published_count += topic.publish(
                spark.read.schema(payloads.schema).parquet(
                    f"{staging.path}/{batch_dir}"
                )
            )
            yield published_count
    finally:
        staging.remove()


def build_progress_reports(
    spark: SparkSession, cumulative_counts: Sequence[int], interval: int = REPORT_EVERY
) -> DataFrame:
    """Build progress reports from the topic's cumulative message count after each batch.

    Each multiple of ``interval`` is reported after the batch that reaches it. A final ``finished`` row has the total.
    """
    cumulative_counts = [0, *cumulative_counts]
    reports = [
        spark.range(previous // interval + 1, current // interval + 1).selectExpr(
            f"id * {interval}", "false", f"{current}L"
        )
        for previous, current in zip(cumulative_counts, cumulative_counts[1:])
    ]
    final_report = spark.sql(
        f"SELECT {cumulative_counts[-1]}L, true, {cumulative_counts[-1]}L"
    )
    return union_by_name(
        report.toDF("published", "finished", "on_topic")
        for report in [*reports, final_report]
    )
