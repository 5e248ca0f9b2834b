"""Readers for the recorded tables in a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridewind import schemas, storage
from stridewind.sources.text_files import file_stream_reader

TABLE_SCHEMAS = {
    "motion_log_lines": schemas.LINES,
    "motion_messages": schemas.MESSAGES,
    "motion_samples": schemas.MOTION_SAMPLES,
    "weather_csv_lines": schemas.LINES,
    "weather_daily_cells": schemas.WEATHER_CELLS,
    "weather_messages": schemas.MESSAGES,
    "weather_readings": schemas.WEATHER_READINGS,
}

_ROW_ID_COLUMNS = ("msg_id", "row_no", "file_path", "line_no")
_MIN_TASK_BYTES = 128 * 2**10
_SMALL_TABLE_THRESHOLD_BYTES = 16 * 2**20


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recorded table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        storage.escape_glob(_table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, paused: bool = False
) -> DataFrame:
    """Read a recorded table as a stream. If ``paused``, it emits no rows until the job is restarted unpaused."""
    reader = file_stream_reader(spark).schema(TABLE_SCHEMAS[name])
    if paused:
        # This glob matches only hidden files, which Spark never lists.
        reader = reader.option("pathGlobFilter", "_*")
    # A streaming source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{storage.escape_glob(data_dir)}/{{{name}}}.parquet")


def repartition_if_small(
    df: DataFrame, data_dir: str, name: str, min_task_bytes: int = _MIN_TASK_BYTES
) -> DataFrame:
    """Repartition a table across the available cores if it is too small for the scan to parallelize.

    Parsing costs far more than shuffling a few megabytes. At most one partition is created per
    ``min_task_bytes`` of table size, and large tables are never shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    table_bytes = storage.size_in_bytes(df.sparkSession, _table_path(data_dir, name))
    num_partitions = min(cores, table_bytes // min_task_bytes)
    if num_partitions <= 1 or table_bytes > cores * _SMALL_TABLE_THRESHOLD_BYTES:
        return df
    return df.repartition(
        num_partitions, *(column for column in df.columns if column in _ROW_ID_COLUMNS)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text, repartitioning it if needed so that parsing runs in parallel."""
    return repartition_if_small(read_table(spark, data_dir, name), data_dir, name)
