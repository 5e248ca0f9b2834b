"""Audit input files: count total and published lines, and detect duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_xor,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from stridewind.operators.joins import prepare_lookup
from stridewind.plans.ingest.motion_logs import validate_lines, sensor_from_path
from stridewind.plans.ingest.weather_exports import extract_file_headers
from stridewind.schemas import WEATHER_FIELDS
from stridewind.storage import materialize


def count_lines_per_file(
    motion_lines: DataFrame, weather_lines: DataFrame
) -> DataFrame:
    """Count total, published and skipped lines per feed and file.

    Weather values are not parsed here because an invalid value never causes a row to be dropped.
    """
    line_count = count("*").alias("line_count")
    valid_count = count_if(isnull("reason")).alias("published")
    motion_counts = (
        validate_lines(motion_lines).groupBy("file_path").agg(line_count, valid_count)
    )
    has_weather_header = arrays_overlap("names", lit(list(WEATHER_FIELDS)))
    weather_counts = extract_file_headers(
        weather_lines, line_count, count_if(col("raw_line") != "").alias("filled")
    ).select(
        "file_path",
        "line_count",
        when(has_weather_header, col("filled") - 1).otherwise(0).alias("published"),
    )
    counts = motion_counts.selectExpr("'motion' AS feed", "*").unionByName(
        weather_counts.selectExpr("'weather' AS feed", "*")
    )
    return counts.withColumn("skipped", col("line_count") - col("published"))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find line-for-line duplicate log files, with the first path in sort order as their ``original_path``.

    Only ingested files are compared, so deleting a duplicate never removes the only ingested copy.
    The comparison uses a 128-bit fingerprint that is aggregated map-side, so no lines are shuffled.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "line_no", "raw_line")) for seed in (1, 2))
    content_keys = ["line_count", "fingerprint"]
    lines_by_file = lines.filter(sensor_from_path().isNotNull()).groupBy("file_path")
    fingerprints = materialize(
        lines_by_file.agg(
            count("*").alias("line_count"), array(*hashes).alias("fingerprint")
        )
    )
    originals = fingerprints.groupBy(*content_keys).agg(
        F.min("file_path").alias("original_path")
    )
    duplicates = fingerprints.join(prepare_lookup(originals), content_keys).filter(
        "file_path <> original_path"
    )
    return duplicates.select("file_path", "original_path", "line_count")
