"""Number and limit ingested rows in source order: by ``file_path``, then by ``line_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from stridewind.operators.running import number_rows

DEFAULT_CAP = 1_000_000_000
SOURCE_ORDER = ["file_path", "line_no"]

# Up to these limits, Spark applies a per-task top-k before the shuffle. Above them, it would move all
# rows, or all rows of one file, to a single task, so distributed row numbering is used instead.
_SMALL_ROW_CAP = 10_000
_SMALL_FILE_CAP = 1_000


def number_per_sensor(samples: DataFrame) -> DataFrame:
    """Add ``seq``, a consecutive 1-based row number per sensor."""
    return number_rows(samples, ["sensor"], SOURCE_ORDER, "seq")


def limit_rows(df: DataFrame, max_rows: int = DEFAULT_CAP) -> DataFrame:
    """Return the first ``max_rows`` rows across all files."""
    if max_rows <= _SMALL_ROW_CAP:
        return df.orderBy(*SOURCE_ORDER).limit(max_rows)
    return (
        number_rows(df, [], SOURCE_ORDER, "_place")
        .filter(col("_place") <= max_rows)
        .drop("_place")
    )


def limit_rows_per_file(df: DataFrame, max_rows: int = DEFAULT_CAP) -> DataFrame:
    """Return the first ``max_rows`` rows of each file."""
    if max_rows <= _SMALL_FILE_CAP:
        numbered = df.withColumn(
            "_place",
            row_number().over(Window.partitionBy("file_path").orderBy("line_no")),
        )
    else:
        numbered = number_rows(df, ["file_path"], ["line_no"], "_place")
    return numbered.filter(col("_place") <= max_rows).drop("_place")
