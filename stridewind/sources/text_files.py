"""Batch and streaming readers that load folders of text files as DataFrames of lines.

Spark cannot read files whose names start with ``_`` or ``.``, so a warning is logged for each of them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from stridewind import storage

log = logging.getLogger(__name__)

# By default Spark ignores a new file whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"

# Takes a reader and input paths, and returns a DataFrame with ``value`` and Spark's file ``_metadata``.
Scan = Callable[[DataFrameReader | DataStreamReader, str | list[str]], DataFrame]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read one row per line. Large files are split across multiple tasks."""
    return reader.text(paths)


def scan_csv_records(delimiter: str) -> Scan:
    """Return a scan that reads one row per CSV record, allowing quoted line breaks. Each file is read by one task.

    The schema declares a single data column, so wider records arrive as raw text in the corrupt record column.
    """
    dialect = {"sep": delimiter, "escape": '"'}

    def scan(
        reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        reader = reader.schema("cell string, record string").options(
            columnNameOfCorruptRecord="record", **dialect
        )
        text = coalesce(btrim("record", lit("\r\n")), to_csv(struct("cell"), dialect))
        return reader.csv(paths, multiLine=True).select(
            "_metadata", text.alias("value")
        )

    return scan


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the file or folder exists."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")


def _find_existing_paths(
    spark: SparkSession, root: str, folders: Iterable[str]
) -> list[str]:
    existing = []
    for folder in folders:
        if storage.exists(spark, f"{root}/{folder}"):
            existing.append(folder)
        else:
            log.warning("folder not found, going on without it: %s/%s", root, folder)
    return existing


class HiddenFileMonitor:
    """Warns about hidden files that Spark skips when scanning ``root`` or the given ``folders`` under it."""

    def __init__(
        self, spark: SparkSession, root: str, folders: Iterable[str] | None = None
    ):
        self._spark = spark
        self._paths = (
            [root] if folders is None else [f"{root}/{folder}" for folder in folders]
        )
        self._named: set[str] = set()

    def warn(self) -> None:
        """Log a warning for each hidden file that has appeared since the last call."""
        hidden = {
            file
            for path in self._paths
            for file in storage.list_hidden_files(self._spark, path)
        }
        for file in sorted(hidden - self._named):
            log.warning(
                "not read, because its name starts with _ or a dot; rename it to load it: %s",
                file,
            )
        self._named = hidden


def _select_line_columns(df: DataFrame, root: str) -> DataFrame:
    root_uri = storage.uri(df.sparkSession, root).rstrip("/")
    relative_path = substr("_metadata.file_path", lit(len(root_uri) + 2))
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return df.select(
        when(col("_metadata.file_path").contains("%"), decoded_path)
        .otherwise(relative_path)
        .alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        make_valid_utf8("value").alias("raw_line"),
    )


def read_lines(
    spark: SparkSession,
    root: str,
    folders: Iterable[str] | None = None,
    scan: Scan = scan_lines,
) -> DataFrame:
    """Read lines from a single file, from all files under ``root``, or from the given ``folders`` under it.

    Returns ``file_path`` (relative to the root), ``split_start`` and ``raw_line``, with invalid UTF-8
    bytes replaced. A missing root raises an error; a missing folder only logs a warning.
    """
    require_input(spark, root)
    paths = (
        [root]
        if folders is None
        else [
            f"{root}/{folder}" for folder in _find_existing_paths(spark, root, folders)
        ]
    )
    if not paths:
        return spark.range(0).selectExpr(
            "string(id) AS file_path", "id AS split_start", "string(id) AS raw_line"
        )
    HiddenFileMonitor(spark, root, folders).warn()
    reader = spark.read.option("recursiveFileLookup", True)
    return _select_line_columns(
        scan(reader, [storage.escape_glob(path) for path in paths]), root
    )


def stream_lines(
    spark: SparkSession,
    root: str,
    folders: Iterable[str] | None = None,
    scan: Scan = scan_lines,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Streaming version of :func:`read_lines` that reads each file once, in full, when it arrives.

    If ``batch_bytes`` is set, a backlog is processed in micro-batches of roughly that size.
    """
    require_input(spark, root)
    HiddenFileMonitor(spark, root, folders).warn()
    pattern = storage.escape_glob(root)
    if folders is not None:
        _find_existing_paths(spark, root, folders)
        pattern += "/{" + ",".join(folders) + "}"
    return _select_line_columns(
        scan(file_stream_reader(spark, batch_bytes), pattern), root
    )


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader, optionally limited to roughly ``batch_bytes`` per micro-batch.

    The lookup must stay recursive: otherwise Spark re-reads the whole batch for each path containing a bracket.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def add_line_order(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` sort key that preserves line order within each file. Apply it directly after the scan.

    The key is a struct of the split offset and the row's position in the scan, which avoids counting lines per file.
    """
    sort_key = struct("split_start", monotonically_increasing_id().alias("row_id"))
    return lines.withColumn("line_no", sort_key).drop("split_start")
