"""Reconstruct text files from a table of lines.

Spark's text writer cannot set file names, so the executors write the files directly. Long files are split
into chunks (``name``, ``name~1``, ...) so that no task has to hold a whole file. Paths come from the data,
so they are sanitized if they could make a file hidden, make it look compressed or allow path traversal.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from stridewind import storage
from stridewind.functions.numbers import floor_divide
from stridewind.functions.text import BYTE_ORDER_MARK
from stridewind.operators.joins import prepare_lookup

MAX_CHUNK_LINES = 100_000

_SAFE_PATH_PATTERN = re.compile(
    r"([a-z0-9][\w-]{0,63}/)*[a-z0-9][\w ()-]{0,127}\.(txt|csv|log)",
    re.ASCII | re.IGNORECASE,
)
# Matches any character outside the safe set, and the start of an empty or hidden path component.
_UNSAFE_PATH_PATTERN = re.compile(r"[^\w/-]|(?<![^/])(?=[_/])", re.ASCII)


def split_files_into_batches(lines: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Hash-partition the lines by file path into batches that can be written in sequence, keeping files whole."""
    file_bucket = pmod(xxhash64("file_path"), lit(num_batches))
    return [lines.filter(file_bucket == bucket) for bucket in range(num_batches)]


def _add_header_to_chunks(lines: DataFrame) -> DataFrame:
    first_line = F.min(struct("line_no", "raw_line", "piece"))
    header = F.min(first_line).over(Window.partitionBy("file_path"))
    headers_df = (
        lines.groupBy("file_path", "piece")
        .agg(header.alias("header"))
        .filter("piece <> header.piece")
    )
    return lines.unionByName(
        headers_df.select("file_path", "header.line_no", "header.raw_line", "piece")
    )


def _make_chunk_writer(root_uri: str) -> Callable[[pa.Table], pa.Table]:
    """Return a closure that writes one chunk. It is pickled by value, so executors do not need this package."""

    def write_chunk(chunk: pa.Table) -> pa.Table:
        original_path = chunk["file_path"][0].as_py()
        chunk_no = chunk["piece"][0].as_py()
        name = original_path
        if not _SAFE_PATH_PATTERN.fullmatch(original_path):
            sanitized_path = "/".join(
                part[:64]
                for part in _UNSAFE_PATH_PATTERN.sub("-", original_path).split("/")
            )
            name = f"{sanitized_path}~{hashlib.sha256(original_path.encode()).hexdigest()[:32]}"
        name += f"~{chunk_no}" if chunk_no else ""
        text = "\n".join(chunk.sort_by("line_no")["raw_line"].to_pylist()) + "\n"
        if text.startswith(BYTE_ORDER_MARK):
            # Readers strip one leading BOM, so add another to preserve the one that is part of the data.
            text = BYTE_ORDER_MARK + text

        file_system, root = FileSystem.from_uri(root_uri)
        parent = f"{root}/{name}".rpartition("/")[0]
        file_system.create_dir(parent)
        staging_path = f"{parent}/.incoming-{uuid.uuid4().hex}"
        with file_system.open_output_stream(staging_path) as output:
            output.write(text.encode())
        file_system.move(staging_path, f"{root}/{name}")
        return pa.table({"file_path": [name], "recorded_path": [original_path]})

    return write_chunk


def unpack_lines(
    lines: DataFrame,
    root: str,
    headers: bool = False,
    piece_lines: int = MAX_CHUNK_LINES,
) -> DataFrame:
    """Write the lines as files under ``root`` and return a manifest mapping ``file_path`` to ``recorded_path``.

    If ``headers`` is set, every chunk starts with its file's first line. Files become visible atomically,
    so a retried task or a job watching the folder never sees a partial file.
    """
    storage.make_folder(lines.sparkSession, root)
    root_uri = quote(
        re.sub("^s3a:", "s3:", storage.uri(lines.sparkSession, root)), safe=":/@%"
    )
    chunks = lines.select(
        "file_path",
        "line_no",
        "raw_line",
        floor_divide("line_no", piece_lines).alias("piece"),
    )
    if headers:
        chunks = _add_header_to_chunks(chunks)
    schema = "file_path string, recorded_path string"
    return storage.materialize(
        chunks.groupBy("file_path", "piece").applyInArrow(
            _make_chunk_writer(root_uri), schema
        )
    )


def restore_original_paths(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Replace ``file_path`` in rows read from unpacked files with the original path from the manifest."""
    joined_df = df.join(prepare_lookup(manifest), "file_path")
    return joined_df.withColumn("file_path", col("recorded_path")).select(*df.columns)
