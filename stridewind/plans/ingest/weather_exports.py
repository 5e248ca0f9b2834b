"""Parse and clean the weather stations' CSV exports, using each file's own header.

Spark's CSV reader applies one header to all files. This module instead resolves each file's header to
column positions and joins them to that file's lines, so exports with different schemas can be read
together and large files remain splittable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
    try_element_at,
    when,
)

from stridewind.functions import payloads
from stridewind.functions.cells import NULL_MARKERS, classify_numeric_cell, parse_cell
from stridewind.functions.text import (
    BYTE_ORDER_MARK,
    split_csv_record,
    strip,
    undouble_quotes,
)
from stridewind.operators.joins import prepare_lookup, union_by_name
from stridewind.operators.projection import with_columns_no_pushdown
from stridewind.plans.ingest.order import limit_rows
from stridewind.schemas import WEATHER_FIELDS
from stridewind.sources.text_files import (
    Scan,
    add_line_order,
    read_lines,
    scan_csv_records,
    scan_lines,
)
from stridewind.sources.topics import Topic
from stridewind.storage import materialize

MEASURES = [name for name, kind in WEATHER_FIELDS.items() if kind != "string"]
OUTCOMES = ("missing", "marked", "whole", "salvaged", "unreadable")


@dataclass(frozen=True)
class ExportFormat:
    """CSV format options for an export.

    With ``multi_line``, quoted cells may contain line breaks, but a file cannot be split across tasks.
    """

    delimiter: str = ","
    no_value_marks: Sequence[str] = NULL_MARKERS
    multi_line: bool = False

    @property
    def scan(self) -> Scan:
        return scan_csv_records(self.delimiter) if self.multi_line else scan_lines


DEFAULT_FORMAT = ExportFormat()


def clean_cells(
    cells: DataFrame,
    fields: Mapping[str, str] = WEATHER_FIELDS,
    no_value_marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Parse the raw text of the given columns into typed values. No rows are dropped."""
    return cells.withColumns(
        {name: parse_cell(name, kind, no_value_marks) for name, kind in fields.items()}
    )


def count_cleaning_outcomes(cells: DataFrame) -> DataFrame:
    """Count cells by cleaning outcome for each province and measure."""
    return (
        clean_cells(cells, {"provincia": "string"})
        .unpivot("provincia", MEASURES, "measure", "cell")
        .withColumn("outcome", classify_numeric_cell(col("cell")))
        .groupBy("provincia", "measure")
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            )
        )
    )


def extract_file_headers(
    lines: DataFrame, *extra_aggs: Column, delimiter: str = ","
) -> DataFrame:
    """Return each file's first line, along with any ``extra_aggs`` computed over all its lines.

    ``header_line`` is the line number, ``header`` the raw text, and ``names`` the trimmed, lowercased column names.
    """
    header_aggs = F.min("line_no").alias("header_line"), min_by(
        "raw_line", "line_no"
    ).alias("header")
    cells = split_csv_record(
        regexp_replace("header", f"^{BYTE_ORDER_MARK}", ""), delimiter
    )
    names = transform(
        cells, lambda cell: translate(strip(cell), ascii_uppercase, ascii_lowercase)
    )
    return (
        lines.groupBy("file_path")
        .agg(*header_aggs, *extra_aggs)
        .withColumn("names", names)
    )


def _last_header_position(name_sql: str) -> Column:
    """Return the last 1-based position in ``names`` that matches the SQL expression ``name_sql``, or null."""
    return expr(
        f"int(size(names) + 1 - nullif(array_position(reverse(names), {name_sql}), 0))"
    )


def build_header_map(lines: DataFrame) -> DataFrame:
    """Return the number of matching header names and the position used, for each file and weather column."""
    expected_name = col("column_name")
    return (
        extract_file_headers(lines)
        .withColumn("column_name", explode(lit(list(WEATHER_FIELDS))))
        .select(
            "file_path",
            "column_name",
            size(F.filter("names", lambda name: name == expected_name)).alias(
                "matches"
            ),
            _last_header_position("column_name").alias("header_position"),
        )
    )


def _resolve_column_positions(
    lines: DataFrame, form: ExportFormat, *extra_aggs: Column
) -> DataFrame:
    """Return the headers that contain at least one weather column, with each column's position as ``<name>_at``."""
    positions = {
        f"{name}_at": _last_header_position(f"'{name}'") for name in WEATHER_FIELDS
    }
    headers = (
        extract_file_headers(lines, *extra_aggs, delimiter=form.delimiter)
        .withColumns(positions)
        .drop("names")
    )
    return prepare_lookup(headers).dropna(how="all", subset=list(positions))


def _extract_readings(
    records: DataFrame, form: ExportFormat, *passthrough_cols: str
) -> DataFrame:
    """Extract and clean the weather cells from lines already joined to their file's column positions."""
    split_records = records.withColumn(
        "cells", split_csv_record("raw_line", form.delimiter)
    )
    cell_exprs = {
        name: undouble_quotes(try_element_at("cells", f"{name}_at"))
        for name in WEATHER_FIELDS
    }
    cells = with_columns_no_pushdown(split_records, **cell_exprs).select(
        *passthrough_cols, *WEATHER_FIELDS
    )
    return clean_cells(cells, WEATHER_FIELDS, form.no_value_marks)


def parse_export_readings(
    lines: DataFrame, form: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse numbered lines into cleaned readings with file path and line number, skipping headers and empty lines."""
    records = lines.join(_resolve_column_positions(lines, form), "file_path").filter(
        "line_no > header_line AND raw_line <> ''"
    )
    return _extract_readings(records, form, "file_path", "line_no")


def _find_header_candidates(lines: DataFrame) -> DataFrame:
    """Return the distinct lines in each file's first split that mention a weather column, counted as ``copies``.

    A file's other lines are grouped under a null ``raw_line``, so partial aggregation combines them before the shuffle.
    """
    has_column_name = lower(replace("raw_line", lit('"'))).rlike(
        "|".join(WEATHER_FIELDS)
    )
    numbered = lines.filter("split_start = 0").withColumn(
        "line_no", monotonically_increasing_id()
    )
    grouped = numbered.groupBy(
        "file_path", when(has_column_name, col("raw_line")).alias("raw_line")
    )
    return grouped.agg(F.min("line_no").alias("line_no"), count("*").alias("copies"))


def parse_scanned_readings(
    lines: DataFrame, row_cap: int | None = None, form: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse freshly scanned lines into cleaned readings, optionally limited to the first ``row_cap``.

    Line numbers are not deterministic across scans, so the lines are materialized, but only when a cap is set.
    Otherwise the header is identified by its text. The scan of each file's first split that finds the header also
    counts its duplicates there, and those records are rebuilt from the header instead of being read again.
    """
    if row_cap is not None:
        return limit_rows(
            parse_export_readings(materialize(add_line_order(lines)), form), row_cap
        ).select(*WEATHER_FIELDS)
    headers = _resolve_column_positions(
        _find_header_candidates(lines),
        form,
        min_by("copies", "line_no").alias("copies"),
    )
    records = lines.join(headers, "file_path").filter(
        "raw_line <> '' AND NOT (split_start = 0 AND raw_line = header)"
    )
    repeats = explode(array_repeat(lit(True), (col("copies") - 1).cast("int")))
    repeated_headers = headers.withColumn("repeat", repeats).withColumn(
        "raw_line", col("header")
    )
    return _extract_readings(union_by_name([records, repeated_headers]), form)


def read_readings(
    spark: SparkSession,
    path: str,
    row_cap: int | None = None,
    form: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load the readings from a CSV file or from all files under a folder. Raises an error if the path is missing."""
    return parse_scanned_readings(
        read_lines(spark, path, scan=form.scan), row_cap, form
    )


def serialise_readings(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialise each reading to a JSON ``payload`` column, preceded by ``passthrough_cols``."""
    return readings.select(
        *passthrough_cols, payloads.encode(WEATHER_FIELDS).alias("payload")
    )


def publish_exports(
    spark: SparkSession,
    path: str,
    topic: Topic,
    row_cap: int | None = None,
    form: ExportFormat = DEFAULT_FORMAT,
) -> int:
    """Publish one JSON message per reading at ``path`` and return the message count."""
    return topic.publish(serialise_readings(read_readings(spark, path, row_cap, form)))
