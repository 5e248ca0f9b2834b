"""Validating motion log lines of the form ``usid,action,ts,x,y,z;``.

The transformations take any table or stream with ``file_path`` and ``raw_line``, and do not shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnull,
    length,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from stridewind.functions import payloads
from stridewind.functions.numbers import (
    any_infinite,
    parse_strict_decimal,
    parse_strict_integer,
)
from stridewind.functions.text import strip
from stridewind.operators.projection import with_columns_no_pushdown
from stridewind.plans.ingest.order import limit_rows_per_file, limit_rows
from stridewind.schemas import AXES, MOTION_FIELDS, SENSOR_FOLDERS, to_ddl
from stridewind.sources.text_files import add_line_order, read_lines
from stridewind.sources.topics import Topic

LINE_FIELDS = {
    name: data_type for name, data_type in MOTION_FIELDS.items() if name != "sensor"
}

# Fast path: nearly every line matches this pattern and can be cast without trimming and validating each field.
_WELL_FORMED_LINE_PATTERN = r"^[0-9]++,\w*+,[0-9]++(?:,-?[0-9]++\.[0-9]++){3};?\z"


def sensor_from_path() -> Column:
    """Derive the sensor from ``file_path``, or null if the file is not directly inside a sensor directory."""
    when_clauses = (
        f"WHEN startswith(file_path, '{folder}/') AND locate('/', file_path, {len(folder) + 2}) = 0 THEN '{sensor}'"
        for folder, sensor in SENSOR_FOLDERS.items()
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Add the ``tidy`` fast-path flag and the line's comma-separated ``tokens``, excluding the terminator."""
    stripped_line = regexp_replace(strip("raw_line"), r";\z", "")
    text = when(col("tidy"), substring_index("raw_line", ";", 1)).otherwise(
        stripped_line
    )
    return lines.withColumn(
        "tidy", col("raw_line").rlike(_WELL_FORMED_LINE_PATTERN)
    ).withColumn("tokens", split(text, ","))


def _field(index: int, data_type: str) -> Column:
    """Parse the token at ``index`` as ``data_type``, returning null if it is missing or invalid."""
    token = get("tokens", index)
    parsed = strip(token)
    if data_type != "string":
        parsed = (
            parse_strict_decimal(parsed)
            if data_type == "double"
            else parse_strict_integer(parsed, data_type)
        )
    return when(col("tidy"), token.try_cast(data_type)).otherwise(parsed)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the seven motion fields and a rejection ``reason``, which is null for valid lines."""
    fields = {
        name: _field(index, data_type)
        for index, (name, data_type) in enumerate(LINE_FIELDS.items())
    }
    parsed = with_columns_no_pushdown(
        _with_tokens(lines), sensor=sensor_from_path(), **fields
    )
    malformed_reason = when(length(strip("raw_line")) <= 1, "blank").otherwise(
        "field_count"
    )
    reason = (
        when(isnull("sensor"), "foreign_file")
        .when(size("tokens") != len(LINE_FIELDS), malformed_reason)
        .when(isnull("usid"), "usid")
        .when(isnull("ts"), "ts")
        .when(
            expr(" OR ".join(f"{axis} IS NULL" for axis in AXES)) | any_infinite(*AXES),
            "axis",
        )
    )
    return parsed.select(*lines.columns, *MOTION_FIELDS, reason.alias("reason"))


def accepted_samples(lines: DataFrame) -> DataFrame:
    """Return the valid lines from the sensor directories as typed rows, without deduplicating them."""
    return (
        validate_lines(lines).filter(col("reason").isNull()).drop("raw_line", "reason")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines from the sensor directories, each with the first ``reason`` that applies."""
    return (
        validate_lines(lines)
        .filter(col("reason") != "foreign_file")
        .select(*lines.columns, "reason")
    )


def parse_scanned_samples(
    lines: DataFrame, max_rows: int | None = None, file_cap: int | None = None
) -> DataFrame:
    """Parse samples from a file scan. Line order is only computed when a total or per-file row limit is set."""
    samples = accepted_samples(
        lines if max_rows is None and file_cap is None else add_line_order(lines)
    )
    if file_cap is not None:
        samples = limit_rows_per_file(samples, file_cap)
    if max_rows is not None:
        samples = limit_rows(samples, max_rows)
    return samples.select(*MOTION_FIELDS)


def read_samples(
    spark: SparkSession,
    root: str,
    max_rows: int | None = None,
    file_cap: int | None = None,
) -> DataFrame:
    """Read samples from the four sensor directories under ``root``. A missing directory only triggers a warning."""
    return parse_scanned_samples(
        read_lines(spark, root, SENSOR_FOLDERS), max_rows, file_cap
    )


def serialise_samples(samples: DataFrame) -> DataFrame:
    """Serialise each sample to a JSON ``payload``."""
    return samples.select(payloads.encode(MOTION_FIELDS).alias("payload"))


def publish_logs(
    spark: SparkSession, root: str, topic: Topic, max_rows: int | None = None
) -> int:
    """Publish one JSON message per valid line under ``root`` and return the message count."""
    return topic.publish(serialise_samples(read_samples(spark, root, max_rows)))


def convert_to_json_lines(
    spark: SparkSession, root: str, output_dir: str, file_cap: int | None = None
) -> DataFrame:
    """Write the valid lines, without the sensor column, to a new JSON Lines directory and read it back."""
    read_samples(spark, root, file_cap=file_cap).select(*LINE_FIELDS).write.json(
        output_dir
    )
    return spark.read.schema(to_ddl(LINE_FIELDS)).json(output_dir, mode="FAILFAST")
