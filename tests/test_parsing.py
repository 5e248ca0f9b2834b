"""Tests for line, cell and payload parsing against hand-computed results. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, transform

from stridewind import schemas
from stridewind.functions.cells import classify_numeric_cell, parse_cell
from stridewind.functions.clock import format_iso_timestamp, utc_date
from stridewind.functions.numbers import floor_divide
from stridewind.functions.text import split_csv_record, undouble_quotes
from stridewind.plans.ingest.motion_logs import validate_lines
from stridewind.plans.ingest.queries import weather_publish
from stridewind.sources.feeds import MOTION_FEED, WEATHER_FEED
from stridewind.sources.tables import read_table
from tests.awkward_tables import HARD_SPACE, START
from tests.comparing import assert_rows, collect_rows

LINES = {
    "1600,A,250000000000001,-0.36,8.79,1.05;": (
        1600,
        "A",
        250000000000001,
        -0.36,
        8.79,
        1.05,
    ),
    "1600,A,1,1,2,35": (1600, "A", 1, 1.0, 2.0, 35.0),
    f"\t1600 , B ,{HARD_SPACE}1 ,1,2,3 ; ": (1600, "B", 1, 1.0, 2.0, 3.0),
    "1600,,1,1.0,2.0,3.0;": (1600, "", 1, 1.0, 2.0, 3.0),
    "+7,A,-1,1e3,.5,5.;": (7, "A", -1, 1000.0, 0.5, 5.0),
    "1_600,A,1,1_0.5,2,3;": (1600, "A", 1, 10.5, 2.0, 3.0),
    "": "blank",
    " ; ": "blank",
    "x;": "field_count",
    "1600,A,1,1,2;": "field_count",
    "1600,A,1,1,2,3,": "field_count",
    "1600.0,A,1,1,2,3;": "usid",
    "2147483648,A,1,1.0,2.0,3.0;": "usid",
    "usid,action,ts,x,y,z": "usid",
    "1,A,9223372036854775808,1.0,2.0,3.0;": "ts",
    "1600,A,1,1,2,3;;": "axis",
    "1600,A,1,,2,3;": "axis",
    "1600,A,1,1.5f,2,3;": "axis",
    "1600,A,1,0x1p3,2,3;": "axis",
    "1600,A,1,nan,2,3;": "axis",
    f"1600,A,1,{'9' * 400}.0,2.0,3.0;": "axis",
}

# (raw cell, expected double, expected int, expected string, parse status)
CELLS = [
    ("12,5", 12.5, 12, "12,5", "whole"),
    (" -3,2\t", -3.2, -3, "-3,2", "whole"),
    ("007", 7.0, 7, "007", "whole"),
    (",5", 0.5, 0, ",5", "whole"),
    ("5,", 5.0, 5, "5,", "whole"),
    ("1_000", 1000.0, 1000, "1_000", "whole"),
    ("1,5e3", 1500.0, 1500, "1,5e3", "whole"),
    ("2147483648", 2147483648.0, None, "2147483648", "whole"),
    ("1,0e999", None, None, "1,0e999", "whole"),
    ("12,5 mm", 12.5, 12, "12,5 mm", "salvaged"),
    ("14:30", 14.0, 14, "14:30", "salvaged"),
    ("1.234,5", 1.234, 1, "1.234,5", "salvaged"),
    ("1e3", 1.0, 1, "1e3", "salvaged"),
    ("1.5e3d", 1.5, 1, "1.5e3d", "salvaged"),
    (None, None, None, None, "missing"),
    (f" {HARD_SPACE}", None, None, None, "missing"),
    ("NaN", None, None, None, "marked"),
    (" - ", None, None, None, "marked"),
    ("Varias", None, None, None, "marked"),
    ("Ip", None, None, "Ip", "unreadable"),
    ("<0,1", None, None, "<0,1", "unreadable"),
    ("inf", None, None, "inf", "unreadable"),
]


def _messages(spark, payloads):
    return spark.createDataFrame(
        [(index, START, text) for index, text in enumerate(payloads)], schemas.MESSAGES
    )


def test_log_lines_are_parsed_or_rejected(spark):
    lines_df = spark.createDataFrame(
        [("raw/watch/gyro/a", 1, line) for line in LINES], schemas.LINES
    )
    validated_df = validate_lines(lines_df).select(
        "raw_line", "reason", "usid", "action", "ts", "x", "y", "z"
    )
    assert {row[0]: row[1] or row[2:] for row in collect_rows(validated_df)} == LINES


def test_cells_are_parsed_leniently(spark):
    cell = col("cell")
    cells_df = spark.createDataFrame([row[:1] for row in CELLS], "cell string")
    parsed_cols = (
        parse_cell(cell, dtype).alias(dtype) for dtype in ("double", "int", "string")
    )
    assert_rows(cells_df.select(cell, *parsed_cols, classify_numeric_cell(cell)), CELLS)


def test_parses_only_valid_iso_dates(spark):
    dates = [
        (" 2024-02-29\t", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2023-1-05", None),
        ("2023-01-05T00", None),
    ]
    cells_df = spark.createDataFrame([row[:1] for row in dates], "cell string")
    assert_rows(cells_df.select("cell", parse_cell(col("cell"), "date")), dates)


def test_quoted_cells_preserve_commas_and_escaped_quotes(spark):
    long_text = 'a "b", ' * 5_000
    line = ',"x, y","""",,"","' + long_text.replace('"', '""') + '",5" pipe,'
    cells = (
        spark.range(1)
        .select(transform(split_csv_record(lit(line)), undouble_quotes))
        .first()[0]
    )
    assert cells == ["", "x, y", '"', "", "", long_text, '5" pipe', ""]


def test_invalid_payloads_report_reject_reason(spark):
    reasons = {
        None: "empty",
        " \n": "empty",
        "[{}]": "not_object",
        "{'x': 1}": "not_object",
        '{"x": NaN}': "not_object",
        '{"x": 1': "not_object",
        '{"x": "1"}': "bad_field",
        '{"x": 1e999}': "bad_field",
        '{"usid": 7.0}': "bad_field",
        '{"usid": 2147483648}': "bad_field",
    }
    messages_df = _messages(
        spark, [*reasons, "{}", '{"X": "other", "ts": 9007199254740993}']
    )
    assert_rows(
        MOTION_FEED.rejects(messages_df).select("payload", "reason"), reasons.items()
    )
    assert_rows(
        MOTION_FEED.decode(messages_df).select("x", "ts"),
        [(None, None), (None, 9007199254740993)],
    )


def test_weather_integers_are_truncated(spark):
    messages_df = _messages(
        spark, ['{"dir": 99.0, "hrmedia": -81.6, "altitud": 3000000000}']
    )
    assert_rows(
        WEATHER_FEED.decode(messages_df).select("dir", "hrmedia", "altitud"),
        [(99, -81, None)],
    )


def test_strict_decoding_error_includes_message_id(spark):
    with pytest.raises(PySparkException, match="undecodable motion message 1"):
        MOTION_FEED.decode(_messages(spark, ["{}", "{bad", "{}"]), strict=True).count()


def test_published_readings_round_trip(spark, data_dir):
    published = collect_rows(weather_publish(spark, data_dir))
    source_df = read_table(spark, data_dir, "weather_readings").select(
        "msg_id", "arrival_ts", *schemas.WEATHER_FIELDS
    )
    assert_rows([row[:2] + row[3:] for row in published], collect_rows(source_df))
    for _, _, payload, *values in published:
        assert json.loads(payload) == dict(zip(schemas.WEATHER_FIELDS, values))
        assert "\n" not in payload
    assert not all(row[2].isascii() for row in published)


def test_timestamps_and_dates_use_utc_even_in_dst_gap(spark):
    dst_gap = datetime(2024, 3, 31, 2, 30, 9, 120_999, UTC)
    evening = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    result_df = spark.range(1).select(
        format_iso_timestamp(lit(dst_gap)), utc_date(lit(evening))
    )
    assert_rows(result_df, [("2024-03-31T02:30:09.120Z", date(1969, 12, 31))])


def test_floor_division_is_exact(spark):
    numbers = [-(2**63), -(10**9) - 1, -(10**9), -1, 0, 1711850412999999999, 2**63 - 1]
    df = spark.createDataFrame([(number,) for number in numbers], "n bigint")
    assert_rows(
        df.select("n", floor_divide("n", 10**9)),
        [(number, number // 10**9) for number in numbers],
    )
