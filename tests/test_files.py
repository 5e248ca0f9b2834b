"""Tests for ingestion from local directories. The corrupted bytes in the files are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from pathlib import Path

import pytest

from stridewind import schemas
from stridewind.operators.running import number_rows
from stridewind.plans.ingest import motion_logs, order, watching, weather_exports
from stridewind.plans.ingest.weather_exports import ExportFormat
from stridewind.sinks.tables import FileTable
from stridewind.sources.feeds import WEATHER_FEED
from stridewind.sources.text_files import add_line_order, read_lines
from stridewind.sources.topics import FolderTopic
from stridewind.sources.unpack import unpack_lines, restore_original_paths
from stridewind.streaming.jobs import JobGroup
from tests.awkward_tables import BYTE_ORDER_MARK, write_files
from tests.comparing import assert_rows
from tests.crashing import remove_last_commit

EXPORT = f"""{BYTE_ORDER_MARK}indicativo,fecha,nombre,provincia,altitud,tmed,prec,dir,velmedia,racha,sol, hrMedia
0016A,2024-01-01,"NORTE, AEROPUERTO",A CORUÑA,58,"12,5",Ip,27,"3,1","9,7","4,0",81,surplus
0076,2024-01-01,CENTRO,MADRID,667,"-3,2","0,4",Varias,-,,"0,0",NaN

0076,2024-01-02,CENTRO,MADRID,667
"""


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reads_logs_only_from_sensor_directories(spark, tmp_path, caplog):
    root = tmp_path / "my logs [1]"
    files = {
        "raw/phone/accel/a.txt": b"1,A,1,1,2,3;\r\n\r\n2,\xff,2,1,2,3;",
        "raw/watch/gyro/b.txt.gz": gzip.compress(b"3,C,3,1,2,3;\n"),
        "raw/phone/accel/old/a.txt": b"4,D,4,1,2,3;\n",
        "raw/phone/baro/a.txt": b"5,E,5,1,2,3;\n",
    }
    write_files(root, files)
    samples_df = motion_logs.read_samples(spark, str(root)).select(
        "sensor", "usid", "action"
    )
    assert_rows(
        samples_df,
        [
            ("phone_accel", 1, "A"),
            ("phone_accel", 2, chr(0xFFFD)),
            ("watch_gyro", 3, "C"),
        ],
    )
    assert "raw/phone/gyro" in caplog.text and "raw/watch/accel" in caplog.text


def test_publishes_no_messages_without_sensor_directories(spark, tmp_path):
    assert (
        motion_logs.publish_logs(
            spark, str(tmp_path), FolderTopic(spark, str(tmp_path / "topic"))
        )
        == 0
    )


def test_cleans_single_export_file(spark, tmp_path):
    write_files(tmp_path, {"daily.csv": EXPORT.encode()})
    expected = [
        (
            "0016A",
            "NORTE, AEROPUERTO",
            "A CORUÑA",
            58,
            12.5,
            None,
            27,
            3.1,
            9.7,
            81,
            4.0,
        ),
        ("0076", "CENTRO", "MADRID", 667, -3.2, 0.4, None, None, None, None, 0.0),
        ("0076", "CENTRO", "MADRID", 667, *[None] * 7),
    ]
    assert_rows(
        weather_exports.read_readings(spark, str(tmp_path / "daily.csv")), expected
    )


def test_drops_only_first_header_across_input_splits(spark, tmp_path, tiny_splits):
    names = [f"station {i}" if i % 9 else "nombre" for i in range(200)]
    write_files(
        tmp_path,
        {"long.csv": "\n".join(names).encode(), "other.csv": b"lote\nnombre\n"},
    )
    readings_df = weather_exports.read_readings(spark, str(tmp_path))
    assert_rows(readings_df.select("nombre"), [(name,) for name in names[1:]])
    limited_df = weather_exports.read_readings(spark, str(tmp_path), row_cap=120)
    assert_rows(limited_df.select("nombre"), [(name,) for name in names[1:121]])


def test_export_supports_custom_delimiter_and_null_markers(spark, tmp_path):
    write_files(
        tmp_path, {"a.csv": b'nombre|tmed|prec\n"A|B"|12,5|-999\nn/a|-9,9|-9990\n'}
    )
    export_format = ExportFormat(delimiter="|", no_value_marks=("-999", "N/A"))
    readings_df = weather_exports.read_readings(
        spark, str(tmp_path), form=export_format
    )
    assert_rows(
        readings_df.select("nombre", "tmed", "prec"),
        [("A|B", 12.5, None), (None, -9.9, -9990.0)],
    )


def test_multi_line_option_allows_newlines_in_quoted_cells(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.csv": b'nombre,tmed\n"EL ""ALTO"",\nSUR","1,5"\n,\n',
            "b.csv": EXPORT.encode(),
        },
    )
    readings_df = weather_exports.read_readings(
        spark, str(tmp_path), form=ExportFormat(multi_line=True)
    )
    single_line_rows = [
        ("0016A", "NORTE, AEROPUERTO", 12.5),
        ("0076", "CENTRO", -3.2),
        ("0076", "CENTRO", None),
    ]
    expected = [(None, 'EL "ALTO",\nSUR', 1.5), (None, None, None), *single_line_rows]
    assert_rows(readings_df.select("indicativo", "nombre", "tmed"), expected)


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        weather_exports.read_readings(spark, str(tmp_path / "absent.csv"))


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, tiny_splits):
    lines = [f"line {i}" if i % 7 else "" for i in range(300)]
    write_files(
        tmp_path, {"a b+c%.txt": "\n".join(lines).encode(), "sub/short.txt": b"only\n"}
    )
    expected = [("a b+c%.txt", i, line) for i, line in enumerate(lines, 1)] + [
        ("sub/short.txt", 1, "only")
    ]
    numbered_df = number_rows(
        add_line_order(read_lines(spark, str(tmp_path))),
        ["file_path"],
        ["line_no"],
        "number",
    )
    assert_rows(numbered_df.select("file_path", "number", "raw_line"), expected)


def test_unpack_splits_long_files_and_prevents_path_traversal(spark, tmp_path):
    rows = [("plain name.csv", i, f"row {i}") for i in range(1, 7)] + [
        ("../../_out.gz", 1, "alone")
    ]
    root = tmp_path / "año 1" / "50%"
    manifest_df = unpack_lines(
        spark.createDataFrame(rows, schemas.LINES),
        str(root),
        headers=True,
        piece_lines=4,
    )
    assert manifest_df.count() == 3
    assert (root / "plain name.csv").read_text() == "row 1\nrow 2\nrow 3\n"
    assert (root / "plain name.csv~1").read_text() == "row 1\nrow 4\nrow 5\nrow 6\n"
    paths_df = (
        restore_original_paths(read_lines(spark, str(root)), manifest_df)
        .select("file_path")
        .distinct()
    )
    assert_rows(paths_df, [("plain name.csv",), ("../../_out.gz",)])


def test_json_lines_conversion_preserves_values(spark, tmp_path):
    log = '7,"Ñ\\,9223372036854775807,0.1,2,3;\n\n8,,1,1,2,3\n9,A,1,1,2,3'
    write_files(tmp_path, {"raw/phone/gyro/a": log.encode()})
    motion_logs.convert_to_json_lines(
        spark, str(tmp_path), str(tmp_path / "json"), file_cap=2
    )
    lines = [
        line
        for file in Path(tmp_path, "json").glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(map(json.loads, lines), key=lambda record: record["usid"]) == [
        {"usid": 7, "action": '"Ñ\\', "ts": 2**63 - 1, "x": 0.1, "y": 2, "z": 3},
        {"usid": 8, "action": "", "ts": 1, "x": 1, "y": 2, "z": 3},
    ]


def test_large_row_limits_use_same_ordering_as_small_limits(spark):
    df = spark.range(24_000).selectExpr(
        "elt(int(id % 3) + 1, 'w_9', 'W', 'w_10') AS file_path", "id AS line_no"
    )
    global_limit_df = order.limit_rows(df, 12_000).groupBy("file_path").max("line_no")
    assert_rows(global_limit_df, [("W", 23_998), ("w_10", 11_999)])
    per_file_limit_df = (
        order.limit_rows_per_file(df, 2_000).groupBy("file_path").max("line_no")
    )
    assert_rows(per_file_limit_df, [("w_9", 5_997), ("W", 5_998), ("w_10", 5_999)])


def test_file_stream_ingests_each_file_once(spark, tmp_path):
    table = FileTable(
        spark, str(tmp_path / "table"), f"file_path string, {schemas.MOTION_SCHEMA}"
    )

    def write_and_ingest(files: dict[str, bytes]) -> dict[int, int]:
        write_files(tmp_path / "logs", files)
        job_group = JobGroup(
            [
                watching.motion_load_job(
                    spark, str(tmp_path / "logs"), table, str(tmp_path)
                )
            ]
        )
        job_group.drain()
        return watching.rows_per_batch(job_group.queries["motion_load"])

    assert write_and_ingest(
        {"raw/phone/accel/a 1.txt": b"1,A,1,1,2,3;\n1,A,1,1,2,3;\nbad\n"}
    ) == {0: 2}
    assert write_and_ingest({"raw/watch/gyro/b.txt": b"2,B,1,1,2,3;\n"}) == {1: 1}
    assert write_and_ingest({}) == {}
    assert_rows(
        table.read().select("file_path"),
        [("raw/phone/accel/a 1.txt",)] * 2 + [("raw/watch/gyro/b.txt",)],
    )


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for name, file_times in (("new.txt", None), ("restored.txt", (0, 10**9))):
        write_files(tmp_path / "logs/raw/phone/accel", {name: b"1,A,1,1,2,3;\n"})
        os.utime(tmp_path / "logs/raw/phone/accel" / name, file_times)
        JobGroup(
            [
                watching.motion_feed_job(
                    spark, str(tmp_path / "logs"), topic, str(tmp_path)
                )
            ]
        ).drain()
    assert topic.read().count() == 2


def test_feed_enforces_row_limit_across_restarts_and_crashes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    options = watching.FeedOptions(row_cap=3)
    for run in range(3):
        write_files(
            tmp_path / "exports",
            {f"{run}.csv": f"altitud\n{2 * run}\n{2 * run + 1}\n".encode()},
        )
        JobGroup(
            [
                watching.weather_feed_job(
                    spark, str(tmp_path / "exports"), topic, str(tmp_path), options
                )
            ]
        ).drain()
        remove_last_commit(tmp_path)
    assert_rows(WEATHER_FEED.decode(topic.read()).select("altitud"), [(0,), (1,), (2,)])


def test_glob_characters_in_file_names_do_not_duplicate_batch(spark, tmp_path):
    write_files(
        tmp_path / "logs/raw/phone/accel",
        dict.fromkeys(["a[1].txt", "{b}.txt", "c.txt"], b"1,A,1,1,2,3;\n"),
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    JobGroup(
        [watching.motion_feed_job(spark, str(tmp_path / "logs"), topic, str(tmp_path))]
    ).drain()
    assert topic.read().count() == 3
