"""Ingestion queries that run over a folder of recorded tables.

The tables store the raw files with one row per line. Queries that load files first unpack them to the
shared folder, while reporting queries read the line tables directly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stridewind import schemas, storage
from stridewind.operators.joins import union_by_name
from stridewind.plans.ingest import (
    accounting,
    motion_logs,
    order,
    progress,
    watching,
    weather_exports,
)
from stridewind.schemas import MOTION_FIELDS, WEATHER_FIELDS
from stridewind.session import run_concurrently
from stridewind.sinks.tables import FileTable
from stridewind.sources.feeds import MOTION_FEED, WEATHER_FEED
from stridewind.sources.tables import read_for_parsing, read_table
from stridewind.sources.topics import FolderTopic
from stridewind.sources.unpack import (
    split_files_into_batches,
    unpack_lines,
    restore_original_paths,
)
from stridewind.streaming.jobs import JobGroup

log = logging.getLogger(__name__)


def publish_recorded_logs(
    spark: SparkSession, data_dir: str, folder: str
) -> FolderTopic:
    """Unpack the recorded motion logs under ``folder`` and publish them to a new topic there."""
    unpack_lines(read_table(spark, data_dir, "motion_log_lines"), f"{folder}/logs")
    topic = FolderTopic(spark, f"{folder}/topics/motion")
    motion_logs.publish_logs(spark, f"{folder}/logs", topic)
    return topic


def publish_recorded_exports(
    spark: SparkSession, data_dir: str, folder: str
) -> FolderTopic:
    """Unpack the recorded weather exports under ``folder`` and publish them to a new topic there."""
    unpack_lines(
        read_table(spark, data_dir, "weather_csv_lines"),
        f"{folder}/exports",
        headers=True,
    )
    topic = FolderTopic(spark, f"{folder}/topics/weather")
    weather_exports.publish_exports(spark, f"{folder}/exports", topic)
    return topic


def motion_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid line of the four sensors' logs to the motion feed as JSON and read it back.

    A valid line has six fields with parseable numbers; other lines are dropped. The sensor is derived from the folder.
    """
    topic = publish_recorded_logs(
        spark, data_dir, storage.new_run_path(spark, "motion_ingest")
    )
    return MOTION_FEED.decode(topic.read(), strict=True).select(*MOTION_FIELDS)


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every record of the CSV exports, publish it to the weather feed as JSON and read it back.

    Each file is parsed using its own header. Invalid or missing cells become null, and their rows are kept.
    """
    topic = publish_recorded_exports(
        spark, data_dir, storage.new_run_path(spark, "weather_ingest")
    )
    return WEATHER_FEED.decode(topic.read(), strict=True).select(*WEATHER_FIELDS)


def publish_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds and return their progress reports: one every 1,000 messages, plus a total per feed.

    ``on_topic`` is the number of messages in the topic at the time of the report.
    """
    folder = storage.new_run_path(spark, "publish_progress")

    def publish_feed(feed: str, payloads: DataFrame) -> DataFrame:
        counts = []
        for published in progress.publish_in_batches(
            payloads, FolderTopic(spark, f"{folder}/topics/{feed}")
        ):
            log.info("%s feed: %d messages published so far", feed, published)
            counts.append(published)
        return progress.build_progress_reports(spark, counts).select(
            lit(feed).alias("feed"), "*"
        )

    def publish_motion() -> DataFrame:
        unpack_lines(read_table(spark, data_dir, "motion_log_lines"), f"{folder}/logs")
        return publish_feed(
            "motion",
            motion_logs.serialise_samples(
                motion_logs.read_samples(spark, f"{folder}/logs")
            ),
        )

    def publish_weather() -> DataFrame:
        unpack_lines(
            read_table(spark, data_dir, "weather_csv_lines"),
            f"{folder}/exports",
            headers=True,
        )
        readings = weather_exports.read_readings(spark, f"{folder}/exports")
        return publish_feed("weather", weather_exports.serialise_readings(readings))

    return union_by_name(run_concurrently(spark, publish_motion, publish_weather))


def motion_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid log lines as JSON Lines for file-based tools, omitting the sensor column."""
    folder = storage.new_run_path(spark, "motion_jsonl")
    unpack_lines(read_table(spark, data_dir, "motion_log_lines"), f"{folder}/logs")
    return motion_logs.convert_to_json_lines(spark, f"{folder}/logs", f"{folder}/json")


def motion_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load samples and their source file paths into a table with a streaming job that watches the log folders.

    The files arrive in two batches with a job restart in between, and no file is read twice.
    """
    folder = storage.new_run_path(spark, "motion_ingest_resume")
    table = FileTable(
        spark, f"{folder}/samples", f"file_path string, {schemas.MOTION_SCHEMA}"
    )
    manifests = []
    for lines in split_files_into_batches(
        read_table(spark, data_dir, "motion_log_lines")
    ):
        manifests.append(unpack_lines(lines, f"{folder}/logs"))
        job_group = JobGroup(
            [watching.motion_load_job(spark, f"{folder}/logs", table, folder)]
        )
        job_group.drain()
        log.info(
            "rows ingested per batch: %s",
            watching.rows_per_batch(job_group.queries["motion_load"]),
        )
    return restore_original_paths(table.read(), union_by_name(manifests))


def motion_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected log lines to quarantine so that they can be fixed at the source.

    Each row has the file path, line number and first failed check: blank, field_count, usid, ts or axis.
    """
    rejects = motion_logs.get_rejected_lines(
        read_for_parsing(spark, data_dir, "motion_log_lines")
    )
    return storage.save(
        rejects, f"{storage.new_run_path(spark, 'motion_line_rejects')}/quarantine"
    )


def motion_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each sensor's accepted lines in file and line order. The resulting ``seq`` serves as a replay cursor."""
    samples = motion_logs.accepted_samples(
        read_for_parsing(spark, data_dir, "motion_log_lines")
    )
    line_cols = ["file_path", "line_no", "usid", "ts"]
    return order.number_per_sensor(samples.select("sensor", *line_cols)).select(
        "sensor", "seq", *line_cols
    )


def motion_row_cap(spark: SparkSession, data_dir: str, cap: int = 2_500) -> DataFrame:
    """Return the first ``cap`` accepted lines in file and line order, with source positions, for a trial load."""
    return order.limit_rows(
        motion_logs.accepted_samples(
            read_for_parsing(spark, data_dir, "motion_log_lines")
        ),
        cap,
    )


def motion_file_cap(spark: SparkSession, data_dir: str, cap: int = 50) -> DataFrame:
    """Sample every wearer and sensor by taking the first ``cap`` accepted lines of each log file."""
    return order.limit_rows_per_file(
        motion_logs.accepted_samples(
            read_for_parsing(spark, data_dir, "motion_log_lines")
        ),
        cap,
    )


def weather_row_cap(spark: SparkSession, data_dir: str, cap: int = 1_500) -> DataFrame:
    """Return the first ``cap`` weather readings in file and line order, with source positions, for a trial load."""
    return order.limit_rows(
        weather_exports.parse_export_readings(
            read_for_parsing(spark, data_dir, "weather_csv_lines")
        ),
        cap,
    )


def weather_clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the feed's eleven columns in the daily export, keeping every row.

    Handles decimal commas and trailing units. Cells without a value become null.
    """
    cells = read_for_parsing(spark, data_dir, "weather_daily_cells")
    return weather_exports.clean_cells(cells.select("row_no", *WEATHER_FIELDS))


def weather_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality by counting cells per province, measure and cleaning outcome.

    Outcomes are missing, marked (null marker), whole (fully parsed), salvaged (numeric prefix only) and unreadable.
    """
    return weather_exports.count_cleaning_outcomes(
        read_for_parsing(spark, data_dir, "weather_daily_cells")
    )


def weather_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header matches for each file and weather column, as a pre-load check.

    A column with no match loads as null. If several header names match, the rightmost is used.
    """
    return weather_exports.build_header_map(
        read_table(spark, data_dir, "weather_csv_lines")
    )


def weather_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed readings as JSON and return each message with its decoded fields to show a lossless round trip."""
    topic = FolderTopic(
        spark, f"{storage.new_run_path(spark, 'weather_publish')}/topics/weather"
    )
    readings = read_for_parsing(spark, data_dir, "weather_readings")
    topic.append(weather_exports.serialise_readings(readings, "msg_id", "arrival_ts"))
    return WEATHER_FEED.decode(topic.read(), strict=True)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, published and skipped line counts for each input file of both feeds."""
    counts = accounting.count_lines_per_file(
        read_for_parsing(spark, data_dir, "motion_log_lines"),
        read_table(spark, data_dir, "weather_csv_lines"),
    )
    totals = {
        feed: expr(f"coalesce(sum(if(feed = '{feed}', published, 0)), 0)")
        for feed in ("motion", "weather")
    }
    counts, published = storage.materialize_with_metrics(counts, **totals)
    log.info("rows published: %(motion)d motion, %(weather)d weather", published)
    return counts


def copied_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log files, whose samples would be double-counted in a load."""
    return accounting.find_duplicate_files(
        read_table(spark, data_dir, "motion_log_lines")
    )
