"""Tests for exactly-once appends, upserts and topic deliveries, and for compaction and storage cleanup."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stridewind import storage
from stridewind.plans.weather.days import StationDayTable, get_invalid_key_rows
from stridewind.plans.weather.sql import WEATHER_DAILY_MERGE
from stridewind.sinks.tables import (
    AppendTable,
    KeyedTable,
    LatestRecordTable,
    TotalsTable,
)
from stridewind.sources.tables import read_table
from stridewind.sources.topics import FolderTopic
from stridewind.streaming.rollup import Rollup
from tests.comparing import assert_matches_sql, assert_rows, collect_rows

SCHEMA = "key string, value bigint"


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def _count_stored_rows(spark, table) -> int:
    return spark.read.parquet(table.path, recursiveFileLookup=True).count()


def test_new_table_reads_as_empty(spark, tmp_path):
    empty_df = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"]).read()
    assert empty_df.columns == ["key", "value"] and empty_df.isEmpty()


def test_upsert_replaces_matching_keys_and_ignores_replayed_batch(
    spark, tmp_path, batch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    first_batch = batch(("a", 1), (None, 2), ("", 3))
    table.write(first_batch, 0)
    table.write(batch(("a", None), (None, 5)), 1)
    table.write(first_batch, 0)
    assert_rows(table.read(), [("a", None), (None, 5), ("", 3)])


def test_append_skips_only_committed_batch_ids(spark, tmp_path, batch):
    for value, batch_id in enumerate([2, None, 0, 3, 1, 2, 0, 3]):
        AppendTable(spark, str(tmp_path), SCHEMA, max_layers=2).write(
            batch(("a", value)), batch_id
        )
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [("a", value) for value in range(5)])
    assert_rows(table.read_batch(1), [("a", 4)])
    assert table.read_before(1).count() == 4


def test_merging_numbered_loads_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir
):
    cells = read_table(spark, awkward_dir, "weather_daily_cells")
    table = StationDayTable(spark, str(tmp_path))
    for parity, load_no in ((1, 2), (0, 1), (1, None)):
        table.merge(cells.filter(f"pmod(row_no, 2) = {parity}"), load_no)
    assert_matches_sql(table.days.read(), WEATHER_DAILY_MERGE, awkward_dir)
    assert_rows(table.quarantine.read(), collect_rows(get_invalid_key_rows(cells)))


def test_late_row_reaggregates_only_its_own_window(spark, tmp_path):
    schema = "key bigint, window_start timestamp"
    row_counts = []

    def refresh(summaries_df):
        row_counts.append(summaries_df.count())
        return summaries_df

    summaries, target = (
        AppendTable(spark, str(tmp_path / name), schema)
        for name in ("summaries", "target")
    )
    rollup = Rollup(
        lambda df: df,
        summaries,
        refresh,
        target,
        needs=lambda new_summaries: new_summaries,
    )
    history = spark.range(300).selectExpr(
        "id % 3 AS key", "timestamp_seconds(id div 3 * 60) AS window_start"
    )
    rollup.write(history, 0)
    rollup.write(
        history.filter("key = 1 AND unix_seconds(window_start) IN (0, 5940)"), 1
    )
    assert row_counts == [300, 4]


def test_loop_state_retains_only_latest_iteration(spark):
    state = storage.LoopState()
    initial_df = state.advance(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in initial_df.inputFiles()]
    assert_rows(state.advance(initial_df.selectExpr("sum(id) AS total")), [(3,)])
    assert files and not any(file.exists() for file in files)


def test_keeps_highest_ranked_record_regardless_of_write_order(spark, tmp_path, batch):
    table = LatestRecordTable(spark, str(tmp_path), SCHEMA, ["key"], rank="value")
    for batch_df in (
        batch(("a", 7), ("a", 9)),
        batch(("a", 8), ("b", 1)),
        batch(("b", 1)),
    ):
        table.write(batch_df)
    assert_rows(table.read(), [("a", 9), ("b", 1)])


@pytest.mark.parametrize(("kind", "final"), [(KeyedTable, 6), (TotalsTable, 21)])
def test_compaction_preserves_data_and_frees_storage(
    spark, tmp_path, batch, kind, final
):
    table = kind(spark, str(tmp_path), SCHEMA, ["key"], max_layers=3)
    for batch_id in range(7):
        table.write(batch((None, batch_id)), batch_id)
    assert _count_stored_rows(spark, table) <= 3
    assert_rows(table.read_batch(6), [(None, 6)])
    table.compact()
    table.write(batch((None, 6)), 6)
    assert _count_stored_rows(spark, table) == 1
    assert_rows(table.read(), [(None, final)])


def test_snapshot_stays_readable_after_compaction_within_retention(
    spark, tmp_path, batch
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], retention=timedelta(hours=1)
    )
    table.write(batch(("a", 1)))
    snapshot = table.read()
    table.write(batch(("a", 2)))
    table.compact()
    assert_rows(snapshot, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])


@pytest.mark.parametrize("horizon", [None, timedelta(minutes=1)])
def test_summaries_expire_only_past_retention_horizon(spark, tmp_path, horizon):
    schema = "window_start timestamp, count bigint"
    summaries = AppendTable(spark, str(tmp_path / "summaries"), schema)
    totals = KeyedTable(spark, str(tmp_path / "totals"), schema, ["window_start"])

    def count_by_window(df):
        return df.groupBy("window_start").count()

    rollup = Rollup(
        count_by_window, summaries, count_by_window, totals, horizon=horizon
    )
    for batch_id, minute in enumerate([0, 4, 5, 4]):
        rollup.write(
            spark.sql(f"SELECT timestamp_seconds({60 * minute}) AS window_start"),
            batch_id,
        )
        summaries.compact()
    assert_rows(
        totals.read().selectExpr("minute(window_start)", "count"),
        [(0, 1), (4, 2), (5, 1)],
    )
    assert summaries.read().count() == (3 if horizon else 4)


def test_replace_marks_layers_from_previous_process_obsolete_without_deleting(
    spark, tmp_path, batch
):
    AppendTable(spark, str(tmp_path), SCHEMA).write(batch(("old", 1)))
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.replace(batch(("new", 2)))
    assert_rows(table.read(), [("new", 2)])
    assert_rows(spark.read.parquet(*table.obsolete_folders()).select("key"), [("old",)])


def test_uncommitted_write_is_not_visible(spark, tmp_path, batch):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    batch(("lost", 0)).write.parquet(storage.StagedFolder(spark, table.path).path)
    table.write(batch(("kept", 1)), 0)
    assert_rows(table.read(), [("kept", 1)])


def test_save_fails_if_path_exists(spark, tmp_path, batch):
    storage.save(batch(("a", 1)), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        storage.save(batch(("b", 2)), str(tmp_path / "table"))


@pytest.mark.parametrize("materialize", [storage.materialize, storage.materialize_step])
def test_materialize_writes_to_shared_folder(spark, materialize):
    shared_dir = Path(storage.shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("part-*"))
    assert_rows(materialize(spark.range(3)), [(0,), (1,), (2,)])
    assert set(shared_dir.rglob("part-*")) - existing_files


def test_topic_assigns_increasing_ids_and_deduplicates_deliveries(spark, tmp_path):
    def make_payloads(text: str):
        return spark.range(20).selectExpr(f"'{text}' AS payload")

    topic = FolderTopic(spark, str(tmp_path))
    assert topic.publish(make_payloads("early"), "first") == 20
    assert (
        FolderTopic(spark, str(tmp_path)).publish(make_payloads("early"), "first") == 0
    )
    assert topic.publish(make_payloads("late")) == 20
    messages = dict(collect_rows(topic.read().select("msg_id", "payload")))
    assert [messages[msg_id] for msg_id in sorted(messages)] == ["early"] * 20 + [
        "late"
    ] * 20
