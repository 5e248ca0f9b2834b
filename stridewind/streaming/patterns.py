"""Job builders for two common ways to persist a streaming aggregate. Both return the job and its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stridewind.sinks.tables import FileTable, KeyedTable
from stridewind.streaming.closing import Clock, Heartbeats
from stridewind.streaming.jobs import Job


def build_upsert_job(
    name: str, updates_df: DataFrame, keys: Sequence[str], folder: str
) -> tuple[Job, KeyedTable]:
    """Build an update-mode job that upserts changed rows by ``keys``, keeping the table up to date."""
    table = KeyedTable(
        updates_df.sparkSession,
        f"{folder}/tables/{name}",
        updates_df.schema.toDDL(),
        keys,
    )
    return Job(name, updates_df, table, folder, mode="update"), table


def build_closed_window_job(
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    folder: str,
    clock: Clock,
    settings: dict[str, str] | None = None,
) -> tuple[Job, FileTable]:
    """Build a job that appends each window of ``aggregate(df)`` once it closes, so all output rows are final."""
    heartbeats = Heartbeats(df.sparkSession, f"{folder}/state/{name}_end", clock)
    aggregated_df = aggregate(heartbeats.mixed_into(clock.stamp(df)))
    table = FileTable(
        df.sparkSession, f"{folder}/tables/{name}", aggregated_df.schema.toDDL()
    )
    return (
        Job(name, aggregated_df, table, folder, ticks=heartbeats, settings=settings),
        table,
    )
