"""Erase the data of withdrawn wearers from the stored motion outputs and recompute the affected aggregates."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from stridewind import storage
from stridewind.functions import payloads
from stridewind.functions.clock import arrival_minute
from stridewind.operators.joins import null_safe_join, prepare_lookup
from stridewind.plans.core import windows
from stridewind.plans.core.consumers import Consumers
from stridewind.session import run_concurrently
from stridewind.sinks.tables import AppendTable
from stridewind.sources.feeds import MOTION_FEED

log = logging.getLogger(__name__)

# Predicate on a ``usid`` column that selects the wearers to erase.
WearerPredicate = Callable[[Column], Column]


@dataclass(frozen=True)
class ErasureReport:
    """Counts of rows ``removed`` per output and of quarantined payloads ``unattributable`` to any wearer.

    ``leftovers`` lists obsolete folders written by an earlier process. They may still contain erased rows,
    so the erasure is complete only once the operator has deleted them.
    """

    removed: dict[str, int]
    unattributable: int
    leftovers: list[str]


def _delete_matching_rows(table: AppendTable, is_theirs: Column) -> int:
    return table.erase(lambda df: df.filter(~is_theirs.eqNullSafe(True)))


def _erase_from_aggregate(
    consumers: Consumers, kind: windows.Aggregate, is_theirs: Column
) -> int:
    """Recompute the affected windows without the erased wearers and delete any windows left empty.

    Summaries are deleted last so that retrying an interrupted erasure finds the same windows.
    """
    summaries = consumers.summaries[kind.name]
    table = consumers.tables[kind.name]
    affected_keys_df = prepare_lookup(
        summaries.read().filter(is_theirs).select(*kind.keys).distinct()
    )
    retained_df = null_safe_join(
        summaries.read().filter(~is_theirs.eqNullSafe(True)),
        affected_keys_df,
        kind.keys,
        "semi",
    )
    recomputed_df = storage.materialize(kind.pool(retained_df))
    table.write(recomputed_df)
    delete_keys_df = prepare_lookup(
        affected_keys_df.subtract(recomputed_df.select(*kind.keys))
    )
    removed_count = table.erase(
        lambda df: null_safe_join(df, delete_keys_df, kind.keys, "anti")
    )
    _delete_matching_rows(summaries, is_theirs)
    return removed_count


def erase_wearers(consumers: Consumers, should_erase: WearerPredicate) -> ErasureReport:
    """Erase the data of all wearers matching ``should_erase``. The operation is idempotent.

    The jobs must be stopped first and can be resumed afterwards. A message belongs to a wearer if it is
    a JSON object with their ``usid``, even if its other fields do not match the schema.
    """
    if not consumers.options.erasable or consumers.options.final_only:
        raise ValueError(
            "only erasable outputs whose windows are upserted can be corrected"
        )
    is_object = payloads.document(col("payload")).isNotNull()
    payload_matches = is_object & should_erase(
        payloads.parse("payload", {"usid": "int"})["usid"]
    )
    usid_matches = should_erase(col("usid"))
    conditions = {
        "motion_raw": usid_matches,
        "motion_archive": payload_matches,
        "motion_quarantine": payload_matches,
    }
    tasks = {
        name: partial(_delete_matching_rows, consumers.tables[name], condition)
        for name, condition in conditions.items()
    }
    tasks |= {
        agg.name: partial(_erase_from_aggregate, consumers, agg, usid_matches)
        for agg in (windows.COUNTS, windows.SIGNALS)
    }
    removed_counts = dict(
        zip(tasks, run_concurrently(consumers.spark, *tasks.values()))
    )
    tables = [
        *(consumers.tables[name] for name in tasks),
        *consumers.summaries.values(),
    ]
    obsolete_folders = [
        folder for table in tables for folder in table.obsolete_folders()
    ]
    report = ErasureReport(
        removed_counts,
        consumers.read("motion_quarantine").filter(~is_object).count(),
        obsolete_folders,
    )
    log.info("%s", report)
    return report


def read_stats_with_audit_counts(consumers: Consumers) -> DataFrame:
    """Join the stored signal statistics with each window's stored activity count and ``archived`` message count."""
    messages_df = MOTION_FEED.decode(
        consumers.read("motion_archive").select("arrival_ts", "payload")
    )
    archive_counts_df = messages_df.groupBy("sensor", "action", arrival_minute()).agg(
        count("*").alias("archived")
    )
    stats_df = null_safe_join(
        consumers.read("signal_stats"),
        consumers.read("activity_count"),
        windows.WINDOW_KEYS,
        "left",
    )
    stats_df = null_safe_join(stats_df, archive_counts_df, windows.WINDOW_KEYS, "left")
    return stats_df.select(
        *windows.WINDOW_KEYS, *stats_df.drop(*windows.WINDOW_KEYS).columns
    )
