"""Backfill the signal statistics table after an interrupted run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stridewind.functions.clock import MINUTE, period_start
from stridewind.plans.core.windows import signal_stats
from stridewind.sinks.tables import KeyedTable


def backfill_signal_stats(
    samples_df: DataFrame, table: KeyedTable, since: datetime
) -> DataFrame:
    """Recompute and upsert all windows from the minute containing ``since`` onwards, then return the table.

    The backfill is idempotent, and earlier windows are neither read nor rewritten. A stream that
    writes to the table can be resumed afterwards.
    """
    table.write(
        signal_stats(
            samples_df.filter(col("arrival_ts") >= period_start(lit(since), MINUTE))
        )
    )
    return table.read()
