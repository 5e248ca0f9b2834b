"""Replay a recorded table through streaming jobs in ``msg_id`` order, without copying it.

The table is split into replay batches by ``msg_id`` range. Jobs are rebuilt for each batch, process it
and stop, so they resume from their checkpoints just as scheduled runs do::

    for batch in Replay(spark, data_dir, "motion_samples"):
        job, table = dedup_job(batch.stream(), folder)
        batch.run([job])

Each batch is a separate file source over the table, with its range filter pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from stridewind.operators.joins import union_by_name
from stridewind.sources.tables import read_table, repartition_if_small, stream_table
from stridewind.streaming.jobs import Job, JobGroup

# Minimum input per streaming task to justify the overhead of committing its files or state.
_TASK_BYTES = 512 * 2**10


@dataclass(frozen=True)
class Replay:
    """A recorded table split into ``waves`` batches. For jobs that parse every row, set ``spread`` to repartition small inputs."""

    spark: SparkSession
    data_dir: str
    table: str
    waves: int = 2
    spread: bool = False

    def __iter__(self) -> Iterator[ReplayBatch]:
        return (ReplayBatch(self, batch_index) for batch_index in range(self.waves))

    @cached_property
    def rows(self) -> DataFrame:
        """The full table as a static DataFrame."""
        return read_table(self.spark, self.data_dir, self.table)

    @cached_property
    def largest_wave(self) -> int:
        """The row count of the largest replay batch."""
        return max(
            self.rows.agg(*(count_if(batch._brings()) for batch in self)).first()
        )

    def delivered_by(self, batch_index: int) -> Column:
        """Return a predicate matching rows in all batches up to and including the zero-based ``batch_index``."""
        if 0 <= batch_index < self.waves - 1:
            min_id, max_id = self._id_range
            return (
                col("msg_id")
                <= min_id + (max_id - min_id) * (batch_index + 1) // self.waves
            )
        return lit(batch_index >= 0)

    @cached_property
    def _id_range(self) -> tuple[int, int]:
        return self.rows.selectExpr(
            "coalesce(min(msg_id), 0)", "coalesce(max(msg_id), 0)"
        ).first()


@dataclass(frozen=True)
class ReplayBatch:
    """One batch of a :class:`Replay`. Consumers can read it in place of a topic."""

    replay: Replay
    number: int

    def rows(self) -> DataFrame:
        """Return this batch's rows as a static DataFrame."""
        return self.replay.rows.filter(self._brings())

    def stream(self) -> DataFrame:
        """Stream the table up to and including this batch.

        Later batches are included as sources that emit no rows yet, because a checkpointed job cannot change its sources.
        """
        replay = self.replay
        stream_df = union_by_name(
            stream_table(
                replay.spark, replay.data_dir, replay.table, batch.number > self.number
            ).filter(batch._brings())
            for batch in replay
        )
        if not replay.spread:
            return stream_df
        return repartition_if_small(
            stream_df, replay.data_dir, replay.table, _TASK_BYTES * replay.waves
        )

    def run(self, *stages: Sequence[Job]) -> None:
        """Run the stages in order, finishing their jobs on the last batch. A stage may read an earlier one's output."""
        for jobs in stages:
            if self.number < self.replay.waves - 1:
                JobGroup(jobs).drain()
            else:
                JobGroup(jobs).finish(in_one_batch=True)

    def _brings(self) -> Column:
        return self.replay.delivered_by(self.number) & ~self.replay.delivered_by(
            self.number - 1
        )
