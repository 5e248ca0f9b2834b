"""Parquet tables with exactly-once appends and upserts.

A table tracks its committed batch IDs independently of write order. It must be used by one process at a
time and with a single checkpoint, because batch IDs restart with a new checkpoint.
"""

from __future__ import annotations

import json
import math
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stridewind import storage
from stridewind.operators.winners import highest_per_key
from stridewind.sinks.base import BatchSink, Sink

_COMMIT_LOG_FILE = "_batches.json"


@dataclass(frozen=True)
class FileTable(Sink):
    """An append-only table written by Spark's built-in streaming file sink."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def attach(self, df: DataFrame) -> DataStreamWriter:
        writer = df.select(*StructType.fromDDL(self.schema).names).writeStream
        return (
            writer.format("parquet")
            .option("path", self.path)
            .partitionBy(*self.partition_by)
        )

    def read(self) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if the job has never started."""
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(*paths)


class _Segment(NamedTuple):
    """A subfolder holding the rows of write numbers ``first`` through ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:012d}-{self.last:012d}"

    def covers(self, other: _Segment) -> bool:
        return self.first <= other.first and other.last <= self.last


class _CommitRange(NamedTuple):
    """Maps ``size`` consecutive batch IDs starting at ``batch_id`` to write numbers starting at ``write_no``."""

    batch_id: int
    write_no: int
    size: int = 1


def _merge_commit_ranges(commits: Sequence[_CommitRange]) -> list[_CommitRange]:
    merged = list(commits[:1])
    for commit in commits[1:]:
        last = merged[-1]
        if (commit.batch_id, commit.write_no) == (
            last.batch_id + last.size,
            last.write_no + last.size,
        ):
            merged[-1] = last._replace(size=last.size + commit.size)
        else:
            merged.append(commit)
    return merged


class AppendTable(BatchSink):
    """A table with one segment (subfolder) per batch, so the cost of a write depends only on the batch size.

    Once there are ``max_layers`` segments, the next write compacts the newest ones together with any older
    ones that are not much larger. ``None`` disables compaction, which allows the table to be streamed.
    Segments replaced by compaction stay on disk for ``retention`` so that in-flight queries can finish.
    Segments are sorted by ``cluster_by``, and range-partitioned by it during compaction, so that filters
    on those columns can use Parquet statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        max_layers: int | None = 16,
        retention: timedelta = timedelta(0),
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.max_layers = max_layers
        self.retention = retention
        self.cluster_by = list(cluster_by)
        self._needed = lit(True)
        self._receipts_of: dict[_Segment, list[_CommitRange]] = {}
        self._written: dict[_Segment, storage.StagedFolder] = {}
        self._expiring: list[tuple[float, storage.StagedFolder]] = []
        self._lock = threading.RLock()

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch unless its ID is already committed. Batch IDs may arrive in any order.

        Writes without a batch ID, such as repairs, are always committed and never use up a stream's batch ID.
        """
        with self._lock:
            segments = self._layers()
            if batch_id is not None and self._write_no(segments, batch_id) is not None:
                # A stateful query commits its state only if the batch is computed.
                df.write.format("noop").mode("append").save()
                return
            # Compact before writing, so the latest batch stays in its own segment for read_batch.
            if self.max_layers is not None and len(segments) >= self.max_layers:
                self._fold(df.sparkSession, self._similar_in_size(segments))
            write_no = segments[-1].last + 1 if segments else 0
            commits = [] if batch_id is None else [_CommitRange(batch_id, write_no)]
            self._commit(
                self._numbered(df, write_no), _Segment(write_no, write_no), commits
            )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. Previously committed batch IDs remain committed."""
        with self._lock:
            segments = self._layers()
            write_no = segments[-1].last + 1 if segments else 0
            self._commit(
                self._numbered(df, write_no),
                _Segment(0, write_no),
                self._receipts(segments),
            )

    def erase(self, filter_fn: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite the table as ``filter_fn(df)``, which must only drop rows, and return the number deleted.

        Also purges superseded rows and ignores retention. See :meth:`obsolete_folders` for what may remain.
        """
        with self._lock:
            if not (segments := self._layers()):
                return 0
            count_before = self.read().count()
            retained_df, observation = storage.observe_metrics(
                filter_fn(self._merge(self._scan(self.spark, segments)))
            )
            self._commit(
                retained_df,
                _Segment(0, segments[-1].last + 1),
                self._receipts(segments),
            )
            self._release(math.inf)
            return count_before - observation.get["count"]

    def keep_only(self, condition: Column) -> None:
        """Allow future compactions to drop rows that do not satisfy ``condition``."""
        self._needed = condition

    def compact(self) -> None:
        """Compact all segments into one. DataFrames read before compaction must be read again."""
        with self._lock:
            self._fold(self.spark, self._layers())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        segments = self._layers()
        return self._content(self._scan(self.spark, segments), len(segments))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        segments = self._layers()
        write_no = self._write_no(segments, batch_id)
        matching = (
            []
            if write_no is None
            else [seg for seg in segments if seg.first <= write_no <= seg.last]
        )
        return self._content(
            self._scan(self.spark, matching).filter(col("_batch") == write_no), 1
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Return the snapshot preceding the latest batch, ``batch_id``, whether or not it has been committed.

        A job that reads this snapshot produces the same result when an interrupted batch is retried.
        """
        segments = self._layers()
        if (write_no := self._write_no(segments, batch_id)) is None:
            return self._content(self._scan(self.spark, segments), len(segments))
        earlier = [segment for segment in segments if segment.first < write_no]
        return self._content(
            self._scan(self.spark, earlier).filter(col("_batch") < write_no),
            len(earlier),
        )

    def starts_with(self, batch_id: int) -> bool:
        """Return whether nothing was written before this batch, meaning there is no history to read."""
        segments = self._layers()
        return not segments or self._write_no(segments, batch_id) == 0

    def stream(self) -> DataFrame:
        """Read the table as a stream for a downstream job."""
        if self.max_layers is not None:
            raise ValueError("a table whose layers are folded would deliver rows twice")
        storage.make_folder(self.spark, self.path)
        return self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def is_new(self) -> bool:
        """Return whether no batch has been committed yet."""
        return not self._layers()

    def obsolete_folders(self) -> list[str]:
        """List superseded segments written by an earlier process, which this one ignores but does not delete."""
        active = {segment.name for segment in self._layers()}
        return [
            f"{self.path}/{name}"
            for name in storage.list_folder(self.spark, self.path)
            if name not in active
        ]

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _layers(self) -> list[_Segment]:
        """List the active segments (those not covered by a wider segment), oldest first."""
        segments = [
            _Segment(*map(int, name.split("-")))
            for name in storage.list_folder(self.spark, self.path)
        ]
        active: list[_Segment] = []
        for segment in sorted(
            segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.last > active[-1].last:
                active.append(segment)
        return active

    def _similar_in_size(self, segments: list[_Segment]) -> list[_Segment]:
        sizes = [
            storage.size_in_bytes(self.spark, f"{self.path}/{segment.name}")
            for segment in segments
        ]
        start = max(len(segments) - 2, 0)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return segments[start:]

    def _scan(self, spark: SparkSession, segments: list[_Segment]) -> DataFrame:
        paths = (f"{self.path}/{segment.name}" for segment in segments)
        return spark.read.schema(f"{self.schema}, _batch bigint").parquet(*paths)

    def _content(self, df: DataFrame, num_segments: int) -> DataFrame:
        return (self._merge(df) if num_segments > 1 else df).select(*self.columns)

    def _numbered(self, df: DataFrame, write_no: int) -> DataFrame:
        return df.select(*self.columns, lit(write_no).cast("bigint").alias("_batch"))

    def _receipts(self, segments: list[_Segment]) -> list[_CommitRange]:
        for segment in set(segments) - set(self._receipts_of):
            commit_log = storage.read_text_file(
                self.spark, f"{self.path}/{segment.name}/{_COMMIT_LOG_FILE}"
            )
            self._receipts_of[segment] = [
                _CommitRange(*commit) for commit in json.loads(commit_log)
            ]
        return _merge_commit_ranges(
            [commit for segment in segments for commit in self._receipts_of[segment]]
        )

    def _write_no(self, segments: list[_Segment], batch_id: int) -> int | None:
        with self._lock:
            commits = self._receipts(segments)
        matches = (
            write_no + batch_id - first
            for first, write_no, size in commits
            if first <= batch_id < first + size
        )
        return next(matches, None)

    def _fold(self, spark: SparkSession, segments: list[_Segment]) -> None:
        if len(segments) > 1:
            compacted_df = self._merge(self._scan(spark, segments)).filter(self._needed)
            compacted_df = (
                compacted_df.repartitionByRange(*self.cluster_by)
                if self.cluster_by
                else compacted_df
            )
            self._commit(
                compacted_df,
                _Segment(segments[0].first, segments[-1].last),
                self._receipts(segments),
            )

    def _commit(
        self, df: DataFrame, segment: _Segment, commits: list[_CommitRange]
    ) -> None:
        folder = storage.StagedFolder(self.spark, self.path)
        (
            df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df
        ).write.parquet(folder.path)
        folder.add_note(_COMMIT_LOG_FILE, json.dumps(commits))
        folder.commit(segment.name)
        for covered in list(filter(segment.covers, self._receipts_of)):
            del self._receipts_of[covered]
            if covered in self._written:
                self._expiring.append(
                    (
                        time.monotonic() + self.retention.total_seconds(),
                        self._written.pop(covered),
                    )
                )
        self._written[segment], self._receipts_of[segment] = folder, commits
        self._release(time.monotonic())

    def _release(self, now: float) -> None:
        while self._expiring and self._expiring[0][0] <= now:
            self._expiring.pop(0)[1].remove()


class KeyedTable(AppendTable):
    """A table whose writes are upserts. Each batch must have one row per key, and null is a valid key value.

    The row from the latest batch is kept, or the one with the highest ``rank`` if that column is given.
    Segments are merged on read, and compaction removes superseded rows from storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rank: str = "_batch",
        max_layers: int = 8,
        retention: timedelta = timedelta(0),
    ):
        super().__init__(spark, path, schema, max_layers, retention)
        self.keys = list(keys)
        self.rank = rank

    def _merge(self, df: DataFrame) -> DataFrame:
        return highest_per_key(df, self.keys, self.rank)


class LatestRecordTable(KeyedTable):
    """A keyed table that deduplicates each batch, keeping the row with the highest rank per key."""

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        super().write(
            highest_per_key(df.select(*self.columns), self.keys, self.rank), batch_id
        )


class AlertTable(KeyedTable):
    """A keyed table with soft deletes: a later batch retracts a row by writing its key with ``withdrawn`` true."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, withdrawn boolean", keys)

    def _content(self, df: DataFrame, num_segments: int) -> DataFrame:
        return (
            super()
            ._content(df, num_segments)
            .filter("withdrawn IS NOT TRUE")
            .drop("withdrawn")
        )


class TotalsTable(KeyedTable):
    """A keyed table that adds each batch's values to the running totals for each key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*totals, F.max("_batch").alias("_batch"))
