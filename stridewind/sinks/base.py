"""Base classes for streaming sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class Sink(ABC):
    """An output destination for a streaming DataFrame."""

    @abstractmethod
    def attach(self, stream: DataFrame) -> DataStreamWriter:
        """Return a ``DataStreamWriter`` that writes the stream to this sink."""


class BatchSink(Sink):
    """A sink that writes each micro-batch using ``foreachBatch``."""

    @abstractmethod
    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    def attach(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.write)


@dataclass(frozen=True)
class TransformingSink(BatchSink):
    """A sink that transforms each micro-batch before writing it to the target sink."""

    shape: Callable[[DataFrame], DataFrame]
    target: BatchSink

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.target.write(self.shape(rows), batch_id)
