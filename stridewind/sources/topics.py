"""Topics: replayable message logs backed by a shared folder or a Kafka broker.

Both implementations stream ``msg_id``, ``arrival_ts`` and ``payload``, starting from the earliest message.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from stridewind import schemas, storage
from stridewind.sources.text_files import file_stream_reader

log = logging.getLogger(__name__)


class MessageSource(Protocol):
    """The consumer interface for a topic or the replay of a recorded topic."""

    def stream(self) -> DataFrame:
        """Return all messages as a streaming DataFrame."""


class Topic(MessageSource, Protocol):
    """A message source that also supports publishing."""

    def publish(self, payloads: DataFrame, batch_label: str | None = None) -> int:
        """Publish the ``payload`` column and return the message count. ``batch_label`` identifies the batch."""

    def append(self, messages: DataFrame, batch_label: str | None = None) -> int:
        """Publish recorded messages, preserving ``msg_id`` and ``arrival_ts`` if the topic supports it."""


class FolderTopic:
    """A topic stored as Parquet files, with one subfolder per published batch and a single producer process.

    Each batch is committed atomically, and skipped if its label has already been published. Its folder
    is named ``<next free msg_id>-<label>``. If ``batch_bytes`` is set, consumers process a backlog in
    micro-batches of roughly that size, which are not guaranteed to follow ``msg_id`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = schemas.MESSAGES,
        batch_bytes: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.batch_bytes = batch_bytes
        self._lock = threading.RLock()
        storage.make_folder(spark, path)

    def stream(self) -> DataFrame:
        return (
            file_stream_reader(self.spark, self.batch_bytes)
            .schema(self.schema)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Return the messages published so far as a static DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, payloads: DataFrame, batch_label: str | None = None) -> int:
        with self._lock:
            msg_id = monotonically_increasing_id() + max(
                self._deliveries().values(), default=0
            )
            messages = payloads.select(
                msg_id.alias("msg_id"),
                current_timestamp().alias("arrival_ts"),
                "payload",
            )
            return self.append(messages, batch_label)

    def append(self, messages: DataFrame, batch_label: str | None = None) -> int:
        with self._lock:
            published_batches = self._deliveries()
            if batch_label in published_batches:
                return 0
            messages, observation = storage.observe_metrics(
                messages, last_id=coalesce(F.max("msg_id"), lit(-1))
            )
            folder = storage.StagedFolder(self.spark, self.path)
            messages.write.parquet(folder.path)
            next_id = max(
                0, observation.get["last_id"] + 1, *published_batches.values()
            )
            folder.commit(f"{next_id:019d}-{batch_label or uuid.uuid4().hex}")
        log.info("published %d messages to %s", observation.get["count"], self.path)
        return observation.get["count"]

    def _deliveries(self) -> dict[str, int]:
        name_parts = (
            name.partition("-") for name in storage.list_folder(self.spark, self.path)
        )
        return {batch_label: int(next_id) for next_id, _, batch_label in name_parts}


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    Publishing has at-least-once semantics. ``msg_id`` is unique, but follows topic order only within a partition.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            subscribe=self.name, startingOffsets="earliest"
        )
        return (
            reader.options(**self._connection())
            .load()
            .selectExpr(
                "shiftleft(offset, 16) + partition AS msg_id",
                "timestamp AS arrival_ts",
                "make_valid_utf8(string(value)) AS payload",
            )
        )

    def publish(self, payloads: DataFrame, batch_label: str | None = None) -> int:
        records, observation = storage.observe_metrics(
            payloads.selectExpr("payload AS value")
        )
        records.write.format(self.connector).options(
            topic=self.name, **self._connection()
        ).mode("append").save()
        log.info("published %d messages to %s", observation.get["count"], self.name)
        return observation.get["count"]

    def append(self, messages: DataFrame, batch_label: str | None = None) -> int:
        """Publish only the payloads; the broker assigns its own offsets and timestamps."""
        return self.publish(messages, batch_label)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
