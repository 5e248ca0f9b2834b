"""Connection settings for Kafka, Elasticsearch and MongoDB.

All are Spark configuration keys prefixed with ``spark.stridewind.``:

====================  ===================================================================
``kafka.servers``     bootstrap servers; ``kafka.topic.<feed>`` renames a topic
``search.nodes``      Elasticsearch nodes; ``search.index.<output>`` renames an index
``store.uri``         MongoDB URI, with ``store.database`` and ``store.collection``
``store.shape``       ``flat`` puts the fields in ``store.fields`` at a document's top level
``<system>.option.*`` passed through to the ``kafka``, ``search`` or ``store`` connector
====================  ===================================================================
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stridewind.plans.core.consumers import OUTPUT_SCHEMAS
from stridewind.plans.core.windows import WINDOW_KEYS
from stridewind.schemas import MOTION_FIELDS
from stridewind.sinks import connectors
from stridewind.sinks.base import TransformingSink
from stridewind.sinks.connectors import ConnectorSink, FolderStore
from stridewind.sources.topics import FolderTopic, KafkaTopic, Topic

PREFIX = "spark.stridewind."

# The columns that identify a document in each search index.
INDEX_KEYS = {
    "motion_raw": ["msg_id"],
    "activity_count": WINDOW_KEYS,
    "signal_stats": WINDOW_KEYS,
    "weather_raw": ["msg_id"],
    "province_stats": ["provincia", "window_end"],
}


def _settings_with_prefix(settings: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }


@dataclass(frozen=True)
class Connections:
    """Builds topics and sinks from connection settings whose key prefix has been stripped."""

    settings: Mapping[str, str]

    @classmethod
    def from_session(cls, spark: SparkSession) -> Connections:
        return cls(_settings_with_prefix(spark.conf.getAll, PREFIX))

    def has_broker(self) -> bool:
        return bool(self.settings.get("kafka.servers"))

    def topic(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        batch_bytes: int | None = None,
    ) -> Topic:
        """Return the feed's Kafka topic, or a folder topic under ``folder`` if no broker is configured.

        ``batch_bytes`` rate-limits a folder topic. For Kafka, set ``kafka.option.maxOffsetsPerTrigger``.
        """
        if self.has_broker():
            name = self.settings.get(f"kafka.topic.{feed}", feed)
            return KafkaTopic(
                spark,
                self.settings["kafka.servers"],
                name,
                _settings_with_prefix(self.settings, "kafka.option."),
            )
        return FolderTopic(spark, f"{folder}/topics/{feed}", batch_bytes=batch_bytes)

    def sinks(
        self, stand_in: Callable[[str], FolderStore] | None = None
    ) -> dict[str, TransformingSink]:
        """Build a sink for each output with a configured store, falling back to ``stand_in(output)`` if provided."""
        transforms = {"motion_archive": connectors.store_documents}
        if self.settings.get("store.shape") == "flat":
            fields = self.settings.get("store.fields", ",".join(MOTION_FIELDS)).split(
                ","
            )
            transforms["motion_archive"] = partial(
                connectors.flat_documents, fields=fields
            )
        for output, keys in INDEX_KEYS.items():
            columns = StructType.fromDDL(OUTPUT_SCHEMAS[output]).names
            transforms[output] = partial(
                connectors.index_documents, columns=columns, keys=keys
            )
        sinks = {}
        for output, transform in transforms.items():
            connector = (
                self._index(output) if output in INDEX_KEYS else self._collection()
            )
            if connector or stand_in:
                sinks[output] = TransformingSink(
                    transform, connector or stand_in(output)
                )
        return sinks

    def _index(self, output: str) -> ConnectorSink | None:
        if nodes := self.settings.get("search.nodes"):
            name = self.settings.get(f"search.index.{output}", output)
            return connectors.create_elasticsearch_sink(
                nodes, name, _settings_with_prefix(self.settings, "search.option.")
            )
        return None

    def _collection(self) -> ConnectorSink | None:
        if uri := self.settings.get("store.uri"):
            database = self.settings.get("store.database", "sensors")
            collection = self.settings.get("store.collection", "motion_archive")
            return connectors.create_mongodb_sink(
                uri,
                database,
                collection,
                _settings_with_prefix(self.settings, "store.option."),
            )
        return None
