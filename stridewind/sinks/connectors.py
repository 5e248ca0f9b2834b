"""Elasticsearch and MongoDB sinks. Their Spark connectors must be on the classpath.

Document IDs are derived from the row key, so writes are upserts: a later row replaces an earlier one, and
replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_filter, sha2, size, struct, to_json, when

from stridewind.functions import payloads
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import KeyedTable

_KEY_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


@dataclass(frozen=True)
class ConnectorSink(BatchSink):
    """A sink for any Spark data source that supports batch writes."""

    format: str
    options: Mapping[str, str]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.format(self.format).options(**self.options).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents from the store."""
        return spark.read.format(self.format).options(**self.options).load()


class FolderStore(BatchSink):
    """A file-backed substitute for an index or collection. Upserts rows as JSON, keyed by their first column."""

    format = "folder"

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, "id string, document string", ["id"])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        id_col, *fields = rows.columns
        document = to_json(struct(*fields), _KEY_JSON_OPTIONS)
        deduplicated = rows.groupBy(col(id_col).cast("string").alias("id")).agg(
            F.max(document).alias("document")
        )
        self._table.write(deduplicated, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents from the backing table."""
        return self._table.read()


def index_documents(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Select ``columns`` with a fixed-length ``doc_id`` hashed from ``keys``. Null and empty keys hash differently."""
    return rows.select(
        sha2(to_json(struct(*keys), _KEY_JSON_OPTIONS), 256).alias("doc_id"), *columns
    )


def store_documents(archived: DataFrame) -> DataFrame:
    """Format archived messages for a document store: JSON objects as ``document``, other payloads as ``raw`` bytes."""
    is_document = col("document").isNotNull()
    return archived.select(
        col("msg_id").alias("_id"),
        "arrival_ts",
        when(is_document, col("payload")).alias("document"),
        when(~is_document, col("payload").cast("binary")).alias("raw"),
    )


def flat_documents(archived: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Format messages like :func:`store_documents`, but flatten ``fields`` to the top level, where queries expect them.

    Connectors require a fixed schema, so any remaining fields are grouped in ``others``. Values are
    serialised as JSON, which the connector converts back to their original types.
    """
    field_map = col("members")
    extra_fields = map_filter(field_map, lambda name, _: ~name.isin(*fields))
    return archived.withColumn("members", payloads.document_fields("document")).select(
        col("msg_id").alias("_id"),
        "arrival_ts",
        *(to_json(field_map[name]).alias(name) for name in fields),
        when(size(extra_fields) > 0, to_json(extra_fields)).alias("others"),
        when(field_map.isNull(), col("payload").cast("binary")).alias("raw"),
    )


def create_elasticsearch_sink(
    nodes: str, index: str, options: Mapping[str, str] | None = None
) -> ConnectorSink:
    """Create a sink that writes rows from :func:`index_documents` to an Elasticsearch index."""
    upsert_options = {
        "es.write.operation": "index",
        "es.mapping.id": "doc_id",
        "es.mapping.exclude": "doc_id",
    }
    connection_options = {
        "es.nodes": nodes,
        "es.resource": index,
        "es.spark.dataframe.write.null": "true",
    }
    return ConnectorSink(
        "es", {**upsert_options, **connection_options, **(options or {})}
    )


def create_mongodb_sink(
    uri: str, database: str, collection: str, options: Mapping[str, str] | None = None
) -> ConnectorSink:
    """Create a sink that writes rows from :func:`store_documents` to a MongoDB collection."""
    upsert_options = {
        "operationType": "replace",
        "idFieldList": "_id",
        "convertJson": "any",
    }
    connection_options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
    }
    return ConnectorSink(
        "mongodb", {**upsert_options, **connection_options, **(options or {})}
    )
