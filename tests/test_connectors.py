"""Test the options and data passed to external connectors. No server is contacted, and all endpoints are fake."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from stridewind import schemas
from stridewind.plans.core import sql
from stridewind.plans.core.archive import as_archived
from stridewind.plans.core.connections import Connections
from stridewind.plans.core.queries import external_store_delivery
from stridewind.sinks.connectors import (
    FolderStore,
    flat_documents,
    index_documents,
    store_documents,
)
from stridewind.sources.topics import FolderTopic, KafkaTopic
from tests.awkward_tables import START
from tests.comparing import assert_rows, open_tables, collect_rows

SETTINGS = {
    "kafka.servers": "broker.invalid:9092",
    "kafka.topic.motion": "wearables",
    "search.nodes": "search.invalid:9200",
    "search.index.motion_raw": "samples",
    "search.option.es.net.ssl": "true",
    "store.uri": "mongodb://store.invalid",
    "store.collection": "everything",
}


def test_defaults_to_folders_when_no_endpoints_are_configured(spark, tmp_path):
    connections = Connections.from_session(spark)
    assert isinstance(connections.topic(spark, "motion", str(tmp_path)), FolderTopic)
    assert connections.sinks() == {}


def test_reads_connection_settings_from_session_conf(spark):
    session = spark.newSession()
    for key, value in SETTINGS.items():
        session.conf.set(f"spark.stridewind.{key}", value)
    targets = {
        output: sink.target
        for output, sink in Connections.from_session(session).sinks().items()
    }
    es = {
        "es.nodes": "search.invalid:9200",
        "es.resource": "samples",
        "es.net.ssl": "true",
    }
    es |= {"es.mapping.id": "doc_id"}
    assert (
        targets["motion_raw"].format == "es"
        and es.items() <= targets["motion_raw"].options.items()
    )
    assert targets["signal_stats"].options["es.resource"] == "signal_stats"
    mongo = {"connection.uri": "mongodb://store.invalid", "collection": "everything"}
    assert (
        targets["motion_archive"].format == "mongodb"
        and mongo.items() <= targets["motion_archive"].options.items()
    )


def test_kafka_topic_reads_from_earliest_offset_into_message_schema(spark, tmp_path):
    class EchoStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, text):
            self.text = text

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            records = [
                (self.text.encode(), partition, 3, datetime(2024, 1, 1, tzinfo=UTC))
                for partition in (0, 1)
            ]
            return iter(records[start["next"] :]), {"next": 2}

    class EchoBroker(DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            option_keys = ("kafka.bootstrap.servers", "subscribe", "startingOffsets")
            return EchoStreamReader(" ".join(self.options[key] for key in option_keys))

    spark.dataSource.register(EchoBroker)
    topic = replace(
        Connections(SETTINGS).topic(spark, "motion", str(tmp_path)),
        connector="EchoBroker",
    )
    query = topic.stream().writeStream.start(
        str(tmp_path / "read"), checkpointLocation=str(tmp_path / "progress")
    )
    query.processAllAvailable()
    query.stop()
    expected = [
        (
            3 * 2**16 + part,
            datetime(2024, 1, 1),
            "broker.invalid:9092 wearables earliest",
        )
        for part in (0, 1)
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "read")), expected)


def test_kafka_topic_publishes_payloads_as_record_values(spark, tmp_path):
    topic = KafkaTopic(
        spark,
        "broker.invalid:9092",
        "motion",
        {"path": str(tmp_path)},
        connector="json",
    )
    assert topic.publish(spark.sql("SELECT '{}' AS payload, 1 AS other")) == 1
    assert [row.asDict() for row in spark.read.json(str(tmp_path)).collect()] == [
        {"value": "{}"}
    ]


def test_document_ids_depend_only_on_key_columns(spark):
    rows = [
        ("a", None, 1),
        ("a", None, 2),
        ("a", "", 3),
        (None, "a", 4),
        ("a", "null", 5),
    ]
    documents_df = index_documents(
        spark.createDataFrame(rows, "one string, two string, n int"),
        ["n"],
        ["one", "two"],
    )
    doc_ids = {n: doc_id for doc_id, n in collect_rows(documents_df)}
    assert doc_ids[1] == doc_ids[2] and len(set(doc_ids.values())) == 4


def test_stores_json_objects_as_documents_and_other_payloads_as_bytes(spark):
    messages_df = spark.createDataFrame(
        [(1, START, '{"a": 1}'), (2, START, "[1]"), (3, START, None)], schemas.MESSAGES
    )
    documents_df = store_documents(as_archived(messages_df)).drop("arrival_ts")
    assert_rows(
        documents_df, [(1, '{"a": 1}', None), (2, None, b"[1]"), (3, None, None)]
    )


def test_flat_documents_promotes_fields_to_top_level_without_data_loss(spark):
    rows = [
        (1, START, '{"sensor": "a", "x": 1.5, "meta": {"n": 1}}'),
        (2, START, '{"x": "1"}'),
        (3, START, "[1]"),
    ]
    documents_df = flat_documents(
        as_archived(spark.createDataFrame(rows, schemas.MESSAGES)), ["sensor", "x"]
    )
    expected = [
        (1, '"a"', "1.5", '{"meta":{"n":1}}', None),
        (2, None, '"1"', None, None),
        (3, None, None, None, b"[1]"),
    ]
    assert_rows(documents_df.drop("arrival_ts"), expected)


def test_file_document_store_upserts_by_id(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    for batch_id, count in ((0, 1), (1, 2), (1, 2)):
        store.write(spark.sql(f"SELECT 'a' AS doc_id, {count} AS cnt"), batch_id)
    assert_rows(store.read(spark), [("a", '{"cnt":2}')])


def test_dry_run_writes_one_document_per_output_row(spark, awkward_dir):
    tables = open_tables(awkward_dir)
    report = collect_rows(external_store_delivery(spark, awkward_dir))
    assert len(report) == 6
    for job, connector, document_count in report:
        assert (connector, document_count) == (
            "folder",
            len(tables.sql(getattr(sql, job.upper()))),
        )
