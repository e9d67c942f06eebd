"""Tests for endpoints and connectors. Python data sources fake Kafka and the document store."""

import json
from dataclasses import replace
from datetime import UTC

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from tests.support import at, collect_sorted_rows
from tidewell.operators.frames import from_rows
from tidewell.plans.shop import PRODUCT_PRICE_HISTORY
from tidewell.replication.lateness import find_late_documents
from tidewell.replication.load import replicate
from tidewell.sources import topic
from tidewell.sources.document_store import read_collection
from tidewell.sources.endpoint import Endpoint, load_endpoints
from tidewell.sources.schemas import TABLES
from tidewell.sources.text_files import read_lines

KAFKA_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def register_connector(spark, name, make_rows, default_schema=None):
    """Register a data source format that reads its rows from `make_rows(options, schema)`."""

    class Reader(DataSourceReader):
        def __init__(self, rows):
            self.rows = rows

        def read(self, partition):
            return iter(self.rows)

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return default_schema

        def reader(self, schema):
            return Reader(make_rows(dict(self.options), schema))

    spark.dataSource.register(Connector)


def test_credentials_are_read_from_environment_and_hidden_from_repr(
    tmp_path, monkeypatch
):
    # Dummy password for this test.
    monkeypatch.setenv("TOPIC_PASSWORD", "open sesame")
    config = tmp_path / "endpoints.toml"
    config.write_text(
        '[topic]\nformat = "kafka"\noptions."a.b" = "pw=${TOPIC_PASSWORD}"'
    )

    endpoint = load_endpoints(str(config))["topic"]
    assert endpoint == Endpoint(format="kafka", options={"a.b": "pw=open sesame"})
    assert "sesame" not in repr(endpoint)


def test_kafka_source_reads_configured_topic_from_earliest_offset(spark, monkeypatch):
    sent_at = at("03-09 02:30").replace(tzinfo=UTC)

    def echo_options(options, _):
        return [(None, json.dumps(options).encode(), "heroes", 2, 40, sent_at)]

    # Spark reserves the real connector's name.
    monkeypatch.setattr(topic, "KAFKA", "kafka_stand_in")
    register_connector(spark, topic.KAFKA, echo_options, KAFKA_SCHEMA)
    endpoint = Endpoint(format=topic.KAFKA, options={"topic": "heroes"})
    (message,) = topic.decode(topic.read_messages(spark, endpoint)).collect()

    assert message[:3] == (2, 40, at("03-09 02:30"))
    assert json.loads(message.value) == {
        "subscribe": "heroes",
        "startingoffsets": "earliest",
    }


def test_read_collection_maps_native_field_names(spark, path):
    document = {
        "_id": "first",
        "product_id": "p",
        "price_changes": [{"date": at("01-01"), "price": 2.5}],
        "timestamp": at("01-02"),
        "last_modified": at("01-03"),
        "seen": at("01-04"),
    }
    register_connector(
        spark, "mongodb", lambda _, schema: [tuple(map(document.get, schema.names))]
    )
    prices = read_collection(spark, Endpoint(format="mongodb"), "price_docs")
    events = read_collection(
        spark, Endpoint(format="mongodb", arrival_field="seen"), "event_docs"
    )

    assert prices.columns == list(TABLES["price_docs"])
    assert collect_sorted_rows(prices, "product_id", "price_changes.price_date") == [
        ("p", [at("01-01")])
    ]
    assert collect_sorted_rows(events, "event_time", "stored_at") == [
        (at("01-02"), at("01-04"))
    ]
    assert find_late_documents({"event_docs": events}).isEmpty()
    with pytest.raises(ValueError, match="arrival_field"):
        find_late_documents({"price_docs": prices})
    with pytest.raises(ValueError, match="arrival_field"):
        replicate(replace(PRODUCT_PRICE_HISTORY, arrival="stored_at"), prices, path)


def test_jdbc_table_is_read_with_declared_schema(spark):
    options = {"url": "jdbc:derby:memory:catalogue;create=true", "dbtable": "weights"}
    endpoint = Endpoint(format="jdbc", options=options)
    endpoint.append(from_rows(spark, [(70, 1, "x")], "weight INT, id INT, note STRING"))

    df = endpoint.read(spark, {"id": "BIGINT", "weight": "DOUBLE"})
    assert df.dtypes == [("id", "bigint"), ("weight", "double")]
    assert collect_sorted_rows(df) == [(1, 70.0)]


def test_file_backed_topic_offsets_are_contiguous_across_publishes(spark, path):
    for values in ("abc", "de"):
        df = from_rows(spark, [[value] for value in values], "value STRING")
        topic.publish(df.coalesce(1), Endpoint(path))
    messages = topic.decode(topic.read_messages(spark, Endpoint(path)))
    assert collect_sorted_rows(messages, "msg_offset", "value") == list(
        enumerate("abcde")
    )


@pytest.mark.parametrize("block_bytes", [1000, 2**27])
def test_lines_are_numbered_across_partitions_and_files(
    wide_spark, tmp_path, block_bytes
):
    files = {
        "a.csv": [f"a{i}" * (i % 4) for i in range(700)],
        "b.csv": ["b1", "", "b3"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\n")
    wide_spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        lines_df = read_lines(wide_spark, str(tmp_path))
    finally:
        wide_spark.conf.unset("spark.sql.files.maxPartitionBytes")

    numbered_lines = [
        line for lines in files.values() for line in enumerate(lines, start=1)
    ]
    expected = [
        (line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)
    ]
    assert collect_sorted_rows(lines_df, "line_id", "line_no", "line_text") == expected
