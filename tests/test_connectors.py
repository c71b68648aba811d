"""Tests for the text file, Kafka and JDBC connectors. No server is needed: JDBC uses Derby embedded in Spark's JVM."""

import gzip
import uuid

import pytest
from pyspark.sql import functions as F

from phrasewatch.deployment import Deployment
from phrasewatch.operators.messages import file_lines
from phrasewatch.session import session_settings
from phrasewatch.settings import Settings
from phrasewatch.sources.files import resolve_object_path, read_log_files
from phrasewatch.sources.topics import Reading, from_kafka_records, to_kafka_records
from phrasewatch.streaming.consumers import start_database_export
from phrasewatch.streaming.matcher import LatestPatternsMatcher, start_matcher
from phrasewatch.streaming.run import StreamRun
from tests.support import FileStreamSource, timestamp_at, make_df, physical_plan, rows

_COUNT_COLUMNS_DDL = '"time" TIMESTAMP, "pattern" VARCHAR(200), "occurrence" INT'
DASHBOARD_TABLE_DDL = [
    f'CREATE TABLE rankedpattern ({_COUNT_COLUMNS_DDL}, "score" DOUBLE)',
    f'CREATE TABLE pattern ("id" BIGINT GENERATED ALWAYS AS IDENTITY, {_COUNT_COLUMNS_DDL})',
    f"CREATE TABLE grafanapattern ({_COUNT_COLUMNS_DDL})",
]


@pytest.fixture
def jdbc_url(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in DASHBOARD_TABLE_DDL:
        connection.createStatement().execute(statement)
    yield url
    connection.close()


def test_reads_all_lines_from_gzipped_and_invalid_utf8_files(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    (tmp_path / "a.log").write_bytes(b"one \r\n\r\ntwo\x0bthree\xff")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress("fünf\n".encode()))

    lines = file_lines(read_log_files(spark, [str(tmp_path)]))

    assert rows(lines, "log") == [("",), ("fünf",), ("one",), ("three�",), ("two",)]
    assert lines.select("file_id").distinct().count() == 2


def test_numbers_lines_across_splits_and_shuffles_only_for_line_numbers(
    spark, tmp_path
):
    line_endings = ["\n", "\r\n", "\x0b", "\r", "\u2028"]
    (tmp_path / "a.log").write_bytes(
        "".join(
            f"{line_no}{line_endings[line_no % 5]}" for line_no in range(1, 501)
        ).encode()
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = file_lines(read_log_files(spark, [str(tmp_path)]))

        assert rows(lines, "line_no", "log") == [
            (line_no, str(line_no)) for line_no in range(1, 501)
        ]
        assert "Exchange" not in physical_plan(lines.drop("line_no"))


def test_only_bare_relative_paths_resolve_to_bucket():
    paths = ["day/a.log", "/var/a.log", "./a.log", "hdfs://host/a.log"]

    assert [resolve_object_path(path, "logs") for path in paths] == [
        "s3a://logs/day/a.log",
        *paths[1:],
    ]
    assert resolve_object_path("a.log", None) == "a.log"


def test_messages_round_trip_through_kafka_records(spark):
    sent = make_df(
        spark,
        "source_name string, payload string",
        [("hôst", '{"log": "é"}'), (None, None)],
    )
    broker_columns = {
        "key": F.lit(None).cast("binary"),
        "partition": F.lit(3),
        "offset": F.lit(1 << 33),
    }

    received = from_kafka_records(
        to_kafka_records(sent).withColumns(
            {**broker_columns, "timestamp": F.lit(timestamp_at(0))}
        )
    )

    assert rows(received) == [
        ((1 << 49) + 3, 3, 1 << 33, timestamp_at(0), *message) for message in rows(sent)
    ]


def test_uses_kafka_when_bootstrap_servers_are_configured(store):
    settings = Settings.from_text(
        "kafkaAddress = broker.example.org:9092\ninputTopic = lines"
    )

    topic = Deployment(settings, store).topic()
    options = topic.reader_options(Reading("matchers"))

    assert options["kafka.bootstrap.servers"] == "broker.example.org:9092"
    assert (options["subscribe"], options["groupIdPrefix"]) == ("lines", "matchers")
    assert int(options["maxOffsetsPerTrigger"]) > 0
    reader_configs = [Reading(), Reading(backlog=True), Reading(start="earliest")]
    starting_offsets = [
        topic.reader_options(config)["startingOffsets"] for config in reader_configs
    ]
    assert starting_offsets == ["latest", "earliest", "earliest"]


def test_jobs_exchange_data_through_jdbc_database(spark, store, tmp_path, jdbc_url):
    deployment = Deployment(Settings(top_k=1, jdbc_url=jdbc_url), store)
    ranked = [
        (timestamp_at(end), pattern, 300, 600.0)
        for end, pattern in [(-120, "stale"), (-60, "a"), (0, "b")]
    ]
    store.table("ranked").append(
        make_df(spark, "ranked_patterns", ranked).withColumn(
            "origin", F.lit("streamed")
        )
    )
    source = FileStreamSource(spark, tmp_path / "messages")
    source.deliver_lines((0.25, "a"), (0.5, "stale"))

    run = StreamRun(store, backlog=True)
    start_database_export(run, deployment.database(), ["ranked"])
    start_matcher(
        run, source.stream(), LatestPatternsMatcher(deployment.newest_ranked, top_k=1)
    )
    start_database_export(run, deployment.database(), ["ranked", "matches", "rollups"])

    assert rows(spark.read.jdbc(jdbc_url, "rankedpattern")) == ranked
    assert rows(deployment.newest_ranked()) == ranked[1:]
    assert rows(spark.read.jdbc(jdbc_url, "pattern")) == [
        (1, timestamp_at(0.25), "a", 1),
        (2, timestamp_at(0.5), "a", 1),
    ]
    polls = [
        rows(deployment.database().sum_matches(*cursor))
        for cursor in [
            (-1, timestamp_at(0)),
            (1, timestamp_at(0)),
            (-1, timestamp_at(0.25)),
        ]
    ]
    assert polls == [[("a", 2, 2)], [("a", 1, 2)], [("a", 1, 2)]]
    assert rows(spark.read.jdbc(jdbc_url, "grafanapattern")) == [
        (timestamp_at(0.25), "a", 2)
    ]
