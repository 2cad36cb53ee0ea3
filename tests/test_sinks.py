"""Tests for the file, Kafka and webhook sinks."""

import io
import json
import urllib.request
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerloom.retry import Retry
from ledgerloom.sinks import outputs
from ledgerloom.sinks.files import FileFormat
from ledgerloom.sinks.webhook import DryRunSender, HttpSender, deliver
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.feeds import from_kafka_records
from tests.comparison import Tables, assert_same_rows


@pytest.mark.parametrize("name", ["parquet", "json", "csv"])
def test_partitioned_nested_rows_round_trip(spark, odd_archive, folder, name):
    feed_df = Archive(spark, odd_archive).table("tx_feed")
    file_format = FileFormat(name, folders=["chain"])
    file_format.write(feed_df, folder)
    assert_same_rows(
        file_format.read(spark, folder, feed_df.schema), Tables(odd_archive)["tx_feed"]
    )


@pytest.mark.parametrize("name", ["json", "csv"])
def test_strings_over_default_parser_limit_are_not_truncated(spark, folder, name):
    df = spark.range(1).selectExpr("array(repeat('a', 21000000 + int(id))) AS texts")
    FileFormat(name).write(df, folder)
    assert (
        FileFormat(name)
        .read(spark, folder, df.schema)
        .selectExpr("length(texts[0])")
        .first()[0]
        == 21_000_000
    )


def test_rejects_unknown_file_format():
    with pytest.raises(ValueError, match="unknown file format"):
        FileFormat("xml")


def test_output_files_respect_size_limit(spark, folder):
    df = spark.range(0, 300, numPartitions=1).selectExpr(
        "id", "repeat('é', id % 40) AS text"
    )
    FileFormat("json", bytes_per_file=2000).write(df, folder)
    assert 0 < max(path.stat().st_size for path in Path(folder).glob("*.json")) <= 2000
    assert spark.read.json(folder).count() == 300


def test_log_format_writes_one_line_per_row(spark, folder):
    FileFormat("log").write(
        spark.range(1).selectExpr("id", r"'two\nlines' AS text"), folder
    )
    assert [row.value for row in spark.read.text(folder).collect()] == [
        "{0, two lines}"
    ]


def test_write_once_skips_existing_output(spark, folder):
    assert [
        FileFormat().write_once(spark.range(count), f"{folder}/table")
        for count in (3, 5)
    ] == [True, False]
    assert spark.read.parquet(f"{folder}/table").count() == 3


def test_kafka_records_round_trip_to_raw_rows(spark):
    table = outputs.OutputTable(
        "block",
        spark.range(7, 8).selectExpr("'c' AS chain", "id AS number"),
        key="number",
    )
    records_df = outputs.KafkaOutput("broker:9092").records(table)
    assert tuple(records_df.first())[:2] == ("c.block", "7")
    offsets_expr = "inline(array(struct(41L, 0), struct(41L, 3), struct(42L, 0))) AS (offset, partition)"
    consumed_df = records_df.selectExpr(
        "binary(value) AS value", offsets_expr, "current_timestamp() AS timestamp"
    )
    first, other_partition, next_offset = from_kafka_records(consumed_df, "c").collect()
    assert json.loads(first.body) == {"chain": "c", "number": 7}
    assert first.seq < other_partition.seq < next_offset.seq


def test_retries_rejected_payloads(spark):
    payloads_df = spark.range(4).selectExpr("string(id) AS payload")
    delivered_df = deliver(
        payloads_df,
        DryRunSender(refuse_once=lambda payload: payload == "2"),
        Retry(first_pause=0),
    )
    assert dict(delivered_df.collect()) == {"0": 1, "1": 1, "2": 2, "3": 1}


def test_http_sender_returns_false_when_post_fails(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.data != b"welcome":
            raise OSError("made-up refusal")
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert list(map(HttpSender("https://hook.example/in"), ["welcome", "other"])) == [
        True,
        False,
    ]


def test_delivery_fails_when_retries_are_exhausted(spark):
    with pytest.raises(SparkRuntimeException, match="refused 2 times"):
        deliver(
            spark.range(1).selectExpr("'x' AS payload"),
            lambda payload: False,
            Retry(2, first_pause=0),
        ).collect()


@pytest.mark.parametrize(
    ("text", "output"),
    [
        ("console", outputs.ConsoleOutput()),
        ("none", outputs.NoopOutput()),
        ("kafka://a:1,b:2/topic", outputs.KafkaOutput("a:1,b:2", "topic")),
        (
            "https://hook.example/in",
            outputs.WebhookOutput(HttpSender("https://hook.example/in")),
        ),
        ("lake:hdfs://lake", outputs.LakeFileOutput("hdfs://lake")),
        ("hdfs://tables", outputs.FileOutput("hdfs://tables")),
    ],
)
def test_parses_output_from_address(text, output):
    assert outputs.parse_output(text) == output
