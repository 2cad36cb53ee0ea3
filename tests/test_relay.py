"""Tests for relaying an exporter's topics. The frames are synthetic, and one is intentionally malformed."""

import json

from ledgerloom.streaming.relay import MESSAGES, Relay
from tests.made_up import START_TIME

FRAME_SCHEMA = (
    "value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def test_limited_runs_publish_each_valid_frame_once_in_offset_order(
    spark, tmp_path, folder
):
    def build_frame(offset, line, topic="my.chain.transfer.etl"):
        return line and line.encode(), topic, 0, offset, START_TIME

    def build_transfer(offset, *topic):
        return build_frame(offset, f"t,f,o,{2**200},h{offset},0,1,2", *topic)

    edge_cases = [
        build_frame(2, None),
        build_frame(3, "token_address,from"),
        build_frame(4, "t,f,o"),
        build_transfer(5, "other.transfer.etl"),
    ]
    for frames in (
        [build_transfer(1), build_transfer(0), *edge_cases],
        map(build_transfer, (8, 6, 7)),
        [build_transfer(9)],
    ):
        spark.createDataFrame(frames, FRAME_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/frames")
    stream_df = (
        spark.readStream.schema(FRAME_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/frames")
    )
    for run_number, limit in ((1, 3), (1, 3), (2, 1), (3, None)):
        tables = Relay(r"my\..*", limit=limit, run_number=run_number).run(
            stream_df, folder
        )

    messages = tables.appended(MESSAGES).orderBy("source_offset").collect()
    assert [(row.source_offset, row.run_number) for row in messages] == [
        (0, 1),
        (1, 1),
        (6, 1),
        (7, 2),
        (8, 3),
        (9, 3),
    ]
    first_message = messages[0]
    assert (first_message.topic, first_message.message_key, first_message.ts) == (
        "my.chain.transfer.lake",
        "h0",
        2000,
    )
    assert json.loads(first_message.message_value)["v"] == str(2**200)
    quarantine_df = spark.read.parquet(f"{folder}/quarantine").select(
        "seq.topic", "seq.offset", "reason"
    )
    assert list(map(tuple, quarantine_df.collect())) == [
        ("my.chain.transfer.etl", 4, "malformed")
    ]
