"""Tests for streaming guarantees under failures, restarts and redelivery."""

import json
import math
import os
import uuid
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds

from ledgerloom.catalog import JOBS
from ledgerloom.ingest import IngestJob
from ledgerloom.operators import chain_stats
from ledgerloom.operators.transaction_feed import deduplicate_by_seq
from ledgerloom.retry import Retry
from ledgerloom.rules import store
from ledgerloom.sinks.outputs import FileOutput, OutputTable
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.feeds import RowFeed, read_text_feed
from ledgerloom.streaming import alerts, increments, statistics, transaction_table
from ledgerloom.streaming.increments import Tables, apply_step, follow
from ledgerloom.streaming.stateful import deduplicate_by_key
from tests.comparison import assert_same_rows, expected_rows


def append_rows(increment, rows):
    increment.write("rows", rows)


@pytest.fixture(autouse=True)
def no_pauses(monkeypatch):
    monkeypatch.setattr(Retry, "pause", lambda self, failures: None)


@pytest.fixture
def deliveries(spark, tmp_path):
    """Return a streaming DataFrame with a single ``seq`` column and a function that appends rows to its source."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_input(*seqs):
        pq.write_table(pa.table({"seq": seqs}), tmp_path / "draft")
        (tmp_path / "draft").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    return spark.readStream.schema("seq bigint").parquet(str(input_dir)), add_input


def test_zero_lag_emits_every_block_number_immediately(spark, odd_archive):
    emitted_df = JOBS["lagged_block_stream"](
        spark, odd_archive, lag=0, min_increments=2
    )
    assert_same_rows(
        emitted_df, expected_rows(odd_archive, "lagged_block_stream", lag=0)
    )


def test_large_archive_is_split_into_multiple_increments(spark, odd_archive, folder):
    session = spark.newSession()
    session.conf.set("spark.ledgerloom.incrementBytesPerCore", 1000)
    verdicts_df = JOBS["reorg_detect_stream"](
        session, odd_archive, folder, depth=3, pass_repeats=True
    )
    assert_same_rows(
        verdicts_df, expected_rows(odd_archive, "reorg_detect_stream", depth=3)
    )
    assert len(Tables(spark, folder).increments("verdicts")) > 1
    assert Tables(spark, folder).appended("blocks").count() == verdicts_df.count()


@pytest.mark.parametrize("min_increments", [1, 2])
def test_next_run_processes_new_files(
    spark, odd_archive, tmp_path, folder, min_increments
):
    heads_df = Archive(spark, odd_archive).table("chain_heads")
    split_seq = sorted(row.seq for row in heads_df.collect())[300]
    for batch_df in (
        heads_df.where(col("seq") < split_seq),
        heads_df.where(col("seq") >= split_seq),
    ):
        batch_df.repartition(3).write.mode("append").parquet(
            f"{tmp_path}/chain_heads.parquet"
        )
        verdicts_df = JOBS["reorg_detect_stream"](
            spark, str(tmp_path), folder, min_increments=min_increments
        )
    assert len(Tables(spark, folder).increments("verdicts")) in range(
        min_increments + 1, 2 * min_increments + 1
    )
    assert_same_rows(verdicts_df, expected_rows(odd_archive, "reorg_detect_stream"))


def test_increment_size_stays_bounded_as_archive_grows(
    spark, odd_archive, tmp_path, folder
):
    session = spark.newSession()
    archive_dir = tmp_path / "an [odd] 100% name"
    session.conf.set("spark.ledgerloom.incrementBytesPerCore", 500)
    heads_df = Archive(session, odd_archive).table("chain_heads")
    in_first_batch = col("seq") < sorted(row.seq for row in heads_df.collect())[5]
    increment_counts = []
    for batch_df in (heads_df.where(in_first_batch), heads_df.where(~in_first_batch)):
        batch_df.write.mode("append").parquet(f"{archive_dir}/chain_heads.parquet")
        verdicts_df = JOBS["reorg_detect_stream"](session, f"{tmp_path}/an*", folder)
        increment_counts.append(len(Tables(spark, folder).increments("verdicts")))
    added_bytes = max(
        path.stat().st_size for path in archive_dir.rglob("part-*.parquet")
    )
    assert (
        increment_counts
        == [1, 1 + math.ceil(added_bytes / Archive(session, "").increment_bytes)]
        and increment_counts[1] > 2
    )
    assert_same_rows(verdicts_df, expected_rows(odd_archive, "reorg_detect_stream"))


def test_deduplicates_across_restarts_and_keeps_late_rows(deliveries, folder):
    stream_df, add_input = deliveries
    for seqs in ((5, 6, 6), (6, 7), (1, 5)):
        add_input(*seqs)
        tables = follow(deduplicate_by_seq(stream_df), append_rows, folder)
    assert sorted(row.seq for row in tables.appended("rows").collect()) == [1, 5, 6, 7]
    assert tables.increments("rows") == [0, 1, 2]


def test_rejects_output_directory_written_by_another_job(deliveries, folder):
    def append_to_shared_dir(increment, rows):
        FileOutput(f"{folder}/common").write(
            increment, OutputTable("rows", rows, key="seq")
        )

    stream_df, add_input = deliveries
    add_input(1)
    follow(stream_df, append_to_shared_dir, f"{folder}/first")
    with pytest.raises(StreamingQueryException, match="written by another job"):
        follow(stream_df, append_to_shared_dir, f"{folder}/second")


def test_failed_task_attempt_leaves_no_partial_output(deliveries, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def step(increment, rows):
        increment.write("rows", rows.mapInArrow(fail_on_first_attempt, rows.schema))

    stream_df, add_input = deliveries
    add_input(1, 2, 3)
    assert sorted(
        row.seq for row in follow(stream_df, step, folder).appended("rows").collect()
    ) == [1, 2, 3]


def test_stream_fails_when_step_retries_are_exhausted(deliveries, folder):
    attempts = []

    def step(increment, rows):
        attempts.append(increment.number)
        increment.start_writing(
            "rows", rows.selectExpr("string(raise_error('made up'))")
        )

    stream_df, add_input = deliveries
    add_input(1)
    with pytest.raises(StreamingQueryException):
        follow(stream_df, step, folder)
    assert attempts == [0, 0, 0]


def test_state_persists_across_restarts_and_replay_is_idempotent(spark, folder):
    emitted_ids = []

    def collect_new_ids(increment, rows):
        emitted_ids.append(
            sorted(
                row.id
                for row in increment.through(
                    "new", rows, deduplicate_by_key("id")
                ).collect()
            )
        )

    for increment_number, end in ((0, 2), (1, 4), (1, 4), (2, 0), (3, 5)):
        apply_step(collect_new_ids, spark.range(end), folder, increment_number)
    assert emitted_ids == [[0, 1], [2, 3], [2, 3], [], [4]]
    assert (
        sorted(Tables(spark, folder).appended("new").collect())
        == spark.range(5).collect()
    )
    assert not list(Path(folder, "_state", "new", "inbox").iterdir())


def test_transaction_merge_is_order_independent_and_idempotent(
    spark, odd_archive, folder
):
    df = transaction_table.transactions_and_heads(Archive(spark, odd_archive))
    for increment_number, bucket in enumerate([2, 0, 1, 0]):
        apply_step(
            transaction_table.merge_transactions,
            df.where(pmod("seq", lit(3)) == bucket),
            folder,
            increment_number,
        )
    merged_df = transaction_table.read_current_transactions(Tables(spark, folder))
    assert_same_rows(merged_df, expected_rows(odd_archive, "reorg_safe_tx_merge"))


def test_applying_rule_requests_is_idempotent(spark, odd_archive, folder):
    for increment_number in (0, 1):
        apply_step(
            alerts.update_rule_store,
            Archive(spark, odd_archive).table("rule_requests"),
            folder,
            increment_number,
        )
    tables = Tables(spark, folder)
    assert_same_rows(
        store.get_active_rules(tables.latest("rules")),
        expected_rows(odd_archive, "rule_registry_merge"),
    )
    rejections = (
        tables.versions("rejected_requests")
        .select("increment", "refusal")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, rejections)) == [
        (0, "already_exists"),
        (0, "not_found"),
        (0, "unknown_request"),
    ]


def test_rule_added_mid_stream_applies_from_its_creation_time(
    spark, deliveries, folder, wait_for_increment
):
    requests = []
    schema = "seq long, rule_id string, request string, from_address string, to_address string, min_coins string"

    def read_requests():
        return spark.createDataFrame(requests, schema).withColumn(
            "received_at", timestamp_seconds("seq")
        )

    stream_df, add_input = deliveries
    constant_columns = [
        "'c' AS chain",
        "'h' AS hash",
        "'a' AS from_address",
        "'b' AS to_address",
        "1 AS value",
    ]
    transactions_df = stream_df.selectExpr(
        "seq", "timestamp_seconds(seq) AS received_at", *constant_columns
    )
    step = partial(alerts.alert_by_rules_in_force, read_requests=read_requests)
    query = increments.start(transactions_df, step, folder, every="50 milliseconds")
    try:
        add_input(10)
        wait_for_increment(query, 0)
        requests.append((15, "everything", "create", None, None, None))
        add_input(14, 15, 20)
        wait_for_increment(query, 1)
    finally:
        query.stop()
    assert sorted(
        row.seq for row in Tables(spark, folder).appended("alerts").collect()
    ) == [15, 20]


def test_totals_ignore_redelivered_increment(spark, odd_archive, folder):
    for increment_number in (0, 1):
        df = chain_stats.select_stats_columns(
            Archive(spark, odd_archive).table("tx_feed")
        )
        apply_step(statistics.update_totals, df, folder, increment_number)
    totals_df = Tables(spark, folder).latest(statistics.TOTALS).drop("last_seq")
    assert_same_rows(totals_df, expected_rows(odd_archive, "chain_stats_stream"))


def test_totals_combine_typed_and_json_lines_feeds(
    spark, odd_archive, tmp_path, folder
):
    # Synthetic input: a duplicated transaction, a placeholder, another transaction and two malformed records.
    transactions = [("0xa", 7), ("0xa", 7), ("", 8), ("0xb", 9), ("0xc", "nine")]
    lines = [
        json.dumps({"hash": tx_hash, "block": {"number": number}})
        for tx_hash, number in transactions
    ] + ['{"hash":']
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "0.json").write_text("\n".join(lines))
    feeds = {
        "from lines": read_text_feed(
            spark, str(tmp_path / "lines"), "", streaming=True
        ),
        "alpha": Archive(spark, odd_archive)
        .as_streams()
        .table("tx_feed")
        .where("chain = 'alpha'"),
    }
    totals_df = JOBS["chain_stats_stream"](spark, odd_archive, folder, feeds=feeds)
    expected = [
        row
        for row in expected_rows(odd_archive, "chain_stats_stream")
        if row["chain"] == "alpha"
    ]
    expected.append(
        {"chain": "from lines", "total_blocks": 3, "total_tx": 3, "last_block": 9}
    )
    assert_same_rows(totals_df, expected)


def test_text_feed_preserves_line_order(spark, tmp_path, folder):
    (tmp_path / "lines").mkdir()
    first_part, second_part = (
        f"part-0000{index}-{uuid.UUID(int=7)}-c000.json" for index in (0, 1)
    )
    files = [("z", 0, (10, 12, 11, 5)), ("a", 1, (14, 13)), ("b", 1, (15,))]
    files += [(second_part, 2, (17,)), (first_part, 3, (16,))]
    for filename, mtime, block_numbers in files:
        path = tmp_path / "lines" / filename
        path.write_text(
            "\n".join(
                json.dumps({"hash": "h", "block": {"number": number}})
                for number in block_numbers
            )
        )
        os.utime(path, (mtime, mtime))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 70)
    feeds = {"c": read_text_feed(session, str(tmp_path / "lines"), "c", streaming=True)}
    assert tuple(
        JOBS["chain_stats_stream"](session, "", folder, feeds=feeds).first()
    ) == ("c", 6, 9, 17)


def test_mempool_polls_in_one_file_are_processed_separately(spark, tmp_path, folder):
    poll_with_tx = {"result": {"pending": {"sender": {"0": {"hash": "t"}}}}}
    (tmp_path / "polls").write_text(
        "\n".join(map(json.dumps, (poll_with_tx, {"result": {}}, poll_with_tx)))
    )
    IngestJob(["mempool"]).run(
        spark, RowFeed(read_text_feed(spark, f"{tmp_path}/polls", "c")), folder
    )
    assert sorted(
        row.seq for row in spark.read.parquet(f"{folder}/mempool").collect()
    ) == [0, 2]
