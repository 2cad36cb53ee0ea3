"""Tests for how streams handle buffered records, deadlines, idle timeouts and reorgs across increments.

All blocks, receipts and frames are synthetic.
"""

import json
from datetime import timedelta
from functools import partial
from itertools import count, permutations
from pathlib import Path

import pyarrow as pa
import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.entities import IngestOptions
from ledgerloom.ingest import IngestJob
from ledgerloom.operators import chain_stats
from ledgerloom.retry import Retry
from ledgerloom.sinks.outbox import Outbox, read_delivery_records
from ledgerloom.sinks.outputs import OutputTable, WebhookOutput
from ledgerloom.sources.archive import Archive
from ledgerloom.streaming import deadlines, silence, transaction_table
from ledgerloom.streaming.assembly import EVM_ASSEMBLER
from ledgerloom.streaming.increments import Tables, apply_step, follow
from ledgerloom.streaming.range_table import RangeTable
from ledgerloom.streaming.stateful import StatefulQueries
from tests.brute_force.wire import ms
from tests.comparison import assert_same_rows, expected_rows
from tests.made_up import START_TIME, write_archive
from tests.test_operators import REORG_CASES


def header(number, name, hashes=()):
    return {
        "number": hex(number),
        "hash": name,
        "timestamp": "0x1",
        "transactions": [{"hash": tx_hash} for tx_hash in hashes],
    }


def block(number, name, hashes=(), **row):
    return {
        "source": "evm_blocks",
        "body": json.dumps({"result": header(number, name, hashes)}),
    } | row


def receipt(name, tx_hash, gas_used=1, **row):
    result = {"blockHash": name, "transactionHash": tx_hash, "gasUsed": hex(gas_used)}
    return {"source": "evm_receipts", "body": json.dumps({"result": result})} | row


def head(number, name, **row):
    return {
        "source": "ws_frames",
        "body": json.dumps({"params": {"result": header(number, name)}}),
    } | row


def at(offset_ms):
    return {"received_at": START_TIME + timedelta(milliseconds=offset_ms)}


@pytest.fixture
def stream(spark, tmp_path_factory):
    """Provide a runner that applies a step to each list of rows as consecutive increments and returns the job's tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.enabled", False)

    def run(step, *increments):
        job_dir = str(tmp_path_factory.mktemp("job"))
        seq_counter = count()
        with StatefulQueries(job_dir) as state:
            for number, rows in enumerate(increments):
                table = pa.Table.from_pylist(
                    [
                        {"seq": next(seq_counter), "chain": "c"} | at(0) | row
                        for row in rows
                    ]
                )
                apply_step(
                    step,
                    session.createDataFrame(table).coalesce(1),
                    job_dir,
                    number,
                    state=state,
                )
        return Tables(spark, job_dir)

    return run


def listed(table, *columns):
    return sorted(map(tuple, table.select(*columns).collect()))


def test_block_is_emitted_once_with_first_seen_records_in_any_arrival_order(stream):
    records = {
        "B": block(1, "b", "xy"),
        "x": receipt("b", "x", 1),
        "X": receipt("b", "x", 2),
        "y": receipt("b", "y"),
    }
    # A duplicate block hash with fewer transactions must neither replace the block nor cause it to be emitted.
    records["b"] = block(1, "b", "x")
    arrival_orders = [
        order
        for order in map("".join, permutations(records))
        if order.index("B") < order.index("b")
    ]
    increments = (
        [records[order[index]] | {"chain": order} for order in arrival_orders]
        for index in range(len(records))
    )
    tables = stream(IngestJob(["transaction"]).step, *increments)
    expected = []
    for order in arrival_orders:
        emit_increment = max(
            order.index("B"), order.index("y"), order.lower().index("x")
        )
        expected += [
            (order, "x", 1 + (order.index("X") < order.index("x")), emit_increment),
            (order, "y", 1, emit_increment),
        ]
    assert listed(
        tables.versions("transaction"), "chain", "hash", "gas_used", "increment"
    ) == sorted(expected)
    assert EVM_ASSEMBLER.pending(tables).isEmpty()


@pytest.mark.parametrize("each", [1, 2, 5])
def test_reorg_detection_is_independent_of_increment_boundaries(stream, each):
    cases = [
        *REORG_CASES,
        ("1a 2b 3c 2d", "new new new reorg", "bc"),
        ("2b 1a 2c", "new new reorg", "ba"),
    ]
    increments = (
        [
            block(int(block_id[0]), block_id, chain=chain)
            for chain, _, _ in cases
            for block_id in chain.split()[start : start + each]
        ]
        for start in range(0, 5, each)
    )
    tables = stream(
        IngestJob(["block"], options=IngestOptions(reorg_depth=2)).step, *increments
    )
    verdicts = tables.appended("verdicts").orderBy("seq").collect()
    for chain, outcomes, displaced in cases:
        chain_rows = [row for row in verdicts if row.chain == chain]
        assert (
            [row.outcome for row in chain_rows],
            sum(row.displaced for row in chain_rows),
        ) == (outcomes.split(), len(displaced))


def test_each_response_type_keeps_its_state_when_entities_are_reordered(stream):
    def step(increment, df):
        entities = ["ws.block", "block"] if increment.number else ["block", "ws.block"]
        IngestJob(entities, options=IngestOptions(reorg_depth=2)).step(increment, df)

    tables = stream(step, [block(1, "a"), head(1, "b")], [block(1, "a"), head(1, "a")])
    assert listed(tables.versions("verdicts"), "increment", "outcome") == [
        (0, "new"),
        (1, "repeat"),
    ]
    assert listed(
        tables.versions("verdicts.ws_frames.head"), "increment", "outcome"
    ) == [(0, "new"), (1, "reorg")]


def test_reorg_rewrites_only_affected_partitions_and_read_is_a_plain_scan(
    spark, stream, capsys
):
    def make_block_with_receipt(number, name):
        return [block(number, name, name), receipt(name, name)]

    table = RangeTable("transactions", blocks_per_range=10)
    snapshots = []

    def step(increment, df):
        if increment.number:
            snapshots.append(
                listed(
                    table.read(Tables(spark, increment.folder), "hash string"), "hash"
                )
            )
        transaction_table.ingest_through_reorgs(increment, df, depth=5, table=table)

    tables = stream(
        step,
        make_block_with_receipt(5, "a")
        + make_block_with_receipt(19, "b")
        + make_block_with_receipt(20, "c"),
        make_block_with_receipt(19, "d"),
        [block(19, "b", "b")],
    )
    stored_df = table.read(tables, "hash string")
    assert [
        "".join(tx_hash for (tx_hash,) in rows)
        for rows in (*snapshots, listed(stored_df, "hash"))
    ] == ["abc", "ad", "ab"]
    partition_dirs = [
        Path(tables.folder, "transactions", f"increment={number}").glob("blocks=*")
        for number in range(3)
    ]
    assert [sorted(path.name[9:] for path in paths) for paths in partition_dirs] == [
        ["0", "10", "20"],
        ["10", "20"],
        ["10"],
    ]

    stored_df.explain()
    plan = capsys.readouterr().out
    assert "= standing)" in plan and not any(
        operator in plan for operator in ("Exchange", "Join", "Window", "Aggregate")
    )
    audit_df = spark.read.csv(f"{tables.folder}/reorg_audit").drop("increment")
    assert listed(audit_df, "*") == [
        ("1000", "19", "b", "1", "c"),
        ("1000", "19", "d", "1", "c"),
    ]


def test_unmatched_head_is_reported_after_both_feeds_pass_its_deadline(stream):
    tables = stream(
        partial(deadlines.watch_deadlines, deadline_ms=100),
        [
            head(1, "lost", **at(0)),
            head(2, "just", **at(1)),
            head(3, "late", **at(1)),
            block(9, "early", **at(1)),
        ],
        [head(4, "open", **at(5000)), block(1, "rival", **at(101))],
        [
            block(2, "just", **at(101)),
            block(3, "late", **at(102)),
            head(1, "lost", **at(5001)),
        ],
        [
            head(9, "early", **at(-50)),
            head(5, "stale", **at(-500)),
            block(1, "lost", **at(200)),
        ],
    )
    assert listed(
        tables.versions(deadlines.UNMATCHED_HEADS), "block_hash", "increment"
    ) == [
        ("late", 2),
        ("lost", 1),
        ("stale", 3),
    ]
    matched_df = deadlines.head_answers(tables).where("answered")
    assert listed(matched_df, "block_hash", "wait_ms") == [("early", 51), ("just", 100)]


def test_idle_chain_publishes_once_on_timeout_without_losing_counts(stream):
    def make_transaction(chain, number, offset_ms):
        return {"chain": chain, "block_number": number, "hash": "h"} | at(offset_ms)

    tables = stream(
        lambda increment, df: silence.publish_on_silence(
            increment, chain_stats.select_stats_columns(df), idle_ms=100
        ),
        [
            make_transaction("quiet", 1, 0),
            make_transaction("quiet", 1, 20),
            make_transaction("busy", 1, 50),
        ],
        [make_transaction("busy", 2, 119)],
        [make_transaction("busy", 3, 120)],
        [make_transaction("quiet", 1, 30), make_transaction("busy", 3, 120)],
    )
    assert listed(tables.versions(silence.BURSTS), "chain", "due_ms", "increment") == [
        ("quiet", ms(START_TIME) + 120, 2)
    ]
    counts = listed(
        silence.read_bursts(tables),
        "chain",
        "published",
        "count_blocks",
        "count_tx",
        "total_tx",
    )
    assert counts == [
        ("busy", False, 3, 4, 4),
        ("quiet", False, 0, 1, 3),
        ("quiet", True, 1, 2, 2),
    ]


def test_processing_time_timeout_publishes_without_new_input(spark, tmp_path, folder):
    archive = write_archive(
        tmp_path,
        tx_feed=[{"seq": 1, "chain": "c", "block_number": 1, "hash": "h"} | at(0)],
    )
    feed_df = chain_stats.select_stats_columns(
        Archive(spark, archive).as_streams().table("tx_feed")
    )
    for elapsed_ms, expected_count in ((99, 0), (100, 1), (500, 1)):
        step = partial(
            silence.publish_on_silence,
            idle_ms=100,
            clock=partial(int, ms(START_TIME) + elapsed_ms),
        )
        assert (
            follow(feed_df, step, folder, wake_up=True).appended(silence.BURSTS).count()
            == expected_count
        )


def test_failed_payload_does_not_block_other_deliveries(stream):
    def send(payload):
        return 1 / ("poison" not in payload)

    def step(increment, df):
        Outbox(send, retry_after_ms=15, clock=lambda: 10 * increment.number).send(
            increment, "plain", df
        )
        WebhookOutput(send, Retry(2, first_pause=0)).write(
            increment, OutputTable("hook", df.select("payload"), "payload")
        )

    tables = stream(
        step,
        [{"payload": "a"}, {"payload": "poison"}],
        [{"payload": "b"}],
        [{"payload": "c"}],
    )
    expected = [
        ("a", 1, 0, None),
        ("b", 1, 10, None),
        ("c", 1, 20, None),
        ("poison", 2, None, 35),
    ]
    assert listed(read_delivery_records(tables, "plain"), "*") == expected
    assert tables.appended("plain_outbox").count() == 4
    pending_df = read_delivery_records(tables, "hook").where("delivered_ms IS NULL")
    assert listed(pending_df, "payload") == [('{"payload":"poison"}',)]


def test_per_increment_counts_sum_to_block_metrics(spark, odd_archive):
    rows_per_round = Archive(spark, odd_archive).table("evm_receipts").count() // 2 + 1
    round_metrics_df = JOBS["evm_ingest_round_metrics"](
        spark, odd_archive, rows_per_round=rows_per_round
    )
    assert_same_rows(
        round_metrics_df,
        expected_rows(
            odd_archive, "evm_ingest_round_metrics", rows_per_round=rows_per_round
        ),
    )
    # Log counts may differ: for a corrected receipt, the stream counts the first version and the report counts the latest.
    metric_columns = ["transactions", "with_input", "without_input"]
    complete_blocks_df = JOBS["evm_block_metrics"](spark, odd_archive).where("complete")
    assert (
        round_metrics_df.groupBy().sum(*metric_columns).first()
        == complete_blocks_df.groupBy().sum(*metric_columns).first()
    )


def test_feed_and_output_can_be_overridden_per_ledger_kind(
    spark, odd_archive, empty_archive, tmp_path
):
    overrides = {
        "feeds": {"solana_block": odd_archive},
        "outputs": {"solana_block": str(tmp_path)},
    }
    job = partial(
        JOBS["multi_ledger_resumable_ingest"], spark, empty_archive, min_increments=1
    )
    expected = expected_rows(odd_archive, "multi_ledger_resumable_ingest")
    expected_solana = [row for row in expected if row["kind"] == "solana_block"]
    assert_same_rows(job(kinds=["block", "solana_block"], **overrides), expected_solana)
    output_df = Tables(spark, str(tmp_path)).appended("solana_block")
    assert_same_rows(output_df, expected_rows(odd_archive, "solana_transaction_ingest"))
    with pytest.raises(ValueError, match="choose the kinds"):
        job(kinds=["stellar_page"])


def test_streamed_starknet_block_is_buffered_until_receipts_arrive(
    spark, odd_archive, folder
):
    for increment_number, kind in enumerate(["starknet_block", "starknet_receipts"]):
        responses_df = (
            Archive(spark, odd_archive).raw("node_responses").where(f"kind = '{kind}'")
        )
        apply_step(
            IngestJob(["tx.starknet"]).step, responses_df, folder, increment_number
        )
    output_df = (
        Tables(spark, folder)
        .appended("tx.starknet")
        .select("chain", "block_hash", "transaction_hash")
    )
    assert_same_rows(output_df, expected_rows(odd_archive, "starknet_fat_tx_ingest"))
