"""Tests for malformed list or map entries and for competing blocks, using synthetic responses."""

import json

from ledgerloom.catalog import JOBS
from ledgerloom.chains.evm import TRANSFER_TOPIC
from tests.made_up import START_TIME, write_archive


def responses(*documents, **overrides):
    common_fields = {"received_at": START_TIME, "chain": "c", "asked": "1"} | overrides
    return [
        common_fields | {"seq": seq, "body": json.dumps(document)}
        for seq, document in enumerate(documents)
    ]


def block(number, block_hash, *transactions):
    return {
        "result": {
            "number": hex(number),
            "hash": block_hash,
            "timestamp": "0x1",
            "transactions": transactions,
        }
    }


def receipt(block_hash, tx_hash, *logs):
    return {"blockHash": block_hash, "transactionHash": tx_hash, "logs": logs}


def transfer(amount, topic=TRANSFER_TOPIC):
    return {
        "address": "0xToken",
        "topics": [topic, "0xfrom", "0xto"],
        "data": f"0x{amount:064x}",
    }


def test_malformed_block_is_incomplete_and_valid_receipts_and_logs_are_kept(
    spark, tmp_path, folder
):
    blocks = responses(
        block(1, "a", {"hash": "t1"}, 7, {"hash": "t2"}), block(2, "b", {"hash": "t3"})
    )
    receipts = responses(
        {"result": [receipt("a", "t1"), "x", receipt("a", "t2")]},
        {"result": [receipt("b", "t3", [], transfer(5))]},
    )
    archive = write_archive(tmp_path, evm_blocks=blocks, evm_receipts=receipts)
    metrics_df = JOBS["evm_block_metrics"](spark, archive).select(
        "transactions", "receipts", "log_count", "complete"
    )
    assert sorted(map(tuple, metrics_df.collect())) == [
        (1, 1, 2, True),
        (3, 2, 0, False),
    ]
    assert [
        row.value
        for row in JOBS["evm_transfer_ingest"](spark, archive, folder).collect()
    ] == ["5"]
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1


def test_valid_page_entries_are_kept(spark, tmp_path):
    entries = [
        {"block_height": height, "block_hash": f"h{height}", "created_at": 1}
        for height in (1, 2)
    ]
    icp = responses({"blocks": [entries[0], False, entries[1]]}, kind="icp_ledger")
    stellar = responses(
        {"_embedded": {"records": ["x", {"id": "kept"}]}}, kind="stellar_page"
    )
    archive = write_archive(
        tmp_path, node_responses=icp + [row | {"seq": 9} for row in stellar]
    )
    assert JOBS["icp_ledger_block_ingest"](spark, archive).count() == 2
    assert JOBS["stellar_result_decode"](spark, archive).count() == 1


def test_malformed_sender_does_not_empty_mempool_snapshot(spark, tmp_path):
    valid_pool = {"alice": {"0": {"hash": "t"}}}
    malformed_pool = {"bob": 5, "alice": {"1": "x", "0": {"hash": "t"}}}
    snapshots = responses(
        *(
            {"result": {"pending": pool}}
            for pool in (valid_pool, malformed_pool, valid_pool)
        )
    )
    churn_df = JOBS["mempool_snapshot_churn"](
        spark, write_archive(tmp_path, txpool_snapshots=snapshots)
    )
    pending_df = (
        churn_df.where("pool = 'pending'")
        .orderBy("seq")
        .select("new_count", "old_count", "out_count")
    )
    assert list(map(tuple, pending_df.collect())) == [(1, 0, 0), (0, 1, 0), (0, 1, 0)]


def test_solana_error_preserves_json_type(spark, tmp_path):
    errors = ["123", 123, {"Err": "inner"}, None]
    transactions = [
        {"meta": {"status": {"Err": error}}, "transaction": {"signatures": ["s"]}}
        for error in errors
    ]
    body = {
        "result": {
            "blockhash": "h",
            "parentSlot": 1,
            "blockTime": 1,
            "transactions": transactions,
        }
    }
    archive = write_archive(
        tmp_path, node_responses=responses(body, kind="solana_block")
    )
    rows = (
        JOBS["solana_transaction_ingest"](spark, archive).orderBy("sig_index").collect()
    )
    *error_statuses, success_status = (row.status for row in rows)
    assert (list(map(json.loads, error_statuses)), success_status) == (
        errors[:-1],
        "Ok",
    )


def test_transfer_totals_count_each_canonical_transaction_once(spark, tmp_path):
    shared_tx = {"hash": "shared"}
    same_prefix_topic = TRANSFER_TOPIC[:18].ljust(66, "0")
    blocks = responses(
        block(1, "lost", shared_tx, {"hash": "orphan"}),
        block(1, "won", shared_tx, {"hash": "own"}),
        block(2, "next", shared_tx),
    )
    receipts = [
        receipt("lost", "shared", transfer(1)),
        receipt("lost", "orphan", transfer(20)),
        receipt("won", "shared", transfer(300)),
        receipt("won", "own", transfer(2**255), transfer(50_000, same_prefix_topic)),
        receipt("next", "shared", transfer(600_000)),
    ]
    archive = write_archive(
        tmp_path, evm_blocks=blocks, evm_receipts=responses({"result": receipts})
    )
    (totals,) = JOBS["evm_transfer_totals"](spark, archive).collect()
    assert tuple(totals) == (
        "c",
        "0xtoken",
        2,
        str(2**255 + 600_000),
        "600000",
        str(2**255),
    )
