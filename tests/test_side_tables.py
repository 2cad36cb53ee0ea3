"""Tests for job side outputs and configuration options."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgerloom.catalog import JOBS
from ledgerloom.operators.response_audit import UnusableResponse
from ledgerloom.storage import new_shared_path, get_shared_dir
from tests.comparison import assert_same_rows, expected_rows
from tests.made_up import START_TIME, write_archive


def build_raw_rows(column, payloads, **common_fields):
    return [
        {"seq": seq, "received_at": START_TIME, "chain": "c", column: payload}
        | common_fields
        for seq, payload in enumerate(payloads)
    ]


def read_quarantine_reasons(spark, output_dir):
    return [
        row.reason
        for row in spark.read.parquet(f"{output_dir}/quarantine")
        .orderBy("seq")
        .collect()
    ]


def test_invalid_responses_are_quarantined_with_reason(spark, tmp_path, folder):
    # Synthetic responses; only the first is valid.
    valid_body = '{"result":{"number":"0x1","hash":"0xa","timestamp":"0x2"}}'
    bodies = [
        valid_body,
        None,
        valid_body[:-1],
        '{"error":{"code":1}}',
        '{"result":null}',
        valid_body.replace("0x1", "one"),
    ]
    archive = write_archive(tmp_path, evm_blocks=build_raw_rows("body", bodies))
    assert JOBS["evm_block_ingest"](spark, archive, folder).count() == 1
    assert read_quarantine_reasons(spark, folder) == [
        "empty",
        "broken",
        "error",
        "no_result",
        "invalid",
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        JOBS["evm_block_ingest"](spark, archive, folder)
    with pytest.raises(UnusableResponse):
        JOBS["rpc_response_audit"](spark, archive, strict=True)


def test_block_with_only_tx_hashes_is_counted_and_held_back(spark, tmp_path, folder):
    body = '{"result":{"number":"0x1","hash":"0xa","timestamp":"0x2","transactions":[ "0xb", "0xc"],"miner":"0xd"}}'
    archive = write_archive(tmp_path, evm_blocks=build_raw_rows("body", [body]))
    block = JOBS["evm_block_ingest"](spark, archive).first()
    assert (block.transaction_count, block.miner) == (2, "0xd")
    assert JOBS["evm_export_tx_ingest"](spark, archive, folder).isEmpty()
    assert spark.read.parquet(f"{folder}/held_back").first().missing_receipts == 2


def test_quarantines_invalid_lines_but_skips_headers_and_blank_lines(
    spark, tmp_path, folder
):
    # Synthetic input: a header, a blank line, a valid line and three intentionally corrupted lines.
    lines = [
        "token_address,from_address",
        "",
        "t,f,o,5,h,0,1,2\r",
        "t,f,o,five,h,0,1,2",
        "t,f,o",
        '{"value":5}',
    ]
    archive = write_archive(
        tmp_path, export_lines=build_raw_rows("line", lines, feed="transfer.etl")
    )
    assert JOBS["etl_transfer_import"](spark, archive, folder).count() == 1
    assert read_quarantine_reasons(spark, folder) == [
        "bad_field:value",
        "malformed",
        "bad_field:token_address",
    ]


def test_acknowledgements_are_not_quarantined(spark, tmp_path, folder):
    # Synthetic frames: an acknowledgement, a notification and a truncated frame.
    frames = ['{"result":"0x9"}', '{"params":{"result":"0xa"}}', '{"params":']
    archive = write_archive(
        tmp_path, ws_frames=build_raw_rows("body", frames, kind="pending")
    )
    assert JOBS["mempool_hash_stream"](spark, archive, folder).count() == 1
    assert read_quarantine_reasons(spark, folder) == ["broken"]


def test_replay_from_file_reports_held_back_blocks(
    spark, odd_archive, tmp_path, folder
):
    hashes_path = tmp_path / "hashes"
    hashes_path.write_text("0xB2, 0xc3\n0xunknown\n")
    replayed_df = JOBS["replay_transactions"](
        spark, odd_archive, folder, transactions=f"@{hashes_path}", chain="alpha"
    )
    expected_txs, requested_txs = (
        [
            tx
            for tx in expected_rows(odd_archive, job)
            if tx["chain"] == "alpha" and tx["hash"] in ("0xb2", "0xc3")
        ]
        for job in ("evm_transaction_ingest", "evm_tx_without_receipts")
    )
    assert_same_rows(replayed_df.select("block_hash", "hash"), expected_txs)
    required_blocks = {("alpha", tx["block_hash"]) for tx in requested_txs}
    blocks = expected_rows(odd_archive, "evm_resumable_ingest")
    incomplete_blocks = [
        row
        for row in blocks
        if row["missing_receipts"]
        and (row["chain"], row["block_hash"]) in required_blocks
    ]
    assert expected_txs and incomplete_blocks
    assert_same_rows(spark.read.parquet(f"{folder}/held_back"), incomplete_blocks)


def test_malformed_block_list_entries_are_reported(spark, odd_archive, folder):
    JOBS["block_list_select"](
        spark, odd_archive, folder, chain="alpha", blocks="3, 0x1F,seven", skip="0xb1"
    )
    assert [
        row.entry
        for row in spark.read.parquet(f"{folder}/ill_formed_entries").collect()
    ] == ["seven"]


def test_block_list_is_written_in_order_and_unknown_hashes_are_reported(
    finely_cut, odd_archive, folder
):
    job_kwargs = {"chain": "alpha", "transactions": "0xa1,0xB2,seven"}
    blocks_df = JOBS["blocks_of_transactions"](
        finely_cut, odd_archive, folder, **job_kwargs
    )
    csv_text = "".join(
        path.read_text()
        for path in sorted(Path(folder, "block_list", "chain=alpha").glob("*.csv"))
    )
    assert (
        csv_text.split()
        == [
            str(row.block_number)
            for row in blocks_df.orderBy("list_position").collect()
        ]
        != []
    )
    assert [
        row.entry for row in finely_cut.read.parquet(f"{folder}/not_found").collect()
    ] == ["seven"]


def test_trace_at_max_evm_call_depth_is_flattened_and_stored_intact(
    spark, tmp_path, folder
):
    # Synthetic trace whose innermost error is an unpaired surrogate.
    body = (
        '{"result":' + '{"calls":[' * 1025 + r'{"error":"\ud83d"}' + "]}" * 1025 + "}"
    )
    lookups = build_raw_rows("body", [body], kind="calls", tx_hash="0xa")
    frames = build_raw_rows("body", ['{"params":{"result":"0xa"}}'], kind="pending")
    archive = write_archive(tmp_path, pending_lookups=lookups, ws_frames=frames)
    calls_df = JOBS["trace_call_flatten"](spark, archive).select("depth", "rolled_back")
    assert sorted(map(tuple, calls_df.collect())) == [
        (depth, depth == 1025) for depth in range(1026)
    ]
    JOBS["mempool_trace_attach"](spark, archive, folder)
    assert spark.read.parquet(f"{folder}/pending").first().call_trace.response == body


def test_deeply_nested_trace_is_flattened_without_stack_overflow(spark, tmp_path):
    # Synthetic trace nested far beyond the EVM call depth limit.
    body = '{"result":' + '{"calls":[' * 10_000 + "{}" + "]}" * 10_000 + "}"
    archive = write_archive(
        tmp_path,
        pending_lookups=build_raw_rows("body", [body], kind="calls", tx_hash="0xa"),
    )
    assert sorted(
        row.depth
        for row in JOBS["trace_call_flatten"](spark, archive).select("depth").collect()
    ) == [*range(10_001)]


def test_audit_file_has_one_line_per_reorg(spark, odd_archive, folder):
    displaced_df = JOBS["reorg_displaced_blocks"](spark, odd_archive, folder, depth=5)
    assert_same_rows(
        displaced_df, expected_rows(odd_archive, "reorg_displaced_blocks", depth=5)
    )
    schema = "ts long, block_number long, block_hash string, tx_count int, chain string"
    audit_df = spark.read.csv(f"{folder}/audit", schema)
    reorgs = [
        head
        for head in expected_rows(odd_archive, "reorg_detect_stream", depth=5)
        if head["displaced"]
    ]
    assert_same_rows(audit_df.drop("ts", "chain"), reorgs)


def test_hourly_export_respects_rows_per_file_and_is_idempotent(
    spark, odd_archive, folder
):
    for _ in range(2):
        summary_df = JOBS["hourly_folder_export"](
            spark, odd_archive, folder, rows_per_file=7
        )
    assert_same_rows(
        summary_df.drop("file_count"),
        expected_rows(odd_archive, "hourly_folder_export"),
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    ]
    assert max(row_counts) == 7
    assert len(row_counts) == sum(row.file_count for row in summary_df.collect())


def test_intermediate_results_use_session_checkpoint_dir(spark):
    assert new_shared_path(spark, "scratch").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
