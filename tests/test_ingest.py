"""Tests for IngestJob and the CLI."""

import json
import os
import time
from dataclasses import dataclass, field
from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.catalog import JOBS
from ledgerloom.chains.blocks import MissingReceiptsError
from ledgerloom.entities import ALIASES, IngestOptions, find_entity
from ledgerloom.ingest import IngestJob
from ledgerloom.rules import stock
from ledgerloom.rules.files import RuleFile
from ledgerloom.sinks.outputs import ConsoleOutput, NoopOutput, LakeFileOutput
from ledgerloom.sources import lake
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.feeds import RowFeed, union_with_source_tag, read_text_feed
from ledgerloom.streaming.increments import Tables, follow, run_planned_increments
from tests.comparison import assert_same_rows, expected_rows


@dataclass(frozen=True)
class CountingOutput:
    """An output that counts each table's rows with a non-null key and timestamp."""

    counts: dict = field(default_factory=dict)

    def write(self, run, table):
        self.counts[table.name] = (
            table.rows.selectExpr(table.key, table.time)
            .toDF("key", "time")
            .dropna()
            .count()
        )


def test_console_output_prints_all_rows(spark, sample_archive, capsys):
    IngestJob(["block"], ConsoleOutput()).run(spark, Archive(spark, sample_archive))
    printed_hashes = [
        json.loads(line)["hash"] for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(printed_hashes) == sorted(
        block["hash"] for block in expected_rows(sample_archive, "evm_block_ingest")
    )


def test_limit_stops_stream_without_data_loss(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    for index in range(3):
        (tmp_path / "inbox" / str(index)).write_text(
            f"t,f,o,5,h,{2 * index},1,2\nt,f,o,5,h,{2 * index + 1},1,2\n"
        )
    lines_df = spark.readStream.option("maxFilesPerTrigger", 1).text(
        f"{tmp_path}/inbox"
    )
    stream_df = lines_df.selectExpr(
        "0L AS seq", "timestamp(0) AS received_at", "'c' AS chain", "value AS body"
    )
    for limit, expected_count in ((1, 2), (100, 6)):
        rows = (
            follow(stream_df, IngestJob(["transfer.etl"], limit=limit).step, folder)
            .appended("transfer.etl")
            .collect()
        )
        assert len(rows) == len({row.log_index for row in rows}) == expected_count


def test_resolves_aliases_and_rejects_unknown_entities():
    assert all(find_entity(alias).name == name for alias, name in ALIASES.items())
    assert [
        entity.name for entity in IngestJob(["event", "log", "token"]).resolved
    ] == ["log", "transfer"]
    with pytest.raises(ValueError, match="unknown entity 'receipt'"):
        IngestJob(["block", "receipt"])


def test_strict_mode_fails_on_missing_receipts(spark, odd_archive):
    with pytest.raises(MissingReceiptsError, match="held_back"):
        IngestJob(["log"], options=IngestOptions(strict=True)).run(
            spark, Archive(spark, odd_archive)
        )


def test_supports_per_entity_feeds_and_outputs(
    spark, sample_archive, tmp_path, folder, capsys
):
    (tmp_path / "transfers.csv").write_text("0xtoken,0xfrom,0xto,5,0xhash,0,1,2\n")
    transfer_feed = RowFeed(read_text_feed(spark, f"{tmp_path}/transfers.csv", "c"))
    job = IngestJob(
        ["block", "token.etl", "log.etl"],
        outputs={"transfer.etl": ConsoleOutput(), "event.etl": NoopOutput()},
    )
    job.run(
        spark,
        Archive(spark, sample_archive),
        folder,
        feeds={"token.etl": transfer_feed},
    )
    assert "0xtoken" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(f"{folder}/block"),
        expected_rows(sample_archive, "evm_block_ingest"),
    )
    assert not (tmp_path / "out" / "log.etl").exists()


def test_csv_output_rejects_values_containing_delimiters(spark):
    columns = "chain, ts, block_number, token_address, from_address, to_address, value, hash, log_index".split(
        ", "
    )
    df = spark.createDataFrame(
        [("c", 1, 2, token, "f", "o", "5", "h", 0) for token in ("t", "a,b", "a\nb")],
        columns,
    )
    rows = lake.to_lines(df, lake.TRANSFERS, csv=True).collect()
    assert [row.reason for row in rows] == [None, "no_csv_form:con", "no_csv_form:con"]
    assert (rows[0].line, json.loads(rows[2].line)["con"]) == (
        "1,2,t,f,o,5,h,0",
        "a\nb",
    )


def test_ingested_tx_feed_is_valid_input_for_downstream_jobs(
    spark, sample_archive, folder
):
    JOBS["evm_ingest_stock_alerts"](spark, sample_archive, folder)
    feed_df = spark.read.parquet(f"{folder}/tx_feed.parquet")
    expected = expected_rows(sample_archive, "evm_export_tx_ingest")
    assert feed_df.dtypes == Archive(spark, sample_archive).table("tx_feed").dtypes
    assert sorted(row.seq for row in feed_df.select("seq").collect()) == list(
        range(len(expected))
    )
    assert_same_rows(
        feed_df.select(
            "chain", "block_hash", "hash", "transaction_index", "receipt_status"
        ),
        expected,
    )
    assert not JOBS["miner_fee_revenue"](spark, folder).isEmpty()


def test_rules_run_on_selected_transactions_without_receipts(
    spark, sample_archive, folder
):
    transactions = expected_rows(sample_archive, "evm_tx_without_receipts")
    block_number = transactions[0]["block_number"]
    options = IngestOptions(
        first_block=block_number,
        last_block=block_number,
        receipts=False,
        simulation="rehearsal",
    )
    job = IngestJob(
        ["tx"], options=options, address_format="upper", rules=[stock.transfer_line()]
    )
    job.run(spark, Archive(spark, sample_archive), folder)
    assert {row.simulation for row in spark.read.parquet(f"{folder}/tx").collect()} == {
        "rehearsal"
    }
    events = spark.read.parquet(f"{folder}/tx_alerts").collect()
    assert {event.tx_hash for event in events} == {
        tx["hash"] for tx in transactions if tx["block_number"] == block_number
    }
    assert len({event.event_id for event in events}) == len(events)
    assert all(
        ": 1: (0X" in event.metadata["output"] and event.severity == 0.15
        for event in events
    )


def test_cli_lists_and_runs_jobs(spark, odd_archive, folder, capsys):
    cli.main(["list"])
    assert "block_gap_report" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "top_recipients_daily",
            "--archive",
            odd_archive,
            "--out",
            folder,
            "--set",
            "places=1",
        ]
    )
    top_recipients = [
        row
        for row in expected_rows(odd_archive, "top_recipients_daily")
        if row["place"] == 1
    ]
    assert_same_rows(spark.read.parquet(f"{folder}/result"), top_recipients)
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "top_recipients_daily", "--archive", odd_archive, "--set", "lag=1"]
        )
    assert "has no parameter 'lag'" in capsys.readouterr().err


def test_cli_exports_transactions_and_computes_stats(spark, sample_archive, folder):
    export_args = [
        "-e",
        "tx.export",
        "-f",
        f"archive:{sample_archive}",
        "--format",
        "json",
    ]
    cli.main(["ingest", *export_args, "--work", f"{folder}/export"])
    stats_args = [
        "stats",
        "--feed",
        f"all={folder}/export/tx.export",
        "--work",
        f"{folder}/stats",
        "-o",
        folder,
    ]
    cli.main(stats_args)
    expected = expected_rows(sample_archive, "evm_export_tx_ingest")
    counters = Tables(spark, f"{folder}/stats").latest("counters").first()
    assert counters.total_tx == sum(tx["hash"] != "" for tx in expected)
    assert counters.total_blocks == len({tx["block_number"] for tx in expected})

    # An interval is only published once a later record advances the chain's time past it.
    later_file = Path(folder, "export", "tx.export", "later.json")
    later_file.write_text('{"hash":"","block":{"number":1}}')
    os.utime(later_file, (time.time() + 60,) * 2)
    cli.main(stats_args)
    record = (
        spark.read.parquet(f"{folder}/statistics")
        .orderBy("interval_ms", ascending=False)
        .first()
    )
    assert (record.key, record.total_blocks) == (
        f"all-{record.interval_ms}",
        counters.total_blocks,
    )


def test_text_file_stream_reloads_changed_rules(
    spark, tmp_path, folder, wait_for_increment
):
    input_dir = tmp_path / "inbox"
    rules_path = tmp_path / "rules.json"
    input_dir.mkdir()
    rules_path.touch()
    job = IngestJob(
        ["transfer.etl"],
        NoopOutput(),
        rules=RuleFile(spark, str(rules_path)),
        envelope=None,
    )
    (query,) = job.start(
        read_text_feed(spark, str(input_dir), "c", streaming=True),
        folder,
        every="50 milliseconds",
    )
    try:
        for increment_id, rule_id in enumerate(["first", "second"]):
            rules_path.write_text(
                json.dumps(
                    {"rule_id": rule_id, "fields": {"tx_hash": "transaction_hash"}}
                )
            )
            (tmp_path / "draft").write_text(
                f"0xtoken,0xfrom,0xto,5,0x{rule_id},0,1,2\n"
            )
            (tmp_path / "draft").rename(input_dir / rule_id)
            wait_for_increment(query, increment_id)
    finally:
        query.stop()
    alerts_df = (
        Tables(spark, folder)
        .appended("transfer.etl_alerts")
        .select("rule_id", "tx_hash")
    )
    assert sorted(map(tuple, alerts_df.collect())) == [
        ("first", "0xfirst"),
        ("second", "0xsecond"),
    ]


def test_streamed_head_waits_for_receipts_and_is_written_once(
    spark, sample_archive, folder
):
    archive = Archive(spark, sample_archive)
    entity = "ws.block_transaction"
    tables_per_increment = [("ws_frames", "evm_blocks"), ("evm_receipts", "ws_frames")]
    increments = [
        union_with_source_tag({table: archive.raw(table) for table in tables})
        for tables in tables_per_increment
    ]
    streamed_df = run_planned_increments(
        spark, len(increments), increments.__getitem__, IngestJob([entity]).step, folder
    ).appended(entity)

    batch_df = spark.read.parquet(
        f"{IngestJob([entity]).run(spark, archive)}/{entity}"
    ).where("complete")
    columns = [
        "chain",
        "hash",
        "number",
        "complete",
        "transaction_count",
        "transactions.hash AS listed",
    ]
    assert not batch_df.where("transaction_count > 0").isEmpty()
    assert streamed_df.select(*batch_df.columns).dtypes == batch_df.dtypes
    assert sorted(streamed_df.selectExpr(*columns).collect()) == sorted(
        batch_df.selectExpr(*columns).collect()
    )
