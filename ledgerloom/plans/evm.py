"""Ingestion jobs for EVM node responses.

All jobs apply the same deduplication rules. Blocks keep the first valid response per hash, so
competing blocks at the same height are all retained. Receipts keep the latest response per transaction and block.
A block with a missing receipt produces no rows and is recorded in ``held_back`` for retry.
Amounts are exact decimal strings, and ``ts`` is the block timestamp in milliseconds.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerloom.analytics.tokens import (
    filter_fungible_transfer_logs,
    decode_fungible_transfers,
    aggregate_transfer_volume,
)
from ledgerloom.chains import evm
from ledgerloom.chains.blocks import (
    BLOCK_KEY,
    distinct_blocks,
    join_complete_receipts,
    select_canonical_blocks,
)
from ledgerloom.chains.receipt_store import ReceiptStore, build_retry_requests
from ledgerloom.functions.sql import each, project, struct_of, passthrough
from ledgerloom.ingest import IngestJob
from ledgerloom.operators.dedupe import last_per_key
from ledgerloom.run import Run, read_records
from ledgerloom.sinks.files import JSON_LINES
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.documents import DocumentLayout, texts
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.streaming import assembly, deadlines, metrics, transaction_table
from ledgerloom.streaming.increments import Increment, follow
from ledgerloom.streaming.range_table import RangeTable
from ledgerloom.streaming.replay import replay_raw

_POSITION_COLUMNS = ["chain", "block_hash", "transaction_index", "block_number", "ts"]
_RESPONSE_TABLES = ["evm_blocks", "evm_receipts"]
_PAYMENT_COLUMNS = ["hash", "from_address", "to_address", "value"]
# Target bytes of stored responses per output bucket, and Spark's maximum bucket count.
_BYTES_PER_BUCKET = 256 << 20
_MAX_BUCKETS = 100_000


def read_transactions_with_receipts(
    run: Run,
    block_layout: DocumentLayout,
    receipt_layout: DocumentLayout = evm.RECEIPTS,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the transactions of complete blocks joined with their receipts. ``evm.BLOCKS`` adds the block header."""
    blocks, receipts = run.records_of(block_layout, receipt_layout)
    transactions = evm.explode_transactions(
        distinct_blocks(blocks),
        with_header=block_layout is evm.BLOCKS,
        keep_empty=keep_empty,
    )
    return join_complete_receipts(run, transactions, receipts)


def _read_event_logs(run: Run, receipt_layout: DocumentLayout) -> DataFrame:
    return evm.logs(
        read_transactions_with_receipts(
            run, evm.BLOCK_TRANSACTION_HASHES, receipt_layout
        )
    )


def evm_block_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the EVM blocks table from single or batched responses.

    One row per chain and hash, with the decoded header and the transaction count.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "blocks", evm.headers(distinct_blocks(run.records(evm.BLOCK_HEADERS)))
        )


def evm_transaction_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the EVM transactions table, including the execution result and logs from each receipt.

    One row per block and transaction index, so a transaction in two competing blocks appears twice.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions",
            evm.transactions(
                read_transactions_with_receipts(run, evm.BLOCK_TRANSACTIONS)
            ),
        )


def evm_fat_tx_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    simulation: str | None = None,
) -> DataFrame:
    """Write denormalised EVM transactions, each with its receipt, logs and block header.

    Downstream consumers need no joins. ``simulation`` tags the rows as coming from a simulated run.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions",
            evm.fat_transactions(
                read_transactions_with_receipts(run, evm.BLOCKS), simulation
            ),
        )


def evm_log_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the EVM event logs table.

    One row per log in a receipt, whether or not its transaction succeeded.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("logs", _read_event_logs(run, evm.RECEIPTS))


def evm_transfer_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table of fungible token and NFT transfers.

    One row per Transfer log with both a sender and a recipient. ``value`` is the amount or the NFT's
    token ID, at full precision (up to 256 bits).
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transfers", evm.transfers(_read_event_logs(run, evm.RECEIPT_TRANSFERS))
        )


def evm_transfer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the exact transfer volume of each fungible token from raw node responses.

    One row per chain and token with the count, sum, minimum and maximum of its standard transfers: those
    with the full Transfer signature, a sender, a recipient and one data word. Among competing blocks, only
    the last to appear is used, and transactions are deduplicated to their most recently mined occurrence.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        blocks, receipts = run.records_of(
            evm.BLOCK_TRANSACTION_HASHES, evm.RECEIPT_TRANSFERS
        )
        with_receipts = join_complete_receipts(
            run,
            evm.explode_transactions(select_canonical_blocks(distinct_blocks(blocks))),
            receipts,
        )
        order_columns = ["block_number", "transaction_index"]
        candidates = project(
            with_receipts,
            "chain",
            "hash",
            *order_columns,
            logs=filter_fungible_transfer_logs("receipt.logs"),
        )
        transfers = decode_fungible_transfers(
            last_per_key(candidates, ["chain", "hash"], order_columns)
        )
        return run.write("totals", aggregate_transfer_volume(transfers))


def evm_export_tx_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export denormalised transactions as JSON Lines for the statistics job.

    An empty block produces one placeholder row with an empty hash, so that it is still counted. Each line
    nests the block header. Returns the export read back, with the main header fields flattened into columns.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        with_receipts = read_transactions_with_receipts(
            run, evm.BLOCKS, keep_empty=True
        )
        exported = run.write(
            "transactions", evm.export_in_order(with_receipts), JSON_LINES
        )
    log_struct = struct_of(
        log_index="log.index",
        address="log.address",
        data="log.data",
        topics="log.topics",
    )
    return project(
        exported,
        "chain",
        "block.hash AS block_hash",
        "transaction_index",
        "hash",
        "nonce",
        "from_address",
        "to_address",
        "value",
        "gas",
        "gas_price",
        "input",
        "max_fee_per_gas",
        "max_priority_fee_per_gas",
        "receipt_cumulative_gas_used",
        "receipt_gas_used",
        "receipt_contract_address",
        "receipt_status",
        "receipt_effective_gas_price",
        block_number="block.number",
        block_timestamp="block.timestamp",
        block_miner="block.miner",
        block_transaction_count="block.transaction_count",
        logs=each("logs", "log", log_struct),
    )


def evm_tx_without_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write EVM transactions with synthetic receipts, for chains where receipt fetching cannot keep up.

    No block waits for receipts. Each transaction is assumed to have succeeded, used all its gas and emitted no logs.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        transactions = evm.explode_transactions(
            distinct_blocks(run.records(evm.BLOCK_TRANSACTIONS))
        )
        written = run.write(
            "transactions", evm.transactions(evm.with_synthetic_receipts(transactions))
        )
    receipt_columns = [
        "gas_used",
        "cumulative_gas_used",
        "effective_gas_price",
        "contract_address",
    ]
    return written.selectExpr(
        *_POSITION_COLUMNS,
        *_PAYMENT_COLUMNS,
        "gas",
        "gas_price",
        "status",
        "size(logs) AS log_count",
        *receipt_columns,
    )


def evm_block_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each EVM block's transactions, receipts and logs, and flag whether it is complete.

    One row per block, including empty and incomplete blocks.
    """
    archive = Archive(spark, data_dir)
    blocks = distinct_blocks(
        read_records(archive, evm.build_block_layout(texts("hash input")))
    )
    return evm.compute_block_metrics(
        blocks, read_records(archive, evm.RECEIPT_LOG_COUNTS)
    )


def evm_multi_entity_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write blocks, denormalised transactions, logs and transfers in one run that parses its input once.

    Returns the record count and block range written per table and chain.
    Use :class:`ledgerloom.ingest.IngestJob` for other combinations of entities, feeds and outputs.
    """
    job = IngestJob(["block", "tx", "event", "token"])
    run_dir = job.run(spark, Archive(spark, data_dir), out_dir)

    def read_block_numbers(entity: str) -> DataFrame:
        column = "number" if entity == "block" else "block_number"
        return (
            spark.read.schema(f"chain string, {column} bigint")
            .parquet(f"{run_dir}/{entity}")
            .toDF("chain", "number")
        )

    written = union_with_source_tag(
        {entity.name: read_block_numbers(entity.name) for entity in job.resolved},
        "entity",
    )
    return written.groupBy("entity", "chain").agg(
        count("*").alias("records"),
        F.min("number").alias("first_block"),
        F.max("number").alias("last_block"),
    )


def evm_resumable_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_increments: int = 2,
) -> DataFrame:
    """Stream blocks and receipts into a transaction table, tracking progress with a persisted cursor.

    A block stays pending until all its receipts have arrived, then is written exactly once.
    The stream stops and resumes between increments. Returns one row per block with what is still
    missing, its row count in the table, and its chain's cursor.
    """

    def append_complete_blocks(increment: Increment, _: DataFrame) -> None:
        assembled = assembly.EVM_ASSEMBLER.admit(
            increment, *increment.records_of(evm.BLOCK_TRANSACTIONS, evm.RECEIPTS)
        )
        increment.start_writing("transactions", evm.transactions(assembled.settled()))

    tables = replay_raw(
        Archive(spark, data_dir),
        _RESPONSE_TABLES,
        append_complete_blocks,
        out_dir,
        min_increments=min_increments,
    )
    return assembly.progress_report(tables, "transactions")


def evm_gated_entity_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_increments: int = 2,
) -> DataFrame:
    """Stream all five receipt-dependent entities, buffering each block until all its receipts have arrived.

    Each entity's full records go to its own table, exactly once per block regardless of arrival order or
    restarts. This job keeps the first receipt per transaction. Returns a summary row for each written record.
    """
    transaction_columns = {"address": "to_address", "status": "status"}
    export_columns = {
        "block_hash": "block.hash",
        "block_number": "block.number",
        "status": "receipt_status",
    }
    columns_by_entity = {
        "transaction": transaction_columns,
        "tx": transaction_columns,
        "tx.export": transaction_columns | export_columns,
        "log": {"log_index": "log_index", "address": "address"},
        "transfer": {"log_index": "log_index", "address": "token_address"},
    }
    job = IngestJob(list(columns_by_entity))
    common_columns = passthrough(*BLOCK_KEY, "block_number", "hash")
    tables = replay_raw(
        Archive(spark, data_dir),
        _RESPONSE_TABLES,
        job.step,
        out_dir,
        min_increments=min_increments,
    )
    summaries = {
        entity: project(tables.appended(entity), **common_columns | columns)
        for entity, columns in columns_by_entity.items()
    }
    return union_with_source_tag(summaries, "entity").select(
        "entity", *common_columns, "log_index", "address", "status"
    )


def evm_reorg_aware_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depth: int = 10,
    blocks_per_range: int = RangeTable.blocks_per_range,
    min_increments: int = 3,
) -> DataFrame:
    """Stream blocks and receipts into a transaction table, retracting the rows of blocks displaced by a reorg.

    The last ``depth`` blocks are tracked per chain. A block's transactions are stored while it is canonical and has
    all its receipts, and are restored if it becomes canonical again. Only affected ranges of ``blocks_per_range`` blocks
    are rewritten. Returns one row per block: the reorgs it caused, whether it is canonical, and what is stored for it.
    """
    table = RangeTable("transactions", blocks_per_range)
    step = partial(transaction_table.ingest_through_reorgs, depth=depth, table=table)
    tables = replay_raw(
        Archive(spark, data_dir),
        _RESPONSE_TABLES,
        step,
        out_dir,
        min_increments=min_increments,
    )
    return transaction_table.read_stored_blocks(tables, table)


def evm_ingest_round_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows_per_round: int | None = None,
) -> DataFrame:
    """Stream blocks and receipts into a transaction table, recording input, output and pending counts per increment.

    Each increment reads the next ``rows_per_round`` rows from both tables, by default a quarter of each. Metrics are
    observed during ingestion and appended to a table on completion. Returns one row per increment and chain.
    """
    archive = Archive(spark, data_dir)
    batch_sizes = {
        name: rows_per_round or max(1, math.ceil(archive.table(name).count() / 4))
        for name in _RESPONSE_TABLES
    }
    tables = replay_raw(
        archive,
        _RESPONSE_TABLES,
        metrics.ingest_and_count,
        out_dir,
        rows_per_increment=batch_sizes,
    )
    return tables.appended(metrics.METRICS)


def evm_receipt_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Store transactions and receipts as bucketed tables and reconcile them to find missing data.

    One row per chain, block and hash in either table. Retry requests for missing receipts and blocks go to ``ask_again``.
    Later runs :meth:`~ledgerloom.chains.receipt_store.ReceiptStore.open` the tables and join them without a shuffle.
    """
    estimated_buckets = math.ceil(
        sum(map(Archive(spark, data_dir).size, _RESPONSE_TABLES)) / _BYTES_PER_BUCKET
    )
    with Run.over_archive(spark, data_dir, out_dir) as run:
        ReceiptStore.write(
            run,
            buckets
            or min(
                max(estimated_buckets, spark.sparkContext.defaultParallelism),
                _MAX_BUCKETS,
            ),
        )
    reconciled = ReceiptStore.open(spark, run.folder).reconciled()
    run.write("ask_again", build_retry_requests(reconciled))
    return reconciled


def evm_head_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a block row for every new-head notification that a node pushes.

    Repeated notifications are not deduplicated. Subscription acknowledgements are skipped.
    """

    def append_heads(increment: Increment, _: DataFrame) -> None:
        increment.start_writing(
            "blocks", evm.headers(increment.records(evm.HEADS), "seq")
        )

    frames = (
        Archive(spark, data_dir).as_streams().raw("ws_frames").where("kind = 'head'")
    )
    return follow(frames, append_heads, out_dir).appended("blocks")


def evm_head_block_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each announced head with its block's transactions as a nested array.

    One row per distinct head. It is ``complete`` if the block and all its receipts have arrived;
    otherwise its transactions array is empty.
    """
    payment_layout = evm.build_block_layout(texts("hash from to value"))
    with Run.over_archive(spark, data_dir, out_dir) as run:
        heads, blocks, receipts = run.records_of(
            evm.HEADS, payment_layout, evm.RECEIPT_OUTCOMES
        )
        transaction_fields = [*_PAYMENT_COLUMNS, "gas_used", "status"]
        enriched_heads = evm.heads_with_transactions(
            distinct_blocks(heads),
            distinct_blocks(blocks),
            receipts,
            transaction_fields,
        )
        written = run.write("blocks", enriched_heads)
    head_columns = ["chain", "hash", "number", "parent_hash", "ts"]
    return written.select(
        *head_columns, "complete", "transaction_count", "transactions"
    )


def evm_head_transaction_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_increments: int = 1,
) -> DataFrame:
    """Append the transactions of each announced head once its block and all its receipts have arrived.

    The three inputs may arrive in any order and with any delay. This job keeps the first receipt per transaction.
    """

    def append_head_transactions(increment: Increment, _: DataFrame) -> None:
        inputs = increment.records_of(
            evm.BLOCK_TRANSACTIONS, evm.RECEIPTS, evm.HEADS.only()
        )
        increment.start_writing(
            "transactions",
            evm.transactions(
                assembly.ANNOUNCED_ASSEMBLER.admit(increment, *inputs).settled()
            ),
        )

    archive = Archive(spark, data_dir)
    tables = replay_raw(
        archive,
        ["ws_frames", *_RESPONSE_TABLES],
        append_head_transactions,
        out_dir,
        min_increments=min_increments,
    )
    return tables.appended("transactions").select(
        *_POSITION_COLUMNS, *_PAYMENT_COLUMNS, "gas_used", "status"
    )


def evm_head_deadline_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deadline_ms: int = 60_000,
    min_increments: int = 2,
) -> DataFrame:
    """Monitor whether each announced head's block arrives within a deadline, and report timed-out heads for retry.

    A head is written to ``unanswered_heads`` once both feeds have passed its deadline, or the archive ends. The
    maximum lateness of the archive's out-of-order blocks is measured first, so that no head times out prematurely.
    One row per distinct head: whether it was ``answered`` and the latency, which is negative if the block came first.
    """
    archive = Archive(spark, data_dir)
    table_names = ["ws_frames", "evm_blocks"]
    step = partial(
        deadlines.watch_deadlines,
        deadline_ms=deadline_ms,
        lateness_ms=deadlines.measure_max_lateness(archive.table("evm_blocks")),
        last_seq=union_with_source_tag(
            {name: archive.table(name) for name in table_names}
        )
        .agg(F.max("seq"))
        .first()[0],
    )
    return deadlines.head_answers(
        replay_raw(archive, table_names, step, out_dir, min_increments=min_increments)
    )
