"""Ingestion jobs for ICP, Starknet, VeChain, Stellar and Solana.

Blocks are deduplicated to the first valid response, so a duplicate with a newer status is ignored.
Missing or malformed fields become null, and ``ts`` is always in milliseconds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import icp, solana, starknet, stellar, vechain
from ledgerloom.chains.blocks import distinct_blocks, join_complete_receipts
from ledgerloom.run import Run, read_records
from ledgerloom.sinks.outputs import FileOutput
from ledgerloom.sources.archive import Archive
from ledgerloom.storage import new_shared_path
from ledgerloom.streaming.ledgers import LEDGER_KINDS, LedgerIngest
from ledgerloom.streaming.replay import replay_raw
from ledgerloom.streaming.watch import WATCHED_KINDS, LedgerWatcher


def icp_ledger_block_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the blocks table from paginated ICP ledger responses.

    One row per chain and height, even when pages overlap.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "blocks",
            icp.ledger_blocks(run.records(icp.LEDGER_PAGES.only("ts", "parent_hash"))),
        )


def icp_ledger_transaction_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transactions table from paginated ICP ledger responses.

    Each block holds one transaction. Amounts are decimals, since they can overflow a signed 64-bit integer.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions", icp.ledger_transactions(run.records(icp.LEDGER_PAGES))
        )


def icp_rosetta_block_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the blocks table from ICP Rosetta responses, one row per chain and hash."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "blocks",
            icp.rosetta_blocks(distinct_blocks(run.records(icp.ROSETTA_BLOCKS))),
        )


def icp_rosetta_transaction_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each ICP Rosetta transaction with the sender, recipient, amount and fee from its operations.

    Rosetta represents a payment as separate debit, credit and fee operations; the first of each is used.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions",
            icp.rosetta_transactions(distinct_blocks(run.records(icp.ROSETTA_BLOCKS))),
        )


def starknet_block_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Starknet blocks table, one row per chain and hash."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "blocks",
            starknet.headers(distinct_blocks(run.records(starknet.BLOCK_HEADERS))),
        )


def starknet_transaction_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Starknet transactions table, one row per block and transaction index. Receipts are not required."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions",
            starknet.transactions(distinct_blocks(run.records(starknet.BLOCKS))),
        )


def starknet_fat_tx_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write Starknet transactions enriched with the fee paid, status, events and block header.

    A block with a missing receipt produces no rows and is recorded in ``held_back``. The returned
    DataFrame omits the header.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        blocks, receipts = run.records_of(starknet.BLOCKS, starknet.RECEIPTS)
        with_receipts = join_complete_receipts(
            run, starknet.listed_transactions(distinct_blocks(blocks)), receipts
        )
        return run.write(
            "transactions", starknet.enrich_transactions(with_receipts)
        ).drop("block")


def vechain_block_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the VeChain blocks table with clause counts.

    The count comes from the expanded block and is null if that response has not arrived.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        blocks, clause_counts = run.records_of(vechain.BLOCKS, vechain.CLAUSE_COUNTS)
        return run.write(
            "blocks",
            vechain.headers(distinct_blocks(blocks), distinct_blocks(clause_counts)),
        )


def vechain_clause_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row for each clause of every VeChain transaction.

    Each clause is a separate payment or call, making it the equivalent of a transaction on other chains.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "clauses",
            vechain.clauses(distinct_blocks(run.records(vechain.EXPANDED_BLOCKS))),
        )


def vechain_fat_tx_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write VeChain clauses enriched with gas payer, reward, status and emitted events.

    Transaction-level values are repeated on every clause, but each event belongs to only one clause.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "clauses",
            vechain.fat_clauses(distinct_blocks(run.records(vechain.EXPANDED_BLOCKS))),
        )


def stellar_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Stellar ledgers table with transaction and operation counts.

    Counts come from the distinct transactions in the received pages, not from the ledger's declared totals.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        ledgers, pages = run.records_of(
            stellar.LEDGERS, stellar.PAGES.only("operation_count")
        )
        return run.write("ledgers", stellar.ledgers(ledgers, pages))


def stellar_transaction_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Stellar transactions table from all pages of every ledger.

    Transactions are indexed within each ledger in arrival order. Pages with no matching ledger produce no rows.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        ledgers, pages = run.records_of(stellar.LEDGERS, stellar.PAGES)
        return run.write("transactions", stellar.transactions(ledgers, pages))


def stellar_result_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode fee, result code and operations from the binary result of each Stellar transaction.

    One row per chain and transaction; ``decoded`` is false if the result is malformed or truncated.
    """
    return stellar.result_headers(read_records(Archive(spark, data_dir), stellar.PAGES))


def solana_block_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Solana blocks table, one row per chain and hash. Skipped slots produce no rows."""
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "blocks", solana.headers(distinct_blocks(run.records(solana.BLOCK_HEADERS)))
        )


def solana_transaction_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row for each signature of every Solana transaction, indexed within the block.

    ``status`` is ``Ok`` or the transaction's error as JSON.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write(
            "transactions",
            solana.transactions(distinct_blocks(run.records(solana.BLOCKS))),
        )


def multi_ledger_resumable_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kinds: Sequence[str] = tuple(LEDGER_KINDS),
    feeds: Mapping[str, str] | None = None,
    outputs: Mapping[str, str] | None = None,
    min_increments: int = 2,
) -> DataFrame:
    """Stream the transactions of all six non-EVM families into one table per kind, with persisted cursors.

    A kind with its own archive in ``feeds`` runs separately under ``<kind>.feed``, and ``outputs`` overrides the
    output directory per kind. The stream stops and resumes between increments. Returns one row per block: whether
    it is awaiting receipts, its record count in its table, and the cursor for its kind and chain.
    """
    run_dir, feeds = out_dir or new_shared_path(spark, "run"), feeds or {}
    base_job = LedgerIngest(
        kinds, {kind: FileOutput(path) for kind, path in (outputs or {}).items()}
    )
    stream_configs = [
        ([kind], feeds[kind], f"{run_dir}/{kind}.feed")
        for kind in kinds
        if kind in feeds
    ]
    if default_feed_kinds := [kind for kind in kinds if kind not in feeds]:
        stream_configs.append((default_feed_kinds, data_dir, run_dir))
    reports = []
    for stream_kinds, source_dir, work_dir in stream_configs:
        job = replace(base_job, kinds=stream_kinds)
        tables = replay_raw(
            Archive(spark, source_dir),
            job.sources,
            job.step,
            work_dir,
            min_increments=min_increments,
        )
        reports.append(job.report(tables))
    return reduce(DataFrame.union, reports)


def multi_ledger_follow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kinds: Sequence[str] = tuple(WATCHED_KINDS),
    depth: int = 10,
    min_increments: int = 1,
) -> DataFrame:
    """Stream chains of all seven ledger families, storing their transactions and detecting reorgs.

    Archived responses are replayed in arrival order. Each block is compared with the last ``depth`` blocks of its
    kind and chain. Returns one row per block: how many times it was received, how many blocks it displaced, whether
    it is still canonical, and its record count in its kind's table. A block awaiting receipts has no records.
    """
    job = LedgerWatcher(kinds, depth)
    tables = replay_raw(
        Archive(spark, data_dir),
        job.sources,
        job.step,
        out_dir,
        min_increments=min_increments,
    )
    return job.report(tables)
