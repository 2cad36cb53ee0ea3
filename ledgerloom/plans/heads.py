"""Jobs that handle forks, reorgs and block gaps, mostly based on the log of announced chain heads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import finality, forks, gaps, reorg
from ledgerloom.run import Run
from ledgerloom.sinks.files import CSV
from ledgerloom.sources.archive import Archive
from ledgerloom.storage import compact_partitions
from ledgerloom.streaming import heads, transaction_table
from ledgerloom.streaming.replay import replay


def reorg_detect_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depth: int = 10,
    pass_repeats: bool = False,
    min_increments: int = 1,
) -> DataFrame:
    """Classify each incoming head as new, a duplicate or a reorg.

    The last ``depth`` heads are tracked per chain. Returns one row per head, with its ``displaced`` count.
    Heads are also written to the ``blocks`` table, excluding duplicates unless ``pass_repeats`` is set.
    """
    tables = replay(
        Archive(spark, data_dir),
        ["chain_heads"],
        lambda archive: archive.table("chain_heads"),
        partial(heads.detect_reorgs, depth=depth, pass_repeats=pass_repeats),
        out_dir,
        min_increments=min_increments,
    )
    return tables.appended(heads.VERDICTS)


def reorg_displaced_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, depth: int = 2
) -> DataFrame:
    """List every block displaced by a reorg, with its replacement and how long it was canonical.

    Forks deeper than ``depth`` are not detected. The CSV table ``audit`` gets one line per reorg.
    """
    classification = reorg.judge_heads(
        Archive(spark, data_dir).table("chain_heads").drop("parent_hash"), depth
    )
    with Run.over_archive(spark, data_dir, out_dir) as run:
        run.start_writing(
            "audit",
            compact_partitions(reorg.build_audit_lines(classification.verdicts)),
            CSV,
        )
        return run.write("displaced", reorg.get_displaced_blocks(classification))


def reorg_safe_tx_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_increments: int = 3,
) -> DataFrame:
    """Incrementally upsert transactions into a table, retracting those of replaced blocks.

    Returns the final table: one row per chain and hash for transactions in canonical blocks.
    A re-mined transaction moves to its new block, and a retracted one is restored if its block becomes
    canonical again. The stream's checkpoint records which increments have completed.
    """
    tables = replay(
        Archive(spark, data_dir),
        ["tx_feed", "chain_heads"],
        transaction_table.transactions_and_heads,
        transaction_table.merge_transactions,
        out_dir,
        min_increments=min_increments,
        position="received_at",
    )
    return transaction_table.read_current_transactions(tables)


def lagged_block_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lag: int = 2,
    min_increments: int = 1,
) -> DataFrame:
    """Emit each block only once it is ``lag`` blocks behind the head, which hides shallow reorgs.

    One row per chain and emitted block number, with its hash at the time. ``replaced_later`` flags
    blocks replaced by a reorg too deep for the lag.
    """
    tables = replay(
        Archive(spark, data_dir),
        ["chain_heads"],
        lambda archive: archive.table("chain_heads").select(*reorg.HEAD_COLUMNS),
        partial(heads.release_after_lag, lag=lag),
        out_dir,
        min_increments=min_increments,
    )
    return heads.read_released_blocks(tables)


def cursor_late_block_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which heads a forward-only cursor accepts and which it drops.

    One row per head: ``accepted``, or dropped as ``repeat`` (duplicate), ``rival`` (competing block) or
    ``late``. The last two mean data loss with such a cursor.
    """
    return finality.apply_forward_cursor(Archive(spark, data_dir).table("chain_heads"))


def canonical_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the canonical chain from orphaned branches among all announced blocks.

    One row per distinct block, with the root and the tip of its tree. Each gap starts a new tree.
    """
    return forks.resolve_canonical_chain(Archive(spark, data_dir).table("chain_heads"))


def block_gap_report(
    spark: SparkSession, data_dir: str, *, batch_size: int = 10
) -> DataFrame:
    """Find the block ranges that are missing or incomplete in the transaction feed.

    One row per gap, with the number of batches needed to backfill it. A block is complete if its
    distinct transaction count in the feed matches its declared transaction count.
    """
    return gaps.find_block_gaps(Archive(spark, data_dir).table("tx_feed"), batch_size)
