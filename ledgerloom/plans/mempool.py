"""Jobs for pending EVM transactions and their traces.

Pending transactions come from full mempool snapshots or from pushed hash notifications. Failed polls
are ignored, and when a transaction has several responses, the first valid one is used.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.chains import evm, mempool, traces
from ledgerloom.chains.blocks import distinct_blocks
from ledgerloom.run import Run, read_records
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.documents import texts
from ledgerloom.storage import checkpoint
from ledgerloom.streaming.increments import Increment, follow
from ledgerloom.streaming.mempool import NEW_TRANSACTIONS, append_new_transactions
from ledgerloom.streaming.replay import replay


def mempool_new_tx_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_increments: int = 1
) -> DataFrame:
    """Append the transactions in each mempool snapshot that were not in the previous snapshot.

    Returns one row per snapshot, pool and new hash. A transaction that changes pool or reappears counts as new.
    """
    tables = replay(
        Archive(spark, data_dir),
        ["txpool_snapshots"],
        lambda archive: archive.raw("txpool_snapshots"),
        append_new_transactions,
        out_dir,
        min_increments=min_increments,
    )
    return tables.appended(NEW_TRANSACTIONS)


def mempool_hash_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a stub row for every pending hash notification, without fetching the transaction.

    This records when each hash was seen without adding load on the node. Hashes are not deduplicated.
    """

    def append_stubs(increment: Increment, _: DataFrame) -> None:
        increment.start_writing(
            "pending",
            mempool.build_notification_stubs(increment.records(mempool.NOTIFICATIONS)),
        )

    frames = (
        Archive(spark, data_dir).as_streams().raw("ws_frames").where("kind = 'pending'")
    )
    return follow(frames, append_stubs, out_dir).appended("pending")


def mempool_hash_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each pending hash notification with its transaction, or as a stub if the node no longer had it.

    Returns one row per notification; ``found`` distinguishes enriched rows from stubs.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        notifications, lookups = run.records_of(mempool.NOTIFICATIONS, mempool.LOOKUPS)
        return run.write(
            "pending", mempool.enrich_notifications(notifications, lookups)
        )


def mempool_trace_attach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each polled or pushed pending hash with its full state trace and call trace.

    Returns a trace summary with one row per source, chain and hash. Hashes without traces are retained.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        snapshots, notifications, state_traces, call_traces = run.records_of(
            mempool.SNAPSHOT_HASHES,
            mempool.NOTIFICATIONS,
            traces.STATE_TRACES,
            traces.CALL_TRACES,
        )
        pending = mempool.get_first_seen_times(snapshots, notifications)
        traced = run.write(
            "pending", traces.attach_traces(pending, state_traces, call_traces)
        )
    return traces.summarize_traces(traced, *pending.columns)


def mempool_snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions added, retained and removed in each mempool snapshot.

    Returns two rows per snapshot, one for the pending pool and one for the queued pool.
    """
    snapshots = read_records(Archive(spark, data_dir), mempool.SNAPSHOT_HASHES)
    return mempool.compute_churn(checkpoint(mempool.extract_pool_hashes(snapshots)))


def mempool_snapshot_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every mempool snapshot in full and derive the intervals each transaction spent in the pool.

    Writes one decoded row per snapshot, pool and entry to ``snapshots``. Returns one row per interval; changing
    pool or reappearing starts a new one. ``left_ms`` is the time of the first snapshot without the transaction.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        snapshots = run.records(mempool.SNAPSHOTS)
        polled_txs = run.write(
            "snapshots",
            mempool.decode_polled_transactions(mempool.get_all_entries(snapshots)),
        )
        return run.write("stays", mempool.stays(snapshots, polled_txs))


def mempool_inclusion_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each transaction seen in the mempool as mined, replaced or neither.

    Returns one row per chain and hash, with the block that mined or replaced it and the latency since first seen.
    """
    tx_fields = texts("hash from nonce")
    with Run.over_archive(spark, data_dir, out_dir) as run:
        snapshots, blocks = run.records_of(
            mempool.build_snapshot_layout(tx_fields), evm.build_block_layout(tx_fields)
        )
        return run.write(
            "inclusion", mempool.inclusion(snapshots, distinct_blocks(blocks))
        )


def trace_state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the balances, nonces, code and storage slots that each traced transaction would change.

    Returns one row per changed item, with its before and after values.
    """
    return traces.extract_state_changes(
        read_records(Archive(spark, data_dir), traces.STATE_TRACES)
    )


def trace_call_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the internal calls of each traced transaction, at any nesting depth.

    Returns one row per call, with its ``path`` in the tree and whether an error in it or an ancestor reverted it.
    """
    return traces.flatten_calls(
        read_records(Archive(spark, data_dir), traces.CALL_TRACES)
    )
