"""Transaction tables that stay consistent with the canonical chain across reorgs.

Both use a :class:`~ledgerloom.streaming.range_table.RangeTable`, so a reorg rewrites only the affected block ranges.
A displaced block can become canonical again, so its transactions move from the ``CANONICAL`` subpartition to another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerloom.chains import evm
from ledgerloom.chains.blocks import BLOCK_KEY
from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.dedupe import first_per_key, last_per_key
from ledgerloom.operators.finality import NUMBER_KEY
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.reorg import ReorgResult
from ledgerloom.operators.transaction_feed import IS_TRANSACTION
from ledgerloom.sinks.files import CSV
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.sources.feeds import SOURCE, union_with_source_tag
from ledgerloom.storage import checkpoint, compact_partitions
from ledgerloom.streaming.assembly import EVM_ASSEMBLER
from ledgerloom.streaming.heads import to_ordered_heads, classify_increment
from ledgerloom.streaming.increments import Increment, Tables
from ledgerloom.streaming.range_table import SUBPARTITION, CANONICAL, RangeTable
from ledgerloom.streaming.stateful import Operator

TRANSACTIONS = RangeTable("transactions")
AUDIT = "reorg_audit"

_FEED_SCHEMA = """chain string, hash string, seq bigint, block_number bigint, block_hash string, transaction_index int,
    from_address string, to_address string, value decimal(38,0), receipt_status int"""
_FEED_COLUMNS = _FEED_SCHEMA.split()[::2]
_BLOCK = [*BLOCK_KEY, "block_number"]
_HASH_KEY = ["chain", "hash"]
_IS_FEED_TRANSACTION = f"{SOURCE} = 'tx_feed' AND {IS_TRANSACTION}"
_REMINED = "remined"
_REORG_STATUS_TYPE = (
    "struct<as_of bigint, standing boolean, reorgs bigint, displaced bigint>"
)


def transactions_and_heads(archive: Archive) -> DataFrame:
    """Union the transaction feed and chain heads into the input for :func:`merge_transactions`."""
    combined = union_with_source_tag(
        {name: archive.table(name) for name in ("tx_feed", "chain_heads")}
    )
    return combined.select(SOURCE, *_FEED_COLUMNS)


def merge_transactions(
    increment: Increment, rows: DataFrame, *, table: RangeTable = TRANSACTIONS
) -> None:
    """Upsert an increment of the transaction feed, and retract or restore the affected stored rows.

    The canonical block at each block number is determined by the latest head, or by the latest
    transaction if that number has no heads. Increments may arrive out of order and may overlap.

    If a transaction hash appears in several canonical blocks, its latest occurrence takes precedence. Spark's state
    store tracks each hash's ranges, so a change to one of those blocks also rewrites the ranges of the others
    without touching unrelated ranges.
    """
    rows = checkpoint(rows.withColumn("superseded", lit(False)))
    incoming = rows.select(SOURCE, *_HASH_KEY, "block_number")
    existing = table.stored_near(increment, incoming).join(
        rows.select(*NUMBER_KEY).distinct(), NUMBER_KEY, "left_semi"
    )
    affected = incoming.unionByName(existing).where(_IS_FEED_TRANSACTION).drop(SOURCE)
    remined = increment.through(
        f"{table.name}_{_REMINED}", affected, _remined_ranges_operator(table), "update"
    )
    markers = remined.withColumn(SOURCE, lit(_REMINED))
    table.rewrite(
        increment,
        rows.unionByName(markers, allowMissingColumns=True),
        _assign_subpartitions_by_precedence,
    )


def read_current_transactions(
    tables: Tables, table: RangeTable = TRANSACTIONS
) -> DataFrame:
    """Read the output of :func:`merge_transactions` with a plain scan, returning one row per chain and hash."""
    return table.read(tables, _FEED_SCHEMA)


def ingest_through_reorgs(
    increment: Increment, _: DataFrame, *, depth: int, table: RangeTable = TRANSACTIONS
) -> None:
    """Store the transactions of complete EVM blocks, and retract those of blocks displaced by a reorg.

    Every received block, including duplicates, is checked against the last ``depth`` blocks of its chain. The CSV table
    ``reorg_audit`` records the timestamp, number, hash and transaction count of each block that triggers a reorg.
    """
    blocks, receipts = increment.records_of(evm.BLOCK_TRANSACTIONS, evm.RECEIPTS)
    assembly = EVM_ASSEMBLER.admit(increment, blocks, receipts)
    # Use the block number and transaction count from each block's first arrival.
    first_seen = assembly.status.select(*_BLOCK, "transactions")
    received = blocks.select(*BLOCK_KEY, *ARRIVAL_ORDER, "ts").join(
        first_seen, BLOCK_KEY
    )
    reorg_result = classify_increment(
        increment, to_ordered_heads(increment, received, "ts", "transactions"), depth
    )

    reorgs = reorg_result.verdicts.where("outcome = 'reorg'")
    audit = reorgs.select("ts", "block_number", "block_hash", "transactions", "chain")
    increment.start_writing(AUDIT, compact_partitions(audit), CSV)
    changes = evm.transactions(assembly.settled()).unionByName(
        _block_status_changes(reorg_result), allowMissingColumns=True
    )
    table.rewrite(increment, changes, _assign_subpartitions_by_status)


def read_stored_blocks(tables: Tables, table: RangeTable = TRANSACTIONS) -> DataFrame:
    """Return the reorg status and ``stored`` transaction hashes of each block seen by :func:`ingest_through_reorgs`."""
    blocks = table.read(
        tables,
        f"chain string, block_hash string, block_number bigint, fate {_REORG_STATUS_TYPE}",
        "blocks",
    )
    transactions = table.read(
        tables, "chain string, block_hash string, transaction_index int, hash string"
    )
    ordered_hashes = expr(
        "sort_array(collect_list(struct(transaction_index, hash))).hash"
    ).alias("hashes")
    joined = blocks.join(
        transactions.groupBy(*BLOCK_KEY).agg(ordered_hashes), BLOCK_KEY, "left"
    )
    status_columns = ["fate.reorgs", "fate.displaced", "fate.standing"]
    return project(joined, *_BLOCK, *status_columns, stored="coalesce(hashes, array())")


def _remined_ranges_operator(table: RangeTable) -> Operator:
    """Build an operator that emits one row per range for each transaction hash ever seen at multiple block numbers."""

    def aggregate(stream: DataFrame) -> DataFrame:
        ranges_by_hash = stream.groupBy(*_HASH_KEY).agg(
            expr("min(block_number) < max(block_number)").alias("remined"),
            expr(f"collect_set({table.range_start})").alias("starts"),
        )
        return project(
            ranges_by_hash.where("remined"), *_HASH_KEY, block_number="explode(starts)"
        )

    return aggregate


def _assign_subpartitions_by_precedence(rows: DataFrame) -> DataFrame:
    """Assign each row a subpartition based on which block takes precedence at its block number.

    Of the heads and placeholders at a block number, only the one with the highest precedence needs to be kept.
    The input contains every row for the hashes marked as remined, so their ``superseded`` flags are recomputed.
    """
    remined = rows.where(col(SOURCE) == _REMINED)
    candidates = rows.where(col(SOURCE) != _REMINED)
    precedence = struct_of(
        announced=f"{SOURCE} = 'chain_heads'", seq="seq", block_hash="block_hash"
    )
    canonical_blocks = candidates.groupBy(*NUMBER_KEY).agg(
        expr(f"max({precedence})").alias("winner")
    )
    joined = lookup_join(
        last_per_key(candidates, [SOURCE, *_BLOCK, "hash"], ["seq"]),
        canonical_blocks,
        NUMBER_KEY,
    )
    is_canonical_tx = f"{_IS_FEED_TRANSACTION} AND block_hash = winner.block_hash"
    remined_txs = joined.where(is_canonical_tx).join(
        remined.select(*_HASH_KEY), _HASH_KEY, "left_semi"
    )
    max_seqs = remined_txs.groupBy(*_HASH_KEY).agg(F.max("seq").alias("newest"))
    retained = lookup_join(
        joined.where(f"{_IS_FEED_TRANSACTION} OR {precedence} = winner"),
        max_seqs,
        _HASH_KEY,
        "left",
    )
    flagged = retained.withColumn(
        "superseded", expr("coalesce(seq < newest, superseded)")
    )
    subpartition = f"if({is_canonical_tx} AND NOT superseded, '{CANONICAL}', 'aside')"
    return flagged.withColumn(SUBPARTITION, expr(subpartition)).drop("winner", "newest")


def _block_status_changes(reorg_result: ReorgResult) -> DataFrame:
    """Return one status change row for each time a block was accepted or displaced."""
    accepted = struct_of(
        as_of="seq",
        standing="true",
        reorgs="bigint(displaced > 0)",
        displaced="bigint(displaced)",
    )
    displaced = struct_of(
        as_of="displaced_by", standing="false", reorgs="0L", displaced="0L"
    )
    new_heads = reorg_result.verdicts.where("outcome <> 'repeat'")
    return project(new_heads, *_BLOCK, fate=accepted).union(
        project(reorg_result.displacements, *_BLOCK, fate=displaced)
    )


def _assign_subpartitions_by_status(rows: DataFrame) -> DataFrame:
    """Aggregate status changes into one row per block, and subpartition its transactions by its latest status."""
    status = struct_of(
        as_of="max(fate.as_of)",
        standing="max_by(fate.standing, fate.as_of)",
        reorgs="sum(fate.reorgs)",
        displaced="sum(fate.displaced)",
    )
    blocks = (
        rows.where("fate IS NOT NULL").groupBy(*_BLOCK).agg(expr(status).alias("fate"))
    )
    displaced = project(
        blocks.where("NOT fate.standing"), *BLOCK_KEY, **{SUBPARTITION: "'displaced'"}
    )
    transactions = lookup_join(
        rows.where("fate IS NULL"), displaced, BLOCK_KEY, "left"
    ).fillna({SUBPARTITION: CANONICAL})
    return transactions.unionByName(
        blocks.withColumn(SUBPARTITION, lit("blocks")), allowMissingColumns=True
    )
