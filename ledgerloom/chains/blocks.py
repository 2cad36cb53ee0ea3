"""Block fields, deduplication and receipt joins shared by all ledger families."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ledgerloom.functions.times import seconds_to_ms
from ledgerloom.operators.dedupe import first_per_key, last_per_key
from ledgerloom.run import Run
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.storage import checkpoint

BLOCK_KEY = ["chain", "block_hash"]
TRANSACTION_KEY = [*BLOCK_KEY, "hash"]
REQUIRED_BLOCK_FIELDS = ("block_number", "block_hash", "stated_time")
HELD_BACK_TABLE = "held_back"


class MissingReceiptsError(Exception):
    """Raised in strict mode when blocks have missing receipts and would otherwise be excluded."""


def build_block_fields(
    *,
    number: str,
    block_hash: str,
    parent_hash: str,
    time: str,
    transaction_count: str,
    in_seconds: bool = True,
) -> dict[str, str]:
    """Map the columns shared by all block layouts to their SQL expressions."""
    return {
        "block_number": number,
        "block_hash": block_hash,
        "parent_hash": parent_hash,
        "stated_time": time,
        "ts": seconds_to_ms(time) if in_seconds else time,
        "transaction_count": f"bigint({transaction_count})",
    }


def distinct_blocks(records: DataFrame) -> DataFrame:
    """Deduplicate blocks, keeping the first record received. Competing blocks at the same height are all kept."""
    return first_per_key(records, BLOCK_KEY, ARRIVAL_ORDER)


def select_canonical_blocks(blocks: DataFrame) -> DataFrame:
    """Select the last block received per chain and height. Expects deduplicated blocks."""
    return last_per_key(blocks, ["chain", "block_number"], ARRIVAL_ORDER)


def get_latest_receipts(records: DataFrame) -> DataFrame:
    """Return the latest ``receipt`` for each transaction, since later responses supersede earlier ones."""
    return last_per_key(records, TRANSACTION_KEY, ARRIVAL_ORDER).select(
        *TRANSACTION_KEY, "receipt"
    )


def attach_receipts(transactions: DataFrame, receipt_records: DataFrame) -> DataFrame:
    """Add each transaction's ``receipt``, or null if none has been received."""
    # Force a sort-merge join: Spark estimates receipt size from the compressed source and would broadcast too much.
    return transactions.join(
        get_latest_receipts(receipt_records).hint("merge"), TRANSACTION_KEY, "left"
    )


def find_incomplete_blocks(with_receipts: DataFrame) -> DataFrame:
    """Return blocks in which at least one transaction is missing its receipt."""
    missing = with_receipts.where("transaction_index IS NOT NULL AND receipt IS NULL")
    return missing.groupBy(*BLOCK_KEY, "block_number").agg(
        count("*").alias("missing_receipts")
    )


def join_complete_receipts(
    run: Run,
    transactions: DataFrame,
    receipt_records: DataFrame,
    *,
    report: str = HELD_BACK_TABLE,
    strict: bool = False,
) -> DataFrame:
    """Join transactions to their ``receipt``, excluding entire blocks with any missing receipt.

    Incomplete blocks are written to the ``report`` table so they can be refetched. If there are any and
    ``strict`` is set, :class:`MissingReceiptsError` is raised after the write. Joining against the written
    table lets Spark see that it is small enough to broadcast, which avoids shuffling the transactions.
    """
    with_receipts = checkpoint(attach_receipts(transactions, receipt_records))
    incomplete_blocks = run.write(report, find_incomplete_blocks(with_receipts))
    if strict and not incomplete_blocks.isEmpty():
        raise MissingReceiptsError(
            f"the blocks listed in {run.path(report)} lack receipts"
        )
    return with_receipts.join(incomplete_blocks, BLOCK_KEY, "left_anti")
