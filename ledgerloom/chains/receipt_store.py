"""EVM transactions and receipts stored as separate bucketed tables that join without a shuffle.

Both are bucketed identically by chain, block and transaction, so even a very large block does not cause skew.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from ledgerloom.chains import evm
from ledgerloom.chains.blocks import BLOCK_KEY, TRANSACTION_KEY, distinct_blocks
from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.dedupe import first_per_key
from ledgerloom.run import Run
from ledgerloom.sinks.buckets import read_bucketed, write_bucketed
from ledgerloom.sources.documents import ARRIVAL_ORDER


@dataclass(frozen=True)
class ReceiptStore:
    """Stored ``blocks`` (keys and numbers only), ``transactions`` and ``receipts``, including incomplete blocks."""

    blocks: DataFrame
    transactions: DataFrame
    receipts: DataFrame

    @staticmethod
    def write(run: Run, num_buckets: int) -> None:
        """Start writing a run's responses to tables under its output directory.

        Transactions without a hash are dropped, and duplicates within a block keep the lowest index. The
        latest receipt per transaction is kept, with the response count in ``answers``.
        """
        block_records, receipt_records = run.records_of(
            evm.BLOCK_TRANSACTIONS, evm.RECEIPTS_WITHOUT_DEFAULTS
        )
        blocks = distinct_blocks(block_records)
        raw_txs = evm.explode_transactions(blocks).where("hash IS NOT NULL")
        deduplicated_txs = first_per_key(
            raw_txs, TRANSACTION_KEY, ["transaction_index"]
        )
        latest_receipt_expr = expr(
            f"max_by(receipt, {struct_of(*ARRIVAL_ORDER)})"
        ).alias("receipt")
        latest_receipts = receipt_records.groupBy(*TRANSACTION_KEY).agg(
            latest_receipt_expr, count("*").alias("answers")
        )
        tables = {
            "transactions": project(
                deduplicated_txs, "* EXCEPT (tx)", **evm.TRANSACTION_FIELDS
            ),
            "receipts": project(
                latest_receipts,
                *TRANSACTION_KEY,
                "receipt.*",
                "answers",
                log_count="size(receipt.logs)",
            ),
        }
        run.start_writing("blocks", blocks.select(*BLOCK_KEY, "block_number"))
        for name, df in tables.items():
            run.start(write_bucketed, df, run.path(name), TRANSACTION_KEY, num_buckets)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the tables that a previous run wrote under ``path``."""
        bucketed = (
            read_bucketed(spark, f"{path}/{name}")
            for name in ("transactions", "receipts")
        )
        return cls(spark.read.parquet(f"{path}/blocks"), *bucketed)

    def with_receipts(self) -> DataFrame:
        """Left join transactions to receipts without a shuffle. Receipt columns are null when there is no match."""
        return self.transactions.join(
            self.receipts.hint("merge"), TRANSACTION_KEY, "left"
        )

    def reconciled(self) -> DataFrame:
        """Classify each hash in either table as ``matched``, ``no_receipt``, ``unlisted`` or ``no_block``.

        ``unlisted`` means that the block exists but does not contain the transaction. Only unmatched
        receipts are shuffled, to look up their blocks.
        """
        tx_outcomes = project(
            self.with_receipts(),
            "*",
            outcome="if(answers IS NULL, 'no_receipt', 'matched')",
        )
        unmatched_receipts = self.receipts.join(
            self.transactions.hint("merge"), TRANSACTION_KEY, "left_anti"
        )
        unmatched_with_blocks = unmatched_receipts.join(self.blocks, BLOCK_KEY, "left")
        receipt_outcomes = project(
            unmatched_with_blocks,
            "*",
            outcome="if(block_number IS NULL, 'no_block', 'unlisted')",
        )
        detail_columns = [
            "outcome",
            "block_number",
            "transaction_index",
            "gas_used",
            "status",
            "log_count",
        ]
        outcomes = tx_outcomes.unionByName(receipt_outcomes, allowMissingColumns=True)
        return project(
            outcomes, *TRANSACTION_KEY, *detail_columns, answers="coalesce(answers, 0)"
        )


def build_retry_requests(reconciled: DataFrame) -> DataFrame:
    """Build node requests for missing data. ``wanted`` is ``receipt`` (with a transaction ``hash``) or ``block``."""
    missing = reconciled.where("outcome IN ('no_receipt', 'no_block')")
    request_type = "if(outcome = 'no_block', 'block', 'receipt')"
    tx_hash = "if(outcome = 'no_block', NULL, hash)"
    return project(
        missing, *BLOCK_KEY, "block_number", wanted=request_type, hash=tx_hash
    ).distinct()
