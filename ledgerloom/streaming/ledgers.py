"""Streaming ingestion of non-EVM transactions, processing each block exactly once.

Blocks are keyed by response kind, chain and hash, so forked blocks remain distinct. Most kinds embed their
transactions and are written on first arrival. A Starknet block is buffered until all its receipts arrive. Stellar
ledgers are matched to their page records in a stream-stream join, regardless of arrival order or lateness.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.chains import bitcoin, icp, solana, starknet, stellar, vechain
from ledgerloom.chains.blocks import BLOCK_KEY, distinct_blocks
from ledgerloom.functions.sql import project
from ledgerloom.operators.joins import low_cardinality_join
from ledgerloom.sinks.outputs import FileOutput, Output, OutputTable
from ledgerloom.sources.documents import DocumentLayout
from ledgerloom.sources.feeds import SOURCE, union_with_source_tag
from ledgerloom.storage import empty_table
from ledgerloom.streaming.assembly import STARKNET_ASSEMBLER, save_cursors
from ledgerloom.streaming.increments import Increment, Tables
from ledgerloom.streaming.stateful import deduplicate_by_key

BLOCKS = "ledger_blocks"
CURSORS = "ledger_cursors"

_KEY = ["kind", *BLOCK_KEY]


@dataclass(frozen=True)
class LedgerKind:
    """The ``blocks`` layout and transaction ``key`` column for one response kind.

    Transactions are either decoded from the blocks by ``transactions``, or require a separate ``counterpart`` feed.
    """

    blocks: DocumentLayout
    key: str
    transactions: Callable[[DataFrame], DataFrame] | None = None
    counterpart: DocumentLayout | None = None


LEDGER_KINDS = {
    kind.blocks.kind: kind
    for kind in (
        LedgerKind(bitcoin.BLOCKS, "txid", bitcoin.transactions),
        LedgerKind(icp.LEDGER_PAGES, "transaction_hash", icp.block_transactions),
        LedgerKind(icp.ROSETTA_BLOCKS, "hash", icp.rosetta_transactions),
        LedgerKind(vechain.EXPANDED_BLOCKS, "hash", vechain.fat_clauses),
        LedgerKind(solana.BLOCKS, "signature", solana.transactions),
        LedgerKind(starknet.BLOCKS, "transaction_hash", counterpart=starknet.RECEIPTS),
        LedgerKind(stellar.LEDGERS, "hash", counterpart=stellar.PAGES),
    )
}
_STARKNET = starknet.BLOCKS.kind
_STELLAR = stellar.LEDGERS.kind


@dataclass(frozen=True)
class LedgerIngest:
    """A job that writes a table of decoded transactions, named after the kind, for the selected ``LEDGER_KINDS``.

    Each kind is written to its sink in ``outputs``, defaulting to files under the job folder. ``ledger_blocks``
    records each block on first arrival, and ``ledger_cursors`` tracks ``next_block`` per kind and chain.
    """

    kinds: Sequence[str] = tuple(LEDGER_KINDS)
    outputs: Mapping[str, Output] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.kinds or {*self.kinds, *self.outputs} - LEDGER_KINDS.keys():
            raise ValueError(f"choose the kinds from {', '.join(LEDGER_KINDS)}")

    @property
    def sources(self) -> list[str]:
        """The archive tables that contain the selected kinds."""
        return sorted({LEDGER_KINDS[name].blocks.table for name in self.kinds})

    def step(self, increment: Increment, _: DataFrame) -> None:
        """Process one increment of raw responses."""
        kinds = {name: LEDGER_KINDS[name] for name in self.kinds}
        increment.records_of(
            *filter(
                None,
                (
                    layout
                    for kind in kinds.values()
                    for layout in (kind.blocks, kind.counterpart)
                ),
            )
        )
        blocks = {
            name: distinct_blocks(increment.records(kind.blocks))
            for name, kind in kinds.items()
        }
        if _STELLAR in kinds:
            increment.start(self._join_pages, increment, blocks[_STELLAR])
        pending_future = (
            increment.start(self._await_receipts, increment)
            if _STARKNET in kinds
            else None
        )

        received_blocks = union_with_source_tag(
            {
                name: df.select(*BLOCK_KEY, "block_number")
                for name, df in blocks.items()
            },
            "kind",
        )
        new_keys = increment.through(BLOCKS, received_blocks, deduplicate_by_key(*_KEY))
        for name, kind in kinds.items():
            if kind.transactions:
                new_blocks = blocks[name].join(
                    new_keys.where(col("kind") == name), BLOCK_KEY, "left_semi"
                )
                increment.start(
                    self._write, increment, name, kind.transactions(new_blocks)
                )

        pending = (
            pending_future.result()
            if pending_future
            else empty_table(increment.spark, "chain string, block_number bigint")
        )
        save_cursors(
            increment,
            CURSORS,
            ["kind", "chain"],
            new_keys,
            pending.withColumn("kind", lit(_STARKNET)),
        )

    def report(self, tables: Tables) -> DataFrame:
        """Return each block's ``pending`` flag, cursor and number of ``records`` in the Parquet outputs."""

        def read_output(name: str) -> DataFrame:
            return Tables(
                tables.spark,
                self.outputs.get(name, FileOutput()).folder or tables.folder,
            ).appended(name)

        written = union_with_source_tag(
            {name: read_output(name).select(*BLOCK_KEY) for name in self.kinds}, "kind"
        )
        pending = project(
            STARKNET_ASSEMBLER.pending(tables),
            *BLOCK_KEY,
            kind=f"'{_STARKNET}'",
            waits="true",
        )
        blocks = (
            tables.appended(BLOCKS)
            .join(written.groupBy(*_KEY).count(), _KEY, "left")
            .join(pending, _KEY, "left")
        )
        return project(
            low_cardinality_join(
                blocks, tables.latest(CURSORS), ["kind", "chain"], "block_hash"
            ),
            *_KEY,
            "block_number",
            pending="coalesce(waits, false)",
            records="coalesce(count, 0)",
            next_block="next_block",
        )

    def _await_receipts(self, increment: Increment) -> DataFrame:
        """Write the transactions of complete Starknet blocks and return the blocks still pending."""
        assembled = STARKNET_ASSEMBLER.admit(
            increment, *increment.records_of(starknet.BLOCKS, starknet.RECEIPTS)
        )
        transactions = assembled.with_receipts(
            starknet.listed_transactions(assembled.blocks)
        )
        increment.start(
            self._write,
            increment,
            _STARKNET,
            starknet.enrich_transactions(transactions),
        )
        return STARKNET_ASSEMBLER.pending_after(increment, assembled.status)

    def _join_pages(self, increment: Increment, ledgers: DataFrame) -> None:
        join_inputs = {
            "ledger": project(
                ledgers, *BLOCK_KEY, ledger="block_number", asked="string(block_number)"
            ),
            "record": stellar.distinct_records(increment.records(stellar.PAGES)),
        }

        def join_streams(stream: DataFrame) -> DataFrame:
            streams = {
                name: stream.where(col(SOURCE) == name).select(*df.columns)
                for name, df in join_inputs.items()
            }
            records = streams["record"].dropDuplicates([*stellar.LEDGER_KEY, "hash"])
            return (
                streams["ledger"]
                .dropDuplicates(BLOCK_KEY)
                .join(records, stellar.LEDGER_KEY)
                .drop("asked")
            )

        self._write(
            increment,
            _STELLAR,
            increment.through(
                "stellar_matches", union_with_source_tag(join_inputs), join_streams
            ),
        )

    def _write(self, increment: Increment, name: str, df: DataFrame) -> None:
        self.outputs.get(name, FileOutput()).write(
            increment, OutputTable(name, df, LEDGER_KINDS[name].key)
        )
