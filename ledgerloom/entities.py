"""Registry of the entities available for ingestion, looked up by their user-facing names."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.chains import (
    bitcoin,
    evm,
    icp,
    mempool,
    solana,
    starknet,
    stellar,
    traces,
    vechain,
)
from ledgerloom.chains.blocks import (
    BLOCK_KEY,
    HELD_BACK_TABLE,
    distinct_blocks,
    join_complete_receipts,
)
from ledgerloom.operators import selection
from ledgerloom.run import Run
from ledgerloom.sources import exporter, lake
from ledgerloom.sources.documents import DocumentLayout
from ledgerloom.sources.lines import LineLayout, as_json_payloads
from ledgerloom.storage import checkpoint
from ledgerloom.streaming import assembly
from ledgerloom.streaming.heads import VERDICTS, to_ordered_heads, filter_heads
from ledgerloom.streaming.increments import Increment
from ledgerloom.streaming.mempool import new_pool_entries


@dataclass(frozen=True)
class IngestOptions:
    """Options for filtering and decoding a feed.

    Attributes:
        first_block: Lowest block number to ingest, inclusive.
        last_block: Highest block number to ingest, inclusive.
        block_list: Allowlist whose ``block`` entries are the block numbers to ingest.
        skip_list: Denylist whose ``skip`` entries are the block hashes to exclude.
        transaction_list: Allowlist whose ``tx`` entries are the transactions to ingest.
        receipts: If False, generate synthetic EVM receipts instead of waiting for real ones.
        strict: Whether a block with a missing receipt fails the run instead of being held back.
        simulation: Tag that marks enriched EVM transactions as coming from a simulated run.
        reorg_depth: Number of blocks to keep in streaming state to report reorgs and drop
            duplicate blocks. Each block's classification is recorded in the ``verdicts`` table for
            EVM blocks, and in ``verdicts.<table>.<kind>`` for any other response kind.
        pass_repeats: Whether to emit duplicate blocks instead of dropping them.
    """

    first_block: int | None = None
    last_block: int | None = None
    block_list: DataFrame | None = None
    skip_list: DataFrame | None = None
    transaction_list: DataFrame | None = None
    receipts: bool = True
    strict: bool = False
    simulation: str | None = None
    reorg_depth: int = 0
    pass_repeats: bool = False


class DecodedInputs:
    """Decoded inputs shared by all entities in a run."""

    def __init__(self, run: Run, options: IngestOptions, *, with_headers: bool):
        self.run = run
        self.options = options
        self._with_headers = with_headers
        self._blocks: dict[DocumentLayout, DataFrame] = {}
        self._passed: dict[str, DataFrame] = {}

    def blocks(self, layout: DocumentLayout) -> DataFrame:
        """Return the deduplicated blocks for a layout, filtered by the ingest options."""
        if layout not in self._blocks:
            self._blocks[layout] = self._selected(self._screened(layout))
        return self._blocks[layout]

    @cached_property
    def settled(self) -> DataFrame:
        """Transactions of complete EVM blocks joined with their receipts, plus one row per empty block."""
        if self._waits_for_receipts:
            return self._settled_at(assembly.EVM_ASSEMBLER)
        transactions_df = evm.explode_transactions(
            self.blocks(evm.BLOCKS), with_header=self._with_headers, keep_empty=True
        )
        if not self.options.receipts:
            return evm.with_synthetic_receipts(transactions_df)
        return join_complete_receipts(
            self.run,
            transactions_df,
            self.run.records(evm.RECEIPTS),
            strict=self.options.strict,
        )

    @cached_property
    def announced(self) -> DataFrame:
        """Same as :attr:`settled`, restricted to blocks announced by new-head notifications."""
        if self._waits_for_receipts:
            return self._settled_at(
                assembly.ANNOUNCED_ASSEMBLER, self.blocks(evm.HEADS)
            )
        return self.settled.join(self.blocks(evm.HEADS), BLOCK_KEY, "left_semi")

    @cached_property
    def announced_blocks(self) -> DataFrame:
        """Announced heads with nested transactions. When streaming, each waits for its block and receipts."""
        if self._waits_for_receipts:
            return evm.blocks_with_transactions(self.announced)
        heads_df = self.blocks(evm.HEADS)
        blocks_df = self.blocks(evm.BLOCKS)
        return evm.heads_with_transactions(
            heads_df, blocks_df, self.run.records(evm.RECEIPTS)
        )

    @cached_property
    def starknet_settled(self) -> DataFrame:
        """Transactions of complete Starknet blocks joined with their receipts."""
        if self._waits_for_receipts:
            assembled = self._admitted(
                assembly.STARKNET_ASSEMBLER, starknet.BLOCKS, starknet.RECEIPTS
            )
            return assembled.with_receipts(
                starknet.listed_transactions(assembled.blocks)
            )
        transactions_df = starknet.listed_transactions(self.blocks(starknet.BLOCKS))
        receipts_df = self.run.records(starknet.RECEIPTS)
        return join_complete_receipts(
            self.run,
            transactions_df,
            receipts_df,
            report=f"{HELD_BACK_TABLE}.starknet",
            strict=self.options.strict,
        )

    @cached_property
    def polled(self) -> DataFrame:
        """Pending transactions that are new since the previous mempool poll."""
        return mempool.decode_polled_transactions(new_pool_entries(self.run))

    @cached_property
    def pushed(self) -> DataFrame:
        """Pending transactions whose hashes arrived as subscription notifications."""
        return mempool.enrich_notifications(
            *self.run.records_of(mempool.NOTIFICATIONS, mempool.LOOKUPS)
        )

    def with_traces(self, pending_df: DataFrame) -> DataFrame:
        return traces.attach_traces(
            pending_df, *self.run.records_of(traces.STATE_TRACES, traces.CALL_TRACES)
        )

    @property
    def _waits_for_receipts(self) -> bool:
        return (
            isinstance(self.run, Increment)
            and self.options.receipts
            and not self.options.strict
        )

    def _settled_at(
        self, assembler: assembly.BlockAssembler, heads_df: DataFrame | None = None
    ) -> DataFrame:
        return checkpoint(
            self._admitted(assembler, evm.BLOCKS, evm.RECEIPTS, heads_df).settled(
                with_header=self._with_headers
            )
        )

    def _admitted(
        self,
        assembler: assembly.BlockAssembler,
        blocks: DocumentLayout,
        receipts: DocumentLayout,
        heads_df: DataFrame | None = None,
    ) -> assembly.AssemblyResult:
        # With reorg detection on, blocks are filtered upstream, so one that gets here again must be re-emitted.
        reopen = self.options.pass_repeats or self.options.reorg_depth > 0
        return assembler.admit(
            self.run,
            self.blocks(blocks),
            self.run.records(receipts),
            heads_df,
            reopen=reopen,
        )

    def _screened(self, layout: DocumentLayout) -> DataFrame:
        """Deduplicate blocks and, when streaming with ``reorg_depth`` set, apply reorg detection.

        Detection runs once per response kind, and its state persists whichever entities a resumed job requests.
        """
        records_df = self.run.records(layout)
        depth = self.options.reorg_depth
        if not depth or not isinstance(self.run, Increment):
            return distinct_blocks(records_df)
        table = (
            VERDICTS if layout.name == evm.BLOCKS.name else f"{VERDICTS}.{layout.name}"
        )
        if table not in self._passed:
            heads_df = to_ordered_heads(self.run, records_df)
            emit_duplicates = self.options.pass_repeats
            self._passed[table] = filter_heads(
                self.run, heads_df, depth, pass_repeats=emit_duplicates, table=table
            )
        return distinct_blocks(records_df).join(
            self._passed[table].hint("merge"), BLOCK_KEY, "left_semi"
        )

    def _selected(self, blocks: DataFrame) -> DataFrame:
        options = self.options
        if options.first_block is not None:
            blocks = blocks.where(col("block_number") >= options.first_block)
        if options.last_block is not None:
            blocks = blocks.where(col("block_number") <= options.last_block)
        if options.block_list is not None:
            blocks = selection.filter_listed_blocks(blocks, options.block_list)
        if options.skip_list is not None:
            blocks = selection.drop_skipped_blocks(blocks, options.skip_list)
        return blocks


EntityBuilder = Callable[[DecodedInputs], DataFrame]


@dataclass(frozen=True)
class Entity:
    """Definition of an output record type.

    Attributes:
        name: Entity name, also used as its table name.
        build: Function that builds the entity's DataFrame from a run's decoded inputs.
        key: Column used as the message key.
        tx_hash: Column matched against the transaction allowlist, if any.
        time: SQL expression for a row's timestamp in milliseconds.
        fat: Whether rows are enriched with their EVM block header.
        nested: Whether rows are EVM blocks with nested transactions.
        evm_addresses: Whether EVM address formatting applies.
    """

    name: str
    build: EntityBuilder
    key: str
    tx_hash: str | None = None
    time: str = "ts"
    fat: bool = False
    nested: bool = False
    evm_addresses: bool = False


def _make_evm_block_entity(
    name: str, builder: EntityBuilder, *, nested: bool = False
) -> Entity:
    return Entity(name, builder, "number", nested=nested, evm_addresses=True)


def _make_evm_row_entity(
    name: str, builder: EntityBuilder, *, time: str = "ts", fat: bool = False
) -> Entity:
    return Entity(name, builder, "hash", "hash", time, fat, evm_addresses=True)


def _make_transaction_entity(
    name: str, builder: EntityBuilder, hash_column: str = "hash", *, time: str = "ts"
) -> Entity:
    return Entity(name, builder, hash_column, hash_column, time)


def _make_block_builder(
    table: Callable[..., DataFrame], *layouts: DocumentLayout
) -> EntityBuilder:
    return lambda inputs: table(*map(inputs.blocks, layouts))


def _make_line_builder(
    table: Callable[[DataFrame], DataFrame], layout: LineLayout
) -> EntityBuilder:
    return lambda inputs: table(inputs.run.records(layout))


def _make_stellar_builder(
    table: Callable[[DataFrame, DataFrame], DataFrame],
) -> EntityBuilder:
    return lambda inputs: table(
        inputs.blocks(stellar.LEDGERS), inputs.run.records(stellar.PAGES)
    )


def _make_simulation_aware_builder(
    table: Callable[[DataFrame, str | None], DataFrame],
) -> EntityBuilder:
    return lambda inputs: table(inputs.settled, inputs.options.simulation)


def _build_raw_lines(inputs: DecodedInputs) -> DataFrame:
    return as_json_payloads(
        inputs.run.feed.raw("export_lines").withColumnRenamed("body", "line")
    )


def _build_mempool_snapshots(inputs: DecodedInputs) -> DataFrame:
    return mempool.decode_polled_transactions(
        mempool.get_all_entries(inputs.run.records(mempool.SNAPSHOTS))
    )


ENTITIES = (
    Entity("raw", _build_raw_lines, "seq", time="unix_millis(received_at)"),
    # EVM nodes (polling)
    _make_evm_block_entity("block", _make_block_builder(evm.headers, evm.BLOCKS)),
    _make_evm_row_entity(
        "transaction", lambda inputs: evm.transactions(inputs.settled)
    ),
    _make_evm_row_entity(
        "tx", _make_simulation_aware_builder(evm.fat_transactions), fat=True
    ),
    _make_evm_row_entity(
        "tx.export",
        _make_simulation_aware_builder(evm.export_in_order),
        time="block.timestamp",
        fat=True,
    ),
    _make_evm_row_entity("log", lambda inputs: evm.logs(inputs.settled)),
    _make_evm_row_entity(
        "transfer", lambda inputs: evm.transfers(evm.logs(inputs.settled))
    ),
    # EVM nodes (subscriptions)
    _make_evm_block_entity("ws.block", _make_block_builder(evm.headers, evm.HEADS)),
    _make_evm_block_entity(
        "ws.block_transaction", lambda inputs: inputs.announced_blocks, nested=True
    ),
    _make_evm_row_entity(
        "ws.transaction", lambda inputs: evm.transactions(inputs.announced)
    ),
    # Mempool
    _make_evm_row_entity("mempool", lambda inputs: inputs.polled),
    _make_evm_row_entity("mempool.snapshot", _build_mempool_snapshots),
    _make_evm_row_entity(
        "mempool.trace", lambda inputs: inputs.with_traces(inputs.polled)
    ),
    _make_evm_row_entity("ws.mempool", lambda inputs: inputs.pushed),
    _make_evm_row_entity(
        "ws.mempool.trace", lambda inputs: inputs.with_traces(inputs.pushed)
    ),
    _make_evm_row_entity(
        "ws.mempool.hash",
        lambda inputs: mempool.build_notification_stubs(
            inputs.run.records(mempool.NOTIFICATIONS)
        ),
    ),
    # ETL exporter records
    Entity("block.etl", _make_line_builder(exporter.blocks, exporter.BLOCKS), "number"),
    _make_transaction_entity(
        "transaction.etl",
        _make_line_builder(exporter.transactions, exporter.TRANSACTIONS),
    ),
    _make_transaction_entity(
        "transfer.etl",
        _make_line_builder(exporter.transfers, exporter.TRANSFERS),
        "transaction_hash",
    ),
    _make_transaction_entity(
        "log.etl", _make_line_builder(exporter.logs, exporter.LOGS), "transaction_hash"
    ),
    _make_transaction_entity(
        "tx.etl",
        _make_line_builder(exporter.fat_transactions, exporter.FAT_TRANSACTIONS),
        time="block.ts",
    ),
    # Data lake records
    Entity("block.lake", _make_line_builder(lake.reloaded, lake.BLOCKS), "i"),
    _make_transaction_entity(
        "transaction.lake", _make_line_builder(lake.reloaded, lake.TRANSACTIONS)
    ),
    _make_transaction_entity(
        "transfer.lake", _make_line_builder(lake.reloaded, lake.TRANSFERS)
    ),
    _make_transaction_entity("log.lake", _make_line_builder(lake.reloaded, lake.LOGS)),
    _make_transaction_entity(
        "tx.lake",
        _make_line_builder(lake.reloaded, lake.FAT_TRANSACTIONS),
        time="block.ts",
    ),
    # Bitcoin-style chains
    Entity("block.btc", _make_block_builder(bitcoin.headers, bitcoin.BLOCKS), "height"),
    Entity(
        "block.mini.btc",
        _make_block_builder(bitcoin.slim_documents, bitcoin.SLIM_BLOCKS),
        "height",
        time="time * 1000",
    ),
    Entity(
        "tx.btc",
        _make_block_builder(bitcoin.transactions, bitcoin.BLOCKS),
        "hash",
        tx_hash="txid",
    ),
    # ICP
    Entity(
        "block.icp",
        _make_block_builder(icp.ledger_blocks, icp.LEDGER_PAGES),
        "block_height",
    ),
    _make_transaction_entity(
        "transaction.icp",
        _make_block_builder(icp.ledger_transactions, icp.LEDGER_PAGES),
        "transaction_hash",
    ),
    Entity(
        "block.icp.rosetta",
        _make_block_builder(icp.rosetta_blocks, icp.ROSETTA_BLOCKS),
        "block_height",
    ),
    _make_transaction_entity(
        "transaction.icp.rosetta",
        _make_block_builder(icp.rosetta_transactions, icp.ROSETTA_BLOCKS),
    ),
    # Starknet
    Entity(
        "block.starknet",
        _make_block_builder(starknet.headers, starknet.BLOCKS),
        "block_number",
    ),
    _make_transaction_entity(
        "transaction.starknet",
        _make_block_builder(starknet.transactions, starknet.BLOCKS),
        "transaction_hash",
    ),
    _make_transaction_entity(
        "tx.starknet",
        lambda inputs: starknet.enrich_transactions(inputs.starknet_settled),
        "transaction_hash",
    ),
    # VeChain
    Entity(
        "block.vechain",
        _make_block_builder(vechain.headers, vechain.BLOCKS, vechain.CLAUSE_COUNTS),
        "number",
    ),
    _make_transaction_entity(
        "transaction.vechain",
        _make_block_builder(vechain.clauses, vechain.EXPANDED_BLOCKS),
    ),
    _make_transaction_entity(
        "tx.vechain", _make_block_builder(vechain.fat_clauses, vechain.EXPANDED_BLOCKS)
    ),
    # Stellar
    Entity("block.stellar", _make_stellar_builder(stellar.ledgers), "ledger"),
    _make_transaction_entity(
        "transaction.stellar", _make_stellar_builder(stellar.transactions)
    ),
    # Solana
    Entity(
        "block.solana",
        _make_block_builder(solana.headers, solana.BLOCKS),
        "block_height",
    ),
    _make_transaction_entity(
        "transaction.solana",
        _make_block_builder(solana.transactions, solana.BLOCKS),
        "signature",
    ),
)

ALIASES = {
    "block.eth": "block",
    "transaction.eth": "transaction",
    "tx.eth": "tx",
    "event": "log",
    "event.eth": "log",
    "log.eth": "log",
    "token": "transfer",
    "token.eth": "transfer",
    "transfer.eth": "transfer",
    "mempool.hash": "ws.mempool.hash",
    "event.etl": "log.etl",
    "token.etl": "transfer.etl",
    "event.lake": "log.lake",
    "token.lake": "transfer.lake",
    "tx.icp": "transaction.icp",
    "tx.icp.rosetta": "transaction.icp.rosetta",
    "block.stark": "block.starknet",
    "transaction.stark": "transaction.starknet",
    "tx.stark": "tx.starknet",
    "tx.stellar": "transaction.stellar",
}


def find_entity(name: str) -> Entity:
    """Look up an entity by name or alias."""
    for entity in ENTITIES:
        if entity.name == ALIASES.get(name, name):
            return entity
    raise ValueError(
        f"unknown entity {name!r}; choose from {', '.join(entity.name for entity in ENTITIES)}"
    )
