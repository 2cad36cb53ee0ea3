"""Assemble blocks and receipts that arrive separately and in any order.

Spark's state store is keyed by block, so no chain becomes a hot key. State has no timeout: a block's records are
buffered until the last one arrives, however late. Completeness is checked using only hashes. Full records are
stored in state only for incomplete blocks. A completed block leaves just a marker, which prevents duplicates
from being emitted. No Python code runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, from_json, inline, transform

from ledgerloom.chains import evm
from ledgerloom.chains.blocks import BLOCK_KEY, TRANSACTION_KEY, distinct_blocks
from ledgerloom.functions.json_text import NO_JSON_LIMITS
from ledgerloom.functions.sql import size_or_zero, let, or_empty, project, struct_of
from ledgerloom.operators.dedupe import first_per_key, last_per_key
from ledgerloom.operators.joins import per_chain_join
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.sources.feeds import SOURCE, union_with_source_tag
from ledgerloom.storage import SharedPath, empty_table
from ledgerloom.streaming.increments import INCREMENT, Increment, Tables

_KEY_SCHEMA = "chain string, block_hash string"
_PENDING_SCHEMA = f"{_KEY_SCHEMA}, block_number bigint, missing_receipts bigint, missing array<string>"
# ``received`` holds the transaction hashes of receipts that arrived before their block.
_SUMMARY_SCHEMA = """block_number bigint, transactions bigint, done boolean, announced boolean,
    missing array<string>, received array<string>"""
_SUMMARY_COLUMNS = _SUMMARY_SCHEMA.split()[::2]
# Buffered blocks and receipts are serialized as JSON.
_STATE_SCHEMA = (
    f"{_KEY_SCHEMA}, {_SUMMARY_SCHEMA}, blocks array<string>, receipts array<string>"
)


@dataclass(frozen=True)
class AssemblyResult:
    """The output of a :class:`BlockAssembler` for one increment.

    Attributes:
        status: One row per block with new records: whether it ``is_new``, was emitted in this increment
            (``passed``) and is complete (``done``). The block number is null while only its head or
            receipts have arrived.
        blocks: The records of the emitted blocks.
        receipts: The first receipt of each of their transactions. Later duplicates may arrive after the
            block is written, so they must not affect the result.
    """

    status: DataFrame
    blocks: DataFrame
    receipts: DataFrame

    def with_receipts(self, transactions: DataFrame) -> DataFrame:
        """Left join the ``receipt`` column onto the transactions of ``blocks``."""
        return transactions.join(self.receipts.hint("merge"), TRANSACTION_KEY, "left")

    def settled(self, *, with_header: bool = False) -> DataFrame:
        """Return EVM transactions with their ``receipt``. An empty block yields one row with a null index."""
        return self.with_receipts(
            evm.explode_transactions(
                self.blocks, with_header=with_header, keep_empty=True
            )
        )


@dataclass(frozen=True)
class BlockAssembler:
    """Emits each block once, when it is complete. Its table names start with ``prefix``.

    ``pending_blocks`` lists the blocks with missing receipts and the affected transactions. In ``cursors``, a
    chain's ``next_block`` is its lowest pending block number, or its highest plus one if none is pending. The
    cursor is saved after the increment's other writes, so it never advances past an unwritten block.
    ``hash_field`` is the name of the transaction hash field in this ledger family's blocks.
    """

    prefix: str = ""
    hash_field: str = "hash"

    def admit(
        self,
        increment: Increment,
        blocks: DataFrame,
        receipts: DataFrame,
        heads: DataFrame | None = None,
        *,
        reopen: bool = False,
    ) -> AssemblyResult:
        """Merge new records into the state and return the blocks they complete.

        If ``heads`` is given, a block must also have been announced. With ``reopen``, a previously emitted
        block can be emitted again if it is redelivered.
        """
        arrivals = self._arrivals(blocks, receipts, heads)
        prev_state = increment.recall(
            self._states, _STATE_SCHEMA, arrivals.select(*BLOCK_KEY)
        )
        status = increment.write(
            self._status,
            _compute_block_status(arrivals, prev_state, heads is not None, reopen),
        )

        def union_buffered(incoming: DataFrame, column: str) -> DataFrame:
            buffered = transform(
                column,
                lambda record: from_json(record, incoming.schema, NO_JSON_LIMITS),
            )
            return (
                incoming.unionByName(prev_state.select(inline(buffered)))
                if increment.number
                else incoming
            )

        blocks, receipts = union_buffered(blocks, "blocks"), union_buffered(
            receipts, "receipts"
        )
        increment.start(
            lambda: increment.write(
                self._states, _build_block_state(status, blocks, receipts)
            )
        )
        self._track_progress(increment, status)
        excluded = status.where("NOT passed")
        first_receipts = first_per_key(
            receipts.join(excluded, BLOCK_KEY, "left_anti"),
            TRANSACTION_KEY,
            ARRIVAL_ORDER,
        )
        completed_blocks = distinct_blocks(
            blocks.join(excluded, BLOCK_KEY, "left_anti")
        )
        return AssemblyResult(
            status, completed_blocks, first_receipts.select(*TRANSACTION_KEY, "receipt")
        )

    def pending_after(self, increment: Increment, status: DataFrame) -> DataFrame:
        """Return all blocks with missing receipts after applying this increment's ``status``."""
        unchanged = increment.previous(self._pending, _PENDING_SCHEMA).join(
            status, BLOCK_KEY, "left_anti"
        )
        return (
            status.where("missing_receipts > 0")
            .select(*unchanged.columns)
            .unionByName(unchanged)
        )

    def pending_before(self, increment: Increment) -> DataFrame:
        """Return the blocks missing receipts as of the previous increment; empty if this assembler is unused."""
        if SharedPath(increment.spark, f"{increment.folder}/{self._pending}").exists():
            return increment.previous(self._pending, _PENDING_SCHEMA)
        return empty_table(increment.spark, _PENDING_SCHEMA)

    def pending(self, tables: Tables) -> DataFrame:
        """Return the blocks currently missing receipts; empty if this assembler is unused."""
        increments = tables.increments(self._pending)
        return (
            tables.latest(self._pending)
            if increments
            else empty_table(tables.spark, _PENDING_SCHEMA)
        )

    def blocks(self, tables: Tables) -> DataFrame:
        """Return each received block's latest ``transactions`` and ``missing_receipts`` counts and ``done`` flag."""
        columns = [
            *BLOCK_KEY,
            "block_number",
            "transactions",
            "missing_receipts",
            "done",
        ]
        status_history = tables.versions(self._status).where("block_number IS NOT NULL")
        return last_per_key(status_history, BLOCK_KEY, [INCREMENT]).select(*columns)

    def cursors(self, tables: Tables) -> DataFrame:
        """Return each chain's ``highest_block`` and ``next_block``."""
        return tables.latest(self._cursors)

    def _arrivals(
        self, blocks: DataFrame, receipts: DataFrame, heads: DataFrame | None
    ) -> DataFrame:
        """Return one narrow row per record: the transaction hashes of a ``block``, or the ``hash`` of a receipt."""
        summary = struct_of(
            *ARRIVAL_ORDER,
            "block_number",
            listed=or_empty(f"transactions.{self.hash_field}"),
        )
        sources = {
            "block": project(blocks, *BLOCK_KEY, block=summary),
            "receipt": receipts.select(*TRANSACTION_KEY),
        }
        return union_with_source_tag(
            sources if heads is None else sources | {"head": heads.select(*BLOCK_KEY)}
        )

    def _track_progress(self, increment: Increment, status: DataFrame) -> None:
        pending = self.pending_after(increment, status)
        increment.start_writing(self._pending, pending)
        save_cursors(
            increment,
            self._cursors,
            ["chain"],
            status.where("block_number IS NOT NULL"),
            pending,
        )

    @property
    def _status(self) -> str:
        return f"{self.prefix}block_status"

    @property
    def _states(self) -> str:
        return f"{self.prefix}block_states"

    @property
    def _pending(self) -> str:
        return f"{self.prefix}pending_blocks"

    @property
    def _cursors(self) -> str:
        return f"{self.prefix}cursors"


EVM_ASSEMBLER = BlockAssembler()
ANNOUNCED_ASSEMBLER = BlockAssembler("announced_")
STARKNET_ASSEMBLER = BlockAssembler("starknet_", hash_field="transaction_hash")


def save_cursors(
    increment: Increment,
    name: str,
    keys: Sequence[str],
    seen: DataFrame,
    pending: DataFrame,
) -> None:
    """After all other writes, save each key's ``next_block``: the lowest pending, else the highest seen plus one."""
    block_numbers = {
        "seen": project(seen, *keys, highest_block="block_number"),
        "before": increment.previous(
            name,
            ", ".join([*(f"{key} string" for key in keys), "highest_block bigint"]),
        ),
        "pending": project(pending, *keys, pending="block_number"),
    }
    highest_block = F.max("highest_block").alias("highest_block")
    next_block = expr("coalesce(min(pending), try_add(max(highest_block), 1))").alias(
        "next_block"
    )
    increment.write_last(
        name,
        union_with_source_tag(block_numbers)
        .groupBy(*keys)
        .agg(highest_block, next_block),
    )


def progress_report(tables: Tables, table: str) -> DataFrame:
    """Report each block's row count, missing receipts and chain cursor for a table fed by ``EVM_ASSEMBLER``."""
    row_counts = tables.appended(table).groupBy(*BLOCK_KEY).count()
    blocks = EVM_ASSEMBLER.blocks(tables).join(row_counts, BLOCK_KEY, "left")
    return project(
        per_chain_join(blocks, EVM_ASSEMBLER.cursors(tables), "block_hash"),
        *BLOCK_KEY,
        "block_number",
        "transactions",
        "missing_receipts",
        written_rows="coalesce(count, 0)",
        next_block="next_block",
    )


def _compute_block_status(
    arrivals: DataFrame, prev_state: DataFrame, require_head: bool, reopen: bool
) -> DataFrame:
    """Compute the status of each block in ``arrivals`` by merging its new records with ``prev_state``."""
    summaries = project(prev_state, *BLOCK_KEY, earlier=struct_of(*_SUMMARY_COLUMNS))
    aggregated = (
        arrivals.unionByName(summaries, allowMissingColumns=True)
        .groupBy(*BLOCK_KEY)
        .agg(
            F.min("block").alias("block"),
            collect_set("hash").alias("hashes"),
            expr(f"bool_or({SOURCE} <=> 'head')").alias("has_head"),
            F.max("earlier").alias("earlier"),
        )
    )
    with_state = project(
        aggregated,
        "*",
        known=f"if({reopen} AND earlier.done AND block IS NOT NULL, NULL, earlier)",
    )
    updated = project(
        with_state,
        *BLOCK_KEY,
        block_number="coalesce(known.block_number, block.block_number)",
        transactions="coalesce(known.transactions, bigint(array_size(block.listed)))",
        is_new="earlier.block_number IS NULL AND block IS NOT NULL",
        announced=f"{not require_head} OR has_head OR earlier.announced IS TRUE",
        was_done="known.done IS TRUE",
        wanted="coalesce(known.missing, block.listed)",
        at_hand=f"array_union(hashes, {or_empty('known.received')})",
    )
    # A hash listed twice in a block must count as missing twice, but array_except removes duplicates.
    with_duplicates = (
        "filter(wanted, own -> own IS NULL OR array_contains(lacking, own))"
    )
    missing = (
        f"if(size(array_distinct(wanted)) < size(wanted), {with_duplicates}, lacking)"
    )
    with_missing = project(
        updated, "*", missing=let("lacking", "array_except(wanted, at_hand)", missing)
    )
    is_complete = "announced AND array_size(missing) <=> 0"
    return project(
        with_missing,
        "* EXCEPT (was_done, wanted, at_hand)",
        missing_receipts=f"bigint({size_or_zero('missing')})",
        received="if(block_number IS NULL, at_hand, NULL)",
        done=is_complete,
        passed=f"{is_complete} AND NOT was_done",
    )


def _build_block_state(
    status: DataFrame, blocks: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Build each block's state: its summary and, while it is incomplete, the first copy of each of its records."""

    def serialize_pending(records: DataFrame, key: Sequence[str]) -> DataFrame:
        pending = first_per_key(
            records.join(status.where("NOT done"), BLOCK_KEY, "left_semi"),
            key,
            ARRIVAL_ORDER,
        )
        return project(pending, *BLOCK_KEY, part="to_json(struct(*))")

    buffers = {
        "blocks": serialize_pending(blocks, BLOCK_KEY),
        "receipts": serialize_pending(receipts, TRANSACTION_KEY),
    }
    rows = union_with_source_tag(
        buffers
        | {"status": project(status, *BLOCK_KEY, outline=struct_of(*_SUMMARY_COLUMNS))}
    )
    buffer_aggs = (
        expr(f"collect_list(part) FILTER (WHERE {SOURCE} = '{kind}')").alias(kind)
        for kind in buffers
    )
    per_block = rows.groupBy(*BLOCK_KEY).agg(
        F.max("outline").alias("outline"), *buffer_aggs
    )
    return per_block.select(*BLOCK_KEY, "outline.*", *buffers)
