"""Ingest transactions and detect reorgs for chains of every ledger family in a single stream.

Each block's transactions are appended once to the table for its kind, after any required receipts or pages arrive.
Separately, every incoming block, including duplicates, is checked against the recent blocks of its kind and chain.
All kinds share one reorg detection pass, so its Spark job count per increment does not grow with the number of families.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from ledgerloom.chains import evm
from ledgerloom.chains.blocks import BLOCK_KEY
from ledgerloom.functions.sql import project
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.streaming.assembly import EVM_ASSEMBLER
from ledgerloom.streaming.heads import (
    IS_FETCHED,
    VERDICTS,
    to_ordered_heads,
    classify_increment,
)
from ledgerloom.streaming.increments import Increment, Tables
from ledgerloom.streaming.ledgers import LEDGER_KINDS, LedgerKind, LedgerIngest

EVM = "evm"
WATCHED_KINDS = {
    EVM: LedgerKind(evm.BLOCK_TRANSACTIONS, "hash", counterpart=evm.RECEIPTS)
} | LEDGER_KINDS
# Maps each node family to the response kind that contains its blocks with their transactions.
KIND_BY_FAMILY = {
    "evm": EVM,
    "bitcoin": "block",
    "icp": "icp_ledger",
    "icp.rosetta": "icp_rosetta",
    "solana": "solana_block",
    "starknet": "starknet_block",
    "stellar": "stellar_ledger",
    "vechain": "vechain_expanded",
}
DISPLACEMENTS = "displacements"

_KEY = ["kind", *BLOCK_KEY]
# Two kinds may report the same chain, so reorg detection uses a composite key. Kind names never contain a slash.
_COMPOSITE_KEY = "concat(kind, '/', chain)"
_COMPOSITE_KEY_PARTS = {
    "kind": "substring_index(chain, '/', 1)",
    "chain": "substr(chain, instr(chain, '/') + 1)",
}


@dataclass(frozen=True)
class LedgerWatcher:
    """A job that ingests a subset of ``WATCHED_KINDS`` and tracks the last ``depth`` blocks per kind and chain.

    :meth:`step` accepts raw responses, either replayed or fetched from live nodes.
    """

    kinds: Sequence[str] = tuple(WATCHED_KINDS)
    depth: int = 10

    def __post_init__(self) -> None:
        if not self.kinds or set(self.kinds) - WATCHED_KINDS.keys():
            raise ValueError(f"choose the kinds from {', '.join(WATCHED_KINDS)}")
        if self.depth < 1:
            raise ValueError("depth must be at least 1")

    @property
    def sources(self) -> list[str]:
        """The names of the archive tables that contain the configured kinds."""
        layouts = (
            layout
            for name in self.kinds
            for layout in (WATCHED_KINDS[name].blocks, WATCHED_KINDS[name].counterpart)
        )
        return sorted({layout.table for layout in layouts if layout})

    def step(self, increment: Increment, responses: DataFrame) -> None:
        """Ingest transactions and detect reorgs for one increment of raw responses."""
        layouts = {name: WATCHED_KINDS[name].blocks for name in self.kinds}
        blocks = dict(
            zip(layouts, increment.records_of(*layouts.values()), strict=True)
        )
        increment.start(self._judge, increment, blocks)
        if EVM in blocks:
            increment.start(
                _write_complete_blocks,
                increment,
                blocks[EVM],
                increment.records(evm.RECEIPTS),
            )
        if non_evm_kinds := [name for name in blocks if name != EVM]:
            LedgerIngest(non_evm_kinds).step(increment, responses)

    def fates(self, tables: Tables) -> DataFrame:
        """Return the reorg status of each block.

        ``received`` counts its arrivals and ``displaced`` counts the blocks it displaced. A block is canonical
        (``standing``) unless it was displaced after it was last accepted. A block received with multiple block
        numbers is reported under the first.
        """
        columns = ["block_hash", "block_number"]
        arrivals = project(
            tables.appended(VERDICTS),
            *columns,
            "seq",
            "displaced",
            "fresh",
            **_COMPOSITE_KEY_PARTS,
        )
        displacements = project(
            tables.appended(DISPLACEMENTS),
            *columns,
            "displaced_by",
            **_COMPOSITE_KEY_PARTS,
        )
        return (
            arrivals.unionByName(displacements, allowMissingColumns=True)
            .groupBy(*_KEY)
            .agg(
                min_by("block_number", "seq").alias("block_number"),
                count("seq").alias("received"),
                F.sum("displaced").alias("displaced"),
                expr(
                    "(max(displaced_by) > max(seq) FILTER (WHERE fresh)) IS NOT TRUE"
                ).alias("standing"),
            )
        )

    def standing(self, tables: Tables, kind: str) -> DataFrame:
        """Return the stored transactions for ``kind``, excluding those in displaced blocks."""
        displaced = self.fates(tables).where(~col("standing") & (col("kind") == kind))
        return tables.appended(kind).join(displaced, BLOCK_KEY, "left_anti")

    def report(self, tables: Tables) -> DataFrame:
        """Return the reorg statuses from :meth:`fates`, with each block's stored row count as ``records``."""
        stored = union_with_source_tag(
            {name: tables.appended(name).select(*BLOCK_KEY) for name in self.kinds},
            "kind",
        )
        with_counts = self.fates(tables).join(
            stored.groupBy(*_KEY).count(), _KEY, "left"
        )
        return project(with_counts, "* EXCEPT (count)", records="coalesce(count, 0)")

    def _judge(self, increment: Increment, blocks: dict[str, DataFrame]) -> None:
        head_columns = {*BLOCK_KEY, "block_number", *ARRIVAL_ORDER, IS_FETCHED}
        projected = {
            name: df.select(*filter(head_columns.__contains__, df.columns))
            for name, df in blocks.items()
        }
        heads = to_ordered_heads(
            increment,
            union_with_source_tag(projected, "kind").withColumn(
                "chain", expr(_COMPOSITE_KEY)
            ),
        )
        increment.start_writing(
            DISPLACEMENTS,
            classify_increment(increment, heads, self.depth).displacements,
        )


def _write_complete_blocks(
    increment: Increment, blocks: DataFrame, receipts: DataFrame
) -> None:
    increment.start_writing(
        EVM,
        evm.transactions(EVM_ASSEMBLER.admit(increment, blocks, receipts).settled()),
    )
