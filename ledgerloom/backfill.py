"""Backfill historical block ranges from nodes or archived responses."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, least, sort_array

from ledgerloom.chains import evm
from ledgerloom.chains.blocks import BLOCK_KEY, distinct_blocks
from ledgerloom.functions.numbers import hex_to_long
from ledgerloom.functions.sql import literal, project
from ledgerloom.operators.joins import per_chain_join, range_join, filter_by_keys
from ledgerloom.run import read_records
from ledgerloom.sources import lists
from ledgerloom.sources.documents import DocumentLayout
from ledgerloom.sources.feeds import RowFeed
from ledgerloom.sources.live import fetch_blocks, look_up_transactions
from ledgerloom.sources.nodes import EvmNode, Node
from ledgerloom.storage import checkpoint

_BATCHES_PER_ROW = 10_000


class BlockFetcher(Protocol):
    """Interface for a backfill's block source."""

    def tips(self) -> DataFrame:
        """Return (chain, tip) rows with the highest available block number per chain."""

    def blocks(self, ranges: DataFrame, batch_size: int) -> DataFrame:
        """Return deduplicated block records covering ``ranges``. May include blocks outside them."""

    def with_receipts(
        self, block_numbers: DataFrame, batch_size: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return deduplicated EVM blocks and their receipt records for materialized (chain, block_number) rows."""


@dataclass(frozen=True)
class ArchiveFetcher:
    """Serves deduplicated blocks and optional ``receipts`` records decoded from archived responses."""

    archived: DataFrame
    receipts: DataFrame | None = None

    def tips(self) -> DataFrame:
        return self.archived.groupBy("chain").agg(F.max("block_number").alias("tip"))

    def blocks(self, ranges: DataFrame, batch_size: int) -> DataFrame:
        return self.archived

    def with_receipts(
        self, block_numbers: DataFrame, batch_size: int
    ) -> tuple[DataFrame, DataFrame]:
        blocks = checkpoint(filter_by_keys(self.archived, block_numbers))
        return blocks, filter_by_keys(self.receipts, blocks.select(*BLOCK_KEY))


@dataclass(frozen=True)
class NodeFetcher:
    """Fetches blocks from each chain's node and parses the responses with ``layout``."""

    spark: SparkSession
    nodes: Mapping[str, Node]
    layout: DocumentLayout
    connections: int = 4

    def tips(self) -> DataFrame:
        heads = [(chain, node.head()) for chain, node in self.nodes.items()]
        return self.spark.createDataFrame(heads, "chain string, tip bigint")

    def blocks(self, ranges: DataFrame, batch_size: int) -> DataFrame:
        ranges_with_tip = per_chain_join(ranges, self.tips(), "range_start")
        clamped_ranges = ranges_with_tip.withColumn(
            "range_end", least("range_end", "tip")
        )
        responses = checkpoint(
            fetch_blocks(
                split_ranges_into_batches(clamped_ranges, batch_size),
                self.nodes,
                self.connections,
            )
        )
        return distinct_blocks(read_records(RowFeed(responses), self.layout))

    def with_receipts(
        self, block_numbers: DataFrame, batch_size: int
    ) -> tuple[DataFrame, DataFrame]:
        available = (
            per_chain_join(block_numbers, self.tips(), "block_number")
            .where("block_number <= tip")
            .drop("tip")
        )
        responses = RowFeed(
            checkpoint(
                fetch_blocks(
                    batch_block_numbers(available, batch_size),
                    self.nodes,
                    self.connections,
                )
            )
        )
        return distinct_blocks(read_records(responses, self.layout)), read_records(
            responses, evm.RECEIPTS
        )


def split_ranges_into_batches(ranges: DataFrame, batch_size: int) -> DataFrame:
    """Split ranges into (chain, numbers) batches, exploding in two steps to bound array sizes."""
    stride = batch_size * _BATCHES_PER_ROW
    valid_ranges = ranges.where("range_start <= range_end")
    chunks = project(
        valid_ranges,
        "chain",
        "range_end",
        stretch=f"explode(sequence(range_start, range_end, {stride}))",
    )
    batch_starts = f"explode(sequence(stretch, least(stretch + {stride - 1}, range_end), {batch_size}))"
    batches = project(chunks, "chain", "range_end", first=batch_starts)
    return project(
        batches,
        "chain",
        numbers=f"sequence(first, least(first + {batch_size - 1}, range_end))",
    )


def batch_block_numbers(block_numbers: DataFrame, batch_size: int) -> DataFrame:
    """Group (chain, block_number) rows into (chain, numbers) batches of at most ``batch_size`` nearby blocks."""
    grouped = block_numbers.dropna().groupBy(
        "chain", expr(f"block_number DIV {batch_size:d}")
    )
    return grouped.agg(sort_array(collect_set("block_number")).alias("numbers")).select(
        "chain", "numbers"
    )


def lookup_transaction_blocks(
    user_lists: DataFrame, nodes: Mapping[str, EvmNode]
) -> DataFrame:
    """Query the nodes for the (chain, block_number) of each ``tx`` entry. The block number is null if unknown."""
    tx_hashes = (
        lists.entries(user_lists, "tx").where("entry <> ''").toDF("chain", "hash")
    )
    block_number_expr = hex_to_long("get_json_object(body, '$.result.blockNumber')")
    return checkpoint(
        project(
            look_up_transactions(tx_hashes, nodes),
            "chain",
            block_number=block_number_expr,
        )
    )


def backfill(
    ranges: DataFrame, fetcher: BlockFetcher, batch_size: int = 10
) -> DataFrame:
    """Fetch the blocks in each (chain, range_start, range_end) and add their ``batch`` index."""
    fetched = fetcher.blocks(ranges, batch_size)
    blocks = range_join(
        fetched,
        ranges,
        ["chain"],
        point="block_number",
        start="range_start",
        end="range_end",
    )
    return project(
        blocks, "*", batch=f"(block_number - range_start) DIV {batch_size:d}"
    )


def backfill_range(
    spark: SparkSession,
    fetcher: BlockFetcher,
    chain: str,
    start: int,
    end: int,
    batch_size: int = 10,
) -> DataFrame:
    """Run :func:`backfill` for one chain from block ``start`` to ``end``, inclusive."""
    bounds = project(
        spark.range(1),
        chain=literal(chain),
        range_start=f"{start:d}L",
        range_end=f"{end:d}L",
    )
    # Checkpoint so that constant folding does not remove the chain literal and leave the joins without a key.
    return backfill(checkpoint(bounds), fetcher, batch_size)
