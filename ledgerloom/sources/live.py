"""Spark data sources backed by live nodes. Blocks are always fetched on the executors.

Every source returns rows of ``RESPONSE_SCHEMA``. Wrap them in a
:class:`~ledgerloom.sources.feeds.RowFeed` so that decoders can read them like archive tables.
"""

import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ledgerloom.sources.nodes import Answer, EvmNode, Node

# ``seq`` is the response timestamp in microseconds. ``tx_hash`` duplicates ``asked`` for transaction lookups.
RESPONSE_SCHEMA = """seq bigint, received_at timestamp, chain string, source string, kind string, asked string,
    body string, tx_hash string"""

# A chain's cursor holds the block the stream started from and the next block to fetch.
CURSOR_COLUMNS = ("first_block", "next_block")
Cursors = dict[str, dict[str, int]]


@dataclass(frozen=True)
class FollowConfig:
    """Block range, batching and concurrency settings for a block stream.

    Attributes:
        start: First block per chain; unlisted chains start at their latest. Saved progress takes precedence.
        end: Last block per chain; unlisted chains stream indefinitely.
        lag: Number of blocks to stay behind the head, to avoid shallow reorgs.
        reask: Number of preceding blocks to refetch with the new ones, to detect reorgs.
        batch_size: Maximum number of blocks per request.
        keep_last: Fetch only the last N blocks of each batch, to keep up with an overloaded chain.
        connections: Maximum number of concurrent tasks per node.
        blocks_per_increment: Maximum number of new blocks per chain between progress checkpoints.
    """

    start: Mapping[str, int] = field(default_factory=dict)
    end: Mapping[str, int] = field(default_factory=dict)
    lag: int = 0
    reask: int = 0
    batch_size: int = 10
    keep_last: int | None = None
    connections: int = 4
    blocks_per_increment: int = 100_000

    def advance(
        self, chain: str, cursor: dict[str, int] | None, head: int
    ) -> dict[str, int]:
        """Return a chain's cursor after the next micro-batch. The cursor never moves backwards."""
        last_block = min(head - self.lag, self.end.get(chain, head))
        cursor = cursor or dict.fromkeys(
            CURSOR_COLUMNS, self.start.get(chain, max(last_block, 0))
        )
        new_block_count = min(
            max(last_block + 1 - cursor["next_block"], 0), self.blocks_per_increment
        )
        return cursor | {"next_block": cursor["next_block"] + new_block_count}

    def has_ended(self, cursors: Cursors) -> bool:
        """Return whether every chain is past its configured end block."""
        return all(
            cursor["next_block"] > self.end.get(chain, math.inf)
            for chain, cursor in cursors.items()
        )

    def shares(self, numbers: range) -> list[range]:
        """Partition the block numbers across connections, aligned to batch boundaries."""
        batches_per_connection = max(
            1, math.ceil(len(numbers) / (self.batch_size * self.connections))
        )
        return _pieces(numbers, batches_per_connection * self.batch_size)

    def batches(self, numbers: range) -> list[range]:
        """Return the block numbers to fetch, as one range per request."""
        return [
            batch[-self.keep_last :] if self.keep_last else batch
            for batch in _pieces(numbers, self.batch_size)
        ]


def _pieces(numbers: range, size: int) -> list[range]:
    return [numbers[offset : offset + size] for offset in range(0, len(numbers), size)]


def read_block_stream(
    spark: SparkSession,
    nodes: Mapping[str, Node],
    config: FollowConfig,
    saved_cursors: Cursors,
    *,
    at_once: bool = False,
) -> DataFrame:
    """Stream each chain's new blocks, with the ``CURSOR_COLUMNS`` of their micro-batch.

    Spark does not pass the current offset when it requests the latest one, so the source needs
    ``saved_cursors`` to resume after a restart. :mod:`ledgerloom.streaming.following` provides them.
    ``at_once`` forces an initial micro-batch even if no chain has a new block.
    """
    schema = ", ".join(
        [RESPONSE_SCHEMA, *(f"{name} bigint" for name in CURSOR_COLUMNS)]
    )
    run_marker = {"started_at": time.time_ns()} if at_once else {}
    return _load_stream(
        spark, BlockReader(dict(nodes), config, dict(saved_cursors), run_marker), schema
    )


def poll_pools(spark: SparkSession, nodes: Mapping[str, EvmNode]) -> DataFrame:
    """Stream one snapshot of each chain's transaction pool per trigger."""
    return _load_stream(spark, PoolReader(dict(nodes)), RESPONSE_SCHEMA)


def fetch_blocks(
    batches_df: DataFrame, nodes: Mapping[str, Node], connections: int = 4
) -> DataFrame:
    """Fetch blocks for each (chain, numbers) row, where ``numbers`` lists the blocks in one request."""
    return _fetch_responses(
        batches_df.select("chain", "numbers"),
        nodes,
        connections,
        lambda node, numbers: node.blocks(numbers),
    )


def fetch_late_receipts(
    pending_df: DataFrame, nodes: Mapping[str, EvmNode], connections: int = 4
) -> DataFrame:
    """Fetch the ``missing`` receipts for each (chain, block_hash)."""
    requests_df = pending_df.select(
        "chain", struct("block_hash", "missing").alias("block")
    )
    return _fetch_responses(
        requests_df,
        nodes,
        connections,
        lambda node, block: node.late_receipts(*block.values()),
    )


def look_up_transactions(
    hashes_df: DataFrame,
    nodes: Mapping[str, EvmNode],
    connections: int = 4,
    *,
    traces: bool = False,
) -> DataFrame:
    """Fetch the transaction, and optionally its traces, for each distinct (chain, hash)."""
    requests_df = hashes_df.select("chain", "hash").distinct()
    return _fetch_responses(
        requests_df,
        nodes,
        connections,
        lambda node, tx_hash: node.transaction(tx_hash, traces=traces),
    )


@dataclass
class BlockReader(DataSourceStreamReader):
    """Stream reader that partitions each micro-batch into block ranges, one task per connection.

    Offsets are cursors plus an optional ``stamp`` that distinguishes them from all earlier offsets.
    """

    nodes: dict[str, Node]
    following: FollowConfig
    cursors: Cursors
    stamp: dict[str, int] = field(default_factory=dict)

    def initialOffset(self) -> Cursors:
        return {}

    def latestOffset(self) -> Cursors:
        self.cursors = {
            chain: self.following.advance(chain, self.cursors.get(chain), node.head())
            | self.stamp
            for chain, node in self.nodes.items()
        }
        return self.cursors

    def partitions(self, start: Cursors, end: Cursors) -> Sequence[InputPartition]:
        # A micro-batch replayed after a failure can be ahead of the saved cursors.
        self.cursors = self.cursors | end
        tasks = []
        for chain, cursor in end.items():
            first_new_block = (
                start[chain]["next_block"] if chain in start else cursor["first_block"]
            )
            numbers = range(
                max(cursor["first_block"], first_new_block - self.following.reask),
                cursor["next_block"],
            )
            tasks += [
                InputPartition((chain, chunk, cursor))
                for chunk in self.following.shares(numbers) or [numbers]
            ]
        return tasks

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        chain, numbers, cursor = partition.value
        ordered_cursor = {name: cursor[name] for name in CURSOR_COLUMNS}
        for batch in self.following.batches(numbers):
            yield from _to_record_batches(
                chain, self.nodes[chain].blocks(batch), **ordered_cursor
            )


@dataclass
class PoolReader(DataSourceStreamReader):
    """Stream reader that polls each chain's transaction pool whenever Spark checks for new data."""

    nodes: dict[str, EvmNode]

    def initialOffset(self) -> dict:
        return {"polled_at": 0}

    def latestOffset(self) -> dict:
        return {"polled_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [InputPartition(chain) for chain in self.nodes]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(partition.value, [self.nodes[partition.value].pool()])


def _load_stream(
    spark: SparkSession, reader: DataSourceStreamReader, row_schema: str
) -> DataFrame:
    """Register and load a single-use source wrapping ``reader``, since source options can only be strings."""
    source_name = f"nodes_{uuid.uuid4().hex}"

    class NodeSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return row_schema

        def streamReader(self, schema: object) -> DataSourceStreamReader:
            return reader

    spark.dataSource.register(NodeSource)
    return spark.readStream.format(source_name).load()


def _fetch_responses(
    questions: DataFrame,
    nodes: Mapping[str, Node],
    connections: int,
    ask: Callable[[Node, object], Iterable[Answer]],
) -> DataFrame:
    # Partition by (chain, connection ID) to limit each node to ``connections`` concurrent tasks.
    connection_id = pmod(xxhash64(*questions.columns), lit(connections))
    supported_df = questions.where(col("chain").isin(*nodes))
    partitioned_df = supported_df.repartition(
        4 * connections * len(nodes), "chain", connection_id
    )
    return partitioned_df.mapInArrow(
        partial(_fetch_partition, nodes=dict(nodes), ask=ask), RESPONSE_SCHEMA
    )


def _fetch_partition(
    questions: Iterable[pa.RecordBatch],
    nodes: dict[str, Node],
    ask: Callable[[Node, object], Iterable[Answer]],
) -> Iterator[pa.RecordBatch]:
    for batch in questions:
        for chain, request in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            yield from _to_record_batches(chain, ask(nodes[chain], request))


def _to_record_batches(
    chain: str, answers: Iterable[Answer], **numbers: int
) -> Iterator[pa.RecordBatch]:
    """Yield one Arrow batch per response. A body can reach 100 MB, so responses are not buffered."""
    for response in answers:
        timestamp_us = time.time_ns() // 1000
        string_fields = {
            "chain": chain,
            **response._asdict(),
            "tx_hash": response.asked,
        }
        yield pa.record_batch(
            {
                "seq": [timestamp_us],
                "received_at": pa.array([timestamp_us], pa.timestamp("us", "UTC")),
                **{
                    name: pa.array([text], pa.string())
                    for name, text in string_fields.items()
                },
                **{name: [number] for name, number in numbers.items()},
            }
        )
