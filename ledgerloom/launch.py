"""Run an :class:`~ledgerloom.ingest.IngestJob` on a feed identified by its address."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.backfill import lookup_transaction_blocks
from ledgerloom.ingest import IngestJob
from ledgerloom.sources import lists
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.feeds import RowFeed, read_kafka_feed, read_text_feed
from ledgerloom.sources.live import FollowConfig, poll_pools
from ledgerloom.sources.nodes import NODE_FAMILIES, EvmNode, HttpTransport, Node
from ledgerloom.streaming import following
from ledgerloom.streaming.block_lists import process_block_list
from ledgerloom.streaming.increments import Step, Tables, follow
from ledgerloom.streaming.watch import KIND_BY_FAMILY, LedgerWatcher

NODE_POLL_INTERVAL = "5 seconds"

_MEMPOOL_ENTITIES = {"mempool", "mempool.snapshot", "mempool.trace"}
_NODE_URL_PATTERN = re.compile(r"(?:(?P<family>[a-z.]+)\+)?(?P<url>https?://.+)")


@dataclass(frozen=True, repr=False)
class SourceConfig:
    """Configuration for reading a feed.

    Attributes:
        chain: The chain name assigned to the feed's rows.
        every: The polling interval. If unset, files and topics are read up to the end of the available data.
        delimiter: The message delimiter in text files.
        following: Controls which blocks are fetched from a node, and how.
        lookup_node: The address of the EVM node used to look up pushed heads and hashes.
        token: The bearer token for nodes.
        throttle: Delay in seconds before each request, per connection.
        receipts: The method for fetching receipts from an EVM node; see :class:`~ledgerloom.sources.nodes.EvmNode`.
        receipt_delay: Delay in seconds between fetching blocks and fetching their receipts.
        receipt_batch: The maximum number of receipt calls per request.
        receipt_throttle: Additional delay in seconds before each receipt request, per connection.
    """

    chain: str
    every: str | None = None
    delimiter: str = "\n"
    following: FollowConfig = FollowConfig()
    lookup_node: str | None = None
    token: str | None = None
    throttle: float = 0.0
    receipts: str | None = "block"
    receipt_delay: float = 0.0
    receipt_batch: int = EvmNode.receipt_batch
    receipt_throttle: float = 0.0

    def node(self, address: str) -> Node:
        """Create a node client for an address such as ``https://host`` or ``bitcoin+https://host``."""
        match = _NODE_URL_PATTERN.fullmatch(address)
        node_cls = NODE_FAMILIES.get(match["family"] or "evm") if match else None
        if node_cls is None:
            raise ValueError(
                f"a node's address is [FAMILY+]http(s)://HOST, with a family of {sorted(NODE_FAMILIES)}"
            )
        transport = HttpTransport(match["url"], self.token)
        if node_cls is not EvmNode:
            return node_cls(transport, self.throttle)
        return EvmNode(
            transport,
            self.throttle,
            receipts=self.receipts,
            receipt_delay=self.receipt_delay,
            receipt_batch=self.receipt_batch,
            receipt_throttle=self.receipt_throttle,
        )


def ingest_from(
    spark: SparkSession, job: IngestJob, address: str, folder: str, access: SourceConfig
) -> None:
    """Run a job until its feed ends. ``address`` is ``archive:FOLDER``, ``kafka://SERVERS/TOPIC``, a node or text files."""
    if address.startswith("archive:"):
        job.run(spark, Archive(spark, address.removeprefix("archive:")), folder)
    elif _NODE_URL_PATTERN.fullmatch(address):
        ingest_from_node(spark, job, access.node(address), folder, access)
    elif access.every or access.lookup_node or address.startswith("kafka://"):
        follow(
            read_message_stream(spark, address, access),
            _with_lookups(job, access),
            folder,
            access.every,
        )
    else:
        job.run(
            spark,
            RowFeed(
                read_text_feed(spark, address, access.chain, delimiter=access.delimiter)
            ),
            folder,
        )


def read_message_stream(
    spark: SparkSession, address: str, access: SourceConfig
) -> DataFrame:
    """Read a Kafka topic or a folder of text files as a stream of raw rows."""
    if address.startswith("kafka://"):
        servers, _, topic = address.removeprefix("kafka://").partition("/")
        return read_kafka_feed(
            spark, servers, topic, access.chain, startingOffsets="earliest"
        )
    return read_text_feed(
        spark, address, access.chain, delimiter=access.delimiter, streaming=True
    )


def ingest_from_node(
    spark: SparkSession, job: IngestJob, node: Node, folder: str, access: SourceConfig
) -> None:
    """Ingest the job's block list or the blocks containing its replayed transactions; otherwise follow the node."""
    nodes = {access.chain: node}
    poll_interval = access.every or NODE_POLL_INTERVAL
    options = job.options
    entity_names = {entity.name for entity in job.resolved}
    if entity_names & _MEMPOOL_ENTITIES:
        if entity_names - _MEMPOOL_ENTITIES:
            raise ValueError(
                "the pool is polled apart from blocks, so its entities need a feed of their own"
            )
        needs_traces = "mempool.trace" in entity_names
        step = (
            following.with_pool_tracing(job.step, nodes)
            if needs_traces
            else following.with_persisted_input(job.step)
        )
        follow(poll_pools(spark, nodes), step, folder, poll_interval)
    elif options.block_list is not None:
        _ingest_block_numbers(
            job,
            lists.parse_block_numbers(options.block_list),
            nodes,
            folder,
            access.following,
        )
    elif job.replay and options.transaction_list is not None:
        _ingest_block_numbers(
            job,
            lookup_transaction_blocks(options.transaction_list, nodes),
            nodes,
            folder,
            access.following,
        )
    else:
        following.follow_chains(
            spark, nodes, access.following, job.step, folder, poll_interval
        )


def watch_nodes(
    spark: SparkSession,
    nodes: Mapping[str, Node],
    folder: str,
    config: FollowConfig,
    poll_interval: str = NODE_POLL_INTERVAL,
) -> Tables:
    """Follow nodes of any family in one stream, retaining state for as many blocks per chain as are refetched."""
    if unknown_chains := {*config.start, *config.end} - nodes.keys():
        raise ValueError(f"there is no node for {', '.join(sorted(unknown_chains))}")
    families = (
        name
        for name, node_cls in NODE_FAMILIES.items()
        if any(isinstance(node, node_cls) for node in nodes.values())
    )
    watcher = LedgerWatcher([KIND_BY_FAMILY[name] for name in families], config.reask)
    return following.follow_chains(
        spark, nodes, config, watcher.step, folder, poll_interval
    )


def _ingest_block_numbers(
    job: IngestJob,
    numbers_df: DataFrame,
    nodes: dict[str, Node],
    folder: str,
    config: FollowConfig,
) -> None:
    step = following.with_listed_block_fetch(job.step, nodes, config)
    process_block_list(
        numbers_df, step, folder, per_increment=config.blocks_per_increment
    )


def _with_lookups(job: IngestJob, access: SourceConfig) -> Step:
    """Wrap the job's step with the node lookups its entities need to enrich pushed frames."""
    if not access.lookup_node:
        return job.step
    nodes = {access.chain: access.node(access.lookup_node)}
    entity_names = {entity.name for entity in job.resolved}
    if not entity_names & {"ws.transaction", "ws.block_transaction"}:
        return following.with_transaction_lookup(
            job.step, nodes, traces="ws.mempool.trace" in entity_names
        )
    if entity_names & {"ws.mempool", "ws.mempool.trace"}:
        raise ValueError(
            "pushed heads and pushed hashes are looked up apart, so they need a feed each"
        )
    return following.with_head_block_fetch(job.step, nodes)
