"""Stream chain heads and mempool transactions from live nodes."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerloom.backfill import batch_block_numbers
from ledgerloom.chains import evm, mempool
from ledgerloom.run import read_records
from ledgerloom.sources.documents import DocumentLayout
from ledgerloom.sources.feeds import SOURCE
from ledgerloom.sources.live import (
    CURSOR_COLUMNS,
    Cursors,
    FollowConfig,
    read_block_stream,
    fetch_blocks,
    fetch_late_receipts,
    look_up_transactions,
)
from ledgerloom.sources.nodes import EvmNode, Node
from ledgerloom.streaming.assembly import ANNOUNCED_ASSEMBLER, EVM_ASSEMBLER
from ledgerloom.streaming.heads import IS_FETCHED
from ledgerloom.streaming.increments import (
    Increment,
    RunningJob,
    Step,
    Tables,
    run_with_restarts,
    start,
)
from ledgerloom.streaming.mempool import get_previous_polls

RESPONSES = "answers"
CURSORS = "fetch_cursors"


def follow_chains(
    spark: SparkSession,
    nodes: Mapping[str, Node],
    config: FollowConfig,
    step: Step,
    folder: str,
    every: str = "5 seconds",
) -> Tables:
    """Poll the nodes for new blocks and run ``step`` on the responses until every chain reaches its end.

    The query restarts after failures and resumes from the checkpoint in ``folder``. The ``fetch_cursors``
    table in that folder records how far each chain has been fetched. Receipts that the step is still
    missing are requested again in every increment and on every start.
    """
    tables = Tables(spark, folder)

    def process_batch(increment: Increment, fetched: DataFrame) -> None:
        responses = _persist_responses(
            increment,
            RESPONSES,
            _with_late_receipts(increment, fetched, nodes, config.connections),
        )
        increment.hand_over(step, _mark_as_fetched(responses.drop(*CURSOR_COLUMNS)))
        new_cursors = responses.select("chain", *CURSOR_COLUMNS)
        cursors = new_cursors.unionByName(
            increment.previous(CURSORS, new_cursors.schema)
        ).groupBy("chain")
        increment.write(
            CURSORS, cursors.agg(*(F.max(name).alias(name) for name in CURSOR_COLUMNS))
        )

    def has_ended(query: RunningJob) -> bool:
        end_offset = (
            query.lastProgress
            and json.loads(query.lastProgress.json)["sources"][0]["endOffset"]
        )
        return bool(end_offset) and config.has_ended(end_offset)

    def start_query() -> RunningJob:
        has_pending_blocks = not EVM_ASSEMBLER.pending(tables).isEmpty()
        stream = read_block_stream(
            spark, nodes, config, load_cursors(tables), at_once=has_pending_blocks
        )
        return start(stream, process_batch, folder, every)

    run_with_restarts(start_query, until=has_ended)
    return tables


def load_cursors(tables: Tables) -> Cursors:
    """Load the cursor of each followed chain as of the latest increment."""
    rows = tables.latest(CURSORS).collect() if tables.increments(CURSORS) else []
    return {row.chain: {name: row[name] for name in CURSOR_COLUMNS} for row in rows}


def with_head_block_fetch(step: Step, nodes: Mapping[str, EvmNode]) -> Step:
    """Wrap a step over pushed frames to first fetch the block and receipts of each announced head."""

    def fetch(increment: Increment) -> DataFrame:
        heads = read_records(increment.feed, evm.HEADS).select("chain", "block_number")
        fetched = fetch_blocks(
            batch_block_numbers(heads, FollowConfig.batch_size), nodes
        )
        return _mark_as_fetched(
            _with_late_receipts(increment, fetched, nodes, FollowConfig.connections)
        )

    return _with_prefetch(step, evm.HEADS, fetch)


def with_listed_block_fetch(
    step: Step, nodes: Mapping[str, Node], config: FollowConfig
) -> Step:
    """Return a step that fetches the block for each (chain, block_number) row and runs ``step`` on the responses."""

    def fetch_and_process(increment: Increment, block_numbers: DataFrame) -> None:
        fetched = fetch_blocks(
            batch_block_numbers(block_numbers, config.batch_size),
            nodes,
            config.connections,
        )
        increment.hand_over(
            step, _mark_as_fetched(_persist_responses(increment, RESPONSES, fetched))
        )

    return fetch_and_process


def with_transaction_lookup(
    step: Step, nodes: Mapping[str, EvmNode], *, traces: bool = False
) -> Step:
    """Wrap a step over pushed frames to first look up each pending transaction, optionally with its ``traces``."""

    def fetch(increment: Increment) -> DataFrame:
        return look_up_transactions(
            read_records(increment.feed, mempool.NOTIFICATIONS), nodes, traces=traces
        )

    return _with_prefetch(step, mempool.NOTIFICATIONS, fetch)


def with_pool_tracing(step: Step, nodes: Mapping[str, EvmNode]) -> Step:
    """Wrap a step over mempool snapshots to first fetch the traces of each new transaction."""

    def fetch(increment: Increment) -> DataFrame:
        snapshots = read_records(increment.feed, mempool.SNAPSHOT_HASHES)
        new_entries = mempool.find_new_entries(
            snapshots, get_previous_polls(increment, snapshots)
        )
        return look_up_transactions(new_entries, nodes, traces=True)

    return with_persisted_input(_with_prefetch(step, mempool.SNAPSHOTS, fetch))


def with_persisted_input(step: Step) -> Step:
    """Wrap a step to first persist its input, for non-replayable sources such as live mempool polls."""
    return lambda increment, rows: increment.hand_over(
        step, _persist_responses(increment, RESPONSES, rows)
    )


def _with_prefetch(
    step: Step, layout: DocumentLayout, fetch: Callable[[Increment], DataFrame]
) -> Step:
    def fetch_and_process(increment: Increment, _: DataFrame) -> None:
        incoming = increment.feed.raw(layout.table).withColumn(
            SOURCE, lit(layout.table)
        )
        if "kind" not in incoming.columns:
            incoming = incoming.withColumn("kind", lit(layout.kind))
        responses = _persist_responses(increment, "further_answers", fetch(increment))
        increment.hand_over(
            step, incoming.unionByName(responses, allowMissingColumns=True)
        )

    return fetch_and_process


def _mark_as_fetched(responses: DataFrame) -> DataFrame:
    return responses.withColumn(IS_FETCHED, lit(True))


def _persist_responses(
    increment: Increment, name: str, fetched: DataFrame
) -> DataFrame:
    """Persist node responses, since nodes may return different data when an increment is replayed."""
    return increment.write(name, fetched)


def _with_late_receipts(
    increment: Increment,
    fetched: DataFrame,
    nodes: Mapping[str, Node],
    connections: int,
) -> DataFrame:
    pending = EVM_ASSEMBLER.pending_before(increment).unionByName(
        ANNOUNCED_ASSEMBLER.pending_before(increment)
    )
    if pending.isEmpty():
        return fetched
    return fetched.unionByName(
        fetch_late_receipts(pending, nodes, connections), allowMissingColumns=True
    )
