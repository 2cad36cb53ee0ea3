"""Monitor whether the block of each announced head arrives within a deadline.

Heads are matched to blocks with a stream-stream outer join. A head is emitted as soon as its block arrives, or
unmatched once the watermark passes its deadline, and is then evicted from the join state. For blocks, only the
timestamp is retained. It is kept indefinitely, since the head may arrive at any time.

The watermark follows the slower of the two feeds. Event times are clamped to be no earlier than the watermark, so
no row is dropped as late data. Only the actual arrival times determine whether a block met its deadline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from ledgerloom.chains import evm
from ledgerloom.chains.blocks import BLOCK_KEY, distinct_blocks
from ledgerloom.functions.sql import project
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.sources.feeds import SOURCE, union_with_source_tag
from ledgerloom.streaming.increments import Increment, Tables

UNMATCHED_HEADS = "unanswered_heads"

_HEAD_MATCHES = "head_answers"
_CLOCKS = "feed_clocks"
_CLOCKS_SCHEMA = "heads_ms bigint, blocks_ms bigint, watermark_ms bigint"
_RECEIVED_MS = "unix_millis(received_at)"
_HEADS = evm.HEADS.only()
_BLOCKS = evm.BLOCK_HEADERS.only()


def watch_deadlines(
    increment: Increment,
    rows: DataFrame,
    *,
    deadline_ms: int,
    lateness_ms: int = 0,
    last_seq: int | None = None,
) -> None:
    """Join heads to their blocks and append the heads that timed out to ``unanswered_heads``.

    Args:
        increment: An increment of a stream whose ``source`` column distinguishes frames from block responses.
        rows: The increment's input rows.
        deadline_ms: How long after its first announcement a block may arrive.
        lateness_ms: Allowed lateness relative to a feed's latest timestamp. If a block exceeds it, its head
            may already have been reported as unmatched.
        last_seq: The final ``seq`` of a bounded input. Reaching it expires all remaining deadlines.
    """
    if deadline_ms < 0:
        raise ValueError("deadline_ms must not be negative")
    heads, blocks = map(distinct_blocks, increment.records_of(_HEADS, _BLOCKS))
    prev_watermark_ms, watermark_ms = _advance_watermark(
        increment, rows, deadline_ms, lateness_ms, last_seq
    )

    def clamp_event_time(ms: str) -> str:
        return f"greatest(timestamp_millis({ms}), timestamp_micros({1000 * prev_watermark_ms + 1}L))"

    expiry = f"greatest({_RECEIVED_MS} + {deadline_ms:d}, {prev_watermark_ms}L) + 1"
    heartbeat = {
        "chain": "''",
        "block_hash": f"'tick {increment.number}'",
        "at": clamp_event_time(f"{watermark_ms}L"),
    }
    events = {
        "head": project(
            heads,
            *BLOCK_KEY,
            "block_number",
            ms=_RECEIVED_MS,
            at=clamp_event_time(expiry),
        ),
        "block": project(
            blocks,
            *BLOCK_KEY,
            ms=_RECEIVED_MS,
            at=clamp_event_time(f"{prev_watermark_ms}L"),
        ),
        "tick": project(increment.spark.range(1), **heartbeat),
    }
    joined = increment.through(
        _HEAD_MATCHES,
        union_with_source_tag(events),
        lambda stream: _join_heads_to_blocks(stream, deadline_ms),
    )
    increment.start_writing(
        UNMATCHED_HEADS,
        _verdicts(joined).where("NOT answered").drop("answered", "wait_ms"),
    )


def head_answers(tables: Tables) -> DataFrame:
    """Return each head that was matched in time (``answered``, with its ``wait_ms``) or has timed out."""
    return _verdicts(tables.appended(_HEAD_MATCHES))


def measure_max_lateness(rows: DataFrame) -> int:
    """Return the maximum time, in milliseconds, by which a stored row was received before one with a lower ``seq``."""
    timestamps = project(rows, "seq", ms=_RECEIVED_MS, feed="0")
    with_running_max = preceding(
        timestamps, ["feed"], Slicing.for_tasks(timestamps, "seq"), latest=("max", "ms")
    )
    return with_running_max.selectExpr("greatest(max(latest - ms), 0)").first()[0]


def _advance_watermark(
    increment: Increment,
    rows: DataFrame,
    deadline_ms: int,
    lateness_ms: int,
    last_seq: int | None,
) -> tuple[int, int]:
    """Advance and persist the watermark, returning its values before and after this increment."""

    def get_received_ms(table: str) -> Column:
        return when(col(SOURCE) == table, expr(_RECEIVED_MS))

    arrivals = rows.select(
        "seq",
        get_received_ms(_HEADS.table).alias("heads_ms"),
        get_received_ms(_BLOCKS.table).alias("blocks_ms"),
    )
    combined = arrivals.unionByName(
        increment.previous(_CLOCKS, _CLOCKS_SCHEMA), allowMissingColumns=True
    )
    latest = combined.agg(
        *(F.max(name).alias(name) for name in combined.columns)
    ).fillna(0, _CLOCKS_SCHEMA.split()[::2])
    final_watermark = expr(
        f"greatest(greatest(heads_ms, blocks_ms) + {deadline_ms:d}, watermark_ms) + 1"
    )
    running_watermark = expr(
        f"greatest(least(heads_ms, blocks_ms) - {lateness_ms:d}, watermark_ms)"
    )
    watermark = when(col("seq") >= lit(last_seq), final_watermark).otherwise(
        running_watermark
    )
    clocks = increment.write(
        _CLOCKS,
        latest.withColumns(
            {"stood_ms": col("watermark_ms"), "watermark_ms": watermark}
        ),
    )
    return tuple(clocks.select("stood_ms", "watermark_ms").first())


def _join_heads_to_blocks(stream: DataFrame, deadline_ms: int) -> DataFrame:
    heads, blocks = (
        stream.where(col(SOURCE).isin(kind, "tick"))
        .dropDuplicates(BLOCK_KEY)
        .toDF(*(f"{kind}_{name}" for name in stream.columns))
        .withWatermark(f"{kind}_at", "0 seconds")
        for kind in ("head", "block")
    )
    same_block = "head_chain = block_chain AND head_block_hash = block_block_hash"
    joined = heads.join(blocks, expr(f"{same_block} AND block_at < head_at"), "left")
    head_columns = {name: f"head_{name}" for name in (*BLOCK_KEY, "block_number")}
    wait_expr = f"if(block_ms - head_ms <= {deadline_ms:d}, block_ms - head_ms, NULL)"
    return project(joined, **head_columns, announced_ms="head_ms", wait_ms=wait_expr)


def _verdicts(joined: DataFrame) -> DataFrame:
    heads = joined.where("block_number IS NOT NULL")
    return project(
        heads,
        *BLOCK_KEY,
        "block_number",
        "announced_ms",
        answered="wait_ms IS NOT NULL",
        wait_ms="wait_ms",
    )
