"""Publish a chain's closing statistics when it goes idle, triggered by a timer rather than by its next row.

The clock is the latest arrival time across all chains. A *burst* is a session of one chain's rows, ended by a
gap of ``idle_ms``. Rows in the same interval of that length always belong to the same burst, so they are
pre-aggregated in parallel. The state, keyed by chain, then receives one row per interval regardless of volume.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, timestamp_micros
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import project
from ledgerloom.functions.times import floor_to_multiple
from ledgerloom.operators import chain_stats
from ledgerloom.operators.joins import per_chain_join
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.sinks.outputs import NoopOutput, Output, OutputTable
from ledgerloom.storage import checkpoint
from ledgerloom.streaming.increments import Increment, Tables
from ledgerloom.streaming.stateful import read_state_variable

BURSTS = "bursts"

_FEED_POSITIONS = "feed_positions"
_FEED_POSITIONS_SCHEMA = (
    "chain string, last_seq bigint, last_block bigint, clock_ms bigint"
)
_BURST_SCHEMA = """first_seq bigint, last_seq bigint, due_ms bigint, published boolean,
    count_blocks bigint, count_tx bigint, total_blocks bigint, total_tx bigint"""
_LATEST = "latest_burst"


def publish_on_silence(
    increment: Increment,
    rows: DataFrame,
    *,
    idle_ms: int = 60_000,
    clock: Callable[[], int] | None = None,
    also_to: Output = NoopOutput(),
) -> None:
    """Append each burst's statistics to ``bursts`` exactly once, when the clock is ``idle_ms`` past its last row.

    A live job should pass a ``clock`` returning the time in ms and trigger increments even without input, so that
    records are emitted when all chains are idle. They are also written to ``also_to``, keyed by ``<chain>-<due time>``.
    """
    if idle_ms < 1:
        raise ValueError("idle_ms must be at least 1")
    previous_positions = increment.previous(_FEED_POSITIONS, _FEED_POSITIONS_SCHEMA)
    arrivals = checkpoint(chain_stats.deduplicate_arrivals(rows, previous_positions))
    positions = project(
        arrivals, "chain", last_seq="seq", last_block="block_number", clock_ms="ts"
    ).union(previous_positions)
    wall_clock_ms = lit(clock() if clock else None).cast("bigint")
    max_exprs = [
        F.max("last_seq"),
        F.max("last_block"),
        greatest(F.max("clock_ms"), wall_clock_ms),
    ]
    new_positions = increment.write(
        _FEED_POSITIONS,
        positions.groupBy("chain").agg(*max_exprs).toDF(*positions.columns),
    )
    start_ms, now_ms = (
        df.agg(F.max("clock_ms")).first()[0]
        for df in (previous_positions, new_positions)
    )

    # A heartbeat row advances the watermark without input. The extra microsecond avoids late rows if the clock stalls.
    heartbeat = project(increment.spark.range(1), chain="''")
    intervals = _aggregate_by_interval(
        arrivals, previous_positions, start_ms, idle_ms
    ).unionByName(heartbeat, allowMissingColumns=True)
    intervals = intervals.withColumn(
        "now", timestamp_micros(lit(1000 * max(now_ms or 0, 0) + 1))
    )
    published = increment.through(
        BURSTS, intervals, partial(_close_bursts, idle_ms=idle_ms)
    )
    keyed = project(published, "*", key="concat(chain, '-', due_ms)")
    also_to.write(
        increment, OutputTable("closing_statistics", keyed, key="key", time="due_ms")
    )


def read_bursts(tables: Tables) -> DataFrame:
    """Return the ``published`` bursts together with those still open in the state store."""
    latest = read_state_variable(tables.spark, tables.folder, BURSTS, _LATEST).select(
        "key.chain", "value.*"
    )
    return tables.appended(BURSTS).unionByName(
        checkpoint(latest.where("NOT published"))
    )


def _aggregate_by_interval(
    arrivals: DataFrame,
    previous_positions: DataFrame,
    start_ms: int | None,
    idle_ms: int,
) -> DataFrame:
    """Count blocks and transactions per chain and ``idle_ms`` interval."""
    agg_preceding = partial(
        preceding, slicing=Slicing.for_tasks(arrivals, "seq"), then_by=["block_number"]
    )
    with_max_ts = agg_preceding(
        project(arrivals, "*", feed="0"), ["feed"], latest=("max", "ts")
    )
    with_max_block = agg_preceding(
        with_max_ts, ["chain"], highest=("max", "block_number")
    )
    joined = per_chain_join(
        with_max_block, previous_positions.select("chain", "last_block"), "seq", "left"
    )
    with_clock = joined.withColumn("ms", greatest("ts", "latest", lit(start_ms)))
    return with_clock.groupBy(
        "chain", expr(floor_to_multiple("ms", idle_ms)).alias("interval_ms")
    ).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
        expr("count_if(block_number > greatest(highest, last_block, 0))").alias(
            "blocks"
        ),
        F.sum("transactions").alias("transactions"),
    )


def _close_bursts(intervals: DataFrame, idle_ms: int) -> DataFrame:
    per_chain = intervals.withWatermark("now", "0 seconds").groupBy("chain")
    return per_chain.transformWithState(
        _BurstProcessor(idle_ms),
        f"chain string, {_BURST_SCHEMA}",
        "append",
        "eventTime",
    )


class _Burst(NamedTuple):
    """A chain's latest burst. The default is an empty burst, marked as published so that it is never emitted."""

    first_seq: int = 0
    last_seq: int = 0
    due_ms: int = 0
    published: bool = True
    count_blocks: int = 0
    count_tx: int = 0
    total_blocks: int = 0
    total_tx: int = 0


class _BurstProcessor(StatefulProcessor):
    """Merges a chain's intervals into bursts and maintains one timer for the open burst."""

    def __init__(self, idle_ms: int):
        self._idle_ms = idle_ms
        self._schema = StructType.fromDDL(_BURST_SCHEMA)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers, self._latest = handle, handle.getValueState(_LATEST, self._schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        intervals = sorted(
            (row for row in rows if row.first_ms is not None),
            key=lambda row: row.first_ms,
        )
        if not intervals:
            return
        burst = _Burst(*self._latest.get() or ())
        if not burst.published:
            self._timers.deleteTimer(burst.due_ms)
        for interval in intervals:
            if burst.published or interval.first_ms >= burst.due_ms:
                yield from self._unless_published(key, burst)
                burst = burst._replace(
                    first_seq=interval.first_seq,
                    published=False,
                    count_blocks=0,
                    count_tx=0,
                )
            burst = burst._replace(
                last_seq=interval.last_seq,
                due_ms=interval.last_ms + self._idle_ms,
                count_blocks=burst.count_blocks + interval.blocks,
                count_tx=burst.count_tx + interval.transactions,
                total_blocks=burst.total_blocks + interval.blocks,
                total_tx=burst.total_tx + interval.transactions,
            )
        self._latest.update(tuple(burst))
        self._timers.registerTimer(burst.due_ms)

    def handleExpiredTimer(
        self, key: tuple, timerValues: object, expiredTimerInfo: object
    ) -> Iterator[Row]:
        burst = _Burst(*self._latest.get())
        self._latest.update(tuple(burst._replace(published=True)))
        return self._unless_published(key, burst)

    @staticmethod
    def _unless_published(key: tuple, burst: _Burst) -> Iterator[Row]:
        if not burst.published:
            yield Row(chain=key[0], **burst._replace(published=True)._asdict())
