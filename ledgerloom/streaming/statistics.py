"""Streaming statistics over transaction feeds. Each feed must deliver its chain's rows in ``seq`` order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, size

from ledgerloom.chains.blocks import TRANSACTION_KEY
from ledgerloom.functions.sql import project
from ledgerloom.functions.times import MS_PER_MINUTE, floor_to_multiple
from ledgerloom.operators import chain_stats
from ledgerloom.operators.dedupe import first_per_key, last_per_key
from ledgerloom.operators.ordered import Slicing
from ledgerloom.operators.transaction_feed import IS_TRANSACTION
from ledgerloom.sinks.outputs import NoopOutput, Output, OutputTable
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.storage import checkpoint
from ledgerloom.streaming.increments import INCREMENT, Increment, Tables

TOTALS = "totals"
COUNTERS = "counters"
PUBLISHED = "published"
WINDOWS = "windows"

THROUGHPUT_COLUMNS = [
    "seq",
    "chain",
    "block_hash",
    "hash",
    "block_time",
    "receipt_status",
    "receipt_gas_used",
]

_UNPUBLISHED = "unpublished"
_WINDOW_KEY = ["chain", "window_start"]
_ROW_COUNTS = ["transactions", "failed", "gas_used"]


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds into the input for the statistics steps, setting ``chain`` to each feed's key in ``feeds``.

    A feed is a stream or table of typed transactions, or of raw rows containing JSON lines.
    """
    tagged = {
        chain: feed.withColumn("chain", lit(chain)) for chain, feed in feeds.items()
    }
    return union_with_source_tag(
        {
            chain: chain_stats.select_stats_columns(feed)
            for chain, feed in tagged.items()
        },
        "chain",
    )


def update_totals(increment: Increment, rows: DataFrame) -> None:
    """Add the deduplicated block and transaction counts from ``rows`` to each chain's stored ``totals``."""
    totals = increment.previous(TOTALS, chain_stats.TOTALS_SCHEMA)
    increment.start_writing(
        TOTALS,
        chain_stats.updated_totals(
            totals, chain_stats.deduplicate_arrivals(rows, totals)
        ),
    )


def publish_throttled(
    increment: Increment,
    rows: DataFrame,
    *,
    interval_ms: int = 3000,
    also_to: Output = NoopOutput(),
) -> None:
    """Update ``counters`` and append at most one record per chain and interval to ``published``.

    No counts are lost: an interval's record is buffered and keeps accumulating until its chain's clock
    passes the interval. Records are also written to the ``also_to`` output, keyed by ``<chain>-<interval>``.
    """
    counters = increment.previous(COUNTERS, chain_stats.COUNTERS_SCHEMA)
    arrivals = checkpoint(chain_stats.deduplicate_arrivals(rows, counters))
    records = checkpoint(
        chain_stats.build_progress_records(
            arrivals, counters, Slicing.for_tasks(arrivals, "seq")
        )
    )
    counters = increment.write(
        COUNTERS, chain_stats.update_counters(counters, arrivals, records)
    )

    incoming = chain_stats.assign_intervals(records, interval_ms)
    merged = chain_stats.merge_intervals(
        incoming.unionByName(increment.previous(_UNPUBLISHED, incoming.schema))
    )
    open_intervals = project(
        counters, "chain", interval_ms=floor_to_multiple("clock_ms", interval_ms)
    )
    increment.start_writing(
        _UNPUBLISHED, merged.join(open_intervals, open_intervals.columns, "left_semi")
    )
    published = increment.write(
        PUBLISHED, merged.join(open_intervals, open_intervals.columns, "left_anti")
    )
    keyed = project(published, "*", key="concat(chain, '-', interval_ms)")
    also_to.write(
        increment, OutputTable("statistics", keyed, key="key", time="interval_ms")
    )


def read_throttled_records(tables: Tables) -> DataFrame:
    """Return all records published by :func:`publish_throttled`, plus those buffered for open intervals."""
    return tables.appended(PUBLISHED).unionByName(tables.latest(_UNPUBLISHED))


def count_throughput(increment: Increment, feed: DataFrame) -> None:
    """Write a new version of each one-minute window affected by ``feed`` to ``windows``.

    Rows may be duplicated or arrive arbitrarily late, which rules out a watermark. Spark's state store
    retains the key of every counted row and the aggregates of every window.
    """
    metrics = project(
        first_per_key(feed, TRANSACTION_KEY, ["seq"]),
        *TRANSACTION_KEY,
        window_start=f"timestamp_millis({floor_to_multiple('unix_millis(block_time)', MS_PER_MINUTE)})",
        transactions=f"bigint({IS_TRANSACTION})",
        failed=f"bigint({IS_TRANSACTION} AND receipt_status <=> 0)",
        gas_used=f"if({IS_TRANSACTION}, receipt_gas_used, 0)",
    )
    increment.through(WINDOWS, metrics, _aggregate_by_window, "update")


def read_throughput_windows(tables: Tables) -> DataFrame:
    """Return the latest version of each window written by :func:`count_throughput`."""
    return last_per_key(tables.versions(WINDOWS), _WINDOW_KEY, [INCREMENT]).drop(
        INCREMENT
    )


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    block_count = size(collect_set("block_hash")).cast("bigint").alias("blocks")
    per_window = rows.dropDuplicates(TRANSACTION_KEY).groupBy(*_WINDOW_KEY)
    return per_window.agg(
        block_count, *(F.sum(name).alias(name) for name in _ROW_COUNTS)
    )
