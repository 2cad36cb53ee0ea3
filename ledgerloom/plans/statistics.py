"""Jobs that count blocks and transactions per chain in the transaction feed.

A block is counted only when its number exceeds the chain's high-water mark, so a late or replacement
block increases the transaction count but not the block count.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import chain_stats
from ledgerloom.operators.ordered import Slicing
from ledgerloom.run import Run
from ledgerloom.sources.archive import Archive
from ledgerloom.storage import empty_table
from ledgerloom.streaming import silence, statistics
from ledgerloom.streaming.increments import follow
from ledgerloom.streaming.replay import replay


def _read_stats_input(archive: Archive) -> DataFrame:
    return chain_stats.select_stats_columns(archive.table("tx_feed"))


def chain_stats_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full statistics history, with one record for each new highest block of a chain.

    Each record has the running totals and the transaction count since the previous record.
    """
    feed = _read_stats_input(Archive(spark, data_dir))
    empty_counters = empty_table(spark, chain_stats.COUNTERS_SCHEMA)
    records = chain_stats.build_progress_records(
        chain_stats.deduplicate_arrivals(feed, empty_counters),
        empty_counters,
        Slicing.for_tasks(feed, "seq"),
    )
    with Run.over_archive(spark, data_dir, out_dir) as run:
        return run.write("statistics", records.drop("clock_ms"))


def chain_stats_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feeds: Mapping[str, DataFrame] | None = None,
    min_increments: int = 1,
) -> DataFrame:
    """Maintain a table of running block and transaction totals per chain as rows arrive.

    ``feeds`` replaces the archive with one stream of typed rows or JSON lines per chain. Returns
    the final state of the table, with one row per chain.
    """
    archive = Archive(spark, data_dir)
    step = statistics.update_totals
    if feeds:
        tables = follow(statistics.combine_feeds(feeds), step, out_dir)
    else:
        tables = replay(
            archive,
            ["tx_feed"],
            _read_stats_input,
            step,
            out_dir,
            min_increments=min_increments,
        )
    return tables.latest(statistics.TOTALS).select(
        "chain", "total_blocks", "total_tx", "last_block"
    )


def chain_stats_throttled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval_ms: int = 3000,
    min_increments: int = 1,
) -> DataFrame:
    """Publish at most one statistics record per chain and interval, without losing intermediate counts.

    Intervals are based on arrival time. Each record has the totals as of the interval's last new block
    and the deltas since the previous record.
    """
    archive = Archive(spark, data_dir)
    step = partial(statistics.publish_throttled, interval_ms=interval_ms)
    tables = replay(
        archive,
        ["tx_feed"],
        _read_stats_input,
        step,
        out_dir,
        min_increments=min_increments,
    )
    return statistics.read_throttled_records(tables)


def chain_silence_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    idle_ms: int = 60_000,
    min_increments: int = 2,
) -> DataFrame:
    """Publish a chain's session statistics after an idle timeout, without waiting for its next row.

    The watermark is the latest arrival time on any chain, and a gap of ``idle_ms`` ends a session. Returns one row
    per session, with its counts and the running totals. Open sessions are not ``published`` and are read from state.
    """
    archive = Archive(spark, data_dir)
    step = partial(silence.publish_on_silence, idle_ms=idle_ms)
    return silence.read_bursts(
        replay(
            archive,
            ["tx_feed"],
            _read_stats_input,
            step,
            out_dir,
            min_increments=min_increments,
        )
    )


def chain_throughput_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_increments: int = 1,
) -> DataFrame:
    """Aggregate blocks, transactions, failures and gas per chain in one-minute windows of block time.

    Transactions are deduplicated within each block, and late arrivals update their window.
    """
    tables = replay(
        Archive(spark, data_dir),
        ["tx_feed"],
        lambda archive: archive.table("tx_feed").select(*statistics.THROUGHPUT_COLUMNS),
        statistics.count_throughput,
        out_dir,
        min_increments=min_increments,
    )
    return statistics.read_throughput_windows(tables)
