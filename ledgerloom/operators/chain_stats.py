"""Running counts of blocks and transactions per chain.

A row *advances* its chain if its block number is positive and exceeds all earlier ones. Each advance
counts as one block and emits one progress record. Every non-placeholder row counts as one transaction,
no matter how late it arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerloom.functions.json_text import parse_json_object
from ledgerloom.functions.numbers import whole
from ledgerloom.functions.sql import project
from ledgerloom.functions.times import floor_to_multiple
from ledgerloom.operators.joins import per_chain_join
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.operators.transaction_feed import IS_TRANSACTION
from ledgerloom.sources.feeds import ORIGIN
from ledgerloom.storage import checkpoint

TOTALS_SCHEMA = "chain string, total_blocks bigint, total_tx bigint, last_block bigint, last_seq bigint"

# ``reported_tx`` is ``total_tx`` as of the last progress record; ``clock_ms`` is the latest arrival time.
COUNTERS_SCHEMA = f"{TOTALS_SCHEMA}, reported_tx bigint, clock_ms bigint"


def select_stats_columns(feed: DataFrame) -> DataFrame:
    """Project a feed to the columns needed for chain statistics.

    A feed holds either typed transactions, which are ``numbered`` by their ``seq``, or raw rows whose
    ``body`` is an exported fat transaction in JSON. Malformed lines are dropped. A raw line is never
    treated as a redelivery because of a low ``seq``, since topic partitions are numbered independently.
    """
    is_numbered = "body" not in feed.columns
    arrival_cols = [name for name in ("seq", ORIGIN) if name in feed.columns]
    if not is_numbered:
        tx_expr = parse_json_object(
            "body", "struct<hash string, block struct<number string>>"
        )
        parsed = project(
            feed, *arrival_cols, "received_at", "chain", tx=f"explode(array({tx_expr}))"
        )
        feed = project(
            parsed, "*", hash="tx.hash", block_number=whole("tx.block.number")
        ).dropna()
    return project(
        feed,
        *arrival_cols,
        "chain",
        "block_number",
        ts="unix_millis(received_at)",
        numbered=str(is_numbered),
        transactions=f"bigint({IS_TRANSACTION})",
    )


def deduplicate_arrivals(arrivals: DataFrame, totals: DataFrame) -> DataFrame:
    """Drop redeliveries from :func:`select_stats_columns` output, including rows already counted in ``totals``."""
    deduplicated = arrivals.groupBy(
        "seq", "chain", "block_number", "ts", "numbered"
    ).agg(
        expr("if(numbered, max(transactions), sum(transactions))").alias("transactions")
    )
    with_last_seq = per_chain_join(
        deduplicated, totals.select("chain", "last_seq"), "seq", "left"
    )
    return with_last_seq.where("(numbered AND seq <= last_seq) IS NOT TRUE").drop(
        "numbered", "last_seq"
    )


def updated_totals(totals: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``arrivals`` to ``totals``. Only a block's first row can advance the chain, so only those are sorted."""
    blocks = checkpoint(
        arrivals.groupBy("chain", "block_number").agg(
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
            F.sum("transactions").alias("total_tx"),
        )
    )
    # Sort the previous totals first, so the same scan also compares new blocks with the previous highest block.
    previous_totals = project(
        totals, "* EXCEPT (last_block)", block_number="last_block", seq=f"{-(1 << 63)}L"
    )
    combined = blocks.unionByName(previous_totals, allowMissingColumns=True)
    slicing = Slicing.for_tasks(blocks, "seq")
    scanned = preceding(
        combined,
        ["chain"],
        slicing,
        then_by=["block_number"],
        highest=("max", "block_number"),
    )
    changes = project(
        scanned,
        "chain",
        "total_tx",
        "last_seq",
        total_blocks="coalesce(total_blocks, bigint(block_number > greatest(highest, 0)))",
        last_block="block_number",
    )
    return _aggregate_totals(changes)


def build_progress_records(
    arrivals: DataFrame, counters: DataFrame, slicing: Slicing
) -> DataFrame:
    """Return one record per advancing row, with running totals and the transaction count since the previous one."""
    scanned = preceding(
        arrivals,
        ["chain"],
        slicing,
        then_by=["block_number"],
        highest=("max", "block_number"),
        seen=("sum", "transactions"),
        latest=("max", "ts"),
    )
    key_cols = ["seq", "chain", "block_number", "ts"]
    candidates = scanned.where("block_number > greatest(highest, 0)")
    advancing = project(
        per_chain_join(candidates, counters, "seq", "left").where(
            "block_number > coalesce(last_block, 0)"
        ),
        *key_cols,
        "total_blocks",
        "reported_tx",
        total_tx="coalesce(total_tx, 0) + seen + transactions",
        clock_ms="greatest(clock_ms, latest, ts)",
    )
    with_prior_counts = preceding(
        advancing,
        ["chain"],
        slicing,
        then_by=["block_number"],
        blocks_before=("sum", "1L"),
        tx_before=("max", "total_tx"),
    )
    return project(
        with_prior_counts,
        *key_cols,
        count_tx="total_tx - coalesce(tx_before, reported_tx, 0)",
        total_blocks="coalesce(total_blocks, 0) + blocks_before + 1",
        total_tx="total_tx",
        clock_ms="clock_ms",
    )


def update_counters(
    counters: DataFrame, arrivals: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the counters updated with ``arrivals`` and their ``records`` from :func:`build_progress_records`."""
    tx_changes = project(
        arrivals, "chain", total_tx="transactions", clock_ms="ts", last_seq="seq"
    )
    block_changes = project(
        records,
        "chain",
        total_blocks="1L",
        last_block="block_number",
        reported_tx="total_tx",
    )
    changes = tx_changes.unionByName(block_changes, allowMissingColumns=True)
    return _aggregate_totals(counters.unionByName(changes), "reported_tx", "clock_ms")


def _aggregate_totals(changes: DataFrame, *max_cols: str) -> DataFrame:
    return changes.groupBy("chain").agg(
        expr("coalesce(sum(total_blocks), 0)").alias("total_blocks"),
        F.sum("total_tx").alias("total_tx"),
        expr("greatest(max(last_block), 0)").alias("last_block"),
        *(F.max(name).alias(name) for name in ("last_seq", *max_cols)),
    )


def assign_intervals(records: DataFrame, interval_ms: int) -> DataFrame:
    """Assign each record from :func:`build_progress_records` to the interval containing its ``clock_ms``."""
    interval_start = floor_to_multiple("clock_ms", interval_ms)
    return project(
        records,
        "* EXCEPT (ts, clock_ms)",
        interval_ms=interval_start,
        count_blocks="1L",
    )


def merge_intervals(records: DataFrame) -> DataFrame:
    """Aggregate to one record per chain and interval, keeping the latest totals and summing the counts."""
    return records.groupBy("chain", "interval_ms").agg(
        F.max("seq").alias("seq"),
        F.max("block_number").alias("block_number"),
        F.sum("count_blocks").alias("count_blocks"),
        F.sum("count_tx").alias("count_tx"),
        F.max("total_blocks").alias("total_blocks"),
        F.max("total_tx").alias("total_tx"),
    )
