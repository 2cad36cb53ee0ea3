"""Detect missing block numbers in a transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from ledgerloom.functions.sql import project
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.storage import checkpoint


def find_block_gaps(feed: DataFrame, batch_size: int = 10) -> DataFrame:
    """Return the maximal block number ranges with no complete block, and the batch count to backfill each.

    Only block numbers present in the feed are scanned, so a gap of a billion blocks costs no more than a gap of two.
    """
    blocks = feed.groupBy("chain", "block_number", "block_hash").agg(
        expr("count(DISTINCT nullif(hash, '')) = max(block_transaction_count)").alias(
            "complete"
        )
    )
    coverage = checkpoint(
        blocks.groupBy("chain", "block_number").agg(
            bool_or("complete").alias("covered")
        )
    )
    # Block numbers that follow the same covered number form one range, which ends at the next covered number.
    last_covered = ("max", "if(covered, block_number, NULL)")
    candidate_gaps = (
        preceding(
            coverage,
            ["chain"],
            Slicing.for_tasks(coverage, "block_number"),
            opened_by=last_covered,
        )
        .groupBy("chain", "opened_by")
        .agg(
            expr("coalesce(opened_by + 1, min(block_number))").alias("gap_start"),
            expr("max(block_number - int(covered))").alias("gap_end"),
            expr("count_if(NOT covered)").alias("partly_seen"),
        )
    )
    return project(
        candidate_gaps.where("gap_start <= gap_end"),
        "chain",
        "gap_start",
        "gap_end",
        blocks="gap_end - gap_start + 1",
        partly_seen="partly_seen",
        batches=f"(gap_end - gap_start) DIV {batch_size} + 1",
    )
