"""Determine from head announcements when to release a block downstream: immediately or after a confirmation lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.operators.reorg import HEAD_COLUMNS
from ledgerloom.storage import checkpoint

NUMBER_KEY = ["chain", "block_number"]


def apply_forward_cursor(heads: DataFrame) -> DataFrame:
    """Classify each head against a forward-only cursor and add the resulting cursor position.

    A head higher than all earlier ones is ``accepted``. Any other is marked as dropped: ``repeat`` if it
    duplicates an earlier head, ``rival`` if its block number was seen with other hashes, otherwise ``late``.
    """
    heads = heads.select(*HEAD_COLUMNS)
    block_key = [*NUMBER_KEY, "block_hash"]
    first_per_block = heads.groupBy(*block_key).agg(F.min("seq").alias("seq"))
    first_per_number = first_per_block.groupBy(*NUMBER_KEY).agg(
        F.min("seq").alias("seq")
    )
    # Join on the unique seq so that duplicates of one block do not skew a single task.
    flagged = (
        preceding(
            heads,
            ["chain"],
            Slicing.for_tasks(heads, "seq"),
            highest=("max", "block_number"),
        )
        .join(
            project(first_per_block, "chain", "seq", first_of_block="true"),
            ["chain", "seq"],
            "left",
        )
        .join(
            project(first_per_number, "chain", "seq", first_of_number="true"),
            ["chain", "seq"],
            "left",
        )
    )
    return project(
        flagged,
        *HEAD_COLUMNS,
        outcome="""CASE WHEN highest IS NULL OR block_number > highest THEN 'accepted'
            WHEN first_of_number THEN 'late' WHEN first_of_block THEN 'rival' ELSE 'repeat' END""",
        next_block="greatest(highest, block_number) + 1",
    )


def compute_lagged_releases(heads: DataFrame, lag: int) -> DataFrame:
    """Find when each announced block number was first at least ``lag`` blocks behind its chain's head.

    Returns (chain, block_number) with the ``released_seq`` and ``block_hash`` at that point, both null
    while the block is too close to the head, and its latest announcement as ``last`` (seq, block_hash).
    """
    if lag < 0:
        raise ValueError("lag must not be negative")
    release_points = checkpoint(_compute_release_points(heads, lag))
    # Only block numbers re-announced after their release need to be joined back to their heads.
    # Grouping by a struct instead of the join keys lets Spark split the rows of a skewed block number.
    is_reannounced = expr("(last.seq > released_seq) IS TRUE")
    with_release_hash = (
        heads.join(release_points.where(is_reannounced), NUMBER_KEY)
        .where("seq <= released_seq")
        .groupBy(struct(*release_points.columns).alias("moment"))
        .agg(max_by("block_hash", "seq").alias("block_hash"))
    )
    last_hash = "if(released_seq IS NULL, NULL, last.block_hash)"
    with_last_hash = project(
        release_points.where(~is_reannounced), "*", block_hash=last_hash
    )
    return with_last_hash.unionByName(
        checkpoint(with_release_hash.select("moment.*", "block_hash"))
    )


def _compute_release_points(heads: DataFrame, lag: int) -> DataFrame:
    """Find the first seq at which each block number was both announced and confirmed.

    A block number confirms all numbers at least ``lag`` below it. In a descending scan, the running
    minimum seq of the confirmation events gives each number's earliest confirmation.
    """
    block_numbers = heads.groupBy(*NUMBER_KEY).agg(
        F.min("seq").alias("first_seq"),
        F.max(struct("seq", "block_hash")).alias("last"),
    )
    announcement = struct_of(level="block_number", opens="false", last="last")
    confirmation = struct_of(level=f"block_number - {lag:d}", opens="true", last="NULL")
    events = block_numbers.selectExpr(
        "* EXCEPT (last)", f"inline(array({announcement}, {confirmation}))"
    )
    slicing = Slicing("level", Slicing.for_tasks(heads, "block_number").cuts)
    first_confirmation = ("min", "if(opens, first_seq, NULL)")
    scanned = preceding(
        events,
        ["chain"],
        slicing,
        then_by=["opens"],
        descending=True,
        open_seq=first_confirmation,
    )
    released_seq = "if(open_seq IS NULL, NULL, greatest(open_seq, first_seq))"
    return project(
        scanned.where("NOT opens"), *NUMBER_KEY, "last", released_seq=released_seq
    )
