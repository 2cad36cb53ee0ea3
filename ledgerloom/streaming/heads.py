"""Streaming steps over head announcements, which each chain must deliver in ``seq`` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import project
from ledgerloom.operators.dedupe import last_per_key
from ledgerloom.operators.finality import NUMBER_KEY, compute_lagged_releases
from ledgerloom.operators.ordered import Slicing, number_rows
from ledgerloom.operators.reorg import (
    HEAD_COLUMNS,
    HEAD_SCHEMA,
    ReorgResult,
    judge_heads,
)
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.storage import checkpoint
from ledgerloom.streaming.increments import Increment, Tables

VERDICTS = "verdicts"
BLOCKS = "blocks"
RELEASED = "released"
REVISIONS = "revisions"

# Flags the responses of a single fetch, whose requests run concurrently and complete in any order.
IS_FETCHED = "fetched"

_NEAR_HEAD = "near_head"


def to_ordered_heads(increment: Increment, records: DataFrame, *keep: str) -> DataFrame:
    """Convert block records, including duplicates, to heads whose ``seq`` increases in arrival order.

    Blocks from a single fetch, which requests each block number once, are ordered by block number instead.
    """
    columns = ["chain", "block_number", "block_hash", *keep]
    sort_key = (
        f"if({IS_FETCHED}, block_number, seq)"
        if IS_FETCHED in records.columns
        else "seq"
    )
    heads = checkpoint(project(records, *columns, *ARRIVAL_ORDER, turn=sort_key))
    numbered = number_rows(
        heads,
        ["chain"],
        Slicing.for_tasks(heads, "turn"),
        "place",
        [*ARRIVAL_ORDER, "block_hash"],
    )
    return project(numbered, *columns, seq=f"{increment.first_seq}L + place")


def classify_increment(
    increment: Increment, heads: DataFrame, depth: int, table: str = VERDICTS
) -> ReorgResult:
    """Classify heads using the state from previous increments and write each head's outcome to ``table``."""
    state_table = f"{table}_memory"
    result = judge_heads(heads, depth, increment.previous(state_table, HEAD_SCHEMA))
    classified = project(
        result.verdicts,
        *HEAD_COLUMNS,
        "outcome",
        "displaced",
        fresh="outcome <> 'repeat'",
    )
    increment.start_writing(table, classified)
    increment.start_writing(state_table, result.memory)
    return result


def filter_heads(
    increment: Increment,
    heads: DataFrame,
    depth: int,
    *,
    pass_repeats: bool = False,
    table: str = VERDICTS,
) -> DataFrame:
    """Like :func:`classify_increment`, but return the heads to emit, with their ``outcome``."""
    classified = classify_increment(increment, heads, depth, table).verdicts
    return (
        classified if pass_repeats else classified.where("outcome <> 'repeat'")
    ).select(*heads.columns, "outcome")


def detect_reorgs(
    increment: Increment, heads: DataFrame, *, depth: int, pass_repeats: bool = False
) -> None:
    """Classify heads and write them to ``blocks`` with all columns, dropping duplicates unless ``pass_repeats``."""
    increment.start_writing(
        BLOCKS, filter_heads(increment, heads, depth, pass_repeats=pass_repeats)
    )


def release_after_lag(increment: Increment, heads: DataFrame, *, lag: int) -> None:
    """Append each block number to ``released`` once, when it is ``lag`` blocks behind its chain's head.

    Only the head and the block numbers still within the lag are carried over; Spark's state store tracks which
    were already released. Announcements that arrive after a release go to ``revisions``, which shows the reorgs
    that the lag did not cover.
    """
    prev_near_head = increment.previous(_NEAR_HEAD, HEAD_SCHEMA)
    releases = compute_lagged_releases(
        heads.select(*HEAD_COLUMNS).unionByName(prev_near_head), lag
    )
    near_head = (
        releases.where("released_seq IS NULL")
        if lag
        else last_per_key(releases, ["chain"], ["block_number"])
    )
    increment.start_writing(_NEAR_HEAD, near_head.select(*NUMBER_KEY, "last.*"))

    eligible = releases.where("released_seq IS NOT NULL")
    prev_released = increment.recall(
        RELEASED,
        eligible.select(*NUMBER_KEY, "released_seq").schema,
        eligible.select(*NUMBER_KEY),
    )
    eligible = eligible.join(
        project(prev_released, *NUMBER_KEY, again="true"), NUMBER_KEY, "left"
    )
    increment.start_writing(
        RELEASED,
        eligible.where("again IS NULL").select(
            *NUMBER_KEY, "block_hash", "released_seq"
        ),
    )
    increment.start_writing(
        REVISIONS,
        eligible.where("again OR last.seq > released_seq").select(*NUMBER_KEY, "last"),
    )


def read_released_blocks(tables: Tables) -> DataFrame:
    """Read the blocks released by :func:`release_after_lag`, with a ``replaced_later`` flag."""
    revisions = (
        tables.appended(REVISIONS).groupBy(*NUMBER_KEY).agg(F.max("last").alias("last"))
    )
    released = tables.appended(RELEASED).join(revisions, NUMBER_KEY, "left")
    return project(
        released,
        "* EXCEPT (last)",
        replaced_later="coalesce(last.block_hash <> block_hash, false)",
    )
