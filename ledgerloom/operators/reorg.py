"""Detect chain reorganisations in a log of head announcements.

Each chain's state holds its last ``depth`` heads. A head is a ``repeat`` if it is already in the state, a
``reorg`` if the state has its block number with a different hash, and ``new`` otherwise. A reorg displaces
that entry and all entries added after it.

Each outcome depends on the previous ones, so a long log is parallelised speculatively. It is split into
slices, and since the state is bounded, the last few heads of each slice give an estimate of the next slice's
initial state. All slices are then classified in parallel. If every final state matches the next slice's
estimate, the result equals that of a sequential scan; slices with a wrong estimate are reclassified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, inline, lead, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from ledgerloom.functions.sql import project
from ledgerloom.operators.ordered import SLICE, Slicing
from ledgerloom.storage import checkpoint, empty_table, materialize

HEAD_SCHEMA = "seq bigint, chain string, block_number bigint, block_hash string"
HEAD_COLUMNS = ["seq", "chain", "block_number", "block_hash"]

_SLICED_SCHEMA = f"{HEAD_SCHEMA}, {SLICE} int"
_SLICE_KEY = ["chain", SLICE]

# Number of trailing heads used to estimate a slice's final state, as a multiple of ``depth``.
_TAIL_DEPTH_FACTOR = 8


@dataclass(frozen=True)
class ReorgResult:
    """The result of classifying a sequence of heads.

    Attributes:
        verdicts: Each head with its ``outcome`` and the number of entries it ``displaced``.
        displacements: Each displaced entry, with the seq of the displacing head as ``displaced_by``.
        memory: The heads in the final state.
    """

    verdicts: DataFrame
    displacements: DataFrame
    memory: DataFrame


def judge_heads(
    heads: DataFrame, depth: int, state: DataFrame | None = None
) -> ReorgResult:
    """Classify heads in ``seq`` order, optionally resuming from the final ``state`` of a previous call."""
    if depth < 1:
        raise ValueError("depth must be at least 1")
    if state is None:
        state = empty_table(heads.sparkSession, HEAD_SCHEMA)
    slicing = Slicing.for_tasks(heads, "seq")
    if slicing.cuts:
        classified, state = _classify_until_converged(
            slicing.numbered(heads), state.withColumn(SLICE, lit(-1)), depth
        )
    else:
        classified = _classify_slices(
            slicing.numbered(heads), slicing.numbered(state), depth
        )
        state = classified.where("remembered")
    outcomes = project(
        classified.where("NOT carried"),
        *heads.columns,
        outcome="CASE WHEN displaced IS NULL THEN 'repeat' WHEN displaced > 0 THEN 'reorg' ELSE 'new' END",
        displaced="coalesce(displaced, 0)",
    )
    displacements = classified.where("displaced_by IS NOT NULL").select(
        *HEAD_COLUMNS, "displaced_by"
    )
    return ReorgResult(outcomes, displacements, state.select(*HEAD_COLUMNS))


def get_displaced_blocks(result: ReorgResult) -> DataFrame:
    """Return each classified head that was displaced, with the head that displaced it and its lifetime."""
    old = result.verdicts.join(result.displacements, HEAD_COLUMNS).alias("old")
    new = result.verdicts.where("outcome = 'reorg'").alias("new")
    return project(
        old.join(new, expr("old.chain = new.chain AND old.displaced_by = new.seq")),
        old_seq="old.seq",
        chain="old.chain",
        old_number="old.block_number",
        old_hash="old.block_hash",
        reorg_seq="new.seq",
        new_number="new.block_number",
        new_hash="new.block_hash",
        lived_ms="unix_millis(new.received_at) - unix_millis(old.received_at)",
    )


def build_audit_lines(outcomes: DataFrame) -> DataFrame:
    """Return the timestamp, number, hash and transaction count of each head that caused a reorganisation."""
    reorgs = outcomes.where("outcome = 'reorg'")
    return reorgs.selectExpr(
        "unix_millis(block_time) AS ts",
        "block_number",
        "block_hash",
        "tx_count",
        "chain",
    )


def _classify_until_converged(
    heads: DataFrame, state: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the classified rows of all slices and the final state. ``state`` is a slice preceding all others."""
    tails = (
        heads.select(*HEAD_COLUMNS, SLICE)
        .groupBy(*_SLICE_KEY)
        .applyInArrow(lambda group: _take_last_new_heads(group, depth), _SLICED_SCHEMA)
    )
    # Grouping by chain is safe here: there is a bounded number of heads for each of at most ``MAX_SLICES`` slices.
    estimated = checkpoint(
        tails.unionByName(state)
        .groupBy("chain")
        .applyInArrow(
            lambda group: _state_before_each_slice(group, depth), _SLICED_SCHEMA
        )
    )
    classified = _classify_slices(heads, estimated.unionByName(state), depth)
    while True:
        next_states = checkpoint(_state_for_next_slice(classified))
        actual = next_states.where(f"{SLICE} IS NOT NULL")
        mismatches = (
            actual.unionByName(estimated)
            .groupBy(*estimated.columns)
            .count()
            .where("count = 1")
        )
        if mismatches.isEmpty():
            return classified, next_states.where(f"{SLICE} IS NULL")
        reclassified = _classify_slices(
            *(df.join(mismatches, _SLICE_KEY, "left_semi") for df in (heads, actual)),
            depth,
        )
        classified = materialize(
            classified.join(mismatches, _SLICE_KEY, "left_anti").unionByName(
                reclassified
            )
        )
        estimated = actual


def _state_for_next_slice(classified: DataFrame) -> DataFrame:
    """Return each slice's final state, keyed by the chain's next slice (null for the last slice)."""
    entries = collect_list(struct("seq", "block_number", "block_hash"))
    final_states = (
        classified.where("remembered")
        .groupBy(*_SLICE_KEY)
        .agg(entries.alias("entries"))
    )
    shifted = final_states.withColumn(
        SLICE, lead(SLICE).over(Window.partitionBy("chain").orderBy(SLICE))
    )
    return shifted.select(*_SLICE_KEY, inline("entries"))


def _classify_slices(heads: DataFrame, state: DataFrame, depth: int) -> DataFrame:
    """Classify each slice independently, first replaying the ``carried`` heads to restore its initial state."""
    input_rows = heads.withColumn("carried", lit(False))
    state_rows = state.withColumn("carried", lit(True))
    rows = input_rows.unionByName(state_rows, allowMissingColumns=True)
    schema = (
        StructType(list(rows.schema))
        .add("displaced", IntegerType())
        .add("displaced_by", LongType())
        .add("remembered", BooleanType())
    )
    # Timestamps reach Python in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    slices = rows.groupBy(*_SLICE_KEY)
    return checkpoint(
        slices.applyInArrow(
            lambda group: _classify_slice(group, depth).cast(arrow_schema), schema
        )
    )


class _ChainState:
    """The most recent heads of one chain, stored as table row indices in arrival order."""

    def __init__(self, depth: int):
        self._depth = depth
        self._row_of_number: dict[int, int] = {}

    @property
    def rows(self) -> list[int]:
        return list(self._row_of_number.values())

    def take(self, heads: pa.Table) -> Iterator[list[int] | None]:
        """Apply each head to the state, yielding the row indices it displaces, or None for a duplicate."""
        row_by_number = self._row_of_number
        hashes = heads["block_hash"].to_numpy()
        for row, number in enumerate(heads["block_number"].to_numpy().tolist()):
            if number in row_by_number and hashes[row_by_number[number]] == hashes[row]:
                yield None
                continue
            displaced = []
            while number in row_by_number:
                displaced.append(row_by_number.popitem()[1])
            row_by_number[number] = row
            if len(row_by_number) > self._depth:
                del row_by_number[next(iter(row_by_number))]
            yield displaced


def _classify_slice(heads: pa.Table, depth: int) -> pa.Table:
    heads, state = heads.sort_by(
        [("carried", "descending"), ("seq", "ascending")]
    ), _ChainState(depth)
    displaced_counts = []
    displaced_by = [None] * len(heads)
    for seq, displaced in zip(
        heads["seq"].to_numpy().tolist(), state.take(heads), strict=True
    ):
        displaced_counts.append(None if displaced is None else len(displaced))
        for row in displaced or ():
            displaced_by[row] = seq
    state_rows = set(state.rows)
    return (
        heads.append_column("displaced", pa.array(displaced_counts, pa.int32()))
        .append_column("displaced_by", pa.array(displaced_by, pa.int64()))
        .append_column(
            "remembered", pa.array([row in state_rows for row in range(len(heads))])
        )
    )


def _take_last_new_heads(heads: pa.Table, depth: int) -> pa.Table:
    heads = heads.sort_by("seq")
    new_rows = [
        row
        for row, displaced in enumerate(_ChainState(depth).take(heads))
        if displaced is not None
    ]
    return heads.take(new_rows[-_TAIL_DEPTH_FACTOR * depth :])


def _state_before_each_slice(tails: pa.Table, depth: int) -> pa.Table:
    tails = tails.sort_by([(SLICE, "ascending"), ("seq", "ascending")])
    state = _ChainState(depth)
    slice_ids = tails[SLICE].to_pylist()
    state_rows, target_slices = [], []
    for current_slice, next_slice, _ in zip(
        slice_ids, slice_ids[1:], state.take(tails), strict=False
    ):
        if next_slice != current_slice:
            state_rows += state.rows
            target_slices += [next_slice] * len(state.rows)
    initial_states = tails.take(pa.array(state_rows, pa.int64())).drop_columns(SLICE)
    return initial_states.append_column(SLICE, pa.array(target_slices, pa.int32()))
