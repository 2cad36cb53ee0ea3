"""Process a list of block numbers incrementally, checkpointing the position in the list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ledgerloom.operators.finality import NUMBER_KEY
from ledgerloom.operators.selection import with_list_position
from ledgerloom.sinks.files import FileFormat
from ledgerloom.storage import new_shared_path
from ledgerloom.streaming.assembly import EVM_ASSEMBLER
from ledgerloom.streaming.increments import (
    Increment,
    Step,
    Tables,
    run_planned_increments,
)

POSITIONS = "list_positions"

_LIST_TABLE = "block_list"
_REQUESTED_NUMBERS = "asked_numbers"
_PENDING_NUMBERS = "pending_numbers"
_LIST_SCHEMA = "chain string, block_number bigint, list_position bigint"
_LIST_FORMAT = FileFormat(sorted_by=["list_position"])


def process_block_list(
    numbers: DataFrame,
    step: Step,
    folder: str | None,
    *,
    per_increment: int,
    min_increments: int = 1,
) -> Tables:
    """Run ``step`` on each chain's distinct (chain, block_number) in ascending order, ``per_increment`` at a time.

    The list is persisted on the first run and reused by later runs in the same ``folder``. Block numbers that
    the step leaves pending are retried in every subsequent increment and run, without blocking the others.
    ``list_positions`` is written after the step's output. In it, a chain's ``next_position`` is its lowest
    pending position or, if none is pending, the count of block numbers consumed (``taken``).
    """
    spark = numbers.sparkSession
    tables = Tables(spark, folder or new_shared_path(spark, "run"))
    block_list = with_list_position(numbers.select(*NUMBER_KEY).dropna().distinct())
    _LIST_FORMAT.write_once(block_list, f"{tables.folder}/{_LIST_TABLE}")
    block_list = read_block_list(tables)
    max_length = _highest(block_list, "list_position + 1")
    batch_size = max(1, min(per_increment, math.ceil(max_length / min_increments)))

    def process_batch(increment: Increment, _: DataFrame) -> None:
        prev_positions = increment.previous(POSITIONS, "chain string, taken bigint")
        offset = _highest(prev_positions, "taken")
        batch = block_list.where(
            col("list_position").between(offset, offset + batch_size - 1)
        )
        requested = increment.write(
            _REQUESTED_NUMBERS,
            batch.unionByName(increment.previous(_PENDING_NUMBERS, _LIST_SCHEMA)),
        )
        increment.hand_over(step, requested.select(*NUMBER_KEY))
        pending = increment.write(
            _PENDING_NUMBERS,
            requested.join(EVM_ASSEMBLER.pending(tables), NUMBER_KEY, "left_semi"),
        )
        consumed = requested.selectExpr(
            "chain", "list_position + 1 AS taken"
        ).unionByName(prev_positions)
        per_chain = consumed.unionByName(pending, allowMissingColumns=True).groupBy(
            "chain"
        )
        next_position = coalesce(F.min("list_position"), F.max("taken")).alias(
            "next_position"
        )
        increment.write(
            POSITIONS, per_chain.agg(F.max("taken").alias("taken"), next_position)
        )

    completed = len(tables.increments(POSITIONS))
    remaining = math.ceil(
        (max_length - (_highest(tables.latest(POSITIONS), "taken") if completed else 0))
        / batch_size
    )
    min_remaining = int(not completed or not tables.latest(_PENDING_NUMBERS).isEmpty())
    return run_planned_increments(
        spark,
        completed + max(remaining, min_remaining),
        lambda _: block_list.limit(0),
        process_batch,
        tables.folder,
    )


def read_block_list(tables: Tables) -> DataFrame:
    """Read the job's persisted block list: (chain, block_number, list_position)."""
    return tables.spark.read.schema(_LIST_SCHEMA).parquet(
        f"{tables.folder}/{_LIST_TABLE}"
    )


def _highest(df: DataFrame, expr: str) -> int:
    return df.selectExpr(f"coalesce(max({expr}), 0)").first()[0]
