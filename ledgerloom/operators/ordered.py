"""Compute running aggregates over an ordered log without sending a whole chain to one task.

A window partitioned by chain would sort the busiest chain in a single task. To avoid that skew, the log is
range-partitioned into slices of roughly equal size. Each slice is scanned independently and then offset by the
totals of the preceding slices, which take one row per key and slice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerloom.functions.sql import project
from ledgerloom.settings import ROWS_PER_TASK
from ledgerloom.storage import checkpoint

SLICE = "slice"

# Limits the number of per-slice totals combined in one task; beyond it, slices grow instead.
MAX_SLICES = 16_384

_SAMPLED_ROWS_PER_SLICE = 200

# For each supported aggregate, the SQL that merges the partial results of two adjacent row ranges.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class Slicing:
    """Range boundaries that split ``position``, a numeric or timestamp SQL expression, into consecutive slices.

    The boundaries affect task balance but not results. They are constants, so a retried
    task assigns every row to the same slice.
    """

    position: str
    cuts: tuple[float, ...] = ()

    @classmethod
    def for_tasks(cls, df: DataFrame, position: str) -> Self:
        """Choose boundaries that split ``df`` into slices sized for one task each."""
        row_count = df.count()
        n_slices = min(
            math.ceil(row_count / ROWS_PER_TASK.get(df.sparkSession)), MAX_SLICES
        )
        if n_slices <= 1:
            return cls(position)
        return cls.into(
            df.sample(min(1.0, n_slices * _SAMPLED_ROWS_PER_SLICE / row_count), seed=0),
            position,
            n_slices,
        )

    @classmethod
    def into(cls, df: DataFrame, position: str, n_slices: int) -> Self:
        """Choose boundaries for ``n_slices`` roughly equal slices, or fewer if there are too few distinct values."""
        probabilities = [i / n_slices for i in range(1, n_slices)]
        bounds = project(df, at=f"double({position})").approxQuantile(
            "at", probabilities, relativeError=0.1 / n_slices
        )
        return cls(
            position,
            tuple(sorted({math.nextafter(bound, math.inf) for bound in bounds})),
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a ``slice`` column with each row's zero-based slice index."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="slice_position",
            outputCol=SLICE,
        )
        sliced = bucketizer.transform(
            project(df, "*", slice_position=f"double({self.position})")
        )
        return project(sliced, *df.columns, slice=f"int({SLICE})")


def preceding(
    df: DataFrame,
    keys: Sequence[str],
    slicing: Slicing,
    *,
    then_by: Sequence[str] = (),
    descending: bool = False,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    Rows are ordered by ``slicing.position`` and ``then_by``; keys must not be null. An aggregate
    is a pair such as ``("max", "block_number")``: a function (sum, max or min) and a SQL expression.
    With no preceding rows, a sum is 0 and the others are null.
    """
    direction = "DESC" if descending else "ASC"

    def build_window_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        ordering = ", ".join(f"{column} {direction}" for column in order_by)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {ordering} {frame})"
        )

    def add_running_totals(
        rows: DataFrame, partition_by: Sequence[str], offsets: dict[str, str]
    ) -> DataFrame:
        window = build_window_sql(partition_by, [slicing.position, *then_by])
        totals = {
            name: _MERGE_TEMPLATES[function].format(
                f"{function}({sql}) {window}", offsets.get(name, "NULL")
            )
            for name, (function, sql) in aggregates.items()
        }
        return project(rows, *df.columns, **totals)

    if not slicing.cuts:
        return add_running_totals(df, keys, offsets={})

    slice_key = [SLICE, *keys]
    offsets = {name: f"{name}_offset" for name in aggregates}
    rows = checkpoint(slicing.numbered(df))
    subtotals = rows.groupBy(*slice_key).agg(
        *(
            expr(f"{function}({sql})").alias(name)
            for name, (function, sql) in aggregates.items()
        )
    )
    window = build_window_sql(keys, [SLICE])
    offset_exprs = {
        offsets[name]: f"{function}({name}) {window}"
        for name, (function, _) in aggregates.items()
    }
    return add_running_totals(
        rows.join(project(subtotals, *slice_key, **offset_exprs), slice_key),
        slice_key,
        offsets,
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    slicing: Slicing,
    output_column: str,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each key, ordered by ``slicing.position`` and ``then_by``."""
    return preceding(
        df, keys, slicing, then_by=then_by, **{output_column: ("sum", "1L")}
    )
