"""Deduplication and top-N selection per key.

Filtering on a rank immediately after computing it lets Spark keep only the top rows of each key on the
map side, so a key with millions of duplicates sends one row per input partition into the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in a ``place`` column."""
    # Keys are listed from coarse to fine; sorting by the most selective first resolves most comparisons early.
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(f"place <= {limit:d}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` values."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values."""
    return top_per_key(df, keys, [desc(column) for column in order_by], 1).drop("place")
