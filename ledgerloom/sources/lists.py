"""User-supplied filter lists for selecting blocks, transactions and addresses.

A list is a table of manually entered (chain, kind, entry) rows, so entries may have duplicates, mixed
case and extra spaces. The kinds are ``block``, ``range``, ``skip``, ``tx`` and ``address``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, split

from ledgerloom.functions.numbers import listed_number
from ledgerloom.functions.sql import project
from ledgerloom.operators.joins import per_chain_join


def read_list(spark: SparkSession, text: str, chain: str, kind: str) -> DataFrame:
    """Read a list from comma-separated text, or from ``@FILE``, where newlines also separate entries."""
    if text.startswith("@"):
        lines_df = spark.read.text(text.removeprefix("@"))
    else:
        lines_df = spark.range(1).select(lit(text).alias("value"))
    entry = explode(split("value", ","))
    return lines_df.select(
        lit(chain).alias("chain"), lit(kind).alias("kind"), entry.alias("entry")
    )


def entries(lists_df: DataFrame, kind: str) -> DataFrame:
    """Return the (chain, entry) rows of one kind, trimmed, lowercased and deduplicated."""
    filtered_df = lists_df.where((col("kind") == kind) & col("entry").isNotNull())
    return project(filtered_df, "chain", entry="lower(trim(entry))").distinct()


def parse_block_numbers(lists_df: DataFrame) -> DataFrame:
    """Parse ``block`` entries into a ``block_number`` column, which is null for malformed entries."""
    return project(entries(lists_df, "block"), "*", block_number=listed_number("entry"))


def parse_block_ranges(lists_df: DataFrame, tips_df: DataFrame) -> DataFrame:
    """Parse ``range`` entries into inclusive ``range_start`` and ``range_end`` bounds.

    Entries have the form ``start:end``. A start of ``latest`` or an empty end resolves to the chain's
    highest block, given in ``tips_df`` (chain, tip). An end of ``latest`` selects only the start block.
    Bounds that cannot be resolved are null.
    """
    bounds_df = project(
        per_chain_join(entries(lists_df, "range"), tips_df, "entry", "left"),
        "*",
        bounds="split(entry, ':')",
    )
    raw_start = "get(bounds, 0)"
    raw_end = "if(size(bounds) = 2, bounds[1], NULL)"
    start = f"if({raw_start} = 'latest', tip, {listed_number(raw_start)})"
    end = f"CASE {raw_end} WHEN '' THEN tip WHEN 'latest' THEN {start} ELSE {listed_number(raw_end)} END"
    return project(bounds_df, "chain", "entry", range_start=start, range_end=end)
