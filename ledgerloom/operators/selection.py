"""Filter blocks and transactions by user-supplied lists, and shed load.

Lists are ordinary tables and may be large, so they are joined and never collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, when

from ledgerloom.functions.sql import project
from ledgerloom.operators.joins import per_chain_join
from ledgerloom.operators.ordered import Slicing, number_rows
from ledgerloom.sources import lists
from ledgerloom.storage import checkpoint


def filter_listed_transactions(
    df: DataFrame, user_lists: DataFrame, hash_column: str = "hash"
) -> DataFrame:
    """Keep rows whose transaction hash matches a ``tx`` entry for their chain, ignoring case."""
    return _join_on_hash(df, lists.entries(user_lists, "tx"), hash_column, "left_semi")


def filter_listed_or_all_transactions(
    df: DataFrame, user_lists: DataFrame
) -> DataFrame:
    """Like :func:`filter_listed_transactions`, but keep all rows for chains with no ``tx`` entries."""
    allowlist = lists.entries(user_lists, "tx").where("entry <> ''")
    with_list_flag = per_chain_join(
        df, project(allowlist, "chain", has_list="true").distinct(), "hash", "left"
    )
    listed = project(allowlist, "*", listed="true")
    joined = project(with_list_flag, "*", entry="lower(hash)").join(
        listed, allowlist.columns, "left"
    )
    return joined.where("listed OR has_list IS NULL").select(*df.columns)


def drop_skipped_blocks(df: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Drop rows whose block hash matches a ``skip`` entry for their chain, ignoring case."""
    return _join_on_hash(
        df, lists.entries(user_lists, "skip"), "block_hash", "left_anti"
    )


def _join_on_hash(
    df: DataFrame, entries: DataFrame, hash_column: str, how: str
) -> DataFrame:
    return (
        df.withColumn("entry", lower(hash_column))
        .join(entries, ["chain", "entry"], how)
        .select(*df.columns)
    )


def with_list_position(block_numbers: DataFrame) -> DataFrame:
    """Add a zero-based ``list_position`` to distinct (chain, block_number) rows, ascending within each chain."""
    block_numbers = checkpoint(block_numbers)
    return number_rows(
        block_numbers,
        ["chain"],
        Slicing.for_tasks(block_numbers, "block_number"),
        "list_position",
    )


def filter_listed_blocks(blocks: DataFrame, user_lists: DataFrame) -> DataFrame:
    """Keep blocks whose number matches a ``block`` entry for their chain, and add their ``list_position``."""
    block_numbers = (
        lists.parse_block_numbers(user_lists)
        .select("chain", "block_number")
        .dropna()
        .distinct()
    )
    return blocks.join(with_list_position(block_numbers), ["chain", "block_number"])


def as_single_transaction_blocks(enriched_transactions: DataFrame) -> DataFrame:
    """Rewrite each enriched transaction as the only transaction in its block, for replay."""
    return enriched_transactions.withColumns(
        {
            "original_index": col("transaction_index"),
            "transaction_index": lit(0),
            "block": col("block").withField("transaction_count", lit(1).cast("bigint")),
        }
    )


def shed_batches(blocks: DataFrame, batch_size: int) -> DataFrame:
    """Summarise what is kept and dropped when load shedding keeps only the last block number of each batch.

    ``blocks`` must be unique by chain and block number. Batches start at each chain's lowest block number.
    """
    bounds = blocks.groupBy("chain").agg(
        F.min("block_number").alias("lowest"), F.max("block_number").alias("highest")
    )
    offset_to_batch_end = f"{batch_size - 1} - (block_number - lowest) % {batch_size}"
    batched = project(
        per_chain_join(blocks, bounds, "block_number"),
        "*",
        batch=f"(block_number - lowest) DIV {batch_size}",
        kept_number=f"block_number + least({offset_to_batch_end}, highest - block_number)",
    )
    is_batch_end = col("block_number") == col("kept_number")
    return batched.groupBy("chain", "batch", "kept_number").agg(
        F.max(when(is_batch_end, col("block_hash"))).alias("kept_hash"),
        F.max(when(is_batch_end, col("transaction_count"))).alias("kept_transactions"),
        count_if(~is_batch_end).alias("shed_blocks"),
        F.sum(when(is_batch_end, 0).otherwise(col("transaction_count"))).alias(
            "shed_transactions"
        ),
    )
