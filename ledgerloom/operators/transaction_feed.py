"""Handle duplicate and placeholder rows in the enriched EVM transaction feed.

* A message may be delivered twice with the same ``seq``.
* A transaction may be resent with a new ``seq``, possibly in a different block after a fork.
* An empty block produces a placeholder row with an empty hash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ledgerloom.operators.dedupe import first_per_key, last_per_key

IS_TRANSACTION = "hash <> ''"


def deduplicate_by_seq(df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, however late they arrive. In a stream, Spark keeps every ``seq`` seen in state."""
    return (
        df.dropDuplicates(["seq"])
        if df.isStreaming
        else first_per_key(df, ["seq"], ["seq"])
    )


def get_latest_blocks(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the hash and ``columns`` of the latest block by ``seq`` for each chain and block number."""
    latest = F.max(struct("seq", "block_hash", *columns)).alias("last")
    return (
        feed.groupBy("chain", "block_number")
        .agg(latest)
        .select("chain", "block_number", "last.*")
        .drop("seq")
    )


def get_latest_transactions(feed: DataFrame) -> DataFrame:
    """Return the latest record by ``seq`` for each transaction."""
    return last_per_key(feed.where(IS_TRANSACTION), ["chain", "hash"], ["seq"])
