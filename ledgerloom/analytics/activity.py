"""Address activity, block activity and gas price metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    lower,
)

from ledgerloom.functions.addresses import ADDRESS_FORMATS
from ledgerloom.functions.sql import project
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.dedupe import first_per_key, top_per_key
from ledgerloom.operators.transaction_feed import (
    IS_TRANSACTION,
    get_latest_transactions,
)
from ledgerloom.sources.documents import ARRIVAL_ORDER

_BLOCK_DATE = utc_date("unix_millis(block_time)")

# 2^13 registers give a standard error of about 1.1% and use at most 8 KiB.
_SENDER_HLL_LG_K = 13
# A KLL sketch of this size has a rank error of about 0.15%.
_PRICE_KLL_K = 2048


def rank_top_recipients(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top recipients per chain and day by transaction count, breaking ties by address."""
    with_recipient = get_latest_transactions(feed).where("to_address IS NOT NULL")
    transactions = project(
        with_recipient, "*", block_date=_BLOCK_DATE, recipient="lower(to_address)"
    )
    totals = transactions.groupBy("chain", "block_date", "recipient").agg(
        count("*").alias("transactions"),
        count_distinct(lower("from_address")).alias("senders"),
        expr("count_if(receipt_status = 0)").alias("failed"),
        F.sum("receipt_gas_used").alias("gas_used"),
    )
    ranked = top_per_key(
        totals, ["chain", "block_date"], [desc("transactions"), "recipient"], top_n
    )
    return ranked.select("chain", "block_date", "place", *totals.columns[2:])


def build_daily_sender_sketches(feed: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of senders per chain, recipient and day."""
    transactions = project(
        feed.where(f"{IS_TRANSACTION} AND to_address IS NOT NULL"),
        "chain",
        recipient="lower(to_address)",
        block_date=_BLOCK_DATE,
        sender="xxhash64(lower(from_address))",
    )
    return transactions.groupBy("chain", "recipient", "block_date").agg(
        hll_sketch_agg("sender", _SENDER_HLL_LG_K).alias("sketch")
    )


def estimate_distinct_senders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per recipient across all days in ``sketches``."""
    return sketches.groupBy("chain", "recipient").agg(
        count("*").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("senders"),
    )


def estimate_gas_price_quantiles(feed: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of the effective gas price per chain and day.

    A KLL sketch preserves integer precision; ``percentile_approx`` would round large prices to doubles.
    """
    price_expr = "coalesce(receipt_effective_gas_price, gas_price)"
    prices = project(
        get_latest_transactions(feed), "chain", block_date=_BLOCK_DATE, price=price_expr
    )
    daily_stats = prices.groupBy("chain", "block_date").agg(
        count("*").alias("transactions"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
        kll_sketch_agg_bigint("price", _PRICE_KLL_K).alias("sketch"),
    )
    percentiles = {
        f"p{rank}": f"kll_sketch_get_quantile_bigint(sketch, {rank / 100}D)"
        for rank in (50, 90, 99)
    }
    return project(
        daily_stats,
        "chain",
        "block_date",
        "transactions",
        "lowest",
        **percentiles,
        highest="highest",
    )


def summarize_address_variants(feed: DataFrame) -> DataFrame:
    """Return each distinct address string in the feed with its usage count and a column per address format."""
    columns = ["from_address", "to_address", "receipt_contract_address", "block_miner"]
    addresses = (
        feed.select("seq", *columns)
        .distinct()
        .select(explode(array(*columns)).alias("address"))
        .dropna()
    )
    counts = addresses.groupBy("address").agg(count("*").alias("uses"))
    return counts.withColumns(
        {
            f"{name}_form": formatter("address")
            for name, formatter in ADDRESS_FORMATS.items()
        }
    )


def aggregate_daily_block_activity(block_records: DataFrame) -> DataFrame:
    """Count blocks and transactions per ``family``, chain and day. Accepts records from any block layout."""
    blocks = first_per_key(
        block_records, ["family", "chain", "block_hash"], ARRIVAL_ORDER
    )
    return blocks.groupBy(
        "family", "chain", expr(utc_date("ts")).alias("block_date")
    ).agg(
        count("*").alias("blocks"),
        F.sum("transaction_count").alias("transactions"),
        expr("count_if(transaction_count = 0)").alias("empty_blocks"),
        F.max("transaction_count").alias("largest_block"),
    )
