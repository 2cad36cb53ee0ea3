"""Break down EVM transaction fees into burned fees and miner tips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_sum, when

from ledgerloom.functions.sql import project
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.dedupe import last_per_key
from ledgerloom.operators.transaction_feed import IS_TRANSACTION, get_latest_blocks

_BLOCK_KEY = ["chain", "block_number", "block_hash"]


def compute_miner_revenue(feed: DataFrame) -> DataFrame:
    """Compute total ``fees``, ``burned`` fees and remaining ``tips`` in canonical blocks per chain, day and miner.

    Transactions are pre-aggregated so that only one row per block is joined to the canonical blocks.
    Amounts that overflow 38 digits are null.
    """
    price_expr = "coalesce(receipt_effective_gas_price, gas_price)"
    gas_usage = project(
        feed.where(IS_TRANSACTION),
        *_BLOCK_KEY,
        "hash",
        "seq",
        gas="receipt_gas_used",
        price=price_expr,
    )
    block_fees = last_per_key(gas_usage, [*_BLOCK_KEY, "hash"], ["seq"]).groupBy(
        *_BLOCK_KEY
    )
    block_fees = block_fees.agg(
        count("*").alias("transactions"),
        F.sum(col("gas").cast("decimal(19,0)")).alias("gas"),
        expr(
            "try_sum(cast(gas AS decimal(19,0)) * cast(price AS decimal(19,0)))"
        ).alias("fees"),
    )
    canonical_blocks = get_latest_blocks(
        feed, "block_time", "block_miner", "block_base_fee_per_gas"
    )
    blocks = project(
        canonical_blocks.join(block_fees, _BLOCK_KEY, "left"),
        "chain",
        block_date=utc_date("unix_millis(block_time)"),
        miner="lower(block_miner)",
        transactions="coalesce(transactions, 0)",
        fees="if(transactions IS NULL, 0, fees)",
        burned="try_multiply(coalesce(gas, 0), cast(coalesce(block_base_fee_per_gas, 0) AS decimal(19,0)))",
    )
    totals = blocks.groupBy("chain", "block_date", "miner").agg(
        count("*").alias("blocks"),
        F.sum("transactions").alias("transactions"),
        *(
            when(count(name) == count("*"), try_sum(name)).alias(name)
            for name in ("fees", "burned")
        ),
    )
    return project(totals, "*", tips="try_subtract(fees, burned)")
