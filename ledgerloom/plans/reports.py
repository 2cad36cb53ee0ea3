"""Reports on tokens, addresses and activity.

Unless noted otherwise, reports on the transaction feed deduplicate to the latest record of each
transaction and compare addresses case-insensitively. Dates are in UTC and based on block time.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import activity, failure_model, fees, fund_flow, tokens
from ledgerloom.chains import bitcoin, evm, icp, solana, starknet, stellar, vechain
from ledgerloom.chains.blocks import BLOCK_KEY, REQUIRED_BLOCK_FIELDS
from ledgerloom.functions.sql import project
from ledgerloom.operators.transaction_feed import get_latest_transactions
from ledgerloom.run import Run, read_records
from ledgerloom.sources import lists
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.documents import ARRIVAL_ORDER
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.storage import checkpoint

_BLOCK_LAYOUT_BY_FAMILY = {
    "evm": evm.BLOCK_HEADERS,
    "btc": bitcoin.BLOCK_HEADERS,
    "icp": icp.LEDGER_PAGES,
    "solana": solana.BLOCK_HEADERS,
    "starknet": starknet.BLOCKS,
    "stellar": stellar.LEDGERS,
    "vechain": vechain.BLOCKS,
}


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("tx_feed")


def token_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact transfer volume per token. Amounts are 256-bit and their sums may be wider.

    Returns one row per chain and fungible token, with the count, sum, minimum and maximum as decimal strings.
    """
    return tokens.aggregate_transfer_volume(
        tokens.extract_fungible_transfers(_read_feed(spark, data_dir))
    )


def token_net_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's exact net balance change in every fungible token.

    Returns one row per chain, token and holder. The zero address counts as a holder, so a token's rows sum to 0.
    """
    return tokens.compute_net_balances(
        tokens.extract_fungible_transfers(_read_feed(spark, data_dir))
    )


def nft_current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the current owner of each NFT from the Transfer logs of canonical blocks.

    Returns one row per chain, token and exact 256-bit ID. The owner is the recipient of the latest transfer, even
    if that is the zero address. Among competing blocks, the last one sent by the feed is canonical.
    """
    return tokens.get_latest_nft_owners(_read_feed(spark, data_dir))


def miner_fee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fees in each miner's blocks into burned base fees and tips paid to the miner.

    Returns one row per chain, day and miner, with exact amounts. Reorged blocks are excluded; empty
    blocks and the fees of failed transactions are included.
    """
    return fees.compute_miner_revenue(_read_feed(spark, data_dir))


def address_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every address in the feed as lowercase, uppercase and a Tron address.

    Returns one row per case variant of a sender, recipient, created contract or miner, with its occurrence count.
    """
    return activity.summarize_address_variants(_read_feed(spark, data_dir))


def top_recipients_daily(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the top contracts and recipients per chain and day by transaction count."""
    return activity.rank_top_recipients(_read_feed(spark, data_dir), places)


def cross_chain_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily block and transaction counts from the node responses of all ledger families.

    Returns one row per family, chain and day. Non-canonical blocks are included.
    """
    archive = Archive(spark, data_dir)
    activity_columns = ["ts", "transaction_count"]
    blocks_by_family = {
        family: read_records(
            archive, layout.only(*REQUIRED_BLOCK_FIELDS, *activity_columns)
        ).select(*BLOCK_KEY, *ARRIVAL_ORDER, *activity_columns)
        for family, layout in _BLOCK_LAYOUT_BY_FAMILY.items()
    }
    return activity.aggregate_daily_block_activity(
        union_with_source_tag(blocks_by_family, "family")
    )


def active_senders_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct senders per recipient, over all rows of the feed.

    Writes one sketch per recipient and day to ``daily_senders``; these can be merged for any date range.
    """
    with Run.over_archive(spark, data_dir, out_dir) as run:
        sketches = run.write(
            "daily_senders",
            activity.build_daily_sender_sketches(_read_feed(spark, data_dir)),
        )
    return activity.estimate_distinct_senders(sketches)


def gas_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the gas price paid, per chain and day."""
    return activity.estimate_gas_price_quantiles(_read_feed(spark, data_dir))


def fund_flow_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible fund flows from watchlist addresses over any number of hops.

    Returns one row per watched or reached address, with the block in which it was first reached.
    Traversal follows time order: a payment made before its sender was reached is not followed.
    """
    watchlist = lists.entries(
        Archive(spark, data_dir).table("user_lists"), "address"
    ).where("entry <> ''")
    return fund_flow.trace_funds(
        fund_flow.aggregate_coin_payments(_read_feed(spark, data_dir)),
        watchlist.toDF("chain", "address"),
    )


def tx_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hold_out_every: int = 5,
) -> DataFrame:
    """Train a classifier on pre-execution features to flag pending transactions that are likely to fail.

    Blocks whose number is divisible by ``hold_out_every`` form the holdout set. Returns the saved
    ``model``'s scores for their transactions and writes evaluation metrics to ``quality``.
    """
    featurized = failure_model.with_features(_read_feed(spark, data_dir), "*")
    labeled = get_latest_transactions(featurized).where("receipt_status IN (0, 1)")
    is_holdout = f"block_number % {hold_out_every:d} = 0"
    examples = checkpoint(
        project(
            labeled,
            "chain",
            "hash",
            "traits",
            failed="receipt_status = 0",
            held_out=is_holdout,
        )
    )
    with Run.over_archive(spark, data_dir, out_dir) as run:
        failure_model.train(examples.where("NOT held_out")).save(run.path("model"))
        model = LogisticRegressionModel.load(run.path("model"))
        scores = run.write(
            "scores",
            failure_model.score(model, examples.where("held_out").drop("held_out")),
        )
        run.start_writing("quality", failure_model.quality(scores))
    return scores
