"""Exact fungible token totals and balances, and NFT ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerloom.chains.evm import TRANSFER_TOPIC
from ledgerloom.functions.addresses import topic_to_address
from ledgerloom.functions.big_sums import big_max, big_min, big_sum
from ledgerloom.functions.numbers import hex_to_decimal, is_hex_word
from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.transaction_feed import (
    get_latest_transactions,
    get_latest_blocks,
)


def filter_fungible_transfer_logs(logs_expr: str) -> str:
    """Return a SQL expression that filters a log array to standard fungible token transfers."""
    return f"filter({logs_expr}, log -> {_is_transfer(topics=3)} AND {is_hex_word('log.data')})"


def decode_fungible_transfers(transactions: DataFrame) -> DataFrame:
    """Decode ``logs`` into (chain, token, sender, recipient, amount) rows with lowercase addresses.

    Expects logs filtered by :func:`filter_fungible_transfer_logs`. The sender or recipient is null if its
    topic is malformed.
    """
    address_exprs = {
        column: f"if({is_hex_word(topic)}, lower({topic_to_address(topic)}), NULL)"
        for column, topic in {"sender": "topics[1]", "recipient": "topics[2]"}.items()
    }
    logs = transactions.selectExpr("chain", "inline(logs)")
    return project(
        logs,
        "chain",
        token="lower(address)",
        **address_exprs,
        amount=hex_to_decimal("data"),
    )


def extract_fungible_transfers(feed: DataFrame) -> DataFrame:
    """Apply :func:`decode_fungible_transfers` to the transaction feed, dropping other logs before the shuffle."""
    return decode_fungible_transfers(
        get_latest_transactions(
            project(
                feed, "seq", "chain", "hash", logs=filter_fungible_transfer_logs("logs")
            )
        )
    )


def get_latest_nft_owners(feed: DataFrame) -> DataFrame:
    """Return each NFT's transfer count and its latest transfer's recipient, block and transaction hash.

    Only transfers in canonical blocks are included.
    """
    is_nft = f"{_is_transfer(topics=4)} AND forall(slice(log.topics, 2, 3), topic -> {is_hex_word('topic')})"
    block_key = ["chain", "block_number", "block_hash"]
    pruned_feed = project(
        feed,
        *block_key,
        "seq",
        "hash",
        "transaction_index",
        logs=f"filter(logs, log -> {is_nft})",
    )
    canonical_transactions = get_latest_transactions(
        lookup_join(pruned_feed, get_latest_blocks(feed), block_key)
    )
    order_cols = ("block_number", "transaction_index", "seq", "position")
    transfers = project(
        canonical_transactions.selectExpr(
            "* EXCEPT (logs)", "posexplode(logs) AS (position, log)"
        ),
        "chain",
        token="lower(log.address)",
        token_id="lower(log.topics[3])",
        move=struct_of(
            *order_cols,
            tx_hash="hash",
            owner=f"lower({topic_to_address('log.topics[2]')})",
        ),
    )
    latest_transfer = F.max("move").alias("last")
    transfer_count = count("*").alias("transfers")
    tokens = transfers.groupBy("chain", "token", "token_id").agg(
        latest_transfer, transfer_count
    )
    decoded = tokens.withColumn("token_id", expr(hex_to_decimal("token_id")))
    return decoded.select(
        "chain",
        "token",
        "token_id",
        "last.owner",
        "last.block_number",
        "last.tx_hash",
        "transfers",
    )


def _is_transfer(topics: int) -> str:
    signature_matches = f"lower(get(log.topics, 0)) = '{TRANSFER_TOPIC}'"
    return f"log.address IS NOT NULL AND array_size(log.topics) = {topics} AND {signature_matches}"


def aggregate_transfer_volume(transfers: DataFrame) -> DataFrame:
    """Count transfers per (chain, token) and compute the sum, min and max of ``amount`` as decimal strings."""
    return transfers.groupBy("chain", "token").agg(
        count("*").alias("transfers"),
        expr(big_sum("amount")).alias("total"),
        expr(big_min("amount")).alias("smallest"),
        expr(big_max("amount")).alias("largest"),
    )


def compute_net_balances(transfers: DataFrame) -> DataFrame:
    """Compute each holder's net balance (received minus sent). Balances sum to zero per token."""
    postings_expr = f"array({struct_of(holder='recipient', sign='1')}, {struct_of(holder='sender', sign='-1')})"
    postings = transfers.selectExpr(
        "*", f"inline(if(sender IS NULL OR recipient IS NULL, NULL, {postings_expr}))"
    )
    return postings.groupBy("chain", "token", "holder").agg(
        expr("count_if(sign > 0)").alias("incoming"),
        expr("count_if(sign < 0)").alias("outgoing"),
        expr(big_sum("amount", "sign")).alias("net"),
    )
