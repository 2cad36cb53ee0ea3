"""Reconcile an exporter's separate feeds against each other, block by block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr

from ledgerloom.functions.sql import project
from ledgerloom.operators.dedupe import last_per_key
from ledgerloom.operators.finality import NUMBER_KEY
from ledgerloom.sources.feeds import SOURCE, union_with_source_tag
from ledgerloom.storage import materialize

_COUNT_COLUMNS = (
    "transactions",
    "logs",
    "transfers",
    "orphan_logs",
    "orphan_transfers",
)
_TRANSACTION_KEY = [*NUMBER_KEY, "transaction_hash"]
_LOG_KEY = [*_TRANSACTION_KEY, "log_index"]


def reconcile_feeds(
    blocks: DataFrame, transactions: DataFrame, logs: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Compare the latest header's ``declared`` transaction count with the other feeds, per chain and block number.

    Duplicate records count once. Transactions that reference a competing block are not counted, but their logs
    are not treated as orphans, since logs and transfers are identified only by transaction and log index.
    """
    headers = project(
        blocks,
        "chain",
        "seq",
        block_number="number",
        block_hash="hash",
        declared="transaction_count",
    )
    headers = materialize(last_per_key(headers, NUMBER_KEY, ["seq"]).drop("seq"))

    distinct_txs = project(
        transactions, *NUMBER_KEY, transaction_hash="hash", named_block="block_hash"
    ).distinct()
    matches_block = bool_or(expr("coalesce(named_block = block_hash, true)")).alias(
        "belongs"
    )
    tx_matches = materialize(
        distinct_txs.join(headers, NUMBER_KEY, "left")
        .groupBy(*_TRANSACTION_KEY)
        .agg(matches_block)
    )

    events = union_with_source_tag(
        {"log": logs.select(*_LOG_KEY), "transfer": transfers.select(*_LOG_KEY)}
    ).groupBy(*_LOG_KEY)
    events = events.agg(
        *(
            bool_or(col(SOURCE) == source).alias(f"{source}s")
            for source in ("log", "transfer")
        )
    )
    events = project(
        events.join(tx_matches, _TRANSACTION_KEY, "left"),
        *NUMBER_KEY,
        "logs",
        "transfers",
        orphan_logs="logs AND belongs IS NULL",
        orphan_transfers="transfers AND NOT logs",
    )

    feeds = {
        "header": headers,
        "transaction": project(tx_matches, *NUMBER_KEY, transactions="belongs"),
        "event": events,
    }
    block_counts = (
        union_with_source_tag(feeds)
        .groupBy(*NUMBER_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("block_hash", "declared")),
            *(count_if(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    return project(
        block_counts,
        "*",
        consistent="declared <=> transactions AND orphan_logs + orphan_transfers = 0",
    )
