"""Forward taint analysis of funds sent from watched addresses.

A payment is tainted if its sender is watched or received a tainted payment at or before that block.
The only state needed per address is therefore ``since``, the earliest block at which it is tainted.
Each iteration propagates taint one hop from the frontier: the addresses whose ``since`` just decreased.
It reads only the buckets containing their payments and writes only the next frontier.

Most traces converge in a few iterations. The rest tend to follow long paths through thousands of
new or reused addresses; path doubling is used to traverse these many hops at a time.
"""

import math
from functools import reduce
from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from ledgerloom.functions.sql import project
from ledgerloom.operators.joins import fits_broadcast
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.operators.transaction_feed import get_latest_transactions
from ledgerloom.settings import ROWS_PER_TASK
from ledgerloom.storage import materialize

_ADDRESS_KEY = ["chain", "address"]
_MIN_BLOCK_SENTINEL = f"{-(2**63)}L"
_PASSES_BETWEEN_LEAPS = 8

# Caps the partition directories and the bucket ids collected per iteration; past this limit, buckets grow instead.
_MAX_BUCKETS = 16_384


class PaymentsBySender:
    """Payments partitioned by sender hash bucket, with each bucket sized for one task.

    A bucket skewed by a high-volume sender is written as multiple files, so multiple tasks can read it.
    """

    def __init__(self, payments: DataFrame):
        self.rows = materialize(payments)
        num_buckets = min(
            math.ceil(self.rows.count() / ROWS_PER_TASK.get(payments.sparkSession)),
            _MAX_BUCKETS,
        )
        self._bucket = f"int(pmod(xxhash64(chain, address), {num_buckets}))"
        self._by_bucket: DataFrame | None = None
        if num_buckets > 1:
            bucketed = project(self.rows, "*", bucket=self._bucket).hint(
                "rebalance", "bucket"
            )
            self._by_bucket = materialize(bucketed, partition_by="bucket")

    def around(self, senders: DataFrame) -> DataFrame:
        """Return all payments in the buckets containing ``senders``, including those from other senders."""
        if self._by_bucket is None:
            return self.rows
        bucket_ids = senders.selectExpr(f"collect_set({self._bucket})").first()[0]
        return self._by_bucket.where(col("bucket").isin(bucket_ids)).drop("bucket")


def aggregate_coin_payments(feed: DataFrame) -> DataFrame:
    """Count the ``payments`` from each ``address`` to each ``payee`` per block."""
    transfers = get_latest_transactions(feed).where(
        "value > 0 AND to_address IS NOT NULL AND NOT receipt_status <=> 0"
    )
    payments = project(
        transfers,
        "chain",
        "block_number",
        address="lower(from_address)",
        payee="lower(to_address)",
    )
    return payments.groupBy(*payments.columns).agg(F.count("*").alias("payments"))


def trace_funds(payments: DataFrame, watched: DataFrame) -> DataFrame:
    """Return each watched or tainted (chain, address) with the first block and count of tainted payments received."""
    by_sender = PaymentsBySender(payments)
    frontier = materialize(project(watched, *_ADDRESS_KEY, since=_MIN_BLOCK_SENTINEL))
    visited = [frontier]
    funding_aggs = cycle(("max", "min"))
    for iteration in count(1):
        if frontier.isEmpty():
            break
        # Broadcast the frontier while it is small to avoid shuffling the payments.
        senders = broadcast(frontier) if fits_broadcast(frontier) else frontier
        tainted_payments = _find_tainted_payments(by_sender.around(frontier), senders)
        frontier = _gains(
            project(tainted_payments, *_ADDRESS_KEY, since="block_number"), visited
        )
        visited.append(frontier)
        if iteration % _PASSES_BETWEEN_LEAPS == 0 and not frontier.isEmpty():
            visited = [materialize(_merge_earliest_taint(visited))]
            frontier = _expand_frontier_by_doubling(
                frontier,
                visited[0],
                _build_taint_edges(by_sender.rows, visited[0], next(funding_aggs)),
            )
            visited.append(frontier)

    tainted = materialize(_merge_earliest_taint(visited))
    return (
        _find_tainted_payments(by_sender.around(tainted), tainted)
        .unionByName(
            project(watched, *_ADDRESS_KEY, listed="true"), allowMissingColumns=True
        )
        .groupBy(*_ADDRESS_KEY)
        .agg(
            (F.count("listed") > 0).alias("watched"),
            F.min("block_number").alias("first_block"),
            coalesce(F.sum("payments"), lit(0)).alias("tainted_payments"),
        )
    )


def _find_tainted_payments(payments: DataFrame, tainted: DataFrame) -> DataFrame:
    """Return payments sent at or after the block where the sender was tainted, keyed by recipient ``address``."""
    tainted_payments = payments.join(tainted, _ADDRESS_KEY).where(
        "block_number >= since"
    )
    return project(
        tainted_payments, "chain", "block_number", "payments", address="payee"
    )


def _merge_earliest_taint(found: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy(*_ADDRESS_KEY)
        .agg(F.min("since").alias("since"))
    )


def _gains(offers: DataFrame, found: list[DataFrame]) -> DataFrame:
    """Materialize the candidate addresses in ``offers`` that are new or tainted earlier than recorded in ``found``."""
    candidates = _merge_earliest_taint([offers]).alias("offered")
    known = reduce(DataFrame.unionByName, found).alias("known")
    already_tainted = "offered.chain = known.chain AND offered.address = known.address AND offered.since >= known.since"
    return materialize(candidates.join(known, expr(already_tainted), "left_anti"))


def _build_taint_edges(
    payments: DataFrame, tainted: DataFrame, funding_agg: str
) -> DataFrame:
    """Build one edge per recipient and block from the payments that could be tainted.

    An edge taints its ``payee`` at block ``arrives`` if its ``address`` was tainted by block ``leaves``. Its
    predecessor is chosen heuristically as the edge that reached its address at block ``funded``: the latest
    preceding edge if ``funding_agg`` is ``max``, the earliest if it is ``min``. A wrong choice only adds iterations.
    """
    recipients = project(payments, "chain", address="payee", since="block_number")
    candidates = payments.join(
        materialize(_merge_earliest_taint([recipients, tainted])), _ADDRESS_KEY
    ).where("block_number >= since")
    edges = candidates.where("address <> payee").groupBy(
        "chain", "payee", "block_number"
    )
    edges = materialize(edges.agg(F.min("address").alias("address")))
    incoming = project(
        edges, "chain", "block_number", address="payee", outgoing="false"
    )
    events = incoming.unionByName(
        project(edges, "*", outgoing="true"), allowMissingColumns=True
    )
    agg_spec = (funding_agg, "if(outgoing, NULL, block_number)")
    slicing = Slicing.for_tasks(events, "block_number")
    with_funding = preceding(
        events, _ADDRESS_KEY, slicing, then_by=["outgoing"], funded=agg_spec
    )
    block_cols = dict.fromkeys(("leaves", "arrives"), "block_number")
    return materialize(
        project(
            with_funding.where("outgoing"),
            *_ADDRESS_KEY,
            "payee",
            "funded",
            **block_cols,
        )
    )


def _expand_frontier_by_doubling(
    frontier: DataFrame, tainted: DataFrame, paths: DataFrame
) -> DataFrame:
    """Expand the frontier along ``paths``, doubling their length until an iteration yields no taint updates.

    Each path has at most one predecessor, so the number of paths never grows.
    """
    frontiers = [frontier]
    while True:
        tainted_paths = paths.join(
            reduce(DataFrame.unionByName, frontiers), _ADDRESS_KEY
        ).where("since <= leaves")
        updates = _gains(
            project(tainted_paths, "chain", address="payee", since="arrives"),
            [tainted, *frontiers],
        )
        if updates.isEmpty():
            return materialize(_merge_earliest_taint(frontiers))
        frontiers.append(updates)
        predecessors = project(
            paths,
            "chain",
            "leaves",
            "funded",
            origin="address",
            address="payee",
            meets="arrives",
        )
        successors = project(paths, *_ADDRESS_KEY, "payee", "arrives", meets="funded")
        joined = successors.join(predecessors, [*_ADDRESS_KEY, "meets"])
        paths = materialize(
            project(
                joined,
                "chain",
                "payee",
                "leaves",
                "arrives",
                "funded",
                address="origin",
            )
        )
