"""Streaming detection of new transactions between successive mempool polls.

The hashes from each pool's latest poll are kept in Spark's state store, bucketed to spread a large pool across
multiple keys. An increment reads and writes only the buckets of the chains polled in that increment.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten

from ledgerloom.chains import mempool
from ledgerloom.functions.sql import project
from ledgerloom.operators.dedupe import last_per_key
from ledgerloom.run import Run
from ledgerloom.streaming.increments import Increment

NEW_TRANSACTIONS = "new_transactions"
POOL_STATES = "pool_states"

# The bucket is part of the state key, so a stream cannot be resumed with a different bucket count.
_NUM_BUCKETS = 16
_ALL_BUCKETS_SQL = f"explode(sequence(0, {_NUM_BUCKETS - 1}))"
_POOL = ["chain", "pool"]
_STATE_SCHEMA = (
    "chain string, pool string, bucket int, seq bigint, hashes array<string>"
)


def new_pool_entries(run: Run) -> DataFrame:
    """Return the entries of each poll that were absent from the previous one. Polls must arrive in ``seq`` order."""
    snapshots = run.records(mempool.SNAPSHOTS)
    if not isinstance(run, Increment):
        return mempool.find_new_entries(snapshots)
    previous_polls = get_previous_polls(run, snapshots)
    latest_polls = last_per_key(
        mempool.extract_pool_hashes(snapshots).unionByName(previous_polls),
        _POOL,
        ["seq"],
    )
    run.start_writing(POOL_STATES, _bucket_polls(latest_polls))
    return mempool.find_new_entries(snapshots, previous_polls)


def get_previous_polls(increment: Increment, snapshots: DataFrame) -> DataFrame:
    """Return the pool hashes from the last poll before this increment, however old, for each chain in ``snapshots``."""
    polled_pools = mempool.explode_pools(snapshots).select(*_POOL).distinct()
    buckets = increment.recall(
        POOL_STATES,
        _STATE_SCHEMA,
        project(polled_pools, *_POOL, bucket=_ALL_BUCKETS_SQL),
    )
    # collect_list is bounded: a pool's buckets hold only the hashes from a single response.
    return buckets.groupBy("seq", *_POOL).agg(
        flatten(collect_list("hashes")).alias("hashes")
    )


def append_new_transactions(increment: Increment, _: DataFrame) -> None:
    """Append the transactions that entered a pool since the previous poll."""
    increment.start_writing(
        NEW_TRANSACTIONS,
        mempool.decode_polled_transactions(new_pool_entries(increment)),
    )


def _bucket_polls(polls: DataFrame) -> DataFrame:
    """Return one row per pool and bucket. Empty buckets are included so that they overwrite stale hashes."""
    exploded = project(polls, "*", bucket=_ALL_BUCKETS_SQL)
    bucket_hashes_sql = (
        f"filter(hashes, hash -> pmod(xxhash64(hash), {_NUM_BUCKETS}) = bucket)"
    )
    return project(exploded, *_POOL, "bucket", "seq", hashes=bucket_hashes_sql)
