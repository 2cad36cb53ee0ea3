"""EVM mempool transactions from txpool snapshots and pending transaction notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from ledgerloom.chains import evm
from ledgerloom.functions.numbers import hex_to_decimal, hex_to_long
from ledgerloom.functions.sql import (
    each,
    size_or_zero,
    or_empty,
    pick_fields,
    project,
    struct_of,
)
from ledgerloom.operators.dedupe import first_per_key
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import Slicing, number_rows, preceding
from ledgerloom.sources.documents import DocumentLayout, texts
from ledgerloom.storage import checkpoint, materialize

POOLS = ("pending", "queued")

# Notifications do not specify which pool the transaction is in.
UNKNOWN_POOL = "'0'"

_TRANSACTION_SCHEMA = f"{evm.TRANSACTION_SCHEMA}, {texts('chainId v r s')}"
_TRANSACTION_FIELDS = evm.TRANSACTION_FIELDS | {"chain_id": hex_to_long("tx.chainId")}
_RECEIVED_MS = "unix_millis(received_at)"
_POLL_KEY = ["seq", "pool", "chain"]
_ENTRY_KEY = [*_POLL_KEY, "hash"]
_FEE_COLUMNS = ("max_fee_per_gas", "max_priority_fee_per_gas")


def build_snapshot_layout(transaction_schema: str) -> DocumentLayout:
    """Build a txpool snapshot layout that flattens the sender and nonce maps into one array per pool."""

    def flatten_pool(pool: str) -> str:
        by_sender = each(
            f"map_values(item.{pool})", "by_nonce", or_empty("map_values(by_nonce)")
        )
        return f"filter(flatten({by_sender}), tx -> tx.hash IS NOT NULL)"

    pools_schema = ", ".join(
        f"{pool} map<string, map<string, struct<{transaction_schema}>>>"
        for pool in POOLS
    )
    return DocumentLayout(
        "txpool_snapshots",
        None,
        schema=f"result struct<{pools_schema}>",
        fields={pool: flatten_pool(pool) for pool in POOLS},
        required=(),
        batches=False,
    )


SNAPSHOTS = build_snapshot_layout(_TRANSACTION_SCHEMA)
SNAPSHOT_HASHES = build_snapshot_layout(texts("hash"))

NOTIFICATIONS = DocumentLayout(
    "ws_frames",
    "pending",
    schema="params struct<result string>, result string",
    fields={"hash": "item"},
    required=(),
    item="doc.params.result",
    skip=evm.HEADS.skip,
    batches=False,
)

LOOKUPS = DocumentLayout(
    "pending_lookups",
    "transaction",
    schema=f"result struct<{_TRANSACTION_SCHEMA}>",
    fields={"tx": "item"},
    required=(),
    batches=False,
)


def get_first_valid_responses(records: DataFrame) -> DataFrame:
    """Return the first valid response per transaction from records of any ``pending_lookups`` kind."""
    return first_per_key(records, ["chain", "tx_hash"], ["seq"])


def explode_pools(snapshots: DataFrame) -> DataFrame:
    """Return one row per poll and ``pool``, with its ``entries``."""
    pool_structs = ", ".join(
        struct_of(pool=f"'{pool}'", entries=pool) for pool in POOLS
    )
    return snapshots.selectExpr(
        "seq", "chain", f"{_RECEIVED_MS} AS ts", f"inline(array({pool_structs}))"
    )


def extract_pool_hashes(snapshots: DataFrame) -> DataFrame:
    """Return one row per poll and ``pool``, with its distinct ``hashes``."""
    return project(
        explode_pools(snapshots),
        "seq",
        "chain",
        "pool",
        hashes="array_distinct(entries.hash)",
    )


def with_previous_poll(hashes: DataFrame) -> DataFrame:
    """Add ``previous_seq`` and ``previous_hashes`` to the output of :func:`extract_pool_hashes`.

    Only the offsets are sorted; each hash array is then joined one-to-one to the previous poll's array.
    """
    offsets = hashes.select(*_POLL_KEY)
    offset_pairs = preceding(
        offsets,
        ["chain", "pool"],
        Slicing.for_tasks(offsets, "seq"),
        previous_seq=("max", "seq"),
    )
    previous_hashes = project(
        hashes, "chain", "pool", previous_seq="seq", previous_hashes="hashes"
    )
    # Force sort-merge joins: Spark's size estimate assumes one element per array, so it would broadcast these.
    previous_polls = offset_pairs.join(
        previous_hashes.hint("merge"), ["chain", "pool", "previous_seq"]
    )
    return hashes.join(previous_polls.hint("merge"), _POLL_KEY, "left")


def compute_churn(hashes: DataFrame) -> DataFrame:
    """Count added, retained and removed transactions per poll from the output of :func:`extract_pool_hashes`."""
    compared = project(
        with_previous_poll(hashes),
        "*",
        stayed=size_or_zero("array_intersect(hashes, previous_hashes)"),
    )
    return project(
        compared,
        "seq",
        "pool",
        "chain",
        "previous_seq",
        new_count="bigint(size(hashes) - stayed)",
        old_count="bigint(stayed)",
        out_count=f"bigint({size_or_zero('previous_hashes')} - stayed)",
    )


def find_new_entries(
    snapshots: DataFrame, previous_polls: DataFrame | None = None
) -> DataFrame:
    """Return the ``tx`` entries that were not in the same pool at the chain's previous poll.

    ``previous_polls`` is the :func:`extract_pool_hashes` output for the polls just before ``snapshots``, if any.
    """
    hashes = extract_pool_hashes(snapshots)
    compared = with_previous_poll(
        hashes if previous_polls is None else hashes.unionByName(previous_polls)
    )
    new_hashes = project(
        compared,
        *_POLL_KEY,
        hash=f"explode(array_except(hashes, {or_empty('previous_hashes')}))",
    )
    return first_per_key(
        _explode_entries(snapshots).join(
            new_hashes.hint("merge"), _ENTRY_KEY, "left_semi"
        ),
        _ENTRY_KEY,
        ["position"],
    )


def get_all_entries(snapshots: DataFrame) -> DataFrame:
    """Return all ``tx`` entries, keeping the first occurrence of each hash per poll and pool."""
    return first_per_key(_explode_entries(snapshots), _ENTRY_KEY, ["position"])


def _explode_entries(snapshots: DataFrame) -> DataFrame:
    exploded = explode_pools(snapshots).selectExpr(
        *_POLL_KEY, "ts", "posexplode(entries) AS (position, tx)"
    )
    return project(exploded, "*", hash="tx.hash")


def stays(snapshots: DataFrame, polled_txs: DataFrame) -> DataFrame:
    """Return one row per maximal interval of a chain's consecutive polls in which a transaction was in one pool.

    Uses gaps-and-islands: the poll number minus the transaction's observation number is constant within an
    interval and identifies it. A transaction appears at most once per poll, so the slicing computed for polls
    also bounds the observation slices, however long the transaction remains in the pool.
    """
    polls = checkpoint(project(snapshots, "seq", "chain", ts=_RECEIVED_MS))
    slicing = Slicing.for_tasks(polls, "seq")
    polls = materialize(number_rows(polls, ["chain"], slicing, "poll"))
    details = struct_of("seq", "ts", "from_address", "nonce", "gas_price")
    observations = project(
        polled_txs.join(polls.select("seq", "poll"), "seq"),
        *_ENTRY_KEY,
        "poll",
        first=details,
    )
    numbered = project(
        number_rows(observations, ["hash", "pool", "chain"], slicing, "sighting"),
        "*",
        stay="poll - sighting",
    )
    intervals = numbered.groupBy("hash", "pool", "chain", "stay").agg(
        F.min("first").alias("first"),
        F.max("seq").alias("last_seq"),
        count("*").alias("polls"),
        (F.max("poll") + 1).alias("poll"),
    )
    with_exit_time = intervals.join(
        project(polls, "chain", "poll", left_ms="ts"), ["chain", "poll"], "left"
    )
    interval_columns = (
        "first.seq AS first_seq",
        "pool",
        "hash",
        "chain",
        "last_seq",
        "polls",
        "first.ts AS entered_ms",
        "left_ms",
    )
    return with_exit_time.selectExpr(
        *interval_columns, "first.from_address", "first.nonce", "first.gas_price"
    )


def decode_polled_transactions(entries: DataFrame) -> DataFrame:
    """Decode rows from :func:`find_new_entries` or :func:`get_all_entries`. ``sig`` is the signature as ``v:r:s``."""
    return project(
        entries,
        "seq",
        "pool",
        "hash",
        "chain",
        "ts",
        **pick_fields(
            _TRANSACTION_FIELDS,
            "from_address",
            "to_address",
            "gas",
            "gas_price",
            *_FEE_COLUMNS,
        ),
        input="if(tx.input IN ('', '0x'), NULL, tx.input)",
        **pick_fields(
            _TRANSACTION_FIELDS, "nonce", "value", "transaction_type", "chain_id"
        ),
        sig=f"concat({hex_to_decimal('tx.v')}, ':', tx.r, ':', tx.s)",
    )


def build_notification_stubs(notifications: DataFrame) -> DataFrame:
    """Build a stub transaction for each notification, for use when a lookup would be too slow."""
    return project(
        notifications,
        "seq",
        "chain",
        ts=_RECEIVED_MS,
        hash="hash",
        pool=UNKNOWN_POOL,
        from_address="''",
        gas="0L",
        value="string(NULL)",
    )


def enrich_notifications(notifications: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each notification to its transaction, falling back to stub values if the node did not find it."""
    responses = project(
        get_first_valid_responses(lookups), "chain", "tx", hash="tx_hash"
    )
    stubs = {"from_address": "''", "gas": "0", "nonce": "'0'"}
    fields = _TRANSACTION_FIELDS | {
        name: f"if(tx IS NULL, {stub}, {_TRANSACTION_FIELDS[name]})"
        for name, stub in stubs.items()
    }
    return project(
        lookup_join(notifications, responses, ["chain", "hash"], "left"),
        "seq",
        "chain",
        ts=_RECEIVED_MS,
        hash="hash",
        pool=UNKNOWN_POOL,
        found="tx IS NOT NULL",
        **pick_fields(
            fields,
            "from_address",
            "to_address",
            "gas",
            *_FEE_COLUMNS,
            "input",
            "nonce",
            "value",
        ),
        transaction_type=f"coalesce({fields['transaction_type']}, 0)",
        chain_id=fields["chain_id"],
    )


def get_first_seen_times(snapshots: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the first-seen timestamp of each hash per ``source`` (``poll`` or ``notice``)."""
    polled = project(
        explode_pools(snapshots),
        "seq",
        "chain",
        "ts",
        hash="explode(entries.hash)",
        source="'poll'",
    )
    announced = project(
        notifications, "seq", "chain", "hash", ts=_RECEIVED_MS, source="'notice'"
    )
    return (
        polled.unionByName(announced)
        .groupBy("source", "chain", "hash")
        .agg(min_by("ts", "seq").alias("ts"))
    )


def inclusion(snapshots: DataFrame, blocks: DataFrame) -> DataFrame:
    """Classify each mempool transaction as mined, replaced or unmined, and compute its wait time.

    A transaction is replaced when another one with the same sender and nonce is mined instead.
    """
    nonce_key = {"sender": "lower(tx.from)", "nonce": _TRANSACTION_FIELDS["nonce"]}
    entries = explode_pools(snapshots).selectExpr(
        "seq", "chain", "ts", "pool", "posexplode(entries) AS (position, tx)"
    )
    first_seen = first_per_key(
        project(entries, "*", hash="tx.hash"),
        ["chain", "hash"],
        ["seq", "pool", "position"],
    )
    snapshot_hashes = project(
        snapshots, "chain", hash="explode(array_union(pending.hash, queued.hash))"
    )
    counts = snapshot_hashes.groupBy("hash", "chain").agg(count("*").alias("snapshots"))
    pool_txs = project(
        first_seen.join(counts, ["chain", "hash"]),
        "chain",
        "hash",
        "ts",
        "snapshots",
        **nonce_key,
    )

    mined_txs = project(
        blocks,
        "chain",
        block="struct(block_number, stated_time, ts)",
        tx="explode(transactions)",
    )
    mined_keys = project(mined_txs, "chain", "block", hash="tx.hash", **nonce_key)
    by_hash = mined_keys.groupBy("hash", "chain").agg(F.min("block").alias("mined"))
    by_sender_nonce = mined_keys.groupBy("chain", *nonce_key).agg(
        F.min("block").alias("replaced")
    )
    return project(
        lookup_join(
            pool_txs.join(by_hash, ["chain", "hash"], "left"),
            by_sender_nonce,
            ["chain", *nonce_key],
            "left",
        ),
        "chain",
        "hash",
        first_seen_ms="ts",
        snapshots="snapshots",
        outcome="CASE WHEN mined IS NOT NULL THEN 'mined' WHEN replaced IS NOT NULL THEN 'replaced' ELSE 'unmined' END",
        block_number="coalesce(mined, replaced).block_number",
        wait_ms="coalesce(mined, replaced).ts - ts",
    )
