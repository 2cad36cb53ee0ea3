"""Tests for the mempool state kept between polls. All polls are synthetic."""

import json
import re
from datetime import UTC, datetime

from ledgerloom.chains import mempool
from ledgerloom.streaming.increments import Tables, apply_step
from ledgerloom.streaming.mempool import (
    NEW_TRANSACTIONS,
    POOL_STATES,
    append_new_transactions,
)

POLL_SCHEMA = "seq bigint, received_at timestamp, chain string, body string"
LARGE_POOL_TX_HASHES = [f"tx{index}" for index in range(800)]


def poll(seq, chain, hashes):
    pending = {
        "0xsender": {
            str(nonce): {"hash": tx_hash} for nonce, tx_hash in enumerate(hashes)
        }
    }
    return (
        seq,
        datetime.fromtimestamp(seq, UTC),
        chain,
        json.dumps({"result": {"pending": pending, "queued": {}}}),
    )


def test_pool_state_survives_restarts_and_is_not_rewritten_for_idle_chains(
    spark, folder
):
    increments = [
        [poll(0, "quiet", LARGE_POOL_TX_HASHES), poll(1, "busy", ["a", "b"])],
        [poll(2, "busy", [])],
        [],
        [poll(3, "busy", ["a"]), poll(4, "quiet", [*LARGE_POOL_TX_HASHES, "late"])],
    ]
    # Each call resumes from persisted state. The last increment is replayed to simulate a retry after a failure.
    for increment_id in (0, 1, 2, 3, 3):
        apply_step(
            append_new_transactions,
            spark.createDataFrame(increments[increment_id], POLL_SCHEMA),
            folder,
            increment_id,
        )

    tables = Tables(spark, folder)
    new_txs = sorted(
        (row.seq, row.hash) for row in tables.appended(NEW_TRANSACTIONS).collect()
    )
    assert new_txs == [
        *((0, tx_hash) for tx_hash in sorted(LARGE_POOL_TX_HASHES)),
        (1, "a"),
        (1, "b"),
        (3, "a"),
        (4, "late"),
    ]
    states = tables.versions(POOL_STATES).collect()
    assert {row.increment for row in states if row.chain == "quiet"} == {0, 3}
    assert max(len(row.hashes) for row in states) < len(LARGE_POOL_TX_HASHES) / 8


def test_stuck_transaction_is_sessionized_with_per_slice_windows(finely_cut, capsys):
    polls_df = finely_cut.range(200).selectExpr(
        "3 * id AS seq", "'c' AS chain", "timestamp_millis(id) AS received_at"
    )
    entry_exprs = [
        "'pending' AS pool",
        "'stuck' AS hash",
        "'0xa' AS from_address",
        "'1' AS nonce",
        "'2' AS gas_price",
    ]
    entries_df = polls_df.where("seq <> 360").selectExpr(
        "seq", "chain", "unix_millis(received_at) AS ts", *entry_exprs
    )
    intervals_df = mempool.stays(polls_df, entries_df).select(
        "first_seq", "last_seq", "polls", "left_ms"
    )

    intervals_df.explain()
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", capsys.readouterr().out
    )
    assert windows and all("slice" in window for window in windows)
    assert sorted(map(tuple, intervals_df.collect())) == [
        (0, 357, 120, 120),
        (363, 597, 79, None),
    ]
