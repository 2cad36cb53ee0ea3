"""Tests for merging the transaction feed into a table partitioned by ten-block ranges. All rows are synthetic."""

import random
from pathlib import Path

from ledgerloom.sources.archive import Archive
from ledgerloom.streaming.increments import Tables, apply_step
from ledgerloom.streaming.range_table import RangeTable
from ledgerloom.streaming.stateful import StatefulQueries
from ledgerloom.streaming.transaction_table import (
    read_current_transactions,
    merge_transactions,
    transactions_and_heads,
)

TABLE = RangeTable("transactions", blocks_per_range=10)
SCHEMA = "source string, seq bigint, chain string, block_number bigint, block_hash string, hash string"


def merge_increments(spark, empty_archive, work_dir, increments):
    """Merge each increment and yield the resulting table snapshot."""
    empty_df = transactions_and_heads(Archive(spark, empty_archive))
    with StatefulQueries(work_dir) as state:
        for increment_id, rows in enumerate(increments):
            increment_df = empty_df.unionByName(
                spark.createDataFrame(rows, SCHEMA).coalesce(1),
                allowMissingColumns=True,
            )
            apply_step(
                lambda *args: merge_transactions(*args, table=TABLE),
                increment_df,
                work_dir,
                increment_id,
                state=state,
            )
            yield read_current_transactions(Tables(spark, work_dir), TABLE)


def get_expected_seqs(rows):
    by_precedence = sorted(rows, key=lambda row: (row[0] == "chain_heads", row[1]))
    canonical_hashes = {
        (chain, height): block_hash
        for _, _, chain, height, block_hash, _ in by_precedence
    }
    canonical_txs = (
        (chain, tx_hash, seq)
        for _, seq, chain, height, block_hash, tx_hash in by_precedence
        if canonical_hashes[chain, height] == block_hash
    )
    return sorted(
        {
            (chain, tx_hash): seq for chain, tx_hash, seq in canonical_txs if tx_hash
        }.values()
    )


def test_remined_transaction_moves_between_partitions_and_read_needs_no_shuffle(
    spark, empty_archive, folder, capsys
):
    increments = [
        [("tx_feed", 1, "c", 5, "a", "x"), ("tx_feed", 2, "c", 15, "b", "y")],
        [("tx_feed", 3, "c", 25, "d", "x")],
        [("chain_heads", 1, "c", 25, "rival", None)],
    ]
    snapshots = list(merge_increments(spark, empty_archive, folder, increments))
    assert [
        sorted(row.seq for row in snapshot_df.collect()) for snapshot_df in snapshots
    ] == [[1, 2], [2, 3], [1, 2]]
    partition_dirs = [
        Path(folder, TABLE.name, f"increment={increment_id}").glob("blocks=*")
        for increment_id in range(3)
    ]
    assert [sorted(path.name[9:] for path in paths) for paths in partition_dirs] == [
        ["0", "10"],
        ["0", "20"],
        ["0", "20"],
    ]

    snapshots[-1].explain()
    plan = capsys.readouterr().out
    assert "= standing)" in plan and not any(
        operator in plan for operator in ("Exchange", "Join", "Window", "Aggregate")
    )


def test_overlapping_out_of_order_increments_match_full_recompute(
    spark, empty_archive, folder
):
    rng, rows = random.Random(1), []
    for seq in range(260):
        block_key = rng.choice("cd"), 7 * rng.randrange(-3, 30), rng.choice("ab")
        tx_hash = rng.choice(["", *map(str, range(30))])
        rows.append(
            ("tx_feed", seq, *block_key, tx_hash)
            if seq % 4
            else ("chain_heads", seq, *block_key, None)
        )
    increments = [rng.sample(rows, size) for size in (150, 25, 25, 25)]
    processed_rows = []
    for increment, snapshot_df in zip(
        increments,
        merge_increments(spark, empty_archive, folder, increments),
        strict=True,
    ):
        processed_rows += increment
        assert sorted(row.seq for row in snapshot_df.collect()) == get_expected_seqs(
            processed_rows
        )
