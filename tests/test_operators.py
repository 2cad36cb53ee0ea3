"""Tests for the distributed order-dependent and graph operators on worst-case inputs."""

import random
import re
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerloom.analytics import fund_flow
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.forks import resolve_canonical_chain
from ledgerloom.operators.joins import low_cardinality_join, lookup_join, range_join
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.operators.reorg import HEAD_SCHEMA, judge_heads
from ledgerloom.streaming.heads import detect_reorgs
from ledgerloom.streaming.increments import Tables, apply_step
from tests.brute_force import heads as brute_force
from tests.brute_force.reports import fund_flow_trace
from tests.comparison import assert_same_rows


def announced(blocks):
    """Build head rows for a single chain from (block number, block hash, parent hash) tuples."""
    return [
        {
            "seq": seq,
            "chain": "c",
            "block_number": height,
            "block_hash": block_hash,
            "parent_hash": parent_hash,
        }
        for seq, (height, block_hash, parent_hash) in enumerate(blocks)
    ]


REORG_CASES = [
    ("1a 2b 1c", "new new reorg", ["a", "b"]),
    ("1a 2b 2c", "new new reorg", ["b"]),
    ("1a 1a 1a", "new repeat repeat", []),
    ("1a 2b 3c 1d", "new new new new", []),
    ("1a 2a 1b 1b 1a", "new new reorg repeat reorg", ["a", "a", "b"]),
]


def test_detects_reorgs_with_one_head_per_increment(spark, folder):
    for seq in range(5):
        incoming_heads = (
            (chain, head)
            for chain, _, _ in REORG_CASES
            for head in chain.split()[seq : seq + 1]
        )
        heads_df = spark.createDataFrame(
            [(seq, chain, int(head[0]), head[1]) for chain, head in incoming_heads],
            HEAD_SCHEMA,
        )
        apply_step(partial(detect_reorgs, depth=2), heads_df, folder, seq)
    rows = Tables(spark, folder).appended("verdicts").orderBy("seq").collect()
    for chain, outcomes, displaced in REORG_CASES:
        chain_rows = [row for row in rows if row.chain == chain]
        assert (
            [row.outcome for row in chain_rows],
            sum(row.displaced for row in chain_rows),
        ) == (outcomes.split(), len(displaced))


@pytest.mark.parametrize(("sequence", "outcomes", "displaced"), REORG_CASES)
def test_detects_reorgs_at_depth_two(spark, sequence, outcomes, displaced):
    heads_df = spark.createDataFrame(
        announced((int(head[0]), head[1], "") for head in sequence.split()), HEAD_SCHEMA
    )
    result = judge_heads(heads_df, depth=2)
    assert [
        row.outcome for row in result.verdicts.orderBy("seq").collect()
    ] == outcomes.split()
    assert [
        row.block_hash
        for row in heads_df.join(result.displacements, "seq").orderBy("seq").collect()
    ] == displaced


@pytest.mark.parametrize(
    "blocks",
    [
        [(1, "a", ""), (2, "a", "")] + [(3, "a", "")] * 120 + [(1, "b", "")],
        [(random.Random(step).randrange(4), "a", "") for step in range(110)],
    ],
    ids=["stuck on one head", "memory that never forgets how it began"],
)
def test_sliced_reorg_detection_matches_sequential_with_long_lived_state(
    finely_cut, blocks
):
    heads = announced(blocks)
    result_df = judge_heads(
        finely_cut.createDataFrame(heads, HEAD_SCHEMA), depth=3
    ).verdicts
    assert_same_rows(
        result_df, brute_force.reorg_detect_stream({"chain_heads": heads}, depth=3)
    )


def test_resolves_canonical_chain_with_long_fork_and_many_blocks_at_one_height(
    finely_cut,
):
    blocks = [(height, "a", "a") for height in range(90)]
    blocks += [(10, "b", "a")] + [(height, "b", "b") for height in range(11, 80)]
    blocks += [(40, f"crowd{index}", "ab"[index % 2]) for index in range(60)]
    blocks += [(height, "loose", "loose") for height in range(85, 95)]
    heads = announced(blocks)
    result_df = resolve_canonical_chain(
        finely_cut.createDataFrame(heads, f"{HEAD_SCHEMA}, parent_hash string")
    )
    assert_same_rows(result_df, brute_force.canonical_chain({"chain_heads": heads}))


def test_connected_components_on_long_path_and_star_graphs(finely_cut):
    path_edges = [("c", f"p{step}", f"p{step + 1}") for step in range(120)]
    star_edges = [("c", "hub", f"s{spoke}") for spoke in range(80)]
    edges_df = finely_cut.createDataFrame(
        path_edges + star_edges + [("other", "p0", "hub")],
        "chain string, a string, b string",
    )
    component_sizes = (
        connected_components(edges_df).groupBy("chain", "label").count().collect()
    )
    assert sorted((row.chain, row["count"]) for row in component_sizes) == [
        ("c", 81),
        ("c", 121),
        ("other", 2),
    ]


def test_traces_long_peel_chain_in_few_passes(spark, monkeypatch):
    hops = [
        (step // 3, f"hop{step}", f"{prefix}{step + 1}")
        for step in range(1, 1000)
        for prefix in ("hop", "peeled")
    ]
    hops += [(0, "hop0", "hop1"), (-9, "miner", "exchange")]
    # Each address on the path has an earlier incoming payment and receives another before it sends funds.
    hops += [(-1, "exchange", f"hop{step}") for step in range(1000)]
    hops += [(step // 3, f"dust{step}", f"hop{step}") for step in range(1000)]
    pre_taint_hops = [(70, "hop250", "early"), (99, "early", "never")]
    cycle_hops = [
        (100, "hop300", "ring"),
        (100, "ring", "hop300"),
        (5, "clean", "hop40"),
        (200, "ring", "hop0"),
    ]
    feed = [
        {"seq": seq, "chain": "c", "hash": str(seq), "value": 1, "receipt_status": 1}
        | {"block_number": height, "from_address": sender, "to_address": recipient}
        for seq, (height, sender, recipient) in enumerate(
            hops + pre_taint_hops + cycle_hops
        )
    ]
    passes, original_gains = [], fund_flow._gains
    monkeypatch.setattr(fund_flow, "_PASSES_BETWEEN_LEAPS", 2)
    monkeypatch.setattr(
        fund_flow, "_gains", lambda *args: passes.append(1) or original_gains(*args)
    )

    watchlist_df = spark.createDataFrame(
        [("c", "hop0")], "chain string, address string"
    )
    traced_df = fund_flow.trace_funds(
        fund_flow.aggregate_coin_payments(spark.createDataFrame(feed)), watchlist_df
    )
    user_lists = [{"chain": "c", "kind": "address", "entry": "hop0"}]
    assert_same_rows(
        traced_df, fund_flow_trace({"tx_feed": feed, "user_lists": user_lists})
    )
    assert len(passes) < 25


def test_payment_lookup_prunes_partitions_by_sender_bucket(finely_cut, capsys):
    sender_expr = "if(id % 3 = 0, 'exchange', concat('user', id % 200)) AS address"
    payments_df = finely_cut.range(600).selectExpr(
        "'c' AS chain", sender_expr, "id AS block_number"
    )
    store = fund_flow.PaymentsBySender(payments_df)
    sender_df = payments_df.where("address = 'user1'")

    pruned_df = store.around(sender_df)
    pruned_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*bucket", capsys.readouterr().out)
    assert (
        sender_df.exceptAll(pruned_df).isEmpty()
        and pruned_df.where("address <> 'exchange'").count() < 60
    )
    assert (
        store.around(payments_df).count() == 600
        and store.around(sender_df.limit(0)).isEmpty()
    )


def test_slices_stay_balanced_with_skewed_sort_keys(finely_cut):
    df = finely_cut.range(1000).selectExpr(
        "if(id < 900, id, id * 1000000000000) AS seq"
    )
    slice_sizes_df = Slicing.for_tasks(df, "seq").numbered(df).groupBy("slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 50


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_carry_across_slices(finely_cut, descending):
    df = finely_cut.range(200).selectExpr("id", "'c' AS chain")
    totals_df = preceding(
        df,
        ["chain"],
        Slicing.for_tasks(df, "id"),
        descending=descending,
        total=("sum", "id"),
    )
    sorted_ids = sorted(range(200), reverse=descending)
    expected = dict(zip(sorted_ids, accumulate(sorted_ids, initial=0), strict=False))
    assert {row.id: row.total for row in totals_df.collect()} == expected


def test_range_join_with_ranges_of_any_length(spark):
    points = [0, 1, 15, 16, 17, 255, 256, 10**12, 2**63 - 1]
    ranges = [(start, end) for start in points for end in points]
    joined_df = range_join(
        spark.createDataFrame(
            [("c", point) for point in points], "chain string, point bigint"
        ),
        spark.createDataFrame(
            [("c", *bounds) for bounds in ranges],
            "chain string, low bigint, high bigint",
        ),
        ["chain"],
        point="point",
        start="low",
        end="high",
    )
    expected = [
        (point, start, end)
        for point in points
        for start, end in ranges
        if start <= point <= end
    ]
    assert (
        sorted((row.point, row.low, row.high) for row in joined_df.collect())
        == expected
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, finely_cut, capsys):
    for session, is_broadcast in ((spark, True), (finely_cut, False)):
        df = session.range(100).selectExpr("id", "id % 2 AS key")
        lookup_df = session.range(3).toDF("key")
        joined_df = low_cardinality_join(df, lookup_df, ["key"], "id")
        assert joined_df.count() == 100
        joined_df.explain()
        assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast


def test_lookup_join_splits_skewed_key_across_tasks(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    skewed_df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
