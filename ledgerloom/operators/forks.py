"""Separate the canonical chain from orphaned branches by traversing parent links.

A chain has millions of links, but few need to be traversed. If a block is the only one at its height
(``alone``), every path across that height passes through it. Links are therefore traversed only in
ranges with competing blocks, in a number of iterations logarithmic in the length of the longest
fork. A running maximum propagates each tree's root across the remaining blocks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, min_by

from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.storage import checkpoint, materialize

_BLOCK_KEY = ["chain", "block"]


def resolve_canonical_chain(heads: DataFrame) -> DataFrame:
    """Return each announced block with its tree's root and tip, and whether it is on the path to that tip.

    A root is a block whose parent was never announced. The tip is the highest block of a tree, with ties
    going to the latest announcement. ``orphan_depth`` is the number of links back to a canonical block.
    """
    blocks = checkpoint(_with_roots(checkpoint(_link_parent_blocks(heads))))
    tips = blocks.groupBy("chain", "root").agg(F.max("best").alias("tip"))
    flagged = project(
        lookup_join(blocks, tips, ["chain", "root"]),
        "*",
        canonical="best.alone OR best = tip",
    )
    return project(
        flagged.where("canonical").unionByName(
            _with_depths(flagged.where("NOT canonical")), allowMissingColumns=True
        ),
        "chain",
        block_number="block.number",
        block_hash="block.hash",
        root_number="root.number",
        root_hash="root.hash",
        tip_hash="tip.hash",
        canonical="canonical",
        orphan_depth="coalesce(depth, 0)",
    )


def _link_parent_blocks(heads: DataFrame) -> DataFrame:
    """Return distinct blocks with ``alone`` and ``parent_alone`` flags; the latter is null for an unknown parent."""
    unique_blocks = heads.groupBy("chain", "block_number", "block_hash").agg(
        min_by("parent_hash", "seq").alias("parent_hash"),
        F.max("seq").alias("last_seq"),
    )
    unique_blocks = checkpoint(unique_blocks)
    fork_heights = (
        unique_blocks.groupBy("chain", "block_number").count().where("count > 1")
    )
    blocks = project(
        unique_blocks.join(fork_heights, ["chain", "block_number"], "left"),
        "*",
        alone="count IS NULL",
    )
    parents = project(
        blocks,
        "chain",
        block_number="try_add(block_number, 1)",
        parent_hash="block_hash",
        parent_alone="alone",
    )
    return project(
        blocks.join(parents, ["parent_hash", "block_number", "chain"], "left"),
        "chain",
        "alone",
        "parent_alone",
        block=struct_of(number="block_number", hash="block_hash"),
        parent=struct_of(number="try_subtract(block_number, 1)", hash="parent_hash"),
        best=struct_of(
            number="block_number", last_seq="last_seq", hash="block_hash", alone="alone"
        ),
    )


def _with_roots(blocks: DataFrame) -> DataFrame:
    """Add each block's ``root``, and set ``best`` to its highest descendant within its fork."""
    initial = project(
        blocks,
        "* EXCEPT (parent_alone)",
        own_root="if(parent_alone IS NULL, block, NULL)",
        up="if(NOT parent_alone, parent, NULL)",
    )
    in_fork = expr("NOT alone OR up IS NOT NULL")
    propagated = (
        initial.where(~in_fork)
        .unionByName(_propagate_roots(initial.where(in_fork)))
        .drop("up")
    )
    # A block whose fork has no root of its own descends from the nearest uncontested block below it.
    latest_root = (
        "max",
        "if(alone AND own_root IS NOT NULL, struct(block.number, own_root), NULL)",
    )
    # The fractional salt spreads the blocks of a skewed height across slices; their order does not matter.
    slicing = Slicing.for_tasks(
        blocks, "block.number + pmod(hash(block.hash), 1024) / 1024D"
    )
    scanned = preceding(
        propagated, ["chain"], slicing, then_by=["block.number"], below=latest_root
    )
    return project(
        scanned,
        *_BLOCK_KEY,
        "parent",
        "best",
        root="coalesce(own_root, below.own_root)",
    )


def _propagate_roots(forks: DataFrame) -> DataFrame:
    """Resolve all ``up`` links by pointer jumping, doubling the distance they span in each iteration.

    Each block inherits ``own_root`` from the ancestor it reaches and propagates its ``best`` to that ancestor.
    """
    forks = materialize(forks)
    while not (unresolved := forks.where("up IS NOT NULL")).isEmpty():
        ancestors = project(
            forks, "chain", up="block", next_up="up", next_root="own_root"
        )
        joined = unresolved.join(ancestors, ["chain", "up"]).drop("up", "own_root")
        updated = joined.withColumnsRenamed({"next_up": "up", "next_root": "own_root"})
        best_descendants = unresolved.groupBy("chain", col("up").alias("block")).agg(
            F.max("best").alias("offered")
        )
        merged = (
            forks.where("up IS NULL")
            .unionByName(updated)
            .join(best_descendants, _BLOCK_KEY, "left")
        )
        forks = materialize(
            merged.withColumn("best", greatest("best", "offered")).drop("offered")
        )
    return forks


def _with_depths(orphans: DataFrame) -> DataFrame:
    """Add each orphan's ``depth``: its distance from the canonical block that its branch forks from."""
    nodes = project(
        orphans,
        "*",
        node="concat(block.number, ' ', block.hash)",
        up="concat(parent.number, ' ', parent.hash)",
    )
    nodes = materialize(nodes)
    edges = nodes.join(project(nodes, "chain", up="node"), ["chain", "up"], "left_semi")
    labels = connected_components(project(edges, "chain", a="node", b="up"))
    labelled = checkpoint(
        project(
            nodes.join(labels, ["chain", "node"], "left"),
            "*",
            branch="coalesce(label, node)",
        )
    )
    branch_starts = labelled.groupBy("chain", "branch").agg(
        F.min("block.number").alias("branch_start")
    )
    with_branch_start = lookup_join(labelled, branch_starts, ["chain", "branch"])
    return project(
        with_branch_start, *orphans.columns, depth="block.number - branch_start + 1"
    )
