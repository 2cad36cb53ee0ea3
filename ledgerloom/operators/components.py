"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): every node merges into the node with the lowest hash among itself and its
neighbours, until no edges remain. Each iteration removes a constant fraction of the nodes, even on
long paths, and high-degree nodes are handled by partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.functions.sql import project
from ledgerloom.storage import materialize


def connected_components(
    edges: DataFrame, within: Sequence[str] = ("chain",), seed: int = 0
) -> DataFrame:
    """Label the nodes of ``edges`` (a, b) by component, treating each ``within`` group as a separate graph.

    Returns (*within, node, label) for every node with an edge to another node. The label is an
    arbitrary node of the component, so two nodes share a label if and only if they are connected.
    """
    unique_edges = materialize(
        project(
            edges.where("a <> b"), *within, a="least(a, b)", b="greatest(a, b)"
        ).distinct()
    )
    if unique_edges.isEmpty():
        return project(unique_edges, *within, node="a", label="b").limit(0)

    merges = materialize(_choose_merges(unique_edges, within, seed))
    for endpoint in ("a", "b"):
        targets = project(merges, *within, "target", **{endpoint: "node"})
        unique_edges = (
            unique_edges.join(targets, [*within, endpoint])
            .withColumn(endpoint, col("target"))
            .drop("target")
        )
    labels = connected_components(unique_edges, within, seed + 1).withColumnRenamed(
        "node", "target"
    )
    return project(
        merges.join(labels, [*within, "target"], "left"),
        *within,
        "node",
        label="coalesce(label, target)",
    )


def _choose_merges(edges: DataFrame, within: Sequence[str], seed: int) -> DataFrame:
    rank_template = "named_struct('rank', xxhash64({seed}, {end}), 'node', {end})"
    endpoints = project(
        edges,
        *within,
        node="explode(array(a, b))",
        choice=f"least({rank_template.format(seed=seed, end='a')}, {rank_template.format(seed=seed, end='b')})",
    )
    return endpoints.groupBy(*within, "node").agg(
        F.min("choice")["node"].alias("target")
    )
