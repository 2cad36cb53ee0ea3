"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are partitioned into cells by direction. A cell too large for one shard, for example due to duplicates, is
split by id hash. The index is a table with one row of flat arrays per shard. Each query is routed to the shards
of its nearest cells, and their top hits are merged. The number of cells to probe depends on how the vectors
cluster, so it is estimated from a few pilot queries that probe every cell.

All functions read vectors from ``id_column`` and ``vector_column`` and ignore other columns.
Rows are dropped if their id is null or their vector is null, empty, zero or has a null or non-finite
component. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are treated as zero-padded.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    from_json,
    get,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.sql import project
from ledgerloom.llm.cells import CellCentroids, as_matrix
from ledgerloom.llm.corpus import quoted, store
from ledgerloom.llm.small_world import NO_NODE, HnswIndex
from ledgerloom.operators.dedupe import top_per_key

# Identical vectors share one node, whose ids are ``ids[id_offsets[node] : id_offsets[node + 1]]``, in ascending order.
INDEX_SCHEMA = (
    "cell bigint, part bigint, centre array<double>, degree bigint, vectors array<double>, neighbours array<int>, "
    "id_offsets array<bigint>, ids array<bigint>"
)

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
    }
)
_SAMPLES_PER_CELL = 64
_QUERY_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame,
    *,
    degree: int = 16,
    beam: int = 100,
    shard_values: int = 2_000_000,
    min_shards: int = 8,
    sample_values: int = 16_000_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index all valid vectors, in shards limited to roughly ``shard_values`` components and edges.

    ``degree`` is the number of neighbours that a new node selects from its top ``beam`` candidates.
    Centroids are fitted on a sample drawn by id hash, with 64 vectors per cell and at most ``sample_values``
    components. This also limits the number of cells and the size of the centroids, which are sent to every task.
    The result follows ``INDEX_SCHEMA``, is materialised, and can be written and read like any table.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    points = store(_select_valid_vectors(vectors, id_column, vector_column))
    value_count = F.sum(size("vector") + 2 * degree)
    total_values, dimension = (
        points.agg(value_count, F.max(size("vector"))).fillna(1).first()
    )
    max_cells = max(1, sample_values // (_SAMPLES_PER_CELL * dimension))
    num_cells = min(max(min_shards, math.ceil(total_values / shard_values)), max_cells)
    centroids = CellCentroids.fit(
        as_matrix(
            _sample_points(points, _SAMPLES_PER_CELL * num_cells).toArrow()["vector"]
        ),
        num_cells,
    )

    assigned_points = store(
        points.withColumn("cell", centroids.nearest("vector", 1)[0])
    )
    shards_per_cell = _aggregate_per_cell(
        assigned_points, ceil(value_count / shard_values), num_cells
    )
    sharded_points = assigned_points.withColumn(
        "part", pmod(xxhash64("id"), _lookup_by_cell(shards_per_cell))
    )
    sharded_points = sharded_points.withColumn(
        "shard",
        (
            _lookup_by_cell(np.cumsum(shards_per_cell) - shards_per_cell) + col("part")
        ).cast("int"),
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, row_nodes = np.unique(
            as_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(len(unique_vectors)).permutation(
            len(unique_vectors)
        )
        unique_vectors = unique_vectors[order]
        row_nodes = np.argsort(order)[row_nodes]
        ids = rows["id"].to_numpy()
        shard = {
            "cell": rows["cell"][0].as_py(),
            "part": rows["part"][0].as_py(),
            "centre": centroids.centres[rows["cell"][0].as_py()],
            "degree": degree,
            "vectors": unique_vectors.ravel(),
            "neighbours": HnswIndex.build(unique_vectors, degree, beam).flat(),
            "id_offsets": np.append(0, np.cumsum(np.bincount(row_nodes))),
            "ids": ids[np.lexsort((ids, row_nodes))],
        }
        return pa.Table.from_pylist([shard])

    shards = sharded_points.repartitionById(
        max(1, int(shards_per_cell.sum())), "shard"
    ).groupBy("shard")
    return store(shards.applyInArrow(build_shard, INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    beam: int | None = 100,
    probe_coverage: float = 0.99,
    pilot_queries: int = 256,
    block_values: int = 2_000_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``count`` nearest neighbours per query, as (query_id, rank, vec_id, score).

    A query never matches its own id. The score is the inner product of the original vectors in double
    precision, and ties are broken by ascending id. A wider ``beam`` improves recall but is slower; None runs a
    brute-force search, which is the ground truth for :func:`recall`. Queries probe as many cells as it took to
    cover the fraction ``probe_coverage`` of the neighbours of ``pilot_queries`` queries sampled by id hash.
    """
    points = store(_select_valid_vectors(queries, id_column, vector_column))
    search = _CellSearch(index, count, beam, block_values)
    num_probes = search.cell_count
    if beam is not None:
        pilot_hits = search(store(_sample_points(points, pilot_queries)), num_probes)
        num_probes = (
            math.ceil(
                pilot_hits.agg(percentile("probe", probe_coverage))
                .fillna(num_probes)
                .first()[0]
            )
            + 1
        )
    return search(points, num_probes).select(
        "query_id", col("place").alias("rank"), "vec_id", "score"
    )


class _CellSearch:
    """Routes queries to their nearest cells. A tile pairs one block of a cell's queries with one of its shards."""

    def __init__(
        self, index: DataFrame, count: int, beam: int | None, block_values: int
    ):
        aggregations = {
            "centre": first("centre"),
            "parts": F.max("part") + 1,
            "rows": F.sum(size("ids")),
        }
        cell_stats = (
            index.groupBy("cell")
            .agg(*aggregations.values())
            .toDF("cell", *aggregations)
            .toArrow()
            .sort_by("cell")
        )
        self._cells = CellCentroids(as_matrix(cell_stats["centre"]))
        self._parts = cell_stats["parts"].to_numpy()
        # Empty cells have no shard, so renumber the remaining cells consecutively.
        non_empty = np.bincount(cell_stats["cell"].to_numpy())
        self._index = index.withColumn(
            "cell", _lookup_by_cell(np.cumsum(non_empty) - 1)
        ).drop("centre")
        self._count = count
        self._beam = beam
        self._block_values = block_values
        self.cell_count = len(cell_stats)
        # Probe enough cells to return ``count`` hits even if a query is routed to the smallest ones.
        self._least_probes = (
            int(
                np.cumsum(np.sort(cell_stats["rows"].to_numpy())).searchsorted(
                    count + 1
                )
            )
            + 1
        )

    def __call__(self, points: DataFrame, num_probes: int) -> DataFrame:
        """Return each query's top hits, with their rank (``place``) and the zero-based ``probe`` that found them."""
        count, beam = self._count, self._beam
        routed = store(
            points.withColumn(
                "cells",
                self._cells.nearest("vector", max(num_probes, self._least_probes)),
            )
        )
        probes = routed.select(
            "id", "vector", posexplode("cells").alias("probe", "cell")
        )
        blocks_per_cell = _aggregate_per_cell(
            probes,
            ceil(F.sum(size("vector") + 3 * count) / self._block_values),
            self.cell_count,
        )
        tiles_per_cell = blocks_per_cell * self._parts

        def explode_range(limits: np.ndarray) -> Column:
            return explode(sequence(lit(0), _lookup_by_cell(limits) - 1))

        replicated_shards = self._index.where(
            _lookup_by_cell(blocks_per_cell) > 0
        ).withColumn("block", explode_range(blocks_per_cell))
        replicated_queries = probes.withColumn("part", explode_range(self._parts))
        replicated_queries = replicated_queries.withColumn(
            "block", pmod(xxhash64("id"), _lookup_by_cell(blocks_per_cell))
        )
        tile_id = (
            _lookup_by_cell(np.cumsum(tiles_per_cell) - tiles_per_cell)
            + col("block") * _lookup_by_cell(self._parts)
            + col("part")
        ).cast("int")
        grouped_shards, grouped_queries = (
            df.withColumn("tile", tile_id)
            .repartitionById(max(1, int(tiles_per_cell.sum())), "tile")
            .groupBy("tile")
            for df in (replicated_shards, replicated_queries)
        )

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return _HITS_SCHEMA.empty_table()
            search_batch = _make_shard_searcher(shard, count, beam)
            return pa.Table.from_batches(
                map(search_batch, block.to_batches(_QUERY_BATCH_SIZE)), _HITS_SCHEMA
            )

        hits = grouped_shards.cogroup(grouped_queries).applyInArrow(
            search_tile, from_arrow_schema(_HITS_SCHEMA)
        )
        return top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], count)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    joined = exact.join(
        project(retrieved, "query_id", "vec_id", hit="1"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    points = project(
        df,
        id=f"cast({quoted(id_column)} AS bigint)",
        vector=f"cast({quoted(vector_column)} AS array<double>)",
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_points = points.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_points.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_points(points: DataFrame, count: int) -> DataFrame:
    return points.orderBy(xxhash64("id"), "id").limit(count)


def _aggregate_per_cell(df: DataFrame, agg_expr: Column, num_cells: int) -> np.ndarray:
    """Collect ``agg_expr`` for each cell into an array, using 0 for empty cells."""
    values_by_cell = dict(df.groupBy("cell").agg(agg_expr).collect())
    return np.array(
        [values_by_cell.get(cell, 0) for cell in range(num_cells)], np.int64
    )


def _lookup_by_cell(values: np.ndarray) -> Column:
    return get(
        from_json(lit(str(values.tolist())), "array<int>"), col("cell").cast("int")
    )


def _make_shard_searcher(
    shard: pa.Table, count: int, beam: int | None
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Return a function that finds the shard's top ``count`` hits for each query in a batch."""
    vectors, neighbours, offsets, ids = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "id_offsets", "ids")
    )
    vectors = vectors.reshape(len(offsets) - 1, -1)
    components = np.ascontiguousarray(vectors.T)
    graph = HnswIndex.from_flat(vectors, neighbours, shard["degree"][0].as_py())
    repeat_all_nodes = partial(np.tile, np.arange(len(vectors)))

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        queries = as_matrix(batch["vector"], vectors.shape[1])
        nodes = (
            repeat_all_nodes((len(queries), 1))
            if beam is None
            else graph.search(queries, max(beam, count + 1))
        )
        # Sum one component at a time so that identical vectors get exactly the same score in every shard.
        scores = np.zeros(nodes.shape)
        for component, query_component in zip(components, queries.T, strict=True):
            scores += component[nodes] * query_component[:, None]
        # Keep one extra node, and one extra id per node, so that enough hits remain after removing the self-match.
        order = np.lexsort((ids[offsets[:-1][nodes]], -scores, nodes == NO_NODE))[
            :, : count + 1
        ]
        nodes = np.take_along_axis(nodes, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        id_counts = np.where(nodes == NO_NODE, 0, np.diff(offsets)[nodes])
        query_indices, node_ranks, id_indices = np.nonzero(
            np.arange(count + 1) < id_counts[:, :, None]
        )
        hits = (
            batch["id"].to_numpy()[query_indices],
            ids[offsets[nodes[query_indices, node_ranks]] + id_indices],
            scores[query_indices, node_ranks],
        )
        order = np.lexsort((hits[1], -hits[2], query_indices))
        order = order[hits[0][order] != hits[1][order]]
        order = order[
            np.arange(len(order))
            - np.searchsorted(query_indices[order], query_indices[order])
            < count
        ]
        return pa.record_batch(
            [
                column[order]
                for column in (*hits, batch["probe"].to_numpy()[query_indices])
            ],
            schema=_HITS_SCHEMA,
        )

    return search_batch
