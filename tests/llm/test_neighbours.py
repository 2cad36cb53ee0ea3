"""Tests for HNSW nearest neighbour search against an exact brute-force baseline."""

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.cells import CellCentroids
from ledgerloom.llm.jobs import nearest_neighbours
from ledgerloom.llm.neighbours import build_index, recall, search_index
from ledgerloom.llm.small_world import HnswIndex
from tests.llm.samples import to_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def find_exact_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: reduce(add, map(mul, vectors[query_id], vector), 0.0)
            for vec_id, vector in vectors.items()
        }
        del scores[query_id]
        nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


@pytest.mark.parametrize("scale", [1e-150, 1e150])
def test_hnsw_recall_with_widely_varying_norms(scale):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 16)) * rng.lognormal(size=(2000, 1))
    queries = rng.normal(size=(50, 16))
    index = HnswIndex.build(vectors * scale, degree=8, beam=50)
    assert [len(layer) for layer in index.layers] == [2000, 250, 31, 3]
    approx_ids = HnswIndex.from_flat(vectors * scale, index.flat(), degree=8).search(
        queries * scale, beam=50
    )
    exact_ids = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_ids, approx_ids, strict=True)
            ]
        )
        > 0.95
    )


def test_recall_on_sample_data(spark, samples):
    data_dir = f"{samples}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }
    query_ids = range(0, len(vectors), 20)
    exact = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in find_exact_neighbours(vectors, query_ids, 20)
    }
    approx = {
        (row.query_id, row.vec_id, row.score)
        for row in nearest_neighbours(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    assert len(approx & exact) > 0.95 * len(exact)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, corpus
):
    valid_vectors = {
        0: [1.0, 0.0],
        20: [-1.0, 2.0],
        1: [1.0, 5.0],
        2: [1.0, -5.0],
        3: [1e-9],
        4: [0.0, 0.0, 3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 5.0]),
        (2, [9.0, 9.0]),
        (None, [7.0, 7.0]),
    ]
    rows += zip(range(40, 999, 20), invalid_vectors, strict=False)
    result_df = nearest_neighbours(
        spark, corpus(embeddings=spark.createDataFrame(rows, SCHEMA))
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        find_exact_neighbours(valid_vectors, [0, 20], 20)
    )


def test_duplicate_vectors_break_ties_by_id_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = {
        n: [9.0] * 4 if n % 3 == 0 else rng.integers(1, 9, 4).astype(float).tolist()
        for n in range(600)
    }
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    index_df = build_index(vectors_df, shard_values=6000, min_shards=1)
    queries_df = vectors_df.where("vec_id < 12")
    shard_sizes = [len(shard.ids) for shard in index_df.collect()]
    assert len(shard_sizes) >= 4 and sum(shard_sizes) == 600 and max(shard_sizes) < 200
    approx_df, exact_df = (
        search_index(index_df, queries_df, 5, beam=beam, block_values=100).checkpoint()
        for beam in (20, None)
    )
    assert to_sorted_tuples(exact_df) == to_sorted_tuples(
        find_exact_neighbours(vectors, range(12), 5)
    )
    assert recall(approx_df, exact_df) == 1
    assert recall(approx_df.where("rank > 1"), exact_df) == pytest.approx(0.8)


def test_probe_count_stays_low_for_clustered_vectors_as_shard_count_grows(
    spark, monkeypatch
):
    probe_counts = []
    original_nearest = CellCentroids.nearest
    monkeypatch.setattr(
        CellCentroids,
        "nearest",
        lambda *args: probe_counts.append(args[2]) or original_nearest(*args),
    )
    for n_clusters in (8, 16, 32):
        rng = np.random.default_rng(n_clusters)
        vectors = np.repeat(
            rng.normal(size=(n_clusters, 24)), 100, axis=0
        ) + rng.normal(0, 0.3, (100 * n_clusters, 24))
        vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
        index_df = build_index(vectors_df, degree=8, shard_values=100 * (24 + 16))
        rows = search_index(
            index_df, vectors_df.where("vec_id % 20 = 0"), 10, pilot_queries=30
        ).collect()
        exact_ids = np.argsort(
            np.diag(np.full(len(vectors), np.inf)) - vectors @ vectors.T
        )[:, :10]
        assert (
            len(rows) == 50 * n_clusters
            and np.mean([row.vec_id in exact_ids[row.query_id] for row in rows]) > 0.95
        )
        assert probe_counts[-1] <= 5
