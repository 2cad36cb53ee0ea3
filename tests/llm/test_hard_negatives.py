"""Test score bounds from segment summaries and their use in hard negative mining."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.hard_negatives import mine_hard_negatives, build_summary_index
from ledgerloom.llm.jobs import hard_negatives
from ledgerloom.llm.segment_bounds import (
    SegmentedVectors,
    score_candidate_pairs,
    compute_segment_stats,
)
from ledgerloom.llm.statements import HARD_NEGATIVES
from tests.llm.samples import run_sql, to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def build_vector_summaries(vectors, segment_lengths=(16, 4, 2)):
    return SegmentedVectors.of(
        vectors, [compute_segment_stats(vectors, length) for length in segment_lengths]
    )


@pytest.mark.parametrize("magnitude", [2, 300, 1 << 28])
@pytest.mark.parametrize("share_wanted", [1.0, 0.02])
def test_in_range_pairs_are_never_pruned_even_with_tight_bounds(
    magnitude, share_wanted
):
    rng = np.random.default_rng(magnitude)
    vectors = rng.integers(-magnitude, magnitude, (200, 16))
    vectors[:50], vectors[50:100] = vectors[:50, :1], -vectors[100:150]
    exact_scores = vectors @ vectors.T
    mask = rng.random((200, 200)) < share_wanted
    np.fill_diagonal(mask, True)
    for target in (
        exact_scores.diagonal(),
        exact_scores.min(axis=1),
        exact_scores[:, 0],
    ):
        rows, columns, scores = score_candidate_pairs(
            build_vector_summaries(vectors),
            build_vector_summaries(vectors),
            mask,
            target,
            target,
        )
        assert (scores == exact_scores[rows, columns]).all() and mask[
            rows, columns
        ].all()
        assert np.count_nonzero(scores == target[rows]) == np.count_nonzero(
            mask & (exact_scores == target[:, None])
        )


def test_finer_segments_prune_more_pairs():
    vectors = np.random.default_rng(1).integers(-9, 10, (300, 16)).cumsum(axis=1)
    lower, upper = np.quantile(vectors @ vectors.T, [0.9, 0.95], axis=1)
    levels = (
        build_vector_summaries(vectors, lengths)
        for lengths in ([16], [16, 4], [16, 4, 2])
    )
    pass_rates = [
        len(
            score_candidate_pairs(
                level, level, np.ones((300, 300), bool), lower, upper
            )[0]
        )
        / 300**2
        for level in levels
    ]
    assert 0.5 > pass_rates[0] > pass_rates[1] > pass_rates[2] and pass_rates[2] < 0.1


def test_report_matches_sql_on_samples(spark, samples):
    expected = run_sql(f"{samples}/sf0.1", HARD_NEGATIVES)
    assert (
        len(expected) > 500
        and to_sorted_tuples(hard_negatives(spark, f"{samples}/sf0.1")) == expected
    )


def test_handles_ties_duplicates_and_edge_cases(spark, corpus):
    rng = np.random.default_rng(3)
    rows = [
        (n, (rng.integers(-3, 4, 5) / 256).tolist(), int(rng.integers(3)))
        for n in range(-60, 700)
    ]
    rows += [(n, [0.01] * 5, n % 2) for n in range(700, 1100)]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [0.5],
        [0.01] * 70,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf],
        [-1e-9] * 5,
        [9e5] * 3,
    ]
    rows += [
        (2000 + 50 * i + label, vector, label)
        for i, vector in enumerate(edge_cases)
        for label in (0, 1)
    ]
    rows += [
        (5000, [0.01] * 5, None),
        (None, [0.01] * 5, 0),
        (5050, [0.01] * 5, 77),
        (7000, [0.01] * 5, 2**31 - 1),
    ]
    data_dir = corpus(embeddings=spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    expected = run_sql(data_dir, HARD_NEGATIVES)
    assert expected and to_sorted_tuples(hard_negatives(spark, data_dir)) == expected
    assert (
        to_sorted_tuples(
            hard_negatives(
                spark,
                corpus(embeddings=spark.createDataFrame(rows * 2, EMBEDDINGS_SCHEMA)),
            )
        )
        == expected
    )


def test_score_band_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    rows = [(0, [1.0], 0), (1, [100.0], 0), (2, [-100.0], 0)]
    rows += [
        (10 + i, [float(score)], 1) for i, score in enumerate([49, 50, 95, 96, -70])
    ]
    index = build_summary_index(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), scale=1)
    assert to_sorted_tuples(mine_hard_negatives(index, col("id") == 0)) == [
        (0, 1, 1, 12, 100, 95),
        (0, 1, 2, 11, 100, 50),
    ]


@pytest.mark.parametrize(("tile_values", "lengths"), [(10**6, (3,)), (3000, (6, 2))])
def test_matches_brute_force_across_tile_and_segment_sizes(
    spark, monkeypatch, tile_values, lengths
):
    monkeypatch.setattr("ledgerloom.llm.hard_negatives._ROWS_AT_ONCE", 16)
    vectors = np.random.default_rng(4).integers(-4, 5, (1200, 6))
    labels = np.arange(1200) % 7
    scores = vectors @ vectors.T
    expected = []
    for anchor in range(600):
        ranked = [
            (int(scores[anchor, row]), row)
            for row in np.argsort(-scores[anchor], kind="stable").tolist()
        ]
        for pos_score, pos_id in [
            pair
            for pair in ranked
            if labels[pair[1]] == labels[anchor] and pair[1] != anchor
        ][:2]:
            negatives = [
                (score, row)
                for score, row in ranked
                if labels[row] != labels[anchor] and 0 <= 10 * score <= 8 * pos_score
            ]
            expected += [
                (anchor, pos_id, rank, row, pos_score, score)
                for rank, (score, row) in enumerate(negatives[:4], 1)
            ]

    df = spark.createDataFrame(
        zip(range(1200), (1.0 * vectors).tolist(), labels.tolist(), strict=True),
        EMBEDDINGS_SCHEMA,
    )
    index = build_summary_index(df, scale=1, segment_lengths=lengths)
    settings = {
        "positives": 2,
        "negatives": 4,
        "band_percent": (0, 80),
        "tile_values": tile_values,
    }
    assert to_sorted_tuples(
        mine_hard_negatives(index, col("id") < 600, **settings)
    ) == to_sorted_tuples(expected)


def test_rejects_vectors_whose_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        build_summary_index(spark.createDataFrame([(1, [3e38], 0)], EMBEDDINGS_SCHEMA))
