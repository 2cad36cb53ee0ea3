"""Inner product bounds computed from the mean and standard deviation of each vector segment.

For a segment of ``n`` components, ``x . y = n (mean(x) mean(y) + covariance)``, and the absolute covariance is at
most the product of the two standard deviations. Shorter segments give tighter bounds but cost more to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Approximate per-pair cost of gathering individual pairs, relative to a dense matrix product over all pairs.
_GATHER_COST = 24


def compute_segment_stats(
    vectors: np.ndarray, segment_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each segment. ``segment_length`` must divide the vector dimension."""
    segments = vectors.reshape(len(vectors), -1, segment_length)
    return segments.mean(axis=2).astype(np.float32), segments.std(axis=2).astype(
        np.float32
    )


@dataclass(frozen=True)
class SegmentedVectors:
    """Integer ``vectors`` with coarse-to-fine ``levels`` whose row inner products are upper bounds on the exact ones."""

    vectors: np.ndarray
    levels: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, vectors: np.ndarray, segment_stats: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> Self:
        """Build from :func:`compute_segment_stats` results. An extra deviation term per row covers all rounding error."""
        norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
        levels = []
        for means, deviations in segment_stats:
            n_segments = means.shape[1]
            scale = np.sqrt(vectors.shape[1] / n_segments)
            margin = np.sqrt((n_segments + 8) * 2.0**-21)
            levels.append(
                np.hstack([scale * means, scale * deviations, margin * norms]).astype(
                    np.float32
                )
            )
        return cls(vectors, levels)

    def __getitem__(self, rows: slice) -> Self:
        return type(self)(self.vectors[rows], [level[rows] for level in self.levels])


def score_candidate_pairs(
    left: SegmentedVectors,
    right: SegmentedVectors,
    pair_mask: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left row, right row, exact score) for the pairs in the ``pair_mask`` matrix that the bounds cannot prune.

    A pair is never pruned if its score is between its left row's ``min_scores`` and ``max_scores``, inclusive.
    """
    is_candidate = pair_mask.copy()
    min_scores, max_scores = (
        bound.astype(np.float32) for bound in (min_scores, max_scores)
    )
    for left_upper, right_level in zip(left.levels, right.levels, strict=True):
        left_lower = left_upper.copy()
        left_lower[:, left_upper.shape[1] // 2 :] *= -1
        if _GATHER_COST * np.count_nonzero(is_candidate) > is_candidate.size:
            is_candidate &= (left_upper @ right_level.T >= min_scores[:, None]) & (
                left_lower @ right_level.T <= max_scores[:, None]
            )
        else:
            rows, columns = np.nonzero(is_candidate)
            upper_bounds, lower_bounds = (
                np.vecdot(left_level[rows], right_level[columns])
                for left_level in (left_upper, left_lower)
            )
            is_candidate[rows, columns] = (upper_bounds >= min_scores[rows]) & (
                lower_bounds <= max_scores[rows]
            )
    rows, columns = np.nonzero(is_candidate)
    row_offsets = np.searchsorted(rows, np.arange(len(is_candidate) + 1)).tolist()
    spans = zip(left.vectors, row_offsets, row_offsets[1:], strict=False)
    return (
        rows,
        columns,
        np.concatenate(
            [
                right.vectors[columns[start:end]] @ left_vector
                for left_vector, start, end in spans
            ]
        ),
    )
