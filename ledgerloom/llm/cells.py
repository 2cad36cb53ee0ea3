"""Cluster vectors into cells by cosine similarity, so that a query only has to probe its nearest cells."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_KMEANS_ITERATIONS = 8
_VECTOR_BATCH_SIZE = 512


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


@dataclass(frozen=True)
class CellCentroids:
    """L2-normalised cell centroids, one per row of ``centres``."""

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_cells: int) -> Self:
        """Fit up to ``max_cells`` centroids by spherical k-means, seeded with a shuffled sample's first vectors."""
        unit_vectors = _l2_normalize(sample)
        centroids = cls(unit_vectors[:max_cells])
        for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
            # Include each centroid in its own sum so that an empty cell keeps its direction.
            sums = centroids.centres.copy()
            np.add.at(sums, centroids.ranked(unit_vectors, 1)[:, 0], unit_vectors)
            centroids = cls(_l2_normalize(sums))
        return centroids

    def ranked(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each vector's ``k`` nearest cells, in descending order of cosine similarity."""
        batches = np.split(
            _l2_normalize(vectors),
            range(_VECTOR_BATCH_SIZE, len(vectors), _VECTOR_BATCH_SIZE),
        )
        similarities = (batch @ self.centres.T for batch in batches)
        if k == 1:
            return np.vstack(
                [scores.argmax(axis=1, keepdims=True) for scores in similarities]
            )
        return np.vstack(
            [
                np.argsort(-scores, kind="stable")[:, :k].copy()
                for scores in similarities
            ]
        )

    def nearest(self, vector: Column | str, k: int) -> Column:
        """Apply :meth:`ranked` to a vector column, returning an array column of cell indices."""

        @arrow_udf("array<int>")
        def nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in filter(len, batches):
                cell_ids = self.ranked(
                    as_matrix(vectors, self.centres.shape[1]), k
                ).astype(np.int32)
                yield pa.ListArray.from_arrays(
                    np.arange(len(cell_ids) + 1) * cell_ids.shape[1], cell_ids.ravel()
                )

        return nearest_cells(vector)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)
