"""Exact term-at-a-time top-k retrieval with accumulator pruning.

This is the "continue" strategy of Moffat and Zobel, "Self-indexing inverted files for fast text retrieval"
(1996). Accumulators are limited by score bounds instead of a fixed count, so the pruning is lossless.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class PostingList(NamedTuple):
    """A term's postings: ascending ids (``documents``), per-document ``impacts`` and maximum impact (``peak``)."""

    documents: np.ndarray
    impacts: np.ndarray
    peak: int


class ScoreAccumulators:
    """A buffer of partial scores for document ids below ``size``, reused across queries."""

    def __init__(self, size: int):
        self._scores = np.zeros(size, np.int64)

    def contenders(
        self, terms: Sequence[tuple[int, PostingList]], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate document ids and their exact positive scores, including the top ``k`` and all ties.

        ``terms`` holds (positive weight, posting list) pairs, rarest term first. A document gets an accumulator
        at its first matching term. Once the remaining terms cannot raise a new document to the ``k``-th highest
        partial score, no more are created, and the remaining lists are only probed for existing candidates.
        """
        upper_bounds = np.cumsum(
            [weight * postings.peak for weight, postings in reversed(terms)]
        )[::-1].tolist()
        doc_ids, scores, num_processed = self._create(terms, upper_bounds, k)
        for (weight, postings), upper_bound in zip(
            terms[num_processed:], upper_bounds[num_processed:], strict=True
        ):
            is_candidate = scores + upper_bound >= _kth_highest_score(scores, k)
            doc_ids = doc_ids[is_candidate]
            scores = scores[is_candidate]
            positions = np.minimum(
                postings.documents.searchsorted(doc_ids), len(postings.documents) - 1
            )
            scores += (
                weight
                * postings.impacts[positions]
                * (postings.documents[positions] == doc_ids)
            )
        return doc_ids, scores

    def _create(
        self, terms: Sequence[tuple[int, PostingList]], upper_bounds: list[int], k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Create accumulators until no unseen document can reach the top ``k``.

        Return the document ids, their partial scores and the number of terms processed.
        """
        scores = self._scores
        doc_id_chunks = [np.empty(0, np.int64)]
        max_score = 0
        num_processed = 0
        for (weight, postings), upper_bound in zip(terms, upper_bounds, strict=True):
            if upper_bound < max_score:
                doc_id_chunks = [np.concatenate(doc_id_chunks)]
                if upper_bound < _kth_highest_score(scores[doc_id_chunks[0]], k):
                    break
            old_scores = scores[postings.documents]
            scores[postings.documents] = new_scores = (
                old_scores + weight * postings.impacts
            )
            doc_id_chunks.append(
                postings.documents[(old_scores == 0) & (new_scores > 0)]
            )
            max_score = max(max_score, new_scores.max())
            num_processed = num_processed + 1
        doc_ids = np.sort(np.concatenate(doc_id_chunks))
        partial_scores = scores[doc_ids]
        scores[doc_ids] = 0
        return doc_ids, partial_scores, num_processed


def _kth_highest_score(scores: np.ndarray, k: int) -> int:
    """Return the ``k``-th highest score, or 0 if there are fewer than ``k`` scores."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0
