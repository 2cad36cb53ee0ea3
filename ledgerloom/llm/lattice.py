"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd

from ledgerloom.llm.batches import mark_run_starts


class PieceTrie:
    """A byte trie of pieces, indexed in input order, with vectorised traversal from many positions at once."""

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self._edges = pd.Index(np.array(list(children)))
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or the root (0) if there is no such child."""
        return self._edges.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A graph whose nodes are byte positions in a batch of words and whose edges are the pieces spanning them.

    Each path through a word is a segmentation. Sums are computed in log space, so words can be any length, but
    must not contain NUL bytes. ``log_probabilities`` has a row per piece, and a column per language if there are several.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._ends = np.cumsum(sizes) - 1
        self._starts = self._ends - sizes + 1
        self._word = np.repeat(np.arange(len(words)), sizes)
        self._piece_count = trie.size
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)

        edges = [np.empty((3, 0), np.int32)]
        offsets = np.flatnonzero(data)
        nodes = np.zeros(len(offsets), np.int64)
        for length in count(1):
            next_bytes = data[offsets + length - 1]
            nodes = trie.step(nodes, next_bytes)
            active = np.flatnonzero((nodes > 0) & (next_bytes > 0))
            if not len(active):
                break
            offsets, nodes = offsets[active], nodes[active]
            pieces = trie.piece_at[nodes]
            edges.append(
                np.array([offsets, offsets + length, pieces], np.int32).compress(
                    pieces >= 0, axis=1
                )
            )
        self._tails, self._heads, self._pieces = np.hstack(edges)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._sums(self._starts, self._tails, self._heads, log_probabilities)[
            self._ends
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count for one language, given the word frequencies in ``weights``."""
        forward = self._sums(self._starts, self._tails, self._heads, log_probabilities)
        backward = self._sums(self._ends, self._heads, self._tails, log_probabilities)
        word_idx = self._word[self._tails]
        edge_log_probs = (
            forward[self._tails]
            + log_probabilities[self._pieces]
            + backward[self._heads]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._ends][word_idx]) * weights[word_idx]
        )
        return np.bincount(self._pieces, edge_counts, self._piece_count)

    def _sums(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over all paths from its word's origin, along source-to-target edges.

        Nodes at the same distance from their origins depend only on nearer nodes, so they are computed in one step.
        """
        distances = np.abs(np.arange(len(self._word)) - origins[self._word])
        order = np.argsort(distances[targets] << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        edge_offsets = np.append(np.flatnonzero(mark_run_starts(targets)), len(targets))
        nodes = targets[edge_offsets[:-1]]
        log_sums = np.full((len(self._word), *log_probabilities.shape[1:]), -np.inf)
        log_sums[origins] = 0
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(distances[nodes])).tolist(), len(nodes)]
        ):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_log_probs = log_sums.take(sources[edges], 0) + log_probabilities.take(
                pieces[edges], 0
            )
            log_sums[nodes[start:end]] = np.logaddexp.reduceat(
                path_log_probs, edge_offsets[start:end] - edges.start
            )
        return log_sums
