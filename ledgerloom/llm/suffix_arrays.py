"""Suffix array construction and merging for a shard: roughly a megabyte of text processed by one task.

A shard's symbols are either its bytes or its words.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow.compute as pc

from ledgerloom.llm.batches import build_binary_array, mark_run_starts

# Two ranks and a position must fit in one signed 64-bit sort key.
POSITION_BITS = 21
MAX_SHARD_SYMBOLS = 1 << POSITION_BITS

_LANE_SYMBOLS = 48
# Cached powers of each hash base and of its modular inverse, grown on demand.
_POWERS: dict[int, list[np.ndarray]] = {}


class Shard:
    """Concatenated text pieces, each followed by a unique terminator that matches no symbol or other terminator.

    ``data`` holds one symbol (here a byte) per position. ``starts`` holds each piece's first position and
    ``offsets`` its byte offset in ``text``. For each position, ``piece`` is the index of its piece and
    ``room`` is the number of symbols remaining before the terminator.
    """

    def __init__(self, pieces: Sequence[bytes]):
        byte_lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
        self.offsets = np.cumsum(byte_lengths) - byte_lengths
        self.text = b" ".join([*pieces, b""])
        self._bytes = np.frombuffer(self.text, np.uint8)
        sizes = self._positions_per_piece(byte_lengths)
        self.starts = np.cumsum(sizes) - sizes
        self.piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        self.room = np.repeat(self.starts + sizes - 1, sizes) - np.arange(
            len(self.piece)
        )

    def __len__(self) -> int:
        return len(self.piece)

    @classmethod
    def cuts(cls, text: bytes, stride: int, overlap: int) -> list[Sequence[int]]:
        """Return (start, end) byte offsets of chunks that start ``stride`` symbols apart and overlap by ``overlap``."""
        return [
            (start, start + stride + overlap)
            for start in range(0, len(text) - overlap, stride)
        ]

    @cached_property
    def data(self) -> np.ndarray:
        return self._bytes

    def view(self, dtype: str) -> np.ndarray:
        """Return a strided array that reads the symbol bytes starting at each position as one ``dtype`` value."""
        padded = self.data.tobytes() + bytes(np.dtype(dtype).itemsize)
        return np.ndarray(len(self), dtype, padded, strides=(self.data.itemsize,))

    def windows(self, length: int) -> np.ndarray:
        """Return sliding windows of ``length`` symbols, as values whose sort order is consistent across shards."""
        return self.view(f"S{length * self.data.itemsize}")

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the symbol ranges ``[starts, ends)`` to start and end byte offsets in ``text``."""
        return starts, ends

    def hashes(self, length: int, base: int) -> np.ndarray:
        """Return rolling hashes of ``length`` symbols that are consistent across shards. ``base`` must be odd."""
        return _polynomial_hashes(
            self._values(base), slice(None, -length), slice(length, None), base
        ).view(np.int64)

    def _positions_per_piece(self, byte_lengths: np.ndarray) -> np.ndarray:
        return byte_lengths

    def _values(self, base: int) -> np.ndarray:
        return self._bytes


class WordShard(Shard):
    """A shard whose symbols are words delimited by ASCII whitespace, dictionary-encoded in sorted order."""

    @classmethod
    def cuts(cls, text: bytes, stride: int, overlap: int) -> list[Sequence[int]]:
        starts, ends = _find_word_boundaries(np.frombuffer(text + b" ", np.uint8))
        first_words = np.arange(0, len(starts) - overlap, stride)
        return np.transpose(
            [
                starts[first_words],
                ends[np.minimum(first_words + stride + overlap, len(ends)) - 1],
            ]
        ).tolist()

    @cached_property
    def data(self) -> np.ndarray:
        offsets = np.append(0, np.cumsum(self._ends - self._begins))
        words = build_binary_array(
            self._bytes[_is_word_byte(self._bytes)], offsets
        ).dictionary_encode()
        return (
            pc.rank(words.dictionary).to_numpy().astype(">u4")[words.indices.to_numpy()]
        )

    def extent(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._begins[starts], self._ends[ends - 1]

    def _positions_per_piece(self, byte_lengths: np.ndarray) -> np.ndarray:
        boundaries = _find_word_boundaries(self._bytes)
        cumulative_words = boundaries[0].searchsorted(np.cumsum(byte_lengths))
        # Represent each terminator as a zero-length word.
        self._begins, self._ends = (
            np.insert(offsets, cumulative_words, 0) for offsets in boundaries
        )
        return np.diff(cumulative_words, prepend=0) + 1

    def _values(self, base: int) -> np.ndarray:
        word_hashes = _polynomial_hashes(
            self._bytes + np.uint16(1), self._begins, self._ends, base
        )
        return word_hashes ^ word_hashes >> 29


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return word start and end offsets as two rows. ``data`` must end with whitespace."""
    return np.flatnonzero(np.diff(_is_word_byte(data), prepend=False)).reshape(-1, 2).T


def _polynomial_hashes(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, base: int
) -> np.ndarray:
    """Compute a polynomial hash, modulo 2^64, of ``values`` over each range ``[starts, ends)``."""
    size = len(values) + 1
    if len(_POWERS.get(base, ((),))[0]) < size:
        _POWERS[base] = [
            np.cumprod(np.full(2 * size, factor, np.uint64))
            for factor in (base, pow(base, -1, 1 << 64))
        ]
    powers, inverses = (table[:size] for table in _POWERS[base])
    prefix_sums = np.zeros(size, np.uint64)
    np.cumsum(
        np.multiply(powers[:-1], values, out=prefix_sums[1:]), out=prefix_sums[1:]
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def build_suffix_array(shard: Shard) -> np.ndarray:
    """Return all positions sorted by suffix (Larsson and Sadakane, "Faster suffix sorting", 2007).

    Suffixes are first grouped by as many leading symbols as fit in a sort key. Each pass then doubles the
    sorted prefix length by ordering each group on the ranks at that offset, skipping fully sorted groups.
    Terminators sort before all symbols, with ties broken by position.
    """
    if len(shard) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    indices = np.arange(len(shard))
    prefixes, prefix_len = _pack_leading_symbols(shard)
    keys = np.sort(prefixes << POSITION_BITS | indices)
    suffix_array = suffixes = keys & (MAX_SHARD_SYMBOLS - 1)
    group_starts = (
        mark_run_starts(keys >> POSITION_BITS) | (shard.room < prefix_len)[suffix_array]
    )
    rank = np.empty(len(shard), np.int32)
    while True:
        rank[suffixes] = groups = np.maximum.accumulate(indices * group_starts)
        unsorted = np.flatnonzero(~(group_starts & np.append(group_starts[1:], True)))
        if not len(unsorted):
            return suffix_array
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = np.sort(
            (groups[unsorted] << POSITION_BITS | rank[suffixes + prefix_len])
            << POSITION_BITS
            | suffixes
        )
        suffix_array[indices] = suffixes = keys & (MAX_SHARD_SYMBOLS - 1)
        group_starts = mark_run_starts(keys >> POSITION_BITS)
        prefix_len *= 2


def _pack_leading_symbols(shard: Shard) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix bit-packed into an integer using the shard's alphabet, and the prefix length."""
    codes = np.cumsum(np.bincount(shard.data) > 0).astype(np.int32)
    symbol_bits = int(codes[-1]).bit_length()
    prefix_len = (63 - POSITION_BITS) // symbol_bits
    symbols = np.append(codes[shard.data], np.zeros(prefix_len, np.int32))
    prefixes = np.zeros(len(shard), np.int64)
    for offset in range(prefix_len):
        prefixes <<= symbol_bits
        prefixes |= symbols[offset : offset + len(shard)]
    short_suffixes = np.flatnonzero(shard.room < prefix_len)
    prefixes[short_suffixes] &= (
        -1 << (prefix_len - shard.room[short_suffixes]) * symbol_bits
    )
    return prefixes, prefix_len


def compute_lcp_array(
    shard: Shard, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, up to ``max_length`` symbols.

    Kasai's algorithm scans the text and starts each comparison at the previous match length minus one.
    Here the text is split into short lanes that are scanned in lockstep, comparing eight bytes at a time.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    remaining = np.minimum(shard.room, max_length).astype(np.int32)
    bounds = np.minimum(remaining, remaining[predecessors])
    blocks = shard.view("<u8")
    symbol_bits = 8 * shard.data.itemsize
    lcp = np.empty(len(shard), np.int32)
    match_lengths = np.zeros(len(shard) // _LANE_SYMBOLS + 1, np.int64)
    for step in range(_LANE_SYMBOLS):
        positions = np.arange(step, len(shard), _LANE_SYMBOLS)
        prev_positions = predecessors[positions]
        bound = bounds[positions]
        match_lengths = np.maximum(match_lengths[: len(positions)] - 1, 0)
        lanes = np.flatnonzero(match_lengths < bound)
        while len(lanes):
            length = match_lengths[lanes]
            diff_bits = (
                blocks[positions[lanes] + length]
                ^ blocks[prev_positions[lanes] + length]
            )
            match_lengths[lanes] = length = (
                length + np.bitwise_count((diff_bits - 1) & ~diff_bits) // symbol_bits
            )
            lanes = lanes[(diff_bits == 0) & (length < bound[lanes])]
        lcp[positions] = match_lengths = np.minimum(match_lengths, bound)
    return lcp[suffix_array]


def merge_sorted(
    windows: np.ndarray,
    runs: Iterable[np.ndarray],
    is_duplicate: np.ndarray,
    priority: np.ndarray | None = None,
) -> np.ndarray:
    """Merge runs of positions, each sorted and deduplicated by ``windows``, into one sorted, deduplicated run.

    Runs are merged pairwise by binary-searching one run for the windows of the other. When a window
    occurs in both, one position is kept and both are flagged in ``is_duplicate``. If a per-position
    ``priority`` is given, the position with the lower value is kept and only a strictly higher one is flagged.
    """
    queue = deque(runs)
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        left_keys = windows[left]
        right_keys = windows[right]
        insert_idx = left_keys.searchsorted(right_keys)
        matched = left_keys.searchsorted(right_keys, "right") > insert_idx
        left_matches = left[insert_idx[matched]]
        right_matches = right[matched]
        if priority is None:
            is_duplicate[left_matches] = is_duplicate[right_matches] = True
        else:
            priority_diff = priority[right_matches] - priority[left_matches]
            is_duplicate[left_matches[priority_diff < 0]] = is_duplicate[
                right_matches[priority_diff > 0]
            ] = True
            left[insert_idx[matched]] = np.where(
                priority_diff < 0, right_matches, left_matches
            )
        queue.append(
            left
            if matched.all()
            else np.insert(left, insert_idx[~matched], right[~matched])
        )
    return queue[0]
