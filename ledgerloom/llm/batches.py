"""Utilities for processing Arrow batches within a task using bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
CACHE_BYTES = 32 << 20


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], max_weight: int
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of ``max_weight``. An oversized item gets its own batch."""
    batch, batch_weight = [], 0
    for item in items:
        item_weight = weight_fn(item)
        if batch and batch_weight + item_weight > max_weight:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += item_weight
    if batch:
        yield batch


def slice_by_bytes(
    arrays: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split binary arrays into slices of about ``target_bytes`` bytes. Individual values are never split."""
    for values in arrays:
        starts = np.flatnonzero(
            mark_run_starts(flatten_binary_array(values)[1][:-1] // target_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(values)], strict=False):
            yield values[start:end]


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                ),
                strict=True,
            )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that differ from their predecessor. The first is always marked."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(values) + 1`` offsets of a binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class CachedWordMapper:
    """Applies an expensive function to the words in each text, caching the result per distinct word.

    ``word_starts_fn`` marks the bytes before which a text may be split, and ``map_fn`` maps an array of words
    to one binary value each. A text's result is the concatenation of its words' results, so it must not
    depend on whether a given split is made. The cache is cleared once it exceeds ``CACHE_BYTES``.
    """

    def __init__(
        self,
        word_starts_fn: Callable[[np.ndarray], np.ndarray],
        map_fn: Callable[[pa.Array], pa.Array],
    ):
        self._word_starts = word_starts_fn
        self._compute = map_fn
        self._words = self._results = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.append(self._word_starts(data), True)
        # A boundary at a text's last byte may come from a lookahead into the next text, so clear it.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        result_data, result_offsets = flatten_binary_array(
            self._look_up(build_binary_array(data, word_offsets))
        )
        return build_binary_array(
            result_data, result_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > CACHE_BYTES:
            self._words = self._results = pa.array([], pa.binary())
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_results = map(
            self._compute, slice_by_bytes([encoded.dictionary[num_cached:]], 1 << 17)
        )
        self._words, self._results = encoded.dictionary, pa.concat_arrays(
            [self._results, *new_results]
        )
        return self._results.take(encoded.indices[num_cached:])
