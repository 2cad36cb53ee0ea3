"""Byte-level BPE that splits text at boundaries no token can span and merges each fragment independently.

A merge combines two tokens into a vocabulary token, so it can only join two bytes that are adjacent in
some token. Every other byte pair is a guaranteed boundary. Splitting at these boundaries and at those of
the pre-tokenizer's word pattern produces short, frequently repeated fragments. Each distinct fragment in
a slice of texts is encoded once, and a text's token ids are the concatenation of its fragments' ids.

No shuffle is required. The token ids and decoded text match those of the tokenizers library.
"""

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from ledgerloom.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    slice_by_bytes,
)
from ledgerloom.llm.corpus import encode_utf8
from ledgerloom.llm.word_pattern import WordPattern, library_pattern

# A byte-level vocabulary maps these bytes to code points from 256 up, and all others to their Latin-1 characters.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_TO_LATIN_1 = dict(enumerate(_UNPRINTABLE_BYTES, 256))

# Fragments up to this length use the vectorized merge, which is quadratic in their length; longer ones use a heap.
_MAX_VECTORIZED_BYTES = 48
_SLICE_BYTES = 2 << 20
# Whitespace after a visible character starts a new word, so the two sides can be tokenized independently.
_SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~])[ \n]")


@dataclass(frozen=True)
class BpeModel:
    """A byte-level BPE tokenizer stored as flat arrays (about 2 MB) and serialized with the tasks that use it.

    Attributes:
        tokens: The bytes of each token, indexed by token id.
        byte_ids: The token id of each single byte.
        merges: One (left id, right id, merged id) row per merge, in priority order.
        joinable: A mask that is true at ``256 * a + b`` if some token contains byte ``a`` directly followed by ``b``.
        added: Maps added tokens to their ids. These strings are encoded as a single token wherever they occur.
        pattern: The pre-tokenizer pattern that splits text into words.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    joinable: np.ndarray
    added: dict[bytes, int]
    pattern: WordPattern

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a JSON file saved by the tokenizers library, ignoring its truncation and padding settings.

        The file is only needed on the driver. Tokenizers that modify the text or use BPE dropout are rejected.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_standard_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer that takes text as it is"
            )
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        added_by_id = {id_: token for token, id_ in added_tokens.items()}
        regular_tokens = (
            (id_, token) for token, id_ in vocab.items() if id_ not in added_by_id
        )
        regular_by_id = {
            id_: token.translate(_TO_LATIN_1).encode("latin-1")
            for id_, token in regular_tokens
        }
        byte_to_id = {
            token[0]: id_ for id_, token in regular_by_id.items() if len(token) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError(f"{path} lacks a token for some bytes")

        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                a << 8 | b
                for token in regular_by_id.values()
                for a, b in zip(token, token[1:], strict=False)
            ]
        ] = True
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        tokens_by_id = regular_by_id | added_by_id
        return cls(
            tokens=pa.array(
                [tokens_by_id.get(id_, b"") for id_ in range(max(tokens_by_id) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([byte_to_id[byte] for byte in range(256)], np.int32),
            merges=np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3),
            joinable=joinable,
            added=added_tokens,
            pattern=library_pattern(),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as an array of token ids. Null or empty text produces an empty array.

        An added token, such as ``<|endoftext|>``, is encoded as its own id. Invalid UTF-8 is treated as
        the replacement character. When pairs have equal rank, the leftmost is merged first.
        """

        @arrow_udf("array<int>")
        def encode_byte_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(BpeEncoder(self), slice_by_bytes(batches, _SLICE_BYTES))

        return encode_byte_pairs(encode_utf8(make_valid_utf8(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including added tokens.

        A null array is treated as empty, and null or unknown ids are skipped. Invalid UTF-8 sequences,
        such as those from a truncated array, become the replacement character.
        """
        tokens = self.tokens

        @arrow_udf("binary")
        def decode_byte_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _decode_packed_ids(packed, tokens)
                for packed in slice_by_bytes(map(_pack_ids, batches), _SLICE_BYTES)
            )

        return make_valid_utf8(decode_byte_pairs(ids).cast("string"))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode text, returning a struct of the token ``ids`` and the ``decoded`` UTF-8 bytes.

        This uses one Python worker per task, whereas chaining :meth:`encode` and :meth:`decode` uses two.
        """

        @arrow_udf("struct<ids array<int>, decoded binary>")
        def round_trip_byte_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(BpeEncoder(self), slice_by_bytes(batches, _SLICE_BYTES)):
                yield pa.StructArray.from_arrays(
                    [ids, _decode_packed_ids(_pack_ids(ids), self.tokens)],
                    ["ids", "decoded"],
                )

        return round_trip_byte_pairs(encode_utf8(make_valid_utf8(text)))


class BpeEncoder:
    """Encodes an array of valid UTF-8 texts as lists of token ids within a single task.

    Intermediate arrays are many times larger than the input, so long texts are processed in chunks of
    about ``part_bytes`` bytes.
    """

    def __init__(self, tokenizer: BpeModel, part_bytes: int = _SLICE_BYTES):
        self._tokenizer = tokenizer
        self._part_bytes = part_bytes
        left, right, self._merged = tokenizer.merges.T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._no_merge = len(self._pairs)
        longest_first = sorted(tokenizer.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        segment_offsets = np.sort(
            np.append(offsets, np.fromiter(self._clean_breaks(data), np.int64))
        )
        chunks = slice_by_bytes(
            [build_binary_array(data, segment_offsets)], self._part_bytes
        )
        return _regroup_ids(
            pa.concat_arrays(list(map(self._encode, chunks))), segment_offsets, offsets
        )

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte positions that no token can span, for concatenated texts delimited by ``offsets``."""
        added_spans = self._added_spans(data.tobytes(), offsets.tolist())
        is_boundary = self._tokenizer.pattern.word_starts(
            data, np.append(offsets, np.array(added_spans, np.int64))
        )
        is_boundary[1:-1] |= ~self._tokenizer.joinable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _clean_breaks(self, data: np.ndarray) -> Iterator[int]:
        if any(map(_SAFE_SPLIT_PATTERN.search, self._tokenizer.added)):
            return
        pos = 0
        while match := _SAFE_SPLIT_PATTERN.search(data.data, pos + self._part_bytes):
            yield (pos := match.start())

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(texts)
        fragment_offsets = self.boundaries(data, offsets)
        fragments = build_binary_array(data, fragment_offsets).dictionary_encode()
        return _regroup_ids(
            self._merge_all(fragments.dictionary).take(fragments.indices),
            fragment_offsets,
            offsets,
        )

    def _added_spans(self, text: bytes, offsets: list[int]) -> list[tuple[int, int]]:
        text_spans = zip(offsets, offsets[1:], strict=False)
        return [
            match.span()
            for start, end in text_spans
            for match in self._added.finditer(text, start, end)
        ]

    def _merge_all(self, fragments: pa.Array) -> pa.ListArray:
        """Return each fragment's token ids, staging them at its byte offset in a buffer padded with -1."""
        data, offsets = flatten_binary_array(fragments)
        starts, sizes = offsets[:-1], np.diff(offsets)
        symbols = self._tokenizer.byte_ids[data]
        ids = np.full(len(data), -1, np.int32)
        for token, id_ in self._tokenizer.added.items():
            if (index := fragments.index(token).as_py()) >= 0:
                ids[starts[index]], sizes[index] = id_, 0
        is_long = sizes > _MAX_VECTORIZED_BYTES
        self._merge_side_by_side(symbols, starts[~is_long], sizes[~is_long], ids)
        for start, size in zip(
            starts[is_long].tolist(), sizes[is_long].tolist(), strict=True
        ):
            ids[start : start + size] = self._merge_by_heap(
                symbols[start : start + size].tolist()
            )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(ids >= 0))[offsets], ids[ids >= 0]
        )

    def _merge_side_by_side(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Apply vectorized merges to the fragments, writing their token ids to ``out``.

        Fragments with the same token count form a matrix. After a merge, a row moves to the next narrower matrix.
        """
        max_width = int(sizes.max(initial=0))
        row_starts, rows, ranks = (
            starts[:0],
            np.empty((0, max_width), np.int32),
            np.empty((0, max_width), np.int32),
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[sizes == width]
            new_rows = symbols[new_starts[:, None] + columns]
            row_starts, rows = np.append(row_starts, new_starts), np.vstack(
                [rows, new_rows]
            )
            ranks = np.vstack(
                [ranks, self._ranks(new_rows, np.roll(new_rows, -1, axis=1))]
            )
            ranks[:, -1] = self._no_merge
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_ranks < self._no_merge
            out[row_starts[~can_merge, None] + columns] = rows[~can_merge]
            if width == 1:
                return

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None] + 1)
            rows, ranks = (
                matrix[keep_mask].reshape(-1, width - 1) for matrix in (rows, ranks)
            )
            row_starts = row_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            row_idx = np.arange(len(rows))
            rows[row_idx, merge_pos] = merged_ids = self._merged[best_ranks[can_merge]]
            # At either end of a row, the wrapped-around rank is written to the last column, which holds no pair.
            ranks[row_idx, merge_pos - 1] = self._ranks(
                rows[row_idx, merge_pos - 1], merged_ids
            )
            ranks[row_idx, merge_pos] = self._ranks(
                merged_ids, rows[row_idx, (merge_pos + 1) % (width - 1)]
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, self._no_merge, ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply merges in place, leaving -1 where a token was merged into its predecessor."""
        size, pair_ranks = len(ids), self._rank_of
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def iter_heap_entries(*positions: int) -> Iterator[int]:
            pairs = (
                (pos, ids[pos] << 32 | ids[next_pos[pos]])
                for pos in positions
                if pos >= 0 and next_pos[pos] < size
            )
            return (
                pair_ranks[pair] * size + pos
                for pos, pair in pairs
                if pair in pair_ranks
            )

        heap = sorted(iter_heap_entries(*range(size)))
        while heap:
            entry = heapq.heappop(heap)
            rank, pos = divmod(entry, size)
            if entry in iter_heap_entries(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for new_entry in iter_heap_entries(prev_pos[pos], pos):
                    heapq.heappush(heap, new_entry)
        return ids

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}


def _regroup_ids(
    ids: pa.ListArray, segment_offsets: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Regroup per-segment token ids by text. ``text_offsets`` must be a subset of ``segment_offsets``."""
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(segment_offsets, text_offsets)), ids.values
    )


def _decode_packed_ids(packed: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode token id lists packed by :func:`_pack_ids` to bytes."""
    data, offsets = flatten_binary_array(packed)
    lookup_table = pa.concat_arrays([tokens, pa.array([b""])])
    decoded, token_offsets = flatten_binary_array(
        lookup_table.take(np.minimum(data.view(np.uint32), len(tokens)))
    )
    return build_binary_array(decoded, token_offsets[offsets // 4])


def _pack_ids(lists: pa.Array) -> pa.Array:
    """Pack each list of token ids into a binary value of 32-bit integers, using -1 for null ids."""
    end_offsets = np.cumsum(
        lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64
    )
    return build_binary_array(
        lists.flatten().cast(pa.int32()).fill_null(-1).to_numpy(),
        4 * np.append(0, end_offsets),
    )


def _is_standard_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    types = (
        model.get("type"),
        pre_tokenizer.get("type"),
        (config["decoder"] or {}).get("type"),
    )
    return (
        types == ("BPE", "ByteLevel", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not any(unsupported)
    )
