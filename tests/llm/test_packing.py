"""Tests for multiway Karmarkar-Karp partitioning and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.byte_tokens import ByteTokenizer
from ledgerloom.llm.differencing import balance
from ledgerloom.llm.jobs import BYTE_TOKENIZER, sequence_packing
from ledgerloom.llm.packing import pack_documents, padded, plan_sequences
from ledgerloom.llm.vocabulary import ID_TYPE, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_karmarkar_karp_loads(sizes, n_bins):
    """Return the non-zero bin loads from textbook Karmarkar-Karp, using dense load lists."""
    partitions = [[0] * (n_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(
                map(sum, zip(partitions.pop(), reversed(partitions.pop()), strict=True))
            )
        )
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 40, 90])
def test_balance_matches_reference_karmarkar_karp(windows):
    sizes = random.Random(windows).sample(range(1, 10**12), 80)
    bins = balance(sizes, windows)
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(sizes))
    )
    assert sorted(
        sum(sizes[item] for item in items) for _, items in bins
    ) == reference_karmarkar_karp_loads(sizes, windows)


def test_sequence_count_increases_until_pieces_fit_capacity():
    assert len(plan_sequences([6, 6, 6], capacity=10, filler_tokens=[3])) == 3
    assert len(plan_sequences([6, 6, 16], capacity=10)) == 4
    assert len(plan_sequences([6, 6, 16], capacity=10, filler_tokens=[3])) == 3


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 40), max_size=60),
    st.integers(1, 16),
    st.lists(st.integers(1, 4), max_size=2),
)
def test_plan_assigns_each_token_once_without_exceeding_capacity(
    lengths, capacity, filler_tokens
):
    sequences = plan_sequences(lengths, capacity, filler_tokens)
    assert all(
        length == lengths[doc] or lengths[doc] > capacity
        for pieces in sequences
        for doc, _, length in pieces
    )
    assert all(
        0 < sum(piece.length for piece in pieces) <= capacity for pieces in sequences
    )
    assigned = [
        (doc, start + i)
        for pieces in sequences
        for doc, start, length in pieces
        for i in range(length)
    ]
    assert sorted(assigned) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]


def test_per_word_tokenisation_matches_full_text_tokenisation(ids_of):
    rng = random.Random(1)
    parts = [
        *" \n\t\r'.é1sA\x1c\x7f  　—😀",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|end",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    encoded = ByteTokenizer(get_tokenizer_path(BYTE_TOKENIZER)).encoder()(
        pa.array(texts).cast(pa.binary())
    )
    assert [
        np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded.to_pylist()
    ] == list(map(ids_of, texts))


def test_bpe_merges_match_tokenizers_library(ids_of):
    texts = [
        f"the{chr(code)}re {chr(code)}{chr(code)}s {chr(code)}" for code in range(0x300)
    ]
    texts += [
        generate_text(1, 500),
        "a" * 5000,
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    encoded = ByteTokenizer(get_tokenizer_path(BYTE_TOKENIZER)).encoder()(
        pa.array(texts).cast(pa.binary())
    )
    assert [
        np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded.to_pylist()
    ] == list(map(ids_of, texts))


def test_pieces_cover_documents_and_sequences_contiguously_with_little_padding(
    spark, corpus, ids_of, sample_texts
):
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        " a" * 2047,
        *[" b" * 1100] * 50,
    ]
    tokens = [np.array([*ids_of(text), 1], ID_TYPE) for text in texts]
    pieces = sequence_packing(
        spark, corpus(documents=documents(spark, list(enumerate(texts))))
    ).collect()

    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == dict(enumerate(map(len, tokens)))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_packs_edge_case_rows_and_pads_unless_length_is_power_of_two(spark, ids_of):
    rows = with_edge_case_rows([])
    docs_df = documents(spark, rows)
    packed_df = pack_documents(
        docs_df,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=7,
        capacity=48,
        group_tokens=100,
    )
    sequences = packed_df.withColumn(
        "padded", padded("ids", pad_id=9, capacity=48)
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for row in sequences:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        pad_length = 0 if len(ids).bit_count() == 1 else 48 - len(ids)
        assert np.frombuffer(row.padded, ID_TYPE).tolist() == ids + [9] * pad_length
        for piece in row.pieces:
            actual[piece.doc_id].update(
                enumerate(ids[piece.offset : piece.offset + piece.length], piece.start)
            )
    for doc_id, text in rows:
        expected[doc_id].update(enumerate([*ids_of(text), 7]))
    assert actual == expected
