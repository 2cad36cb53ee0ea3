"""Test byte-level BPE with forced boundaries against the tokenizers library. Non-sample texts are synthetic."""

import json
import random
import tracemalloc
from hashlib import sha256
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.byte_pairs import BpeModel, BpeEncoder
from ledgerloom.llm.jobs import BYTE_TOKENIZER, byte_pair_round_trip
from ledgerloom.llm.vocabulary import get_tokenizer_path
from tests.llm.samples import (
    documents,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    return BpeModel.load(get_tokenizer_path(BYTE_TOKENIZER))


def assert_same_token_ids(tokenizer, library, texts, **encoder_options):
    expected = [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = BpeEncoder(tokenizer, **encoder_options)(
        pa.array(texts).cast(pa.binary())
    ).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected, strict=True)
        if ids != expected_ids
    ] == []


@pytest.mark.parametrize("part_bytes", [500, 1 << 20])
def test_encodes_whitespace_apostrophes_and_added_tokens_in_any_order(
    tokenizer, library, part_bytes
):
    rng = random.Random(1)
    parts = [
        *" \n\t\r''.é1sltrevmdA\x1c\x7f\x85\xa0　—😀",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|end",
        "oftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    assert_same_token_ids(
        tokenizer, library, [*texts, "".join(texts)], part_bytes=part_bytes
    )


def test_peak_memory_does_not_scale_with_text_length(tokenizer):
    encode = BpeEncoder(tokenizer, part_bytes=1 << 17)
    peaks = []
    for copies in (1, 16):
        texts = pa.array([(generate_text(1, 30_000) * copies).encode()])
        tracemalloc.start()
        encode(texts)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_pretokenization_matches_library_across_unicode(tokenizer, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    assert_same_token_ids(
        tokenizer,
        library,
        [
            "".join(f"{chr(code)}'s" for code in batch)
            for batch in batched(code_points, 500)
        ],
    )


def test_fragments_of_any_length_merge_leftmost_first(tokenizer, library):
    repeated_texts = [
        (unit * size)[:size]
        for unit in ("a", "=", " ", "ha", "0", "inthe")
        for size in range(1, 140)
    ]
    assert_same_token_ids(
        tokenizer,
        library,
        [*repeated_texts, "a" * 30_001, generate_text(1, 5000).replace(" ", "")],
    )
    assert_same_token_ids(tokenizer, library, ["", ""])


def test_splits_words_at_byte_pairs_absent_from_all_tokens(tokenizer, library):
    tokens = tokenizer.tokens.to_pylist()
    word = b"thequickzqjfox"
    boundaries = (
        BpeEncoder(tokenizer)
        .boundaries(np.frombuffer(word, np.uint8), np.array([0, len(word)]))
        .tolist()
    )
    forced = [
        pos
        for pos, pair in enumerate(pairwise(word), 1)
        if not any(bytes(pair) in token for token in tokens)
    ]
    assert forced and boundaries == [0, *forced, len(word)]
    assert_same_token_ids(tokenizer, library, [word.decode()])


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(9))]
        for _ in range(3000)
    ]
    id_lists += [[50256, 13], [library.token_to_id(token) for token in "íłĢ"]]
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -1, 0]]), "row int, ids array<int>"
    )
    decoded = [
        text
        for _, text in sorted(ids_df.select("row", tokenizer.decode("ids")).collect())
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "!",
    ]


def test_report_matches_library_on_samples_and_edge_cases(
    spark, corpus, library, sample_texts
):
    rows = with_edge_case_rows([*sample_texts, generate_text(1, 350_000)])

    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in hash_inputs),
        )

    report_df = byte_pair_round_trip(spark, corpus(documents=documents(spark, rows)))
    assert to_sorted_tuples(report_df) == to_sorted_tuples(
        build_expected_row(*row) for row in rows
    )


def test_load_ignores_truncation_and_rejects_normalizer(tmp_path, library):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config | {"truncation": {"max_length": 2}}))
    assert_same_token_ids(BpeModel.load(str(path)), library, [generate_text(1, 10)])
    path.write_text(json.dumps(config | {"normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError, match="takes text as it is"):
        BpeModel.load(str(path))
