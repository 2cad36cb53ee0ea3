"""Tests for suffix arrays and suffix-array-based substring deduplication."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.jobs import suffix_array_dedup
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.suffix_arrays import (
    Shard,
    WordShard,
    compute_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)

BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"a" * 30, b"\xff"]), max_size=25
).map(b"".join)


@settings(deadline=None, database=None)
@given(
    st.lists(BYTES_STRATEGY | st.binary(max_size=300), min_size=1, max_size=5),
    st.integers(1, 70),
)
def test_byte_suffix_and_lcp_arrays_match_brute_force(chunks, max_lcp):
    shard = Shard(chunks)
    suffixes = [chunk[i:] for chunk in chunks for i in range(len(chunk) + 1)]
    suffix_array = build_suffix_array(shard)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in pairwise(sorted(suffixes))
    ]
    assert compute_lcp_array(shard, suffix_array, max_lcp).tolist() == [0, *expected]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é \n", max_size=150).map(str.encode), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_word_suffix_and_lcp_arrays_match_brute_force(chunks, max_lcp):
    shard = WordShard(chunks)
    suffixes = [
        words[i:] for words in map(bytes.split, chunks) for i in range(len(words) + 1)
    ]
    suffix_array = build_suffix_array(shard)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in pairwise(sorted(suffixes))
    ]
    assert compute_lcp_array(shard, suffix_array, max_lcp).tolist() == [0, *expected]


def test_merge_deduplicates_windows_and_flags_all_occurrences():
    windows = np.array([b"a\0", b"ca", b"a ", b"ca", b"zz", b"a\0", b"bb"], "S2")
    is_duplicate = np.zeros(len(windows), bool)
    merged = merge_sorted(
        windows, map(np.array, ([0, 1], [2, 3, 4], [5, 6])), is_duplicate
    )
    assert windows[merged].tobytes() == b"a\0a bbcazz"
    assert np.flatnonzero(is_duplicate).tolist() == [0, 1, 3, 5]


def test_report_matches_brute_force_on_samples_and_edge_cases(
    spark, corpus, sample_texts
):
    at_threshold, below_threshold, split_text = (
        generate_text(seed, 200, "a b c d e f g") for seed in (1, 2, 3)
    )
    long_text = generate_text(4, 90_000)
    texts = [
        *sample_texts[:300],
        f"<{at_threshold[:400]}>",
        f"[{at_threshold[:400]}]",
        f"<{below_threshold[:399]}>",
        f"[{below_threshold[:399]}]",
        split_text[:250],
        split_text[250:500],
        split_text,
        "x" * 400,
        "y" * 401,
        "z" * 20_000,
        ("0123456789" * 50)[:410],
        long_text,
        long_text.encode()[(1 << 19) - 300 : (1 << 19) + 300].decode(errors="ignore"),
    ]
    rows = with_edge_case_rows(texts)
    report_df = suffix_array_dedup(spark, corpus(documents=documents(spark, rows)))
    assert to_sorted_tuples(report_df) == to_sorted_tuples(
        brute_force.repeat_report(rows)
    )


@pytest.mark.parametrize(("window", "runs_per_merge"), [(3, 64), (48, 4)])
def test_spans_match_brute_force_with_small_shards_and_skewed_anchors(
    spark, window, runs_per_merge
):
    rng = random.Random(window)
    shared_text = generate_text(0, 9)
    texts = [
        f"{generate_text(2 * n, 6)}{shared_text[rng.randrange(12) :]}{generate_text(2 * n + 1, 6)}"
        for n in range(1, 40)
    ]
    texts += [generate_text(100, 30)] * 20
    docs_df = documents(spark, list(enumerate(texts)))
    result_df = remove_repeats(
        docs_df, window=window, shard_bytes=200, runs_per_merge=runs_per_merge
    )
    spans = dict(result_df.select("doc_id", "repeats.spans").collect())
    for doc_id, mask in enumerate(
        brute_force.covered_bytes([text.encode() for text in texts], window)
    ):
        boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
        assert [boundary for span in spans[doc_id] for boundary in span] == boundaries


def test_removes_repeated_passage_of_51_short_words_but_not_50(spark):
    below_threshold, at_threshold = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in (("a", 50), ("b", 51))
    )
    whitespace_variant = at_threshold.replace(" ", "\n\t")
    texts = [
        f"one {below_threshold} two",
        f"three {below_threshold} four",
        f"five {at_threshold} six",
        f"seven {whitespace_variant} eight",
    ]
    result_df = remove_repeats(
        documents(spark, list(enumerate(texts))), window=400, passage_words=51
    )
    expected = [*texts[:2], "five  six", "seven  eight"]
    assert to_sorted_tuples(
        result_df.select("doc_id", "repeats.spans", "repeats.text")
    ) == [(n, [], expected[n]) for n in range(4)]


@pytest.mark.parametrize("keep_first", [False, True])
def test_byte_and_word_deduplication_respect_keep_first_across_small_shards(
    spark, keep_first
):
    rng = random.Random(1)
    shared_words = generate_text(0, 40).split()
    texts = [
        " ".join(
            [
                generate_text(n, 5),
                *shared_words[rng.randrange(20) : rng.randrange(20, 41)],
            ]
        )
        for n in range(1, 40)
    ]
    texts += [generate_text(100, 30)] * 20 + [
        generate_text(101, 700, "a b"),
        "la " * 300,
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, [(7 * (n - 20), text) for n, text in enumerate(texts)])
    result_df = remove_repeats(
        docs_df,
        window=90,
        passage_words=6,
        keep_first=keep_first,
        shard_bytes=600,
        runs_per_merge=6,
    )
    rows = result_df.orderBy("doc_id").select("repeats.*").collect()
    encoded_texts = [text.encode() for text in texts]
    for field, window, symbol_pattern in (
        ("spans", 90, b"."),
        ("passages", 6, rb"\S+"),
    ):
        expected = brute_force.repeated_runs(
            encoded_texts, window, symbol_pattern, keep_first
        )
        assert [list(map(list, row[field])) for row in rows] == list(expected)


def test_drops_partially_removed_utf8_characters_and_preserves_other_columns(spark):
    # The characters before the repeated digits share their last UTF-8 byte; those after share their first.
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "aé12345678äb"), (2, "cĩ12345678öd"), (3, None)])
    )
    result_df = remove_repeats(docs_df, window=8)
    assert result_df.columns == docs_df.columns
    assert to_sorted_tuples(result_df.drop("repeats")) == to_sorted_tuples(
        docs_df.drop("repeats")
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "repeats.kept", "repeats.text")
    ) == [
        (1, b"a\xc3\xa4b", "ab"),
        (2, b"c\xc4\xb6d", "cd"),
        (3, b"", ""),
    ]
