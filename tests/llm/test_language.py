"""Test segmentation lattice likelihoods and their use in language identification."""

import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from ledgerloom.llm.jobs import SENTENCEPIECE_MODEL, language_id
from ledgerloom.llm.language import fit_language_model
from ledgerloom.llm.lattice import Lattice, PieceTrie
from ledgerloom.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
)

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab"]
WORDS = [b"a", b"abab", b"aabababa", b"bbb"]
SYLLABLES = {
    "aa": "ka lo mi tu re",
    "bb": "sch ung ei ber zu",
    "cc": "ሀ ለ ሐ መ ሠ",
    "dd": "ཀ ཁ ག ང ཅ",
}


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [i for i, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[i]) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).random((len(PIECES), 2))
    lattice = Lattice(PieceTrie(PIECES), WORDS)
    likelihoods = [
        sum(probabilities[path].prod(axis=0) for path in enumerate_segmentations(word))
        for word in WORDS
    ]
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )

    weights = np.array([1, 2, 3, 4])
    counts = np.zeros(len(PIECES))
    for word, weight, likelihood in zip(WORDS, weights, likelihoods, strict=True):
        for path in enumerate_segmentations(word):
            np.add.at(
                counts, path, weight * math.prod(probabilities[path, 0]) / likelihood[0]
            )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), weights
    ) == pytest.approx(counts)


def reference_log_likelihood(word, piece_log_probs):
    """Compute a word's log-likelihood with the forward algorithm, one position at a time."""
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(0, end - 48), end)
            if word[start:end] in piece_log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + piece_log_probs[word[start:end]] for start in starts]
            )
        )
    return forward[-1]


def test_lattice_scores_long_words_without_truncation():
    rng = np.random.default_rng(2)
    long_word = bytes(rng.choice(list(b"ab"), 10_000).tolist())
    log_probs = np.log(rng.random((len(PIECES), 2)) / 100)
    lattice = Lattice(PieceTrie(PIECES), [long_word, b"ab"])
    piece_log_probs = dict(zip(PIECES, log_probs, strict=True))
    expected = [
        reference_log_likelihood(word, piece_log_probs) for word in (long_word, b"ab")
    ]
    assert lattice.log_likelihoods(log_probs) == pytest.approx(
        np.array(expected), rel=1e-12
    )
    assert lattice.expected_counts(log_probs[:, 0], np.array([1, 0])) @ list(
        map(len, PIECES)
    ) == pytest.approx(10_000)


def test_predictions_match_brute_force_over_full_vocabulary(spark):
    train_rows = [
        (
            n,
            generate_text(n, 40, "ka lo mi tu" if n % 2 else "ka lo mi re"),
            "ab"[n % 2],
        )
        for n in range(10)
    ]
    model = fit_language_model(
        documents(spark, train_rows), get_tokenizer_path(SENTENCEPIECE_MODEL), passes=1
    )
    pieces = {
        piece.encode()
        for piece in Vocabulary.load(get_tokenizer_path(SENTENCEPIECE_MODEL)).pieces
    }
    pieces = sorted(pieces | {bytes([byte]) for byte in range(256)})
    piece_log_probs = dict(zip(pieces, np.log(model.probabilities), strict=True))
    texts = [
        *EDGE_CASE_TEXTS[4:-1],
        *(generate_text(n, 2, "ka lo mi") for n in range(30)),
        generate_text(1, 30, "ka lo mi").replace(" ", ""),
    ]
    for text, pred in (
        documents(spark, list(enumerate(texts)))
        .select("text", model.identify("text"))
        .collect()
    ):
        words = regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
        log_likelihoods = sum(
            reference_log_likelihood(f" {word}".encode(), piece_log_probs)
            for word in words
        )
        posterior = np.exp(log_likelihoods - np.logaddexp.reduce(log_likelihoods))
        assert [pred.score, posterior["ab".index(pred.language)]] == pytest.approx(
            [posterior.max()] * 2, 1e-3
        )


def test_unlabeled_corpus_is_predicted_as_undetermined(spark, corpus):
    result_df = language_id(
        spark, corpus(documents=documents(spark, [(1, "kalo", None), (2, None, None)]))
    )
    assert (
        to_sorted_tuples(result_df.select("lang_pred", "score")) == [("und", 0.0)] * 2
    )


def test_identifies_language_of_held_out_samples(spark, sample_archive):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_archive}/documents.parquet").to_pylist()
    }
    rows = language_id(spark, sample_archive).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_handles_edge_cases_and_does_not_leak_held_out_labels(spark, corpus):
    langs = list(SYLLABLES)
    cases = [
        (n, generate_text(n, 30, SYLLABLES[langs[n % 4]]), langs[n % 4])
        for n in range(60)
    ]
    rows = [
        (n, text, lang if zlib.crc32(b"%d" % n) % 5 else "leaked")
        for n, text, lang in cases
    ]
    mostly_bb_text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 90_000, SYLLABLES['bb'])}"
    edge_cases = [
        (100, None, "und"),
        (101, "", "und"),
        (102, "12 ² 😀 ...\0", "und"),
        (103, "KALO" * 50_000, "aa"),
    ]
    edge_cases += [
        (104, mostly_bb_text, "bb"),
        (None, "schung", "bb"),
        (105, "kalo", "aa"),
        (105, "kalo", "aa"),
    ]
    rows += [
        (doc_id, text, "wordless" if lang == "und" else None)
        for doc_id, text, lang in edge_cases
    ]
    result = language_id(spark, corpus(documents=documents(spark, rows))).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.lang_pred) for row in result
    ) == to_sorted_tuples(case[::2] for case in cases + edge_cases)
    assert all(
        row.score == 0 if row.lang_pred == "und" else row.score > 0.9 for row in result
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    model = fit_language_model(
        docs_df, get_tokenizer_path(SENTENCEPIECE_MODEL), passes=1
    )
    assert tuple(docs_df.select(model.identify("text")).first()[0]) == ("yy", 0.5)
