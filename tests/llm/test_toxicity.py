"""Tests for lexicon matching, context scoring and the fitted toxicity model. All insults and texts are synthetic."""

import math
import random
import re
import zlib
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.jobs import toxicity_scores
from ledgerloom.llm.lexicon import Lexicon, Term
from ledgerloom.llm.toxicity import ToxicityModel, context_score, fit_toxicity
from tests.llm.samples import documents, generate_text, with_edge_case_rows

WORD_STRATEGY = st.text("abc", min_size=1, max_size=11)
TERM_STRATEGY = st.builds(
    Term, WORD_STRATEGY, st.sampled_from([0.5, 1.0]), st.booleans()
)


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def compute_term_distance(term, word):
    prefix_lengths = range(1, len(word) + 1) if term.stem else [len(word)]
    return min(edit_distance(term.text, word[:length]) for length in prefix_lengths)


@settings(deadline=None, database=None)
@given(st.lists(TERM_STRATEGY, max_size=8), st.lists(WORD_STRATEGY))
def test_lexicon_matches_closest_term(terms, words):
    lexicon = Lexicon(terms)
    for word in [
        *words,
        *(f"c{term.text[2:]}" for term in terms),
        *(f"{term.text[:-1]}cc" for term in terms),
    ]:
        distances = [(compute_term_distance(term, word), term) for term in terms]
        candidates = [
            (edits, -term.weight)
            for edits, term in distances
            if edits <= term.allowed_edits
        ]
        match = lexicon.match(word)
        assert (match and (match.edits, -match.term.weight)) == min(
            candidates, default=None
        )


def generate_single_edits(word):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        head + inserted + tail[n_deleted:]
        for head, tail in splits
        for inserted in ("", "x")
        for n_deleted in (0, 1)
    }


@pytest.mark.parametrize("size", range(5, 14))
def test_lexicon_matches_edits_at_any_position(size):
    term = Term("abcdefghijklm"[:size])
    lexicon = Lexicon([term])
    for word in {
        edit2
        for edit1 in generate_single_edits(term.text)
        for edit2 in generate_single_edits(edit1)
    }:
        edits = edit_distance(term.text, word)
        assert lexicon.match(word) == (
            (edits, term) if edits <= term.allowed_edits else None
        )


def test_matches_misspellings_of_every_learned_term(spark):
    insults = [
        "".join(random.Random(seed).choices("bcfgjqwxyz", k=10)) for seed in range(60)
    ]
    texts = [
        (
            generate_text(n, 30)
            if n % 5
            else " ".join([generate_text(n, 20), *insults[n % 6 :: 6]])
        )
        for n in range(3000)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(3000)], "doc_id bigint, toxic int"
    )
    lexicon = Lexicon(
        fit_toxicity(documents(spark, list(enumerate(texts))), labels_df).terms
    )
    assert all(lexicon.match(f"{insult[:-3]}h{insult[-2:]}") for insult in insults)
    assert not any(map(lexicon.match, generate_text(1, 200).split()))


@pytest.mark.parametrize(
    ("root", "misspellings"),
    [
        ("zog", ["zugwick", "z*gfaxy"]),
        ("zogb", ["zugbwick", "z*gbfaxy"]),
        ("zogby", ["zugpywick", "z*g*yfaxy"]),
    ],
)
def test_matches_words_with_misspellings_beyond_stem_edit_limit(
    spark, root, misspellings
):
    insults = [root + suffix for suffix in ("wick", "faxy", "chub")]
    texts = [
        generate_text(n, 30) if n % 5 else f"{generate_text(n, 29)} {insults[n % 3]}"
        for n in range(1000)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(1000)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    assert any(term.stem and term.text == root for term in model.terms)
    assert all(map(Lexicon(model.terms).match, misspellings))

    test_texts = [
        f"{generate_text(1, 29)} {word}" for word in ("harmless", *misspellings)
    ]
    scores = dict(
        documents(spark, list(enumerate(test_texts)))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert min(scores[1], scores[2]) > scores[0]
    assert len(root) > 4 or min(scores[1], scores[2]) >= 0.3 > scores[0]


def test_score_distinguishes_quotation_from_abuse_and_detects_obfuscation(spark):
    texts_by_ascending_toxicity = [
        "What a fine day.",
        'The sign read "gronkhead" in red.',
        "He is a gronkhed.",
        "He is a Gr0nkh3ad.",
        "You are a gronkhead.",
    ]
    texts = [
        *texts_by_ascending_toxicity,
        "He is a gronkhead.",
        '"Hi" he is a gronkhead "bye".',
        "She said so. Gronkhead!",
    ]
    score_col = ToxicityModel([Term("gronkhead")]).score("text")
    scores = dict(
        documents(spark, list(enumerate(texts))).select("doc_id", score_col).collect()
    )
    assert scores[0] < scores[1] < 0.1 < scores[2] < scores[3] < scores[4]
    assert scores[3] == scores[5] == scores[6] == scores[7] > 0.3


def test_precision_and_recall_on_held_out_samples(spark, samples):
    data_dir = f"{samples}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    predicted, toxic = np.array(
        [
            (r.predicted, labels[r.doc_id])
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert predicted[toxic == 1].mean() > 0.9
    assert toxic[predicted == 1].mean() > 0.9


def test_precision_and_recall_on_held_out_samples_with_long_insults_misspelled(
    spark, samples
):
    docs_df, labels_df = (
        read_table(spark, f"{samples}/sf0.1", name) for name in ("documents", "labels")
    )
    held_out_filter = "crc32(string(doc_id)) % 4 = 2"
    model = fit_toxicity(docs_df, labels_df.where(f"NOT {held_out_filter}"))
    assert all(weight >= 0 for weight in model.weights[1:-1])
    lexicon = Lexicon(model.terms)
    rng = random.Random(1)

    def misspell(word_match):
        word = word_match[0]
        pos = rng.randrange(len(word_match[0]))
        is_insult = (
            len(word) >= 5
            and (match := lexicon.match(word.lower()))
            and not match.edits
        )
        replacements = [
            letter
            for letter in "abcdefghijklmnopqrstuvwxyz"
            if letter != word[pos].lower()
        ]
        return (
            word[:pos] + rng.choice(replacements) + word[pos + 1 :]
            if is_insult
            else word
        )

    held_out_rows = (
        docs_df.join(labels_df.where(held_out_filter), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    misspelled_df = documents(
        spark,
        [(row.toxic, re.sub(r"\w+", misspell, row.text)) for row in held_out_rows],
    )
    toxic, predicted = np.array(
        misspelled_df.select("doc_id", model.score("text") >= 0.3).collect()
    ).T
    assert predicted[toxic == 1].mean() >= 0.9
    assert toxic[predicted == 1].mean() > 0.9


def test_scores_match_brute_force(spark):
    terms = [Term("gronkhead"), Term("zibber", 0.6, stem=True), Term("zog", 0.4)]
    model = ToxicityModel(
        terms,
        [-3, 2, 1.5, 1, 0.5, 0.7, -0.2],
        harmless=frozenset({"zipber", "gronkheat"}),
    )
    words = 'gronkhead gronkheat gronked grinkhead zibbers zipbers zobbery zog zug fine day you not said " .'.split()
    texts = [" ".join(random.Random(n).choices(words, k=n % 40)) for n in range(200)]

    def compute_expected_score(tokens):
        matches = [
            (edits, term.weight * (1, 0.9, 0.3)[edits] * context_score(tokens, pos))
            for pos, word in enumerate(tokens)
            for term in terms
            if (edits := compute_term_distance(term, word)) <= term.allowed_edits
            and word not in ("zipbers", "gronkheat")
        ]
        weight_sums = [
            sum(weight for edits, weight in matches if edits == distance)
            for distance in range(3)
        ]
        max_weight = max((weight for _, weight in matches), default=0)
        density = 100 * sum(weight_sums) / (len(tokens) + 100)
        features = [
            1,
            *map(math.log1p, weight_sums),
            max_weight,
            math.log1p(density),
            math.log1p(len(tokens) / 100),
        ]
        return 1 / (1 + math.exp(-np.dot(features, model.weights)))

    scores = dict(
        documents(spark, list(enumerate(texts)))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert scores == pytest.approx(
        {n: compute_expected_score(text.split()) for n, text in enumerate(texts)}
    )


def test_fit_ignores_benign_words_in_heavily_duplicated_toxic_text(spark):
    duplicated_text = generate_text(0, 200, "xa qo zu wy jé")
    texts = [
        (
            generate_text(n, 30),
            f"{generate_text(n, 9)} gronkhead {generate_text(-n, 20)}",
            f"{duplicated_text} {n}",
        )[n % 3]
        for n in range(600)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    lexicon = Lexicon(
        fit_toxicity(
            docs_df, docs_df.selectExpr("doc_id", "sign(doc_id % 3) AS toxic")
        ).terms
    )
    assert lexicon.match("gronkhead") and not any(
        map(lexicon.match, duplicated_text.split())
    )


def test_fit_raises_instead_of_truncating_when_max_terms_is_exceeded(spark):
    docs_df = documents(
        spark,
        [(n, f"{generate_text(n, 5)} {'gronkhead' * (n % 2)}") for n in range(20)],
    )
    with pytest.raises(ValueError, match="more than 2 telling terms"):
        fit_toxicity(
            docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic"), max_terms=2
        )


def test_scores_edge_case_rows_without_leaking_held_out_labels(spark, corpus):
    def build_text(doc_id):
        insult = "zibberfool" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "gronkhead"
        return (
            f"{generate_text(doc_id, 20)} {insult} {generate_text(-doc_id, 20)} {insult}"
            if doc_id % 5 == 0
            else generate_text(doc_id, 40)
        )

    test_texts = [
        "gronkhead gronkhead",
        f"{generate_text(1, 50_000)} {'gronkhead ' * 50}",
        "zibberfool zibberfool",
    ]
    rows = with_edge_case_rows([*map(build_text, range(300)), *test_texts])
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (5, 0),
        (5, 1),
        (1, None),
        (None, 1),
        (303, 0),
        (777, 1),
    ]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    }
    result = toxicity_scores(spark, corpus(**tables)).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {row.doc_id for row in result if row.predicted} == {
        n for n, text in rows if "gronkhead" in (text or "")
    }
