"""Test term-at-a-time retrieval with accumulator pruning and its use in ranked search."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.accumulators import ScoreAccumulators, PostingList
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.jobs import ranked_search
from ledgerloom.llm.lexical_search import index_documents, rank_documents
from ledgerloom.llm.statements import RANKED_SEARCH
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_sql,
    documents,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
TERM_STRATEGY = st.tuples(
    st.integers(1, 30),
    st.dictionaries(st.integers(0, 29), st.integers(0, 4), min_size=1),
)


def postings(impacts):
    return PostingList(
        *map(np.array, zip(*sorted(impacts.items()), strict=True)),
        max(impacts.values()),
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(TERM_STRATEGY, max_size=8), max_size=3), st.integers(1, 5))
def test_candidates_include_top_k_and_ties_with_exact_scores(queries, k):
    accumulators = ScoreAccumulators(30)
    for terms in queries:
        exact = sum(
            (
                Counter({doc: weight * impact for doc, impact in impacts.items()})
                for weight, impacts in terms
            ),
            Counter(),
        )
        actual = dict(
            zip(
                *accumulators.contenders(
                    [(w, postings(impacts)) for w, impacts in terms], k
                ),
                strict=True,
            )
        )
        threshold = min((score for _, score in exact.most_common(k)), default=0)
        assert actual.items() <= exact.items()
        assert actual.keys() >= {
            doc for doc, score in exact.items() if score >= threshold
        }


def test_common_term_updates_candidates_without_creating_accumulators():
    rare = postings({3: 9, 500: 8, 900: 1})
    common = postings(dict.fromkeys(range(1000), 2))
    doc_ids, scores = ScoreAccumulators(1000).contenders([(10, rare), (1, common)], 2)
    assert (doc_ids.tolist(), scores.tolist()) == ([3, 500], [92, 82])


def test_scores_match_hand_computed_values(spark):
    index = index_documents(
        documents(spark, [(1, "Cat cat-dog"), (2, "dog"), (3, "ÄB"), (4, "...")])
    )
    queries_df = spark.createDataFrame(
        [(7, "CAT, cat! äb")], "query_id bigint, text string"
    )
    # Three documents contain five terms in total. The IDF weight is floor(1000 ln(8 / 3)), and the
    # length normalization factor m is 50 + 450 div 5.
    assert to_sorted_tuples(rank_documents(index, queries_df, 5)) == [
        (7, 1, 1, 980 * (2 * 10**9 // (2000 + 20 * 140)))
    ]


def test_report_matches_sql_on_samples(spark, sample_archive):
    expected = run_sql(sample_archive, RANKED_SEARCH)
    assert (
        len(expected) > 1000
        and to_sorted_tuples(ranked_search(spark, sample_archive)) == expected
    )


def test_edge_cases_and_ties_match_sql_regardless_of_partitioning(
    spark, finely_cut, corpus
):
    rng = random.Random(1)
    texts = [
        f"everywhere {generate_text(n, rng.randrange(30), 'a B é')}" for n in range(200)
    ]
    texts += ["everywhere copy"] * 120 + [f"{generate_text(1, 100_000)} needle"]
    queries = [
        *EDGE_CASE_TEXTS,
        "copy",
        "everywhere",
        "NEEDLE",
        "unheard",
        generate_text(1004, 9),
        generate_text(9001, 9),
        generate_text(1, 3000),
    ]
    queries = [
        *enumerate(queries + [generate_text(n, 6, "A b É é") for n in range(20)]),
        (1, "aa"),
        (1, "aa bb"),
        (None, "ab"),
    ]
    docs_df = documents(spark, [*with_edge_case_rows(texts), (None, "everywhere copy")])
    data_dir = corpus(
        documents=docs_df, benchmark=spark.createDataFrame(queries, BENCHMARK_SCHEMA)
    )
    expected = run_sql(data_dir, RANKED_SEARCH)
    assert to_sorted_tuples(ranked_search(spark, data_dir)) == expected

    index = index_documents(
        read_table(finely_cut, data_dir, "documents"), segment_bytes=2000
    )
    queries_df = read_table(finely_cut, data_dir, "benchmark")
    size_limits = {"shard_postings": 500, "block_terms": 600}
    assert (
        to_sorted_tuples(
            rank_documents(index, queries_df, 50, id_column="item_id", **size_limits)
        )
        == expected
    )


def test_corpus_without_terms_returns_no_results(spark, corpus):
    docs_df = documents(spark, [(1, None), (2, " ")])
    queries_df = spark.createDataFrame([(1, "a")], BENCHMARK_SCHEMA)
    assert (
        ranked_search(spark, corpus(documents=docs_df, benchmark=queries_df)).collect()
        == []
    )
