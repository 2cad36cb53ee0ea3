"""Per-stage and end-to-end tests for the corpus pipeline. The email address and secret token are fake."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.jobs import BYTE_TOKENIZER
from ledgerloom.llm.vocabulary import ID_TYPE, get_tokenizer_path
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    generate_text,
    to_sorted_tuples,
)


def test_pipeline_applies_every_stage(spark, corpus):
    clean_text = generate_text(1, 3000)
    passage = generate_text(2, 100)
    rows = [
        (1, clean_text),
        (2, clean_text.replace("k", "K")),
        (3, "too short"),
        (4, "again and " * 50),
        (5, None),
    ]
    rows += [
        (6, f"{generate_text(6, 200)} <{passage}>"),
        (7, f"[{passage}] {generate_text(7, 200)}"),
    ]
    rows += [
        (8, f"{generate_text(8, 40)} me@example.org"),
        (9, f'{generate_text(9, 40)} token = "0f3a9c71be54d2860f3a9c71"'),
    ]
    short_passage = " ".join(map("".join, product("abcdefghijklmnopq", "xyz")))
    rows += [
        (30, f"{generate_text(30, 200)} {short_passage}"),
        (31, f"{generate_text(31, 200)} {short_passage}"),
        (32, short_passage),
    ]
    rows += [(n, f"{generate_text(n, 40)}\nShare this page") for n in range(10, 22)]
    expected = {
        1: clean_text,
        6: f"{generate_text(6, 200)} <{passage}>",
        7: f"[] {generate_text(7, 200)}",
        8: f"{generate_text(8, 40)} [EMAIL]",
    }
    expected |= {
        9: f'{generate_text(9, 40)} token = "[SECRET]"',
        30: f"{generate_text(30, 200)} {short_passage}",
        31: f"{generate_text(31, 200)} ",
    }
    expected |= {n: generate_text(n, 40) for n in range(10, 22)}

    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, corpus(documents=documents(spark, rows)))
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert (
        corpus_pipeline.run(spark, corpus(documents=documents(spark, []))).collect()
        == []
    )


LONG = generate_text(1, 30_000)
TWICE = generate_text(2, 100)
EDGE_CASE_ROWS = [
    (None, LONG, None, None),
    (1, None, None, None),
    (2, ""),
    (3, TWICE),
    (3, TWICE),
]
EXPECTED_EDGE_CASE_ROWS = {
    "quality_rules": [(None, LONG), (3, TWICE), (3, TWICE)],
    "simhash_near_dedup": [(None, LONG), (1, None), (3, TWICE)],
    "suffix_array_dedup": [(None, LONG), (1, None), (2, ""), (3, TWICE), (3, TWICE)],
    "personal_data": [row[:2] for row in EDGE_CASE_ROWS],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_handles_edge_case_rows(spark, name, stage):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        EXPECTED_EDGE_CASE_ROWS[name]
    )
    assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
    assert all(list(row[5:]) == docs_df.columns[5:] for row in rows)


def test_packing_stage_handles_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    token_counts = Counter()
    for piece in corpus_pipeline.pack_into_sequences(
        spark, with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), ""
    ).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == sum(
        (
            Counter({row[0]: len(tokenizer.encode(row[1] or "")) + 1})
            for row in EDGE_CASE_ROWS
        ),
        Counter(),
    )


def test_sample_documents_share_no_51_grams_after_passage_deduplication(
    spark, sample_archive
):
    def count_shared_ngrams(df):
        word_lists = (row.text.split() for row in df.collect())
        doc_freqs = Counter(
            ngram_hash
            for words in word_lists
            for ngram_hash in {
                hash(tuple(words[i : i + 51])) for i in range(len(words) - 50)
            }
        )
        return sum(count > 1 for count in doc_freqs.values())

    docs_df = read_table(spark, sample_archive, "documents")
    assert (
        count_shared_ngrams(docs_df) > 1000
        and count_shared_ngrams(
            corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
        )
        == 0
    )
