"""Tests for per-document and cross-document quality rules."""

import re

from pyspark.sql.functions import collect_list, expr, size

from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.jobs import quality_rules
from ledgerloom.llm.quality import (
    COUNT_FIELDS,
    evaluate_quality,
    compute_text_counts,
    remove_lines,
)
from tests.llm import brute_force
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)


def test_text_counts_match_brute_force_on_samples_and_edge_cases(
    spark, corpus, sample_texts
):
    at_threshold, above_threshold = (
        f"a b c d e {generate_text(1, n_words)} a b c d e" for n_words in (40, 39)
    )
    texts = [
        *sample_texts,
        "x " * 6,
        "#*$%&|<> a\n a\na\na\n \n \r\n\r",
        at_threshold,
        above_threshold,
    ]
    rows = with_edge_case_rows([*texts, f"{generate_text(2, 60_000)}\n" * 2])
    report = quality_rules(spark, corpus(documents=documents(spark, rows))).collect()
    actual = [
        (row.doc_id, *(row[name] for name in COUNT_FIELDS), row.base_failed)
        for row in report
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *brute_force.text_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in report)
    assert sum(row.depleted for row in report) < 0.01 * len(report)


def test_line_removal_and_quality_flags_match_brute_force_on_samples(spark, samples):
    rows = (
        read_table(spark, f"{samples}/sf0.1", "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    expected = to_sorted_tuples(brute_force.line_removal_report(rows))
    report_df = quality_rules(spark, f"{samples}/sf0.1").select(
        "doc_id", "n_removed_lines", "depleted", "kept"
    )
    assert (
        sum(n_removed > 0 for _, n_removed, _, _ in expected) > 100
        and to_sorted_tuples(report_df) == expected
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(400_000).selectExpr("md5(string(id)) AS word")
    buckets_df = words_df.groupBy(expr("hash(word, 'b', 'c', 'd', 'e')")).agg(
        collect_list("word").alias("words")
    )
    ngram, colliding_ngram = (
        f"{word} b c d e" for word in buckets_df.where("size(words) = 2").first().words
    )
    docs_df = documents(
        spark,
        [
            (1, f"{ngram} x {colliding_ngram}"),
            (2, f"{ngram} x {colliding_ngram} y {ngram}"),
        ],
    )
    assert to_sorted_tuples(
        docs_df.select("doc_id", compute_text_counts("text")["n_repeat_words"])
    ) == [(1, 0), (2, 10)]


def test_removes_lines_only_above_per_host_distinct_text_threshold(spark):
    notice = "all rights reserved by the made-up publisher since the year 1999 and for ever after"
    variants = [
        notice,
        notice.upper(),
        f"  {notice.replace(' ', '\t ')}\r",
        notice.replace("1999", "2024"),
    ]
    rows = [
        (n, f"{generate_text(n, 30)}\n\n{line}\nend{'!' * n}", "xx", "busy")
        for n, line in enumerate(variants)
    ]
    rows += [(4, f"{notice}\nhello", "xx", "busy")]
    rows += [
        (10 + n, f"{notice}\n{generate_text(10 + n, 30)}", "xx", "at the limit")
        for n in range(3)
    ]
    rows += [
        (20 + n // 2, f"{notice}\n{generate_text(20, 30)}", "xx", "copies")
        for n in range(8)
    ]
    rows += [
        (None, f"{notice}\n{generate_text(30 + n, 30)}", None, None) for n in range(4)
    ]
    rows += [(40, None, None, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    evaluated_df = evaluate_quality(docs_df, max_line_documents=3)
    assert to_sorted_tuples(evaluated_df.drop("quality")) == to_sorted_tuples(
        docs_df.drop("quality")
    )

    expected = [
        (n, f"{generate_text(n, 30)}\n\nend{'!' * n}", 1, True) for n in range(4)
    ] + [(4, "hello", 1, False)]
    expected += [
        (doc_id, text, 0, True)
        for doc_id, text, _, host in rows
        if host in ("at the limit", "copies")
    ]
    expected += [(None, generate_text(30 + n, 30), 1, True) for n in range(4)] + [
        (40, None, 0, False)
    ]
    cleaned_text = remove_lines("text", "quality.removed_lines")
    result_df = evaluated_df.select(
        "doc_id", cleaned_text, size("quality.removed_lines"), "quality.kept"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_keeps_lines_that_are_rare_relative_to_host_size(spark):
    rows = [
        (n, generate_text(n, 20) + "\nshared" * (n < 4) + "\ncommon" * (n < 5))
        for n in range(20)
    ]
    evaluated_df = evaluate_quality(
        documents(spark, rows), max_line_documents=2, max_line_share=0.2
    )
    assert evaluated_df.where("doc_id = 0").first().quality.removed_lines == [2]


def test_removes_high_frequency_footer_regardless_of_host_size(spark):
    footer = generate_text(1, 30)
    footer_at_threshold = generate_text(2, 30)
    rows = [(n, f"{generate_text(10 + n, 3)}\n{footer}") for n in range(101)]
    rows += [
        (n, f"{generate_text(10 + n, 3)}\n{footer_at_threshold}")
        for n in range(101, 201)
    ]
    rows += [(n, generate_text(10 + n, 10)) for n in range(201, 20_200)]
    evaluated_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "quality.*"
    )
    affected_df = evaluated_df.where("size(removed_lines) > 0 OR NOT kept").select(
        "doc_id", "removed_lines", "depleted", "kept"
    )
    assert to_sorted_tuples(affected_df) == to_sorted_tuples(
        (n, [1], True, False) for n in range(101)
    )


def test_report_does_not_shuffle_text_column(spark, sample_archive, capsys):
    quality_rules(spark, sample_archive).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
