"""Test the output schema of every corpus report on an empty corpus."""

import pytest

from ledgerloom.llm import jobs
from tests.llm.samples import DOCUMENT_SCHEMA

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
OUTPUT_SCHEMAS = {
    jobs.suffix_array_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
    "n_repeated_passages bigint, repeated_passage_bytes bigint",
    jobs.simhash_near_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    jobs.warc_round_trip: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint",
    jobs.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.sequence_packing: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
    jobs.quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, n_removed_lines bigint, depleted boolean",
    jobs.sentence_piece_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.byte_pair_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.hard_negatives: "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
    "negative_score bigint",
    jobs.ranked_search: "item_id bigint, rank int, doc_id bigint, score bigint",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", OUTPUT_SCHEMAS)
def test_empty_corpus_returns_no_rows_with_expected_schema(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)) == OUTPUT_SCHEMAS[job]
    assert result_df.collect() == []


@pytest.mark.parametrize("job", [jobs.personal_data_spans, jobs.quality_rules])
def test_sql_operator_plans_have_no_python_execution(spark, empty_corpus, capsys, job):
    job(spark, empty_corpus).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
