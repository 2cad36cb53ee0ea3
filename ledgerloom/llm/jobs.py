"""Report jobs that each apply one operator to a full corpus table.

A corpus is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text). Reports contain digests instead of texts and token ids, so two runs can be compared without
transferring the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, size

from ledgerloom.functions.sql import literal, project
from ledgerloom.llm.byte_pairs import BpeModel
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.hard_negatives import mine_hard_negatives, build_summary_index
from ledgerloom.llm.language import fit_language_model
from ledgerloom.llm.lexical_search import index_documents, rank_documents
from ledgerloom.llm.neighbours import build_index, search_index
from ledgerloom.llm.packing import explode_pieces, pack_documents
from ledgerloom.llm.personal_data import find_pii
from ledgerloom.llm.quality import COUNT_FIELDS, evaluate_quality
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.sentence_pieces import SentencePieceTokenizer
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.toxicity import fit_toxicity
from ledgerloom.llm.vocabulary import ID_BYTES, get_tokenizer_path
from ledgerloom.llm.warc import (
    chunk_pages,
    describe_records,
    read_archives,
    write_archives,
)
from ledgerloom.storage import new_shared_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
DOCUMENT_END_ID = 1

_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings; report each document's removed bytes and a digest of the rest.

    The last two columns describe repeated passages of more than 50 words, which may be shorter than 400 bytes.
    """
    span_bytes_sql = (
        "aggregate(repeats.{}, 0L, (total, span) -> total + span.end - span.start)"
    )
    return project(
        remove_repeats(
            read_table(spark, data_dir, "documents"), window=400, passage_words=51
        ),
        "doc_id",
        n_bytes="cast(coalesce(octet_length(text), 0) AS bigint)",
        n_removed=span_bytes_sql.format("spans"),
        n_spans="cast(size(repeats.spans) AS bigint)",
        kept_sha256="sha2(repeats.kept, 256)",
        n_repeated_passages="cast(size(repeats.passages) AS bigint)",
        repeated_passage_bytes=span_bytes_sql.format("passages"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return project(
        groups_df,
        doc_id="id",
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
        component_id="leader_id",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"), 20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of the email, IP, card and phone spans."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = docs.select("doc_id", find_pii("text").alias("found"))
    counted_spans_sql = f"filter(found, span -> span.kind IN ({', '.join(map(literal, _COUNTED_PII_TYPES))}))"
    span_list_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    span_count_sql = "cast(size(filter(found, span -> span.kind = {})) AS bigint)"
    return project(
        pii_df,
        "doc_id",
        **{
            f"n_{pii_type}": span_count_sql.format(literal(pii_type))
            for pii_type in _COUNTED_PII_TYPES
        },
        base_sha256=f"sha2({span_list_sql.format(counted_spans_sql)}, 256)",
        spans=span_list_sql.format("found"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, read them back and report each record's metadata."""
    chunks = chunk_pages(read_table(spark, data_dir, "pages"))
    files = write_archives(
        chunks, out_dir or new_shared_path(spark, "warc"), min_revisit_bytes=100
    )
    records_df = describe_records(read_archives(files, with_data=False))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_id(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the 20% marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_language_model(
        docs.where(~held_out), get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("verdict")
    )
    return project(
        predictions_df,
        "doc_id",
        "held_out",
        lang_pred="verdict.language",
        score="verdict.score",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and report the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return explode_pieces(
        pack_documents(docs, tokenizer_path, end_id=DOCUMENT_END_ID, capacity=2048)
    ).drop("ids")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol, repetition and boilerplate line counts, and whether it is kept."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    removed_line_count = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return quality_df.select(
        "doc_id", *COUNT_FIELDS, "base_failed", "kept", removed_line_count, "depleted"
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with BOS and EOS tokens, decode it, and report digests of the ids and decoded text."""
    tokenizer = SentencePieceTokenizer(
        get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return project(
        encoded_df.withColumn("decoded", tokenizer.decode("ids")),
        "doc_id",
        n_tokens=f"length(ids) DIV {ID_BYTES}",
        ids_sha256="sha2(ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, decode it, and report digests of the ids and decoded text."""
    tokenizer = BpeModel.load(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.round_trip("text").alias("both")
    )
    return project(
        encoded_df.select("doc_id", "both.*"),
        "doc_id",
        n_tokens="cast(size(ids) AS bigint)",
        ids_sha256="sha2(array_join(cast(ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 50, mine three hard negatives for each of its top five positives.

    Label noise is injected to test robustness: rows whose id is divisible by 7 get the next label, modulo 10.
    """
    noisy_label = expr("if(vec_id % 7 = 0, (bigint(label) + 1) % 10, label)")
    index = build_summary_index(
        read_table(spark, data_dir, "embeddings").withColumn("label", noisy_label),
        scale=256,
    )
    return mine_hard_negatives(
        index, col("id") % 50 == 0, positives=5, negatives=3, band_percent=(50, 95)
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 50 documents by BM25 for each benchmark item, to detect benchmark contamination."""
    index = index_documents(read_table(spark, data_dir, "documents"))
    ranked_df = rank_documents(
        index, read_table(spark, data_dir, "benchmark"), 50, id_column="item_id"
    )
    return ranked_df.withColumnRenamed("query_id", "item_id")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document's id hashes to the given deterministic fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
