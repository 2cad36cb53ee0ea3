"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
written as Parquet to the cluster's shared directory and read back, so losing an executor only recomputes part
of one stage. Every stage except the last preserves its input columns, regardless of their names, and
empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ledgerloom.llm.corpus import read_table, store, make_temp_column_name
from ledgerloom.llm.jobs import BYTE_TOKENIZER, DOCUMENT_END_ID
from ledgerloom.llm.packing import explode_pieces, pack_documents
from ledgerloom.llm.personal_data import mask_pii
from ledgerloom.llm.quality import evaluate_quality, remove_lines
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.vocabulary import get_tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove boilerplate lines from the rest.

    Null and empty texts are dropped. Very long texts are evaluated in full, and duplicate rows get the same result.
    """
    quality_col = make_temp_column_name("quality")
    valid_docs = evaluate_quality(docs, out=quality_col).where(f"{quality_col}.kept")
    return _replace_text(
        valid_docs, remove_lines("text", f"{quality_col}.removed_lines")
    ).drop(quality_col)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash group.

    Duplicate rows form one group, as do all null and blank texts. Very long texts are fingerprinted in full.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of more than 50 words and duplicate 400-byte substrings.

    The first occurrence, in the document with the smallest id, is kept, and duplicate rows get the same result.
    Documents that lose all their words are dropped. Null and empty texts are unchanged; very long texts are
    scanned in full.
    """
    repeats_col = make_temp_column_name("repeats")
    deduplicated = remove_repeats(
        docs, window=400, passage_words=51, keep_first=True, out=repeats_col
    )
    remaining_text = col(f"{repeats_col}.text")
    became_blank = col("text").rlike(r"\S") & ~remaining_text.rlike(r"\S")
    return _replace_text(
        deduplicated.where(~became_blank.eqNullSafe(True)), remaining_text
    ).drop(repeats_col)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and secrets with placeholders such as ``[EMAIL]`` and ``[SECRET]``.

    All rows are kept, including duplicates. Null and empty texts are unchanged; very long texts are scanned in full.
    """
    return _replace_text(docs, mask_pii("text"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences and return the pieces with their ids.

    A null or empty text yields only the end-of-document token, and a very long text spans multiple sequences.
    """
    return explode_pieces(
        pack_documents(
            docs,
            get_tokenizer_path(BYTE_TOKENIZER),
            end_id=DOCUMENT_END_ID,
            capacity=2048,
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace non-null ``text`` values and recompute ``n_chars`` if that column exists."""
    updated_docs = docs.withColumn("text", when(col("text").isNotNull(), new_text))
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
