"""Exact BM25 ranking of all documents for a set of queries, using integer scores.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.

The inverted index is partitioned by document. Each task indexes its own texts one *segment* at a time, so
indexing needs no shuffle, and even a term that occurs in every document takes one short row per segment. A search
filters the index to the query terms, sums their document frequencies across the corpus, and assigns whole segments
to shards. Each shard is scored term-at-a-time (:mod:`ledgerloom.llm.accumulators`), and the top hits are merged.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.sql import project
from ledgerloom.llm.accumulators import ScoreAccumulators, PostingList
from ledgerloom.llm.batches import (
    build_binary_array,
    batch_by_weight,
    flatten_binary_array,
    iter_rows,
    mark_run_starts,
)
from ledgerloom.llm.corpus import quoted, store, encode_utf8
from ledgerloom.llm.tiles import assign_buckets, search_in_tiles
from ledgerloom.operators.dedupe import top_per_key
from ledgerloom.operators.joins import filter_by_keys

# ``postings`` holds pairs of 32-bit integers: the document's index within the segment and its term frequency.
# Each segment also has a metadata row with a null term, holding its documents' ``ids`` and ``lengths`` in terms.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "postings": pa.binary(),
        "ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
    }
)

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
_POSTING_BYTES = 8
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Lowercases A-Z and maps separator bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Approximate memory overhead per document, excluding its text.
_DOCUMENT_BYTES = 100


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (``k1``) and document length normalisation (``b``).

    For ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has the weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. Its impact on a document of ``n`` terms with term frequency ``tf`` is
    ``10^9 tf div (1000 tf + k1_tenths m)``, where ``m = 100 - b_percent + b_percent n N div L``.
    """

    k1_tenths: int = 20
    b_percent: int = 50


def index_documents(
    docs: DataFrame,
    *,
    segment_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a materialised inverted index (``INDEX_SCHEMA``) that can be written and read like any table.

    Every row is a document, including duplicates and rows with a null id. Null and empty texts have no terms and
    are excluded from statistics. A text larger than ``segment_bytes`` gets its own segment. Other columns are ignored.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = batch_by_weight(
            iter_rows(batches), lambda row: len(row[1]) + _DOCUMENT_BYTES, segment_bytes
        )
        for segment_id, rows in zip(
            count(TaskContext.get().partitionId() << 32), segments, strict=False
        ):
            yield from _build_segment(segment_id, *zip(*rows, strict=True))

    texts = docs.select(
        col(quoted(id_column)).cast("bigint"),
        encode_utf8(make_valid_utf8(quoted(text_column))),
    )
    return store(
        texts.toDF("id", "text").mapInArrow(
            index_partition, from_arrow_schema(INDEX_SCHEMA)
        )
    )


def rank_documents(
    index: DataFrame,
    queries: DataFrame,
    top: int,
    *,
    bm25: Bm25 = Bm25(),
    shard_postings: int = 2_000_000,
    block_terms: int = 200_000,
    id_column: str = "query_id",
    text_column: str = "text",
) -> DataFrame:
    """Return up to ``top`` documents with a positive score per query, as (query_id, rank, doc_id, score).

    The score is the sum of weight times impact over all distinct query terms, with no limit on their number. Ties
    are broken by ascending id, nulls last. Rows that share a query id, including null, form one query with all their
    terms. A query without terms returns no rows. ``shard_postings`` and ``block_terms`` limit task size and do not
    affect the results.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    doc_lengths = (
        index.where("term IS NULL")
        .select(explode("lengths").alias("length"))
        .where("length > 0")
    )
    num_docs, total_terms = doc_lengths.agg(F.count("*"), F.sum("length")).first()

    query_terms = store(_extract_query_terms(queries, id_column, text_column))
    num_blocks = max(1, math.ceil(query_terms.count() / block_terms))
    query_terms = assign_buckets(query_terms, "block", "query_id", num_blocks)
    posting_lists = store(
        filter_by_keys(index, store(query_terms.select("term").distinct()))
    )
    doc_freqs = store(
        posting_lists.groupBy("term").agg(
            expr(f"sum(length(postings) DIV {_POSTING_BYTES}) AS holders")
        )
    )

    idf_sql = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * holders + 1)))"
    weighted_terms = store(
        project(query_terms.join(doc_freqs, "term"), "*", weight=idf_sql).where(
            "weight > 0"
        )
    )
    terms_by_doc_freq = sort_array(collect_list(struct("holders", "term", "weight")))
    query_plans = weighted_terms.groupBy("block", "query_id").agg(
        terms_by_doc_freq.alias("terms")
    )

    term_blocks = store(weighted_terms.select("term", "block", "holders").distinct())
    max_block_postings = (
        term_blocks.groupBy("block")
        .agg(F.sum("holders").alias("postings"))
        .agg(F.max("postings"))
        .first()[0]
        or 0
    )
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil((max_block_postings + num_docs) / shard_postings),
        math.ceil(parallelism / num_blocks),
    )
    metadata = index.where("term IS NULL").withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    sharded_index = assign_buckets(
        posting_lists.join(term_blocks.drop("holders"), "term").unionByName(metadata),
        "shard",
        "segment",
        num_shards,
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _IndexShard(shard, bm25, num_docs, total_terms).best(block, top)

    hits = search_in_tiles(
        sharded_index,
        query_plans,
        search_tile,
        _HITS_SCHEMA,
        shards=num_shards,
        blocks=num_blocks,
    )
    ranked = top_per_key(
        hits, ["query_id"], [desc("score"), asc_nulls_last("doc_id")], top
    )
    return ranked.select("query_id", col("place").alias("rank"), "doc_id", "score")


def _extract_query_terms(
    queries: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    text = translate(
        make_valid_utf8(quoted(text_column)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    terms = regexp_extract_all(text, lit(_TERM_PATTERN), 0).cast("array<binary>")
    return (
        queries.select(col(quoted(id_column)).cast("bigint"), explode(terms))
        .toDF("query_id", "term")
        .distinct()
    )


def _build_segment(
    segment_id: int, ids: tuple[int | None, ...], texts: tuple[bytes, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield one segment's metadata row and posting lists as ``INDEX_SCHEMA`` batches."""
    data = np.frombuffer(
        b"\0".join([*texts, b""]).translate(_CASE_FOLD_TABLE), np.uint8
    )
    starts, ends = np.flatnonzero(np.diff(data > 0, prepend=False)).reshape(-1, 2).T
    doc_lengths = np.diff(
        starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    terms = build_binary_array(
        data[data > 0], np.append(0, np.cumsum(ends - starts))
    ).dictionary_encode()

    term_doc_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | np.repeat(np.arange(len(texts)), doc_lengths)
    )
    run_starts = np.flatnonzero(mark_run_starts(term_doc_keys))
    postings = np.column_stack(
        [
            term_doc_keys[run_starts].astype("<i4"),
            np.diff(run_starts, append=len(term_doc_keys)).astype("<i4"),
        ]
    )
    offsets = (term_doc_keys[run_starts] >> 32).searchsorted(
        np.arange(len(terms.dictionary) + 1)
    )

    def build_batch(num_rows: int, **columns: object) -> pa.RecordBatch:
        columns["segment"] = np.full(num_rows, segment_id)
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in INDEX_SCHEMA
            ],
            schema=INDEX_SCHEMA,
        )

    yield build_batch(1, ids=[ids], lengths=[doc_lengths.tolist()])
    yield build_batch(
        len(terms.dictionary),
        term=terms.dictionary,
        postings=build_binary_array(postings, _POSTING_BYTES * offsets),
    )


class _IndexShard:
    """An in-memory index merged from a shard's segments, with a precomputed impact for each posting."""

    def __init__(self, rows: pa.Table, bm25: Bm25, documents: int, total_terms: int):
        metadata = rows.filter(rows["term"].is_null()).sort_by("segment")
        self._ids = pc.list_flatten(metadata["ids"]).combine_chunks()
        self._id_order = pc.rank(self._ids, tiebreaker="first").to_numpy()
        segment_sizes = pc.list_value_length(metadata["ids"]).to_numpy()
        unique_lengths, length_indices = np.unique(
            pc.list_flatten(metadata["lengths"]).to_numpy(), return_inverse=True
        )
        scaled_lengths = [
            bm25.b_percent * length * documents // total_terms
            for length in unique_lengths.tolist()
        ]
        length_norms = (
            bm25.k1_tenths
            * (100 - bm25.b_percent + np.array(scaled_lengths, np.int64))[
                length_indices
            ]
        )

        posting_lists = rows.select(["term", "segment", "postings"]).drop_null()
        posting_lists = posting_lists.sort_by(
            [("term", "ascending"), ("segment", "ascending")]
        )
        data, offsets = flatten_binary_array(posting_lists["postings"].combine_chunks())
        offsets = offsets // _POSTING_BYTES
        doc_bases = (np.cumsum(segment_sizes) - segment_sizes)[
            metadata["segment"]
            .to_numpy()
            .searchsorted(posting_lists["segment"].to_numpy())
        ]
        doc_indices, term_freqs = data.view("<i4").reshape(-1, 2).T
        doc_indices, term_freqs = doc_indices + np.repeat(
            doc_bases, np.diff(offsets)
        ), term_freqs.astype(np.int64)
        impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])

        terms = pc.run_end_encode(posting_lists["term"].combine_chunks())
        ends = offsets[terms.run_ends.to_numpy()].tolist()
        self._postings = {
            term: PostingList(
                doc_indices[start:end],
                impacts[start:end],
                int(impacts[start:end].max()),
            )
            for term, start, end in zip(
                terms.values.to_pylist(), [0, *ends], ends, strict=False
            )
        }

    def best(self, queries: pa.Table, top: int) -> pa.Table:
        """Return this shard's ``top`` documents per query. Expects ``terms`` sorted by ascending document frequency."""
        accumulators = ScoreAccumulators(len(self._ids))
        hits = []
        for query_index, (terms,) in enumerate(
            iter_rows(queries.select(["terms"]).to_batches())
        ):
            weighted_postings = [
                (term["weight"], self._postings[term["term"]])
                for term in terms
                if term["term"] in self._postings
            ]
            doc_indices, scores = accumulators.contenders(weighted_postings, top)
            order = np.lexsort((self._id_order[doc_indices], -scores))[:top]
            hits.append(
                [np.full(len(order), query_index), doc_indices[order], scores[order]]
            )
        query_indices, doc_indices, scores = np.hstack(hits)
        return pa.table(
            [
                queries["query_id"].take(query_indices),
                self._ids.take(doc_indices),
                scores,
            ],
            _HITS_SCHEMA.names,
        )
