"""Pack tokenised documents into training sequences with little padding.

Each task tokenises its own documents and packs them a few million tokens at a time, so no shuffle is needed.
All splitting happens up front, and only for documents that exceed the capacity: they become full sequences and a
tail, from which a few small filler pieces are split off. Karmarkar-Karp differencing then distributes the tails,
fillers and remaining documents evenly over the fewest bins that could hold them. If any bin exceeds the capacity,
the number of bins is increased and the pieces are redistributed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.batches import batch_by_weight, slice_by_bytes
from ledgerloom.llm.byte_tokens import ByteTokenizer
from ledgerloom.llm.corpus import quoted, encode_utf8
from ledgerloom.llm.differencing import balance
from ledgerloom.llm.vocabulary import ID_BYTES, ID_TYPE

# Each partition adds up to one sequence's worth of padding, so small partitions are coalesced up to this much text.
_MIN_PARTITION_BYTES = 1 << 20
_SEQUENCES_PER_BATCH = 512

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)}
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in the document with index ``doc``."""

    doc: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    filler_tokens: Sequence[int] = (64, 32, 16),
    group_tokens: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per packed sequence of at most ``capacity`` tokens. ``end_id`` is appended to each document.

    The columns are ``sequence_id`` (unique but not consecutive), ``ids`` (unpadded ``ID_TYPE`` values as binary) and
    ``pieces``: doc_id, start (in the document), length, doc_tokens and offset (in the sequence). Every token belongs
    to exactly one piece, and a document that fits in a sequence is never split. Differencing relies on small items to
    balance the bins, so the tails of longer documents supply one piece per bin of each size in ``filler_tokens``.
    If ``filler_tokens`` is empty, tails are not split, at the cost of a few percent of padding.

    A null or empty text produces only ``end_id``. Duplicate rows are each packed, null ids are preserved, and other
    columns are dropped. Pieces of equal length are assigned in input order, so the output is deterministic for the
    same input partitions. If the partitions may change on recomputation, materialise the result before shuffling it.
    """
    tokenizer = ByteTokenizer(tokenizer_path)
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if len(batch))
        if (first_batch := next(batches, None)) is None:
            return
        next_id = first_batch["partition"][0].as_py() << 32
        tokenised = _tokenise(chain([first_batch], batches), tokenizer, eos_bytes)
        for group in batch_by_weight(
            tokenised, lambda doc: len(doc[1]), ID_BYTES * group_tokens
        ):
            sequences = plan_sequences(
                [len(ids) // ID_BYTES for _, ids in group], capacity, filler_tokens
            )
            for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
                yield _build_sequence_batch(
                    group,
                    sequences[start : start + _SEQUENCES_PER_BATCH],
                    next_id + start,
                )
            next_id += len(sequences)

    text_bytes = docs.agg(F.sum(octet_length(quoted(text_column)))).first()[0] or 0
    texts = docs.coalesce(text_bytes // _MIN_PARTITION_BYTES + 1).select(
        col(quoted(id_column)).cast("bigint").alias("doc_id"),
        encode_utf8(make_valid_utf8(quoted(text_column))).alias("text"),
        spark_partition_id().alias("partition"),
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and ids."""
    piece_ids_sql = f"substring(ids, cast({ID_BYTES} * offset + 1 AS int), cast({ID_BYTES} * length AS int))"
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", expr(piece_ids_sql)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def padded(ids: Column | str, *, pad_id: int, capacity: int = 2048) -> Column:
    """Right-pad a sequence's ids to ``capacity`` with ``pad_id``, unless its length is a power of two."""
    num_bytes = F.length(ids)
    padded_ids = rpad(
        ids, ID_BYTES * capacity, lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return coalesce(when(bit_count(num_bytes) != 1, padded_ids), ids)


def plan_sequences(
    lengths: list[int], capacity: int, filler_tokens: Sequence[int] = ()
) -> list[list[Piece]]:
    """Split documents of the given ``lengths`` into pieces and return the pieces assigned to each sequence."""
    full_sequences, remainders = [], []
    for doc_index, length in enumerate(lengths):
        remainder_len = length % capacity
        full_sequences += (
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder_len, capacity)
        )
        if remainder_len:
            remainders.append(Piece(doc_index, length - remainder_len, remainder_len))

    num_bins = math.ceil(sum(lengths) / capacity) - len(full_sequences)
    pieces = list(_split_off_fillers(remainders, [*filler_tokens] * num_bins))
    while True:
        bins = balance([piece.length for piece in pieces], num_bins)
        overflow = max((load for load, _ in bins), default=0) - capacity
        if overflow <= 0:
            return full_sequences + sorted(
                sorted(pieces[i] for i in piece_indices) for _, piece_indices in bins
            )
        num_bins += 1 + num_bins * overflow // (2 * capacity)


def _split_off_fillers(
    remainders: list[Piece], filler_sizes: list[int]
) -> Iterator[Piece]:
    """Yield the remainders, splitting pieces of ``filler_sizes`` off those that are tails of longer documents."""
    for doc_index, start, length in remainders:
        while start and filler_sizes and length > filler_sizes[-1]:
            length -= filler_sizes[-1]
            yield Piece(doc_index, start + length, filler_sizes.pop())
        yield Piece(doc_index, start, length)


def _tokenise(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteTokenizer, eos_bytes: bytes
) -> Iterator[tuple[int | None, bytes]]:
    encode = tokenizer.encoder()
    for batch in batches:
        encoded = (
            ids + eos_bytes
            for texts in slice_by_bytes([batch["text"]])
            for ids in encode(texts).to_pylist()
        )
        yield from zip(batch["doc_id"].to_pylist(), encoded, strict=True)


def _build_sequence_batch(
    group: list[tuple[int | None, bytes]], sequences: list[list[Piece]], first_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        packed_ids, piece_records = bytearray(), []
        for doc_index, start, length in pieces:
            doc_id, ids = group[doc_index]
            piece_records.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids) // ID_BYTES,
                    len(packed_ids) // ID_BYTES,
                )
            )
            packed_ids += ids[ID_BYTES * start : ID_BYTES * (start + length)]
        rows.append(
            {"sequence_id": sequence_id, "ids": packed_ids, "pieces": piece_records}
        )
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
