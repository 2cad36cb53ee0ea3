"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Vectors are quantised, so scores are exact integers. Each vector is stored with the mean and deviation of
its segments at several segment lengths. The search bounds each pair's score using the coarsest summaries,
refines the bounds of pairs it cannot yet prune, and computes exact scores only for the remaining candidates;
see :mod:`ledgerloom.llm.segment_bounds`. The pruning threshold tightens as the running top-k improves.

The same search runs twice: first for positives, then for negatives in the score band below each positive.
Anchors and rows are bucketed into tiles by id, so frequent labels or vectors do not cause task skew.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ledgerloom.functions.sql import project, struct_of
from ledgerloom.llm.corpus import quoted, store
from ledgerloom.llm.segment_bounds import (
    SegmentedVectors,
    score_candidate_pairs,
    compute_segment_stats,
)
from ledgerloom.llm.tiles import assign_buckets, search_in_tiles
from ledgerloom.operators.dedupe import first_per_key, top_per_key

_SUMMARY_SCHEMA = "id bigint, label bigint, vector array<bigint>, means array<float>, deviations array<float>"
_HITS_SCHEMA = pa.schema(
    {"anchor_id": pa.int64(), "band": pa.int32(), "id": pa.int64(), "score": pa.int64()}
)

# Bounds every vector's squared norm, and therefore the absolute value of every score.
_SCORE_LIMIT = 1 << 62
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 256, 1024


@dataclass(frozen=True)
class SummaryIndex:
    """An index of ``size`` materialized ``rows``: vectors padded to ``width``, with summaries per segment length."""

    rows: DataFrame
    size: int
    width: int
    segment_lengths: Sequence[int]


def build_summary_index(
    vectors: DataFrame,
    *,
    scale: int = 256,
    segment_lengths: Sequence[int] = (32, 8, 2),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> SummaryIndex:
    """Quantise each component ``x`` to ``floor(scale * x)`` and materialize the vectors with their summaries.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the first in (label, vector) order. Shorter vectors, including empty ones, are zero-padded.
    Other columns are ignored. Raises ``ValueError`` if a vector's scores could overflow 64 bits.
    ``segment_lengths``, ordered from coarse to fine, affect only pruning efficiency, not the results.
    """
    if not segment_lengths or min(segment_lengths) < 1:
        raise ValueError("there must be segment lengths, each at least 1")
    typed_df = project(
        vectors,
        id=f"cast({quoted(id_column)} AS bigint)",
        label=f"cast({quoted(label_column)} AS bigint)",
        vector=f"cast({quoted(vector_column)} AS array<double>)",
    )
    valid_df = typed_df.dropna().where(
        "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    max_abs_expr = expr("max(greatest(array_max(vector), -array_min(vector)))")
    row_count, max_dim, max_abs = valid_df.agg(
        F.count("*"), F.max(F.size("vector")), max_abs_expr
    ).first()
    if max_abs and math.sqrt(max_dim) * (scale * max_abs + 1) > math.sqrt(_SCORE_LIMIT):
        raise ValueError(
            f"a component of {max_abs} at a scale of {scale} may overflow a score; lower the scale"
        )
    alignment = math.lcm(*segment_lengths)
    width = alignment * math.ceil((max_dim or 1) / alignment)

    def add_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            quantised = np.floor(
                scale * _lists_to_matrix(batch["vector"], width)
            ).astype(np.int64)
            means, deviations = zip(
                *(
                    compute_segment_stats(quantised, length)
                    for length in segment_lengths
                ),
                strict=True,
            )
            matrices = {
                "vector": quantised,
                "means": np.hstack(means),
                "deviations": np.hstack(deviations),
            }
            columns = {"id": batch["id"], "label": batch["label"]}
            yield pa.record_batch(
                columns
                | {name: _matrix_to_lists(matrix) for name, matrix in matrices.items()}
            )

    summaries_df = first_per_key(valid_df, ["id"], ["label", "vector"]).mapInArrow(
        add_summaries, _SUMMARY_SCHEMA
    )
    return SummaryIndex(store(summaries_df), row_count, width, tuple(segment_lengths))


def mine_hard_negatives(
    index: SummaryIndex,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    band_percent: tuple[int, int] = (50, 95),
    tile_values: int = 1_000_000,
) -> DataFrame:
    """Mine triplets (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) by exact search.

    ``is_anchor`` is a predicate on ``id`` and ``label``. Each anchor is paired with its top ``positives`` other rows
    with the same label. For each positive, the top ``negatives`` rows with a different label and a score within
    ``band_percent`` of the positive's (inclusive) are ranked from 1. The band excludes both easy negatives and
    likely mislabelled rows. Ties go to the smaller id. If fewer rows qualify, all are returned, so an anchor
    may have no triplets. ``tile_values`` limits the number of vector components on each side of a task's tile.
    """
    if positives < 1 or negatives < 1:
        raise ValueError("positives and negatives must be at least 1")
    anchors = store(index.rows.where(is_anchor))
    search = partial(
        _search,
        index,
        blocks=_parts(anchors.count(), index.width, tile_values),
        tile_values=tile_values,
    )

    unbounded_band = struct_of(lowest=f"{-_SCORE_LIMIT}L", highest=f"{_SCORE_LIMIT}L")
    hits_df = search(
        project(anchors, "*", bands=f"array({unbounded_band})"),
        count=positives,
        same_label=True,
    )
    positives_df = store(
        project(
            hits_df,
            "anchor_id",
            band="place - 1",
            positive_id="id",
            positive_score="score",
        )
    )

    low, high = (
        f"cast(positive_score AS decimal(20, 0)) * {percent:d} / 100"
        for percent in band_percent
    )
    band = struct_of(
        "band", lowest=f"bigint(ceil({low}))", highest=f"bigint(floor({high}))"
    )
    bands_df = positives_df.groupBy(col("anchor_id").alias("id")).agg(
        expr(f"sort_array(collect_list({band})) AS bands")
    )
    hits_df = search(anchors.join(bands_df, "id"), count=negatives, same_label=False)
    return project(
        hits_df.join(positives_df, ["anchor_id", "band"]),
        "anchor_id",
        "positive_id",
        rank="place",
        negative_id="id",
        positive_score="positive_score",
        negative_score="score",
    )


def _search(
    index: SummaryIndex,
    anchors: DataFrame,
    *,
    count: int,
    same_label: bool,
    blocks: int,
    tile_values: int,
) -> DataFrame:
    """Return the top ``count`` rows in each of an anchor's score ``bands``, with their rank in ``place``."""
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    shards = max(
        _parts(index.size, index.width, tile_values), math.ceil(parallelism / blocks)
    )
    tile_search = _TileSearch(index.width, index.segment_lengths, count, same_label)
    rows_df = assign_buckets(index.rows, "shard", "id", shards)
    queries_df = assign_buckets(anchors, "block", "id", blocks)
    hits_df = search_in_tiles(
        rows_df, queries_df, tile_search, _HITS_SCHEMA, shards=shards, blocks=blocks
    )
    return top_per_key(hits_df, ["anchor_id", "band"], [desc("score"), "id"], count)


def _parts(row_count: int, width: int, values_per_partition: int) -> int:
    return max(1, math.ceil(row_count * width / values_per_partition))


@dataclass(frozen=True)
class _TileSearch:
    """Top-k search of one index shard for one block of anchors."""

    width: int
    segment_lengths: Sequence[int]
    count: int
    same_label: bool

    def __call__(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        # Ties go to the smaller id, so in id order a row must strictly beat the current k-th best score.
        shard = shard.sort_by("id")
        vectors = self._summarised(shard)
        ids = shard["id"].to_numpy()
        labels = shard["label"].to_numpy()
        anchor_batches = (
            block.slice(start, _ANCHORS_AT_ONCE)
            for start in range(0, len(block), _ANCHORS_AT_ONCE)
        )
        return pa.concat_tables(
            self._best(anchors, vectors, ids, labels) for anchors in anchor_batches
        )

    def _best(
        self,
        anchors: pa.Table,
        vectors: SegmentedVectors,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> pa.Table:
        queries = self._summarised(anchors)
        anchor_ids = anchors["id"].to_numpy()
        anchor_labels = anchors["label"].to_numpy()
        top_k = _TopKCandidates(anchors["bands"].combine_chunks(), self.count)
        for start in range(0, len(ids), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            is_candidate = (
                (anchor_labels[:, None] == labels[batch]) == self.same_label
            ) & (anchor_ids[:, None] != ids[batch])
            anchor_idx, row_idx, scores = score_candidate_pairs(
                queries, vectors[batch], is_candidate, *top_k.of_interest()
            )
            top_k.offer(anchor_idx, ids[batch][row_idx], scores)
        anchor_idx, band_idx, hit_ids, scores = top_k.held
        return pa.table(
            [anchor_ids[anchor_idx], band_idx, hit_ids, scores], _HITS_SCHEMA.names
        )

    def _summarised(self, table: pa.Table) -> SegmentedVectors:
        ends = np.cumsum([self.width // length for length in self.segment_lengths])
        means, deviations = (
            np.hsplit(_lists_to_matrix(table[name], ends[-1]), ends[:-1])
            for name in ("means", "deviations")
        )
        return SegmentedVectors.of(
            _lists_to_matrix(table["vector"], self.width),
            list(zip(means, deviations, strict=True)),
        )


class _TopKCandidates:
    """Running top-k candidates per anchor and score band. ``held`` has four rows: anchor, band, id and score."""

    def __init__(self, bands: pa.ListArray, count: int):
        lengths = bands.value_lengths().to_numpy()
        has_band = np.arange(lengths.max()) < lengths[:, None]
        self._lowest = np.ones(has_band.shape, np.int64)
        self._highest = np.zeros(has_band.shape, np.int64)
        self._lowest[has_band], self._highest[has_band] = (
            bands.flatten().field(name) for name in ("lowest", "highest")
        )
        self._count = count
        self.held = np.empty((4, 0), np.int64)

    def of_interest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per anchor, the minimum and maximum scores that could still enter the top-k of any band."""
        is_open = self._lowest <= self._highest
        min_scores = self._lowest.min(axis=1, where=is_open, initial=_SCORE_LIMIT)
        return min_scores, self._highest.max(
            axis=1, where=is_open, initial=-_SCORE_LIMIT
        )

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the top-k. Their ids must be greater than all previously offered ids."""
        eligible = np.flatnonzero(scores >= self.of_interest()[0][anchors])
        anchors = anchors[eligible]
        ids = ids[eligible]
        scores = scores[eligible]
        in_band = (self._lowest[anchors] <= scores[:, None]) & (
            scores[:, None] <= self._highest[anchors]
        )
        pair_idx, band_idx = np.nonzero(in_band)
        candidates = np.hstack(
            [self.held, [anchors[pair_idx], band_idx, ids[pair_idx], scores[pair_idx]]]
        )
        group_keys = candidates[0] * self._lowest.shape[1] + candidates[1]
        order = np.lexsort((candidates[2], -candidates[3], group_keys))
        ranks = np.arange(len(order)) - np.searchsorted(
            group_keys[order], group_keys[order]
        )
        self.held = candidates[:, order[ranks < self._count]]
        anchor_idx, band_idx, _, kth_scores = candidates[
            :, order[ranks == self._count - 1]
        ]
        self._lowest[anchor_idx, band_idx] = kth_scores + 1


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = pa.chunked_array(lists).combine_chunks()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
