"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is a substring of the target length, measured in bytes or words. Its *anchor* is its minimizer: the
minimum hash over its substrings of a fixed shorter length. Equal windows have equal anchors, and long spans of
consecutive windows also share an anchor.

1. Count anchors across the corpus. A span with a unique anchor cannot contain a duplicate and is skipped.
2. Group the remaining spans into shards. Use a suffix array and its longest common prefix (LCP) array to find
   duplicates within each shard and list its distinct windows in sorted order.
3. Split the sorted lists into runs by anchor. Shuffle the runs by anchor and merge them using binary search
   to find duplicates across shards.
4. Salt skewed anchors so that their runs are merged in several parts. Repartition the remaining windows by
   finer-grained anchors, down to the hash of the whole window, until every anchor fits in a single merge.

Hashes only determine which windows are compared. Equality is always verified on the actual bytes.
The byte-level and word-level searches share every scan and shuffle of the text.
"""

from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.functions.sql import or_empty, project, struct_of
from ledgerloom.llm.batches import (
    SLICE_BYTES,
    build_binary_array,
    batch_by_weight,
    iter_rows,
    mark_run_starts,
)
from ledgerloom.llm.corpus import (
    quoted,
    row_key,
    store,
    text_or_empty,
    make_temp_column_name,
    encode_utf8,
    join_lookup_column,
)
from ledgerloom.llm.spans import around, merge_spans
from ledgerloom.llm.suffix_arrays import (
    Shard,
    WordShard,
    compute_lcp_array,
    merge_sorted,
    build_suffix_array,
)

# A run's sort order is stored as one byte per window.
_RUN_WINDOWS = 256
# Suffixes end at chunk boundaries, so short chunks sort in few passes even if they are duplicates.
_PIECE_WINDOWS = 4096
# Each merge level divides the number of candidate anchor substrings by this factor, making them longer.
_REFINEMENT_FACTOR = 16
# Bytes of text per batch, small enough for the hashes to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15

# A byte range in a document, tagged with the id of the search it belongs to.
_RANGE_FIELDS = {
    "search": pa.int8(),
    "doc": pa.binary(),
    "start": pa.int32(),
    "end": pa.int32(),
}
_SPAN_SCHEMA = pa.schema(_RANGE_FIELDS | {"anchor": pa.int64(), "weight": pa.int32()})
# Each row is either a sorted run, whose anchor has ``parts`` salt buckets, or a confirmed duplicate range (null anchor).
_FINDINGS_SCHEMA = pa.schema(
    _RANGE_FIELDS
    | {
        "text": pa.binary(),
        "anchor": pa.int64(),
        "order": pa.binary(),
        "parts": pa.int64(),
    }
)
_BY_BYTES, _BY_WORDS = range(2)


def remove_repeats(
    docs: DataFrame,
    *,
    window: int = 400,
    passage_words: int | None = None,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    out: str = "repeats",
    shard_bytes: int = 1 << 19,
    runs_per_merge: int = 256,
) -> DataFrame:
    """Find and remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    If ``passage_words`` is set, also match repeated sequences of that many words, regardless of their byte length
    or the whitespace between the words. Adds ``out``, a struct of:

    - ``spans`` and ``passages``: the maximal (start, end) byte ranges covered by byte and word matches respectively;
    - ``kept``: the bytes outside ``spans``;
    - ``text``: the content outside both, as valid UTF-8, dropping partial characters at span boundaries.

    All occurrences are removed unless ``keep_first`` is set, which keeps the earliest one in the document with the
    smallest id (nulls last). Occurrences may overlap or be in the same document, but never cross document boundaries.
    Duplicate rows match each other; with ``keep_first`` they are treated as one row. Null, empty and short texts
    have no spans, and long texts are processed in chunks. ``shard_bytes`` and ``runs_per_merge`` limit per-task
    memory and do not affect the result.
    """
    if (
        window < 1
        or (passage_words is not None and passage_words < 1)
        or runs_per_merge < 2
    ):
        raise ValueError(
            "windows must be at least 1 long and runs_per_merge at least 2"
        )
    finders = [_Finder(_BY_BYTES, Shard, window, shard_bytes, keep_first)]
    if passage_words:
        finders.append(
            _Finder(_BY_WORDS, WordShard, passage_words, shard_bytes, keep_first)
        )
    key = (
        _ordered_row_key(id_column, text_column)
        if keep_first
        else row_key(id_column, text_column)
    )
    texts = docs.select(
        key.alias("doc"), encode_utf8(quoted(text_column)).alias("text")
    )

    candidates = texts.join(
        _find_candidate_spans(texts, finders, runs_per_merge), "doc"
    )
    sort_batches = partial(_sort_batches, finders=finders)
    # Materialise here: adjacent runs compress well, and the text shuffle is freed before the run shuffle starts.
    findings = store(
        candidates.mapInArrow(sort_batches, from_arrow_schema(_FINDINGS_SCHEMA))
    )
    duplicate_ranges = reduce(
        DataFrame.union,
        (_merge_shards(findings, finder, runs_per_merge) for finder in finders),
    )
    ranges_by_doc = duplicate_ranges.groupBy("doc").agg(
        collect_set(struct("start", "end", "search")).alias("found")
    )

    matches_column = make_temp_column_name("found")
    search_ids = {"spans": _BY_BYTES, "passages": _BY_WORDS}
    merged_spans = {
        name: merge_spans(f"filter(found, span -> span.search = {search_id})")
        for name, search_id in search_ids.items()
    }
    spans, passages, all_spans = (
        or_empty(f"{matches_column}.{name}") for name in (*merged_spans, "both")
    )
    valid_utf8 = (
        r"if(is_valid_utf8(part), part, btrim(make_valid_utf8(part), '\uFFFD'))"
    )
    result = struct_of(
        spans=spans,
        passages=passages,
        kept=f"cast(array_join({around(text_or_empty(text_column), spans)}, '') AS binary)",
        text=f"array_join(transform({around(text_or_empty(text_column), all_spans)}, part -> {valid_utf8}), '')",
    )
    with_matches = join_lookup_column(
        docs,
        key,
        project(
            ranges_by_doc,
            "doc",
            runs=struct_of(**merged_spans, both=merge_spans("found")),
        ),
        matches_column,
    )
    return with_matches.withColumn(out, expr(result)).drop(matches_column)


def _ordered_row_key(id_column: str, text_column: str) -> Column:
    """Return a :func:`~ledgerloom.llm.corpus.row_key` prefixed so that integer ids sort in ascending order."""
    unsigned_id = col(quoted(id_column)).try_cast("bigint").bitwiseXOR(lit(-(1 << 63)))
    return concat(
        unhex(lpad(F.hex(coalesce(unsigned_id, lit(-1))), 16, "0")),
        row_key(id_column, text_column),
    )


def _find_candidate_spans(
    texts: DataFrame, finders: Sequence["_Finder"], runs_per_merge: int
) -> DataFrame:
    """Return, for each document, the sorted spans whose anchor occurs more than once."""
    spans = store(
        texts.mapInArrow(
            partial(_anchor_batches, finders=finders), from_arrow_schema(_SPAN_SCHEMA)
        )
    )
    anchor_counts = (
        spans.groupBy("anchor").agg(F.sum("weight").alias("count")).where("count > 1")
    )
    candidates = spans.join(_parts(anchor_counts, runs_per_merge), "anchor")
    sorted_spans = sort_array(
        collect_set(struct("search", "start", "end", "anchor", "parts"))
    )
    return store(candidates.groupBy("doc").agg(sorted_spans.alias("stretches")))


def _parts(anchor_counts: DataFrame, runs_per_merge: int) -> DataFrame:
    return store(
        anchor_counts.select(
            "anchor", ceil(col("count") / runs_per_merge).alias("parts")
        )
    )


def _merge_shards(
    findings: DataFrame, finder: "_Finder", runs_per_merge: int
) -> DataFrame:
    """Merge one search's materialised runs until none remain, and return all of its duplicate byte ranges."""
    findings = findings.where(col("search") == finder.search)
    duplicate_ranges = [findings.where("anchor IS NULL").select(*_RANGE_FIELDS)]
    while True:
        salt = xxhash64(monotonically_increasing_id())
        salted = findings.where("anchor IS NOT NULL").withColumn(
            "part", pmod(salt, "parts")
        )
        partitioned = salted.repartition("anchor", "part").sortWithinPartitions(
            "anchor", "part"
        )
        merged = store(
            partitioned.mapInArrow(
                partial(finder.merge, level=len(duplicate_ranges) - 1),
                from_arrow_schema(_FINDINGS_SCHEMA),
            )
        )
        duplicate_ranges.append(merged.where("anchor IS NULL").select(*_RANGE_FIELDS))
        runs = merged.where("anchor IS NOT NULL").drop("parts")
        if runs.isEmpty():
            return reduce(DataFrame.union, duplicate_ranges)
        # Materialise so that each row gets the same salt if its task is retried.
        part_counts = _parts(runs.groupBy("anchor").count(), runs_per_merge)
        findings = store(
            runs.join(part_counts, "anchor").select(*_FINDINGS_SCHEMA.names)
        )


def _anchor_batches(
    batches: Iterable[pa.RecordBatch], finders: Sequence["_Finder"]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for finder in finders:
            yield from finder.anchor(iter_rows([batch]))


def _sort_batches(
    batches: Iterable[pa.RecordBatch], finders: Sequence["_Finder"]
) -> Iterator[pa.RecordBatch]:
    for docs in batch_by_weight(
        iter_rows(batches), lambda doc: len(doc[1]), SLICE_BYTES
    ):
        for finder in finders:
            yield from finder.sort(docs)


class _DocumentChunk(NamedTuple):
    """A chunk of a document beginning at byte offset ``start``."""

    doc: bytes
    start: int
    text: bytes


_Run = namedtuple("_Run", [*_FINDINGS_SCHEMA.names, "part"])


class _LocatedShard:
    """A ``shard`` of chunks, with the source document and offset of each chunk."""

    def __init__(self, finder: "_Finder", pieces: Sequence[_DocumentChunk | _Run]):
        self.shard = finder.symbols([chunk.text for chunk in pieces])
        self._search = finder.search
        self._docs = pa.array([chunk.doc for chunk in pieces], pa.binary())
        self._shifts = np.array([chunk.start for chunk in pieces]) - self.shard.offsets

    def seniority(self) -> np.ndarray:
        """Return a sort key for each position that orders by document, then by byte offset."""
        positions = np.arange(len(self.shard))
        chunk_ids = self.shard.piece
        doc_ranks = pc.rank(self._docs, tiebreaker="dense").to_numpy().astype(np.int64)
        return ((doc_ranks << 32) + self._shifts)[chunk_ids] + self.shard.extent(
            positions, positions + 1
        )[0]

    def rows(
        self, schema: pa.Schema, starts: np.ndarray, ends: np.ndarray, **extra_columns
    ) -> pa.RecordBatch:
        """Convert position ranges to (search, doc, start, end) rows plus ``extra_columns``; other fields are null."""
        chunk_ids = self.shard.piece[starts]
        byte_starts, byte_ends = (
            self.shard.extent(starts, ends) + self._shifts[chunk_ids]
        )
        search_ids = np.full(len(chunk_ids), self._search, np.int8)
        columns = {
            "search": search_ids,
            "doc": self._docs.take(chunk_ids),
            "start": byte_starts,
            "end": byte_ends,
        } | extra_columns
        return pa.record_batch(
            [columns.get(f.name, pa.nulls(len(chunk_ids), f.type)) for f in schema],
            schema=schema,
        )


@dataclass(frozen=True)
class _Finder:
    """The anchor, sort and merge stages of one search. The shard type ``symbols`` sets the unit of ``window``."""

    search: int
    symbols: type[Shard]
    window: int
    shard_bytes: int
    keep_first: bool

    def anchor(self, docs: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        """Split texts into spans of windows sharing an anchor. A span has weight 2 if its anchor repeats within it."""
        chunks = (
            chunk
            for doc, text in docs
            for chunk in self._cut(doc, 0, text, self.shard_bytes)
        )
        for batch in batch_by_weight(
            chunks,
            lambda chunk: len(chunk.text) + 1,
            min(self.shard_bytes, _HASH_BATCH_SIZE),
        ):
            located = _LocatedShard(self, batch)
            if len(located.shard) > self.window:
                first_windows, last_windows, anchors, anchor_repeats = self._stretches(
                    located.shard, level=0
                )
                yield located.rows(
                    _SPAN_SCHEMA,
                    first_windows,
                    last_windows + self.window,
                    anchor=anchors,
                    weight=anchor_repeats + 1,
                )

    def sort(self, docs: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        """For each shard of candidate spans, yield its duplicate ranges and sorted runs of its distinct windows."""
        for batch in batch_by_weight(
            self._regions(docs), lambda item: len(item[0].text) + 1, self.shard_bytes
        ):
            located = _LocatedShard(self, [chunk for chunk, _ in batch])
            shard = located.shard
            suffix_array = build_suffix_array(shard)
            matches_previous = (
                compute_lcp_array(shard, suffix_array, self.window) == self.window
            )
            distinct = suffix_array[~matches_previous]
            is_duplicate = np.zeros(len(shard), bool)
            if self.keep_first:
                position_keys = located.seniority()[suffix_array]
                group_ids = np.cumsum(~matches_previous) - 1
                is_duplicate[suffix_array] = is_later = (
                    position_keys
                    > np.minimum.reduceat(
                        position_keys, np.flatnonzero(~matches_previous)
                    )[group_ids]
                )
                distinct[group_ids[~is_later]] = suffix_array[~is_later]
            else:
                is_duplicate[
                    suffix_array[matches_previous | np.roll(matches_previous, -1)]
                ] = True
            yield self._covered(located, is_duplicate)
            skewed_anchors = {
                anchor: parts
                for _, doc_anchors in batch
                for anchor, parts in doc_anchors.items()
            }
            yield self._runs(
                located,
                distinct[shard.room[distinct] >= self.window],
                0,
                skewed_anchors,
            )

    def merge(
        self, batches: Iterable[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge the sorted runs in each (anchor, part) group."""
        runs = map(_Run._make, iter_rows(batches))
        groups = (
            list(group)
            for _, group in groupby(runs, lambda run: (run.anchor, run.part))
        )
        groups = (group for group in groups if len(group) > 1 or group[0].parts > 1)
        for batch in batch_by_weight(
            groups, lambda group: sum(len(run.text) for run in group), self.shard_bytes
        ):
            located = _LocatedShard(self, [run for group in batch for run in group])
            windows, starts = located.shard.windows(self.window), iter(
                located.shard.starts
            )
            position_keys = located.seniority() if self.keep_first else None
            is_duplicate = np.zeros(len(located.shard), bool)
            partial_merges = []
            for group in batch:
                sorted_runs = [
                    next(starts) + np.frombuffer(run.order, np.uint8) for run in group
                ]
                merged = merge_sorted(windows, sorted_runs, is_duplicate, position_keys)
                if group[0].parts > 1:
                    partial_merges.append(merged)
            yield self._covered(located, is_duplicate)
            if partial_merges:
                yield self._runs(located, np.concatenate(partial_merges), level + 1, {})

    def _cut(
        self, doc: bytes, start: int, text: bytes, max_windows: int
    ) -> Iterator[_DocumentChunk]:
        """Split text into chunks of up to ``max_windows`` windows, with each window in exactly one chunk."""
        if len(text) >= max_windows + self.window:
            for begin, end in self.symbols.cuts(text, max_windows, self.window - 1):
                yield _DocumentChunk(doc, start + begin, text[begin:end])
        elif len(text) >= self.window:
            yield _DocumentChunk(doc, start, text)

    def _regions(
        self, docs: Iterable[tuple]
    ) -> Iterator[tuple[_DocumentChunk, dict[int, int]]]:
        """Merge overlapping candidate spans and yield their chunks, each with its document's skewed anchors."""
        for doc, text, all_spans in docs:
            spans = [span for span in all_spans if span["search"] == self.search]
            skewed_anchors = {
                span["anchor"]: span["parts"] for span in spans if span["parts"] > 1
            }
            regions = []
            for span in spans:
                if regions and span["start"] <= regions[-1][1]:
                    regions[-1][1] = span["end"]
                else:
                    regions.append([span["start"], span["end"]])
            for start, end in regions:
                yield from (
                    (chunk, skewed_anchors)
                    for chunk in self._cut(doc, start, text[start:end], _PIECE_WINDOWS)
                )

    def _stretches(self, shard: Shard, level: int) -> tuple[np.ndarray, ...]:
        """Return (first window, last window, anchor, whether the anchor repeats) for each same-anchor span."""
        n_substrings = max(
            1, min(_RUN_WINDOWS, 2 * self.window // 3) // _REFINEMENT_FACTOR**level
        )
        hashes = shard.hashes(self.window - n_substrings + 1, _HASH_BASE + 8 * level)
        anchors = _sliding_minima(hashes, n_substrings)
        is_full_window = shard.room[: len(anchors)] >= self.window
        is_span_start = mark_run_starts(anchors) | mark_run_starts(is_full_window)
        bounds = np.append(np.flatnonzero(is_span_start), len(is_span_start))
        for long_span in np.flatnonzero(np.diff(bounds) > _RUN_WINDOWS):
            is_span_start[bounds[long_span] : bounds[long_span + 1] : _RUN_WINDOWS] = (
                True
            )
        first_windows = np.flatnonzero(is_span_start)
        last_windows = np.append(first_windows[1:], len(is_span_start)) - 1
        # If the anchor is unchanged after its substring slides out of the window, it must occur again.
        anchor_persists = (hashes[: len(anchors)] == anchors) & np.append(
            ~is_span_start[1:], False
        )
        anchor_repeats = np.logical_or.reduceat(anchor_persists, first_windows)
        return tuple(
            column[is_full_window[first_windows]]
            for column in (
                first_windows,
                last_windows,
                anchors[first_windows],
                anchor_repeats,
            )
        )

    def _covered(
        self, located: _LocatedShard, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        return located.rows(_FINDINGS_SCHEMA, edges[::2], edges[1::2] + self.window - 1)

    def _runs(
        self,
        located: _LocatedShard,
        sorted_windows: np.ndarray,
        level: int,
        skewed_anchors: dict[int, int],
    ) -> pa.RecordBatch:
        """Split sorted windows into one run per span, holding the covered bytes and the windows' sort order."""
        shard = located.shard
        first_windows, _, anchors, _ = self._stretches(shard, level)
        span_by_position = np.repeat(
            np.arange(-1, len(first_windows)),
            np.diff(first_windows, prepend=0, append=len(shard)),
        )
        keys = np.sort(
            span_by_position[sorted_windows] << 32 | np.arange(len(sorted_windows))
        )
        span_ids = keys >> 32
        sorted_windows = sorted_windows[keys & 0xFFFFFFFF]
        run_offsets = np.flatnonzero(mark_run_starts(span_ids))
        bounds = np.append(run_offsets, len(sorted_windows))
        starts = np.minimum.reduceat(sorted_windows, run_offsets)
        ends = np.maximum.reduceat(sorted_windows, run_offsets) + self.window
        anchors = anchors[span_ids[run_offsets]]
        return located.rows(
            _FINDINGS_SCHEMA,
            starts,
            ends,
            anchor=anchors,
            text=[
                shard.text[start:end]
                for start, end in np.transpose(shard.extent(starts, ends)).tolist()
            ],
            order=build_binary_array(
                (sorted_windows - np.repeat(starts, np.diff(bounds))).astype(np.uint8),
                bounds,
            ),
            parts=[skewed_anchors.get(anchor, 1) for anchor in anchors.tolist()],
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
