"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their halves (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each half is therefore used
as a hash table key. A fingerprint probes the table with every value within that Hamming radius of its own half,
and candidate matches are verified on all 64 bits.

Buckets that are too large to fetch are searched recursively on the halves of their remaining bits.
After three levels only eight bits remain, so no bucket has more than 256 entries.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    struct,
    to_json,
    when,
)

from ledgerloom.functions.sql import project
from ledgerloom.llm.batches import slice_by_bytes
from ledgerloom.llm.corpus import (
    quoted,
    row_key,
    store,
    make_temp_column_name,
    encode_utf8,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.dedupe import first_per_key, top_per_key

_SEGMENT_BITS = (32, 16, 8)
_BUCKET_ENTRIES = 1 << _SEGMENT_BITS[-1]
_SHINGLE_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 4096


def fingerprint(
    text: Column | str, *, shingle_words: int = 3, seed: int = 42
) -> Column:
    """Return the 64-bit SimHash of a text as a signed bigint.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles, including duplicates, so ties yield 0. A text with too few words forms a
    single shingle; null or blank text has fingerprint 0. All shingles are used, even for very long texts.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(seed),
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while block := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(block, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(block) // 8
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_by_bytes(batches):
            yield pa.array(
                np.frombuffer(
                    b"".join(map(hash_text, texts.to_pylist())), ">i8"
                ).astype(np.int64)
            )

    return simhash(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns (id, key, fingerprint, leader_id, leader_key) for every row, where ``key`` is its
    :func:`~ledgerloom.llm.corpus.row_key`. The group leader is the row with the smallest id, with nulls last and
    ties broken by key. Null and blank texts share a group, as do duplicate rows.
    """
    fingerprints = store(
        docs.select(
            col(quoted(id_column)).alias("id"),
            row_key(id_column, text_column).alias("key"),
            fingerprint(quoted(text_column), shingle_words=shingle_words).alias(
                "fingerprint"
            ),
        )
    )
    first_doc = F.min(struct(isnull("id").alias("unnamed"), "id", "key")).alias("first")
    distinct_fingerprints = store(fingerprints.groupBy("fingerprint").agg(first_doc))
    labels = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance), within=()
    ).toDF("fingerprint", "label")
    labelled = store(distinct_fingerprints.join(labels, "fingerprint", "left"))
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    leaders = store(labelled.groupBy("label").agg(F.min("first").alias("leader")))
    leader_lookup = store(
        project(
            labelled.join(leaders, "label"),
            "fingerprint",
            leader_id="leader.id",
            leader_key="leader.key",
        )
    )
    return fingerprints.join(leader_lookup, "fingerprint").select(
        "id", "key", "fingerprint", "leader_id", "leader_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep one full row per :func:`find_near_duplicate_groups` group: its leader, deduplicated if repeated."""
    groups = find_near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    temp_columns = [make_temp_column_name("column") for _ in docs.columns]
    non_text_columns = [
        name
        for name, column in zip(temp_columns, docs.columns, strict=True)
        if column != text_column
    ]
    keyed_docs = docs.select("*", row_key(id_column, text_column)).toDF(
        *temp_columns, "key"
    )
    deduplicated = first_per_key(
        keyed_docs.withColumn("rest", to_json(struct(*non_text_columns))),
        ["key"],
        ["rest"],
    )
    leader_keys = groups.where("key = leader_key").select("key").distinct()
    return (
        deduplicated.join(leader_keys, "key", "left_semi")
        .select(*temp_columns)
        .toDF(*docs.columns)
    )


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b) over distinct fingerprints with the same connectivity as all pairs within ``max_distance``."""
    # A query matches entries that equal its probe, ignoring the bits not yet used as a key, which start at bit ``free``.
    queries = project(fingerprints, "fingerprint", probe="fingerprint", free="0")
    matches = []
    for segment_bits in _SEGMENT_BITS:
        entries = _generate_probes(
            queries.where("probe = fingerprint"), segment_bits, 0
        )
        capped_entries = top_per_key(
            entries, ["free", "bucket"], ["fingerprint"], _BUCKET_ENTRIES + 1
        )
        bucket_entries = when(
            F.count("*") <= _BUCKET_ENTRIES, collect_list("fingerprint")
        )
        buckets = store(
            capped_entries.groupBy("bucket", "free").agg(
                bucket_entries.alias("entries")
            )
        )
        # Force a sort-merge join: Spark estimates the probes' size from the unexploded queries and would broadcast them.
        candidates = _generate_probes(queries, segment_bits, max_distance).join(
            buckets.hint("merge"), ["bucket", "free"]
        )
        neighbours = f"filter(entries, entry -> bit_count(entry ^ fingerprint) BETWEEN 1 AND {max_distance:d})"
        verified = project(candidates, "fingerprint", "probe", "free", near=neighbours)
        verified = store(verified.where("near IS NULL OR size(near) > 0"))
        matches.append(verified.where("near IS NOT NULL").select("fingerprint", "near"))
        queries = verified.where("near IS NULL")
        if queries.isEmpty():
            break
    return reduce(DataFrame.union, matches).mapInArrow(
        _build_spanning_forests, "a bigint, b bigint"
    )


def _generate_probes(
    queries: DataFrame, segment_bits: int, max_distance: int
) -> DataFrame:
    """For each half of a query's free bits, generate probes for the buckets within half its remaining distance."""
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for count in range(max_distance // 2 + 1)
        for flipped_bits in combinations(range(segment_bits), count)
    ]
    mask_structs = ", ".join(
        f"struct(shiftleft({mask}L, {offset}), {segment_bits - offset})"
        for offset in (0, segment_bits)
        for mask in flip_masks
    )
    probes = queries.selectExpr(
        "fingerprint",
        "probe",
        "free",
        f"inline(array({mask_structs})) AS (flips, rest)",
    )
    probes = probes.withColumn("next", expr("probe ^ shiftleft(flips, free)"))
    within_distance = (
        f"2 * bit_count(flips) <= {max_distance:d} - bit_count(probe ^ fingerprint)"
    )
    # Skip symmetric lookups: when two entries would find each other, only the larger one probes.
    symmetry_filter = "probe <> fingerprint OR next <= probe"
    return project(
        probes.where(within_distance).where(symmetry_filter),
        "fingerprint",
        probe="next",
        free="free + rest",
        bucket=f"next & ~shiftleft({(1 << segment_bits) - 1}L, free + rest)",
    )


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each probe batch to one edge per fingerprint using union-find, keeping dense groups linear in size."""
    for batch in batches:
        for start in range(0, len(batch), _PROBE_BATCH_SIZE):
            queries, neighbours = batch.slice(start, _PROBE_BATCH_SIZE).columns
            edges = np.stack(
                [
                    np.repeat(queries.to_numpy(), neighbours.value_lengths()),
                    neighbours.flatten().to_numpy(),
                ]
            )
            nodes, edges = np.unique(edges, return_inverse=True)
            parents = np.arange(len(nodes))
            while edges.size:
                np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
                while not np.array_equal(parents, grandparents := parents[parents]):
                    parents = grandparents
                edges = parents[edges]
                edges = edges[:, edges[0] != edges[1]]
            yield pa.record_batch({"a": nodes, "b": nodes[parents]})
