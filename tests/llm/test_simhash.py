"""Tests for SimHash fingerprinting and near-duplicate clustering."""

import random
from itertools import combinations

import pytest

from ledgerloom.llm.jobs import simhash_near_dedup
from ledgerloom.llm.simhash import drop_near_duplicates, find_spanning_edges
from tests.llm import brute_force
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)


def test_report_matches_brute_force_on_samples_and_edge_cases(
    spark, corpus, sample_texts
):
    words = generate_text(1, 900).split()
    overlapping_texts = [
        " ".join(words[start : start + 800]) for start in range(0, 100, 4)
    ]
    rows = with_edge_case_rows(
        [
            *sample_texts[:400],
            *overlapping_texts,
            "a b c d",
            "A\tB\nC  D",
            generate_text(2, 70_000),
        ]
    )
    expected = to_sorted_tuples(brute_force.simhash_report(rows))
    assert len({component for *_, component in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    assert (
        to_sorted_tuples(
            simhash_near_dedup(spark, corpus(documents=documents(spark, rows)))
        )
        == expected
    )


@pytest.mark.parametrize("distance", [1, 3])
def test_connected_components_match_brute_force_with_oversized_buckets(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, bits):
        return (value ^ sum(1 << bit for bit in bits)) % 2**64 - 2**63

    centre_a = rng.getrandbits(64)
    centre_b = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre_a, rng.sample(range(32, 64), 6)) for _ in range(600)
    }
    fingerprints |= {
        flip_bits(centre_a, [*rng.sample(range(32, 64), 6), rng.randrange(32)])
        for _ in range(300)
    }
    fingerprints |= {
        flip_bits(centre_b, bits) for bits in combinations(range(16, 30), 3)
    }
    fingerprints |= {
        flip_bits(
            centre_b, [*rng.sample(range(16, 30), 3), *rng.sample(range(64), n % 5)]
        )
        for n in range(300)
    }
    for _ in range(100):
        base = rng.getrandbits(64)
        fingerprints |= {
            flip_bits(base, []),
            flip_bits(base, rng.sample(range(64), rng.randint(1, 4))),
        }

    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, distance).collect()
    assert brute_force.classes(fingerprints, edges) == brute_force.classes(
        fingerprints, brute_force.near_pairs(fingerprints, distance)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a.upper().replace("É", "é").replace("Ö", "ö")),
        (None, text_a),
        (None, text_c),
    ]
    rows += [
        (5, text_b, "de"),
        (5, text_b, "de"),
        (5, text_b, "en"),
        (8, None),
        (9, " "),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "lang", "key")
    ) == to_sorted_tuples(
        [(3, "xx", "key"), (5, "de", "key"), (8, "xx", "key"), (None, "xx", "key")]
    )
