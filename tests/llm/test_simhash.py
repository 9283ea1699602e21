"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import simhash
from tallyhouse.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    FULL_ROW_SHUFFLE_PATTERN,
    create_documents_df,
    generate_text,
    get_shingles,
)
from tests.support import assert_rows, plan_of


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def compute_expected_fingerprint(text):
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in get_shingles(text, 3)]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark, sample_rows):
    rows = (
        sample_rows
        + EDGE_CASE_ROWS
        + [(1000 + n, generate_text("edited", 900) + " more" * n) for n in range(6)]
    )
    fingerprints = [compute_expected_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 3)
    )
    fingerprints_with_ids = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other_fingerprint in fingerprints_with_ids
                    if other_fingerprint in components[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert any(len(members) > 1 for members in components.values())
    assert_rows(
        simhash.group_near_duplicates(create_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize(
    ("distance", "block_points"), [(3, 2048), (3, 40), (1, 2048), (5, 2048)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, cluster_like, monkeypatch, distance, block_points
):
    monkeypatch.setattr(simhash, "BLOCK_POINTS", block_points)
    monkeypatch.setattr(simhash, "PROBE_STEP", 2)
    rng = random.Random(distance)

    def flip_random_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_random_bits(centre, distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, 6), range(0, 64, 4))
        for _ in range(400)
    ]
    fingerprints = {
        to_signed_int64(bits) for bits in centres + neighbours + dense_cluster
    }
    edges = simhash.build_fingerprint_edges(
        create_dataframe(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_deduplication_keeps_one_full_row_per_group(spark, cluster_like):
    rows = [
        (3, generate_text(1, 30)),
        (2, generate_text(1, 30).upper()),
        (None, generate_text(1, 30)),
        (5, "x"),
        (5, "x"),
        (7, None),
        (8, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df,
        [(2, "leader"), (5, "leader"), (7, "leader")],
        "doc_id",
        "leader",
    )
    assert len(FULL_ROW_SHUFFLE_PATTERN.findall(plan_of(deduplicated_df))) == 1


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(create_documents_df(spark, [])).isEmpty()
