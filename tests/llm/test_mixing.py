"""Tests for source mixing against hand-computed targets, and for balanced, unbiased sampling with the cube method."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import (
    weights_from_table,
    mix_documents,
    plan_mix,
    cyclic_weights,
)
from tallyhouse.sources.literals import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    FULL_ROW_SHUFFLE_PATTERN,
    create_documents_df,
)
from tests.support import plan_of, to_row_multiset

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = cyclic_weights([5, 2, 1])


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 600 words, B is capped at 40, then the null source at 280; a and b split the remainder 2:1.
    rows = [
        (1, "w " * 20, "B"),
        (2, "w " * 140, "a"),
        (3, "w " * 100, "b"),
        (4, "w " * 140, None),
    ]
    plan_df = plan_mix(
        create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        WEIGHTS,
        budget_share=1.5,
    )
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == pytest.approx({"B": 40, "a": 560 / 3, "b": 280 / 3, None: 280})


def test_excludes_unlisted_and_empty_sources(spark):
    rows = [
        (1, "a b", "listed"),
        (2, "a b c", "unlisted"),
        (3, None, "wordless"),
        (4, "a", None),
    ]
    weights_df = create_dataframe(
        spark,
        [("listed", 1.0), ("wordless", 1.0), (None, 1.0)],
        "source string, weight double",
    )
    plan_df = plan_mix(
        create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        weights_from_table(weights_df),
        budget_share=5,
    )
    assert {row.source: row.copies for row in plan_df.collect()} == {
        "listed": 2,
        "unlisted": 0,
        "wordless": 0,
        None: 2,
    }


@pytest.mark.parametrize("block_documents", [4096, 16])
def test_sources_are_balanced_regardless_of_partitioning(
    spark, cluster_like, monkeypatch, block_documents
):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", block_documents)
    rng = random.Random(0)
    sources = ["a", "a", "a", "b", "c", None]
    rows = [
        (doc_id, "w " * int(rng.expovariate(0.02)), rng.choice(sources))
        for doc_id in range(900)
    ]
    documents_df = create_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    plan_rows = plan_mix(documents_df, WEIGHTS, budget_share=1.2).collect()
    assert len(plan_rows) == len(rows)
    assert sorted(plan_rows) == sorted(
        plan_mix(documents_df.repartition(5), WEIGHTS, budget_share=1.2).collect()
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)


def test_flight_phase_preserves_inclusion_probabilities_and_totals():
    rng = np.random.default_rng(0)
    probabilities = rng.random(12)
    sizes = np.array([0, 0, 5, 5, 5, 5, 9, 20, 31, 80, 200, 5000])
    samples = np.array(
        [mixing.run_flight_phase(probabilities, sizes, rng) for _ in range(2000)]
    )
    assert np.allclose(samples @ sizes, probabilities @ sizes) and np.allclose(
        samples.sum(axis=1), probabilities.sum()
    )
    assert (np.count_nonzero(samples % 1, axis=1) <= 2).all()
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_landing_phase_receives_mostly_small_documents():
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(5, 1, 100).astype(int)
    max_undecided_sizes = [
        sizes[mixing.run_flight_phase(np.full(100, 0.437), sizes, rng) % 1 > 0].max()
        for _ in range(50)
    ]
    assert np.median(max_undecided_sizes) < np.median(sizes)


def test_mix_preserves_columns_and_matches_planned_copies(spark, cluster_like):
    documents_df = create_documents_df(
        spark,
        [(*row, source) for row in EDGE_CASE_ROWS for source in ("a", "b", None)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    planned_copies = Counter()
    for row in plan_mix(documents_df, WEIGHTS, 1.5).collect():
        planned_copies[row.doc.doc_id, row.source] += row.copies
    mixed_df = mix_documents(documents_df, WEIGHTS, 1.5)
    assert mixed_df.columns == documents_df.columns
    assert to_row_multiset(mixed_df, "doc_id", "source") == planned_copies
    assert len(FULL_ROW_SHUFFLE_PATTERN.findall(plan_of(mixed_df))) == 1


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(
        create_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA), WEIGHTS
    ).isEmpty()
