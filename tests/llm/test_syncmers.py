"""Tests for syncmer fingerprints against their definition, and for similarity and shared passage detection."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.arrays import SubstringHashes
from tallyhouse.llm.syncmers import (
    decode_anchors,
    fingerprint,
    likeness,
    shared_passages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

K, S = 20, 5


def compare_fingerprints(spark, compare_fn, pairs):
    pairs_df = create_documents_df(spark, pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            compare_fn(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


def test_anchors_are_context_independent_closed_syncmers(spark):
    rows = [*EDGE_CASE_ROWS[:-1], (1, "z" * 60), (2, generate_text(2, 300, "ru"))]
    for text, encoded in (
        create_documents_df(spark, rows)
        .coalesce(1)
        .select("text", fingerprint("text", K, S))
        .collect()
    ):
        content = np.frombuffer((text or "").encode(), np.uint8)
        smer_hashes = (
            SubstringHashes(content[start : start + K]).of_width(S)
            for start in range(len(content) - K + 1)
        )
        expected = [
            start
            for start, hashes in enumerate(smer_hashes)
            if hashes.min() in (hashes[0], hashes[-1])
        ]
        assert decode_anchors(encoded)[1].tolist() == (expected or [0])
        assert np.diff(expected).max(initial=0) <= K - S


def test_only_equal_texts_have_equal_fingerprints(spark):
    rows = (
        create_documents_df(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[::-1])
        .select("text", fingerprint("text"))
        .collect()
    )
    texts = {text or "" for text, _ in rows}
    assert (
        len({(text or "", encoded) for text, encoded in rows})
        == len({encoded for _, encoded in rows})
        == len(texts)
    )


def test_similarity_is_fraction_of_shared_passages(spark):
    a, b, c, d, e = (generate_text(seed, 400) for seed in range(5))
    pairs = [(a, a), (a + b + c + d, a + b + c + e), (a + b, b + a), (a, b)]
    pairs += [(None, ""), ("hi", "ho"), ("z" * 9999, "z" * 9999)]
    assert compare_fingerprints(spark, likeness, pairs) == pytest.approx(
        [1, 0.75, 1, 0, 1, 0, 1], abs=0.03
    )


def test_locates_moved_passage(spark):
    left_prefix = generate_text(1, 50)
    passage = generate_text(2, 80)
    right_prefix = generate_text(3, 200)
    pairs = [
        (f"{left_prefix}<{passage}", f"{right_prefix}>{passage}!"),
        (left_prefix, right_prefix),
    ]
    [match], prefix_matches = compare_fingerprints(spark, shared_passages, pairs)
    assert match.right_start - match.left_start == len(right_prefix) - len(left_prefix)
    assert (
        0 < match.left_start - len(left_prefix) <= K
        and len(passage) - 3 * K < match.reach <= len(passage) - K
    )
    assert prefix_matches == []


def test_handles_null_fingerprints_and_empty_input(spark):
    null_fingerprint = lit(None).cast("string")
    comparison_cols = [
        compare_fn(fingerprint("text"), null_fingerprint)
        for compare_fn in (likeness, shared_passages)
    ]
    assert tuple(
        create_documents_df(spark, [(1, "a")]).select(comparison_cols).first()
    ) == (None, [])
    assert create_documents_df(spark, []).select(comparison_cols).collect() == []
