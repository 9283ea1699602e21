"""Tests for repeated passage removal against a brute-force count of all byte windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import repeats
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


def compute_expected_results(rows, window):
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        content[start : start + window]
        for content in contents
        for start in range(len(content) - window + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if window_counts[content[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(content), spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )


def generate_repeated_passages(window):
    """Generate repeats just under, at and over the window size, periodic texts, and one passage in many contexts."""
    texts = []
    for length in (window - 1, window, window + 1):
        passage = generate_text(length, 99)[:length]
        texts += [
            f"{generate_text(-length, 40)}<{passage}>",
            f"[{passage}]{generate_text(length + 999, 40)}",
            passage[:-1],
        ]
    intra_doc_passage = generate_text("inner", 60, "ru")
    shared_passage = generate_text("common", 45)
    split_passage = generate_text("parted", 99)[:window]
    texts += [
        f"{intra_doc_passage} - {intra_doc_passage}",
        "a" * window,
        "b" * (window + 1),
        "cd" * window,
        split_passage[:9],
        split_passage[9:],
        split_passage,
    ]
    texts += [
        f"{generate_text(seed, 12, 'fr')} {shared_passage} {generate_text(-seed, 12, 'fr')}"
        for seed in range(1, 30)
    ]
    return list(enumerate(texts, 2000))


@pytest.mark.parametrize(
    ("window", "most_bucket_runs"), [(200, 8192), (200, 2), (21, 50)]
)
def test_repeat_removal_matches_brute_force(
    spark, cluster_like, monkeypatch, sample_rows, window, most_bucket_runs
):
    monkeypatch.setattr(repeats, "MOST_BUCKET_RUNS", most_bucket_runs)
    rows = sample_rows + EDGE_CASE_ROWS + generate_repeated_passages(window)
    result_rows = repeats.remove_repeats(
        create_documents_df(spark, rows), window
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter(compute_expected_results(rows, window))


@pytest.mark.parametrize("window", [1, 7, 8, 13, 17])
def test_radix_sort_groups_only_identical_windows(window):
    content = bytes(random.Random(window).choices(b"\x00\xff", k=3000))
    starts = np.arange(len(content) - window + 1)
    groups = starts // 1000
    copies = np.where(starts % 97, 1, 2)
    window_counts = Counter(
        (group, content[start : start + window]) for start, group in zip(starts, groups)
    )
    expected = [
        window_counts[groups[start], content[start : start + window]] > 1
        or copies[start] > 1
        for start in starts
    ]
    assert (
        repeats.find_duplicate_windows(
            np.frombuffer(content, np.uint8), starts, groups, copies, window
        ).tolist()
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(create_documents_df(spark, [])).isEmpty()
