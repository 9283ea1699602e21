"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import os
import random

import pytest

from tallyhouse.llm.lines import drop_duplicate_lines, deduplicate_document_lines
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows


def is_within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    pos = len(os.path.commonprefix([a, b]))
    return (
        a[pos + 1 :] == b[pos + 1 :]
        or a[pos:] == b[pos + 1 :]
        or a[pos + 1 :] == b[pos:]
    )


def compute_expected_results(rows, min_chars):
    seen_lines, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        n_near_duplicates = 0
        for line in lines:
            is_eligible = len(line) >= min_chars and line.encode().strip()
            if is_eligible and any(
                is_within_one_edit(line, other) for other in seen_lines
            ):
                n_near_duplicates += line not in seen_lines
            else:
                retained_lines.append(line)
            if is_eligible:
                seen_lines.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
            n_near_duplicates,
        )
    return [results[row] for row in rows]


def generate_edited_lines():
    """Generate documents with lines of varying length and copies with one or two edits at varying positions."""
    rng = random.Random(0)

    def apply_random_edit(line, pos):
        return (
            line[:pos] + rng.choice(["", "é", "😀"]) + line[pos + rng.randint(0, 1) :]
        )

    lines = []
    for length in [*range(1, 40), 63, 64, 65, 500, 20_001]:
        for pos in {
            0,
            length // 2 - 1,
            length // 2,
            length // 2 + 1,
            length - 1,
            length,
            rng.randrange(length),
        }:
            line = generate_text(f"{length} {pos}", length, rng.choice(["en", "ru"]))[
                :length
            ]
            edited_line = apply_random_edit(line, max(pos, 0))
            lines += [
                line,
                (
                    edited_line
                    if rng.random() < 0.8
                    else apply_random_edit(edited_line, rng.randrange(length))
                ),
            ]
    lines += [f"page {number}" for number in range(300)]
    rng.shuffle(lines)
    return [(2000 + i, "\n".join(lines[i : i + 9])) for i in range(0, len(lines), 9)]


@pytest.mark.parametrize(("min_chars", "salted"), [(1, False), (12, True)])
def test_line_deduplication_matches_brute_force(
    spark, request, sample_rows, min_chars, salted
):
    if salted:
        request.getfixturevalue("cluster_like")
    rows = sample_rows + EDGE_CASE_ROWS + generate_edited_lines()
    assert_rows(
        drop_duplicate_lines(create_documents_df(spark, rows), min_chars),
        compute_expected_results(rows, min_chars),
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (1, "cat\n\nsat down"),
        (2, "cut\n\nran off\nran off"),
        (2, "cut\n\nran off\nran off"),
        (3, "cub\n "),
    ]
    documents_df = create_documents_df(spark, [*rows, (4, None), (5, " ")])
    deduplicated_df = deduplicate_document_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df,
        [rows[0], (2, "\nran off"), (2, "\nran off"), (4, None), (5, " ")],
        "doc_id",
        "text",
    )


def test_handles_long_lines_and_large_line_counts(spark):
    line = generate_text("one line", 100_000, "fr")
    rows = [(1, line), (2, f"{line[:-9]}X{line[-8:]}"), (3, "again\n" * 100_000)]
    counts_df = drop_duplicate_lines(create_documents_df(spark, rows)).drop("text")
    assert_rows(counts_df, [(1, 1, 0, 0), (2, 1, 1, 1), (3, 100_001, 99_999, 0)])


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).isEmpty()
