"""Tests for containment search against a brute-force comparison of documents and benchmark items."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import score_contamination, drop_contaminated
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    get_shingles,
)
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def compute_expected_contamination(rows, items, threshold):
    item_shingles = [set(get_shingles(text, 5)) for _, text in set(items)]
    for doc_id, text in rows:
        doc_shingles = set(get_shingles(text, 5))
        scores = [
            containment
            for shingles in item_shingles
            if shingles
            and (containment := len(shingles & doc_shingles) / len(shingles))
            >= threshold
        ]
        yield doc_id, bool(scores), len(scores), float(f"{max(scores, default=0):.10g}")


@pytest.mark.parametrize(("threshold", "filter_words"), [(0.8, 1 << 22), (0.5, 256)])
def test_contamination_scores_match_brute_force(
    spark, cluster_like, monkeypatch, small_corpus, sample_rows, threshold, filter_words
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_WORDS", filter_words)
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{small_corpus}/benchmark.parquet").to_pylist()
    ]
    rows = sample_rows + EDGE_CASE_ROWS
    for size in (5, 9, 14, 24, 37, 70, 304):
        words = generate_text(f"item {size}", size).split()
        items.append((1000 + size, " ".join(words)))
        # Embed item prefixes with containment just below, at and just above the threshold.
        for prefix_length in (
            int(threshold * (size - 4)) + 4 + offset for offset in (-1, 0, 1)
        ):
            rows.append(
                (
                    len(rows) + 2000,
                    f"{generate_text(prefix_length, 700)}\n{'  '.join(words[:prefix_length]).upper()} {generate_text(size, 9)}",
                )
            )
    items += [
        (None, generate_text("repeated", 20)),
        (7001, None),
        (7002, ""),
        (7003, "one"),
        (7004, "the"),
    ]
    items += [
        (item_id, generate_text("very long", 30)) for item_id in (7005, 7005, 7006)
    ]
    items += [(7007, generate_text("first of one ID", 9))]
    scored_df = score_contamination(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, ITEM_SCHEMA),
        threshold,
    )
    assert_rows(scored_df, compute_expected_contamination(rows, items, threshold))


def test_drops_only_contaminated_rows(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    items = [(1, generate_text("first of one ID", 12)), (2, generate_text("no ID", 12))]
    filtered_df = drop_contaminated(
        documents_df, create_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert filtered_df.columns == documents_df.columns
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if not any(item in (row[1] or "") for _, item in items)
    ]
    assert len(clean_rows) == len(EDGE_CASE_ROWS) - 2
    assert_rows(filtered_df, clean_rows, "doc_id", "text")


def test_handles_empty_inputs(spark):
    assert_rows(
        score_contamination(
            create_documents_df(spark, [(1, "a")]),
            create_documents_df(spark, [], ITEM_SCHEMA),
        ),
        [(1, False, 0, 0.0)],
    )
    assert score_contamination(
        create_documents_df(spark, []),
        create_documents_df(spark, [(1, "a")], ITEM_SCHEMA),
    ).isEmpty()
