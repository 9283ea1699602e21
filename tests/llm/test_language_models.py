"""Tests that the unigram baseline matches SQL, and that context mixing gives valid probabilities favouring fluent text."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import context_mixing, jobs, unigrams
from tallyhouse.llm.context_mixing import train_context_mixing
from tallyhouse.statements import build_statement
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixing(
        create_documents_df(
            spark,
            [(seed, generate_text(seed, 300)) for seed in range(40)] + EDGE_CASE_ROWS,
        )
    )


def compute_code_lengths(spark, model, texts, schema="doc_id long, text string"):
    documents_df = create_documents_df(spark, enumerate(texts), schema)
    return [
        code_length.bits
        for (code_length,) in documents_df.select(model.code_length("text")).collect()
    ]


@pytest.mark.parametrize("broadcast_words", [100, 1 << 19])
def test_baseline_scores_match_reference_sql(
    spark, monkeypatch, tmp_path, sample_rows, broadcast_words
):
    monkeypatch.setattr(unigrams, "MOST_BROADCAST_WORDS", broadcast_words)
    texts = [text for _, text in sample_rows + EDGE_CASE_ROWS]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    held_out_ids = [
        doc_id
        for doc_id in range(len(texts))
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.register("held_out", pa.table({"doc_id": held_out_ids}))
        expected = sorted(connection.sql(build_statement("unigram_scores")).fetchall())
    actual = sorted(jobs.score_with_language_models(spark, str(tmp_path)).collect())
    assert [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) for row in actual
    ] == [row[:4] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-9
    )
    assert [row.doc_id for row in actual if row.held_out] == held_out_ids
    assert all(row.score < 0 for row in actual)
    assert (
        sorted(row.bits_per_byte for row in actual if row.held_out)[
            len(held_out_ids) // 2
        ]
        < 2.7
    )


def test_unseen_fluent_text_has_low_bits_per_byte(spark, model):
    fluent_text = generate_text("held out", 400)
    fluent_bpb, reversed_bpb = (
        bits / len(fluent_text)
        for bits in compute_code_lengths(spark, model, [fluent_text, fluent_text[::-1]])
    )
    # The synthetic language has an entropy of 1.8 bits per byte.
    assert 1.75 < fluent_bpb < 2.1 and reversed_bpb > 2 * fluent_bpb


def test_probabilities_sum_to_at_most_one(spark):
    model = train_context_mixing(
        create_documents_df(
            spark, [(1, "a")] * 300 + [(2, "b")] * 100 + [(3, None)] * 100
        )
    )
    texts = {b" ".join(bytes([byte]).lower().split()) for byte in range(256)}
    probabilities = dict(
        zip(
            texts,
            (
                2**-bits
                for bits in compute_code_lengths(
                    spark, model, texts, "doc_id long, text binary"
                )
            ),
        )
    )
    assert 0.95 < sum(probabilities.values()) <= 1
    assert [probabilities[text] for text in (b"a", b"b", b"")] == pytest.approx(
        [0.6, 0.2, 0.2], abs=0.05
    )


def test_mixer_adapts_within_document(spark, model, monkeypatch):
    out_of_distribution_texts = [generate_text("strange", 2000)[::-1]]
    (adaptive_bits,) = compute_code_lengths(spark, model, out_of_distribution_texts)
    monkeypatch.setattr(context_mixing, "_LONGEST_STEP", 0)
    assert (
        adaptive_bits
        < 0.9 * compute_code_lengths(spark, model, out_of_distribution_texts)[0]
    )


def test_scores_are_independent_of_other_rows(spark, model):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    partitioned_dfs = (documents_df.coalesce(1), documents_df.repartition(7))
    scored_dfs = (
        df.select("text", model.code_length("text")) for df in partitioned_dfs
    )
    coalesced_scores, repartitioned_scores = (set(df.collect()) for df in scored_dfs)
    assert coalesced_scores == repartitioned_scores and len(coalesced_scores) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert (
        len(
            {
                code_length
                for text, code_length in coalesced_scores
                if not (text or "").strip()
            }
        )
        == 1
    )


def test_models_handle_empty_training_data(spark):
    empty_df = create_documents_df(spark, [])
    assert compute_code_lengths(
        spark, train_context_mixing(empty_df), ["abc", None]
    ) == pytest.approx([32, 8])
    baseline_model = unigrams.train_unigram_model(empty_df)
    scored_df = baseline_model.score(
        create_documents_df(spark, [(1, "a b")] * 2 + [(None, None)]), col("doc_id")
    )
    assert sorted(map(tuple, scored_df.collect()), key=str) == [
        (1, 3, 0, 0.0),
        (1, 3, 0, 0.0),
        (None, 1, 0, 0.0),
    ]
    assert baseline_model.score(empty_df, "doc_id").isEmpty()
