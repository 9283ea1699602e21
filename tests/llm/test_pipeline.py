"""Tests for the corpus pipeline, using documents with one injected defect each."""

import corpus_pipeline
from tallyhouse.llm.corpus import stored
from tallyhouse.sources.literals import create_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("benchmark item", 30)


def write_corpus(spark, corpus_dir, rows):
    create_documents_df(spark, rows, CORPUS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 150, ("en", "fr")[doc_id % 2])
        for doc_id in range(30)
    }
    defective_texts = {
        40: "12345 ???",
        41: clean_texts[0],
        42: clean_texts[2].upper(),
        43: f"{generate_text(43, 99)} {BENCHMARK_ITEM}",
    }
    texts = (
        clean_texts
        | defective_texts
        | {44: f"{generate_text(44, 99)}\n{clean_texts[4]}!"}
    )
    rows = [
        (
            doc_id,
            text,
            "fr" if doc_id % 2 and doc_id < 30 else "en",
            f"s{doc_id % 3}",
            len(text),
        )
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    documents_df, expected_ids = spark.read.parquet(
        f"{corpus_dir}/documents.parquet"
    ), set(texts)
    expected_dtypes = documents_df.dtypes
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, defective_texts):
        documents_df = stored(stage(spark, documents_df, corpus_dir))
        expected_ids.remove(dropped_id)
        assert (
            documents_df.dtypes == expected_dtypes
            and {row.doc_id for row in documents_df.collect()} == expected_ids
        )
    assert documents_df.where("doc_id = 44").select("text", "n_chars").first() == (
        generate_text(44, 99),
        len(generate_text(44, 99)),
    )
    mixed_rows = corpus_pipeline.mix_sources(spark, documents_df, corpus_dir).collect()
    assert (
        abs(sum(len(row.text.split()) for row in mixed_rows) - 1.5 * (30 * 150 + 99))
        <= 3 * 75
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != 905
    ]
    mixed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert {(row.doc_id, row.text) for row in mixed_df.collect()} == {
        row[:2] for row in rows if (row[1] or "").strip()
    }


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
