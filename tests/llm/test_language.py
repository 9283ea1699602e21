"""Tests for language identification on held-out and mixed texts, and for Viterbi decoding against brute force."""

from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.language import (
    viterbi_decode,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic Latin-script text that belongs to no language.
GIBBERISH = " ".join(["xkqzj vvbkm qwpzk zzxcv kjpgf"] * 6)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for seed in range(20)
        for language in SYLLABLES
    ]
    invalid_rows = [
        (50, None, "en"),
        (51, "123", "digits"),
        (None, generate_text(0, 9, "fr"), None),
    ]
    return train_language_model(
        create_documents_df(spark, rows + invalid_rows, LABELLED_SCHEMA),
        documents_per_language=10,
    )


def predict_languages(spark, model, texts):
    return [
        row[0]
        for row in create_documents_df(spark, enumerate(texts))
        .select(model.identify("text"))
        .collect()
    ]


def test_identifies_language_of_held_out_documents(
    spark, small_corpus, small_documents
):
    true_labels = {row["doc_id"]: row["lang"] for row in small_documents}
    predictions = jobs.languages(spark, small_corpus).collect()
    held_out_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sum(held_out_correct) >= 0.95 * len(held_out_correct) > 0


def test_spans_split_at_language_switches(spark, model):
    segments = [
        generate_text(90, 30),
        generate_text(91, 60, "fr"),
        generate_text(92, 1, "ru"),
    ]
    mostly_english_text = (
        f"{generate_text(93, 20)} {generate_text(94, 1, 'fr')} {generate_text(95, 20)}"
    )
    mixed, mostly_english = predict_languages(
        spark, model, [text := "😀 " + ", ".join(segments), mostly_english_text]
    )
    assert [(text[start:end], lang) for start, end, lang in mixed.spans] == list(
        zip(segments, ["en", "fr", "ru"])
    )
    assert mixed.lang == "fr" and 0.6 < mixed.score < 0.75
    assert [span.lang for span in mostly_english.spans] == ["en"]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    *non_alphabetic, unknown_script = predict_languages(
        spark, model, [None, "", " 12 ?! ", "́😀", "漢字 かな"]
    )
    assert [tuple(prediction) for prediction in non_alphabetic] == [
        ("und", 0.0, [])
    ] * 4
    assert unknown_script.lang in model.languages and unknown_script.score == 0
    assert [tuple(span) for span in unknown_script.spans] == [(0, 5, "und")]
    assert model.languages == ("en", "fr", "ru")


def test_gibberish_does_not_count_toward_any_language(spark, model):
    segments = [generate_text(96, 40), GIBBERISH, generate_text(97, 40)]
    latin, cyrillic, mixed = predict_languages(
        spark, model, [GIBBERISH, "щжфц юэъщх фщжюц " * 9, text := " ".join(segments)]
    )
    assert (
        latin.lang in ("en", "fr")
        and cyrillic.lang == "ru"
        and latin.score == cyrillic.score == 0
    )
    assert [(text[start:end], lang) for start, end, lang in mixed.spans] == list(
        zip(segments, ["en", "und", "en"])
    )
    letter_counts = [len(segment.replace(" ", "")) for segment in segments]
    assert mixed.lang == "en" and mixed.score == pytest.approx(
        1 - letter_counts[1] / sum(letter_counts)
    )


def test_filter_drops_gibberish_but_keeps_text_with_one_unknown_word(spark, model):
    documents_df = create_documents_df(
        spark,
        [(1, GIBBERISH), (2, f"{generate_text(98, 5)} xkqzjv {generate_text(99, 5)}")],
    )
    assert_rows(
        filter_by_language_score(documents_df, model, least_score=0.99),
        [(2,)],
        "doc_id",
    )


def test_filter_preserves_all_columns(spark, model):
    documents_df = create_documents_df(
        spark, [row for row in EDGE_CASE_ROWS if row[0] not in (904, 905)]
    )
    filtered_df = filter_by_language_score(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df, zip([906, 906, 907, 907, None, -5]), "doc_id")


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(create_documents_df(spark, [], LABELLED_SCHEMA))
    assert [
        tuple(prediction)
        for prediction in predict_languages(spark, empty_model, ["some words"])
    ] == [("und", 0.0, [])]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 7, 1, 6, 7, 0])
    penalty = 1.5
    scores = rng.normal(0, 2, (3, lengths.sum())).astype(np.float32)
    labels = viterbi_decode(scores, lengths, penalty)
    for start, end in pairwise([0, *np.cumsum(lengths)]):

        def score_path(path):
            return scores[list(path), range(start, end)].sum() - penalty * sum(
                a != b for a, b in pairwise(path)
            )

        assert tuple(labels[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )
