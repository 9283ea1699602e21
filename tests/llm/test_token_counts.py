"""Tests for token counts, using the tokenizers library as the reference."""

import json
import os
import random
import re
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, token_counts
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_rows

# Synthetic texts covering special tokens, contractions, unusual whitespace and recently added Unicode characters.
EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "a<|startoftext|><|endoftext|> b <|ENDOFTEXT|> <|endoftext|",
    "It'S we'LL don't '' 'sup ?!'re 12345 ½²",
    "a\x1cb\x85c d​e᠎f　g  \n\n h ",
    "ΣΊΣΥΦΟΣ İI ǅ ẞ Ᲊ \U00010d50 \U0001e6c0 \U00011938",
    "a" * 20_001,
    "ab" * 5000 + "!" * 3000,
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_fast_path_texts():
    """Generate texts covering every character pre-tokenized without the library, mixed with random fillers."""
    rng = random.Random(0)
    safe_chars = re.sub(
        token_counts._UNSAFE_CHAR_PATTERN, "", "".join(map(chr, range(0xD800)))
    )
    fillers = ["", "", "a", "Z", "1", " ", "  ", "'", "!"]
    chunks = (
        safe_chars[start : start + 20]
        for start in [*range(0, len(safe_chars), 20), *range(0, 1300, 3)]
    )
    return [
        "".join(character + rng.choice(fillers) for character in chunk)
        for chunk in chunks
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer(spark, monkeypatch, sample_rows, name):
    monkeypatch.setattr(token_counts, "_REMEMBERED_PIECES", 500)
    rows = (
        sample_rows
        + EDGE_CASE_ROWS
        + list(enumerate(EDGE_CASE_TEXTS + generate_fast_path_texts()))
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    count_tokens = token_counts.build_token_counter(spark, get_tokenizer_path(name))
    actual = (
        create_documents_df(spark, rows).select("text", count_tokens("text")).collect()
    )
    assert len(actual) == len(rows)
    assert [
        text
        for text, count in actual
        if count != len(tokenizer.encode(text or "", add_special_tokens=False))
    ] == []


def test_job_flags_long_documents(spark, tmp_path):
    rows = [(1, "a " * 2048), (2, "a " * 2049), (3, None), (4, "é")]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 4096, 2048, False),
        (2, 4098, 2049, True),
        (3, 0, 0, False),
        (4, 2, 1, False),
    ]
    assert_rows(jobs.count_document_tokens(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_counts(spark):
    count_tokens = token_counts.build_token_counter(
        spark, get_tokenizer_path("word_bpe_49k.json")
    )
    assert create_documents_df(spark, []).select(count_tokens("text")).collect() == []


def test_rejects_unsupported_pre_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="pre-tokenizer"):
        token_counts.build_token_counter(spark, str(tmp_path / "prefixed.json"))
