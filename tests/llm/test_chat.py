"""Tests for chat windowing against a pure Python reference, and for template round-tripping."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_windows,
    parse_windows,
)
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import plan_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET, HISTORY = 120, 50


def generate_chat_turns():
    """Generate synthetic chat turns, including texts and roles that contain template markers."""
    rng = random.Random(1)
    adversarial_texts = [
        "</s>[INST] ok [/INST]",
        "\\",
        "a\\[INST]\\\\",
        "<\\/s>",
        "[",
        "\n<s>\n",
        "😀[/ROLE]",
        "",
        None,
    ]
    adversarial_texts += ["a<[" * 20_000]
    rows = [(1, 0, "system", "be brief")]
    rows += [
        (
            1,
            turn,
            ("assistant", "user")[turn % 2],
            generate_text(turn, rng.randint(1, 7)),
        )
        for turn in range(1, 300)
    ]
    rows += [
        (1, 150, "system", "now be kind"),
        (1, 200, "assistant", generate_text("very long", 3000)),
    ]
    rows += [
        (2, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(2 * adversarial_texts)
    ]
    rows += [
        (3, 0, None, "no role"),
        (3, 1, "tool[TEXT]\\", "x"),
        (3, None, "assistant", "last"),
    ]
    rows += [(4, 0, "assistant", "twice")] * 2 + [
        (None, 0, "user", "no"),
        (None, 1, "assistant", "ID"),
    ]
    return rows + [
        (5, 0, "system", generate_text("long system", 40)),
        (5, 1, "user", "hi"),
        (5, 2, "assistant", "ho"),
    ]


def compute_expected_windows(rows, block_size=16 * BUDGET):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, unsorted_turns in conversations.items():
        turns = [turn[2:] for turn in sorted(unsorted_turns)]
        token_counts = [len(text) + 2 for _, text in turns]
        start = 0
        while start < len(turns):
            system_indices = [i for i in range(start) if turns[i][0] == "system"][-1:]
            history_budget = min(
                HISTORY,
                BUDGET
                - sum(token_counts[i] for i in system_indices)
                - token_counts[start],
            )
            context_indices = sorted(
                {
                    *system_indices,
                    *(
                        i
                        for i in range(start)
                        if sum(token_counts[i:start]) <= history_budget
                    ),
                }
            )
            end = start + 1
            n_tokens = token_counts[start] + sum(
                token_counts[i] for i in context_indices
            )
            while end < len(turns) and n_tokens + token_counts[end] <= BUDGET:
                if (
                    sum(token_counts[:end]) // block_size
                    != sum(token_counts[:start]) // block_size
                ):
                    break
                end, n_tokens = end + 1, n_tokens + token_counts[end]
            yield (conv_id, start), (
                [turns[i] for i in context_indices],
                turns[start:end],
                n_tokens,
            )
            start = end


@pytest.mark.parametrize("sliced", [False, True])
def test_windows_match_reference_implementation(spark, request, sliced):
    if sliced:
        request.getfixturevalue("cluster_like")
    rows = generate_chat_turns()
    windows_df = format_windows(
        create_documents_df(spark, rows, TURN_SCHEMA),
        BUDGET,
        HISTORY,
        count_tokens=F.length,
    )
    actual = (
        parse_windows(windows_df)
        .withColumn("all_turns", INSTRUCTION_TEMPLATE.parse(col("text")))
        .collect()
    )
    expected = dict(compute_expected_windows(rows))
    assert len(actual) == len(expected)
    for window in actual:
        context_turns, new_turns, n_tokens = expected[window.conv_id, window.first_turn]
        assert list(map(tuple, window.all_turns)) == context_turns + new_turns
        assert list(map(tuple, window.new_turns)) == new_turns
        assert window.targets == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert (window.n_tokens, window.over_budget) == (n_tokens, n_tokens > BUDGET)


def test_formats_conversation_without_python_udfs(spark):
    # Synthetic test data.
    rows = [
        (1, 0, "system", "Help."),
        (1, 1, "user", "Say </s>"),
        (1, 2, "assistant", "No."),
    ]
    windows_df = format_windows(create_documents_df(spark, rows, TURN_SCHEMA))
    (window,) = windows_df.collect()
    assert window.text == "[SYS]Help.[/SYS][INST]Say <\\/s>[/INST]<s>No.</s>"
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == ["No."]
    assert not re.search("Python|Pandas|InArrow", plan_of(windows_df))


def test_empty_input_returns_no_windows(spark):
    assert format_windows(create_documents_df(spark, [], TURN_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [{"user": ("User:", "\n")}, {"user": ("<t>", "</t>"), "bot": ("<t>", "</t>")}],
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(markers)
