"""Chat formatting: split conversations into training windows within a token budget, each with a loss mask.

Uses only built-in Spark functions. Prefix sums of per-turn token counts first split a conversation into blocks
of bounded size, so that even a very long one is distributed across tasks, and then split each block into windows.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tallyhouse.operators.ordering import (
    last_preceding,
    compute_running_aggregates,
    sum_preceding,
)

_MARKER_TOKENS = 2
_BUDGETS_PER_BLOCK = 16
_WINDOW_STARTS_SCHEMA = "array<struct<position: long, start: long, history_start: long, full_at: long, system_position: long>>"
_MASK_SCHEMA = "struct<chars: int, spans: array<struct<start: int, length: int>>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close a turn, keyed by role.

    A role missing from ``markers`` is rendered as ``other[0]``, its name, ``other[1]``, the text and ``other[2]``.
    To prevent turn injection, role names and texts are escaped: backslashes are doubled and a backslash is
    inserted after the first character of each control string. This requires every control string to be
    enclosed in ``<>`` or ``[]`` and to contain no other bracket or backslash.
    """

    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        if unsafe := [
            control
            for control in self.controls
            if not re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
        ]:
            raise ValueError(
                f"These control strings cannot be escaped safely: {unsafe}"
            )
        if len(
            {self.other[0], *(opening for opening, _ in self.markers.values())}
        ) <= len(self.markers):
            raise ValueError("Each role needs an opening of its own")

    @property
    def controls(self) -> list[str]:
        return [*chain.from_iterable(self.markers.values()), *self.other]

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        suffix_pattern = "|".join(re.escape(control[1:]) for control in self.controls)
        return regexp_replace(
            text, rf"([\\<\[])(?:(?<=\\)|(?={suffix_pattern}))", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the opening marker for a turn with the given role."""
        fallback = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        return coalesce(
            _map_lookup(role, {name: pair[0] for name, pair in self.markers.items()}),
            fallback,
        )

    def closing(self, role: Column) -> Column:
        """Return the closing marker for a turn with the given role."""
        return coalesce(
            _map_lookup(role, {name: pair[1] for name, pair in self.markers.items()}),
            lit(self.other[2]),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""
        custom_role_pattern = (
            f"{re.escape(self.other[0])}(.*?){re.escape(self.other[1])}"
        )
        control_pattern = "|".join(map(re.escape, self.controls))
        pattern = rf"(?s)(?:{custom_role_pattern}|({control_pattern}))((?:[^<\[]++|(?!{control_pattern}).)*+)(?:{control_pattern})"
        role_by_opening = {opening: name for name, (opening, _) in self.markers.items()}

        def parse_turn(turn: Column) -> Column:
            name, opening, body = (
                regexp_extract(turn, pattern, group) for group in (1, 2, 3)
            )
            role = coalesce(_map_lookup(opening, role_by_opening), self.unescape(name))
            return struct(role.alias("role"), self.unescape(body).alias("text"))

        return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)


def estimated_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per run of up to eight letters or other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,8}|\S"))


def format_windows(
    conversations: DataFrame,
    budget: int = 1024,
    history: int = 256,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows of whole turns.

    A window repeats the most recent system turn and as many preceding turns as fit in ``history`` tokens,
    then adds new turns until ``budget`` is reached. Every turn is new in exactly one window, and assistant
    text is included in the loss mask only in that window.

    Returns ``conv_id``, ``first_turn`` (the zero-based position of the first new turn), ``n_repeated``,
    ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans`` (zero-based ``start`` and ``length``, in code points).

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Turns are
    ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. An oversized turn is never
    truncated: it gets a window without history, flagged ``over_budget``. Other columns are ignored, and empty
    input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("The history must be shorter than the budget")
    blocks = _group_turns_into_blocks(
        _add_turn_offsets(conversations, count_tokens),
        _BUDGETS_PER_BLOCK * budget,
        history,
    )
    windows = blocks.select(
        "conv_id",
        "turns",
        explode(_find_window_starts(budget, history)).alias("opening"),
    )
    window_start = col("opening")

    def is_in_window(turn: Column) -> Column:
        in_range = (turn.start >= window_start.history_start) & (
            turn.start + turn.tokens <= window_start.full_at
        )
        return in_range | turn.position.isin(
            window_start.position, window_start.system_position
        )

    def render_turn(turn: Column) -> Column:
        return struct(
            template.opening(turn.role).alias("head"),
            template.escape(turn.text).alias("body"),
            template.closing(turn.role).alias("tail"),
            turn.tokens.alias("tokens"),
            (turn.position < window_start.position).alias("repeated"),
            (turn.role == "assistant").alias("target"),
        )

    parts = transform(F.filter("turns", is_in_window), render_turn)
    n_tokens = aggregate(
        "parts.tokens", lit(0).cast("long"), lambda total, tokens: total + tokens
    )
    return windows.select(
        "conv_id", window_start.position.alias("first_turn"), parts.alias("parts")
    ).select(
        "conv_id",
        "first_turn",
        size(F.filter("parts", lambda part: part.repeated)).alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        array_join(
            transform("parts", lambda part: concat(part.head, part.body, part.tail)), ""
        ).alias("text"),
        aggregate(
            "parts", struct(lit(0), array()).cast(_MASK_SCHEMA), _extend_mask
        ).spans.alias("loss_spans"),
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse each window's text, adding its ``new_turns`` (role and text) and unescaped ``targets`` as columns."""
    new_turns = F.filter(
        template.parse(col("text")), lambda _, index: index >= col("n_repeated")
    )
    targets = transform(
        "loss_spans",
        lambda span: template.unescape(substring("text", span.start + 1, span.length)),
    )
    return windows.withColumns({"new_turns": new_turns, "targets": targets})


def _add_turn_offsets(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Add each turn's ``position``, token offset ``start`` and most recent preceding ``system`` turn."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    tokens = count_tokens(text).cast("long") + _MARKER_TOKENS
    turns = conversations.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        tokens.alias("tokens"),
    )
    system_turn = when(col("role") == "system", struct("tokens", "role", "text"))
    return compute_running_aggregates(
        turns.withColumns({"one": lit(1), "own_system": system_turn}),
        ["conv_id"],
        [asc_nulls_last("turn"), "role", "text"],
        position=sum_preceding("one"),
        start=sum_preceding("tokens"),
        system=last_preceding("own_system"),
    )


def _group_turns_into_blocks(
    turns: DataFrame, block_tokens: int, history: int
) -> DataFrame:
    """Group ``turns`` by start offset into blocks of ``block_tokens``, each prefixed with the turns it may repeat."""
    current_block, overlap_block = (
        offset - offset % block_tokens
        for offset in (col("start"), col("start") + history)
    )
    assigned_turns = turns.withColumn(
        "block_start", explode(array_distinct(array(current_block, overlap_block)))
    )
    blocks = assigned_turns.groupBy("conv_id", "block_start").agg(
        collect_list(struct("position", "start", "tokens", "role", "text")).alias(
            "turns"
        ),
        min_by("system", "position").alias("system"),
    )
    # Give a system turn from before the block a negative offset, so it falls outside every history range.
    sentinel = lit(-block_tokens).cast("long")
    prior_system = when(
        isnotnull("system"),
        struct(sentinel.alias("position"), sentinel.alias("start"), "system.*"),
    )
    return blocks.withColumn(
        "turns", sort_array(array_compact(concat(array(prior_system), "turns")))
    )


def _find_window_starts(budget: int, history: int) -> Column:
    """Find the turns that start a window: the block's first, and each that would overflow the previous window."""

    def start_window(turn: Column) -> Column:
        system_turns = F.filter(
            "turns",
            lambda other: (other.role == "system") & (other.position < turn.position),
        )
        system_turn = try_element_at(system_turns, lit(-1))
        remaining_budget = budget - coalesce(system_turn.tokens, lit(0))
        lookback = greatest(lit(0), least(lit(history), remaining_budget - turn.tokens))
        return transform(
            array(turn.start - lookback),
            lambda min_start: build_window_bounds(turn, system_turn, min_start),
        )

    def build_window_bounds(
        turn: Column, system_turn: Column, min_start: Column
    ) -> Column:
        history_start = array_min(
            F.filter("turns.start", lambda start: start >= min_start)
        )
        extra_system_tokens = when(
            system_turn.start < history_start, system_turn.tokens
        ).otherwise(0)
        end_offset = history_start + budget - extra_system_tokens
        return struct(
            turn.position, turn.start, history_start, end_offset, system_turn.position
        )

    def update_window_starts(window_starts: Column, turn: Column) -> Column:
        end_offset = coalesce(try_element_at(window_starts, lit(-1)).full_at, lit(0))
        is_start = (turn.start >= col("block_start")) & (
            turn.start + turn.tokens > end_offset
        )
        return when(
            is_start,
            concat(window_starts, start_window(turn).cast(_WINDOW_STARTS_SCHEMA)),
        ).otherwise(window_starts)

    return aggregate("turns", array().cast(_WINDOW_STARTS_SCHEMA), update_window_starts)


def _extend_mask(mask: Column, part: Column) -> Column:
    start = mask.chars + F.length(part.head)
    length = F.length(part.body)
    extended_spans = concat(
        mask.spans, array(struct(start.alias("start"), length.alias("length")))
    )
    spans = when(part.target & ~part.repeated, extended_spans).otherwise(mask.spans)
    return struct(
        (start + length + F.length(part.tail)).alias("chars"), spans.alias("spans")
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )
