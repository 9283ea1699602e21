"""Count byte-pair encoding (BPE) tokens without materialising them.

Each pre-token starts as a linked list with one symbol per byte. A min-heap selects the lowest-ranked adjacent pair
until no merges remain; the count is the number of symbols minus the merges. Workers cache recent pre-token counts.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import iter_text_bytes

# Default split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches anything outside the long-established Latin, basic Greek and Cyrillic, punctuation, kana, Han and Hangul
# ranges. Unicode versions differ on newer characters, so matching texts are split by the tokenizers library.
_UNSAFE_CHAR_PATTERN = "[^\0-ɏΆ-ώЀ-џ - €　-〩ぁ-ヾ一-龥가-힣]"

_REMEMBERED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 32
_SYMBOL_BITS = 32
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1


def build_token_counter(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[Column | str], Column]:
    """Build a UDF that reproduces the token counts of the byte-level BPE tokenizer in a ``tokenizer.json`` file.

    No BOS or EOS token is added, and a special token in the text counts as one. Null or empty text has zero
    tokens. Rows are counted independently and without truncation, in O(n log n) time for the longest pre-token.
    Files with unsupported settings that would affect the counts are rejected.
    """
    description = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = description["model"]
    pretokenizer_config = description | {
        "model": {"type": "BPE", "vocab": {}, "merges": []}
    }
    _PreTokenizer(pretokenizer_config)
    # Workers reuse broadcast values across tasks, so both cache generations persist between tasks.
    broadcast_state = spark.sparkContext.broadcast((_build_merge_tables(model), {}, {}))

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pretokenizer = _PreTokenizer(pretokenizer_config)
        counter = _CachedTokenCounter(*broadcast_state.value)

        def count_tokens(text: bytes) -> int:
            segments = pretokenizer.between_specials(text.decode(errors="replace"))
            return (
                len(segments)
                - 1
                + sum(
                    counter.total(pretokenizer.pieces(segment)) for segment in segments
                )
            )

        for texts in batches:
            yield pa.array(map(count_tokens, iter_text_bytes(texts)), pa.int64())

    return count_tokens_udf


def count_bpe_tokens(symbols: list[int], merges: dict[int, int]) -> int:
    """Return the number of tokens left after applying all merges. Modifies ``symbols`` in place.

    ``merges`` maps (left symbol, right symbol) to (rank, merged symbol), with each pair packed into one integer.
    Rank ties go to the leftmost pair. Stale heap entries are skipped.
    """
    size = remaining = len(symbols)
    get_merge = merges.get
    heap = [
        (merge, pos)
        for pos in range(size - 1)
        if (merge := get_merge(symbols[pos] << _SYMBOL_BITS | symbols[pos + 1]))
    ]
    heapify(heap)
    # The sentinel -1 never merges. It marks both ends of the list and the slots freed by merges.
    symbols.append(-1)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while heap:
        merge, pos = heappop(heap)
        right = next_pos[pos]
        if get_merge(symbols[pos] << _SYMBOL_BITS | symbols[right]) != merge:
            continue
        remaining -= 1
        symbols[pos] = merged_symbol = merge & _SYMBOL_MASK
        symbols[right] = -1
        next_pos[pos] = right = next_pos[right]
        prev_pos[right] = pos
        left = prev_pos[pos]
        if merge := get_merge(symbols[left] << _SYMBOL_BITS | merged_symbol):
            heappush(heap, (merge, left))
        if merge := get_merge(merged_symbol << _SYMBOL_BITS | symbols[right]):
            heappush(heap, (merge, pos))
    return remaining


class _CachedTokenCounter:
    """Token counter with a bounded two-generation cache. When the recent generation fills, it replaces the older."""

    def __init__(
        self,
        merge_tables: tuple,
        recent_cache: dict[str, int],
        older_cache: dict[str, int],
    ):
        self._inner_symbols, self._final_symbols, self._merges = merge_tables
        self._recent = recent_cache
        self._older = older_cache

    def total(self, pretokens: list[str]) -> int:
        get_cached = self._recent.get
        return sum(
            [get_cached(pretoken) or self._learn(pretoken) for pretoken in pretokens]
        )

    def _learn(self, pretoken: str) -> int:
        count = self._older.get(pretoken)
        if not count:
            encoded = pretoken.encode()
            symbols = [self._inner_symbols[byte] for byte in encoded]
            symbols[-1] = self._final_symbols[encoded[-1]]
            count = count_bpe_tokens(symbols, self._merges)
        if len(self._recent) >= _REMEMBERED_PIECES:
            self._older.clear()
            self._older.update(self._recent)
            self._recent.clear()
        if len(pretoken) <= _MAX_CACHED_PIECE_LENGTH:
            self._recent[pretoken] = count
        return count


class _PreTokenizer:
    """Normalises text and splits it into pre-tokens, the units within which BPE merges apply."""

    def __init__(self, description: dict):
        added_tokens = description["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("Added tokens must be matched literally")
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.between_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_stage_steps(description["normalizer"], "normalizers")
        ]
        self._find_pieces = regex.compile(
            _get_pretokenizer_pattern(
                _get_stage_steps(description["pre_tokenizer"], "pretokenizers")
            )
        ).findall
        self._library = Tokenizer.from_str(json.dumps(description))
        self._find_unsettled = re.compile(_UNSAFE_CHAR_PATTERN).search
        self._byte_of = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }

    def pieces(self, text: str) -> list[str]:
        if self._find_unsettled(text):
            return self._pieces_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._find_pieces(text)

    def _pieces_by_library(self, text: str) -> list[str]:
        if self._normalizers:
            text = self._library.normalizer.normalize_str(text)
        pretokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            pretoken.translate(self._byte_of).encode("latin-1").decode()
            for pretoken, _ in pretokens
        ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases character by character, so it does not apply the final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": replacement}:
            return partial(regex.compile(pattern).sub, replacement.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _build_merge_tables(model: dict) -> tuple[list[int], list[int], dict[int, int]]:
    """Return each byte's word-internal and word-final symbols, and the packed merges for :func:`count_bpe_tokens`."""
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("Only plain byte-pair models are supported")
    vocabulary = model["vocab"]
    end_of_word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = {
        vocabulary[left] << _SYMBOL_BITS
        | vocabulary[right]: rank << _SYMBOL_BITS
        | vocabulary[left + right]
        for rank, (left, right) in enumerate(pairs, 1)
    }
    inner_symbols, final_symbols = (
        [vocabulary[char + suffix] for char in _bytes_to_unicode()]
        for suffix in ("", end_of_word_suffix)
    )
    return inner_symbols, final_symbols, merges


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 is unchanged, the rest map sequentially from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]
