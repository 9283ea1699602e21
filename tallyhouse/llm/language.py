"""Language identification that labels the spans of mixed-language text.

Each word's script determines its candidate languages, which are scored on the word's hashed character n-grams.
Viterbi decoding then finds the best label sequence, with a penalty for each language switch.
An extra label, ``und`` (undetermined), covers spans that match none of the trained languages.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    iter_text_bytes,
    build_list_array,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    run_start_mask,
    build_struct_array,
)
from tallyhouse.sources.literals import create_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 255

# Unicode ranges of the major scripts. All other letters are grouped into a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
_NUM_CHAR_CLASSES = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = 0x9E3779B1

# A language is a candidate for a script if at least this fraction of its training words use that script.
_MIN_SCRIPT_SHARE = 0.01

# Weight of the cross-language mean used to smooth each language's n-gram frequencies.
_SMOOTHING = 0.02

# Cap, in nats, on the evidence a single word can contribute against a candidate, regardless of word length.
_MAX_EVIDENCE = 8.0

# A word favours ``und`` if it scores below the typical score of its best-matching language by more than
# this many nats per letter.
_FOREIGN_MARGIN = 3.0

# Chunk size for labelling, measured as text bytes times the number of labels.
_CHUNK_CELLS = 1 << 24
_SCAN_BYTES = 1 << 17

_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model trained by :func:`train_language_model`."""

    languages: tuple[str, ...]
    alphabet: Broadcast
    weights: Broadcast
    candidates: np.ndarray
    typical_scores: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 16.0) -> Column:
        """Return a struct of the text's primary ``lang``, a ``score`` from 0 to 1, and its ``spans``.

        The primary language is the one with the most letters, with ties broken by name. The score is its fraction
        of all letters times its probability on those words. Each span has ``start`` and ``end`` code point offsets
        and a ``lang``, which is ``und`` for gibberish and for scripts and languages unlike the trained ones. A text
        with only ``und`` spans gets the closest language and score 0.

        Null texts and texts without letters return ``und`` with score 0 and no spans, as does every text if the
        model has no languages. ``switch_penalty`` is in nats.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            chunk_bytes = _CHUNK_CELLS // (len(self.languages) + 1)
            return pa.concat_arrays(
                [
                    self._label(chunk, switch_penalty)
                    for chunk in iter_chunks(texts, chunk_bytes)
                ]
            )

        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
                f"struct<{_PREDICTION_SCHEMA}>"
            )
        return predict_language(text)

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        scored_chunks = [
            self._score_words(chunk) for chunk in iter_chunks(texts, _SCAN_BYTES)
        ]
        word_counts, starts, lengths, scores = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*scored_chunks)
        )
        labels = viterbi_decode(scores, word_counts, switch_penalty)

        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
        first_word = np.flatnonzero(run_start_mask(text_idx, labels))
        last_word = np.append(first_word, len(labels))[1:] - 1
        span_text_idx = text_idx[first_word]
        span_label = labels[first_word]
        span_scores = np.add.reduceat(
            np.maximum(scores[:-1], -_MAX_EVIDENCE), first_word, axis=1
        ).T
        letter_counts, total_scores, evidence = np.zeros(
            (3, len(texts), len(self.languages))
        )
        is_known = span_label < len(self.languages)
        np.add.at(
            letter_counts,
            (span_text_idx[is_known], span_label[is_known]),
            np.add.reduceat(lengths, first_word)[is_known],
        )
        np.add.at(total_scores, span_text_idx, span_scores)
        primary_label = np.where(
            letter_counts.any(axis=1),
            letter_counts.argmax(axis=1),
            total_scores.argmax(axis=1),
        )

        is_primary = span_label == primary_label[span_text_idx]
        np.add.at(evidence, span_text_idx[is_primary], span_scores[is_primary])
        likelihoods = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        letter_fraction = letter_counts.max(axis=1) / np.maximum(
            np.bincount(text_idx, lengths, len(texts)), 1
        )

        label_names = pa.array([*self.languages, UNDETERMINED])
        spans = build_struct_array(
            start=starts[first_word],
            end=starts[last_word] + lengths[last_word],
            lang=label_names.take(span_label),
        )
        return build_struct_array(
            lang=label_names.take(
                np.where(word_counts > 0, primary_label, len(self.languages))
            ),
            score=letter_fraction
            * likelihoods[np.arange(len(texts)), primary_label]
            / likelihoods.sum(axis=1),
            spans=build_list_array(
                spans, np.bincount(span_text_idx, minlength=len(texts))
            ),
        )

    def _score_words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return word counts per text, and word starts, lengths and scores (one row per language, then ``und``)."""
        words = _TokenizedTexts(texts, *self.alphabet.value)
        char_scores = sum(
            self.weights.value.take(buckets, axis=0) for buckets in words.gram_buckets()
        )
        scores = np.ascontiguousarray(
            np.add.reduceat(char_scores, words.first_symbols).T
        )
        is_candidate = self.candidates.take(words.scripts, axis=1)
        best_label = np.where(is_candidate, scores, -np.inf).argmax(
            axis=0, keepdims=True
        )
        und_scores = (self.typical_scores[best_label] - _FOREIGN_MARGIN) * (
            words.lengths + 1
        )
        scores = np.vstack([scores, und_scores], dtype=np.float32) - np.take_along_axis(
            scores, best_label, axis=0
        )
        scores.clip(-_MAX_EVIDENCE, _MAX_EVIDENCE, out=scores)
        scores[:-1][~is_candidate] = -np.inf
        return words.counts, words.starts, words.lengths, scores


def train_language_model(
    training_df: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Train on the rows of ``training_df`` (``doc_id``, ``text``, ``lang``) with non-null text and language.

    Larger languages are deterministically downsampled to about ``documents_per_language`` rows. Duplicate rows
    are counted each time, and other columns are ignored. The model has a fixed size per language.
    """
    spark = training_df.sparkSession
    examples = training_df.select("doc_id", "text", "lang").where("lang is not null")
    language_counts = sorted(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    rates = [
        (lang, label, documents_per_language / num_rows)
        for label, (lang, num_rows) in enumerate(language_counts)
    ]
    with_rates = examples.join(
        broadcast(
            create_dataframe(spark, rates, "lang string, label int, rate double")
        ),
        "lang",
    )
    sample = with_rates.where(xxhash64("doc_id") / 2.0**64 + 0.5 <= col("rate"))
    alphabet = spark.sparkContext.broadcast(_build_codepoint_tables())
    shape = (len(language_counts), _NUM_BUCKETS + _NUM_CHAR_CLASSES)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_counts = np.zeros(shape, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                for texts in iter_chunks(
                    batch["text"].filter(labels == label), 4 * _SCAN_BYTES
                ):
                    words = _TokenizedTexts(texts, *alphabet.value)
                    features = np.concatenate(
                        [
                            *words.gram_buckets(),
                            words.scripts.astype(np.int64) + _NUM_BUCKETS,
                        ]
                    )
                    feature_counts[label] += np.bincount(features, minlength=shape[1])
        cells = np.flatnonzero(feature_counts)
        yield pa.record_batch({"cell": cells, "count": feature_counts.ravel()[cells]})

    partial_counts = sample.select("label", "text").mapInArrow(
        count_features, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape, np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    has_features = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[has_features], [_NUM_BUCKETS])
    )
    background = ngram_freqs.sum(axis=0) / max(len(ngram_freqs), 1) + 1 / _NUM_BUCKETS
    weights = np.ascontiguousarray(
        np.log(ngram_freqs + _SMOOTHING * background).T / _MAX_NGRAM_LENGTH
    )
    languages = tuple(
        lang for (lang, _), has_words in zip(language_counts, has_features) if has_words
    )
    candidates = script_freqs >= _MIN_SCRIPT_SHARE
    typical_scores = _MAX_NGRAM_LENGTH * (ngram_freqs * weights.T).sum(axis=1)
    return LanguageModel(
        languages,
        alphabet,
        spark.sparkContext.broadcast(weights),
        candidates,
        typical_scores,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, least_score: float = 0.65
) -> DataFrame:
    """Keep rows, with all columns, whose primary language scores above ``least_score``. ``und`` never passes."""
    return documents.where(model.identify("text").score > least_score)


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi path through ``scores`` (languages by words) for texts with the given ``word_counts``.

    Words are ordered by position in the text, longest text first, so each step is vectorized across all texts.
    """
    longest_first = np.argsort(-word_counts, kind="stable")
    active_counts = np.searchsorted(
        -word_counts[longest_first], -np.arange(word_counts.max(initial=0))
    )
    text_rank = concat_ranges(np.zeros_like(active_counts), active_counts)
    word_idx = lengths_to_offsets(word_counts)[longest_first][text_rank] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )
    step_bounds = list(pairwise(lengths_to_offsets(active_counts).tolist()))

    path_scores = scores.take(word_idx, axis=1)
    for (prev_start, _), (start, end) in pairwise(step_bounds):
        prev_step = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_step - prev_step.max(axis=0), -switch_penalty
        )

    path = path_scores.argmax(axis=0)
    keep_label = path_scores - path_scores.max(axis=0) >= -switch_penalty
    for (start, end), (prev_start, _) in pairwise(reversed(step_bounds)):
        prev_step = slice(prev_start, prev_start + end - start)
        next_labels = path[start:end]
        np.copyto(
            path[prev_step],
            next_labels,
            where=keep_label[:, prev_step][next_labels, text_rank[start:end]],
        )
    labels = np.empty(len(word_idx), np.uint8)
    labels[word_idx] = path
    return labels


class _TokenizedTexts:
    """Texts split into words (runs of letters and marks). ``symbols`` holds the lowercased, zero-terminated words."""

    def __init__(
        self, texts: pa.Array, class_table: np.ndarray, lowercase_table: np.ndarray
    ):
        decoded = [
            text.decode(errors="replace") + " " for text in iter_text_bytes(texts)
        ]
        text_starts = lengths_to_offsets([len(text) for text in decoded])
        codepoints = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        char_classes = class_table.take(codepoints)
        starts, ends = (
            np.flatnonzero(np.diff(char_classes != _NO_LETTER, prepend=False))
            .reshape(-1, 2)
            .T
        )
        scripts = np.maximum.reduceat(char_classes, starts)
        has_letter = scripts > _MARK
        starts = starts[has_letter]
        ends = ends[has_letter]

        self.scripts = scripts[has_letter]
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        self.starts = starts - np.repeat(text_starts[:-1], self.counts)
        self.lengths = (ends - starts).astype(np.int32)
        self.first_symbols = lengths_to_offsets(self.lengths + 1)[:-1]
        self.symbols = lowercase_table.take(
            codepoints.take(concat_ranges(starts, self.lengths + 1))
        )

    def gram_buckets(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram ending at each symbol. N-grams never span two words."""
        hashes = np.zeros_like(self.symbols)
        inside_word = self.symbols != 0
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            extended = (
                np.roll(hashes * inside_word, 1)
                + self.symbols
                + np.uint32(length << 24)
            )
            hashes = extended * np.uint32(_HASH_MULTIPLIER)
            yield hashes >> np.uint32(32 - _BUCKET_BITS)


def _build_codepoint_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to lowercase form (zero for non-word characters)."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    all_chars = lowercase_table.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.full(len(all_chars), _NO_LETTER, np.uint8)
    for char_class, pattern in ((_MARK, r"\p{M}+"), (_OTHER_SCRIPT, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    for script, script_ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in script_ranges:
            block = class_table[first : last + 1]
            block[block == _OTHER_SCRIPT] = script
    for upper_match in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase_table[upper_match.start()] = ord(upper_match[0].lower()[0])
    return class_table, lowercase_table * (class_table != _NO_LETTER)
