"""A unigram model with exact word counts and add-one smoothing, used as a baseline for a stronger language model.

The vocabulary grows with the corpus, so it stays in a DataFrame and only a bounded number of the most frequent
words is broadcast. This resolves most tokens without a shuffle and keeps hot keys out of the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    iter_chunks_releasing_memory,
    build_list_array,
    build_struct_array,
)
from tallyhouse.llm.corpus import stored
from tallyhouse.operators.skew import lookup

MOST_BROADCAST_WORDS = 1 << 19
_MAX_BROADCAST_WORD_LENGTH = 48

_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Model returned by :func:`train_unigram_model`. Each text contributes its words plus one EOS token."""

    vocabulary: DataFrame
    frequent: Broadcast
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, rows: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and the log10 ``base_score`` for each ``text``.

        Null text is treated as empty, and duplicate rows are preserved.
        """
        with_stats = rows.select(
            struct(*passthrough_cols).alias("passed_on"),
            self._look_up_frequent("text").alias("found"),
        )
        # Materialise the row IDs before using them, so a task retry cannot reassign them.
        partial_scores = stored(
            with_stats.select(
                monotonically_increasing_id().alias("row"), "passed_on", "found.*"
            )
        )
        unmatched_words = partial_scores.select("row", explode("rest").alias("word"))
        rare_words = lookup(unmatched_words, self.vocabulary, "word", "inner", ["row"])
        rare_scores = rare_words.groupBy("row").agg(
            count("*").alias("rare"), F.sum(log10(col("count") + 1)).alias("more")
        )
        log_counts = col("log_counts") + zeroifnull("more") + math.log10(self.texts + 1)
        n_tokens = col("words") + 1
        return partial_scores.join(rare_scores, "row", "left").select(
            "passed_on.*",
            n_tokens.alias("n_tokens"),
            (col("known") + zeroifnull("rare") + int(self.texts > 0)).alias("n_known"),
            (
                log_counts
                - n_tokens * math.log10(self.tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
        )

    def _look_up_frequent(self, text: str) -> Column:
        broadcast_vocab = self.frequent

        def compute_word_stats(texts: pa.Array) -> pa.StructArray:
            words, text_indices = _split_words(texts)
            vocab_indices = pc.index_in(words, broadcast_vocab.value["word"])
            is_frequent = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
            log_counts = np.log10(broadcast_vocab.value["count"].to_numpy() + 1)[
                vocab_indices.drop_null().to_numpy()
            ]
            num_words, num_known = (
                np.bincount(indices, minlength=len(texts))
                for indices in (text_indices, text_indices[is_frequent])
            )
            return build_struct_array(
                words=num_words,
                known=num_known,
                log_counts=np.bincount(
                    text_indices[is_frequent], log_counts, len(texts)
                ).astype(np.float64),
                rest=build_list_array(
                    words.filter(~is_frequent), num_words - num_known
                ),
            )

        @arrow_udf("words long, known long, log_counts double, rest array<string>")
        def word_stats_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    compute_word_stats(chunk)
                    for chunk in iter_chunks_releasing_memory(texts, _CHUNK_BYTES // 2)
                ]
            )

        return word_stats_udf(text)


def train_unigram_model(training_df: DataFrame) -> UnigramModel:
    """Train a unigram model on the ASCII-lowercased words of the ``text`` column. Null text is treated as empty."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks_releasing_memory(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(
                    _split_words(texts)[0].value_counts().flatten(), ["word", "count"]
                )

    partial_counts = training_df.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    vocabulary = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    frequency_buckets = (
        vocabulary.groupBy(floor(log2("count")))
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    vocab_size, num_words, min_bucket = 0, 0, math.inf
    for bucket, bucket_vocab_size, bucket_num_words in sorted(
        frequency_buckets, reverse=True
    ):
        vocab_size = vocab_size + bucket_vocab_size
        num_words = num_words + bucket_num_words
        if vocab_size <= MOST_BROADCAST_WORDS:
            min_bucket = bucket
    is_frequent = (floor(log2("count")) >= min_bucket) & (
        octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    broadcast_vocab = training_df.sparkSession.sparkContext.broadcast(
        vocabulary.where(is_frequent).toArrow().combine_chunks()
    )
    num_texts = training_df.count()
    return UnigramModel(
        vocabulary.where(~is_frequent),
        broadcast_vocab,
        num_texts,
        num_words + num_texts,
        vocab_size + (num_texts > 0),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        word_lists.value_parent_indices().filter(is_word).to_numpy(),
    )
