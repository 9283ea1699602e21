"""Text scoring with online logistic context mixing, as used by state-of-the-art text compressors.

Texts are normalized by collapsing whitespace, lowercasing ASCII letters and appending an end-of-text marker. Each
byte is Huffman-encoded, which halves the number of bits to predict. For each bit:

1. several predictors give its log odds, each from a hash table of corpus counts keyed by the preceding bytes;
2. a mixer takes their weighted sum, with the weight set selected by a gate: the byte's position in its word;
3. a refiner calibrates the sum with a gain that depends on its confidence.

The mixer and refiner are updated online within a text and reset for the next, so a score is independent of
other scored texts and of partitioning.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_text_bytes,
    iter_chunks_releasing_memory,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    build_struct_array,
)
from tallyhouse.llm.corpus import stored

_END_OF_TEXT = b"\n"
_NGRAM_BYTES = 8

# Additive smoothing: the pseudocount added to both the zero and one counts.
_PRIOR_COUNT = 0.4

# Within a text, online learning takes one clipped gradient step after each block of bytes.
_BLOCK_BYTES = 256
_MIXER_LEARNING_RATE = 0.0005
_REFINER_LEARNING_RATE = 0.001
_LONGEST_STEP = 0.05
_REFINER_BINS = 12

# The initial weights are fitted on each shard of the n-gram table, then averaged.
_NGRAMS_PER_SHARD = 200_000
_NGRAMS_PER_STEP = 2048

# These only limit the size of intermediate arrays.
_TEXTS_PER_BATCH = 32
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class _ContextIndexer:
    """Maps packed n-grams (the current byte highest, the previous seven below it) to code bits and hash table slots."""

    orders: tuple[int, ...]
    table_bits: int
    code_bounds: np.ndarray
    code_nodes: np.ndarray
    code_bits: np.ndarray

    @property
    def gates(self) -> int:
        return max(self.orders) + 1

    def spell(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Huffman-encode each n-gram's last byte, returning code lengths, bits and slots (one row per order)."""
        symbols = (ngrams >> np.uint64(56)).view(np.int64)
        code_lengths = np.diff(self.code_bounds)[symbols]
        bit_indices = concat_ranges(self.code_bounds[symbols], code_lengths)
        masks = np.array(
            [_ngram_mask(order) >> 8 & _ngram_mask(order + 1) for order in self.orders],
            np.uint64,
        )
        contexts = (ngrams & masks[:, None]) ^ (
            masks[:, None] * np.uint64(GOLDEN_RATIO_64)
        )
        hashes = (contexts ^ contexts >> np.uint64(29)) * np.uint64(
            GOLDEN_RATIO_64
        ) >> np.uint64(64 - self.table_bits)
        slots = np.repeat(hashes.view(np.int64), code_lengths, axis=1)
        slots += self.code_nodes[bit_indices]
        return code_lengths, self.code_bits[bit_indices], slots

    def gate(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the position of each n-gram's last byte within its word, capped at the longest context length."""
        ngram_bytes = ngrams.view(np.uint8).reshape(-1, _NGRAM_BYTES)
        position = np.zeros(len(ngrams), np.uint8)
        in_word = True
        for lag in range(1, self.gates):
            in_word = in_word & (ngram_bytes[:, -1 - lag] > ord(" "))
            position += in_word
        return position

    def empty_counts(self) -> np.ndarray:
        """Allocate a table of zero and one counts per slot, padded because a context's slots are contiguous."""
        return np.zeros(((1 << self.table_bits) + 256, 2))


@dataclass(frozen=True)
class _PredictionCache:
    """Predictor outputs for the distinct n-grams in a chunk of texts, so that each is looked up only once.

    An n-gram has ``lengths`` rows of ``odds`` starting at ``firsts``: each predictor's log odds for each observed bit.
    """

    gates: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model, as returned by :func:`train_context_mixing`."""

    contexts: _ContextIndexer
    log_odds: Broadcast
    weights: np.ndarray

    def code_length(self, text: Column | str) -> Column:
        """Return a struct of the text's code length in ``bits`` and its normalized length in ``bytes``.

        The code length is the negative log2 probability of the text. A null text is treated as empty, and an
        empty text still includes the end-of-text marker.
        """

        @arrow_udf("bits double, bytes long")
        def compute_code_lengths(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._measure(chunk)
                    for chunk in iter_chunks_releasing_memory(texts, _CHUNK_BYTES)
                ]
            )

        return compute_code_lengths(text)

    def _measure(self, texts: pa.Array) -> pa.StructArray:
        ngrams, text_lengths = _extract_ngrams(texts, max(self.contexts.orders) + 1)
        distinct_ngrams = ngrams.dictionary.to_numpy()
        code_lengths, bits, slots = self.contexts.spell(distinct_ngrams)
        logits = np.ascontiguousarray(
            (self.log_odds.value.take(slots) * (2 * bits - 1)).T
        )
        cache = _PredictionCache(
            self.contexts.gate(distinct_ngrams),
            lengths_to_offsets(code_lengths),
            code_lengths,
            logits,
        )

        ngram_ids = ngrams.indices.to_numpy()
        text_offsets = lengths_to_offsets(text_lengths)
        length_order = np.argsort(text_lengths)
        total_bits = np.zeros(len(texts))
        for batch in np.split(
            length_order[::-1], range(_TEXTS_PER_BATCH, len(texts), _TEXTS_PER_BATCH)
        ):
            total_bits[batch] = self._read(
                cache, ngram_ids, text_offsets[batch], text_lengths[batch]
            )
        return build_struct_array(bits=total_bits, bytes=text_lengths)

    def _read(
        self,
        cache: _PredictionCache,
        ngram_ids: np.ndarray,
        text_offsets: np.ndarray,
        text_lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute code lengths in bits for a batch of texts, scoring each block before updating on it.

        A block's bytes are sorted by weight set, so that each set operates on a contiguous segment of the arrays.
        """
        text_ids = np.arange(len(text_offsets), dtype=np.uint8)
        n_gates = self.contexts.gates
        weights = np.tile(self.weights.T, len(text_ids)).astype(np.float32)
        gains = np.ones(len(text_ids) * _REFINER_BINS, np.float32)
        nats = np.zeros(len(text_ids))
        for block_start in range(0, text_lengths.max(), _BLOCK_BYTES):
            block_sizes = np.clip(text_lengths - block_start, 0, _BLOCK_BYTES)
            block = ngram_ids.take(
                concat_ranges(text_offsets + block_start, block_sizes)
            )
            byte_mixer_ids = np.repeat(
                text_ids * n_gates, block_sizes
            ) + cache.gates.take(block)
            sort_order = np.argsort(byte_mixer_ids, kind="stable")
            block = block.take(sort_order)
            byte_mixer_ids = byte_mixer_ids.take(sort_order)
            code_lengths = cache.lengths.take(block)
            run_starts = np.flatnonzero(run_start_mask(byte_mixer_ids))
            mixer_ids = byte_mixer_ids[run_starts].astype(np.int64)
            segment_lengths = np.add.reduceat(code_lengths, run_starts)
            segment_offsets = lengths_to_offsets(segment_lengths)[:-1]

            logits = np.ascontiguousarray(
                cache.odds.take(
                    concat_ranges(cache.firsts.take(block), code_lengths), axis=0
                ).T
            )
            mixed_logits = np.einsum(
                "ij,ij->j",
                np.repeat(weights[:, mixer_ids], segment_lengths, axis=1),
                logits,
            )
            refiner_bins = np.minimum(np.abs(mixed_logits), _REFINER_BINS - 1).astype(
                np.int64
            )
            refiner_bins += np.repeat(
                mixer_ids // n_gates * _REFINER_BINS, segment_lengths
            )
            inverse_probs = 1 + np.exp(
                np.minimum(mixed_logits * -gains.take(refiner_bins), 30)
            )
            np.add.at(
                nats,
                mixer_ids // n_gates,
                np.add.reduceat(np.log(inverse_probs), segment_offsets),
            )

            errors = 1 - 1 / inverse_probs
            logits *= errors
            weights[:, mixer_ids] += _clip_step(
                _MIXER_LEARNING_RATE * np.add.reduceat(logits, segment_offsets, axis=1)
            )
            gains += _clip_step(
                _REFINER_LEARNING_RATE
                * np.bincount(refiner_bins, errors * mixed_logits, len(gains))
            )
        return nats / np.log(2)


def train_context_mixing(
    train_df: DataFrame, orders: Sequence[int] = (1, 2, 3, 4), table_bits: int = 22
) -> ContextMixingModel:
    """Fit the Huffman code, the predictors and the initial mixer weights on the ``text`` column of ``train_df``.

    A single pass computes exact byte n-gram counts, and everything else is fitted from that table. ``orders`` are
    the predictors' context lengths in bytes. The model has 2^``table_bits`` slots regardless of corpus size.
    Null texts are treated as empty and duplicate rows all count. With no rows, every byte initially costs eight bits.
    """
    if not all(0 <= order < _NGRAM_BYTES for order in orders):
        raise ValueError(f"A context has at most {_NGRAM_BYTES - 1} bytes")
    broadcast = train_df.sparkSession.sparkContext.broadcast
    ngram_counts = stored(_count_ngrams(train_df, max(orders) + 1))
    byte_stats = (
        ngram_counts.groupBy(shiftrightunsigned("gram", 56))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    )
    indexer = _ContextIndexer(
        tuple(orders),
        table_bits,
        *_build_huffman_code({byte: count for byte, count, _ in byte_stats}),
    )
    bit_counts = _count_bits(ngram_counts, indexer)
    n_shards = sum(n_distinct for *_, n_distinct in byte_stats) // _NGRAMS_PER_SHARD + 1
    broadcast_counts = broadcast(bit_counts)
    weights = _fit_mixer_weights(ngram_counts, n_shards, indexer, broadcast_counts)
    broadcast_counts.destroy()
    return ContextMixingModel(indexer, broadcast(_log_odds(*bit_counts.T)), weights)


def _count_ngrams(train_df: DataFrame, length: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks_releasing_memory(batch["text"], _CHUNK_BYTES):
                ngrams, _ = _extract_ngrams(texts, length)
                counts = np.bincount(ngrams.indices.to_numpy())
                yield pa.record_batch(
                    {"gram": ngrams.dictionary.view(pa.int64()), "count": counts}
                )

    partial_counts = train_df.select("text").mapInArrow(
        count_partition, "gram long, count long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _count_bits(ngram_counts: DataFrame, indexer: _ContextIndexer) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = indexer.empty_counts().ravel()
        for batch in batches:
            code_lengths, bits, slots = indexer.spell(
                batch["gram"].to_numpy().view(np.uint64)
            )
            frequencies = np.repeat(
                batch["count"].to_numpy().astype(np.float64), code_lengths
            )
            for cells in 2 * slots + bits.astype(np.int64):
                np.add.at(cell_counts, cells, frequencies)
        cells = np.flatnonzero(cell_counts > 0)
        yield pa.record_batch(
            {"cell": cells.astype(np.int32), "count": cell_counts[cells]}
        )

    partial_counts = ngram_counts.mapInArrow(count_partition, "cell int, count double")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    bit_counts = indexer.empty_counts().astype(np.float32)
    bit_counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return bit_counts


def _fit_mixer_weights(
    ngram_counts: DataFrame,
    n_shards: int,
    indexer: _ContextIndexer,
    bit_counts: Broadcast,
) -> np.ndarray:
    """Fit mixer weights per gate and order, using online Newton steps on each shard of the n-gram table.

    Uses leave-one-out counts to predict each bit. Otherwise rare contexts would appear perfectly predictive.
    """
    n_inputs = len(indexer.orders)
    uniform_weights = np.full((indexer.gates, n_inputs), 1 / n_inputs)

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = uniform_weights.copy()
        hessian = np.tile(100 * np.eye(n_inputs), (indexer.gates, 1, 1))
        for batch in shard.sort_by("lot").combine_chunks().to_batches(_NGRAMS_PER_STEP):
            ngrams = batch["gram"].to_numpy().view(np.uint64)
            code_lengths, bits, slots = indexer.spell(ngrams)
            gates, frequencies = (
                np.repeat(values, code_lengths)
                for values in (indexer.gate(ngrams), batch["count"].to_numpy())
            )
            zero_counts, one_counts = bit_counts.value[slots].T
            logits = _log_odds(
                zero_counts - (1 - bits)[:, None], one_counts - bits[:, None]
            ).astype(np.float64)
            for gate in np.unique(gates):
                gate_mask = gates == gate
                probs = 0.5 + 0.5 * np.tanh(logits[gate_mask] @ weights[gate] / 2)
                weighted_logits = logits[gate_mask].T * frequencies[gate_mask]
                hessian[gate] += (
                    weighted_logits * (probs * (1 - probs)) @ logits[gate_mask]
                )
                step = np.linalg.solve(
                    hessian[gate], weighted_logits @ (bits[gate_mask] - probs)
                )
                weights[gate] += step / max(1, 2 * np.linalg.norm(step))
        return pa.table({"place": np.arange(weights.size), "weight": weights.ravel()})

    shards = ngram_counts.withColumn("lot", xxhash64("gram")).groupBy(
        pmod("lot", lit(n_shards))
    )
    shard_weights = shards.applyInArrow(fit_shard, "place long, weight double")
    # Average as decimals so that the result does not depend on summation order.
    means = (
        shard_weights.groupBy("place")
        .agg(avg(col("weight").cast("decimal(12, 6)")))
        .collect()
    )
    return (
        np.reshape([float(mean) for _, mean in sorted(means)], uniform_weights.shape)
        if means
        else uniform_weights
    )


def _extract_ngrams(
    texts: pa.Array, length: int
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the ``length``-byte n-gram ending at each byte of the normalized texts, and the n-gram count per text."""
    padding = _END_OF_TEXT * (_NGRAM_BYTES - 1)
    normalized_texts = (
        padding + b" ".join(text.lower().split()) + _END_OF_TEXT
        for text in iter_text_bytes(texts)
    )
    views = [
        np.ndarray(len(text) - len(padding), "<u8", text, strides=(1,))
        for text in normalized_texts
    ]
    ngrams = np.concatenate(views)
    ngrams &= np.uint64(_ngram_mask(length))
    return pa.array(ngrams).dictionary_encode(), np.array([len(view) for view in views])


def _ngram_mask(length: int) -> int:
    """Return the bitmask that selects an n-gram's last ``length`` bytes."""
    return (1 << 64) - (1 << 8 * (_NGRAM_BYTES - length))


def _build_huffman_code(
    byte_counts: dict[int, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build concatenated codewords for all 256 bytes, returning their offsets and each bit's tree node and value."""
    codewords = [""] * 256
    heap = sorted((byte_counts.get(byte, 0) + 1, [byte]) for byte in range(256))
    while len(heap) > 1:
        (left_count, left_symbols), (right_count, right_symbols) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for bit, symbols in (("0", left_symbols), ("1", right_symbols)):
            for byte in symbols:
                codewords[byte] = bit + codewords[byte]
        heapq.heappush(heap, (left_count + right_count, left_symbols + right_symbols))
    paths = [
        (depth, codeword[:depth])
        for codeword in codewords
        for depth in range(len(codeword))
    ]
    node_by_path = {path: node for node, path in enumerate(sorted(set(paths)))}
    bits = np.array(
        [int(bit) for codeword in codewords for bit in codeword], np.float32
    )
    return (
        lengths_to_offsets([len(codeword) for codeword in codewords]),
        np.array([node_by_path[path] for path in paths]),
        bits,
    )


def _log_odds(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    return np.log((one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT))


def _clip_step(step: np.ndarray) -> np.ndarray:
    return np.minimum(np.maximum(step, -_LONGEST_STEP), _LONGEST_STEP)
