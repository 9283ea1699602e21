"""Executor-side helpers shared by the corpus operators for processing Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SHINGLE_SEED = 42

# Odd 64-bit multipliers: the golden ratio constant and the first SplitMix64 mixing constant.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def as_binary(texts: pa.Array) -> pa.Array:
    """Cast the texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() for text in as_binary(texts))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one flat byte array, along with the offsets that delimit each text."""
    binary = as_binary(texts)
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split a batch on text boundaries. A chunk may exceed ``chunk_bytes`` by less than the size of its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // chunk_bytes))
    return (texts[start:end] for start, end in pairwise([*boundaries, len(texts)]))


def iter_chunks_releasing_memory(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[pa.Array]:
    """Like :func:`iter_chunks`, but release unused Arrow memory after each chunk so it does not add to NumPy's."""
    for chunk in iter_chunks(texts, chunk_bytes):
        yield chunk
        pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` into about ``batch_size`` rows each, never splitting a key across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= batch_size:
            combined = pa.concat_batches(pending)
            keys = combined[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def build_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum in O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """Yield ASCII-lowercased word shingles. Text shorter than ``shingle_words`` yields one, or none without words."""
    words = text.lower().split()
    return map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )


def hash_shingles(shingles: Iterable[bytes]) -> np.ndarray:
    """Hash each shingle with XXH64. Results match Spark's ``xxhash64``, but are unsigned."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )


class SubstringHashes:
    """O(1) polynomial substring hashes of a byte array. Collisions are possible: use for bucketing, not equality."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data) + 1, GOLDEN_RATIO_64, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._unshift = powers[::-1] * np.uint64(
            pow(GOLDEN_RATIO_64, -len(data), 1 << 64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash the substrings from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._unshift[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_HASH_MIX_MULTIPLIER)
        return hashes

    def of_width(self, width: int) -> np.ndarray:
        """Hash every substring of ``width`` bytes."""
        return self.between(slice(None, -width), slice(width, None))
