"""Document fingerprinting with closed syncmers (Edgar, 2021) and position-aware fingerprint comparison.

A k-byte substring is a closed syncmer if its minimum s-byte substring is at its start or end. Selection is
context-independent, so a passage produces the same anchors in every text, and consecutive anchors are at most
k - s bytes apart. A fingerprint stores the anchor hashes and their delta-encoded offsets.
"""

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import (
    SubstringHashes,
    iter_text_bytes,
    flatten_text_bytes,
    iter_chunks,
    run_start_mask,
    sliding_min,
)

# Each anchor is packed into four bytes: the hash in the upper three, the gap from the previous anchor in the lowest.
_GAP_BITS = 8
_GAP_MASK = (1 << _GAP_BITS) - 1

_CHUNK_BYTES = 1 << 16


def fingerprint(text: Column | str, k: int = 20, s: int = 5) -> Column:
    """Return the Base64-encoded fingerprint of the full text, with about 2 / (k - s + 1) anchors per UTF-8 byte.

    Equal texts have equal fingerprints. A text too short to contain a syncmer is hashed as a single anchor.
    Null text is treated as empty. Rows are processed independently, so duplicates and other columns have no effect.
    """
    if not 0 < s < k <= s + _GAP_MASK:
        raise ValueError(f"k must exceed s by 1 to {_GAP_MASK}")

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        encoded = [
            value
            for chunk in iter_chunks(texts, _CHUNK_BYTES)
            for value in _compute_fingerprints(chunk, k, s)
        ]
        return pa.array(encoded, pa.string())

    return fingerprint_udf(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching anchors in two fingerprints, from 0 to 1, or null if either is null.

    An anchor matches if it occurs in the other text at the same offset, or with the same shift as an adjacent match.
    This counts moved passages while excluding isolated phrases and hash collisions.
    """

    def compute_similarity(left_encoded: bytes, right_encoded: bytes) -> float | None:
        if not left_encoded or not right_encoded:
            return None
        left_anchors = decode_anchors(left_encoded)
        right_anchors = decode_anchors(right_encoded)
        return (
            2
            * len(_match_anchors(left_anchors, right_anchors)[0])
            / (len(left_anchors[0]) + len(right_anchors[0]))
        )

    @arrow_udf("double")
    def similarity_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(
                compute_similarity,
                iter_text_bytes(left_batch),
                iter_text_bytes(right_batch),
            ),
            pa.float64(),
        )

    return similarity_udf(left, right)


def shared_passages(left: Column | str, right: Column | str) -> Column:
    """Return the spans where two fingerprints match with a constant shift, or an empty array if either is null.

    Each span has the byte offsets of its first anchor in both texts (``left_start`` and ``right_start``), the
    distance from its first anchor to its last (``reach``), and its anchor count (``anchors``).
    """
    field_names = ("left_start", "right_start", "reach", "anchors")

    def find_passages(
        left_encoded: bytes, right_encoded: bytes
    ) -> list[tuple[int, ...]]:
        offsets, shifts = _match_anchors(
            decode_anchors(left_encoded), decode_anchors(right_encoded)
        )
        run_starts = np.flatnonzero(run_start_mask(shifts))
        run_lengths = np.diff(run_starts, append=len(offsets))
        return list(
            zip(
                offsets[run_starts],
                (offsets + shifts)[run_starts],
                offsets[run_starts + run_lengths - 1] - offsets[run_starts],
                run_lengths,
            )
        )

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in field_names)}>>")
    def shared_passages_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        passage_type = pa.struct(dict.fromkeys(field_names, pa.int64()))
        return pa.array(
            map(
                find_passages, iter_text_bytes(left_batch), iter_text_bytes(right_batch)
            ),
            pa.list_(passage_type),
        )

    return shared_passages_udf(left, right)


def decode_anchors(encoded: bytes | str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into its anchor hashes and byte offsets."""
    packed = np.frombuffer(base64.b64decode(encoded), "<u4").astype(np.int64)
    return packed >> _GAP_BITS, np.cumsum(packed & _GAP_MASK)


def _compute_fingerprints(texts: pa.Array, k: int, s: int) -> list[bytes]:
    data, text_offsets = flatten_text_bytes(texts)
    hashes = SubstringHashes(data)
    smer_hashes = hashes.of_width(s)
    min_hashes = sliding_min(smer_hashes, k - s + 1)
    starts = np.flatnonzero(
        (smer_hashes[: len(min_hashes)] == min_hashes)
        | (smer_hashes[k - s :] == min_hashes)
    )
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    in_bounds = starts + k <= text_offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]

    gaps = starts - np.where(
        run_start_mask(text_indices), text_offsets[text_indices], np.roll(starts, 1)
    )
    anchors = _pack_anchors(hashes.between(starts, starts + k), gaps)
    fallback_anchors = _pack_anchors(
        hashes.between(text_offsets[:-1], text_offsets[1:]), np.zeros(len(texts))
    )
    anchors_by_text = np.split(
        anchors, np.searchsorted(text_indices, np.arange(1, len(texts)))
    )
    return [
        base64.b64encode(packed if len(packed) else fallback)
        for packed, fallback in zip(anchors_by_text, fallback_anchors[:, None])
    ]


def _pack_anchors(hashes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    return (hashes >> 32 + _GAP_BITS << _GAP_BITS).astype("<u4") | gaps.astype("<u4")


def _match_anchors(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted offsets of the matching left anchors and the shift of each in the right text.

    The n-th occurrence of a hash is paired with the n-th on the other side, so repeated hashes add no extra cost.
    """
    (left_hashes, left_offsets), (right_hashes, right_offsets) = (
        _sort_by_hash(*side) for side in (left, right)
    )
    occurrence = np.arange(len(left_hashes)) - np.searchsorted(left_hashes, left_hashes)
    right_indices = np.searchsorted(right_hashes, left_hashes) + occurrence
    paired_indices = np.flatnonzero(
        right_indices < np.searchsorted(right_hashes, left_hashes, "right")
    )
    paired_indices = paired_indices[np.argsort(left_offsets[paired_indices])]
    offsets = left_offsets[paired_indices]
    shifts = right_offsets[right_indices[paired_indices]] - offsets
    is_run_start = run_start_mask(shifts)
    is_match = (shifts == 0) | ~(is_run_start & np.roll(is_run_start, -1))
    return offsets[is_match], shifts[is_match]


def _sort_by_hash(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.sort(hashes << 32 | offsets), 1 << 32)
