"""Exact substring deduplication: remove every repeated passage using a depth-limited radix sort of corpus suffixes.

Suffixes are sorted with most-significant-digit (MSD) passes over their first ``window`` bytes only. Suffixes that
still share a bucket after the last pass are exactly the repeated windows.

Shuffling one record per corpus byte is infeasible, so the first digit is one that adjacent suffixes share: the
anchor (minimizer), the minimum hash over the window's quarter-length substrings. Equal windows have equal anchors.
A run of suffixes with the same anchor is shuffled as one record, and most runs are pruned as singleton buckets.
Duplicate runs are counted before the shuffle, and only one representative is sorted. Later passes use 8-byte digits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    length,
    lit,
    md5,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    SubstringHashes,
    iter_text_bytes,
    flatten_text_bytes,
    concat_ranges,
    run_start_mask,
    sliding_min,
    rebatch_by_key,
)
from tallyhouse.llm.corpus import document_key, stored
from tallyhouse.operators.skew import lookup

# Buckets with more distinct runs are too large for one task, so Spark splits them by the digest of the whole window.
MOST_BUCKET_RUNS = 8192

_RUNS_PER_SORT = 2048
_DIGIT_BYTES = 8
_SCAN_BYTES = 1 << 16
_POSITION_BITS = 18


def find_repeated_spans(documents: DataFrame, window: int = 200) -> DataFrame:
    """Return byte ranges (``doc``, ``start``, ``end``) that cover exactly the windows occurring more than once.

    The ranges may overlap. Duplicate runs, and duplicate windows in skewed buckets, are detected by 128-bit
    digests. See :func:`remove_repeats`.
    """
    if not 0 < window <= _SCAN_BYTES:
        raise ValueError(f"The window must have 1 to {_SCAN_BYTES} bytes")
    texts = documents.select(
        document_key(), col("text").cast("binary").alias("content")
    )
    runs = stored(_build_anchored_runs(texts, window))
    shared_anchors = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    matched_runs = lookup(runs, shared_anchors, "anchor", "left_semi", ["doc", "start"])
    candidates = stored(_with_digests(matched_runs, texts, window))

    first_values = (first(name).alias(name) for name in ("anchor", "content"))
    distinct_runs = stored(
        candidates.groupBy("digest").agg(*first_values, count("*").alias("copies"))
    )
    skewed_anchors = stored(
        distinct_runs.groupBy("anchor")
        .count()
        .where(col("count") > MOST_BUCKET_RUNS)
        .select("anchor")
    )
    regular_runs, skewed_runs = (
        lookup(distinct_runs, skewed_anchors, "anchor", how, ["digest"])
        for how in ("left_anti", "left_semi")
    )
    repeats = _find_repeats_in_buckets(regular_runs, window)
    if not skewed_anchors.isEmpty():
        repeats = repeats.unionByName(
            _find_repeats_in_skewed_buckets(skewed_runs, window)
        )

    run_positions = candidates.select("digest", "doc", "start")
    occurrences = lookup(
        run_positions, stored(repeats), "digest", "inner", ["doc", "start"]
    )
    return occurrences.selectExpr(
        "doc", "start + first as start", f"start + last + {window} as end"
    )


def remove_repeats(documents: DataFrame, window: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never span
    document boundaries. Returns each row's ``doc_id``, ``n_bytes``, the merged removed ``spans`` (``start``, ``end``)
    and the ``kept`` bytes, which may be invalid UTF-8 where a span boundary splits a character.

    A null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows count as repeats
    of each other, and each gets an output row. A null ID is treated like any other ID. Other columns are ignored,
    and empty input produces an empty result.
    """
    spans = (
        find_repeated_spans(documents, window)
        .groupBy("doc")
        .agg(collect_list(array("start", "end")).alias("found"))
    )
    joined = documents.select(document_key(), "text").join(stored(spans), "doc", "left")
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    deduplicated = joined.select(
        "doc.doc_id", n_bytes, _remove_spans("text", "found").alias("cut")
    )
    return deduplicated.select("doc_id", "n_bytes", "cut.*")


def find_duplicate_windows(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    copies: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the suffixes of ``data`` whose first ``window`` bytes match another suffix in their group.

    ``groups`` must be sorted, and ``copies`` gives the number of occurrences each suffix represents. Each pass
    sorts and splits the groups by their next digit. Singleton groups are dropped from later passes.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_at = np.ndarray(len(data), ">u8", padded, strides=(1,))
    is_duplicate = copies > 1
    suffix_idx = np.arange(len(starts))
    is_group_start = run_start_mask(groups)
    for depth in range(0, window, _DIGIT_BYTES):
        digits = digit_at[depth:][starts] >> np.uint64(
            8 * max(0, depth + _DIGIT_BYTES - window)
        )
        is_split = run_start_mask(digits) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            unsorted_idx = np.flatnonzero(
                np.isin(group_ids, group_ids[is_split], kind="table")
            )
            sorted_idx = unsorted_idx[
                np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
            ]
            suffix_idx[unsorted_idx], digits[unsorted_idx] = (
                suffix_idx[sorted_idx],
                digits[sorted_idx],
            )
            starts = starts.copy()
            starts[unsorted_idx] = starts[sorted_idx]
            is_group_start |= run_start_mask(digits)
        has_match = ~(is_group_start & np.append(is_group_start[1:], True))
        if not has_match.all():
            suffix_idx = suffix_idx[has_match]
            starts = starts[has_match]
            is_group_start = is_group_start[has_match]
    is_duplicate[suffix_idx] = True
    return is_duplicate


def _build_anchored_runs(texts: DataFrame, window: int) -> DataFrame:
    """Group suffixes of at least ``window`` bytes into runs: ``doc``, ``start``, ``windows`` (a count), ``anchor``."""
    anchor_width = max(1, window // 4)

    def scan_chunk(
        data: np.ndarray, bounds: np.ndarray, chunk_start: int
    ) -> tuple[np.ndarray, ...]:
        hashes = SubstringHashes(
            data[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
        ).of_width(anchor_width)
        packed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_min(packed_hashes, window - anchor_width + 1)
        split_points = np.concatenate([bounds, bounds - window + 1]) - chunk_start
        is_run_start = run_start_mask(minimizers)
        is_run_start[
            split_points[(split_points >= 0) & (split_points < len(minimizers))]
        ] = True
        starts = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(bounds, chunk_start + starts, "right") - 1
        anchors = hashes[minimizers[starts] & (1 << _POSITION_BITS) - 1].view(np.int64)
        columns = (
            text_idx,
            chunk_start + starts - bounds[text_idx],
            np.diff(starts, append=len(minimizers)),
            anchors,
        )
        inside_text = chunk_start + starts + window <= bounds[text_idx + 1]
        return tuple(column[inside_text] for column in columns)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_text_bytes(batch["content"])
            for chunk_start in range(0, len(data) - window + 1, _SCAN_BYTES):
                text_idx, starts, window_counts, anchors = scan_chunk(
                    data, bounds, chunk_start
                )
                columns = [
                    batch["doc"].take(text_idx),
                    starts.astype(np.int32),
                    window_counts.astype(np.int32),
                    anchors,
                ]
                yield pa.record_batch(columns, ["doc", "start", "windows", "anchor"])

    key_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        find_runs, f"doc {key_type}, start int, windows int, anchor long"
    )


def _with_digests(runs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add the ``content`` covered by each run's windows, and its ``digest``."""
    runs_by_doc = stored(
        runs.groupBy("doc").agg(
            collect_set(struct("anchor", "start", "windows")).alias("runs")
        )
    )

    def extract_runs(content: Column) -> Column:
        def add_content(run: Column) -> Column:
            return run.withField(
                "content", substring(content, run.start + 1, run.windows + window - 1)
            )

        return transform("runs", add_content)

    # Bind the text to a lambda argument so Spark doesn't copy the full text for every run.
    with_content = texts.join(runs_by_doc, "doc").select(
        "doc", inline(transform(array("content"), extract_runs)[0])
    )
    return with_content.select(
        "doc", "start", "anchor", "content", unhex(md5("content")).alias("digest")
    )


def _find_repeats_in_buckets(runs: DataFrame, window: int) -> DataFrame:
    """Return the ranges of repeated windows (``first`` to ``last``, inclusive) for each run's ``digest``."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", _RUNS_PER_SORT):
            data, bounds = flatten_text_bytes(batch["content"])
            window_counts = np.diff(bounds) - window + 1
            anchors, copies = (
                np.repeat(batch[name].to_numpy(), window_counts)
                for name in ("anchor", "copies")
            )
            starts = concat_ranges(bounds[:-1], window_counts)
            starts = starts[
                find_duplicate_windows(data, starts, anchors, copies, window)
            ]
            run_idx = np.searchsorted(bounds, starts, "right") - 1
            is_range_start = run_start_mask(run_idx, starts - np.arange(len(starts)))
            offsets = (starts - bounds[run_idx]).astype(np.int32)
            columns = [
                batch["digest"].take(run_idx[is_range_start]),
                offsets[is_range_start],
                offsets[np.roll(is_range_start, -1)],
            ]
            yield pa.record_batch(columns, ["digest", "first", "last"])

    buckets = runs.repartition("anchor").sortWithinPartitions("anchor")
    return buckets.mapInArrow(sort_partition, "digest binary, first int, last int")


def _find_repeats_in_skewed_buckets(runs: DataFrame, window: int) -> DataFrame:
    """Find repeats like :func:`_find_repeats_in_buckets`, but distribute each bucket's windows across all tasks."""
    exploded = runs.withColumn(
        "first", explode(sequence(lit(0), length("content") - window))
    )
    window_digest = unhex(md5(substring("content", col("first") + 1, window)))
    windows = exploded.select("digest", "first", "copies", window_digest.alias("digit"))
    duplicate_digests = (
        windows.groupBy("digit")
        .agg(F.sum("copies").alias("total"))
        .where("total > 1")
        .select("digit")
    )
    repeats = lookup(
        windows, stored(duplicate_digests), "digit", "left_semi", ["digest"]
    )
    return repeats.selectExpr("digest", "first", "first as last")


def _remove_spans(text: str, ranges_col: str) -> Column:
    """Return a struct of the merged ``spans`` from ``ranges_col`` and the ``kept`` bytes outside them."""

    def remove_ranges(content: bytes, ranges: list[list[int]] | None) -> dict:
        spans: list[list[int]] = []
        for start, end in sorted(ranges or ()):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        bounds = [0, *(offset for span in spans for offset in span), len(content)]
        remaining_bytes = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return {"spans": list(map(tuple, spans)), "kept": remaining_bytes}

    @arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_ranges_udf(texts: pa.Array, ranges_per_text: pa.Array) -> pa.Array:
        fields = {
            "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            "kept": pa.binary(),
        }
        return pa.array(
            map(
                remove_ranges,
                iter_text_bytes(texts),
                (ranges.as_py() for ranges in ranges_per_text),
            ),
            pa.struct(fields),
        )

    return remove_ranges_udf(text, ranges_col)
