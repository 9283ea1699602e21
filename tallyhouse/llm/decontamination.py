"""Benchmark decontamination: find short test items inside long documents using MinHash containment search.

Jaccard similarity is unsuitable here, since it is low between a long document and an item it contains. Instead,
only the items are sketched, by their smallest shingle hashes, and every document shingle is checked against those.

Items are bucketed by size, in powers of two. A bucket's sketch length is the maximum number of missing shingles
allowed for its largest item, plus a small margin. Any containing document must therefore match a minimum number of
the item's sketch values, so there are no false negatives. Candidates are then verified on the actual shingles.
"""

import math
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or, col, count, explode, expr, md5

from tallyhouse.llm.arrays import iter_text_bytes, hash_shingles, iter_shingles
from tallyhouse.llm.corpus import document_key, stored, with_row_struct
from tallyhouse.operators.skew import lookup

_MIN_HITS = 3

# Tasks emit only the hashes that pass a Bloom filter of at most 32 MiB. Up to that cap, it has at least one
# 64-bit word per sketch value, and each value sets three bits within a single word.
_MOST_FILTER_WORDS = 1 << 22
_BLOOM_FILTER_SHIFTS = (24, 30, 36)


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Find all pairs of document and ``benchmark`` item (``item_id``, ``text``) with containment >= ``threshold``.

    Returns the document key ``doc``, ``item_id`` and ``containment``: the fraction of the item's distinct
    shingles found in the document. Word matching is ASCII case-insensitive. See :func:`score_contamination`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    item_texts = benchmark.select(col("text").alias("item_text")).distinct()
    sketches = item_texts.select(
        "item_text",
        _build_item_sketch("item_text", Fraction(str(threshold)), shingle_words).alias(
            "sketch"
        ),
    )
    items = stored(
        sketches.select(md5("item_text").alias("item"), "item_text", "sketch.*")
    ).where("size > 0")
    inverted_index = stored(
        items.select("item", "least_hits", explode("hashes").alias("hash"))
    )

    candidate_hashes = _candidate_shingle_hashes(
        "text", _broadcast_bloom_filter(inverted_index), shingle_words
    )
    candidate_docs = stored(
        documents.select(document_key(), "text", candidate_hashes.alias("hits")).where(
            "size(hits) > 0"
        )
    )
    hash_matches = lookup(
        candidate_docs.select("doc", explode("hits").alias("hash")),
        inverted_index,
        "hash",
        "inner",
        ["doc"],
    )
    candidate_pairs = stored(
        hash_matches.groupBy("doc", "item", "least_hits")
        .count()
        .where("count >= least_hits")
    )

    pairs = lookup(
        candidate_pairs,
        items.select("item", "item_text", "size"),
        "item",
        "inner",
        ["doc"],
    )
    pairs_with_texts = pairs.join(
        candidate_docs.select("doc", "text").dropDuplicates(["doc"]), "doc"
    )
    containment = _count_shared_shingles("text", "item_text", shingle_words) / col(
        "size"
    )
    scored_pairs = stored(
        pairs_with_texts.select("doc", "item", containment.alias("containment"))
    )
    item_ids = benchmark.select(md5("text").alias("item"), "item_id").distinct()
    return lookup(
        scored_pairs.where(col("containment") >= threshold),
        item_ids,
        "item",
        "inner",
        ["doc"],
    ).drop("item")


def score_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count ``n_items`` and maximum ``containment``.

    A clean document has a containment of 0. Null texts and texts without words never match, whether as documents
    or as items. An item shorter than ``shingle_words`` words matches only a document consisting of exactly those
    words. Duplicate documents each get a result row, and duplicate items count once. A null ID is treated like
    any other ID. Other columns are ignored; with an empty benchmark all documents are clean.
    """
    matches = find_contained_items(documents, benchmark, threshold, shingle_words)
    doc_stats = matches.groupBy("doc").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    joined = (
        documents.select(document_key())
        .join(doc_stats, "doc", "left")
        .fillna({"n_items": 0, "containment": 0})
    )
    return joined.select(
        "doc.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`score_contamination` flags as contaminated, preserving all columns."""
    contaminated_keys = stored(
        find_contained_items(documents, benchmark, threshold, shingle_words).select(
            "doc"
        )
    )
    return (
        with_row_struct(documents)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )


def _build_item_sketch(text: str, threshold: Fraction, shingle_words: int) -> Column:
    """Return an item's distinct shingle count ``size``, smallest ``hashes`` and required match count ``least_hits``."""

    def max_missing_shingles(size: int) -> int:
        return size - math.ceil(threshold * size)

    def build_sketch(content: bytes) -> dict:
        shingles = set(iter_shingles(content, shingle_words))
        bucket_bound = 1 << (len(shingles) - 1).bit_length()
        min_hashes = np.unique(hash_shingles(shingles))[
            : max_missing_shingles(bucket_bound) + _MIN_HITS
        ]
        required_hits = len(min_hashes) - max_missing_shingles(len(shingles))
        return {
            "size": len(shingles),
            "hashes": min_hashes.view(np.int64),
            "least_hits": required_hits,
        }

    @arrow_udf("size long, hashes array<long>, least_hits long")
    def build_sketches(texts: pa.Array) -> pa.Array:
        fields = {
            "size": pa.int64(),
            "hashes": pa.list_(pa.int64()),
            "least_hits": pa.int64(),
        }
        return pa.array(map(build_sketch, iter_text_bytes(texts)), pa.struct(fields))

    return build_sketches(text)


def _broadcast_bloom_filter(inverted_index: DataFrame) -> Broadcast:
    filter_words = np.zeros(
        min(1 << inverted_index.count().bit_length() + 4, _MOST_FILTER_WORDS), np.int64
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    nonzero_words = (
        inverted_index.groupBy(col("hash").bitwiseAND(len(filter_words) - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    filter_words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return inverted_index.sparkSession.sparkContext.broadcast(
        filter_words.view(np.uint64)
    )


def _candidate_shingle_hashes(
    text: str, bloom_filter: Broadcast, shingle_words: int
) -> Column:
    """Return a document's distinct shingle hashes that may occur in an item's sketch."""

    def probe_bloom_filter(content: bytes) -> np.ndarray:
        hashes = hash_shingles(iter_shingles(content, shingle_words))
        filter_words = bloom_filter.value
        for shift in _BLOOM_FILTER_SHIFTS:
            hashes = hashes[
                (
                    filter_words[hashes & len(filter_words) - 1]
                    >> (hashes >> shift & 63)
                    & 1
                ).astype(bool)
            ]
        return np.unique(hashes).view(np.int64)

    @arrow_udf("array<long>")
    def find_candidate_hashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(probe_bloom_filter, iter_text_bytes(texts)), pa.list_(pa.int64())
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for the filter and again for the projection.
    return find_candidate_hashes.asNondeterministic()(text)


def _count_shared_shingles(text: str, item_text: str, shingle_words: int) -> Column:
    """Count an item's distinct shingles found in a document. A document's pairs are adjacent, so it is shingled once."""

    @arrow_udf("long")
    def count_overlaps(texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        overlap_counts = []
        for content, pairs in groupby(
            zip(iter_text_bytes(texts), iter_text_bytes(item_texts)), itemgetter(0)
        ):
            doc_shingles = set(iter_shingles(content, shingle_words))
            overlap_counts += (
                len(doc_shingles.intersection(iter_shingles(item, shingle_words)))
                for _, item in pairs
            )
        return pa.array(overlap_counts, pa.int64())

    return count_overlaps(text, item_text)
