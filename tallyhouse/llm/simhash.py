"""SimHash near-duplicate detection using a grid range join on the popcounts of fingerprint segments.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are their popcounts.
Flipping a bit changes one coordinate by one, so the Manhattan distance between points is a lower bound on the
Hamming distance. Longer segments are not selective enough: eight 8-bit segments distinguish only 2^19 points.

In 32 dimensions a cell has too many neighbours to search, so the space is covered by several grids instead.
The axes are assigned to groups round-robin; each grid has unit resolution along some groups and ignores the rest.
Points within distance d differ in at most d groups, so they share a cell in at least one of the grids.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    iter_text_bytes,
    hash_shingles,
    iter_shingles,
    rebatch_by_key,
)
from tallyhouse.llm.corpus import document_key, stored, with_row_struct
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.skew import lookup

_NUM_SEGMENTS = 32
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555

# With four fine groups and a distance of 3 there are 35 grids, each as selective as a 26-bit key.
_FINE_GROUPS = 4

# Larger cells are split into blocks of this size, and each pair of blocks is processed independently.
BLOCK_POINTS = 2048

# Cell sizes are estimated by sampling one in this many points. This only affects splitting; every point is joined.
PROBE_STEP = 32

_POINTS_PER_BATCH = 1 << 16
_MAX_PENDING_EDGES = 1 << 20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a long. A bit is set if over half of the shingle hashes have it set.

    Repeated shingles count once per occurrence. The fingerprint is zero for null text or text without words.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        hashes = hash_shingles(iter_shingles(text_bytes, shingle_words))
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(compute_fingerprint, iter_text_bytes(texts)), np.int64)
        )

    return simhash_udf(text)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest ID in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. All texts without
    words, including nulls, form one group. Duplicate rows are preserved. Rows with a null ID are grouped but
    ignored when choosing the lowest ID. Other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_groups(documents, shingle_words, max_distance)
    return members.select(
        "doc.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` group, choosing the lowest ID and preserving all columns."""
    representatives = (
        _assign_groups(documents, shingle_words, max_distance)
        .where("doc = leader")
        .select("doc")
    )
    return (
        with_row_struct(documents)
        .join(representatives, "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within ``max_distance`` bits.

    Each task emits a spanning forest of the pairs it finds, which preserves the connected components without
    emitting every pair in a dense group.
    """
    if not 0 <= max_distance <= _NUM_SEGMENTS - _FINE_GROUPS:
        raise ValueError(
            f"The distance must lie between 0 and {_NUM_SEGMENTS - _FINE_GROUPS} bits"
        )
    sample = fingerprints.where(xxhash64("fingerprint") % PROBE_STEP == 0)
    num_blocks = ceil(count("*") * PROBE_STEP / BLOCK_POINTS).alias("blocks")
    hot_cells = stored(
        _assign_grid_cells(sample, max_distance)
        .groupBy("cell")
        .agg(num_blocks)
        .where("blocks > 1")
    )
    with_cells = lookup(
        _assign_grid_cells(fingerprints, max_distance),
        hot_cells,
        "cell",
        spread_by=["fingerprint"],
    )
    block_pairs = with_cells.fillna({"blocks": 1}).select(
        "*",
        pmod(F.hash("fingerprint"), col("blocks")).alias("own"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
    )
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    tiles = (
        block_pairs.select(tile_id.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _POINTS_PER_BATCH):
            yield _build_spanning_forest(batch, max_distance)

    return tiles.withColumn("point", segment_popcounts(col("fingerprint"))).mapInArrow(
        emit_edges, "a long, b long"
    )


def segment_popcounts(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    low, high = (
        shiftright(fingerprint, shift).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
        for shift in (0, 1)
    )
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``doc``), its ``fingerprint`` and its group representative's key (``leader``)."""
    fingerprinted = stored(
        documents.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc.doc_id").alias("nameless"), "doc")
    distinct = stored(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    grouped = stored(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .where("rows > 1 or component is not null")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = grouped.groupBy("component").agg(
        F.min("first").doc.alias("leader")
    )
    assignments = lookup(
        grouped, representatives, "component", spread_by=["fingerprint"]
    ).select("fingerprint", "leader")
    return lookup(
        fingerprinted, assignments, "fingerprint", spread_by=["doc"]
    ).withColumn("leader", coalesce("leader", "doc"))


def _assign_grid_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and grid, with the ``cell`` that contains the fingerprint's point."""
    num_groups = max_distance + _FINE_GROUPS
    group_masks = [
        sum(0b11 << 2 * segment for segment in range(group, _NUM_SEGMENTS, num_groups))
        for group in range(num_groups)
    ]
    grid_masks = np.array(
        [sum(masks) for masks in combinations(group_masks, _FINE_GROUPS)], np.uint64
    ).view(np.int64)
    cell_id = xxhash64(
        "grid", segment_popcounts(col("fingerprint")).bitwiseAND(col("grid"))
    )
    return fingerprints.withColumn("grid", explode(lit(grid_masks.tolist()))).select(
        "fingerprint", cell_id.alias("cell")
    )


def _iter_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield row index pairs within each tile that pass the Manhattan prefilter and the exact Hamming check."""
    tile_ids, points, fingerprints = (
        batch[name].to_numpy().view(np.uint64)
        for name in ("tile", "point", "fingerprint")
    )
    remaining_in_tile = np.searchsorted(
        tile_ids.view(np.int64), tile_ids.view(np.int64), "right"
    ) - np.arange(1, len(tile_ids) + 1)
    indices = np.arange(len(tile_ids))
    for offset in range(1, remaining_in_tile.max() + 1):
        indices = indices[remaining_in_tile[indices] >= offset]
        candidates = indices[
            np.bitwise_count(points[indices] ^ points[indices + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield np.stack([matches, matches + offset])


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    fingerprints, row_to_node = np.unique(
        batch["fingerprint"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    pending_edges, num_pending = [], 0
    for pairs in _iter_close_pairs(batch, max_distance):
        pending_edges.append(row_to_node[pairs])
        num_pending += pairs.shape[1]
        if num_pending > _MAX_PENDING_EDGES:
            roots = _union_sets(roots, np.hstack(pending_edges))
            pending_edges = []
            num_pending = 0
    if num_pending:
        roots = _union_sets(roots, np.hstack(pending_edges))
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the disjoint sets connected by ``edges`` and return each node's root, the smallest node in its set."""
    while edges.size:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
