"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

For a source sampled at 1.3 times its word count, every document gets one copy, plus another with probability 0.3.
The flight phase randomly moves these inclusion probabilities towards 0 or 1 while preserving the source's expected
word and document counts. At most two documents per source stay undecided, and the landing phase rounds those.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import WORD_PATTERN, document_key, stored, with_row_struct
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.operators.skew import lookup

# Approximate flight phase block size per source. Undecided documents are merged into new blocks for the next round.
BLOCK_DOCUMENTS = 4096

_NUM_BALANCING_CONSTRAINTS = 2
_PROBABILITY_TOLERANCE = 1e-9

# Once a block has at most this many undecided documents, they are updated as one group instead of in triples.
_FLIGHT_BATCH_SIZE = 256

SourceWeightFn = Callable[[DataFrame], DataFrame]


def cyclic_weights(pattern: Sequence[float]) -> SourceWeightFn:
    """Return a weight function that cycles through ``pattern`` over the sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, "rank", [asc_nulls_last("source")])
        return ranked.withColumn(
            "weight", lit(list(map(float, pattern)))[(col("rank") - 1) % len(pattern)]
        )

    return assign_weights


def weights_from_table(weights: DataFrame) -> SourceWeightFn:
    """Return a weight function that looks up the summed ``weight`` per ``source``. Unlisted sources are not sampled."""
    totals = weights.groupBy(col("source").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    return lambda sources: sources.join(
        totals, col("source").eqNullSafe(col("listed")), "left"
    )


def plan_mix(
    documents: DataFrame,
    weight_fn: SourceWeightFn,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``documents`` (``doc_id``, ``text``, ``source``) to include in the mix.

    A budget of ``budget_share`` times the total word count is split across sources by weight. Each source is capped
    at ``max_epochs`` times its own word count, and the excess is redistributed. A source's sampled word count is
    within half a document of its target, and its document count differs from the expected count by less than two.
    The plan is deterministic for a given seed, regardless of partitioning.

    Returns each row's key ``doc``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.
    A null text has zero words. Rows with a null source form one source, and a source without words is never sampled.
    Duplicate rows are sampled separately, and a null ID is treated like any other ID. Other columns are ignored,
    and empty input produces an empty plan.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = stored(
        documents.select(
            document_key(), struct("source").alias("stratum"), word_count.alias("size")
        )
    )
    sources = doc_sizes.groupBy("stratum.source").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    targets = stored(
        _allocate_source_budgets(
            weight_fn(stored(sources)), budget_share, max_epochs
        ).select(
            struct("source").alias("stratum"),
            "source_size",
            "target",
            ceil(col("rows") / BLOCK_DOCUMENTS).alias("blocks"),
        )
    )
    sampling_hash = xxhash64(lit(seed), "doc", "stratum")
    undecided = lookup(doc_sizes, targets, "stratum", "inner", ["doc"]).select(
        "doc",
        "stratum.source",
        "size",
        "source_size",
        "target",
        zeroifnull(try_divide("target", "source_size")).alias("due"),
        sampling_hash.alias("lot"),
        pmod(sampling_hash, "blocks").alias("block"),
    )

    num_blocks = targets.agg(F.max("blocks")).first()[0] or 1
    decided_dfs = []
    merge_factor = max(2, BLOCK_DOCUMENTS // _NUM_BALANCING_CONSTRAINTS)
    while num_blocks > 1:
        sampled = stored(_sample_blocks(undecided, len(decided_dfs), lands=False))
        decided_dfs.append(sampled.where("due = floor(due)"))
        undecided = sampled.where("due != floor(due)").withColumn(
            "block", floor(col("block") / merge_factor)
        )
        num_blocks = -(-num_blocks // merge_factor)
    plan = _sample_blocks(undecided, len(decided_dfs), lands=True)
    for decided_df in decided_dfs:
        plan = plan.unionByName(decided_df)
    return plan.select(
        "doc",
        "source",
        "size",
        "source_size",
        "target",
        col("due").cast("int").alias("copies"),
    )


def mix_documents(
    documents: DataFrame,
    weight_fn: SourceWeightFn,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled rows with all columns, each repeated as many times as :func:`plan_mix` specifies."""
    plan = plan_mix(documents, weight_fn, budget_share, max_epochs, seed).where(
        "copies > 0"
    )
    copy_counts = plan.groupBy("doc", struct("source").alias("stratum")).agg(
        F.sum("copies").cast("int").alias("copies")
    )
    rows = with_row_struct(documents).withColumn("stratum", struct("row.source"))
    join_keys = ["doc", "stratum"]
    sampled = rows.join(copy_counts, join_keys).dropDuplicates(join_keys)
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two inclusion probabilities to 0 or 1, preserving their sum and size-weighted sum.

    Each group of documents steps forwards or backwards along a direction in the null space of the two constraints
    until one member reaches 0 or 1. The sign is drawn so that every document's expected probability is unchanged.
    """
    probs = probs.copy()
    undecided = np.argsort(-sizes, kind="stable")
    while True:
        is_decided = np.abs(probs[undecided] - 0.5) > 0.5 - _PROBABILITY_TOLERANCE
        probs[undecided[is_decided]] = probs[undecided[is_decided]].round()
        undecided = undecided[~is_decided]
        if len(undecided) <= _NUM_BALANCING_CONSTRAINTS:
            return probs
        groups, direction = _null_space_directions(undecided, sizes.astype(np.float64))
        max_forward, max_backward = (
            _max_step_size(probs[groups], vector) for vector in (direction, -direction)
        )
        step = np.where(
            rng.random(len(groups)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        probs[groups] += step[:, None] * direction


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few remaining fractional probabilities, minimizing the error in word count, then in document count."""
    undecided = np.flatnonzero(probs % 1)

    def compute_imbalance(rounding: tuple[int, ...]) -> tuple[float, float]:
        error = rounding - probs[undecided]
        return abs(error @ sizes[undecided]), abs(error.sum())

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded


def _null_space_directions(
    undecided: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return groups of ``undecided`` (sorted largest first) and a direction per group that preserves both totals.

    Each triple uses the cross product of its sizes and (1, 1, 1). The last few documents form one group whose
    direction favours the largest, so that it is decided early and only small documents are left to be rounded.
    """
    if len(undecided) <= _FLIGHT_BATCH_SIZE and np.ptp(sizes[undecided[1:]]):
        centred = sizes[undecided] - sizes[undecided].mean()
        direction = (
            np.eye(1, len(undecided))
            - 1 / len(undecided)
            - centred * centred[0] / (centred @ centred)
        )
        return undecided[None], direction
    triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
    direction = np.cross(sizes[triples], np.ones(3))
    direction[~direction.any(axis=1)] = (1, -1, 0)
    return triples, direction


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each group's largest step along ``direction`` that keeps its probabilities within [0, 1]."""
    slack = np.where(direction > 0, 1 - probs, probs)
    return np.divide(
        slack, np.abs(direction), out=np.full_like(slack, np.inf), where=direction != 0
    ).min(axis=1)


def _sample_blocks(units: DataFrame, level: int, lands: bool) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("lot", "ascending"), ("due", "ascending")])
        base_copies, probs = np.divmod(block["due"].to_numpy(), 1)
        sizes = block["size"].to_numpy()
        probs = run_flight_phase(
            probs,
            sizes,
            np.random.default_rng([level, block["lot"][0].as_py() % 2**64]),
        )
        expected_copies = base_copies + (
            run_landing_phase(probs, sizes) if lands else probs
        )
        return block.set_column(
            block.schema.get_field_index("due"), "due", pa.array(expected_copies)
        )

    return units.groupBy("source", "block").applyInArrow(
        sample_block, units.schema.toNullable()
    )


def _allocate_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources (water-filling)."""
    sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight
