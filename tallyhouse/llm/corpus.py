"""Shared Spark helpers for the corpus operators: table readers, folds, document keys and materialization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    crc32,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from tallyhouse.operators.skew import repartition_small_table
from tallyhouse.sources.folders import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Text processing is expensive per byte, so a single file up to this size is worth repartitioning across all cores.
_SMALL_INPUT_BYTES = 64 << 20

# Bloom filters use one 64-bit word per this many keys, capped at a size that is safe to broadcast.
_KEYS_PER_FILTER_WORD = 4
_MOST_FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a corpus folder."""
    return repartition_small_input(read_table(spark, folder, "documents"))


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores if they come from a single small file."""
    return repartition_small_table(documents, "doc_id", _SMALL_INPUT_BYTES)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build the join key ``doc``, which matches results to their source row even if its ID is null or duplicated.

    Keys sort by ``doc_id``, nulls first. Rows with the same ID and text share a key.
    """
    # Materialized keys are read back as nullable. A non-nullable key would be cast in joins, causing an extra shuffle.
    return struct(
        "doc_id", when(isnotnull("text"), F.hash("text")).alias("version")
    ).alias("doc")


def with_row_struct(documents: DataFrame) -> DataFrame:
    """Select the key ``doc`` and nest all columns in the struct ``row`` to avoid collisions with temporary columns."""
    return documents.select(document_key(), struct("*").alias("row"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and let Spark clean up its upstream shuffle files.

    Those files would otherwise remain until the next garbage collection, so a corpus-sized shuffle would still
    occupy executor disks during the next shuffle. Failure recovery starts from the materialized data.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep rows whose join key ``on`` may occur in the materialized table ``keys``, to reduce a join's shuffle.

    Uses a Bloom filter of bounded size, represented as a table of 64-bit words. There are no false negatives;
    too many keys only raise the false positive rate.
    """
    n_words = min(keys.count() // _KEYS_PER_FILTER_WORD + 1, _MOST_FILTER_WORDS)
    word_index = pmod(F.hash(on), lit(n_words)).alias("_word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({on}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return joined.where(col("_bits").bitwiseAND(bitmask) == bitmask).select(*df.columns)
