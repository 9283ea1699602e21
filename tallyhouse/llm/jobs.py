"""Jobs that run the corpus operators on the tables in a folder, with production settings."""

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tallyhouse.llm.context_mixing import train_context_mixing
from tallyhouse.llm.corpus import in_fold, read_documents, read_table
from tallyhouse.llm.decontamination import score_contamination
from tallyhouse.llm.language import train_language_model
from tallyhouse.llm.lines import drop_duplicate_lines
from tallyhouse.llm.mixing import plan_mix, cyclic_weights
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.token_counts import build_token_counter
from tallyhouse.llm.unigrams import train_unigram_model

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and language spans. A quarter is held out of training for evaluation."""
    documents = read_documents(spark, folder)
    is_held_out = in_fold(2, 4)
    model = train_language_model(documents.where(~is_held_out))
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def score_with_language_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's context-mixing and unigram log10 probabilities. A seventh is held out of training."""
    documents = read_documents(spark, folder)
    is_held_out = in_fold(2, 7)
    train_df = documents.where(~is_held_out)
    unigram_model = train_unigram_model(train_df)
    mixing_model = train_context_mixing(train_df)
    scored = unigram_model.score(
        documents,
        "doc_id",
        is_held_out.alias("held_out"),
        mixing_model.code_length("text").alias("code"),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (col("code.bits") * -math.log10(2)).alias("score"),
        (col("code.bits") / col("code.bytes")).alias("bits_per_byte"),
    )


def count_document_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. ``tokenizer_folder`` defaults to $TOKENIZER_DIR."""
    count_tokens = build_token_counter(
        spark,
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    counts = read_documents(spark, folder).select(
        "doc_id", n_bytes, count_tokens("text").alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def detect_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains items from the ``benchmark`` table."""
    return score_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def measure_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document is covered by duplicated 200-byte passages, and hash the remaining text."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def plan_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the words sampled from each document for a mix of 1.5 times the corpus size, capped at two epochs."""
    plan = plan_mix(
        read_documents(spark, folder),
        cyclic_weights(SOURCE_WEIGHTS),
        MIX_BUDGET_SHARE,
        MIX_MAX_EPOCHS,
    )
    return plan.selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def deduplicate_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return drop_duplicate_lines(read_documents(spark, folder))
