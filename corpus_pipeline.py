"""Build a training data mix from raw documents in five sequential stages.

Each stage takes the session, the previous stage's output and the corpus directory, and returns ``documents`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.corpus import read_documents, read_table, stored
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jobs import MIX_BUDGET_SHARE, MIX_MAX_EPOCHS, SOURCE_WEIGHTS
from tallyhouse.llm.language import filter_by_language_score, train_language_model
from tallyhouse.llm.lines import deduplicate_document_lines
from tallyhouse.llm.mixing import mix_documents, cyclic_weights
from tallyhouse.llm.simhash import drop_near_duplicates


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``lang`` labels and keep documents that are at least two thirds in one known language.

    Texts that are null, contain no letters or match no known language are dropped. Unlabeled documents are
    scored like any other. If no document is labeled, no language can be identified.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and blank texts pass through unchanged.
    """
    return deduplicate_document_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates.

    Duplicate rows form one cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold four fifths of the five-word shingles of a benchmark item. Null texts stay."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), threshold=0.8, shingle_words=5
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times based on the source weights. Null counts as a separate source."""
    return mix_documents(
        docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET_SHARE, MIX_MAX_EPOCHS
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
