"""Category prediction for products that were assigned the default category during cleansing.

Uses naive Bayes over product name tokens and the brand. The model is a DataFrame with one row per
observed token and category pair, so it never has to fit on one machine, however many tokens or
spurious categories dirty data introduces.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tallyhouse.models.holdout import is_held_out
from tallyhouse.operators.skew import lookup
from tallyhouse.retail import DEFAULT_BRAND, DEFAULT_CATEGORY
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import materialize

# Pseudo-count added per token, distributed across categories in proportion to their priors.
_SMOOTHING = 6.0


def predict_categories(ods_products: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` for each product row, with its probability as ``confidence``.

    Trains on rows with a non-default category, excluding the roughly 20% marked ``held_out``.
    """
    is_labelled = col("category") != DEFAULT_CATEGORY
    name_tokens = regexp_extract_all(
        lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    brand_token = when(col("brand") != DEFAULT_BRAND, concat(lit("brand:"), "brand"))
    products = materialize(
        ods_products.select(
            "id",
            "product_id",
            "category",
            (is_labelled & is_held_out("product_id")).alias("held_out"),
            array_distinct(array_compact(array_append(name_tokens, brand_token))).alias(
                "words"
            ),
        )
    )
    train_df = products.where(is_labelled & ~col("held_out"))
    class_counts = train_df.groupBy("category").agg(count("*").alias("size"))
    train_count, majority_class = class_counts.agg(
        F.sum("size"), F.max(struct("size", "category"))
    ).first()
    if not train_count:
        null_predictions = (
            "string(null) as predicted_category",
            "double(null) as confidence",
        )
        return products.drop("words").selectExpr("*", *null_predictions)

    priors = class_counts.select("category", (col("size") / train_count).alias("prior"))
    model = materialize(_fit_log_likelihood_ratios(train_df, priors))
    fallback = majority_class.category, majority_class.size / train_count
    predictions = _predict_top_category(
        products.select("words").distinct(), model, *fallback
    )
    return lookup(products, materialize(predictions), "words", "inner").drop("words")


def _fit_log_likelihood_ratios(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each token's log-likelihood ratio per category, relative to categories where it never occurs."""
    counts = (
        train_df.select(explode("words").alias("word"), "category")
        .groupBy("word", "category")
        .count()
    )
    log_ratio = log1p(col("count") / (_SMOOTHING * col("prior"))).alias("evidence")
    return lookup(counts, priors, "category", "inner", ["word"]).select(
        "word", "category", "prior", log_ratio
    )


def _predict_top_category(
    documents: DataFrame, model: DataFrame, majority_class: str, majority_prior: float
) -> DataFrame:
    """Predict each document's category. Of those with no matching token, only the majority class needs scoring."""
    # Each document fans out to many categories, so repartition even a small input.
    documents = documents.withColumn("lot", xxhash64("words")).repartition(
        get_shuffle_partitions(documents.sparkSession), "lot"
    )
    document_keys = ["lot", "words"]
    token_matches = lookup(
        documents.withColumn("word", explode("words")),
        model,
        "word",
        "inner",
        ["words"],
    ).drop("word")
    fallbacks = documents.withColumns(
        {
            "category": lit(majority_class),
            "prior": lit(majority_prior),
            "evidence": lit(0.0),
        }
    )
    candidates = token_matches.unionByName(fallbacks).groupBy(
        *document_keys, "category", "prior"
    )
    scored = candidates.agg(expr("ln(prior) + sum(evidence) as log_odds"))
    # Subtract the maximum log-odds before exponentiating to avoid overflow on long names.
    with_max_score = scored.withColumn(
        "best", F.max("log_odds").over(Window.partitionBy(*document_keys))
    )
    normalizer = (
        "sum(exp(log_odds - best)) + greatest(1 - sum(prior), 0) * exp(-max(best))"
    )
    predictions = with_max_score.groupBy(*document_keys).agg(
        F.max(struct("log_odds", "category"))["category"].alias("predicted_category"),
        expr(f"1 / ({normalizer}) as confidence"),
    )
    return predictions.drop("lot")
