"""Product category prediction from product names.

The report forward-fills a missing category from the previous line, which is usually a different
kind of product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    ifnull,
    length,
    log1p,
    min_by,
    struct,
)

from tillbook.functions.sales import extract_leaf_category
from tillbook.functions.text import split_words
from tillbook.storage.scratch import materialize

# Names whose length is a multiple of this form the holdout set used to measure accuracy.
HELD_OUT_LENGTH = 5
# Smoothing strength: total pseudo-count added to each category, spread by catalogue word frequency.
PRIOR_WORDS = 10


def known_categories(export: DataFrame) -> DataFrame:
    """Return each sold product with its most frequent explicit category and a ``held_out`` flag."""
    by_frequency = expr("if(label IS NULL, NULL, struct(-count, label))")
    return (
        export.filter("subtotal IS NOT NULL AND product_name IS NOT NULL")
        .groupBy(
            "product_name",
            extract_leaf_category(col("product_category")).alias("label"),
        )
        .count()
        .groupBy("product_name")
        .agg(min_by("label", by_frequency).alias("known_category"))
        .withColumn("held_out", length("product_name") % HELD_OUT_LENGTH == 0)
    )


def suggest_categories(export: DataFrame) -> DataFrame:
    """Add ``suggested_category`` to :func:`known_categories` using naive Bayes on name tokens.

    The model is a table of word weights applied with a join, so neither the vocabulary nor the
    categories have to fit in memory. Names with only out-of-vocabulary words fall back to the
    most common category.
    """
    products = materialize(known_categories(export))
    train_df = products.filter(
        "known_category IS NOT NULL AND NOT held_out"
    ).selectExpr("product_name", "known_category AS category")
    category_sizes = train_df.groupBy("category").agg(count("*").alias("products"))
    # Weights are decimals so that summation order cannot change the prediction in a near tie.
    log_prob = expr(
        f"double(evidence) + ln(products) - name_words * ln(category_words + {PRIOR_WORDS})"
    )
    predictions = (
        _tokenize_names(products)
        .join(materialize(_word_weights(train_df)), "word")
        .groupBy("product_name", "name_words", "category", "category_words")
        .agg(F.sum("weight").alias("evidence"))
        .join(category_sizes, "category")
        .groupBy("product_name")
        .agg(
            min_by("category", struct(-log_prob, "category")).alias(
                "suggested_category"
            )
        )
    )
    fallback = category_sizes.agg(
        expr("min_by(category, struct(-products, category))")
    ).scalar()
    return products.join(predictions, "product_name", "left").withColumn(
        "suggested_category", ifnull("suggested_category", fallback)
    )


def _tokenize_names(products: DataFrame) -> DataFrame:
    tokens_df = products.withColumn(
        "words", array_distinct(split_words(col("product_name")))
    )
    return tokens_df.selectExpr(
        "*", "size(words) AS name_words", "explode(words) AS word"
    )


def _word_weights(train_df: DataFrame) -> DataFrame:
    """Compute the log ratio of smoothed count to prior count for each word and category."""
    word_counts = materialize(
        _tokenize_names(train_df).groupBy("category", "word").count()
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("count").alias("in_catalogue"))
    category_totals = word_counts.groupBy("category").agg(
        F.sum("count").alias("category_words")
    )
    prior_count = (
        PRIOR_WORDS * col("in_catalogue") / word_counts.agg(F.sum("count")).scalar()
    )
    weight = log1p(col("count") / prior_count).cast("decimal(12,8)")
    return (
        word_counts.join(word_totals, "word")
        .join(category_totals, "category")
        .select("word", "category", "category_words", weight.alias("weight"))
    )
