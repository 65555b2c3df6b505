"""Product recommendations based on purchases by customers with the same preference."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    desc,
    explode,
    max_by,
    row_number,
    struct,
)

from tillbook.functions.text import split_words
from tillbook.operators.ranking import top_per_group
from tillbook.plans.orders import latest_headers, order_lines
from tillbook.storage.scratch import materialize

# Smooth each preference's ranking with this many pseudo-customers who buy at chain-wide rates.
PRIOR_CUSTOMERS = 50

_GLOBAL_PREFERENCE = ""


def purchases(export: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return customer-product pairs, flagging purchases before and on or after ``cutoff``."""
    date = col("date")
    return (
        order_lines(export)
        .filter("subtotal > 0 AND product_name IS NOT NULL")
        .select("order_row", "product_name")
        .distinct()
        .join(latest_headers(export, "customer", "date"), "order_row")
        .groupBy("customer", "product_name")
        .agg(
            bool_or(date < cutoff).alias("bought_before"),
            bool_or(date >= cutoff).alias("bought_later"),
        )
    )


def recommend(customer_purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend the top products not bought before the cutoff to customers in :func:`purchases`.

    A customer's preference (``taste``) is the most frequent word in the names of their purchased
    products, which for a pet shop is usually the type of pet. A product's score is its number of
    buyers with that preference plus a chain-wide prior, so rarer preferences lean more on overall
    best sellers. For a customer with n purchased products, the first ``n + top_n`` ranks are
    enough to find ``top_n`` new ones, so only those are considered as candidates.
    """
    customer_purchases = materialize(customer_purchases)
    history = customer_purchases.filter("bought_before").select(
        "customer", "product_name"
    )
    customers = materialize(
        history.groupBy("customer")
        .count()
        .join(_infer_preferences(history), "customer", "left")
    )
    candidate_ranks = customers.selectExpr(
        "customer", "count", f"explode(array(taste, '{_GLOBAL_PREFERENCE}')) AS taste"
    ).selectExpr(
        "customer", "taste", f"explode(sequence(1, int(count) + {top_n:d})) AS place"
    )
    candidates = (
        candidate_ranks.join(
            materialize(_rank_products(history, customers)), ["taste", "place"]
        )
        .groupBy("customer", "product_name")
        .agg(F.max("score").alias("score"))
        .join(customer_purchases, ["customer", "product_name"], "left")
        .filter("bought_before IS NOT TRUE")
    )
    sort_order = [desc("score"), "product_name"]
    return top_per_group(candidates, ["customer"], sort_order, top_n).selectExpr(
        "customer", "position", "product_name", "bought_later IS TRUE AS bought_later"
    )


def _infer_preferences(history: DataFrame) -> DataFrame:
    """Return each customer's most frequent word, breaking ties by highest mean count per buyer."""
    word = explode(array_distinct(split_words(col("product_name")))).alias("word")
    word_counts = materialize(
        history.select("customer", word).groupBy("customer", "word").count()
    )
    mean_counts = word_counts.groupBy("word").agg(
        (F.sum("count") / count("*")).alias("loyalty")
    )
    return (
        word_counts.join(materialize(mean_counts), "word")
        .groupBy("customer")
        .agg(max_by("word", struct("count", "loyalty", "word")).alias("taste"))
    )


def _rank_products(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank products per preference and globally. Each ranking is bounded by the catalogue size."""
    prior = count("*") * PRIOR_CUSTOMERS / max(customers.count(), 1)
    priors = materialize(history.groupBy("product_name").agg(prior.alias("prior")))
    preference_scores = (
        history.join(customers.filter("taste IS NOT NULL"), "customer")
        .groupBy("taste", "product_name")
        .agg(count("*").alias("fans"))
        .join(priors, "product_name")
        .selectExpr("taste", "product_name", "fans + prior AS score")
    )
    global_scores = priors.selectExpr(
        f"'{_GLOBAL_PREFERENCE}' AS taste", "product_name", "prior AS score"
    )
    rank_window = Window.partitionBy("taste").orderBy(desc("score"), "product_name")
    return preference_scores.unionByName(global_scores).select(
        "taste", "product_name", "score", row_number().over(rank_window).alias("place")
    )
